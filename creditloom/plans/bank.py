"""Source tables of an input directory, and the derived tables shared by many jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import features
from creditloom.operators.accounts import flag_disponent
from creditloom.operators.sampling import train_test_split
from creditloom.runtime import checkpoint
from creditloom.sources.tables import read_table


@dataclass(frozen=True)
class Bank:
    """Accessors for the bank's tables. Each returns a lazy DataFrame; nothing is cached between jobs."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table from the input directory by name."""
        return read_table(self.spark, self.folder, name)

    def ledger(self) -> DataFrame:
        """Return the transactions of the bank's existing accounts."""
        return self.table("trans_dev")

    def loans(self) -> DataFrame:
        """Return the granted loans."""
        return self.table("loan_dev")

    def disp(self) -> DataFrame:
        """Return the dispositions (clients' access rights to accounts)."""
        return self.table("disp")

    def accounts(self) -> DataFrame:
        """Return each account's features and disponent (second user) flag."""
        return flag_disponent(features.account_features(self.ledger()), self.disp())

    def loan_features(self) -> DataFrame:
        """Return each granted loan with its account features, terms, status and disponent flag."""
        return features.loan_features(self.accounts(), self.loans())

    def loan_measures(self) -> DataFrame:
        """Return :meth:`loan_features` without the disponent flag, for jobs that do not need the ``disp`` table."""
        return features.loan_features(
            features.account_features(self.ledger()), self.loans()
        )

    def applications(self) -> DataFrame:
        """Return each open application with its account features and loan terms."""
        accounts = features.account_features(self.table("trans_comp"))
        return features.loan_features(accounts, self.table("loan_comp")).drop(
            "account_id", "status"
        )


def labelled_loans(loans: DataFrame, feature_names: list[str]) -> DataFrame:
    """Drop loans with a null ID, feature or status, assign the train/test split and checkpoint for reuse."""
    return checkpoint(
        train_test_split(loans.select("loan_id", *feature_names, "status").dropna())
    )
