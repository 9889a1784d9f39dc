"""Prepare a batch of loan applications for scoring with a saved model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creditloom.operators.accounts import flag_disponent
from creditloom.operators.features import MODEL_FEATURES, account_features
from creditloom.operators.joins import join_summary
from creditloom.operators.ledger import loan_terms
from creditloom.operators.sampling import held_out_rows
from creditloom.plans.bank import Bank
from creditloom.runtime import checkpoint
from creditloom.sources.bank_files import read_bank_file


def load_applications(bank: Bank, delivery_dir: str | None = None) -> DataFrame:
    """Load all applications with their model features; ``obstacle`` gives the reason if one cannot be scored.

    Reads the two raw files in ``delivery_dir`` if given, otherwise the bank's tables.
    """
    read = (
        partial(read_bank_file, bank.spark, delivery_dir)
        if delivery_dir
        else bank.table
    )
    accounts = flag_disponent(account_features(read("trans_comp")), bank.disp())
    has_null_feature = " OR ".join(f"{feature} IS NULL" for feature in MODEL_FEATURES)
    return join_summary(
        loan_terms(read("loan_comp")), accounts, "account_id", "left"
    ).selectExpr(
        *("'application' AS source", "loan_id", "int(NULL) AS status", *MODEL_FEATURES),
        f"CASE WHEN num_transactions IS NULL THEN 'no_transactions' WHEN {has_null_feature} THEN 'incomplete' END AS obstacle",
    )


def complete_applications(bank: Bank, delivery_dir: str | None = None) -> DataFrame:
    """Return the applications with no missing model features, checkpointed for reuse across models."""
    return checkpoint(
        load_applications(bank, delivery_dir)
        .filter("obstacle IS NULL")
        .drop("obstacle")
    )


def with_test_loans(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Append the held-out loans, whose known labels are used to validate a reloaded model."""
    test_loans = held_out_rows(loans).select(
        lit("test").alias("source"), "loan_id", "status", *MODEL_FEATURES
    )
    return applications.unionByName(test_loans, allowMissingColumns=True)
