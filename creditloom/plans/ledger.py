"""Jobs that return row-level views of the ledger or a subset of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import accounts, ledger
from creditloom.operators.encoding import CategoryEncoder
from creditloom.plans.bank import Bank
from creditloom.plans.exports import EXPORT_SCHEMAS
from creditloom.runtime import materialize
from creditloom.sources.delimited import read_csv
from creditloom.sources.outputs import Outputs


def clean_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every ledger row with a parsed date, epoch seconds, normalised withdrawal type and signed amount."""
    return ledger.clean(Bank(spark, input_dir).ledger())


def sorted_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger sorted by account and date, and return each transaction's global row number."""
    sorted_df = ledger.sort_transactions(
        ledger.with_transaction_day(Bank(spark, input_dir).ledger())
    )
    stored_df = Outputs(spark, output_dir).table("sorted_ledger", sorted_df)
    return ledger.add_row_numbers(stored_df).select(
        "row_no", "account_id", "trans_day", "trans_id"
    )


def loan_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each loan to its account's cleaned transactions, including the label and the secondary-user flag."""
    bank = Bank(spark, input_dir)
    return ledger.loan_transactions(bank.ledger(), bank.loans(), bank.disp())


def loan_ledger_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join loans to their raw transactions and export the result as one denormalised table."""
    bank = Bank(spark, input_dir)
    joined_df = materialize(
        ledger.loans_with_raw_transactions(bank.ledger(), bank.loans())
    )
    Outputs(spark, output_dir).export("loan_ledger", joined_df)
    return joined_df


def transactions_without_loan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cleaned transactions of accounts that have no loan."""
    bank = Bank(spark, input_dir)
    transactions = ledger.without_loan(ledger.clean(bank.ledger()), bank.loans())
    return transactions.select(
        "trans_id", "account_id", "trans_day", "trans_type", "amount_trans", "balance"
    )


def first_transaction_per_loan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each loan with its account's earliest transaction."""
    bank = Bank(spark, input_dir)
    return ledger.first_transactions(bank.ledger(), bank.loans())


def transaction_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each transaction with the time since the previous one of the same account and type."""
    return ledger.transaction_gaps(Bank(spark, input_dir).ledger())


def reconcile_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return transactions whose running balance differs from the previous balance plus the signed amount."""
    return ledger.unreconciled_balances(Bank(spark, input_dir).ledger())


def encode_transaction_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot and binary encode each transaction's type, using categories fitted on the ledger."""
    types = ledger.clean(Bank(spark, input_dir).ledger()).select(
        "trans_id", "trans_type"
    )
    return CategoryEncoder.fit(types, "trans_type").transform(types)


def balance_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's balance history with a deposit flag and the loan outcome."""
    bank = Bank(spark, input_dir)
    return ledger.balance_timeline(bank.ledger(), bank.loans())


def what_if_ledgers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join hypothetical loan terms to their accounts' transactions, export partitioned by account, and read back.

    Use :func:`read_what_if_ledger` to read a single account's partition.
    """
    bank = Bank(spark, input_dir)
    scenarios_df = ledger.apply_loan_scenarios(
        bank.ledger(), bank.table("loan_scenarios")
    )
    # Partition by a copy of account_id so that the column also stays in each data file.
    export_df = scenarios_df.selectExpr("*", "account_id AS account")
    exported = Outputs(spark, output_dir).export(
        "what_if_ledgers", export_df, partition_by=["account"]
    )
    trans_cols = [
        "trans_id",
        "epoch_seconds",
        "trans_type",
        "operation",
        "amount_trans",
        "balance",
        "k_symbol",
    ]
    return exported.select(
        "scenario_id", "account_id", *trans_cols, "amount_loan", "duration", "payments"
    )


def read_what_if_ledger(
    spark: SparkSession, output_dir: str, account_id: int
) -> DataFrame:
    """Read one account's partition from the output directory of ``what_if_ledgers``."""
    return read_csv(
        spark,
        f"{output_dir}/what_if_ledgers/account={account_id}",
        EXPORT_SCHEMAS["what_if_ledgers"],
    )


def account_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label every account in the ledger as paid, unpaid, unknown or without a loan."""
    bank = Bank(spark, input_dir)
    return accounts.account_outcomes(bank.ledger(), bank.loans())


def borrower_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cards linked to borrowers' accounts."""
    bank = Bank(spark, input_dir)
    return accounts.borrower_cards(
        bank.table("card_dev"), bank.disp(), bank.loans(), bank.ledger()
    )


def defaulted_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return clients with unpaid loans, along with the count and total amount of those loans."""
    bank = Bank(spark, input_dir)
    return accounts.defaulted_clients(bank.loans(), bank.disp())
