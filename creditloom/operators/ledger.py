"""Row-level ledger transformations: cleaning, sorting and joining to loans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, isnull, spark_partition_id

from creditloom.functions.dates import SECONDS_PER_DAY, epoch_seconds, parse_yymmdd
from creditloom.functions.labels import binary_status, disponent_label
from creditloom.functions.money import DEPOSIT_OPERATIONS, normalize_type, signed_amount
from creditloom.operators.accounts import (
    distinct_accounts,
    fill_no_loan,
    flag_disponent,
    loans_per_account,
)
from creditloom.operators.joins import join_lookup, join_summary
from creditloom.operators.ordering import (
    partition_for_export,
    with_previous_row,
    row_numbers,
)

LOAN_TERMS = ["loan_id", "account_id", "amount_loan", "duration", "payments", "status"]


def with_transaction_day(ledger: DataFrame) -> DataFrame:
    """Add ``trans_day``, the parsed transaction date, which is null if the date is missing or invalid."""
    return ledger.withColumn("trans_day", parse_yymmdd("trans_date"))


def dated_transactions(ledger: DataFrame) -> DataFrame:
    """Add ``trans_day`` and keep only transactions with an account ID and a valid date."""
    return with_transaction_day(ledger).filter(
        "account_id IS NOT NULL AND trans_day IS NOT NULL"
    )


def clean(ledger: DataFrame) -> DataFrame:
    """Return the ledger with parsed dates, epoch seconds, a normalized withdrawal type and signed amounts."""
    return with_transaction_day(ledger).select(
        "trans_id",
        "account_id",
        "trans_day",
        epoch_seconds("trans_day").alias("epoch_seconds"),
        normalize_type().alias("trans_type"),
        col("amount").alias("amount_trans"),
        signed_amount().alias("signed_amount"),
        "balance",
    )


def loan_terms(loans: DataFrame) -> DataFrame:
    """Select the loan terms, renaming ``amount`` to avoid a collision with the ledger column."""
    return loans.withColumnRenamed("amount", "amount_loan").select(LOAN_TERMS)


def sort_transactions(ledger: DataFrame) -> DataFrame:
    """Sort by account, ``trans_day`` and transaction ID, nulls last.

    Range partitioning spreads a large account across many tasks. Using the input partition ID as
    the final sort key does the same for a heavily duplicated transaction.
    """
    sort_cols = [
        asc_nulls_last(column)
        for column in ("account_id", "trans_day", "trans_id", "_input")
    ]
    return (
        ledger.withColumn("_input", spark_partition_id())
        .orderBy(sort_cols)
        .drop("_input")
    )


def add_row_numbers(parquet_df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add 1-based row numbers to a Parquet table in file order."""
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    # Sort numerically: the task number and file counter in Spark's file names can exceed their zero padding.
    task_id = "int(regexp_extract(_file, '^part-([0-9]+)'))"
    file_index = "int(regexp_extract(_file, '-c([0-9]+)[.]'))"
    offset_expr = f"sum(count) OVER (ORDER BY {task_id}, {file_index} ROWS UNBOUNDED PRECEDING) - count AS _start"
    file_offsets_df = (
        indexed_df.groupBy("_file").count().selectExpr("_file", offset_expr)
    )
    joined_df = join_lookup(indexed_df, file_offsets_df, "_file")
    return joined_df.selectExpr(
        f"_start + _place + 1 AS {output_col}", *parquet_df.columns
    )


def loan_transactions(
    ledger: DataFrame, loans: DataFrame, disp: DataFrame
) -> DataFrame:
    """Join each loan, with its label and disponent (second user) flag, to its account's cleaned transactions."""
    flagged_df = flag_disponent(loan_terms(loans), disp)
    labelled_df = flagged_df.withColumns(
        {"status": binary_status(), "disp": disponent_label()}
    )
    joined_df = join_lookup(clean(ledger), labelled_df, "account_id")
    return joined_df.select(
        *LOAN_TERMS,
        "trans_id",
        "trans_day",
        "trans_type",
        "amount_trans",
        "balance",
        "disp",
    )


def loans_with_raw_transactions(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Left join loans to their accounts' raw transactions; a loan with none gets one null-padded row.

    This is implemented as the union of an inner join and an anti join, because an outer join
    can neither broadcast its preserved side nor split a hot key on the other side.
    """
    terms_df = loan_terms(loans)
    transactions_df = ledger.selectExpr(
        "account_id", "trans_type", "amount AS amount_trans", "balance"
    )
    unmatched_df = join_summary(
        terms_df, distinct_accounts(ledger), "account_id", "left_anti"
    )
    joined_df = join_lookup(transactions_df, terms_df, "account_id").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return joined_df.select(*LOAN_TERMS, "trans_type", "amount_trans", "balance").drop(
        "account_id"
    )


def without_loan(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the transactions of accounts that have no loan."""
    return join_lookup(
        ledger.filter("account_id IS NOT NULL"),
        distinct_accounts(loans),
        "account_id",
        "left_anti",
    )


def first_transactions(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Join each loan to its account's earliest transaction, ordering null dates last."""
    earliest_expr = expr(
        "min(struct(trans_day IS NULL AS undated, trans_day, trans_id, amount_trans, balance)) AS first"
    )
    earliest_df = (
        clean(ledger)
        .groupBy("account_id")
        .agg(earliest_expr)
        .select("account_id", "first.*")
    )
    joined_df = join_summary(
        loans.withColumn("status", binary_status()), earliest_df, "account_id"
    )
    return joined_df.select(
        "loan_id",
        "account_id",
        "status",
        "trans_id",
        "trans_day",
        "amount_trans",
        "balance",
    )


def transaction_gaps(ledger: DataFrame) -> DataFrame:
    """Compute the seconds since the account's previous transaction of the same type, or 0 for the first."""
    cleaned_df = dated_transactions(ledger).withColumn("trans_type", normalize_type())
    transactions_df = cleaned_df.select(
        "trans_id", "account_id", "trans_type", "trans_day"
    )
    lagged_df = with_previous_row(
        transactions_df,
        ["account_id", "trans_type"],
        ["trans_day", "trans_id"],
        "previous",
    )
    gap_expr = f"nvl(datediff(trans_day, previous.trans_day), 0) * {SECONDS_PER_DAY}L AS gap_seconds"
    return lagged_df.selectExpr(*transactions_df.columns, gap_expr)


def unreconciled_balances(ledger: DataFrame) -> DataFrame:
    """Return transactions whose balance differs from the account's previous balance plus the signed amount.

    Duplicates sort next to each other, so they are excluded by comparing with the previous ``trans_id``.
    """
    order_cols = ["trans_day", "trans_id", "balance"]
    signed_df = dated_transactions(ledger).select(
        "account_id", *order_cols, signed_amount().alias("change")
    )
    lagged_df = with_previous_row(signed_df, ["account_id"], order_cols, "previous")
    return lagged_df.selectExpr(
        *(
            "trans_id",
            "account_id",
            "trans_day",
            "previous.trans_id AS previous_trans_id",
        ),
        "cast(previous.balance + change AS decimal(16,2)) AS expected_balance",
        "balance",
        "cast(balance - previous.balance - change AS decimal(16,2)) AS difference",
    ).filter("trans_id != previous_trans_id AND difference != 0")


def balance_timeline(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Number each account's transactions chronologically, flag deposits and add the loan outcome."""
    detail_cols = ["trans_id", "trans_day", "operation", "amount", "balance"]
    transactions_df = dated_transactions(ledger).select("account_id", *detail_cols)
    numbered_df = row_numbers(
        transactions_df,
        ["account_id"],
        ["trans_day", "trans_id"],
        "point_no",
        loans_per_account(loans),
    )
    is_deposit = col("operation").isin(*DEPOSIT_OPERATIONS).eqNullSafe(True)
    return fill_no_loan(numbered_df).select(
        "account_id",
        "point_no",
        *detail_cols,
        is_deposit.alias("is_deposit"),
        "outcome",
    )


def apply_loan_scenarios(ledger: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Join each scenario's hypothetical loan terms to its account's transactions, partitioned for export by account."""
    timestamped_df = with_transaction_day(
        join_lookup(ledger, scenarios, "account_id")
    ).withColumns(
        {"epoch_seconds": epoch_seconds("trans_day"), "undated": isnull("trans_day")}
    )
    partitioned_df = partition_for_export(
        timestamped_df,
        ["account_id"],
        ["undated", "epoch_seconds", "trans_id", "scenario_id"],
    )
    return partitioned_df.drop("trans_day", "undated").withColumnRenamed(
        "amount", "amount_trans"
    )
