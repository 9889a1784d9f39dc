"""Data quality checks for the inputs of the feature jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creditloom.functions.dates import parse_yymmdd
from creditloom.functions.money import TRANSACTION_TYPES
from creditloom.functions.numbers import bitmap_position
from creditloom.functions.sql import exprs
from creditloom.operators.accounts import (
    OWNER,
    accounts_with_disposition,
    loans_per_account,
)
from creditloom.operators.joins import join_summary
from creditloom.operators.ledger import with_transaction_day

# Each check name maps to a SQL predicate that is true for failing rows.
LEDGER_CHECKS = {
    "trans_no_account": "account_id IS NULL",
    "trans_bad_date": "trans_day IS NULL",
    "trans_bad_type": f"trans_type IS NULL OR trans_type NOT IN {TRANSACTION_TYPES}",
    "trans_no_money": "amount IS NULL OR balance IS NULL",
}
LOAN_CHECKS = {
    "loan_no_transactions": "transactions IS NULL",
    "loan_shared_account": "loans > 1",
    "loan_later_transactions": "last_day >= grant_day",
    "loan_bad_terms": "(amount = try_multiply(duration, payments)) IS NOT TRUE",
    "loan_bad_status": "status IS NULL OR status NOT IN (1, -1)",
    "loan_no_owner": "owned IS NULL",
}
CARD_CHECKS = {"card_no_disp": "known IS NULL"}


def check_ledger(ledger_df: DataFrame) -> DataFrame:
    """Count transactions with missing values, invalid dates or types, or duplicate IDs."""
    # Packing the IDs into a bitmap reduces the shuffled data by up to 64x.
    grouped_by_word = (
        with_transaction_day(ledger_df)
        .withColumns(bitmap_position("trans_id"))
        .groupBy("word")
    )
    counts_df = grouped_by_word.agg(
        *exprs(
            *_failure_count_exprs(LEDGER_CHECKS),
            "count(*) - bit_count(bit_or(bit)) AS trans_repeated",
        )
    )
    return _counts_to_report(
        counts_df.selectExpr(
            *(f"nvl(sum({column}), 0) AS {column}" for column in counts_df.columns[1:])
        )
    )


def check_loans(
    loans_df: DataFrame, ledger_df: DataFrame, disp_df: DataFrame
) -> DataFrame:
    """Count loans with inconsistent terms, a missing or invalid status, or inconsistent account data."""
    history_exprs = exprs("count(*) AS transactions", "max(trans_day) AS last_day")
    accounts_df = (
        loans_per_account(loans_df)
        .join(
            with_transaction_day(ledger_df).groupBy("account_id").agg(*history_exprs),
            "account_id",
            "left",
        )
        .join(
            accounts_with_disposition(disp_df, OWNER).withColumn("owned", lit(True)),
            "account_id",
            "left",
        )
    )
    enriched_df = join_summary(
        loans_df.withColumn("grant_day", parse_yymmdd("loan_date")),
        accounts_df,
        "account_id",
    )
    return _counts_to_report(enriched_df.selectExpr(*_failure_count_exprs(LOAN_CHECKS)))


def check_cards(cards_df: DataFrame, disp_df: DataFrame) -> DataFrame:
    """Count cards with no matching disposition."""
    enriched_df = cards_df.join(
        disp_df.selectExpr("disp_id", "true AS known"), "disp_id", "left"
    )
    return _counts_to_report(enriched_df.selectExpr(*_failure_count_exprs(CARD_CHECKS)))


def _failure_count_exprs(checks: Mapping[str, str]) -> list[str]:
    return [
        "count(*) AS checked",
        *(f"count_if({predicate}) AS {name}" for name, predicate in checks.items()),
    ]


def _counts_to_report(counts_df: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into one row per check."""
    return counts_df.unpivot("checked", None, "check_name", "failed").select(
        "check_name", "checked", "failed"
    )
