"""Jobs that materialise the ledger or its summaries once, and jobs that query the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.account_store import AccountStore
from creditloom.operators.columns import union_all
from creditloom.operators.delivery_summaries import DeliverySummaries
from creditloom.plans.bank import Bank
from creditloom.runtime import map_concurrently
from creditloom.sources.outputs import Outputs

LEDGER_DELIVERIES = ("trans_dev", "trans_comp")


def store_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the ledger and loans, identically bucketed by account and sorted by date, and return their row counts."""
    store = _write_store(Bank(spark, input_dir), Outputs(spark, output_dir), buckets)
    tables = {"ledger": store.ledger, "loans": store.loans}
    return union_all(
        df.selectExpr(f"'{name}' AS stored", "count(*) AS rows")
        for name, df in tables.items()
    )


def stored_histories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the history of every account and loan, reading only the output directory of ``store_accounts``."""
    return AccountStore.open(spark, input_dir).histories()


def store_by_account(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the ledger and loans bucketed by account, then summarise account histories and pre-grant loan histories."""
    return _write_store(
        Bank(spark, input_dir), Outputs(spark, output_dir), buckets
    ).histories()


def summarise_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "trans_dev",
    name: str | None = None,
) -> DataFrame:
    """Store a ledger ``table``'s monthly summaries under ``name``, and return overall counts by month and column."""
    summaries = DeliverySummaries(spark, Outputs(spark, output_dir).folder)
    summaries.add(str(name or table), Bank(spark, input_dir).table(table))
    return (
        summaries.read()
        .groupBy("month", "column_name")
        .sum("n")
        .toDF("month", "column_name", "n")
    )


def profile_months(
    spark: SparkSession, input_dir: str, *, first_month: str, last_month: str
) -> DataFrame:
    """Return percentiles and frequent amounts for a month range from the output directory of ``summarise_delivery``."""
    return DeliverySummaries(spark, input_dir).profile(first_month, last_month)


def profile_across_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise both ledgers by month, then profile every month, quarter and year using only those summaries."""
    bank = Bank(spark, input_dir)
    summaries = DeliverySummaries(spark, Outputs(spark, output_dir).folder)
    map_concurrently(
        spark, lambda table: summaries.add(table, bank.table(table)), LEDGER_DELIVERIES
    )
    return summaries.profile_calendar()


def _write_store(bank: Bank, outputs: Outputs, buckets: int | None) -> AccountStore:
    return AccountStore.write(bank.ledger(), bank.loans(), outputs.folder, buckets)
