"""Streaming queries that incrementally maintain stored tables.

None of the queries uses a watermark, so late transactions are never dropped. Each micro-batch
upserts only the rows it changed, and a batch replayed after a restart overwrites its earlier
attempt, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.numbers import bitmap_position
from creditloom.models.logistic import LogisticModel
from creditloom.operators.accounts import DISPONENT, distinct_accounts, flag_disponent
from creditloom.operators.cash_flow import merge_cash_flows, monthly_cash_flow
from creditloom.operators.features import (
    APPLICATION_FEATURES,
    account_features,
    loan_features,
)
from creditloom.operators.offers import IS_ELIGIBLE, find_prospects
from creditloom.runtime import checkpoint, run_concurrently, default_settings
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.ledger_lines import get_invalid_lines, parse_valid_transactions

# State grows with the number of accounts, so keep it off-heap in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A stream of ``updates``, its target ``table``, and the ``store`` callback that writes each micro-batch."""

    updates: DataFrame
    table: KeyedTable
    store: Callable[[DataFrame, int], None]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.store)
        writer = writer.option("checkpointLocation", f"{self.table.path}/progress")
        with default_settings(self.updates.sparkSession, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def live_ledger(lines_df: DataFrame, base_dir: str) -> LiveTable:
    """Upsert streamed ledger lines, keeping each transaction's latest valid line and quarantining invalid lines."""
    spark = lines_df.sparkSession
    ledger_table = KeyedTable(
        spark, f"{base_dir}/live_ledger", ["trans_id"], precedence="line_id"
    )
    rejected_table = KeyedTable(spark, f"{base_dir}/live_rejected_lines", ["line_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(ledger_table.merge, batch_id, parse_valid_transactions(batch_df)),
            partial(rejected_table.merge, batch_id, get_invalid_lines(batch_df)),
        )

    return LiveTable(lines_df, ledger_table, upsert_batch)


def live_account_features(transactions_df: DataFrame, base_dir: str) -> LiveTable:
    """Maintain the eight aggregate features of each account."""
    table = KeyedTable(
        transactions_df.sparkSession,
        f"{base_dir}/live_account_features",
        ["account_id"],
    )
    return LiveTable(
        account_features(transactions_df),
        table,
        lambda df, batch_id: table.merge(batch_id, df),
    )


def live_monthly_cash_flow(transactions_df: DataFrame, base_dir: str) -> LiveTable:
    """Maintain monthly income and withdrawals per account, deduplicating by ``trans_id`` with no time limit.

    Spark's streaming deduplication would keep a state entry per transaction indefinitely and shuffle all
    duplicates of a transaction to the same task. Seen IDs are stored in a bitmap instead, one bit per ID.
    """
    spark = transactions_df.sparkSession
    monthly_table = KeyedTable(
        spark, f"{base_dir}/live_monthly_cash_flow", ["month_start", "account_id"]
    )
    seen_ids_table = KeyedTable(
        spark, f"{base_dir}/live_counted_transactions", ["word"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmap_cols = bitmap_position("trans_id")
        new_df = batch_df.distinct().withColumns(bitmap_cols)
        bitmap_df = checkpoint(
            batch_df.withColumns(bitmap_cols)
            .groupBy("word")
            .agg(expr("bit_or(bit) AS bits"))
        )
        if (seen_df := seen_ids_table.lookup(bitmap_df, before=batch_id)) is not None:
            new_df = new_df.join(seen_df, "word", "left").filter(
                "(bit & nvl(bits, 0)) = 0"
            )
            bitmap_df = (
                bitmap_df.unionByName(seen_df)
                .groupBy("word")
                .agg(expr("bit_or(bits) AS bits"))
            )
        run_concurrently(
            spark,
            partial(upsert_totals, new_df, batch_id),
            partial(seen_ids_table.merge, batch_id, bitmap_df),
        )

    def upsert_totals(new_df: DataFrame, batch_id: int) -> None:
        cash_flow_df = checkpoint(monthly_cash_flow(new_df))
        if (
            existing_df := monthly_table.lookup(cash_flow_df, before=batch_id)
        ) is not None:
            cash_flow_df = merge_cash_flows(cash_flow_df, existing_df)
        monthly_table.merge(batch_id, cash_flow_df)

    return LiveTable(
        transactions_df.select(
            "trans_id", "account_id", "trans_date", "trans_type", "amount"
        ),
        monthly_table,
        upsert_batch,
    )


def live_loan_offers(
    transactions_df: DataFrame, loans_df: DataFrame, disp_df: DataFrame, base_dir: str
) -> LiveTable:
    """Upsert loan offers for eligible accounts and delete them when an account is no longer eligible.

    Borrowers and disponents (secondary account users) are snapshotted once, when the table is set up.
    """
    table = KeyedTable(
        transactions_df.sparkSession, f"{base_dir}/live_loan_offers", ["account_id"]
    )
    borrowers_df = checkpoint(distinct_accounts(loans_df))
    disponents_df = checkpoint(
        disp_df.filter(col("disp_type") == DISPONENT)
        .select("account_id", "disp_type")
        .distinct()
    )

    def upsert_batch(accounts_df: DataFrame, batch_id: int) -> None:
        offers_df = flag_disponent(
            find_prospects(accounts_df, borrowers_df), disponents_df
        )
        table.merge(batch_id, offers_df, delete_where=f"({IS_ELIGIBLE}) IS NOT TRUE")

    return LiveTable(account_features(transactions_df), table, upsert_batch)


def live_application_scores(
    transactions_df: DataFrame,
    applications_df: DataFrame,
    model: LogisticModel,
    base_dir: str,
) -> LiveTable:
    """Maintain each application's features and score, rescoring whenever its account has new transactions."""
    table = KeyedTable(
        transactions_df.sparkSession, f"{base_dir}/live_application_scores", ["loan_id"]
    )

    def upsert_batch(accounts_df: DataFrame, batch_id: int) -> None:
        # Features never revert to null, so dropping incomplete rows cannot leave an existing score stale.
        complete_df = (
            loan_features(accounts_df, applications_df)
            .select("loan_id", *APPLICATION_FEATURES)
            .dropna()
        )
        table.merge(batch_id, model.score(complete_df))

    return LiveTable(account_features(transactions_df), table, upsert_batch)
