"""Incremental batch ingestion of ledger files, with incrementally refreshed account features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from creditloom.operators.accounts import distinct_accounts
from creditloom.operators.features import account_features
from creditloom.runtime import checkpoint, run_concurrently
from creditloom.sources.keyed_table import KeyedTable, get_latest_per_key
from creditloom.sources.ledger_lines import get_invalid_lines, parse_valid_transactions
from creditloom.sources.tables import LEDGER_FIELDS

HISTORY_KEY = ["account_id", "trans_id"]
HISTORY_FIELDS = [*HISTORY_KEY, "trans_date", "trans_type", "amount", "balance"]


class LedgerStore:
    """Stores the latest version of each transaction (highest ``line_id``) and the rejected lines.

    ``transactions`` is keyed by transaction ID for corrections, and ``histories`` by account for features,
    so a batch reads only the partitions that contain its transactions and accounts.
    Every step is idempotent, so retries and accidental reruns are safe, and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.transactions = KeyedTable(spark, f"{base_dir}/ledger", ["trans_id"])
        self.rejected_lines = KeyedTable(
            spark, f"{base_dir}/rejected_lines", ["line_id"]
        )
        self.histories = KeyedTable(spark, f"{base_dir}/account_histories", HISTORY_KEY)
        self.features = KeyedTable(
            spark, f"{base_dir}/account_features", ["account_id"]
        )

    def open_with(self, ledger_df: DataFrame) -> None:
        """Deduplicate and store the initial ledger. Do nothing if a ledger already exists."""
        if self.transactions.last_batch() is None:
            metadata_cols = [
                "bigint(NULL) AS line_id",
                "'kept' AS origin",
                "bigint(NULL) AS previous_account_id",
            ]
            self.transactions.create(
                ledger_df.selectExpr(*LEDGER_FIELDS, *metadata_cols), drop_copies=True
            )

    def merge(self, lines: DataFrame) -> None:
        """Upsert a batch's new and corrected transactions and quarantine its invalid lines."""
        batch_id = self.transactions.last_batch() + 1
        incoming_df = checkpoint(
            get_latest_per_key(
                parse_valid_transactions(lines), ["trans_id"], ["line_id"]
            )
        )
        existing_df = self.transactions.lookup(incoming_df, before=batch_id).selectExpr(
            "trans_id",
            "line_id AS stored_line_id",
            "origin AS stored_origin",
            "account_id AS previous_account_id",
        )
        changes_df = (
            incoming_df.join(existing_df, "trans_id", "left")
            .filter("stored_line_id IS NULL OR line_id > stored_line_id")
            .withColumn(
                "origin",
                expr(
                    "IF(stored_origin IN ('kept', 'replaced'), 'replaced', 'inserted')"
                ),
            )
            .select(*LEDGER_FIELDS, "line_id", "origin", "previous_account_id")
        )
        run_concurrently(
            self.spark,
            partial(self.transactions.merge, batch_id, changes_df),
            partial(
                self.rejected_lines.merge,
                (self.rejected_lines.last_batch() or 0) + 1,
                get_invalid_lines(lines),
            ),
        )

    def read(self) -> DataFrame:
        """Return the ledger with each row's ``origin`` relative to the initial load: kept, replaced or inserted."""
        return self.transactions.read().select(*LEDGER_FIELDS, "origin")

    def refresh_features(self) -> None:
        """Sync the stored account features with the ledger, rewriting only the accounts that changed.

        A correction can remove an account's first or last date, which a running aggregate cannot retract,
        so affected accounts are recomputed. Accounts with no remaining transactions are deleted.
        Falls back to a full refresh if an unprocessed batch has expired.
        """
        last_processed_id = self.features.last_batch()
        latest_id = self.transactions.last_batch()
        if last_processed_id == latest_id:
            return
        if (
            last_processed_id is None
            or (changes_df := self.transactions.changes_since(last_processed_id))
            is None
        ):
            self.histories.create(
                self.read().filter("account_id IS NOT NULL").select(HISTORY_FIELDS),
                latest_id,
            )
            self.features.create(
                checkpoint(account_features(self.histories.read())), latest_id
            )
            return

        # Expand each change into a delete for the previous account and an upsert for the current one.
        stack_expr = "stack(2, previous_account_id, false, account_id, true) AS (account_id, entered)"
        events_df = changes_df.selectExpr(
            stack_expr, "line_id", *HISTORY_FIELDS[1:]
        ).filter("account_id IS NOT NULL")
        latest_df = checkpoint(
            get_latest_per_key(events_df, HISTORY_KEY, ["line_id", "entered"])
        )
        self.histories.merge(
            latest_id, latest_df, delete_where="NOT entered", columns=HISTORY_FIELDS
        )

        affected_accounts_df = distinct_accounts(latest_df)
        # Aggregate histories before the join so that only one row per account is shuffled.
        histories_df = self.histories.around(affected_accounts_df, before=latest_id + 1)
        refreshed_df = affected_accounts_df.join(
            account_features(histories_df), "account_id", "left"
        )
        self.features.merge(
            latest_id, refreshed_df, delete_where="num_transactions IS NULL"
        )
