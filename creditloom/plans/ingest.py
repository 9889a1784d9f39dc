"""Jobs that ingest and validate the bank's files and incrementally update the stored ledger."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.columns import union_all
from creditloom.operators.profiling import column_counts
from creditloom.operators.validation import check_cards, check_ledger, check_loans
from creditloom.plans.bank import Bank
from creditloom.runtime import (
    run_concurrently,
    default_settings,
    map_concurrently,
    parallelism,
    clone_session,
    create_local_df,
)
from creditloom.sources.bank_files import FILE_SCHEMAS, read_bank_file
from creditloom.sources.ledger_lines import get_invalid_lines, parse_valid_transactions
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import LEDGER_FIELDS
from creditloom.streaming.deliveries import LedgerStore

# A distinct-count task keeps every value it reads in memory, where they take over ten times their on-disk size.
COUNTED_BYTES_PER_TASK = 4 * 2**20


def load_bank_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables: Iterable[str] = tuple(FILE_SCHEMAS),
) -> DataFrame:
    """Load the bank's semicolon-delimited extracts into typed tables and return per-column counts.

    Only the files for ``tables`` must exist. The output directory can be used as the input directory of other jobs.
    """
    count_session = clone_session(spark, defaults={})
    outputs = Outputs(count_session, output_dir)

    def load_table(name: str) -> tuple[str, DataFrame]:
        return name, outputs.table(name, read_bank_file(spark, input_dir, name))

    # Limit the Parquet row group size, since a row group is the smallest unit a task can read.
    with default_settings(spark, {"parquet.block.size": str(COUNTED_BYTES_PER_TASK)}):
        loaded_tables = dict(map_concurrently(spark, load_table, tables))
    _configure_count_partitions(count_session, loaded_tables.values())
    counts = column_counts(loaded_tables)
    return create_local_df(spark, counts.collect(), counts.schema)


def load_ledger_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw ledger lines into a typed table, quarantine malformed lines with a reason, and return both."""
    outputs = Outputs(spark, output_dir)
    lines = Bank(spark, input_dir).table("trans_lines")
    valid, invalid = run_concurrently(
        spark,
        partial(
            outputs.table, "delivered_transactions", parse_valid_transactions(lines)
        ),
        partial(outputs.table, "rejected_lines", get_invalid_lines(lines)),
    )
    return valid.selectExpr("line_id", "true AS valid", *LEDGER_FIELDS).unionByName(
        invalid.selectExpr("line_id", "false AS valid"), allowMissingColumns=True
    )


def validate_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the ledger, loan and card rows that fail each data quality check the feature jobs rely on."""
    bank = Bank(spark, input_dir)
    ledger = bank.ledger()
    disp = bank.disp()
    cards = bank.table("card_dev")
    return union_all(
        [
            check_ledger(ledger),
            check_loans(bank.loans(), ledger, disp),
            check_cards(cards, disp),
        ]
    )


def ledger_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: Iterable[DataFrame] | None = None,
) -> DataFrame:
    """Upsert batches of raw lines into the stored ledger, inserting new transactions and replacing corrected ones.

    The first run stores the initial ledger. Without ``deliveries``, the ``trans_lines`` input is used as one batch.
    """
    bank = Bank(spark, input_dir)
    store = LedgerStore(spark, Outputs(spark, output_dir).folder)
    store.open_with(bank.ledger())
    for batch in [bank.table("trans_lines")] if deliveries is None else deliveries:
        store.merge(batch)
    return store.read()


def refresh_account_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: Iterable[DataFrame] | None = None,
) -> DataFrame:
    """Upsert each batch into the stored ledger and recompute the features of the affected accounts."""
    bank = Bank(spark, input_dir)
    store = LedgerStore(spark, Outputs(spark, output_dir).folder)
    store.open_with(bank.ledger())
    store.refresh_features()
    for batch in [bank.table("trans_lines")] if deliveries is None else deliveries:
        store.merge(batch)
        store.refresh_features()
    return store.features.read()


def _configure_count_partitions(
    session: SparkSession, tables: Iterable[DataFrame]
) -> None:
    """Size input and shuffle partitions in ``session`` so that larger tables get more tasks, not larger ones."""
    session.conf.set("spark.sql.files.maxPartitionBytes", COUNTED_BYTES_PER_TASK)
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", COUNTED_BYTES_PER_TASK
    )
    num_partitions = sum(df.rdd.getNumPartitions() for df in tables)
    session.conf.set(
        "spark.sql.shuffle.partitions", max(num_partitions, parallelism(session))
    )
