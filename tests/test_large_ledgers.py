"""Check that jobs over the full ledger minimise shuffles, scans and memory use."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from creditloom.operators import joins
from creditloom.plans import ingest, transaction_model
from creditloom.runtime import create_local_df
from creditloom.sources.keyed_table import KeyedTable
from tests.comparing import assert_same_rows
from tests.made_up_bank import make_transaction, write_bank


@pytest.fixture
def written_by(spark, settings, monkeypatch, tmp_path):
    """Return a function that runs a job on a small synthetic ledger with one correction.

    The function returns the job's row count and the physical plan of each table it writes.
    """
    raw_lines = [(1, "week.csv", 1, "3;20;990101;credit;;5;5;;;")]
    ledger = [make_transaction(n % 200, n % 10, 990101) for n in range(300)]
    input_dir = write_bank(tmp_path, trans_dev=ledger, trans_lines=raw_lines)
    plans = {}
    write = KeyedTable._write

    def capture_plan_and_write(table, df, name, *partitioning):
        # Tables are written concurrently, so plans printed to stdout would interleave.
        plans[f"{table.path.rsplit('/')[-1]}/{name}"] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        write(table, df, name, *partitioning)

    monkeypatch.setattr(KeyedTable, "_write", capture_plan_and_write)
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    return lambda job: (job(spark, input_dir, f"{tmp_path}/out").count(), plans)


def test_ledger_is_shuffled_once_on_create_and_not_on_merge(written_by):
    row_count, plans = written_by(ingest.ledger_upsert)
    assert row_count == 200
    assert plans["ledger/rows/version=0"].count(" Exchange ") == 1
    assert "SortMergeJoin" not in plans["ledger/rows/version=1"]


def test_create_deduplicates_heavily_skewed_key(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("creditloom.sources.keyed_table.ROWS_PER_RANGE", 100)
    monkeypatch.setattr("creditloom.sources.keyed_table.MOST_ROWS_PER_TASK", 70)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.create(
        spark.range(1_000).selectExpr("IF(id < 400, 5, id % 500) AS key"),
        drop_copies=True,
    )
    assert sorted(key for (key,) in table.read().collect()) == list(range(500))


def test_deduplication_adds_little_memory_overhead(spark, task_memory, tmp_path):
    df = spark.range(20_000).selectExpr("id AS key", "string(id) AS text")
    plain_table, deduped_table = (
        KeyedTable(spark, f"{tmp_path}/{name}", ["key"])
        for name in ("plain", "without_copies")
    )
    baseline_memory = task_memory(lambda: plain_table.create(df))
    assert (
        task_memory(lambda: deduped_table.create(df, drop_copies=True))
        < 1.5 * baseline_memory
    )


def test_deduplication_compares_all_columns(spark, tmp_path):
    rows = [(1, "a"), (1, "A"), (1, ""), (1, None), (2, None), (2, "a")]
    table = KeyedTable(spark, str(tmp_path), ["key"])
    schema = "key int, text string"
    for batch_id, expected in enumerate([rows, rows[2:], []]):
        table.create(
            create_local_df(spark, expected * 3, schema), batch_id, drop_copies=True
        )
        assert Counter(map(tuple, table.read().collect())) == Counter(expected)


def test_merge_does_not_buffer_unchanged_rows(spark, task_memory, tmp_path):
    def measure_merge_memory(num_rows):
        df = spark.range(num_rows).selectExpr("id AS key", "repeat('x', 4000) AS text")
        table = KeyedTable(spark, f"{tmp_path}/{num_rows}", ["key"])
        table.create(df)
        return task_memory(lambda: table.merge(1, df.filter("key = 3")))

    assert measure_merge_memory(50_000) < 1.5 * measure_merge_memory(10)


@pytest.mark.parametrize("broadcast_rows", [10, 1_000])
def test_merge_preserves_unmatched_rows_when_ranges_exceed_open_file_limit(
    spark, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr("creditloom.sources.keyed_table.ROWS_PER_RANGE", 20)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    unchanged_rows = [(1, None), (1, ""), *((key, "old") for key in range(1, 500, 2))]
    old_rows, new_rows = (
        [(key, text) for key in range(0, 500, 2)] for text in ("old", None)
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    schema = "key int, text string"
    table.create(create_local_df(spark, unchanged_rows + old_rows, schema))
    table.merge(1, create_local_df(spark, new_rows + new_rows, schema))
    assert Counter(map(tuple, table.read().collect())) == Counter(
        unchanged_rows + new_rows
    )


def test_merge_inherits_session_config_without_modifying_it(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "3m"})
    original_conf = spark.conf.getAll
    captured_confs = []
    write = KeyedTable._write

    def capture_conf_and_write(table, df, *args):
        captured_confs.append(
            (
                df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"),
                spark.conf.getAll,
            )
        )
        write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "_write", capture_conf_and_write)
    KeyedTable(spark, str(tmp_path), ["id"]).merge(0, spark.range(3))
    assert captured_confs == [("3m", original_conf)] * 2


@pytest.mark.parametrize("most_words", [1, 1_000])
def test_split_by_keys_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "MOST_WORDS", most_words)
    df = spark.range(-1_000, 1_000).selectExpr(
        "nullif(id DIV 2, 7) AS a", "id % 3 AS b", "id"
    )
    keys_df = spark.range(-700, 700, 7).selectExpr("int(id) AS a", "int(id % 3) AS b")
    for actual_df, join_type in zip(
        joins.split_by_keys(df, keys_df), ["left_semi", "left_anti"]
    ):
        assert_same_rows(actual_df, df.join(keys_df, ["a", "b"], join_type))


def test_histories_are_aggregated_before_join_with_changed_accounts(written_by):
    row_count, plans = written_by(ingest.refresh_account_features)
    assert row_count == 11
    assert "SortMergeJoin" not in plans["account_histories/rows/version=1"]
    assert "LeftSemi" not in plans["account_features/changes/batch=1"]


def test_transactions_are_joined_to_loans_only_once(spark, data_dir, rows_scanned):
    folder = f"{data_dir}/sf0.001"
    scanned = rows_scanned(
        lambda: transaction_model.train_on_transactions(spark, folder),
        "trans_dev.parquet",
    )
    assert 0 < scanned <= 3 * pq.read_metadata(f"{folder}/trans_dev.parquet").num_rows
