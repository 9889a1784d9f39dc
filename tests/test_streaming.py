"""Tests that streams and deliveries produce the same tables regardless of batching, ordering, replays or restarts."""

import shutil

import pytest

from creditloom.plans import features_sql, ingest, ingest_sql, scoring, streams
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.ledger_lines import get_invalid_lines
from creditloom.sources.tables import SCHEMAS, read_table
from creditloom.streaming.deliveries import LedgerStore
from creditloom.streaming.live_tables import live_monthly_cash_flow
from tests.comparing import assert_same_rows, run_sql
from tests.made_up_bank import (
    make_transaction,
    generate_edge_case_tables,
    write_bank,
    write_table,
)

OFFER_COLUMNS = "account_id, date_diff, amount_loan, duration, disp"


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure_after_next_merge(patch, table_name=""):
    """Let the next merge into the table complete, then fail before the job can record its progress."""
    original_merge = KeyedTable.merge

    def merge_then_fail(table, *args, **kwargs):
        original_merge(table, *args, **kwargs)
        if table.path.endswith(table_name):
            raise Stopped

    patch.setattr(KeyedTable, "merge", merge_then_fail)


@pytest.fixture
def arrive(tmp_path):
    """Return a generator function that writes one table in three batches, yielding the dataset path after each."""

    def write_in_batches(name):
        tables = generate_edge_case_tables(accounts=90)
        for static_table in tables.keys() - {name}:
            write_table(
                tmp_path / "bank" / f"{static_table}.parquet",
                static_table,
                tables[static_table],
            )
        for part in (2, 0, 1):
            write_table(
                tmp_path / "bank" / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables[name][part::3],
            )
            yield str(tmp_path / "bank")

    return write_in_batches


def run_with_restart(spark, job, input_dirs, output_dir):
    """Yield the input path and job result after each batch, failing and restarting the job on the second."""
    for batch, input_dir in enumerate(input_dirs):
        if batch == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                Exception, match="Stopped"
            ):
                inject_failure_after_next_merge(patch)
                job(spark, input_dir, output_dir)
        yield input_dir, job(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_account_features, features_sql.ACCOUNT_FEATURES),
        (streams.stream_monthly_cash_flow, features_sql.MONTHLY_CASH_FLOW_DEDUPLICATED),
        (
            streams.stream_loan_offers,
            f"SELECT {OFFER_COLUMNS} FROM ({features_sql.LOAN_OFFERS})",
        ),
    ],
    ids=["features", "cash_flow", "offers"],
)
def test_stored_table_is_current_after_every_batch(spark, arrive, tmp_path, job, sql):
    for input_dir, result_df in run_with_restart(
        spark, job, arrive("trans_dev"), str(tmp_path / "out")
    ):
        assert_same_rows(result_df, run_sql(sql, input_dir))


def test_ingest_keeps_latest_line_and_rejects_invalid_lines_exactly_once(
    spark, arrive, tmp_path
):
    runs = run_with_restart(
        spark,
        streams.stream_ledger_ingest,
        arrive("trans_lines"),
        str(tmp_path / "out"),
    )
    for input_dir, result_df in runs:
        assert_same_rows(result_df, run_sql(ingest_sql.LATEST_LINES, input_dir))
        rejected_df = KeyedTable(
            spark, str(tmp_path / "out/live_rejected_lines"), ["line_id"]
        ).changes_since(-1)
        assert_same_rows(
            rejected_df, get_invalid_lines(read_table(spark, input_dir, "trans_lines"))
        )


def test_streaming_scores_match_batch_scores_and_reuse_saved_model(
    spark, arrive, tmp_path
):
    runs = run_with_restart(
        spark,
        streams.stream_application_scores,
        arrive("trans_comp"),
        str(tmp_path / "out"),
    )
    for input_dir, result_df in runs:
        assert_same_rows(
            result_df.select("loan_id", "c", "p_default"),
            scoring.score_applications(spark, input_dir),
        )
    write_table(tmp_path / "bank/loan_dev.parquet", "loan_dev", [])
    write_table(
        tmp_path / "bank/trans_comp.parquet/late.parquet",
        "trans_comp",
        generate_edge_case_tables(accounts=90)["trans_comp"],
    )
    assert (
        streams.stream_application_scores(spark, input_dir, str(tmp_path / "out"))
        .filter("p_default IS NULL")
        .count()
        == 0
    )


def test_offer_is_deleted_when_account_no_longer_qualifies(spark, tmp_path):
    input_dir = write_bank(tmp_path / "bank")
    landing_dir = tmp_path / "landing"
    qualifying_rows = [make_transaction(n, 1, 990101 + n % 2 * 200) for n in range(12)]
    for name, rows, expected_count in [
        ("steady", qualifying_rows, 1),
        ("overdrawn", [make_transaction(99, 1, 990302, balance=-90_000)], 0),
    ]:
        write_table(landing_dir / f"{name}.parquet", "trans_dev", rows)
        stream_df = spark.readStream.schema(SCHEMAS["trans_dev"]).parquet(
            str(landing_dir)
        )
        assert (
            streams.stream_loan_offers(
                spark, input_dir, str(tmp_path / "out"), stream_df
            ).count()
            == expected_count
        )


def test_deduplicates_across_many_batches(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "2"})
    for batch in range(18):
        rows = [
            make_transaction(0, 1, 990101),
            make_transaction(50 * batch + 1, 1, 990101),
        ]
        write_table(tmp_path / "landing" / f"{batch}.parquet", "trans_dev", rows)
    reader = spark.readStream.schema(SCHEMAS["trans_dev"]).option(
        "maxFilesPerTrigger", 1
    )
    live_table = live_monthly_cash_flow(
        reader.parquet(str(tmp_path / "landing")), str(tmp_path / "out")
    )
    (month,) = live_table.catch_up().collect()
    assert month.transactions == month.income / 100 == 19
    assert live_table.table.superseded()


def test_deliveries_can_be_reordered_replayed_and_interrupted(spark, tmp_path):
    input_dir = write_bank(tmp_path / "bank", **generate_edge_case_tables(accounts=90))
    output_dir = str(tmp_path / "out")
    lines_df = read_table(spark, input_dir, "trans_lines")
    early_df = lines_df.filter("line_id < 200")
    late_df = lines_df.filter("line_id >= 200")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_failure_after_next_merge(patch, "ledger")
        ingest.refresh_account_features(spark, input_dir, output_dir, [late_df])

    features_df = ingest.refresh_account_features(
        spark, input_dir, output_dir, [late_df, early_df, early_df]
    )
    assert_same_rows(
        features_df, run_sql(ingest_sql.MERGED_ACCOUNT_FEATURES, input_dir)
    )
    assert_same_rows(
        ingest.ledger_upsert(spark, input_dir, output_dir),
        run_sql(ingest_sql.LEDGER_UPSERT, input_dir),
    )
    assert_same_rows(
        LedgerStore(spark, output_dir).rejected_lines.read(),
        get_invalid_lines(lines_df),
    )


def test_reassigning_transaction_updates_only_old_and_new_accounts(spark, tmp_path):
    ledger = [make_transaction(1, 10, 990101), make_transaction(2, 30, 990101)]
    lines = [(1, "week.csv", 1, "1;20;990101;credit;;5;5;;;")]
    input_dir = write_bank(tmp_path, trans_dev=ledger, trans_lines=lines)
    features_df = ingest.refresh_account_features(spark, input_dir, f"{tmp_path}/out")
    assert dict(features_df.select("account_id", "balance_mean").collect()) == {
        20: 5,
        30: 100,
    }
    changes_df = LedgerStore(spark, f"{tmp_path}/out").features.changes_since(0)
    assert {row.account_id for row in changes_df.collect()} == {10, 20}


def test_small_delivery_avoids_full_ledger_scan(
    spark, rows_scanned, monkeypatch, tmp_path
):
    monkeypatch.setattr("creditloom.sources.keyed_table.ROWS_PER_RANGE", 100)
    lines = [
        (1, "week.csv", 1, "3;20;990101;credit;;5;5;;;"),
        (2, "week.csv", 2, "9999;90;990101;credit;;5;5;;;"),
    ]
    input_dir = write_bank(
        tmp_path,
        trans_dev=[make_transaction(n, n % 100, 990101) for n in range(6_000)],
        trans_lines=lines,
    )
    ingest.refresh_account_features(spark, input_dir, f"{tmp_path}/out", deliveries=[])
    assert (
        0
        < rows_scanned(
            lambda: ingest.refresh_account_features(
                spark, input_dir, f"{tmp_path}/out"
            ),
            "/rows/",
        )
        <= 1_200
    )


def test_features_are_rebuilt_when_unprocessed_delivery_has_expired(spark, tmp_path):
    input_dir = write_bank(tmp_path / "bank", **generate_edge_case_tables(accounts=90))
    output_dir = str(tmp_path / "out")
    ingest.refresh_account_features(spark, input_dir, output_dir, deliveries=[])
    store = LedgerStore(spark, output_dir)
    lines_df = read_table(spark, input_dir, "trans_lines")
    store.merge(lines_df.filter("line_id < 200"))
    store.merge(lines_df.filter("line_id >= 200"))
    (expired_path,) = (
        path for path in store.transactions.superseded() if "/batch=" in path
    )
    shutil.rmtree(expired_path)
    store.refresh_features()
    assert_same_rows(
        store.features.read(), run_sql(ingest_sql.MERGED_ACCOUNT_FEATURES, input_dir)
    )
