import csv
import random
import re
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from creditloom.plans import ingest, ledger
from creditloom.sources.bank_files import FILE_SCHEMAS
from creditloom.sources.delimited import read_csv, write_csv
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.ledger_lines import get_invalid_lines, parse_valid_transactions
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows, read_export, run_sql
from tests.made_up_bank import EDGE_CASE_TEXTS, generate_edge_case_tables, write_bank


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, line_end):
    texts = [*EDGE_CASE_TEXTS, "#hash", '"', "a\r\nb", "\\N"]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    write_csv(df, str(tmp_path / "texts"), separator=";", line_end=line_end)
    loaded_df = read_csv(
        spark, str(tmp_path / "texts"), df.schema, separator=";", written_by_spark=True
    )
    assert_same_rows(loaded_df, df.replace("", None))


def test_csv_without_multiline_values_is_split_into_partitions(
    spark, settings, tmp_path
):
    (tmp_path / "long.csv").write_text("n,text\n" + '1,"a,""b"""\n' * 2_000)
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    df = read_csv(spark, str(tmp_path / "long.csv"))
    assert df.rdd.getNumPartitions() > 1
    assert df.groupBy("n", "text").count().collect() == [(1, 'a,"b"', 2_000)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_partitioned_read_preserves_multiline_values_and_unescaped_quotes(
    spark, settings, tmp_path, line_end
):
    rng = random.Random(0)
    tokens = ["a", "é", ";", '"', "\n", "\r\n", " "]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 5, 5, 40, 900])))
        for _ in range(150)
    ]
    rows = [
        (n, rng.choice(['5" disk', "plain"]), text, rng.choice(['a"b', "c"]))
        for n, text in enumerate(texts)
    ]
    lines = [
        f'{n};{before};"{text.replace('"', '""')}";{after}'
        for n, before, text, after in rows
    ]
    (tmp_path / "one.csv").write_text(
        line_end.join(["n;a;b;c", *lines, "", ""]), encoding="utf-8", newline=""
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    loaded_df = read_csv(
        spark,
        str(tmp_path / "one.csv"),
        "n int, a string, b string, c string",
        separator=";",
    )
    assert sorted(loaded_df.collect()) == rows
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_read_csv_raises_on_malformed_row(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("n\n1\nseven\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "bad.csv"), "n int").collect()


def test_export_overwrites_only_its_own_output(spark, tmp_path):
    writer = Outputs(spark, str(tmp_path / "not" / "yet" / "there"))
    writer.export("kept", spark.range(2))
    writer.export("replaced", spark.range(100))
    assert writer.export("replaced", spark.range(3)).count() == 3
    assert len(read_export(tmp_path / "not/yet/there/kept")) == 2


def test_bank_files_load_as_typed_tables(spark, tmp_path):
    tables = generate_edge_case_tables(accounts=60)
    for name in FILE_SCHEMAS:
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            header = [f"any name {i} " for i in range(len(tables[name][0]))]
            csv.writer(file, delimiter=";").writerows([header, *tables[name]])
    counts_df = ingest.load_bank_files(spark, str(tmp_path), str(tmp_path / "loaded"))

    expected_dir = write_bank(tmp_path / "written", **tables)
    for name in FILE_SCHEMAS.keys() - {"district"}:
        expected_df = read_table(spark, expected_dir, name).replace("", None)
        assert_same_rows(read_table(spark, str(tmp_path / "loaded"), name), expected_df)
    district_df = read_table(spark, str(tmp_path / "loaded"), "district").select(
        "unemployment_95", "crimes_95"
    )
    assert set(district_df.collect()) == {
        (1.5, 12),
        (1.5, None),
        (None, 12),
        (None, None),
    }
    for table, column, *actual in counts_df.collect():
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        assert actual == [
            values[0].as_py()
            for values in run_sql(sql, str(tmp_path / "loaded")).columns
        ]


def test_load_requires_only_requested_extracts(spark, tmp_path):
    (tmp_path / "disp.csv").write_text("a;b;c;d\n1;2;3;OWNER\n")
    counts_df = ingest.load_bank_files(spark, str(tmp_path), tables=["disp"])
    assert {row.table_name for row in counts_df.collect()} == {"disp"}


def test_counts_include_duplicate_rows_and_distinguish_case_and_whitespace(
    spark, tmp_path
):
    (tmp_path / "disp.csv").write_text(
        "a;b;c;d\n1;2;;OWNER\n1;2;;OWNER\n;3;;owner\n4;3;; \n5;;;\n"
    )
    (tmp_path / "card_dev.csv").write_text("a;b;c;d\n")
    original_conf = spark.conf.getAll
    counts_df = ingest.load_bank_files(
        spark, str(tmp_path), tables=["disp", "card_dev"]
    )
    expected = {
        "disp_id": (5, 1, 3),
        "client_id": (5, 1, 2),
        "account_id": (5, 5, 0),
        "disp_type": (5, 1, 3),
    }
    assert {
        row.column_name: row[2:]
        for row in counts_df.collect()
        if row.table_name == "disp"
    } == expected
    assert [row[2:] for row in counts_df.collect() if row.table_name == "card_dev"] == [
        (0, 0, 0)
    ] * 4
    assert counts_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_task_memory_stays_bounded_when_counting_large_extract(
    spark, settings, task_memory, monkeypatch, tmp_path
):
    monkeypatch.setattr(ingest, "COUNTED_BYTES_PER_TASK", 2**19)
    settings(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )

    def measure_memory(n):
        (tmp_path / "disp.csv").write_text(
            "a;b;c;d\n" + "".join(f"{i};{i};{i};OWNER\n" for i in range(n))
        )
        results = []
        memory = task_memory(
            lambda: results.append(
                ingest.load_bank_files(spark, str(tmp_path), tables=["disp"])
            )
        )
        assert [row.distinct_values for row in results[0].collect()] == [n, n, n, 1]
        return memory

    assert measure_memory(1_000_000) < 1.2 * measure_memory(10)


def test_invalid_lines_are_rejected_with_reason(spark):
    # Synthetic lines; all but the first three are deliberately malformed.
    expected_reasons = {
        "trans_id;account_id\r": None,
        "\r": None,
        '7;;999999; "credit;;-0.5;12;;;\r': None,
        "7;1": "2 fields instead of 10",
        ";1;10101;credit;;1;1;;;": "missing trans_id",
        "7;1;2001-01-01;credit;;?;1;;;": "malformed trans_date",
        "7;1;10101;credit;;1234567890123;1;;;": "malformed amount",
        "7;1;10101;credit;;1;1.234;;;": "malformed balance",
        "7;1;10101;credit;;1;1;;;\r\r": "malformed other_account",
    }
    rows = [(n, "week.csv", n + 1, text) for n, text in enumerate(expected_reasons)]
    lines_df = spark.createDataFrame(rows, SCHEMAS["trans_lines"])
    rejected = dict(get_invalid_lines(lines_df).select("line_text", "reason").collect())
    assert rejected == {
        text: reason for text, reason in expected_reasons.items() if reason
    }
    (valid_row,) = parse_valid_transactions(lines_df).collect()
    assert valid_row == (
        7,
        None,
        999999,
        ' "credit',
        None,
        Decimal("-0.5"),
        12,
        None,
        None,
        None,
        2,
    )


def test_sorted_ledger_is_ordered_within_and_across_files(
    spark, settings, bank_dir, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_ids = (
        ledger.sorted_ledger(spark, bank_dir, str(tmp_path))
        .orderBy("row_no")
        .select("trans_id")
        .toArrow()
    )
    files = [
        pq.read_table(file)
        for file in sorted((tmp_path / "sorted_ledger.parquet").glob("*.parquet"))
    ]
    assert [
        value for file in files for value in file["trans_id"].to_pylist()
    ] == sorted_ids["trans_id"].to_pylist()
    assert (
        max(map(len, files)) < len(sorted_ids) / 2
        and "k_symbol" in files[0].column_names
    )


def test_what_if_export_is_partitioned_by_account_and_sorted_by_date(
    spark, bank_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr("creditloom.operators.ordering.FEWEST_ROWS_PER_SLICE", 100)
    exported_df = ledger.what_if_ledgers(spark, bank_dir, str(tmp_path))
    for account_id, row_count in (
        exported_df.groupBy("account_id").count().orderBy("count").collect()
    ):
        partition = read_export(tmp_path / "what_if_ledgers" / f"account={account_id}")
        assert (
            len(partition) == row_count
            and partition.epoch_seconds.fillna(float("inf")).is_monotonic_increasing
        )
        assert {"bank", "other_account", "trans_date"} <= set(partition.columns)
    account_df = ledger.read_what_if_ledger(spark, str(tmp_path), account_id)
    assert all(f"account={account_id}/" in file for file in account_df.inputFiles())
    assert_same_rows(
        account_df.select(exported_df.columns),
        exported_df.filter(exported_df.account_id == account_id),
    )


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: spark.createDataFrame(pairs, "key int, value int")

    def test_merge_inserts_updates_and_deletes(self, spark, rows, tmp_path):
        table, expected = KeyedTable(spark, str(tmp_path), ["key"]), {0: 0, 1: 0, 9: 0}
        table.create(rows(*expected.items()))
        for batch in range(1, 7):
            changes = {batch % 3: batch, (batch + 1) % 3: None}
            table.merge(batch, rows(*changes.items()), delete_where="value IS NULL")
            expected = {
                key: value
                for key, value in (expected | changes).items()
                if value is not None
            }
            assert sorted(
                KeyedTable(spark, str(tmp_path), ["key"]).read().collect()
            ) == sorted(expected.items())
        assert table.lookup(rows((0, 0), (1, 0), (5, 0)), before=7).collect() == [
            (0, 6)
        ]
        assert len(table.superseded()) == 5 + 5
        assert not any(
            folder in file
            for file in table.read().inputFiles()
            for folder in table.superseded()
        )

    def test_lookup_and_merge_prune_partitions_by_key(
        self, spark, rows, rows_scanned, monkeypatch, tmp_path, capsys
    ):
        monkeypatch.setattr("creditloom.sources.keyed_table.ROWS_PER_RANGE", 50)
        table = KeyedTable(spark, str(tmp_path), ["key"])
        changes_df = rows((3, 1), (998, 1))
        table.create(rows(*((key * 7 % 1_000, 0) for key in range(1_000))))
        assert len(list(tmp_path.glob("rows/version=0/key_range=*"))) >= 20
        table.lookup(changes_df, before=1).explain()
        assert re.search(r"PartitionFilters: \[[^]]*key_range", capsys.readouterr().out)
        assert 0 < rows_scanned(lambda: table.merge(1, changes_df), "/rows/") <= 100
        assert len(list(tmp_path.glob("rows/version=1/key_range=*"))) == 2
        table.merge(2, rows((2_000, 1), (-(2**31), 1)))
        assert dict(table.read().collect()) == dict.fromkeys(range(1_000), 0) | {
            3: 1,
            998: 1,
            2_000: 1,
            -(2**31): 1,
        }

    def test_emptied_ranges_stay_empty_and_superseded_folders_can_be_deleted(
        self, spark, rows, monkeypatch, tmp_path
    ):
        monkeypatch.setattr("creditloom.sources.keyed_table.ROWS_PER_RANGE", 1)
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.create(rows((0, 0), (10, 0), (20, 0), (30, 0)))
        table.merge(1, rows((10, None)), delete_where="value IS NULL")
        table.merge(2, rows())
        assert sorted(table.read().collect()) == [(0, 0), (20, 0), (30, 0)]
        table.create(rows((30, 3)), batch=3)
        for folder in table.superseded():
            shutil.rmtree(folder)
        assert table.read().collect() == [(30, 3)]

    def test_precedence_column_overrides_arrival_order(self, spark, rows, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["key"], precedence="value")
        for batch, value in enumerate([5, 9, 7]):
            table.merge(batch, rows((1, value), (1, value - 1)))
        assert table.read().collect() == [(1, 9)]

    def test_failed_batch_is_not_committed_and_retry_is_idempotent(
        self, spark, rows, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.create(rows((1, 1)))
        failing_expr = "IF(value = 0, raise_error('stopped'), value) AS value"
        with pytest.raises(Exception, match="stopped"):
            table.merge(1, rows((1, 2), (2, 0)).selectExpr("key", failing_expr))
        assert (table.last_batch(), table.read().collect()) == (0, [(1, 1)])
        for _ in range(2):
            table.merge(1, rows((1, 2)))
        assert table.read().collect() == [(1, 2)]

    def test_read_raises_before_first_batch(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            KeyedTable(spark, str(tmp_path), ["key"]).read()
