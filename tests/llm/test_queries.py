"""Tests for the corpus queries and pipeline, using the supplied tables and synthetic data."""

import hashlib
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from creditloom.llm import queries, queries_sql
from creditloom.runtime import materialize, create_local_df
from creditloom.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMNS,
    bag,
    junk,
    make_edge_case_rows,
    prose,
    table,
)

NATIVE_QUERIES = [queries.personal_data, queries.benchmark_overlaps, queries.source_mix]
SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.shared_lines: queries_sql.LINE_DEDUP_SQL,
}


def stored(table_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{table_dir}/{name}.parquet").to_pylist()
    ]


def digest(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("tables")
    benchmark_df = create_local_df(
        spark, [(1, prose(500, 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{table_dir}/benchmark.parquet")
    return str(table_dir)


def test_deduplicated_text_digests_match_brute_force(spark, small):
    docs = stored(small, "documents")
    assert bag(queries.repeated_passages(spark, small)) == bag(
        (doc_id, n_bytes, n_bytes - len(deduped), len(spans), digest(deduped))
        for doc_id, n_bytes, spans, deduped in brute_force.remove_repeated_spans(docs)
    )
    assert bag(queries.shared_lines(spark, small)) == bag(
        (doc_id, n_lines, len(dropped), digest(deduped.encode()))
        for doc_id, n_lines, dropped, deduped in brute_force.remove_shared_lines(docs)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small, tmp_path, query):
    table(spark, make_edge_case_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    for table_dir in (small, str(tmp_path)):
        assert_same_rows(
            query(spark, table_dir), run_sql(SQL_BY_QUERY[query], table_dir)
        )


def test_fingerprints_are_unsigned_hexadecimal(spark, small):
    expected = [
        (row[0], f"{brute_force.simhash(row[1]) % 2**64:016x}")
        for row in stored(small, "documents")
    ]
    assert bag(queries.near_duplicates(spark, small).drop("component_id")) == bag(
        expected
    )


def test_high_confidence_pii_counts_and_digest_match_brute_force(spark, small):
    expected = []
    for doc_id, text, *_ in stored(small, "documents"):
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in brute_force.find_high_confidence_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append((doc_id, *counts, digest(",".join(spans).encode())))
    assert bag(queries.personal_data(spark, small).drop("spans")) == bag(expected)


def test_detects_licences_and_benchmark_contamination(spark, data_dir):
    table_dir = f"{data_dir}/sf0.01"
    docs = stored(table_dir, "documents")
    items = stored(table_dir, "benchmark")
    licensed_df = (
        queries.licence_scan(spark, table_dir)
        .where("licence != 'unknown'")
        .select("doc_id")
    )
    assert bag(licensed_df) == bag(
        row[:1] for row in docs if re.search("(?i)license|rights reserved", row[1])
    )
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, table_dir)
        .where("contaminated")
        .collect()
    }
    verbatim_ids = {row[0] for row in docs if any(item in row[1] for _, item in items)}
    assert verbatim_ids and verbatim_ids <= contaminated_ids
    assert all(
        brute_force.find_contamination_offsets(row[1], dict(items).values())
        for row in docs
        if row[0] in contaminated_ids - verbatim_ids
    )


@pytest.mark.parametrize(
    "query, column, fold",
    [(queries.quality_scores, 1, (5, 0)), (queries.toxicity_scores, 2, (4, 2))],
)
def test_held_out_accuracy(spark, data_dir, query, column, fold):
    true_labels = {row[0]: row[column] for row in stored(f"{data_dir}/sf0.1", "labels")}
    rows = query(spark, f"{data_dir}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.88 * len(predictions)


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small, tmp_path, query, folds, fold
):
    held_out = f"crc32(string(doc_id)) % {folds} = {fold}"
    flipped = (
        f"IF({held_out}, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    )
    read_table(spark, small, "labels").selectExpr("doc_id", *flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, small, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert bag(query(spark, str(tmp_path))) == bag(query(spark, small))


def test_quality_verdicts_match_reference_metrics_and_labels(spark, data_dir):
    table_dir = f"{data_dir}/sf0.01"
    rows = queries.quality_verdicts(spark, table_dir).collect()
    true_labels = {row[0]: row[1] for row in stored(table_dir, "labels")}
    expected = [
        (row[0], *brute_force.compute_base_metrics(row[1]))
        for row in stored(table_dir, "documents")
    ]
    assert bag(row[:7] for row in rows) == bag(expected)
    assert all(
        row.kept == (not row.base_failed and row.content_share >= 0.5) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.kept
            for row in rows
            if true_labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert predictions.count(label) > 0.98 * len(predictions)


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_contain_no_python_operators(spark, small, query):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    query(spark, small).collect()
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in range(start_id, run_marker_query())
    ]
    assert sum("documents.parquet" in plan for plan in plans) >= 1 and len(plans) > 2
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_readme_example_runs(spark, small, capsys):
    tables = {
        "docs": read_table(spark, small, "documents"),
        "benchmark": read_table(spark, small, "benchmark"),
    }
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], tables)
    assert re.search("item_ids.*n_lines", capsys.readouterr().out, re.DOTALL)


def test_each_pipeline_stage_removes_its_target_documents(spark, benchmark_dir):
    footer = "A footer that two documents share."
    long_text = prose(3, 3_000).replace("\n", " ")
    texts = [
        f"{prose(0)}\n{footer}",
        junk(1),
        f"{prose(2)}\n{footer}",
        long_text,
        f"{long_text} More.",
    ]
    texts.append(f"{prose(5)} {prose(500, 30)}")
    table(spark, enumerate(texts)).write.parquet(f"{benchmark_dir}/documents.parquet")
    mix_df = corpus_pipeline.run(spark, benchmark_dir)
    expected = {0: texts[0], 2: prose(2), 3: long_text}
    rows = sorted(mix_df.collect())
    assert [row.doc_id for row in rows] == list(expected)
    assert all(expected[row.doc_id].startswith(row.text) for row in rows)
    # Quotas are counted in whole blocks, so the last few words of a source may be truncated.
    assert sum(row.n_words for row in rows) == pytest.approx(
        len(" ".join(expected.values()).split()), rel=0.005
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_tables(
    spark, benchmark_dir, odd_docs, no_docs, name, stage
):
    result = materialize(stage(spark, odd_docs, benchmark_dir))
    assert {0, 30, None} <= {row.doc_id for row in result.select("doc_id").collect()}
    if name != "source_mixing":
        assert result.columns[: len(odd_docs.columns)] == odd_docs.columns
        assert bag(result.select(COLLIDING_COLUMNS).distinct()) == bag(
            [COLLIDING_COLUMNS]
        )
    empty_result = materialize(stage(spark, no_docs, benchmark_dir))
    assert empty_result.dtypes == result.dtypes and not empty_result.count()
