import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries, queries_sql
from creditloom.llm.search import TERM_PATTERN, SearchIndex
from creditloom.llm.signatures import (
    TermCounts,
    find_candidate_texts,
    build_signature_blocks,
    hash_terms,
)
from creditloom.runtime import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table


def terms(text):
    return Counter(re.findall(TERM_PATTERN, (text or "").encode().lower().decode()))


def brute_force_bm25(docs, items, k=10, k1=8, b=90):
    docs = [(row[0], terms(row[1])) for row in docs if terms(row[1])]
    n_docs = len(docs)
    n_tokens = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)

    def score_term(term, tf):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        length_norm = 100 - b + b * tf.total() * n_docs // n_tokens
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    for item_id, text in items:
        query_terms = terms(text)
        scores = [
            (
                doc_id,
                sum(score_term(term, tf) for term in query_terms.keys() & tf.keys()),
            )
            for doc_id, tf in docs
        ]
        ranked = sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(ranked[:k], 1) if hit[1]
        )


def make_query_df(spark, items):
    colliding_columns = (
        f"1 AS {name}" for name in ("query", "terms", "rank", "score", "doc_id")
    )
    return create_local_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", *colliding_columns
    )


def test_signatures_give_tight_upper_bounds_on_term_counts():
    texts = [prose(i, 3**i) for i in range(8)] + ["", "again " * 700]
    counts = TermCounts(pa.array(texts))
    query_terms = [*counts.vocabulary[:300].to_pylist(), "again"]
    true_counts = np.array(
        [[tf[term] for term in query_terms] for tf in map(terms, texts)]
    ).T
    hashes = hash_terms(pa.array(query_terms))
    upper_bounds = np.zeros_like(true_counts)
    for text_indices, bit_slices in build_signature_blocks(counts):
        for tier, (term_indices, flags) in enumerate(
            find_candidate_texts(bit_slices, len(text_indices), hashes)
        ):
            upper_bounds[np.ix_(term_indices, text_indices)] += (
                flags.astype(int) << tier
            )
    assert (upper_bounds >= true_counts).all() and (
        upper_bounds[true_counts == 0] > 0
    ).mean() < 0.01
    assert (
        upper_bounds[true_counts > 0] < 2 * true_counts[true_counts > 0]
    ).mean() > 0.98


@pytest.mark.parametrize(
    "options, broadcast", [({}, "10MB"), ({"k": 2, "k1": 12, "b": 100}, "-1")]
)
def test_edge_case_ranking_matches_brute_force(
    spark, odd_docs, settings, options, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    items = [
        (1, prose(1000, 70)),
        (2, prose(3)),
        (2, prose(3)),
        (None, prose(28).upper()),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "unheard"), (6, "WORD word_😀"), (7, prose(9, 200))]
    hits_df = SearchIndex.build(odd_docs).search(
        make_query_df(spark, items), terms_per_block=250, **options
    )
    assert bag(hits_df) == bag(
        brute_force_bm25(make_edge_case_rows(), items, **options)
    )


def test_frequent_terms_and_tied_scores_match_brute_force(spark):
    docs = [(i, prose(i, 20)) for i in range(300)]
    docs += [(1_000 - i, prose(5, 20)) for i in range(600)]
    docs += [
        (2_000 + repeats, "rare " * repeats + prose(repeats, 9))
        for repeats in range(1, 70)
    ] + [(None, prose(5, 20))]
    items = [
        (1, prose(5, 20)),
        (2, "rare"),
        (3, " ".join(text for _, text in docs[:300])),
    ]
    assert bag(
        SearchIndex.build(table(spark, docs)).search(make_query_df(spark, items))
    ) == bag(brute_force_bm25(docs, items))


def test_saved_index_batches_are_searched_as_one_corpus(spark, tmp_path):
    batches = {
        "first": make_edge_case_rows()[::2],
        "second": make_edge_case_rows()[1::2],
        "empty": [],
    }
    for name, rows in batches.items():
        SearchIndex.build(table(spark, rows)).save(f"{tmp_path}/{name}")
    items = [(1, prose(1000, 70)), (2, prose(3)), (3, prose(28))]
    for names in (batches, ["second"]):
        hits_df = SearchIndex.load(
            spark, *(f"{tmp_path}/{name}" for name in names)
        ).search(make_query_df(spark, items))
        assert bag(hits_df) == bag(
            brute_force_bm25([row for name in names for row in batches[name]], items)
        )

    (tmp_path / "stopped/entries").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="stopped"):
        SearchIndex.load(spark, f"{tmp_path}/first", f"{tmp_path}/stopped")


def test_empty_tables(spark, odd_docs, no_docs):
    assert not bag(SearchIndex.build(odd_docs).search(make_query_df(spark, [])))
    for docs in (no_docs, table(spark, [(1, None), (2, "...")])):
        assert not bag(
            SearchIndex.build(docs).search(make_query_df(spark, [(1, "word")]))
        )


def test_benchmark_search_matches_reference_sql_and_prunes_candidates(
    spark, data_dir, monkeypatch
):
    table_dir = f"{data_dir}/sf0.01"
    original_scored = SearchIndex._scored
    pair_counts = []

    def scored_spy(index, candidates, block):
        pair_counts.append(candidates.count())
        return original_scored(index, candidates, block)

    monkeypatch.setattr(SearchIndex, "_scored", scored_spy)
    assert_same_rows(
        queries.benchmark_search(spark, table_dir),
        run_sql(queries_sql.BENCHMARK_SEARCH_SQL, table_dir),
    )
    assert 0 < sum(pair_counts) < 0.1 * 40 * 1_000
