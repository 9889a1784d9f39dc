import random
from collections import Counter

import pytest

from creditloom.llm.mixing import apportion, cyclic_weights, apply_mix_plan, plan_mix
from creditloom.runtime import checkpoint, create_local_df
from tests.llm import brute_force
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table


def assert_meets_targets(plan, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_capped_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    assert bag((row.doc_id, row.size) for row in plan) == bag(
        (row[0], len(brute_force.words(row[1]))) for row in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert dict(sampled_counts) == pytest.approx(targets, rel=0.01, abs=1)


def test_apportion_matches_highest_quotient_reference(spark):
    rng = random.Random(0)
    cases = [
        ([53_000, 24_000, 23_000], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([1], 0),
        ([10**9, *[1] * 9], 5),
    ]
    cases += [
        ([rng.randrange(30) for _ in range(rng.randint(1, 12))], rng.randrange(90))
        for _ in range(60)
    ]
    rows = [
        (n, party, n_votes, total_seats)
        for n, (votes, total_seats) in enumerate(cases)
        for party, n_votes in enumerate(votes)
    ]
    seats_df = apportion(
        create_local_df(spark, rows, "n int, party int, votes bigint, house int"),
        ["n"],
        "party",
    )
    expected = [
        n_seats
        for case in cases
        for n_seats in brute_force.apportion_by_highest_quotient(*case)
    ]
    assert [row.seats for row in sorted(seats_df.collect())] == expected


def test_handles_edge_case_rows(odd_docs):
    assert_meets_targets(
        plan_mix(odd_docs, cyclic_weights(odd_docs)).collect(), make_edge_case_rows()
    )


def test_sharded_plan_with_duplicates_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (doc_id, prose(doc_id, doc_id % 50), f"s{min(doc_id % 9, 4)}")
        for doc_id in range(400)
    ]
    rows += [(7, prose(7, 9), "s1")] * 700

    def collect_plan(docs, **options):
        return plan_mix(
            docs, cyclic_weights(docs), block_words=8, shard_blocks=100, **options
        ).collect()

    plan = collect_plan(table(spark, rows))
    assert_meets_targets(plan, rows)
    assert len({row.shard for row in plan if (row.doc_id, row.source) == (7, "s1")}) > 1
    assert (
        bag(plan)
        == bag(collect_plan(table(spark, rows[::-1], 5)))
        != bag(collect_plan(table(spark, rows), seed=1))
    )


def test_mix_matches_planned_word_counts_and_excludes_unweighted_sources(spark):
    texts = {doc_id: prose(doc_id, 300) for doc_id in range(30)}
    docs = table(
        spark, [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    )
    plan = checkpoint(
        plan_mix(
            docs,
            create_local_df(
                spark, [("a", 4.0), ("b", 1.0)], "source string, weight double"
            ),
        )
    )
    sampled_counts = Counter()
    for row in apply_mix_plan(docs, plan).collect():
        assert (
            row.text in texts[row.doc_id]
            and len(row.text.split()) == row.n_words
            and row.source != "c"
        )
        sampled_counts[row.doc_id] += row.n_words
    assert sampled_counts == Counter(dict(plan.select("doc_id", "taken").collect()))
    assert sampled_counts.total() == pytest.approx(9_000, rel=0.01)


def test_tiny_source_gets_one_partial_block_and_other_sources_keep_full_blocks(spark):
    rows = [(n, prose(n, 7 * n), "ab"[n % 2]) for n in range(1, 60)] + [
        (99, prose(99), "tiny")
    ]
    weights = {"a": 3.0, "b": 2.0, "tiny": 0.002}
    weights_df = create_local_df(spark, weights.items(), "source string, weight double")
    plan = plan_mix(table(spark, rows), weights_df, block_words=100).selectExpr(
        "*", "xxhash64(42, row_key, 0L) AS draw"
    )
    sorted_rows = sorted(plan.collect(), key=lambda row: row.draw)
    assert {row.shard for row in sorted_rows} == {0}

    for source, weight in weights.items():
        source_rows = [row for row in sorted_rows if row.source == source]
        words = [
            (row.doc_id, position)
            for row in source_rows
            for position in range(row.size)
        ]
        epochs, remainder = divmod(
            round(
                sum(row.size for row in sorted_rows) * weight / sum(weights.values())
            ),
            len(words),
        )
        block_hashes = (
            spark.range(len(words) // 100)
            .selectExpr(f"xxhash64(42, '{source}', 0L, id)", "id")
            .collect()
        )
        block_ids = [
            *(block_id for _, block_id in sorted(block_hashes)),
            len(words) // 100,
        ]
        sampled = [
            word
            for block_id in block_ids
            for word in words[100 * block_id : 100 * block_id + 100]
        ][:remainder]
        assert bag(
            (row.doc_id, position)
            for row in source_rows
            for excerpt in row.excerpts
            for position in range(*excerpt)
        ) == bag(sampled)
        extra_counts = Counter(doc_id for doc_id, _ in sampled)
        assert [row.taken for row in source_rows] == [
            epochs * row.size + extra_counts[row.doc_id] for row in source_rows
        ]


def test_handles_empty_table_and_blank_texts(spark, no_docs):
    assert not bag(plan_mix(no_docs, cyclic_weights(no_docs)))
    blank_docs = table(spark, [(1, None), (2, " ")])
    assert bag(
        plan_mix(blank_docs, cyclic_weights(blank_docs)).select("target", "taken")
    ) == bag([(0.0, 0)] * 2)
