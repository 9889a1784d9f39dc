from itertools import combinations

import pytest

from creditloom.llm.decontamination import SpacedSeedMatcher
from creditloom.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("filter_words, broadcast", [(1_000_000, "10MB"), (2, "-1")])
def test_finds_every_overlap_within_two_substitutions(
    spark, settings, filter_words, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    window = prose(1, 13).split()
    long = prose(2, 30)
    short = prose(3, 8)
    tiny = prose(4, 5)
    items = [
        (1, " ".join(window)),
        (2, long),
        (9, long),
        (3, short),
        (4, tiny),
        (5, None),
        (None, prose(5, 20)),
    ]
    texts = [
        *(
            f"so {' '.join('other' if i in substituted else word for i, word in enumerate(window))} then"
            for substituted in [*combinations(range(13), 2), (0, 6, 12), (3, 4, 5)]
        ),
        *(
            f"{prose(6, 9)} {long.upper().replace(' ', ', ')}",
            long[40:],
            " ".join(long.split()[:10]),
        ),
        *(
            short,
            f"a {short} b",
            short.replace(short.split()[-1], "other"),
            tiny,
            prose(5, 20),
            prose(7),
            None,
        ),
    ]
    result_df = SpacedSeedMatcher(filter_words=filter_words).scan(
        table(spark, enumerate(texts)), benchmark(spark, items)
    )
    rows = sorted(result_df.collect())
    expected = [
        brute_force.find_contamination_offsets(text, [item for _, item in items])
        for text in texts
    ]
    assert [(row.starts, row.contaminated) for row in rows] == [
        (starts, bool(starts)) for starts in expected
    ]
    assert [row.item_ids for row in rows[77:]] == [
        [1],
        [],
        [],
        [2, 9],
        [2, 9],
        [],
        [3],
        [3],
        [3],
        [4],
        [],
        [],
        [],
    ]


def test_short_items_match_in_full_and_allow_one_substitution_from_seven_tokens(spark):
    # Synthetic items of 1 to 12 tokens, plus a synthetic question in a script written without spaces.
    words = {width: [f"w{width}x{i}" for i in range(width)] for width in range(1, 13)}
    items = [
        *((width, " ".join(item)) for width, item in words.items()),
        (13, "小猫每天早上喝几杯牛奶？"),
    ]
    cases = [(f"问题：{items[-1][1]}", [1], [13])]
    for width, item in words.items():
        cases += [(" ".join(item), [0], [width]), (" ".join(item[:-1]), [], [])]
        for substituted in [
            (),
            *combinations(range(width), 1),
            *combinations(range(width), 2),
        ]:
            text = f"so {' '.join('other' if i in substituted else word for i, word in enumerate(item))} then"
            cases.append(
                (text, [1], [width])
                if len(substituted) <= (width >= 7)
                else (text, [], [])
            )
    benchmark_df = benchmark(spark, [*items, (14, "?!"), (15, None)])
    rows = sorted(
        SpacedSeedMatcher()
        .scan(table(spark, enumerate(text for text, *_ in cases)), benchmark_df)
        .collect()
    )
    assert [(row.starts, row.item_ids) for row in rows] == [case[1:] for case in cases]
    assert bag(SpacedSeedMatcher.unindexed(benchmark_df)) == bag(
        [(14, "?!"), (15, None)]
    )


def test_common_phrases_are_reported_without_dropping_documents(spark):
    items = enumerate(
        [
            "in",
            "seldom",
            "at the end of the day",
            "who sank the purple ferry",
            prose(1, 20),
        ],
        1,
    )
    texts = [f"{prose(100 + n)} in at the end of the day" for n in range(30)]
    texts += [
        "Seldom seen.",
        *["Who sank the purple ferry?"] * 25,
        *(f"{n} {prose(1, 20)}" for n in range(25)),
    ]
    docs = table(spark, enumerate(texts))
    benchmark_df = benchmark(spark, items)
    assert sorted(
        row.doc_id
        for row in SpacedSeedMatcher().drop_contaminated(docs, benchmark_df).collect()
    ) == list(range(31))
    first = min(SpacedSeedMatcher().scan(docs, benchmark_df).collect())
    assert (first.contaminated, first.item_ids, first.matches) == (
        False,
        [1, 3],
        [(60, 1), (61, 6)],
    )


def test_handles_edge_case_rows(spark, odd_docs):
    passage = prose(1000, 70)
    result_df = (
        SpacedSeedMatcher()
        .scan(odd_docs, benchmark(spark, [(1, passage)]))
        .select("doc_id", "contaminated")
    )
    assert bag(result_df) == bag(
        [(doc_id, passage in (text or "")) for doc_id, text, _ in make_edge_case_rows()]
    )


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert SpacedSeedMatcher().scan(odd_docs, benchmark(spark, [])).filter(
        "NOT contaminated"
    ).count() == len(make_edge_case_rows())
    assert not bag(SpacedSeedMatcher().scan(no_docs, benchmark(spark, [(1, prose(1))])))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeedMatcher(masks=("111111",))
