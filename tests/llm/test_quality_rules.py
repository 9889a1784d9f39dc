from itertools import pairwise, product

import numpy as np
import pytest

from creditloom.llm.crf import UNLABELLED, ChainCrf, _forward_backward
from creditloom.llm.quality_rules import QualityRules
from tests.llm import brute_force
from tests.llm.made_up_corpus import bag, junk, make_edge_case_rows, prose, table

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module", params=["mixed corpus", "clean corpus", "no corpus"])
def rules(request, spark):
    texts = {
        "mixed corpus": [*map(prose, range(80)), *map(junk, range(20))],
        "clean corpus": map(prose, range(80)),
    }
    return QualityRules.fit(table(spark, enumerate(texts.get(request.param, []))))


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(45, 3))
    bounds, expected = np.cumsum(range(10)), []
    for scores in np.split(features @ crf.weights, bounds[1:-1]):
        paths = product([0, 1], repeat=len(scores))
        expected += max(
            paths,
            key=lambda path: scores @ path
            + sum(crf.transitions[step] for step in pairwise(path)),
        )
    assert crf.decode(features, bounds).tolist() == expected


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    potentials = rng.lognormal(size=(2, 11))
    edge_potentials = rng.lognormal(size=(2, 2))
    is_linked = np.arange(10) != 6
    total_weight = 0
    positive_weights = np.zeros(11)
    pair_weights = np.zeros((2, 2))
    for path in map(np.array, product([0, 1], repeat=11)):
        steps = path[:-1][is_linked], path[1:][is_linked]
        weight = potentials[path, range(11)].prod() * edge_potentials[steps].prod()
        total_weight = total_weight + weight
        positive_weights = positive_weights + weight * path
        np.add.at(pair_weights, steps, weight)
    reference = (
        np.log(total_weight),
        positive_weights / total_weight,
        pair_weights / total_weight,
    )
    for actual, expected in zip(
        _forward_backward(potentials, edge_potentials, is_linked), reference
    ):
        assert actual == pytest.approx(expected)
    *_, transitions = _forward_backward(
        rng.lognormal(size=(2, 5_000)), edge_potentials, np.ones(4_999, bool)
    )
    assert transitions.sum() == pytest.approx(4_999)


def test_crf_trained_on_partial_labels_beats_per_item_baseline():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(4_000) < 0.05) % 2
    features = np.column_stack([labels + rng.normal(0, 0.7, 4_000), np.ones(4_000)])
    bounds = np.arange(0, 2_001, 50)
    crf = ChainCrf.fit(
        features[:2_000],
        np.where(rng.random(2_000) < 0.4, UNLABELLED, labels[:2_000]),
        bounds,
        0.1,
    )
    baseline_accuracy = ((features[2_000:, 0] > 0.5) == labels[2_000:]).mean()
    assert (
        (crf.decode(features[2_000:], bounds) == labels[2_000:]).mean()
        > 0.9
        > 0.8
        > baseline_accuracy
    )


def test_base_metrics_match_brute_force(spark, odd_docs):
    rng = np.random.default_rng(0)
    fragments = ["a ", "b ", "\n", "é|"]
    rows = [
        (n, "".join(rng.choice(fragments, rng.integers(60), p=[0.6, 0.2, 0.1, 0.1])))
        for n in range(300)
    ]
    rules = QualityRules.fit(odd_docs)
    for docs, input_rows in (
        (odd_docs, make_edge_case_rows()),
        (table(spark, rows), rows),
    ):
        assert bag(rules.judge(docs).select(BASE_COLUMNS)) == bag(
            [(row[0], *brute_force.compute_base_metrics(row[1])) for row in input_rows]
        )


def test_filters_documents_by_content_share(spark, rules):
    before = prose(201, 15).replace("\n", " ")
    after = prose(202, 30).replace("\n", " ")
    with_boilerplate = "\n".join([junk(200, 8), before, "Yes.", after, junk(201, 8)])
    good = [with_boilerplate, prose(203), prose(204).replace(".", "").lower()]
    bad = [
        *map(junk, range(204, 208)),
        f"{prose(208, 20)}\n{junk(208)}",
        "Too short.",
        f"{prose(209)}\n" * 2,
        None,
    ]
    rows = sorted(rules.judge(table(spark, enumerate(good + bad))).collect())
    assert [row.kept for row in rows] == [True] * len(good) + [False] * len(bad)
    assert rows[0].is_content == [False, True, True, True, False]


def test_drops_page_of_notices_but_keeps_article_about_cookies(spark, rules):
    notices = [
        "We use cookies to improve your experience on our website.",
        "Sign up to our newsletter for the latest news and offers.",
        "Copyright 2024 Acme Widgets Ltd, all rights reserved.",
        "By using this site you accept our privacy policy and terms of use.",
    ]
    article = [
        "Cream the butter with the sugar, then fold in the flour and a pinch of salt.",
        "Bake the cookies for twelve minutes, until their edges turn a light brown.",
        "We like them best on the second day, when they have softened in the tin.",
    ]
    rows = sorted(
        rules.judge(
            table(spark, enumerate(map("\n".join, [notices, article + notices[:1]])))
        ).collect()
    )
    assert [row.kept for row in rows] == [False, True]


def test_common_footer_is_boilerplate_but_near_duplicates_are_not(spark):
    footer = "Brought to readers by the harbour guild of lantern makers since long ago."
    with_footer = [f"{prose(n)}\n{footer}" for n in range(40)]
    near_duplicates = [f"{prose(500, 90)}\n{prose(n, 7)}" for n in range(40)]
    docs = table(
        spark, enumerate([*with_footer, *near_duplicates, *map(prose, range(100, 200))])
    )
    rows = sorted(QualityRules.fit(docs, common_from=10).judge(docs).collect())
    assert all(row.kept for row in rows)
    assert [row.is_content.count(False) for row in rows] == [1] * 40 + [0] * 140


def test_empty_table(no_docs):
    assert not bag(QualityRules.fit(no_docs).judge(no_docs))
