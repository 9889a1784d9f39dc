import math
from collections import Counter
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm.fitting import sample_texts
from creditloom.llm.optimiser import ConvergenceError, log_loss, minimise
from creditloom.llm.quality import (
    AttentionPooling,
    QualityModel,
    initial_weights,
    passage_features,
)
from creditloom.llm.queries import DECISION_THRESHOLD
from creditloom.llm.toxicity import NGRAM_LENGTHS, ToxicityModel
from creditloom.runtime import create_local_df
from tests.llm.made_up_corpus import bag, junk, make_edge_case_rows, prose, table

# Synthetic stand-ins for toxic words.
INSULTS = ["snarkwit", "grumbox", "twerply"]


def labels(spark, pairs):
    return create_local_df(spark, pairs, "doc_id bigint, label int")


def test_attention_gradient_matches_finite_differences():
    passages, bounds = passage_features(pa.array([prose(1, 200), junk(2, 100), ""]))
    weights = initial_weights(0)
    targets = np.array([1, 0, 1])

    def loss(values):
        return log_loss(
            AttentionPooling(weights.refilled(values), passages, bounds).logits, targets
        )

    deltas = 1e-6 * np.eye(len(weights.flat()))
    numeric = [
        (loss(weights.flat() + delta)[0] - loss(weights.flat() - delta)[0]) / 2e-6
        for delta in deltas
    ]
    gradient = AttentionPooling(weights, passages, bounds).gradient(
        loss(weights.flat())[1]
    )
    assert gradient.flat() == pytest.approx(numeric, abs=1e-6)


def test_minimise_warns_when_step_limit_is_reached():
    def quadratic(point):
        return 1 + np.arange(1, 51) @ point**2, 2 * np.arange(1, 51) * point

    assert minimise(quadratic, np.ones(50)) == pytest.approx(np.zeros(50), abs=1e-3)
    with pytest.warns(ConvergenceError):
        minimise(quadratic, np.ones(50), most_steps=12)


def test_quality_scores_match_reference_implementation(spark):
    texts = [prose(1, 200), f"{prose(2)} {junk(2, 100)}", "One.", None, " "]
    weights = initial_weights(3)
    for text, row in zip(
        texts,
        sorted(QualityModel(weights).score(table(spark, enumerate(texts))).collect()),
    ):
        passages, _ = passage_features(pa.array([text or ""]))
        assert len(passages) == max(math.ceil(len((text or "").split()) / 48), 1)
        encoded = [
            np.tanh(passage @ weights.encoder + weights.encoder_bias)
            for passage in passages
        ]
        gated = [
            np.tanh(hidden @ weights.content) / (1 + np.exp(-hidden @ weights.gate))
            for hidden in encoded
        ]
        exp_scores = [math.exp(hidden @ weights.attention) for hidden in gated]
        logit = (
            np.average(encoded, axis=0, weights=exp_scores) @ weights.classifier
            + weights.classifier_bias[0]
        )
        assert row.attention == pytest.approx(
            [exp_score / sum(exp_scores) for exp_score in exp_scores]
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-logit)) if (text or "").strip() else 0
        )


def test_toxicity_ratios_and_scores_match_reference_implementation(spark):
    def hash_ngrams(text, start=0, end=None):
        padded = f" {text.lower()} ".replace("\n", " ")
        hashes = set()
        for offset, length in product(range(len(padded))[start:end], NGRAM_LENGTHS):
            if (
                len(ngram := padded[offset : offset + length]) == length
                and " " not in ngram[1:-1]
            ):
                hashes.add(
                    reduce(
                        lambda acc, char: (acc ^ ord(char)) * 0x9E3779B1 % 2**32,
                        ngram,
                        0,
                    )
                    >> 10
                )
        return hashes

    rows = [(n, f"{prose(n, 9)} {INSULTS[n % 3] * (n % 4 == 0)}") for n in range(160)]
    model = ToxicityModel.fit(
        table(spark, rows), labels(spark, [(n, int(n % 4 == 0)) for n in range(160)])
    )
    toxic, clean = Counter(), Counter()
    for n, text in rows:
        (clean if n % 4 else toxic).update(hash_ngrams(text))
    totals = toxic + clean
    chi_squares = {
        g: (toxic[g] - n / 4) ** 2 / (n * (1 - n / 160) * 3 / 16)
        for g, n in totals.items()
        if n < 160
    }
    selected = sorted(g for g in chi_squares if round(chi_squares[g], 6) >= 20)
    normaliser = (clean.total() + len(totals)) / (toxic.total() + len(totals))
    assert list(model.ngrams) == selected
    assert model.ratios == pytest.approx(
        [math.log((toxic[g] + 1) / (clean[g] + 1) * normaliser) for g in selected]
    )

    weights = dict(zip(selected, model.ratios * model.coefficients))
    texts = [
        "",
        prose(1),
        "Grumbox!",
        f"{prose(2, 700)} twerply {prose(3, 900)} snarkwit grumbox {prose(4, 100)}",
    ]
    for text, (_, score) in zip(
        texts, sorted(model.score(table(spark, enumerate(texts))).collect())
    ):
        max_window_score = max(
            sum(weights.get(g, 0) for g in hash_ngrams(text, start, start + 4_000))
            / (1 + min(len(text) - start, 4_000) / 1_000) ** 0.5
            for start in range(0, max(len(text) + 2 - 2_000, 1), 2_000)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - max_window_score))
        )


def test_attention_peaks_on_the_low_quality_passage(spark):
    def make_text(doc_id):
        passages = [prose(10 * doc_id + i, 48) for i in range(5)]
        if doc_id % 2:
            passages[doc_id % 5] = junk(4 * doc_id + 1 + doc_id % 3, 48)
        return "\n".join(passages)

    docs = table(spark, [(doc_id, make_text(doc_id)) for doc_id in range(240)])
    model = QualityModel.fit(
        docs, labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(180)])
    )
    for row in model.score(docs.filter("doc_id >= 180")).collect():
        assert (row.score < 0.5) == row.doc_id % 2 and sum(
            row.attention
        ) == pytest.approx(1)
        assert row.score > 0.5 or np.argmax(row.attention) == row.doc_id % 5


def test_toxicity_generalises_to_unseen_texts_and_inflections(spark):
    rows = [
        (n, f"{prose(n)} {INSULTS[n % 3] * (n % 4 == 0)} {prose(-n, 20)}")
        for n in range(300)
    ]
    model = ToxicityModel.fit(
        table(spark, rows), labels(spark, [(n, int(n % 4 == 0)) for n in range(220)])
    )
    unseen = [*rows[220:], (400, f"{prose(400)} SNARKWITS!"), (401, prose(401, 60_000))]
    scores = dict(
        model.score(
            table(spark, [*unseen, (404, f"{prose(401, 60_000)} grumbox")])
        ).collect()
    )
    assert all((scores[doc_id] > 0.5) == (doc_id % 4 == 0) for doc_id, _ in unseen)
    assert scores[404] > scores[401]


def test_toxicity_is_detected_regardless_of_text_length_and_position(spark):
    rows = [
        (n, f"{prose(n)} {INSULTS[n % 3] * (n % 4 == 0)} {prose(-n, 20)}")
        for n in range(220)
    ]
    model = ToxicityModel.fit(
        table(spark, rows), labels(spark, [(n, int(n % 4 == 0)) for n in range(220)])
    )
    clean = prose(500, 200_000)
    abuse = " ".join(INSULTS)
    toxic_throughout = " ".join(
        f"{prose(1_000 + n)} {INSULTS[n % 3]}" for n in range(3_000)
    )
    toxic_once = [
        f"{clean[:pos]} {abuse} {clean[pos:]}"
        for pos in (0, 3_990, 2**18 - 12, 499_990, len(clean))
    ]
    texts = [clean, clean * 5, "", toxic_throughout, toxic_throughout * 5, *toxic_once]
    assert min(len(clean), len(toxic_throughout)) > 10**6
    scores = sorted(model.score(table(spark, enumerate(texts))).collect())
    assert [score >= DECISION_THRESHOLD for _, score in scores] == [False] * 3 + [
        True
    ] * 7


def test_toxicity_is_learned_from_one_passage_of_long_texts(spark):
    rows = [
        (n, f"{prose(n % 5, 20_000)} {n} {INSULTS[0] * (n % 4 == 0)} {prose(7, 900)}")
        for n in range(80)
    ]
    model = ToxicityModel.fit(
        table(spark, rows), labels(spark, [(n, int(n % 4 == 0)) for n in range(60)])
    )
    assert all(
        (score > 0.5) == (n % 4 == 0)
        for n, score in model.score(table(spark, rows[60:])).collect()
    )


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_handles_edge_case_rows_and_labels(spark, kind, odd_docs):
    labels_df = labels(
        spark,
        [
            (0, 1),
            (0, 0),
            (1, None),
            (None, 1),
            (2, 0),
            (20, 1),
            (26, 1),
            (26, 1),
            (30, 0),
            (999, 1),
        ],
    )
    scores = (
        kind.fit(odd_docs, labels_df)
        .score(odd_docs)
        .select("doc_id", "score")
        .collect()
    )
    assert bag(row[:1] for row in scores) == bag(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[20] == dict(scores)[21] and dict(scores)[3] == dict(scores)[24]
    repartitioned = odd_docs.repartition(5)
    assert bag(
        kind.fit(repartitioned, labels_df)
        .score(repartitioned)
        .select("doc_id", "score")
    ) == bag(scores)


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_handles_no_labels_single_class_and_empty_table(spark, kind, no_docs):
    docs = table(spark, [(doc_id, prose(doc_id)) for doc_id in range(8)])
    assert {
        row.score for row in kind.fit(docs, labels(spark, [])).score(docs).collect()
    } == {0.5}
    assert all(
        row.score < 0.3
        for row in kind.fit(docs, docs.selectExpr("doc_id", "0 AS label"))
        .score(docs)
        .collect()
    )
    assert not bag(kind.fit(no_docs, labels(spark, [(1, 1)])).score(no_docs))


def test_sample_respects_row_and_byte_limits_without_truncating(spark):
    texts = [prose(n % 40) for n in range(80)]
    docs = table(spark, enumerate(texts))
    assert sample_texts(docs, 25, 10**6).count() == 25
    sampled = [row.text for row in sample_texts(docs, 100, 3_000).collect()]
    assert 2_000 < len("".join(sampled).encode()) <= 3_000 and len(
        set(sampled) & set(texts)
    ) == len(sampled)
