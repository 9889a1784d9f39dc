import random
import zlib

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.arrays import sizes_to_offsets
from creditloom.llm.language import LanguageModel
from creditloom.llm.recurrent import (
    MIN_GATE_ACTIVATION,
    PADDING,
    UNLABELLED,
    BidirectionalRnn,
)
from creditloom.runtime import create_local_df
from creditloom.sources.tables import read_table
from tests.llm.made_up_corpus import bag, make_edge_case_rows, table

# Synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "other": ["жо", "ñu", "ly"],
}
SCHEMA = "doc_id bigint, text string, lang string"


def generate_text(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_rows(doc_ids):
    return [
        (doc_id, generate_text(lang, doc_id), lang)
        for doc_id in doc_ids
        for lang in SYLLABLES
    ]


def reference_byte_probabilities(network, text):
    """Return per-byte language probabilities from one sequential pass over the full text in each direction."""
    logits = np.zeros((len(text), len(network.bias))) + network.bias
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.output.shape[1])
        for position in positions:
            input_proj = network.inputs[direction, :, text[position]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = MIN_GATE_ACTIVATION + (1 - MIN_GATE_ACTIVATION) / (
                1 + np.exp(-2 * (input_proj + hidden_proj)[:2])
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += state @ network.output[direction]
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "up"),
        (1, "123", "digits"),
        (2, "Without a language", None),
    ]
    return LanguageModel.fit(
        create_local_df(spark, make_labelled_rows(range(40)) + invalid_rows, SCHEMA),
        steps=150,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalRnn(
        *(weights.astype(float) for weights in BidirectionalRnn.untrained(5, 3, rng))
    )
    symbols = rng.choice([1, 2, 3, 200, PADDING], (9, 4))
    labels = np.where(
        symbols == PADDING, UNLABELLED, rng.integers(3, size=symbols.shape)
    )
    _, gradient = network.loss_and_gradient(symbols, labels)
    for name, weights in network._asdict().items():
        delta = (
            1e-6 * rng.normal(size=weights.shape) * (name != "inputs" or weights != 0)
        )
        perturbed = (
            network._replace(**{name: weights + step}) for step in (delta, -delta)
        )
        plus, minus = (
            variant.loss_and_gradient(symbols, labels) for variant in perturbed
        )
        assert (plus[0] - minus[0]) / 2 == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-5, abs=0
        ), name


def test_chunked_inference_matches_sequential_reference(model):
    texts = [
        f"{generate_text('up', 1, 500)} {generate_text('other', 2, 400)}".encode(),
        b"",
        b"a",
        b"fed cba " * 4,
    ]
    actual = model.network.probabilities(
        np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets([*map(len, texts)])
    )
    np.testing.assert_allclose(
        actual.T,
        np.vstack(
            [reference_byte_probabilities(model.network, text) for text in texts]
        ),
        atol=2e-3,
    )


def test_identifies_unseen_texts_by_mean_byte_probability(spark, model):
    rows = [
        (doc_id, text, lang)
        for doc_id, (_, text, lang) in enumerate(make_labelled_rows(range(100, 110)))
    ]
    assert model.languages == sorted(SYLLABLES)
    for (_, text, lang), prediction in zip(
        rows, sorted(model.identify(table(spark, rows)).collect()), strict=True
    ):
        means = reference_byte_probabilities(model.network, text.encode()).mean(axis=0)
        assert (prediction.lang, prediction.score) == (
            lang,
            pytest.approx(means.max(), abs=1e-4),
        )
        assert prediction.probabilities == pytest.approx(means, abs=1e-4)


def test_mixed_text_gets_dominant_language_and_per_language_spans(spark, model):
    prefix = generate_text("up", 1, 2_000)
    docs = table(spark, [(1, f"{prefix} {generate_text('down', 2, 5_000)}"), (2, None)])
    assert min(model.identify(docs).collect()).lang == "down"
    mixed, empty = sorted(model.spans(docs).collect())
    assert [span.lang for span in mixed.spans] == ["up", "down"] and not empty.spans
    assert (
        mixed.spans[0].end == mixed.spans[1].start == pytest.approx(len(prefix), abs=5)
    )


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    def fit_model(rows, partitions):
        return LanguageModel.fit(
            create_local_df(spark, rows, SCHEMA).repartition(partitions),
            docs_per_language=5,
            steps=3,
        )

    rows = make_labelled_rows(range(20))
    for first, second in zip(
        fit_model(rows, 1).network, fit_model(rows[::-1] + rows[:9], 4).network
    ):
        np.testing.assert_array_equal(first, second)


def predicted_and_expected_languages(model, spark):
    rows = [
        (doc_id, text, lang)
        for doc_id, (_, text, lang) in enumerate(
            make_labelled_rows(range(5_000, 5_010))
        )
    ]
    return [
        prediction.lang
        for prediction in sorted(model.identify(table(spark, rows)).collect())
    ], [row[2] for row in rows]


def test_rare_language_is_learned_only_with_oversampling(spark, monkeypatch):
    rows = [
        row
        for row in make_labelled_rows(range(1_000))
        if row[2] != "down" or row[0] < 2
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    predicted, expected = predicted_and_expected_languages(
        LanguageModel.fit(docs, steps=150), spark
    )
    assert predicted == expected
    monkeypatch.setattr("creditloom.llm.language.PRACTICE_POWER", 1)
    assert (
        "down"
        not in predicted_and_expected_languages(
            LanguageModel.fit(docs, steps=150), spark
        )[0]
    )


def test_language_with_only_very_long_texts_is_learned(spark):
    rows = [row for row in make_labelled_rows(range(20)) if row[2] != "other"]
    rows.append((0, generate_text("other", 0, 9_000), "other"))
    model = LanguageModel.fit(
        create_local_df(spark, rows, SCHEMA), bytes_per_language=4_001, steps=150
    )
    predicted, expected = predicted_and_expected_languages(model, spark)
    assert predicted == expected


def test_save_and_load_preserve_predictions(spark, model, odd_docs, tmp_path):
    for name, original in {"trained": model, "ignorant": LanguageModel([])}.items():
        original.save(spark, f"{tmp_path}/{name}")
        assert bag(
            LanguageModel.load(spark, f"{tmp_path}/{name}").identify(odd_docs)
        ) == bag(original.identify(odd_docs))


def test_handles_edge_case_rows_and_empty_tables(model, odd_docs, no_docs):
    predictions = model.identify(
        odd_docs.selectExpr("*", "1 AS lang", "2 AS pooled")
    ).collect()
    has_letter = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert bag((row.doc_id, row.lang != "und") for row in predictions) == bag(
        has_letter
    )
    assert bag((row.doc_id, 0 < row.score <= 1) for row in predictions) == bag(
        has_letter
    )
    assert not bag(model.identify(no_docs))
    untrained = LanguageModel.fit(no_docs.withColumnRenamed("source", "lang"))
    assert bag(untrained.identify(odd_docs).select("lang", "score").distinct()) == bag(
        [("und", 0.0)]
    )


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    rows = (
        queries.document_languages(spark, dataset_dir)
        .join(read_table(spark, dataset_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
