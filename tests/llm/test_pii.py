"""Tests for PII redaction. All addresses and numbers are synthetic or published test values."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import bool_and, col, when

from creditloom.llm.boosting import BoostedTrees
from creditloom.llm.pii import PiiModel
from creditloom.llm.pii_candidates import CANDIDATE_GENERATORS
from creditloom.llm.pii_examples import generate_synthetic_examples
from creditloom.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.made_up_corpus import bag, make_edge_case_rows, table


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_synthetic_examples(spark))


def test_high_confidence_spans_match_brute_force(spark, model):
    rng = random.Random(0)
    parts = [
        *"a@.-+ (\n😀_19",
        "x@y.org",
        "10.0.0.1",
        "256",
        "007",
        "4111111111111111",
        "+49 30 123456",
        "0000 0000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)]
    texts += [
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.999 1.2.3.4",
        "0000000000255.1.1.1",
        "+4111111111111111",
    ]
    for row in model.redact(table(spark, enumerate(texts))).collect():
        assert [
            span[:3] for span in row.spans if span.certain
        ] == brute_force.find_high_confidence_spans(texts[row.doc_id])


def test_prefilters_have_no_false_negatives(spark):
    at_variants = ["@", " @ ", " at ", " AT ", "[at]", " (at) ", "{AT}"]
    dot_variants = [".", " dot ", " DOT ", "[dot]", " (dot) "]
    texts = [
        f"john{at}example{dot}com" for at, dot in product(at_variants, dot_variants)
    ]
    texts += [
        "10.0.0.1",
        "fe::ab",
        "4111111111111111",
        "+49 30 123456",
        "NL91 ABNA 0417 1643 00",
        "078-05-1120",
    ]
    docs = table(spark, enumerate(texts))
    text = col("text")
    checks = (
        bool_and(when(text.rlike(pattern), text.rlike(prefilter)))
        for _, prefilter, pattern, _ in CANDIDATE_GENERATORS
    )
    assert list(docs.agg(*checks).first()) == [True] * len(CANDIDATE_GENERATORS)


def test_handles_long_character_runs_and_thousands_of_spans(spark, model):
    texts = [
        "7" * 200_000,
        "1 " * 20_000,
        f"{'a' * 200_000} @",
        f"a@b{'.c' * 50_000}",
        "é x@y.org " * 3_000,
    ]
    redacted = [
        row.redacted
        for row in sorted(model.redact(table(spark, enumerate(texts))).collect())
    ]
    assert redacted == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 3_000]


def test_ambiguous_spans_are_classified_by_format_and_context(spark, model):
    expected = {
        "😀 Mail jo@example.org or jo [at] example [dot] com.": "😀 Mail [EMAIL] or [EMAIL].",
        "Write to john at example.com today": "Write to [EMAIL] today",
        "Please call 2025550143 after six.": "Please call [PHONE] after six.",
        "Reach us on (202) 555-0143.": "Reach us on [PHONE].",
        "My card number: 4111111111111112": "My card number: [CARD]",
        "Both 4242424242424242 5555555555554444 work": "Both [CARD] [CARD] work",
        "Pay to NL91 ABNA 0417 1643 00 soon, ssn 078-05-1120": "Pay to [IBAN] soon, ssn [SSN]",
        "It came from 2001:db8::8a2e:370 twice": "It came from [IP] twice",
    }
    clean = ["Your order 2025550143 has left.", "It is 4111111111111112 now"]
    clean += ["On 2021-03-04 at 12:30:15, 1500 km (1999)"]
    expected |= dict(zip(clean, clean))
    rows = sorted(model.redact(table(spark, enumerate(expected))).collect())
    assert [row.redacted for row in rows] == list(expected.values())


def test_generalises_to_handwritten_sentences(spark, model):
    """Angle brackets mark the expected PII spans in each sentence."""
    regression_cases = [
        "Please pay this invoice to <DE89370400440532013000>",
        "Questions about your order? <(202) 555-0143>",
        "We looked at example.com today.",
    ]
    annotated = [
        *regression_cases,
        "My landlord wants the rent sent to <BE68 5390 0754 7034> by Friday.",
        "The refund for that ticket went to <AT611904300234573201>, I believe.",
        "If the line is busy, try <415-555-0198> instead.",
        "Grandma still answers on <020 7946 0958> most evenings.",
        "Her mobile is <7700900123> and she rarely picks up.",
        "Appelez le <01 99 00 12 34> avant midi.",
        "Drop a line to <maria (at) example (dot) org> if you are stuck.",
        "The form listed <219-09-9999> next to the applicant's name.",
        "The attacker connected from <2001:db8:85a3::8a2e:370:7334> overnight.",
        "I paid for the order with <4000.0566.5566.5556> and it went through.",
        "For a copy, email <petra at example.net> before noon.",
        "The slides are available at example.org for everyone.",
        "Visit us at example.com or stop by the shop.",
        "Tracking number: 9400110200 should arrive on Monday.",
        "The war lasted from 1914-1918 and cost 20 000 000 lives.",
        "ISBN 978-3-16-148410-0 is out of print.",
        "Between 2019-07-01 and 2020-06-30 we shipped 1200345 units.",
        "The meeting runs 10:30:00 to 11:45:00 in room 4021.",
    ]
    rows = sorted(
        model.redact(
            table(spark, enumerate(re.sub("[<>]", "", text) for text in annotated))
        ).collect()
    )
    expected = {
        (doc_id, value)
        for doc_id, text in enumerate(annotated)
        for value in re.findall("<(.*?)>", text)
    }
    spans = [
        (row.doc_id, span) for row in rows for span in row.spans if not span.certain
    ]
    predicted = {
        (doc_id, re.sub("[<>]", "", annotated[doc_id])[span.start : span.end])
        for doc_id, span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected)), (
        predicted ^ expected
    )
    assert not [
        doc_id for doc_id, _ in predicted ^ expected if doc_id < len(regression_cases)
    ]


def test_identical_spans_are_resolved_by_probability_then_pii_type(spark, model):
    constant_model = replace(
        model, slope=0.0, offset=9.0, thresholds=dict.fromkeys(model.thresholds, 0.5)
    )
    docs = table(spark, [(1, "ssn 078-05-1120")])
    assert [
        variant.redact(docs).first().redacted for variant in (model, constant_model)
    ] == ["ssn [SSN]", "ssn [CARD]"]


def test_precision_and_recall_on_unseen_examples(spark, model):
    unseen = generate_synthetic_examples(spark, 15_000).filter("doc_id >= 12000")
    expected = set(
        unseen.selectExpr("doc_id", "inline(spans)")
        .select("doc_id", "start", "end")
        .collect()
    )
    detected = model.redact(unseen).selectExpr("doc_id", "inline(spans)").collect()
    predicted = {span[:3] for span in detected if not span.certain}
    assert len(predicted & expected) > 0.95 * len(predicted) and len(
        {span[:3] for span in detected} & expected
    ) > 0.95 * len(expected)


def test_handles_edge_case_rows_and_empty_tables(spark, model, odd_docs, no_docs):
    assert bag(model.redact(odd_docs)) == bag(
        [(doc_id, [], text or "") for doc_id, text, _ in make_edge_case_rows()]
    )
    duplicate_docs = table(
        spark, [(1, "a x@y.org"), (1, "a x@y.org"), (1, "10.0.0.1"), (None, "x@y.org")]
    )
    untrained = PiiModel.fit(generate_synthetic_examples(spark, 0))
    expected = [(1, "a [EMAIL]"), (1, "a [EMAIL]"), (1, "[IP]"), (None, "[EMAIL]")]
    assert bag(untrained.redact(duplicate_docs).drop("spans")) == bag(expected)
    assert not bag(model.redact(no_docs))


def test_boosted_trees_sql_matches_numpy_logits(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 3))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 5)
    trees = BoostedTrees.fit(features, labels, n_trees=8, depth=3)
    sql_rows = (
        create_local_df(spark, features.tolist(), "a int, b int, c int")
        .selectExpr(trees.sql("abc"))
        .collect()
    )
    assert [logit for (logit,) in sql_rows] == pytest.approx(trees.logits(features))
    assert ((trees.logits(features) > 0) == labels).all()
