import random

import pytest

from creditloom.llm.repeats import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table


def removed(docs, **options):
    rows = remove_duplicate_substrings(docs, **options).collect()
    return bag(
        [
            (
                row.doc_id,
                row.n_bytes,
                [tuple(span) for span in row.removed],
                bytes(row.kept),
            )
            for row in rows
        ]
    )


def test_edge_cases_match_brute_force(odd_docs):
    assert removed(odd_docs) == bag(
        brute_force.remove_repeated_spans(make_edge_case_rows())
    )


def test_removes_50_byte_duplicate_but_keeps_49_byte_duplicate(spark):
    shared = "".join(random.Random(0).choices("abcdefgh", k=50))
    rows = [
        (1, f"<{shared}>"),
        (2, f"[{shared[:49]}]"),
        (3, f"({shared})"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    deduped = {
        row.doc_id: bytes(row.kept).decode()
        for row in remove_duplicate_substrings(table(spark, rows, 1)).collect()
    }
    assert deduped == dict(rows) | {3: "()"}


@pytest.mark.parametrize("window, piece_bytes", [(50, 4_000), (16, 900), (23, 2**22)])
def test_small_chunks_and_skewed_anchors_match_brute_force(spark, window, piece_bytes):
    rng, footer = random.Random(window), prose(0, 12)
    rows = [(i, f"{prose(i, 8)} {footer} {prose(-i, 5)}") for i in range(1, 150)]
    rows += [
        (200 + i, "".join(rng.choices("ab", [9, 1], k=rng.randrange(300))))
        for i in range(40)
    ]
    expected = bag(brute_force.remove_repeated_spans(rows, window))
    assert (
        removed(table(spark, rows), window=window, piece_bytes=piece_bytes) == expected
    )


def test_empty_table(no_docs):
    assert not removed(no_docs)


def test_rejects_window_too_small_for_anchor(no_docs):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(no_docs, window=8)
