"""Synthetic test documents: generated prose, low-quality text and edge-case rows."""

import random
from collections import Counter

from creditloom.runtime import create_local_df

SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ü".split()
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row row_key findings score spans tokens seed at size origin shard lines dropped fingerprint root label "
    "text_hash kept words weight target value kind start end copies count shared_id winner"
).split()


def prose(seed, words=60):
    """Generate sentences of random pseudo-words, one sentence per line."""
    rng, lines = random.Random(seed), []
    while words > 0:
        length = min(rng.randint(6, 18), words)
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        lines.append(f"{sentence.capitalize()}.")
        words -= length
    return "\n".join(lines)


def junk(seed, words=60):
    """Generate low-quality text: a navigation menu, symbol noise, all caps or keyword stuffing."""
    tokens = prose(seed, words).split()
    return [
        " | ".join(tokens),
        " ".join(f"{word}{'#$%'[i % 3] * 3}" for i, word in enumerate(tokens)),
        "!! ".join(tokens).upper(),
        " ".join(f"{word} {word} {word}" for word in tokens[: words // 3]),
    ][seed % 4]


def make_edge_case_rows():
    """Return rows with nulls in every column, empty, blank and very long texts, and duplicate texts, rows and IDs."""
    passage = prose(1000, 70)
    return [
        *((doc_id, prose(doc_id), f"s{doc_id % 3}") for doc_id in range(12)),
        (20, None, "s0"),
        (21, "", None),
        (22, " \t\r\n\x0b\x0c \n", "blank"),
        (23, "word", "s1"),
        (24, prose(3), "s0"),
        (25, f"{prose(25)}\n{passage}", "s1"),
        (26, f"{passage}\n  {passage.upper()}\r\n{prose(26)}", None),
        (26, f"{passage}\n  {passage.upper()}\r\n{prose(26)}", None),
        (26, prose(27), "s2"),
        (None, f"{passage} 😀  \x00 {prose(28)}", "s2"),
        (None, prose(28), "é"),
        (-5, f"{prose(7)}\n😀😀😀😀😀😀😀😀😀\nshort\n#*$%&|<>", "s0"),
        (30, f"{prose(30, 60_000)}\n{passage}\n😀😀😀😀😀😀😀😀😀\nshort", "s1"),
        (31, "ab" * 400, "s2"),
        (2**62, "ba" * 40, "s2"),
    ]


def table(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return create_local_df(
        spark, [(*row, "s")[:3] for row in rows], SCHEMA
    ).repartition(num_partitions)


def with_colliding_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def bag(rows):
    """Return the rows of a DataFrame or list as a multiset, for order-insensitive comparison."""
    return Counter(
        repr(tuple(row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )
