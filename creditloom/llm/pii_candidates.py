"""PII candidate generation and feature extraction using only built-in DataFrame functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    conv,
    expr,
    lead,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

from creditloom.llm.documents import row_key, text_or_empty

PII_TYPES = ("email", "ip", "card", "phone", "iban", "ssn")
CONTEXT_LENGTH = 32


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost non-overlapping matches are candidates, with a cheaper prefilter regex in ``clue``.

    Matches whose features satisfy the SQL predicate ``certain`` are treated as PII regardless of the model score.
    """

    kind: str
    clue: str
    pattern: str
    certain: str = "false"


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "octets = 1"
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", "luhn = 1"),
    CandidateGenerator(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", "digits BETWEEN 9 AND 15"
    ),
    # Obfuscated or spaced email addresses, IPv6, card numbers next to other numbers, and national phone numbers.
    CandidateGenerator(
        "email",
        r"(?i)[@\[({]| at ",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{9,15}|(?:[ ./-]{1,3}[0-9]{4}){3})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![0-9])[+(]?[0-9]{1,12}(?:[ ()./-]{1,2}[0-9]{2,8}){0,5}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
)

# Context keywords for each PII type, followed by keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "write to", "contact"),
    "ip": ("ip", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "fax"),
    "iban": ("iban", "bank account", "transfer to"),
    "ssn": ("ssn", "social security"),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "part",
    "ticket",
    "total",
    "build",
)
UNITS = ("usd", "eur", "km", "kg", "bytes", "units", "people")
# Words that commonly precede "at" in ordinary references to a website.
WORDS_BEFORE_AT = (
    "look",
    "us",
    "me",
    "it",
    "them",
    "online",
    "more",
    "found",
    "is",
    "are",
    "work",
    "works",
    "site",
)


def candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span, with ``row_key``, ``kind``, ``start``, ``end``, ``certain`` and its features."""
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    match_cols, segment_cols = {}, []
    for index, (_, prefilter, pattern, _) in enumerate(CANDIDATE_GENERATORS):
        name = f"matches_{index}"
        match_cols[name] = when(
            col("text").rlike(prefilter), regexp_extract_all("text", lit(pattern), 0)
        )
        gaps_and_matches = arrays_zip(
            split("text", pattern).alias("gap"), col(name).alias("value")
        )
        segment_cols.append(when(size(name) > 0, gaps_and_matches))

    # Gaps and matches alternate, so a cumulative sum of their lengths gives each match's end offset.
    match_window = Window.partitionBy("row_key", "generator").orderBy("place")
    matches = (
        texts.withColumns(match_cols)
        .select(
            "row_key", posexplode(array(*segment_cols)).alias("generator", "pieces")
        )
        .selectExpr("row_key", "generator", "posexplode(pieces) AS (place, piece)")
        .selectExpr(
            *(
                "row_key",
                "generator",
                "place",
                "piece.value",
                "length(piece.gap) + length(piece.value) AS advance",
            ),
            *(
                f"right(piece.gap, {CONTEXT_LENGTH}) AS before",
                f"left(piece.gap, {CONTEXT_LENGTH}) AS opening",
            ),
        )
        .distinct()
        .withColumns(
            {
                "end": F.sum("advance").over(match_window),
                "after": lead("opening").over(match_window),
            }
        )
        .filter("value IS NOT NULL")
        .withColumn(
            "kind",
            lit([generator.kind for generator in CANDIDATE_GENERATORS])[
                col("generator")
            ],
        )
    )
    feature_cols = (
        feature.cast("int").alias(name) for name, feature in features().items()
    )
    with_features = matches.select(
        "row_key",
        "generator",
        "kind",
        expr("end - length(value) AS start"),
        "end",
        *feature_cols,
    )
    certain_sql = f"array({', '.join(generator.certain for generator in CANDIDATE_GENERATORS)})[generator] AS certain"
    return with_features.selectExpr("*", certain_sql).drop("generator")


def features() -> dict[str, Column]:
    """Return feature expressions over a candidate's ``value``, ``kind`` and its ``before`` and ``after`` context."""
    value = col("value")
    before = lower("before")
    after = lower("after")
    digits = regexp_replace(value, "[^0-9]", "")

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"\b(?:{'|'.join(keywords)})\b")

    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        **{f"is_{kind}": col("kind") == kind for kind in PII_TYPES},
        "width": length(value),
        "digits": length(digits),
        "digit_groups": count_matches("[0-9]+"),
        "first_group": length(regexp_extract(value, "[0-9]+", 0)),
        "last_group": length(regexp_extract(reverse(value), "[0-9]+", 0)),
        "dots": count_matches(r"\."),
        "hyphens": count_matches("-"),
        "spaces": count_matches(" "),
        "colons": count_matches(":"),
        "brackets": count_matches(r"[\[({]"),
        "elided": value.contains("::"),
        "dialled": value.rlike("^[+(0]"),
        "dated": value.rlike(
            r"^(?:(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d)\b"
        ),
        "common_domain": lower(value).rlike(
            r"\b(?:com|org|net|edu|gov|io|uk|de|fr|es)$"
        ),
        "octets": value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"),
        "luhn": length(digits).between(12, 19) & passes_luhn(digits),
        "mod_97": (col("kind") == "iban") & _passes_mod_97(replace(value, lit(" "))),
        "cued": coalesce(
            *(
                when(col("kind") == kind, preceded_by(keywords))
                for kind, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        "cued_otherwise": before.rlike(
            rf"\b(?:{'|'.join(NEGATIVE_KEYWORDS)})(?: (?:number|no\.?|id|is|was))*[ :#]*\z"
        ),
        "plain_address": lower(value).rlike(r"^\S+ at \S+$"),
        "everyday_word": lower(value).rlike(
            rf"^(?:[a-z]+(?:ed|ing|able)|{'|'.join(WORDS_BEFORE_AT)}) at "
        ),
        "has_unit": after.rlike(rf"^ ?(?:{'|'.join(UNITS)})\b"),
        "glued": before.rlike(r"(?:\w-?|\d[.,/])\z")
        | after.rlike(r"^(?:-?\w|[.,/]\d)"),
    }


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn checksum."""
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.try_cast("int") * (i % 2 + 1)
    )
    return (
        aggregate(weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int"))
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    rotated = split(concat(substr(iban, lit(5)), left(iban, lit(4))), "")
    numbers = transform(rotated, lambda char: conv(char, 36, 10).try_cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )
