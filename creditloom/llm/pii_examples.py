"""Synthetic sentences with labelled PII spans, for training when no annotated data is available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from creditloom.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_TYPES,
    NEGATIVE_KEYWORDS,
    UNITS,
    WORDS_BEFORE_AT,
    passes_luhn,
)

# In the format templates, # is a digit, ~ a hexadecimal digit and ? a letter. The literal card and
# account numbers are published test numbers.
WILDCARDS = {"#": "0123456789", "~": "0123456789abcdef", "?": "aeioulmnrst"}

# Formats that are PII by default. Context can override this only for types without their own validation.
DISTINCTIVE_FORMATS = {
    "email": (
        "?????@??????.com",
        "???.?????@????.de",
        "????? [at] ????? [dot] org",
        "??????(at)?????.net",
        "???? at ??????? dot com",
        "?????? @ ?????.org",
    ),
    "ip": (
        "1##.##.1##.#",
        "10.#.##.1##",
        "2001:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2001:db8::~~~~:~~~",
    ),
    "card": (
        "4111111111111111",
        "5555.5555.5555.4444",
        "4012 - 8888 - 8888 - 1881",
        "378282246310005",
        "6011 1111 1111 1117",
        "5105/1051/0510/5100",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
        "+## ### #######",
        "+1 (###) ###-####",
        "00## ## #### ####",
    ),
    "iban": (
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "FR14 2004 1010 0505 0001 3M02 606",
        "ES9121000418450200051332",
    ),
    "ssn": ("###-##-####",),
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "email": (
        "????? at ?????? dot ?????",
        "???? at ???????.com",
        "???.????? at ?????.org",
    ),
    "ip": ("1##.3##.##.##", "9##.8##.##.#"),
    "card": (
        "4###############",
        "################",
        "5### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "##########",
        "###-####",
        "### ### ###",
        "#### ####",
        "19##-20##",
        "## ## ## ##",
    ),
    "iban": ("DE## #### #### #### #### ##",),
    "ssn": ("#########", "### ## ####"),
}
# Hard negatives that resemble PII: dates, times, amounts, versions, ISBNs, hashes and tables.
NON_PII_FORMATS = (
    *("20##-0#-1#", "1#.0#.19##", "0#/1#/20##", "1#:2#:3#", "20## 20## 20##", "(19##)"),
    *(
        "#",
        "##",
        "####",
        "######",
        "#.#",
        "###.##",
        "# ### ###",
        "#.#.##",
        "#.#########",
    ),
    *(
        "978-#-###-#####-#",
        "~~~~~~~a#########f~~~~~~",
        "~~~~e##############b~~~",
        "AB##CDEF####",
        "~~:~~:~~:~~:~~:~~",
    ),
    *(
        "#" * 22,
        "#" * 60,
        " ".join("#" * 25),
        " ".join(["###"] * 20),
        " ".join(["#" * 11] * 3),
    ),
)
WEBSITE_FORMATS = [
    f"{word} at ??????.{tld}"
    for word in ("????ed", "????ing", *WORDS_BEFORE_AT)
    for tld in ("com", "io")
]
CONTEXT_INDEPENDENT_TYPES = ("email", "card", "iban")
# The last few contain a negative keyword that does not refer to the value after it.
NEUTRAL_PREFIXES = (
    "",
    "see",
    "it was",
    "and then",
    "the",
    "which is",
    "or",
    "send the ticket to",
    "lost a part? Try",
)
KEYWORD_SEPARATORS = (" ", ": ", " number ", " is ", " no. ")
NEUTRAL_SUFFIXES = (
    "",
    ".",
    ", and so on",
    " for now",
    " today.",
    "\nThe end",
    ") as before",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate sentences with one value each: ``doc_id``, ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``)."""

    def hash_bucket(salt: str, n_buckets: int | Column) -> Column:
        return pmod(xxhash64("doc_id", lit(salt)), n_buckets)

    def choose(salt: str, options: Sequence[str]) -> Column:
        return lit(list(options))[hash_bucket(salt, len(options))]

    def choose_by_type(salt: str, options_by_type: dict[str, Sequence[str]]) -> Column:
        return coalesce(
            *(
                when(col("kind") == kind, choose(salt, options))
                for kind, options in options_by_type.items()
            )
        )

    def fill_wildcard(char: Column, position: Column) -> Column:
        alphabet = map_from_arrays(lit([*WILDCARDS]), lit([*WILDCARDS.values()]))[char]
        index = pmod(xxhash64("doc_id", position), length(alphabet))
        return coalesce(substr(alphabet, index + 1, lit(1)), char)

    style, context = col("style"), col("context")
    template = (
        when(style == "distinctive", choose_by_type("format", DISTINCTIVE_FORMATS))
        .when(style == "ambiguous", choose_by_type("format", AMBIGUOUS_FORMATS))
        .when(col("kind") == "email", choose("format", WEBSITE_FORMATS))
        .otherwise(choose("format", NON_PII_FORMATS))
    )
    keyword = when(context == "cue", choose_by_type("cue", CONTEXT_KEYWORDS)).when(
        context == "other cue", choose("cue", NEGATIVE_KEYWORDS)
    )
    unit = when(context == "unit", concat(lit(" "), choose("unit", UNITS)))
    # One in ten random card numbers passes the Luhn check, which makes it indistinguishable from a real one.
    is_valid_card = (col("kind") == "card") & passes_luhn(
        regexp_replace("value", "[^0-9]", "")
    )
    is_distinctive = (style == "distinctive") | is_valid_card
    is_pii_without_keyword = is_distinctive & (
        (context == "plain") | col("kind").isin(*CONTEXT_INDEPENDENT_TYPES)
    )
    is_pii = (style != "lookalike") & ((context == "cue") | is_pii_without_keyword)
    span = expr(
        "struct(kind, length(before) AS start, length(before) + length(value) AS end)"
    )
    return (
        spark.range(count, numPartitions=4)
        .toDF("doc_id")
        .withColumn("kind", choose("kind", PII_TYPES))
        .withColumn("style", choose("style", ["distinctive", "ambiguous", "lookalike"]))
        .withColumn(
            "context",
            choose(
                "context",
                ["cue", "cue", "plain", "plain", "plain", "other cue", "unit"],
            ),
        )
        .withColumn(
            "before",
            concat(
                coalesce(keyword, choose("opening", NEUTRAL_PREFIXES)),
                choose("link", KEYWORD_SEPARATORS),
            ),
        )
        .withColumn(
            "value", array_join(transform(split(template, ""), fill_wildcard), "")
        )
        .withColumn(
            "text",
            concat(
                "before", "value", coalesce(unit, choose("ending", NEUTRAL_SUFFIXES))
            ),
        )
        .select("doc_id", "text", when(is_pii, array(span)).alias("spans"))
    )
