"""Skew-resistant joins for tables dominated by a hot key, such as a collection account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from creditloom.runtime import checkpoint, parallelism

# At this row limit, a lookup table with a few narrow columns takes tens of megabytes.
BROADCAST_ROWS = 500_000
# Sampling fraction for hot key detection; the join itself uses all rows.
PROBE_SHARE = 0.01
ROWS_PER_SALT = 20_000
# This many keys per 64-bit word gives the Bloom filter a false positive rate of about 4%.
KEYS_PER_WORD = 8
MOST_WORDS = 2**21


def can_broadcast(spark: SparkSession, rows: int) -> bool:
    """Return whether broadcasts are enabled and a narrow table of this many rows is small enough for one."""
    return rows <= BROADCAST_ROWS and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    salt: str = "spark_partition_id()",
) -> DataFrame:
    """Join a large ``facts`` table to a narrow ``lookup`` (``inner``, ``left``, ``left_semi`` or ``left_anti``).

    If the session allows broadcasts, the lookup is checkpointed and counted (unless ``lookup_rows`` gives
    its size) and broadcast if it is small. Otherwise a salted join is used: the fact rows of each hot key
    are distributed across several tasks by ``salt``, and only the hot keys' lookup rows are replicated.

    The default salt, the input partition ID, separates even exact duplicates and is deterministic across
    retries for facts read from storage. Facts produced by a shuffle should be salted by a column.
    """
    if lookup_rows is None and can_broadcast(facts.sparkSession, 0):
        lookup = checkpoint(lookup)
        lookup_rows = lookup.count()
    if lookup_rows is not None and can_broadcast(facts.sparkSession, lookup_rows):
        return facts.join(broadcast(lookup), key, how)

    hot_keys_df = broadcast(_find_hot_keys(facts, key))
    is_hot_key = expr(f"{key} <=> _hot_key")
    salted_facts_df = (
        facts.withColumn("_salt", expr(salt))
        .join(hot_keys_df, is_hot_key, "left")
        .withColumn("_salt", expr("int(pmod(_salt, nvl(_salts, 1)))"))
        .drop("_hot_key", "_salts")
    )
    salted_lookup_df = (
        lookup.join(hot_keys_df, is_hot_key, "left")
        .withColumn("_salt", expr("explode(sequence(0, nvl(_salts, 1) - 1))"))
        .drop("_hot_key", "_salts")
    )
    return salted_facts_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys and the number of salt buckets for each.

    With n tasks, at most 2n keys can each hold half a task's share of rows, so the result is capped at 2n.
    """
    limit = 2 * parallelism(facts.sparkSession)
    key_counts_df = facts.select(key).sample(PROBE_SHARE, seed=0).groupBy(key).count()
    num_salts_expr = (
        f"int(least(ceil(count / {PROBE_SHARE * ROWS_PER_SALT}), {limit})) AS _salts"
    )
    hot_keys_df = key_counts_df.selectExpr(
        f"{key} AS _hot_key", num_salts_expr, "count"
    ).filter("_salts > 1")
    return checkpoint(hot_keys_df.orderBy(desc("count")).limit(limit).drop("count"))


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and anti join of ``rows`` with a smaller ``keys`` table. Both are scanned several times.

    A small key set is broadcast. Otherwise a size-bounded Bloom filter is broadcast, and the rows it rejects
    skip the shuffle. The rest are shuffled and joined, so the result is exact even if the filter is saturated.
    """
    num_keys, key_cols = keys.count(), keys.columns
    if can_broadcast(rows.sparkSession, num_keys):
        return rows.join(broadcast(keys), key_cols, "left_semi"), rows.join(
            broadcast(keys), key_cols, "left_anti"
        )

    # Cast before hashing, because equal keys of different types hash differently.
    key_hash = xxhash64(
        *(col(column).try_cast(rows.schema[column].dataType) for column in key_cols)
    )
    word_index = expr(
        f"pmod(shiftright(_hash, 18), {min(num_keys // KEYS_PER_WORD + 1, MOST_WORDS)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter_df = (
        keys.withColumn("_hash", key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed_df = rows.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    may_match = expr(f"(({bitmask}) & ~nvl(_bits, 0)) = 0")
    candidates_df, unmatched_df = (
        probed_df.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )
    return candidates_df.join(keys, key_cols, "left_semi"), candidates_df.join(
        keys, key_cols, "left_anti"
    ).unionByName(unmatched_df)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` on a numeric ``key`` to an aggregate that is too expensive to count up front.

    Adaptive query execution broadcasts a side that turns out to be small and otherwise splits skewed
    partitions, but only when both sides come directly from a shuffle. A no-op expression on the key
    hides the aggregate's partitioning from the planner, forcing a reshuffle of its few rows.
    """
    return rows.join(summary.withColumn(key, expr(f"{key} | 0")), key, how)
