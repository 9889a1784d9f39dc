"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

The word budget is split into equal-sized blocks. Blocks are allocated to sources by highest quotient, then
to each source's shards in the same way, so every shard has an integer quota. A shard concatenates its
documents in a seeded order, is repeated in full as often as its quota allows, and fills the remainder with
blocks sampled by seeded hash. One final partial block corrects each source's rounding error, so a tiny
source does not affect the others. Shards are small, so no task has to hold an entire source.
Only the per-source table and each source's per-shard table are ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    struct,
    when,
)

from creditloom.functions.sql import exprs
from creditloom.llm.documents import WORD, deduplicate_rows, row_key, text_or_empty
from creditloom.operators.joins import join_lookup
from creditloom.runtime import checkpoint

MAX_ROWS_PER_SHARD = 20_000
COPIES_PER_BATCH = 256


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_passes: int = 3,
    block_words: int = 1_024,
    shard_blocks: int = 1_024,
    seed: int = 42,
) -> DataFrame:
    """Plan which words to sample from each row of ``docs``, which must also have a ``source`` column.

    The budget is ``budget_fraction`` of all words, split according to ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_passes`` times its source's size, and the excess is redistributed by weight.
    The result has one row per input row:

    - ``doc_id``, ``row_key``, ``source``, ``shard``, and ``size`` in words
    - the source's ``source_size`` and ``target``
    - ``passes``, the number of full copies of the text; ``excerpts``, word ranges included one extra time
    - ``taken``, the total words from both, which is at most ``max_passes`` times the size

    Null is treated as a regular source. A source without a positive weight has a target of 0. A null or empty
    text has size 0. Duplicate rows are counted and sampled separately. Tied quotients go to the source or shard
    that sorts first. The result depends on the rows and the seed, not on row order or partitioning.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size")
    doc_sizes = docs.select(
        "doc_id", row_key(), struct("source").alias("origin"), word_count
    )
    distinct_docs = checkpoint(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies"))
    )
    sources = checkpoint(
        _compute_source_targets(distinct_docs, weights, budget_fraction, max_passes)
    )
    total_blocks = expr(f"bigint(round(sum(votes) OVER () / {block_words}))")
    n_shards = f"greatest(ceil(source_size / {block_words * shard_blocks}), ceil(source_rows / {MAX_ROWS_PER_SHARD}))"
    source_quotas = apportion(
        sources.withColumn("house", total_blocks), [], "origin"
    ).selectExpr(
        "origin",
        "source_size",
        "target",
        "exhausted",
        "seats AS house",
        f"{n_shards} AS n_shards",
    )
    batches = _dealt(
        join_lookup(
            distinct_docs,
            checkpoint(source_quotas),
            "origin",
            lookup_rows=sources.count(),
        ),
        seed,
    )
    shards = batches.groupBy("origin", "shard", "target", "exhausted", "house").agg(
        expr("sum(size * copies) AS votes")
    )
    shard_cutoffs = _compute_shard_cutoffs(
        apportion(shards, ["origin"], "shard"), block_words, max_passes, seed
    )
    return _select_word_ranges(
        batches.join(shard_cutoffs, ["origin", "shard"]), block_words, seed
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per pass or excerpt in ``plan``, with its ``text``, zero-based ``epoch`` and ``n_words``.

    Texts with no sampled words, including null or empty ones, produce no rows. Duplicate rows each produce their
    own output. All other columns are dropped regardless of name, and an empty plan gives an empty result.
    """
    texts = deduplicate_rows(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).select("row_key", "row.text")
    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"{WORD}[\x20\x09-\x0D]*"), 0
    )
    full_passes = "transform(array_repeat(text, passes), (piece, epoch) -> struct(piece, epoch, size))"
    excerpt_text = "concat_ws('', slice(words, int(part.start) + 1, int(part.end - part.start))) AS piece"
    excerpts = f"transform(excerpts, part -> struct({excerpt_text}, passes AS epoch, part.end - part.start AS size))"
    return (
        plan.filter("taken > 0")
        .join(texts, "row_key")
        .withColumn("words", when(size("excerpts") > 0, words_with_whitespace))
        .selectExpr(
            "doc_id",
            "source",
            "shard",
            f"inline(concat({full_passes}, {excerpts})) AS (text, epoch, n_words)",
        )
        .select("doc_id", "text", "source", "shard", "epoch", "n_words")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights by repeating ``cycle`` over the sources, sorted by code point with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[rank % len(cycle)])
    )


def apportion(parties: DataFrame, by: Sequence[str], tiebreak_col: str) -> DataFrame:
    """Add ``seats`` by allocating each group's ``house`` total to its highest quotients ``votes / (2 * seats + 1)``.

    With n parties, rounding the proportional shares of ``house - n / 2`` seats gives a lower bound on each
    allocation, and rounding those of ``house + n / 2`` gives an upper bound. Only the few seats in between
    are ranked, with ties broken by ``tiebreak_col``.
    """
    partition_by = f"PARTITION BY {', '.join(by)}" if by else ""

    def seat_bound_sql(sign: str) -> str:
        seats = f"greatest(house {sign} (count(*) OVER ({partition_by}) / 2 + 1), 0)"
        return f"nvl(floor({seats} * try_divide(votes, sum(votes) OVER ({partition_by})) + 0.5), 0)"

    rank = f"row_number() OVER ({partition_by} ORDER BY votes / (2 * seat + 1) DESC, {tiebreak_col})"
    return (
        parties.selectExpr(
            "*", f"{seat_bound_sql('-')} AS sure", f"{seat_bound_sql('+')} AS possible"
        )
        .selectExpr("*", f"house - sum(sure) OVER ({partition_by}) AS open")
        .selectExpr("*", "explode(sequence(sure, possible)) AS seat")
        .selectExpr("*", f"votes > 0 AND {rank} <= open AS won")
        .groupBy(parties.columns)
        .agg(expr("max(sure) + count_if(won) AS seats"))
    )


def _compute_source_targets(
    distinct_docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_passes: int,
) -> DataFrame:
    """Compute each source's target. Sources at their cap are ``exhausted``; the rest use their target as ``votes``."""
    source_sizes = distinct_docs.groupBy("origin").agg(
        *exprs("sum(size * copies) AS source_size", "sum(copies) AS source_rows")
    )
    positive_weights = weights.filter("weight > 0").groupBy(
        struct("source").alias("origin")
    )
    # Water-filling: sources reach their caps in this order. Assuming any prefix is capped gives a lower bound
    # on the words per unit of weight, and the correct prefix gives the exact value.
    window_spec = "ORDER BY most / weight, origin ROWS BETWEEN"
    capped_words = (
        f"nvl(sum(most) OVER ({window_spec} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    remaining_weight = f"sum(weight) OVER () - sum(weight) OVER ({window_spec} UNBOUNDED PRECEDING AND CURRENT ROW) + weight"
    return (
        source_sizes.join(
            positive_weights.agg(expr("double(sum(weight)) AS weight")),
            "origin",
            "left",
        )
        .selectExpr("*", f"IF(weight IS NULL, 0, {max_passes} * source_size) AS most")
        .selectExpr(
            "*",
            f"(double({budget_fraction}) * sum(source_size) OVER () - {capped_words}) / ({remaining_weight}) AS level",
        )
        .selectExpr("*", "least(most, weight * max(level) OVER ()) AS target")
        .selectExpr(
            *("origin", "source_size", "source_rows", "target"),
            *(
                "target = most AND most > 0 AS exhausted",
                "IF(target = most, 0, target) AS votes",
            ),
        )
    )


def _dealt(distinct_docs: DataFrame, seed: int) -> DataFrame:
    """Hash-partition distinct rows into their source's shards, splitting heavily duplicated rows into batches."""
    return (
        distinct_docs.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {COPIES_PER_BATCH})) AS first_copy"
        )
        .withColumn("copies", expr(f"least(copies - first_copy, {COPIES_PER_BATCH})"))
        .withColumn("draw", expr(f"xxhash64({seed}, row_key, first_copy)"))
        .withColumn("shard", expr("pmod(draw, n_shards)"))
    )


def _block_priority_sql(block_index: str, block_words: int, seed: int) -> str:
    """Return SQL for a block's sampling priority within its shard. A trailing partial block sorts last."""
    return f"struct(({block_index} + 1) * {block_words} > shard_size, xxhash64({seed}, origin, shard, {block_index}))"


def _compute_shard_cutoffs(
    shards: DataFrame, block_words: int, max_passes: int, seed: int
) -> DataFrame:
    """Express each shard's quota as full ``passes`` plus the priority and ``last_words`` of its last sampled block.

    The priority is null if no extra block is sampled. A source's largest shard absorbs its target's rounding error.
    """
    priorities = f"transform(sequence(0, shard_size DIV {block_words}), number -> {_block_priority_sql('number', block_words, seed)})"
    is_largest = (
        "row_number() OVER (PARTITION BY origin ORDER BY votes DESC, shard) = 1"
    )
    rounding_error = (
        f"IF({is_largest}, bigint(round(target)) - house * {block_words}, 0)"
    )
    return (
        shards.selectExpr(
            "*", "greatest(votes, 1) AS shard_size", f"{max_passes} * votes AS most"
        )
        .selectExpr(
            "*",
            f"IF(exhausted, most, greatest(least(seats * {block_words} + {rounding_error}, most), 0)) AS quota",
        )
        .selectExpr(
            *("origin", "shard", "shard_size", "int(quota DIV shard_size) AS passes"),
            f"get(sort_array({priorities}), int(ceil(quota % shard_size / {block_words})) - 1) AS last_drawn",
            f"pmod(quota % shard_size - 1, {block_words}) + 1 AS last_words",
        )
    )


def _select_word_ranges(batches: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Order the rows within each shard and compute each row's word ranges that fall in sampled blocks."""

    def is_sampled_sql(block_index: str, comparison: str = "<=") -> str:
        return f"{_block_priority_sql(block_index, block_words, seed)} {comparison} last_drawn"

    def boundary_blocks_sql(outer_block: str, left_block: str, right_block: str) -> str:
        """Return SQL for a text's sampled blocks that are outermost or have no adjacent sampled word on that side."""
        is_boundary = f"number = {outer_block} OR NOT ({is_sampled_sql(left_block, '<')} AND {is_sampled_sql(right_block)})"
        return f"filter(sequence(first, last), number -> size > 0 AND {is_sampled_sql('number')} AND ({is_boundary}))"

    shard_window = (
        Window.partitionBy("origin", "shard")
        .orderBy("draw", "row_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_end = f"high * {block_words} + IF({is_sampled_sql('high', '=')}, last_words, {block_words})"
    bounds = f"greatest(low * {block_words} - place, 0) AS start, least({range_end} - place, size) AS end"
    start_blocks = boundary_blocks_sql("first", "number - 1", "number")
    end_blocks = boundary_blocks_sql("last", "number", "number + 1")
    word_ranges = (
        f"zip_with({start_blocks}, {end_blocks}, (low, high) -> struct({bounds}))"
    )
    return (
        batches.withColumn(
            "lot_end", F.sum(col("size") * col("copies")).over(shard_window)
        )
        .selectExpr("*", "explode(sequence(1, copies)) AS copy")
        .selectExpr("*", "lot_end - copy * size AS place")
        .selectExpr(
            "*",
            f"place DIV {block_words} AS first",
            f"(place + size - 1) DIV {block_words} AS last",
        )
        .selectExpr(
            "*",
            f"filter({word_ranges}, stretch -> stretch.start < stretch.end) AS excerpts",
        )
        .selectExpr(
            *(
                "doc_id",
                "row_key",
                "origin.source",
                "shard",
                "size",
                "source_size",
                "target",
                "passes",
                "excerpts",
            ),
            "aggregate(excerpts, passes * size, (total, excerpt) -> total + excerpt.end - excerpt.start) AS taken",
        )
    )
