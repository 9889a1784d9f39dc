"""Parallel record reader for delimited files with multiline quoted values.

Spark reads each such file in a single task, because a line alone does not show whether it starts inside
a quoted value. However, every line either sets the quote state regardless of its previous value, toggles
it, or leaves it unchanged. The same holds for a whole file split, so cumulative window aggregations over
lines and then over splits recover the state of every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from creditloom.functions.sql import exprs
from creditloom.runtime import checkpoint, materialize


def has_multiline_values(spark: SparkSession, path: str, separator: str) -> bool:
    """Return whether any line ends inside a quoted value. Quotes within unquoted values are treated as literals."""
    line = col("value")
    return (
        spark.read.text(path)
        .filter(line.contains('"') & _ends_inside_quotes(line, separator))
        .count()
        > 0
    )


def read_records(
    spark: SparkSession, path: str, separator: str, written_by_spark: bool = False
) -> DataFrame:
    """Read each record into ``value`` without its line terminator, skipping file headers and blank lines.

    Line endings inside values are preserved. Spark's own writer is a special case: it replaces each line
    feed in a value with the record terminator, which is reverted when ``written_by_spark`` is set.
    """
    open_if_unquoted = _ends_inside_quotes(col("value"), separator)
    open_if_quoted = _ends_inside_quotes(concat(lit('"'), "value"), separator)
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        *exprs("_metadata.file_path AS file", "_metadata.file_block_start AS split"),
        monotonically_increasing_id().alias("place"),
        when(open_if_unquoted == open_if_quoted, open_if_unquoted.cast("int")).alias(
            "settles"
        ),
        (open_if_unquoted & ~open_if_quoted).cast("int").alias("turns"),
    )
    lines_df = materialize(
        _with_cumulative_quote_state(lines_df, "file, split", "place")
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        expr("max_by(struct(settles, turns), place) AS last")
    )
    splits_df = _with_cumulative_quote_state(
        splits_df.select("file", "split", "last.*"), "file", "split"
    )
    start_expr = "nvl(lag(nvl(settles, turns)) OVER (PARTITION BY file ORDER BY split), 0) AS start"
    continues_expr = "nvl(lag(open) OVER (PARTITION BY file, split ORDER BY place), start) AS continues"
    flagged_df = (
        lines_df.join(
            splits_df.selectExpr("file", "split", start_expr), ["file", "split"]
        )
        .selectExpr("*", "nvl(settles, start ^ turns) AS open")
        .selectExpr(
            "*",
            continues_expr,
            "split = 0 AND place = min(place) OVER (PARTITION BY file, split) AS is_header",
        )
    )

    # Merging within splits first leaves at most two fragments per split for the single per-file task.
    fragments_df = checkpoint(
        _merge_continuation_lines(flagged_df, "file, split", "place")
    )
    cross_split_df = _merge_continuation_lines(
        fragments_df.filter("continues + open > 0"), "file", "split, place"
    )
    records_df = fragments_df.filter("continues + open = 0").unionByName(
        cross_split_df, allowMissingColumns=True
    )
    without_cr = regexp_replace(
        "value", r"\r(?=\n|\z)" if written_by_spark else r"\r\z", ""
    )
    value = when(col("value").endswith("\r"), without_cr).otherwise(col("value"))
    return (
        records_df.filter("NOT is_header")
        .select(value.alias("value"))
        .filter("value != ''")
    )


def _ends_inside_quotes(line: Column, separator: str) -> Column:
    """Return whether a line ends inside a quoted value, assuming it starts a new record."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    open_quoted = '"(?:[^"]++|"")*+'
    return line.rlike(
        rf'^(?:(?:{open_quoted}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{open_quoted}\z'
    )


def _with_cumulative_quote_state(
    transitions_df: DataFrame, partition_by: str, order: str
) -> DataFrame:
    """Accumulate quote transitions: ``settles`` is the resulting state if known, else ``turns`` flags a net toggle."""
    running_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    )
    parity_df = transitions_df.withColumn(
        "turns", expr(f"bit_xor(turns) {running_window}")
    )
    return parity_df.withColumn(
        "settles", expr(f"last(settles ^ turns, true) {running_window} ^ turns")
    )


def _merge_continuation_lines(
    df: DataFrame, partition_by: str, order: str
) -> DataFrame:
    """Append each fragment flagged ``continues`` to the preceding fragment in its window partition."""
    record_id = f"sum(1 - continues) OVER (PARTITION BY {partition_by} ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS record"
    aggs = exprs(
        f"array_join(sort_array(collect_list(struct({order}, value))).value, '\\n') AS value",
        *(f"max_by(open, struct({order})) AS open", "min(continues) AS continues"),
        *("min(place) AS place", "any(is_header) AS is_header"),
    )
    return (
        df.selectExpr("*", record_id)
        .groupBy(*partition_by.split(", "), "record")
        .agg(*aggs)
        .drop("record")
    )
