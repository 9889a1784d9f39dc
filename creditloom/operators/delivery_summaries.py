"""Persisted monthly sketches of ledger deliveries, used to profile any period without rescanning the ledger.

Percentiles come from KLL sketches (Karnin, Lang and Liberty, 2016) and frequent amounts from Misra-Gries
counters, both built into Spark. A monthly summary takes a few hundred kilobytes regardless of row count.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_format, explode, expr, lit, trunc

from creditloom.functions.sql import array_sql, exprs
from creditloom.operators.ledger import with_transaction_day
from creditloom.operators.profiling import PERCENTS
from creditloom.runtime import checkpoint
from creditloom.sources.folders import list_committed_dirs

PROFILED_COLUMNS = ("amount", "balance")
MOST_FREQUENT = 20
# Keeps the percentile rank error below 0.14% of the row count, with 99% confidence.
QUANTILE_SKETCH_SIZE = 2_048
# Keeps the frequency error below 0.1% of the row count.
COUNTERS = 3_000
# The counters evict every amount in a month with no frequent ones. As a fallback, one amount is sampled from
# each of this many hash buckets, so the top-k list can be padded with amounts that actually occurred.
WITNESSES = 128
# Approximate maximum number of partial sketches merged by a single task.
FAN_IN = 1_024

_PERIOD_FORMATS = ("yyyy-MM", "yyyy-QQQ", "yyyy")


class DeliverySummaries:
    """A directory with one table per delivery, each holding one row per month and profiled column."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/delivery_summaries"

    def add(self, delivery: str, ledger: DataFrame) -> None:
        """Summarise a delivery's dated transactions without reading other deliveries. Reusing a name overwrites it."""
        if not re.fullmatch(r"\w[\w.-]*", delivery):
            raise ValueError(
                f"A delivery's name may hold only letters, digits, dots and dashes, unlike {delivery!r}."
            )
        writer = monthly_sketches(ledger).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/delivery={delivery}", mode="overwrite")

    def read(self) -> DataFrame:
        """Read the summaries of all committed deliveries."""
        if not (
            committed_dirs := list_committed_dirs(self.spark, f"{self.path}/delivery=*")
        ):
            raise FileNotFoundError(
                f"No delivery has been summarised in {self.path} yet."
            )
        return self.spark.read.parquet(
            *(f"{self.path}/{name}" for name in committed_dirs)
        )

    def profile(self, first_month: str, last_month: str) -> DataFrame:
        """Run :func:`profile_periods` on an inclusive range of months, such as ``1999-03`` to ``2000-02``."""
        in_range = self.read().filter(
            date_format("month", "yyyy-MM").between(first_month, last_month)
        )
        return profile_periods(
            in_range.withColumn("period", lit(f"{first_month}/{last_month}"))
        )

    def profile_calendar(self) -> DataFrame:
        """Run :func:`profile_periods` on every month, quarter and year, and on the overall period ``all``."""
        periods = array(
            *(date_format("month", pattern) for pattern in _PERIOD_FORMATS), lit("all")
        )
        return profile_periods(self.read().withColumn("period", explode(periods)))


def monthly_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the count ``n`` and a ``quantiles`` sketch for each ``month`` and ``column_name`` that has values.

    Rows for ``amount`` also have top-k ``counters`` and ``seen``, a sample of observed values.
    """
    month = trunc("trans_day", "month").alias("month")
    values = with_transaction_day(ledger).select(
        month, *(col(name).cast("double") for name in PROFILED_COLUMNS)
    )
    values = values.filter("month IS NOT NULL")
    sketch_template = f"""struct('{{0}}' AS column_name, count({{0}}) AS n,
        kll_sketch_agg_double({{0}}, {QUANTILE_SKETCH_SIZE}) AS quantiles)"""
    counters = f"approx_top_k_accumulate(amount, {COUNTERS}) FILTER (WHERE amount IS NOT NULL) AS counters"
    by_task_group = values.withColumn(
        "tasks", expr(f"spark_partition_id() DIV {FAN_IN}")
    ).groupBy("month", "tasks")
    sketches = by_task_group.agg(
        *exprs(f"{array_sql(sketch_template, PROFILED_COLUMNS)} AS columns", counters)
    )
    partials = checkpoint(sketches.selectExpr("month", "inline(columns)", "counters"))

    bucket_mins = values.groupBy(
        "month", expr(f"pmod(xxhash64(amount), {WITNESSES})")
    ).agg(F.min("amount").alias("one"))
    samples = bucket_mins.groupBy("month").agg(
        *exprs("'amount' AS column_name", "collect_list(one) AS seen")
    )
    return _merge_summaries(partials, "month").join(
        samples, ["month", "column_name"], "left"
    )


def profile_periods(
    summaries: DataFrame, percents: Sequence[int] = PERCENTS, top_k: int = MOST_FREQUENT
) -> DataFrame:
    """Merge monthly summaries by ``period`` and return each column's exact ``n``, percentiles and frequent amounts.

    Where ``kind`` is ``percentile``, ``place`` is the percent. Where it is ``frequent``, ``place`` is the
    amount's rank by descending estimated ``frequency``, with ties broken by ``value``.
    """
    merged = checkpoint(_merge_summaries(summaries, "period"))
    estimates = f"kll_sketch_get_quantile_double(quantiles, {array_sql('{0}D / 100', percents)})"
    percentiles = merged.selectExpr(
        *(
            "period",
            "column_name",
            "'percentile' AS kind",
            "n",
            "bigint(NULL) AS frequency",
        ),
        f"inline(arrays_zip({array_sql('{0}', percents)}, {estimates})) AS (place, value)",
    )
    amounts = merged.filter("column_name = 'amount'")
    frequencies = amounts.selectExpr(
        "period",
        f"inline(approx_top_k_estimate(counters, {COUNTERS})) AS (value, frequency)",
    )
    samples = summaries.selectExpr(
        "period", "explode(seen) AS value", "1L AS frequency"
    )
    frequent = (
        frequencies.unionByName(samples)
        .groupBy("period", "value")
        .agg(F.max("frequency").alias("frequency"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY period ORDER BY frequency DESC, value) AS place",
        )
        .filter(f"place <= {top_k}")
        .join(
            amounts.selectExpr("period", "column_name", "'frequent' AS kind", "n"),
            "period",
        )
    )
    return percentiles.unionByName(frequent).select(
        "period", "column_name", "kind", "place", "n", "value", "frequency"
    )


def _merge_summaries(summaries: DataFrame, by: str) -> DataFrame:
    """Merge summaries into one row per ``by`` value and profiled column."""
    non_empty = summaries.filter("n > 0")
    quantiles = exprs(
        "sum(n) AS n",
        f"kll_merge_agg_double(quantiles, {QUANTILE_SKETCH_SIZE}) AS quantiles",
    )
    counters = expr(f"approx_top_k_combine(counters, {COUNTERS}) AS counters")
    amounts = (
        non_empty.filter("column_name = 'amount'")
        .groupBy(by, "column_name")
        .agg(counters)
    )
    return (
        non_empty.groupBy(by, "column_name")
        .agg(*quantiles)
        .join(amounts, [by, "column_name"], "left")
    )
