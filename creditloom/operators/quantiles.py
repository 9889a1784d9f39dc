"""Exact percentiles without a global sort or collecting the values in a single task.

Spark's ``percentile`` gathers a group's distinct values in one task. This module instead tracks the value
interval containing each target rank: every scan builds a histogram of the interval and narrows it to the
bin containing the rank. Monetary columns converge in two to four scans, which shuffle only bin counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.functions.numbers import bin_index
from creditloom.functions.sql import exprs
from creditloom.operators.ordering import search_sorted
from creditloom.runtime import create_local_df

BINS_PER_SCAN = 16_384


class ColumnRange(NamedTuple):
    """The weighted count, minimum and maximum of a column's values."""

    column_name: str
    n: int
    low: float
    high: float


class _RankInterval(NamedTuple):
    column_name: str
    low: float
    high: float
    values_below: int


def exact_percentiles(
    values_df: DataFrame,
    ranges: Iterable[ColumnRange],
    quantiles: Sequence[float],
    num_bins: int = BINS_PER_SCAN,
) -> dict[str, list[float]]:
    """Return each column's percentiles, linearly interpolated at position ``quantile * (n - 1)`` in sort order.

    ``values_df`` has ``column_name``, ``value`` and ``weight``, where ``weight`` is the value's frequency.
    """
    ranges = [column_range for column_range in ranges if column_range.n]
    intervals = {
        (name, round_fn(quantile * (n - 1))): _RankInterval(name, low, high, 0)
        for name, n, low, high in ranges
        for quantile in quantiles
        for round_fn in (math.floor, math.ceil)
    }
    while any(interval.low < interval.high for interval in intervals.values()):
        intervals |= _refine_intervals(values_df, intervals, num_bins)

    def interpolate(name: str, position: float) -> float:
        lower, upper = (
            intervals[name, round_fn(position)].low
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (position - math.floor(position))

    return {
        name: [interpolate(name, quantile * (n - 1)) for quantile in quantiles]
        for name, n, _, _ in ranges
    }


def _refine_intervals(
    values_df: DataFrame, intervals: dict[tuple[str, int], _RankInterval], num_bins: int
) -> dict[tuple[str, int], _RankInterval]:
    """Narrow the unresolved intervals in one scan, collecting at most ``num_bins`` rows per distinct interval."""
    unresolved = sorted(
        {interval for interval in intervals.values() if interval.low < interval.high}
    )
    interval_ids = {
        interval: interval_id for interval_id, interval in enumerate(unresolved)
    }
    intervals_by_column = {
        name: list(group)
        for name, group in groupby(unresolved, lambda interval: interval.column_name)
    }
    bounds_df = create_local_df(
        values_df.sparkSession,
        [
            (
                name,
                interval_ids[group[0]],
                [x.low for x in group],
                [x.high for x in group],
            )
            for name, group in intervals_by_column.items()
        ],
        "column_name string, first int, lows array<double>, highs array<double>",
    )
    # A column's intervals are disjoint, so searching the lower bounds finds a value's only candidate interval.
    max_intervals = max(map(len, intervals_by_column.values()))
    # Emit the interval from a generator so that the filter is not pushed down into every step of the search.
    interval_expr = "stack(1, first + passed - 1, get(lows, passed - 1), get(highs, passed - 1)) AS (bracket, low, high)"
    histogram = (
        search_sorted(
            values_df.join(broadcast(bounds_df), "column_name"),
            "lows",
            "value",
            max_intervals,
            "passed",
        )
        .selectExpr("value", "weight", interval_expr)
        .filter("value <= high")
        .groupBy("bracket", bin_index("value", "low", "high", num_bins).alias("bin"))
        .agg(*exprs("sum(weight) AS n", "min(value) AS low", "max(value) AS high"))
        .toArrow()
        .sort_by("bin")
    )
    bin_interval_ids, counts, lows, highs = (
        histogram[column].to_numpy() for column in ("bracket", "n", "low", "high")
    )

    refined = {}
    for (name, rank), interval in intervals.items():
        if interval in interval_ids:
            indices = np.flatnonzero(bin_interval_ids == interval_ids[interval])
            start_ranks = (
                interval.values_below + np.cumsum(counts[indices]) - counts[indices]
            )
            target_bin = np.searchsorted(start_ranks, rank, side="right") - 1
            refined[name, rank] = _RankInterval(
                name,
                float(lows[indices[target_bin]]),
                float(highs[indices[target_bin]]),
                int(start_ranks[target_bin]),
            )
    return refined
