"""Means, standard deviations and correlations of multiple columns, computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.sql import array_sql, exprs

# An unexplained variance fraction below this is treated as rounding error, i.e. a perfect correlation.
RELATIVE_TOLERANCE = 1e-13


class PairMoments(NamedTuple):
    """The first column's mean and sample standard deviation, and the pair's correlation, over ``n`` complete rows.

    A constant column has a standard deviation of 0 and an undefined (``None``) correlation.
    """

    n: int = 0
    mean: float = 0.0
    deviation: float = 0.0
    r: float | None = None


@dataclass(frozen=True)
class CorrelationSummary:
    """A constant column has a standard deviation of 0 and an all-zero ``correlations`` row, including the diagonal."""

    n: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray


def pair_moments(
    rows: DataFrame, pairs: Iterable[tuple[str, str]]
) -> dict[tuple[str, str], PairMoments]:
    """Compute the moments of each pair of columns.

    Each row is exploded into one row per pair to keep the aggregate narrow. A single aggregate over all pairs
    would be too wide for Spark's code generation.
    """
    pairs = list(pairs)
    columns = sorted({column for pair in pairs for column in pair})
    pair_indices = (
        f"{pair_idx}, {columns.index(x)}, {columns.index(y)}"
        for pair_idx, (x, y) in enumerate(pairs)
    )
    values = (
        rows.selectExpr(f"{array_sql('double({0})', columns)} AS cells")
        .selectExpr(
            "cells", f"inline({array_sql('struct({0})', pair_indices)}) AS (pair, i, j)"
        )
        .selectExpr("pair", "cells[i] AS x", "cells[j] AS y")
        .dropna()
    )
    stddevs_expr = array_sql("IF(min({0}) < max({0}), stddev_samp({0}), 0)", ["x", "y"])
    pair_stats = values.groupBy("pair").agg(
        *exprs("count(*)", "avg(x)", stddevs_expr, "covar_samp(x, y)")
    )

    moments = dict.fromkeys(pairs, PairMoments())
    for pair_idx, n, mean, (stddev_x, stddev_y), covariance in pair_stats.collect():
        r = covariance / stddev_x / stddev_y if stddev_x and stddev_y else None
        is_perfect = r is not None and 1 - r * r < RELATIVE_TOLERANCE
        moments[pairs[pair_idx]] = PairMoments(
            n, mean, stddev_x, float(round(r)) if is_perfect else r
        )
    return moments


def correlation_summary(rows: DataFrame, columns: Sequence[str]) -> CorrelationSummary:
    """Compute means, standard deviations and correlations over the rows with no missing values in ``columns``."""
    moments = pair_moments(
        rows.dropna(subset=list(columns)), combinations_with_replacement(columns, 2)
    )
    correlations = [
        [(moments.get((x, y)) or moments[y, x]).r or 0.0 for y in columns]
        for x in columns
    ]
    counts, means, stddevs, _ = zip(*(moments[column, column] for column in columns))
    return CorrelationSummary(
        counts[0], np.array(means), np.array(stddevs), np.array(correlations)
    )
