"""Correlations between the elements of a vector column with hundreds of dimensions.

Aggregating per pair would generate one row per pair and input row. Instead, each task accumulates the Gramian
of its vectors and only those matrices are merged, so the shuffle cost does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from creditloom.functions.sql import array_sql, literal
from creditloom.operators.covariance import CorrelationSummary
from creditloom.runtime import create_local_df

# Correlations below this magnitude are floating-point noise and are reported as 0.
MIN_CORRELATION = 1e-9


def vector_summary(
    rows: DataFrame, column: str, vector_size: int
) -> CorrelationSummary:
    """Summarise a column of arrays of ``vector_size`` non-null doubles. ``rows`` is scanned several times."""
    n = rows.count()
    if n < 2 or not vector_size:
        return CorrelationSummary(
            n,
            np.zeros(vector_size),
            np.zeros(vector_size),
            np.zeros((vector_size, vector_size)),
        )
    summary_expr = Summarizer.metrics("mean", "std", "min", "max").summary(
        array_to_vector(col(column))
    )
    means, stddevs, mins, maxs = (
        vector.toArray() for vector in rows.select(summary_expr).first()[0]
    )
    has_variance = mins < maxs

    # Standardise first, because MLlib treats a tiny variance as zero and does not centre sparse rows.
    scales = np.divide(1, stddevs, out=np.zeros(vector_size), where=has_variance)
    mean_expr, scale_expr = (
        f"{array_sql('{0}', map(literal, values))}[place]" for values in (means, scales)
    )
    standardised = expr(
        f"transform({column}, (entry, place) -> (entry - {mean_expr}) * {scale_expr})"
    )
    corr_matrix = Correlation.corr(
        rows.select(array_to_vector(standardised).alias("vector")), "vector"
    ).first()[0]
    correlations = np.where(
        np.outer(has_variance, has_variance), corr_matrix.toArray().clip(-1, 1), 0
    )
    return CorrelationSummary(n, means, stddevs * has_variance, correlations)


def correlation_pairs(
    spark: SparkSession, summary: CorrelationSummary, names: Sequence[str]
) -> DataFrame:
    """Return ``x``, ``y``, ``n`` and ``r`` for each upper-triangle pair; ``r`` is null if either element is constant."""
    correlations = np.where(
        np.abs(summary.correlations) < MIN_CORRELATION, 0, summary.correlations
    )
    correlations[~np.outer(summary.deviations > 0, summary.deviations > 0)] = np.nan
    records = [
        (name, names[position:], correlations[position - 1, position:])
        for position, name in enumerate(names, 1)
    ]
    return (
        create_local_df(spark, records, "x string, y array<string>, r array<double>")
        .selectExpr("x", "inline(arrays_zip(y, r))")
        .selectExpr("x", "y", f"{summary.n}L AS n", "nanvl(r, NULL) AS r")
    )
