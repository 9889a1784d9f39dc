"""Correlations and significance tests. Aggregation runs in Spark; only one row per test is collected."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.sql import exprs
from creditloom.functions.tails import chi_square_p_value, student_t_p_value
from creditloom.operators.columns import unpivot_columns
from creditloom.operators.covariance import (
    RELATIVE_TOLERANCE,
    correlation_summary,
    pair_moments,
)
from creditloom.operators.ranking import mid_ranks
from creditloom.runtime import create_local_df

SIGNIFICANCE_LEVEL = 0.05


def pearson_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and Pearson's ``r`` for each column pair ``x``, ``y``, using rows where both are non-null."""
    records = [
        (x, y, moments.n, moments.r)
        for (x, y), moments in pair_moments(rows, combinations(columns, 2)).items()
    ]
    return create_local_df(
        rows.sparkSession, records, "x string, y string, n bigint, r double"
    )


def spearman_matrix(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the Spearman rank correlation of each column pair, using rows where all ``columns`` are non-null.

    ``rows`` must be unique on ``key``. It is scanned twice, so checkpoint it if it is a derived DataFrame.
    """
    return pearson_matrix(
        mid_ranks(rows.dropna(subset=list(columns)), key, columns), columns
    )


def extreme_correlations(correlations_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest and lowest correlations, each with its ``side`` and its rank ``place``."""
    stacked_df = correlations_df.filter("r IS NOT NULL").selectExpr(
        "*", "stack(2, 'highest', -r, 'lowest', r) AS (side, sort_key)"
    )
    # Treat correlations that differ only by floating-point error as ties, and break ties by column name.
    rank_expr = "row_number() OVER (PARTITION BY side ORDER BY round(sort_key, 13), x, y) AS place"
    return stacked_df.selectExpr("side", rank_expr, "x", "y", "r").filter(
        f"place <= {top_n}"
    )


def correlation_tests(
    rows: DataFrame, features: Sequence[str], target: str = "status"
) -> DataFrame:
    """Return each feature's correlation with the target, with its t statistic and two-sided p-value."""

    def run_t_test(feature: str, n: int, r: float | None) -> tuple:
        if r is None or n < 3:
            return feature, n, r, None, None
        if abs(r) == 1:
            return feature, n, r, None, 0.0
        t = r * ((n - 2) / (1 - r * r)) ** 0.5
        return feature, n, r, t, round(student_t_p_value(t, n - 2), 4)

    moments_by_pair = pair_moments(rows, [(feature, target) for feature in features])
    results = [
        run_t_test(feature, moments.n, moments.r)
        for (feature, _), moments in moments_by_pair.items()
    ]
    return create_local_df(
        rows.sparkSession,
        results,
        "feature string, n bigint, r double, t double, p_value double",
    )


def chi_square_tests(
    crosstab_df: DataFrame, outcomes: Sequence[str] = ("unpaid", "paid")
) -> DataFrame:
    """Run a chi-square test of independence for each ``feature``, with Yates' correction on 2 x 2 tables.

    ``crosstab_df`` has one row per feature and category and one count column per outcome.
    """
    observed_df = unpivot_columns(
        crosstab_df,
        outcomes,
        "outcome",
        keep=["feature", f"{' + '.join(outcomes)} AS row_total"],
    )
    marginals_df = observed_df.groupBy("feature", "outcome").agg(
        *exprs(
            "sum(value) AS column_total",
            "sum(row_total) AS n",
            "count(*) AS categories",
        )
    )
    dof_expr = (
        "int((categories - 1) * (count(*) OVER (PARTITION BY feature) - 1)) AS dof"
    )
    expected_expr = "(row_total * column_total / n)"
    difference_expr = f"greatest(abs(value - {expected_expr}) - IF(dof = 1, 0.5, 0), 0)"
    statistic_rows = (
        observed_df.join(
            marginals_df.filter("column_total > 0").selectExpr("*", dof_expr),
            ["feature", "outcome"],
        )
        .groupBy("feature", "n", "dof")
        .agg(
            expr(
                f"IF(dof = 0, 0D, sum(pow({difference_expr}, 2) / {expected_expr})) AS statistic"
            )
        )
        .collect()
    )
    results = [
        (*row, chi_square_p_value(row.statistic, row.dof)) for row in statistic_rows
    ]
    schema = "feature string, n bigint, dof int, statistic double, p_value double"
    return create_local_df(crosstab_df.sparkSession, results, schema)


def ols_significance(
    rows: DataFrame, features: Sequence[str], target: str = "status"
) -> DataFrame:
    """Fit an OLS regression of the target on all features and return each coefficient with its t-test.

    The estimates are null if there are too few rows, the fit is perfect or the terms are collinear.
    """
    summary = correlation_summary(rows, [*features, target])
    terms = ["intercept", *features]
    dof = summary.n - len(features) - 1
    schema = """term string, n bigint, coefficient double, std_error double,
        t double, p_value double, significant boolean"""
    # A constant column has a zero row in the correlation matrix, so one check covers every degenerate case.
    if dof < 1 or np.linalg.eigvalsh(summary.correlations)[0] < RELATIVE_TOLERANCE:
        return create_local_df(
            rows.sparkSession,
            [(term, summary.n, *[None] * 5) for term in terms],
            schema,
        )

    # Solving with the correlation matrix keeps the system well conditioned when feature scales differ widely.
    inverse_corr = np.linalg.inv(summary.correlations[:-1, :-1])
    target_corr = summary.correlations[:-1, -1]
    means = summary.means[:-1]
    stddevs = summary.deviations[:-1]
    slopes = inverse_corr @ target_corr * summary.deviations[-1] / stddevs
    residual_variance = (
        (1 - target_corr @ inverse_corr @ target_corr)
        * summary.deviations[-1] ** 2
        * (summary.n - 1)
        / dof
    )
    slope_covariance = (
        residual_variance * inverse_corr / np.outer(stddevs, stddevs) / (summary.n - 1)
    )
    coefficients = [summary.means[-1] - slopes @ means, *slopes]
    std_errors = np.sqrt(
        [
            residual_variance / summary.n + means @ slope_covariance @ means,
            *np.diag(slope_covariance),
        ]
    )

    def run_t_test(term: str, coefficient: float, std_error: float) -> tuple:
        p_value = round(student_t_p_value(coefficient / std_error, dof), 5)
        return (
            term,
            summary.n,
            coefficient,
            std_error,
            coefficient / std_error,
            p_value,
            bool(p_value <= SIGNIFICANCE_LEVEL),
        )

    return create_local_df(
        rows.sparkSession, map(run_t_test, terms, coefficients, std_errors), schema
    )
