"""Single-pass approximate statistics for ledgers too large to profile exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from creditloom.functions.sql import exprs
from creditloom.operators.profiling import PERCENTS

# The rank error of an approximate percentile is at most 1/4,000 of the row count.
RANK_ACCURACY = 4_000
# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
HLL_PRECISION = 14


def approx_percentiles(
    rows: DataFrame,
    group_column: str,
    columns: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    accuracy: int = RANK_ACCURACY,
) -> DataFrame:
    """Return the exact count ``n`` and an ``estimate`` of each percentile ``pct``, per group and column."""
    quantiles_sql = ", ".join(str(percent / 100) for percent in percents)
    summaries_sql = ", ".join(
        f"""struct('{column}' AS column_name, count({column}) AS n,
            percentile_approx(double({column}), array({quantiles_sql}), {accuracy}) AS estimates)"""
        for column in columns
    )
    return (
        rows.groupBy(group_column)
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(group_column, "inline(summaries)")
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({', '.join(map(str, percents))}), estimates)) AS (pct, estimate)",
        )
        .select(group_column, "column_name", "pct", "n", "estimate")
    )


def approx_distinct_by_period(
    rows: DataFrame, date_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per month, per year and overall (``all``).

    ``columns`` maps each output column name to an integer or string input column. HyperLogLog sketches
    are built once per month and merged for longer periods.
    """
    sketch_exprs = (
        f"hll_sketch_agg({column}, {HLL_PRECISION}) AS {name}"
        for name, column in columns.items()
    )
    monthly_df = rows.groupBy(trunc(date_column, "month").alias("month")).agg(
        *exprs("count(*) AS row_count", *sketch_exprs)
    )
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    union_exprs = (f"hll_union_agg({name}) AS {name}" for name in columns)
    merged_df = (
        monthly_df.selectExpr("*", period_expr)
        .groupBy("period")
        .agg(*exprs("sum(row_count) AS row_count", *union_exprs))
    )
    # Self-union each sketch: an unmerged estimate depends on update order, a merged one only on the registers.
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}" for name in columns
    )
    return merged_df.selectExpr("period", "row_count", *estimate_exprs)
