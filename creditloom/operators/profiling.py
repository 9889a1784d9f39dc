"""Column profiling: counts, moments, percentiles and box-plot statistics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import DecimalType, FractionalType, IntegralType, StructField

from creditloom.functions.sql import exprs
from creditloom.operators.columns import unpivot_columns, text_columns, union_all
from creditloom.operators.quantiles import ColumnRange, exact_percentiles
from creditloom.runtime import run_concurrently, create_local_df

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

_COUNT_AGGREGATES = [
    "count(*) AS row_count",
    "count_if(value IS NULL) AS missing",
    "avg(int(value IS NULL)) AS missing_share",
]
_MOMENT_AGGREGATES = {
    "min_value": "min(value)",
    "max_value": "max(value)",
    "mean": "avg(value)",
    "std": "IF(min(value) < max(value), 1, 0) * sqrt(var_samp(value))",
    "variance": "IF(min(value) < max(value), 1, 0) * var_samp(value)",
    "skewness": "IF(min(value) < max(value), skewness(value), NULL)",
    "kurtosis": "IF(min(value) < max(value), kurtosis(value), NULL)",
}


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for every column of the given tables.

    All tables share two aggregations: one for values representable as bigint, and one for the rest as strings.
    """
    columns = [(name, field) for name, rows in tables.items() for field in rows.schema]
    stack_args = defaultdict(list)
    for column_index, (name, field) in enumerate(columns):
        sql_type, key_expr = _distinct_key_expr(field)
        stack_args[sql_type, name].append(
            f"{column_index}, cast({key_expr} AS {sql_type})"
        )
    dfs_by_type = defaultdict(list)
    for (sql_type, name), args in stack_args.items():
        dfs_by_type[sql_type].append(
            tables[name].selectExpr(
                f"stack({len(args)}, {', '.join(args)}) AS (number, value)"
            )
        )

    agg_exprs = exprs(
        "sum(count) AS row_count",
        "sum(IF(value IS NULL, count, 0)) AS missing",
        "count(value) AS n",
    )
    counts_df = union_all(
        union_all(dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(*agg_exprs)
        for dfs in dfs_by_type.values()
    )
    counts_by_index = {
        column_index: counts for column_index, *counts in counts_df.collect()
    }
    return create_local_df(
        counts_df.sparkSession,
        [
            (name, field.name, *counts_by_index.get(column_index, [0, 0, 0]))
            for column_index, (name, field) in enumerate(columns)
        ],
        "table_name string, column_name string, row_count bigint, missing bigint, distinct_values bigint",
    )


def profile_numeric(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return counts, moments and exact percentiles per column, using population skewness and excess kurtosis."""
    values_df = unpivot_columns(rows, columns).withColumn("weight", lit(1))
    percentile_names = [f"p{percent:02d}" for percent in percents]
    profiles = {
        name: {"column_name": name, "row_count": 0, "missing": 0, "distinct_values": 0}
        for name in columns
    }

    def add_aggregates(*aggregates: str) -> None:
        for row in values_df.groupBy("column_name").agg(*exprs(*aggregates)).collect():
            profiles[row.column_name].update(row.asDict())

    def add_moments_and_percentiles() -> None:
        add_aggregates(
            *_COUNT_AGGREGATES,
            *(f"{sql} AS {name}" for name, sql in _MOMENT_AGGREGATES.items()),
        )
        ranges = [
            ColumnRange(
                name,
                profile["row_count"] - profile["missing"],
                profile.get("min_value"),
                profile.get("max_value"),
            )
            for name, profile in profiles.items()
        ]
        for name, percentiles in exact_percentiles(
            values_df, ranges, [percent / 100 for percent in percents]
        ).items():
            profiles[name].update(zip(percentile_names, percentiles))

    add_distinct_counts = partial(
        add_aggregates, "count(DISTINCT value) AS distinct_values"
    )
    run_concurrently(
        rows.sparkSession, add_moments_and_percentiles, add_distinct_counts
    )

    field_types = {
        "column_name": "string",
        "row_count": "bigint",
        "missing": "bigint",
        "missing_share": "double",
    }
    field_types |= {"distinct_values": "bigint"} | dict.fromkeys(
        [*_MOMENT_AGGREGATES, *percentile_names], "double"
    )
    records = [
        [profile.get(field) for field in field_types] for profile in profiles.values()
    ]
    return create_local_df(
        rows.sparkSession,
        records,
        ", ".join(f"{field} {sql_type}" for field, sql_type in field_types.items()),
    )


def profile_categorical(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return value counts for each string column, including nulls, with percentages of the non-null rows."""
    values_df = unpivot_columns(
        rows, columns or text_columns(rows), kind="string"
    ).withColumnRenamed("value", "category")
    counts_df = values_df.groupBy("column_name", "category").agg(expr("count(*) AS n"))
    agg_exprs = exprs(
        "sum(n) FILTER (WHERE category IS NOT NULL) AS filled",
        "count(category) AS distinct_values",
    )
    totals_df = counts_df.groupBy("column_name").agg(*agg_exprs)
    return counts_df.join(broadcast(totals_df), "column_name").selectExpr(
        "column_name",
        "category",
        "n",
        "IF(category IS NULL, NULL, 100D * n / filled) AS pct",
        "distinct_values",
    )


def box_summary(values_df: DataFrame, divisor: int = 1) -> DataFrame:
    """Return the mean, exact quartiles, whiskers and outlier counts per column.

    ``values_df`` has ``column_name``, ``value`` and ``weight`` and is scanned several times. Output values
    are divided by ``divisor``, so amounts can be passed as integer cents to keep fence comparisons exact.
    """
    values_df = values_df.filter("value IS NOT NULL")
    ranges = (
        values_df.groupBy("column_name")
        .agg(*exprs("sum(weight)", "min(value)", "max(value)"))
        .collect()
    )
    quartiles_by_column = exact_percentiles(
        values_df, map(ColumnRange._make, ranges), [0.25, 0.5, 0.75]
    )
    quartiles_df = create_local_df(
        values_df.sparkSession,
        [(name, *quartiles) for name, quartiles in quartiles_by_column.items()],
        "column_name string, q1 double, median double, q3 double",
    )
    flagged_df = values_df.join(broadcast(quartiles_df), "column_name").selectExpr(
        "*",
        f"value < q1 - {IQR_MULTIPLIER} * (q3 - q1) AS low",
        f"value > q3 + {IQR_MULTIPLIER} * (q3 - q1) AS high",
    )
    agg_exprs = exprs(
        "sum(weight) AS n",
        f"sum(value * weight) / sum(weight) / {divisor} AS mean",
        *(
            f"max({quartile}) / {divisor} AS {quartile}"
            for quartile in ("q1", "median", "q3")
        ),
        f"min(value) FILTER (WHERE NOT (low OR high)) / {divisor} AS whisker_low",
        f"max(value) FILTER (WHERE NOT (low OR high)) / {divisor} AS whisker_high",
        "sum(IF(low, weight, 0)) AS outliers_low",
        "sum(IF(high, weight, 0)) AS outliers_high",
    )
    return flagged_df.groupBy("column_name").agg(*agg_exprs)


def _distinct_key_expr(field: StructField) -> tuple[str, str]:
    """Return the SQL type and expression of a collision-free key for counting the column's distinct values."""
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return "bigint", field.name
    if isinstance(data_type, DecimalType) and data_type.precision <= 15:
        return "bigint", f"rint(double({field.name}) * {10**data_type.scale})"
    # Adding 0 normalises -0.0 to 0.0 so that they count as one value.
    return "string", (
        f"{field.name} + 0" if isinstance(data_type, FractionalType) else field.name
    )
