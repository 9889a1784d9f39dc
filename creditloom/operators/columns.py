"""Generic helpers for selecting, unpivoting and rounding DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround
from pyspark.sql.types import FractionalType, NumericType, StringType


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns, which are treated as categorical."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str],
    name_col: str = "column_name",
    keep: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot to long format (``keep``, ``name_col`` and ``value``) so that a single pass covers all columns."""
    stack_args = ", ".join(
        f"'{column}', cast(`{column}` AS {kind})" for column in columns
    )
    return rows.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS ({name_col}, value)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def round_report(rows: DataFrame, decimals: int) -> DataFrame:
    """Round every fractional column using half-even rounding. Intended as the final step before reporting."""
    fractional_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, FractionalType)
    ]
    return rows.withColumns(
        {column: bround(column, decimals) for column in fractional_cols}
    )
