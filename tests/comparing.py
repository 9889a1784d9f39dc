"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, base_dir: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in ``base_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(base_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def to_sorted_pandas(rows: DataFrame | pa.Table, *keys: str) -> pd.DataFrame:
    """Convert the rows to a pandas DataFrame sorted by ``keys``."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pandas().sort_values(list(keys)).reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        _sort_table(rows.toArrow() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_list(
            actual_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            actual_col, expected_col = (
                values.drop_null().to_numpy() for values in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.cast(expected_col.type).equals(expected_col):
            mismatch = next(
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: got {mismatch[0]!r} instead of {mismatch[1]!r}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def read_export(export_dir: Path) -> pd.DataFrame:
    """Read a directory of CSV part files without using Spark."""
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(export_dir.glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)
