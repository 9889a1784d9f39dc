"""Read and write RFC 4180 CSV so that string values round-trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import StructType

from creditloom.sources.records import has_multiline_values, read_records

# By default Spark escapes quotes with a backslash and trims whitespace, but a single space is a valid value here.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    separator: str = ",",
    line_end: str = "\n",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with a directory of CSV files with headers. Nulls are written as empty fields."""
    writer = rows.write.mode("overwrite").options(
        **CSV_OPTIONS, sep=separator, lineSep=line_end
    )
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    separator: str = ",",
    multiline: bool | None = None,
    written_by_spark: bool = False,
) -> DataFrame:
    """Read CSV files with headers. Empty fields become null, and a malformed row fails the read.

    ``schema`` is applied by position; if it is omitted, column names and types are inferred.
    Files are split across tasks. They are first scanned for multiline quoted values, which require
    a shuffle to reassemble. Set ``multiline`` to skip that scan: False if there are none, or True to
    read each file unsplit, which suits the many small files that Spark writes. Line endings within values
    are preserved unless ``written_by_spark`` is set, in which case they are normalised to Spark's own.
    """
    options = {**CSV_OPTIONS, "sep": separator, "mode": "FAILFAST"}
    if multiline is not None or not has_multiline_values(spark, path, separator):
        return spark.read.options(**options).csv(
            path, schema, multiLine=multiline, inferSchema=schema is None
        )
    schema = schema or read_csv(spark, path, separator=separator, multiline=True).schema
    parsed = from_csv(
        "value", schema if isinstance(schema, str) else schema.toDDL(), options
    )
    return read_records(spark, path, separator, written_by_spark).select(
        inline(array(parsed))
    )
