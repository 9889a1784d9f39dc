"""Writer for a job's output tables, exports and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.runtime import (
    default_settings,
    map_concurrently,
    parallelism,
    new_scratch_dir,
)
from creditloom.sources.delimited import read_csv, write_csv
from creditloom.sources.tables import table_path


class Outputs:
    """Writes named outputs under one directory. Reusing a name overwrites only that output.

    If ``folder`` is omitted, outputs go to a new scratch directory in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        path = table_path(self.folder, name)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def export(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a CSV export and read it back. Empty strings are read back as null."""
        write_csv(rows, self.path(name), partition_by=partition_by)
        has_string_columns = any(dtype == "string" for _, dtype in rows.dtypes)
        # Cap partition discovery parallelism; otherwise Spark launches one listing task per partition directory.
        discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism(self.spark)
            )
        }
        with default_settings(self.spark, discovery_settings if partition_by else {}):
            return read_csv(
                self.spark, self.path(name), rows.schema, multiline=has_string_columns
            ).select(rows.columns)

    def report(self, name: str, rows: DataFrame) -> None:
        """Write a human-readable CSV report under ``reports/``."""
        write_csv(rows, self.path(f"reports/{name}"))

    def reports(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several reports concurrently."""
        map_concurrently(
            self.spark, lambda name: self.report(name, tables[name]), tables
        )
