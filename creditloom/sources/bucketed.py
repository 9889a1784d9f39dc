"""Bucketed, sorted Parquet tables that let downstream joins and aggregations avoid a shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.folders import qualify_path
from creditloom.sources.settings import read_settings, write_settings

# Without this, Spark uses a bucketed table's partitioning but ignores its sort order and sorts again.
BUCKET_ORDERING_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], buckets: int
) -> None:
    """Overwrite a table bucketed by ``keys``, with one file per bucket, sorted by ``keys`` and then ``order``.

    The schema and bucket spec are saved with the data because the session catalog does not outlive the session.
    """
    spark = rows.sparkSession
    location = qualify_path(rows.sparkSession, f"{path}/rows")
    writer = (
        rows.repartition(buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys, *order)
    )
    writer.saveAsTable(_table_name(location), "parquet", "overwrite", path=location)
    schema_ddl = rows.schema.toNullable().toDDL()
    write_settings(
        spark,
        f"{path}/layout",
        {"columns": schema_ddl, "keys": keys, "order": order, "buckets": buckets},
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Register a table written by :func:`write_bucketed` in this session's catalog and read it."""
    layout = read_settings(spark, f"{path}/layout")
    location = qualify_path(spark, f"{path}/rows")
    table_name = _table_name(location)
    bucket_keys = ", ".join(layout["keys"])
    # The table is external, so this drops only the catalog entry, which may be stale after another session's write.
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(f"""CREATE TABLE {table_name} ({layout["columns"]}) USING parquet
        CLUSTERED BY ({bucket_keys}) SORTED BY ({", ".join([bucket_keys, *layout["order"]])}) INTO {layout["buckets"]} BUCKETS
        LOCATION {location!r}""")
    return spark.table(table_name)


def _table_name(location: str) -> str:
    return f"creditloom_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
