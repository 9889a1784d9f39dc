"""Upserts and deletes on partitioned Parquet, for jobs that update a table incrementally."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number

from creditloom.functions.sql import literal
from creditloom.operators.joins import split_by_keys
from creditloom.runtime import get_parallelism, clone_session, create_local_df
from creditloom.sources.folders import list_committed_dirs, list_partition_values
from creditloom.sources.settings import read_settings, write_settings

ROWS_PER_RANGE = 1_000_000
# Ranges beyond this limit wrap around and share partitions, so sparse keys cannot each create a directory.
MAX_RANGE_PARTITIONS = 16_384
MIN_ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 500_000
# Each task rewrites only a few files, so it can keep one writer open per key range. Otherwise Spark would sort
# all of the task's rows by range, and in memory they take about 20 times their on-disk size.
REWRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


class KeyedTable:
    """A table with one row per key, range-partitioned on its first key column, which must be numeric or a date.

    Merging a batch logs its changes and writes a new ``version`` of only the affected key ranges (copy-on-write).
    A version becomes visible once Spark commits it, and merging the latest batch ID again overwrites it,
    so a job that fails at any point can safely retry its batch.

    Keys must not be null. On a key conflict the later batch wins, unless a ``precedence``
    column is given, in which case the higher value wins regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.precedence = precedence
        self._known_layout = None

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return max(self._complete("rows/version"), default=None)

    def create(
        self, rows: DataFrame, batch: int = 0, drop_copies: bool = False
    ) -> None:
        """Create or replace the table from rows with unique keys.

        With ``drop_copies``, exact duplicate rows are allowed and are removed in the range-partitioning shuffle.
        """
        metadata_exprs = f"{batch}L AS _batch", "false AS _deleted"
        with_key_range = rows.withColumn(
            "key_range", self._key_range(rows.selectExpr("*", *metadata_exprs))
        )
        repartitioned = self._dealt(with_key_range, drop_copies).selectExpr(
            "*", *metadata_exprs
        )
        # Write a tombstone to each existing range so that it gets a new version even if it is now empty.
        tombstones = (
            self._stored(before=batch)
            .dropDuplicates(["key_range"])
            .withColumn("_deleted", lit(True))
        )
        sorted_df = repartitioned.unionByName(tombstones).sortWithinPartitions(
            "key_range", *self.keys
        )
        self._write(sorted_df, f"rows/version={batch}", "key_range")

    def merge(
        self,
        batch: int,
        rows: DataFrame,
        delete_where: str = "false",
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Upsert the given ``columns`` of ``rows``. Rows that match ``delete_where`` delete their key instead."""
        with_metadata = rows.selectExpr(
            *columns, f"{batch}L AS _batch", f"({delete_where}) IS TRUE AS _deleted"
        )
        self._write(with_metadata, f"changes/batch={batch}")
        changes = self._rewriter.read.schema(with_metadata.schema).parquet(
            f"{self.path}/changes/batch={batch}"
        )
        changes = changes.withColumn("key_range", self._key_range(changes))
        existing = self._stored(before=batch, near=changes, spark=self._rewriter)
        matched, unchanged = split_by_keys(existing, changes.select(self.keys))

        # Rank only the changed keys; the other rows in each range just pass through a filter.
        candidates = changes.unionByName(matched) if self.precedence else changes
        latest = get_latest_per_key(
            candidates, self.keys, [self.precedence or "_batch", "_batch"]
        )
        merged = latest.hint("rebalance", "key_range").unionByName(unchanged)
        self._write(merged, f"rows/version={batch}", "key_range")

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later merges do not affect the returned DataFrame."""
        if (last_batch := self.last_batch()) is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
        return self._stored(before=last_batch + 1).drop(
            "_batch", "_deleted", "key_range"
        )

    def lookup(self, rows: DataFrame, before: int) -> DataFrame | None:
        """Look up the keys of ``rows`` in the snapshot preceding batch ``before``, or return None if there is none.

        Only the first key column is required in ``rows``. Partitions that cannot contain the keys are pruned.
        """
        if not any(version < before for version in self._complete("rows/version")):
            return None
        lookup_keys = rows.select([key for key in self.keys if key in rows.columns])
        matched, _ = split_by_keys(self._stored(before, near=lookup_keys), lookup_keys)
        return matched.drop("_batch", "_deleted", "key_range")

    def around(self, rows: DataFrame, before: int) -> DataFrame:
        """Read the key ranges covering ``rows`` prior to batch ``before``: a join-free superset of :meth:`lookup`."""
        return self._stored(before, near=rows).drop("_batch", "_deleted", "key_range")

    def changes_since(self, batch: int) -> DataFrame | None:
        """Return the changes from the one or more consecutive batches after ``batch``, or None if any has expired."""
        batch_ids = range(batch + 1, self.last_batch() + 1)
        if not set(batch_ids) <= set(self._complete("changes/batch")):
            return None
        reader = self.spark.read.schema(self._layout()["columns"])
        return reader.parquet(
            *(f"{self.path}/changes/batch={batch_id}" for batch_id in batch_ids)
        ).drop("_batch", "_deleted")

    def superseded(self) -> list[str]:
        """List the directories a retention policy can expire: those not needed for reads or to retry the last batch."""
        last_batch = self.last_batch() or 0
        retained_versions = self._versions(before=last_batch)
        subdirs = [
            f"changes/batch={batch_id}"
            for batch_id in self._complete("changes/batch")
            if batch_id < last_batch
        ]
        for version, key_range in self._partitions():
            if version < retained_versions.get(key_range, version):
                subdirs.append(f"rows/version={version}/key_range={key_range}")
        return [f"{self.path}/{subdir}" for subdir in subdirs]

    @cached_property
    def _rewriter(self) -> SparkSession:
        """Dedicated session for merges. Unsetting their settings on a shared session would fail a concurrent write."""
        return clone_session(self.spark, defaults=REWRITE_SETTINGS)

    def _stored(
        self,
        before: int,
        near: DataFrame | None = None,
        spark: SparkSession | None = None,
    ) -> DataFrame:
        """Read the snapshot preceding batch ``before``, optionally pruned to the key ranges of ``near``."""
        spark = spark or self.spark
        versions, schema_ddl = (
            self._versions(before),
            f"{self._layout()['columns']}, key_range int",
        )
        if len(versions) > 1 and near is not None:
            requested_ranges = {
                key_range
                for (key_range,) in near.select(self._key_range(near))
                .distinct()
                .collect()
            }
            versions = {
                key_range: versions[key_range]
                for key_range in requested_ranges & versions.keys()
            }
        if not versions:
            return create_local_df(spark, [], schema_ddl)
        reader = spark.read.schema(f"{schema_ddl}, version bigint").option(
            "basePath", f"{self.path}/rows"
        )
        rows = reader.parquet(
            *(
                f"{self.path}/rows/version={version}"
                for version in set(versions.values())
            )
        )
        partition_ids = ", ".join(
            str(version * MAX_RANGE_PARTITIONS + key_range)
            for key_range, version in versions.items()
        )
        return rows.filter(
            f"version * {MAX_RANGE_PARTITIONS} + key_range IN ({partition_ids}) AND NOT _deleted"
        ).drop("version")

    def _dealt(self, rows: DataFrame, drop_copies: bool) -> DataFrame:
        """Repartition into bounded-size tasks that span as few key ranges as possible, co-locating equal keys."""
        range_sizes = dict(sorted(rows.groupBy("key_range").count().collect()))
        if drop_copies and (
            skewed_ranges := [
                key_range
                for key_range, size in range_sizes.items()
                if size > 2 * ROWS_PER_RANGE
            ]
        ):
            # The skew may come from duplicates of one row. Deduplicate map-side so they do not all land in one task.
            is_skewed = col("key_range").isin(skewed_ranges)
            rows = rows.filter(~is_skewed).unionByName(
                rows.filter(is_skewed).distinct()
            )
        *offsets, row_count = accumulate(range_sizes.values(), initial=0)
        rows_per_task = min(
            max(math.ceil(row_count / get_parallelism(self.spark)), MIN_ROWS_PER_TASK),
            MOST_ROWS_PER_TASK,
        )
        ranges = create_local_df(
            self.spark,
            zip(range_sizes, offsets, range_sizes.values()),
            "key_range int, _start long, _size long",
        )
        task_id_expr = f"int((_start + pmod(xxhash64({', '.join(self.keys)}), _size)) DIV {rows_per_task})"
        with_task_id = rows.join(broadcast(ranges), "key_range", "left").select(
            *rows.columns, expr(task_id_expr).alias("_task")
        )
        repartitioned = with_task_id.repartitionById(
            max(math.ceil(row_count / rows_per_task), 1), "_task"
        )
        if drop_copies:
            # One sort both groups duplicates and orders the file. distinct() would hold two more copies of each row.
            dedup_columns = list(
                dict.fromkeys(["key_range", *self.keys, *repartitioned.columns])
            )
            repartitioned = get_latest_per_key(repartitioned, dedup_columns, ["_task"])
        return repartitioned.drop("_task")

    def _versions(self, before: int) -> dict[int, int]:
        """Map each key range to its latest committed version prior to batch ``before``."""
        committed = {
            version for version in self._complete("rows/version") if version < before
        }
        return {
            key_range: version
            for version, key_range in self._partitions()
            if version in committed
        }

    def _partitions(self) -> list[tuple[int, ...]]:
        return list_partition_values(
            self.spark, f"{self.path}/rows", ["version", "key_range"]
        )

    def _key_range(self, rows: DataFrame) -> Column:
        width = literal(self._layout(rows)["width"])
        return expr(
            f"int(pmod(floor({self._position(rows)} / {width}), {MAX_RANGE_PARTITIONS}))"
        )

    def _position(self, rows: DataFrame) -> str:
        return (
            f"unix_date({self.keys[0]})"
            if dict(rows.dtypes)[self.keys[0]] == "date"
            else f"double({self.keys[0]})"
        )

    def _layout(self, initial_rows: DataFrame | None = None) -> dict:
        """Load or initialise the schema and range width. The key density of the first write fixes the width."""
        path = f"{self.path}/layout"
        if self._known_layout is None and list_committed_dirs(self.spark, path):
            self._known_layout = read_settings(self.spark, path)
        elif self._known_layout is None:
            bounds_expr = f"percentile_approx({self._position(initial_rows)}, array(0.01, 0.99), 200)"
            row_count, (low, high) = initial_rows.selectExpr(
                "count(*)", f"nvl({bounds_expr}, array(0, 0))"
            ).first()
            width = (high - low + 1) * max(
                ROWS_PER_RANGE / max(row_count, 1), 2 / MAX_RANGE_PARTITIONS
            )
            self._known_layout = {
                "columns": initial_rows.schema.toNullable().toDDL(),
                "width": max(width, 1),
            }
            write_settings(self.spark, path, self._known_layout)
        return self._known_layout

    def _write(
        self, rows: DataFrame, subdir: str, partition_by: str | None = None
    ) -> None:
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "partitionOverwriteMode": "static",
        }
        # The Parquet v2 writer uses delta encoding, which stores sorted keys compactly.
        options |= {"compression": "zstd", "parquet.writer.version": "v2"}
        rows.write.options(**options).parquet(
            f"{self.path}/{subdir}", "overwrite", partition_by
        )

    def _complete(self, prefix: str) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in list_committed_dirs(self.spark, f"{self.path}/{prefix}=*")
        ]


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` per key. Spark drops lower-ranked rows map-side, before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        rows.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )
