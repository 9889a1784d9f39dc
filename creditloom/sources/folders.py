"""Helpers for resolving paths and listing committed output on any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2] for marker in _glob_paths(spark, f"{pattern}/_SUCCESS")
    )


def list_partition_values(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[tuple[int, ...]]:
    """Return a table's integer partition values in ascending order, without listing its data files."""
    partition_dirs = _glob_paths(
        spark, "/".join([path, *(f"{column}=*" for column in columns)])
    )
    return sorted(
        tuple(
            int(segment.split("=")[1])
            for segment in partition_dir.split("/")[-len(columns) :]
        )
        for partition_dir in partition_dirs
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
