"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from creditloom.sources.bucketed import BUCKET_ORDERING_SETTINGS

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single model job overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep skewed shuffle blocks visible to adaptive query execution (AQE) above 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    **BUCKET_ORDERING_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("creditloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
