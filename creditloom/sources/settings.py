"""Read and write a saved model's settings as single-line JSON on any file system that Spark supports."""

import json

from pyspark.sql import SparkSession

from creditloom.runtime import create_local_df


def write_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Write the settings as JSON, overwriting any existing output."""
    create_local_df(spark, [(json.dumps(settings),)], "value string").write.mode(
        "overwrite"
    ).text(path)


def read_settings(spark: SparkSession, path: str) -> dict:
    """Read settings saved by :func:`write_settings`."""
    return json.loads(spark.read.text(path).first().value)
