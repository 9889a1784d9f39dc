"""Runtime helpers for all jobs: shared storage, checkpointing, session settings and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.folders import get_fs_and_path

T = TypeVar("T")

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Number of active default_settings blocks that use each (session, config key) pair.
_DEFAULTS_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_DEFAULTS_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="creditloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Prefer this to :func:`checkpoint` for large, frequently read data.

    Iterative joins also need it. A checkpoint retains its plan's size estimate, and joins multiply
    those estimates until big-integer arithmetic dominates query planning time.
    """
    path = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def release_materialized(rows: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`materialize`. It must not be read afterwards.

    This is a no-op for any other DataFrame.
    """
    if path := _MATERIALIZED_PATHS.pop(rows, None):
        fs, hadoop_path = get_fs_and_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, the minimum task count for a CPU-bound stage."""
    return spark.sparkContext.defaultParallelism


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle on this cluster."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Blocks may overlap across threads. Settings are reference-counted and unset when the last block using them exits.
    """
    applied_keys = []
    try:
        with _DEFAULTS_LOCK:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _DEFAULTS_REF_COUNTS[spark, key]:
                    continue
                _DEFAULTS_REF_COUNTS[spark, key] += 1
                applied_keys.append(key)
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in applied_keys:
                _DEFAULTS_REF_COUNTS[spark, key] -= 1
                if not _DEFAULTS_REF_COUNTS[spark, key]:
                    del _DEFAULTS_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session with the current configuration of ``spark``, using ``defaults`` for any unset keys."""
    session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``at_once`` at a time if set, and return results in order."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Any], T],
    items: Iterable,
    at_once: int | None = None,
) -> list[T]:
    """Apply ``action`` to each item using :func:`run_concurrently`."""
    return run_concurrently(
        spark, *(partial(action, item) for item in items), at_once=at_once
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has accurate size statistics and needs no tasks to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``ValueError`` rather than truncating if they exceed ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"Found more than {max_rows} {description}.")
    return collected
