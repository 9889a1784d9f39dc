"""Block-wise aggregation over a numeric table, for iterative models that make repeated passes."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from creditloom.runtime import checkpoint, get_parallelism

FEWEST_ROWS_PER_TASK = 4_000
MOST_ROWS_PER_TASK = 2_000_000
# Maximum number of partial aggregates that any process receives in the tree reduction.
FAN_IN = 16


def as_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric Arrow columns to a matrix with one row per record."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in rows.columns]
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix; the inverse of :func:`matrix_to_lists`."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def choose_num_partitions(
    spark: SparkSession, n: int, rows_per_task: int = FEWEST_ROWS_PER_TASK
) -> int:
    """Return the partition count for ``n`` rows: one per core, unless partitions would be too small or too large."""
    return max(
        min(math.ceil(n / rows_per_task), get_parallelism(spark)),
        math.ceil(n / MOST_ROWS_PER_TASK),
    )


class RowBlocks:
    """Numeric ``columns`` of about ``n`` rows (at least one), repartitioned and checkpointed. Nulls become NaN."""

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        n: int,
        rows_per_task: int = FEWEST_ROWS_PER_TASK,
    ):
        self.tasks = max(choose_num_partitions(rows.sparkSession, n, rows_per_task), 2)
        cast_exprs = [f"double({column}) AS c{i}" for i, column in enumerate(columns)]
        self.rows = checkpoint(rows.selectExpr(*cast_exprs).repartition(self.tasks))

    def sum(self, map_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``map_fn`` to each block, a matrix of a few thousand rows, and sum the results in one pass."""
        return self.reduce(map_fn, np.add)

    def reduce(
        self,
        map_fn: Callable[[np.ndarray], np.ndarray],
        reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Like :meth:`sum`, but merge the results with ``reduce_fn``, which must be commutative and associative."""

        def reduce_partition(results: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            if (first := next(results, None)) is not None:
                yield pa.record_batch(
                    {"sum": [pickle.dumps(reduce(reduce_fn, results, first))]}
                )

        partials_df = self.rows.mapInArrow(
            lambda batches: reduce_partition(map(map_fn, map(as_matrix, batches))),
            "sum binary",
        )
        num_partitions = self.tasks
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                lambda batches: reduce_partition(_unpickle_batches(batches)),
                "sum binary",
            )
        return reduce(reduce_fn, _unpickle_batches(partials_df.toArrow().to_batches()))


def _unpickle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        pickle.loads(pickled.as_buffer())
        for batch in batches
        for pickled in batch["sum"]
    )
