"""Row keys, deduplication and chunked text processing for document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from creditloom.operators.joins import can_broadcast
from creditloom.runtime import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
# Small enough that the intermediate arrays for a chunk fit in the CPU cache.
CHUNK_BYTES = 2**18


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def precedence() -> Column:
    """Return ``doc_id`` as a tie-breaker: smaller ids take priority and nulls sort last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct(
        precedence().alias("id"), xxhash64(text_or_empty()).alias("text_hash")
    ).alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the original columns, nested in a ``row`` struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Return one :func:`with_row_key` row per key, breaking ties by a hash of the non-text columns.

    Duplicate keys can only occur among rows with duplicate ids. Those ids are found without reading the
    text column and, if they are few enough to broadcast, only their rows are shuffled.
    """

    def deduplicate_by_key(rows: DataFrame) -> DataFrame:
        tie_breaker = xxhash64(col("row").dropFields("text").cast("string"))
        return rows.groupBy("row_key").agg(min_by("row", tie_breaker).alias("row"))

    duplicate_ids = checkpoint(
        docs.groupBy(precedence().alias("shared_id"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    rows = with_row_key(docs)
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return rows
    if not can_broadcast(docs.sparkSession, n_duplicate_ids):
        return deduplicate_by_key(rows)
    join_condition = expr("row_key.id = shared_id")
    unique_rows, duplicate_rows = (
        rows.join(broadcast(duplicate_ids), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate_by_key(duplicate_rows))


def join_annotations(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join ``annotations``, which must have at most one row per ``row_key``.

    Checkpointing the annotations forces a new shuffle, which lets adaptive query execution split skewed keys.
    """
    return rows.join(checkpoint(annotations), "row_key", "left")


def map_text_chunks(
    func: Callable[[pa.Array], Mapping[str, object]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF, returning one struct per text.

    ``func`` takes a chunk of texts and returns the columns declared in ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(to_arrow_type(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in iter_chunk_ranges(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield pa.RecordBatch.from_pydict(
                    func(texts[start:end]), arrow_schema
                ).to_struct_array()

    return arrow_udf(apply, schema)(text_or_empty())


def iter_chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, end)`` ranges, each exceeding ``chunk_size`` by at most the size of its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def report(docs: DataFrame, result_struct: Column) -> DataFrame:
    """Select ``doc_id`` and expand the fields of ``result_struct`` into top-level columns."""
    return docs.select("doc_id", result_struct.alias("findings")).select(
        "doc_id", "findings.*"
    )
