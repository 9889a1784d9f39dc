"""Size-limited training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from creditloom.llm.arrays import sizes_to_offsets
from creditloom.llm.documents import text_or_empty
from creditloom.operators.joins import join_summary
from creditloom.runtime import create_local_df


def sample_texts(
    docs: DataFrame, max_docs: int, max_bytes: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample by hash up to ``max_docs`` distinct, untruncated texts totalling at most ``max_bytes``.

    If ``labels`` (``doc_id`` and a ``label`` of 0 or 1) is given, only labelled texts are sampled, and each
    gets the mean label of its duplicates. Null labels and labels with null or unknown ids are ignored.
    """
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    sizes = docs.select(
        col("doc_id").cast("bigint"),
        text_hash,
        octet_length(text_or_empty()).alias("size"),
    )
    if labels is None:
        sizes = sizes.withColumn("label", lit(0.0))
    else:
        valid_labels = labels.selectExpr("bigint(doc_id)", "double(label)").dropna()
        sizes = join_summary(
            sizes,
            valid_labels.groupBy("doc_id").agg(avg("label").alias("label")),
            "doc_id",
        )
    candidates = (
        sizes.groupBy("text_hash", "size")
        .agg(avg("label"))
        .orderBy("text_hash")
        .limit(max_docs)
    )

    selected, remaining_bytes = [], max_bytes
    for key, size, label in candidates.collect():
        if size <= remaining_bytes:
            selected.append((key, label))
            remaining_bytes -= size
    selected = broadcast(
        create_local_df(docs.sparkSession, selected, "text_hash bigint, label double")
    )
    return (
        docs.select(text_hash, text_or_empty().alias("text"))
        .join(selected, "text_hash")
        .distinct()
    )


def collect_encoded(sample: DataFrame, encoded: Column) -> pa.Table:
    """Collect ``label`` and the fields of ``encoded``, sorted by text hash so the order is independent of partitioning."""
    rows = sample.select("text_hash", "label", encoded.alias("encoded")).select(
        "text_hash", "label", "encoded.*"
    )
    return rows.toArrow().sort_by("text_hash")


def flatten(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column."""
    combined = column.combine_chunks()
    return combined.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        combined.value_lengths().to_numpy()
    )
