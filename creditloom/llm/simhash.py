"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion-variant signatures.

When split into ``distance // 2 + 1`` segments, two fingerprints within Hamming distance ``distance`` have
a segment that differs in at most one bit. Each fingerprint is therefore indexed under every segment with
one bit masked out. Rows are shuffled by signature, and candidate pairs are verified on the full fingerprint.

Exact duplicates share a fingerprint and are indexed once. Skewed signatures are extended with more
bits, without losing any match, until their buckets are small. Each task emits only the edges needed
to preserve the connectivity of its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct, xxhash64

from creditloom.llm.arrays import run_start_mask
from creditloom.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    shrink_to_stars,
)
from creditloom.llm.documents import deduplicate_rows, map_text_chunks, row_key
from creditloom.operators.columns import union_all
from creditloom.operators.joins import join_lookup, join_summary
from creditloom.runtime import checkpoint, parallelism

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 2_048
SHINGLES_PER_STEP = 2**16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Rows are connected if their fingerprints differ in at most ``distance`` bits; sharing an id does not connect them.
    A text shorter than a shingle is treated as one shingle. A null text or one without words has fingerprint 0,
    which is matched like any other. ``component_id`` is null only if all ids in the component are null.
    ``bucket_size`` limits the work per signature and does not affect the result.
    """
    grouped_df = _assign_groups(docs, shingle_words, distance, bucket_size)
    min_ids_df = grouped_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_summary(grouped_df, min_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then of the other columns.
    The texts are not shuffled if the keys of the rows to drop are small enough to broadcast.
    """
    grouped_df = _assign_groups(docs, shingle_words, distance, bucket_size)
    keep_keys_df = grouped_df.groupBy("root").agg(F.min("row_key").alias("winner"))
    drop_keys_df = (
        join_summary(grouped_df, keep_keys_df, "root")
        .filter("row_key != winner")
        .select("row_key")
        .distinct()
    )
    return join_lookup(
        deduplicate_rows(docs), drop_keys_df, "row_key", "left_anti", salt="row_key.id"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    total = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        total += len(chunk)
    return int(np.packbits(2 * bit_counts > total).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``node``, ``root``) that connect distinct fingerprints as all pairs within ``distance`` would."""
    if not 0 <= distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits."
        )
    # Any bucket larger than this has enough bits outside its signature to be split again.
    bucket_size = max(bucket_size, 2**distance)
    signature = struct("mask", expr("fingerprint & mask AS bits"))
    indexed_df = fingerprints.select(
        "fingerprint", explode(lit(_variant_masks(distance))).alias("mask")
    )
    small_bucket_dfs = []
    while True:
        indexed_df = indexed_df.withColumn("signature", signature)
        hot_keys_df = checkpoint(
            indexed_df.groupBy("signature")
            .count()
            .filter(col("count") > bucket_size)
            .drop("count")
        )
        if not (n_hot_keys := hot_keys_df.count()):
            break
        small_bucket_dfs.append(
            join_lookup(
                indexed_df,
                hot_keys_df,
                "signature",
                "left_anti",
                lookup_rows=n_hot_keys,
            )
        )
        skewed_df = join_lookup(
            indexed_df, hot_keys_df, "signature", "left_semi", lookup_rows=n_hot_keys
        ).drop("signature")
        indexed_df = checkpoint(
            skewed_df.mapInArrow(
                partial(_extend_masks, distance), "fingerprint bigint, mask bigint"
            )
        )

    bucket_key = xxhash64("mask", expr("fingerprint & mask"))
    buckets_df = union_all(
        [df.select("fingerprint", "mask") for df in (*small_bucket_dfs, indexed_df)]
    )
    sorted_df = buckets_df.repartition(bucket_key).sortWithinPartitions(
        bucket_key, "mask"
    )
    return sorted_df.mapInArrow(
        lambda batches: shrink_to_stars(_verify_candidate_pairs(distance, batches)),
        EDGE_SCHEMA,
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``fingerprint`` and ``root``, its group's minimum fingerprint."""

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "value": [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        }

    fingerprint_col = map_text_chunks(compute_fingerprints, "value bigint")["value"]
    hashed_df = checkpoint(
        docs.select("doc_id", row_key(), fingerprint_col.alias("fingerprint"))
    )
    # Each fingerprint explodes into dozens of rows, so AQE must not coalesce these partitions by size.
    num_partitions = parallelism(docs.sparkSession)
    distinct_df = (
        hashed_df.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )
    edges_df = find_near_duplicate_edges(checkpoint(distinct_df), distance, bucket_size)
    joined_df = hashed_df.join(
        find_connected_components(edges_df).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _variant_masks(distance: int) -> list[int]:
    """Return one mask per bit, covering that bit's segment with the bit itself cleared."""
    segments = np.array_split(
        np.int64(1) << np.arange(FINGERPRINT_BITS), distance // 2 + 1
    )
    return [
        int(np.bitwise_or.reduce(segment) ^ wildcard)
        for segment in segments
        for wildcard in segment
    ]


def _extend_masks(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row with ``distance + 1`` longer masks that partition the free bits; near duplicates match on one."""
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    for batch in batches:
        masks = batch["mask"].to_numpy()
        free_bits = ~masks[:, None] & bits
        bit_groups = np.cumsum(free_bits != 0, axis=1) % (distance + 1)
        for group in range(distance + 1):
            extra_bits = np.bitwise_or.reduce(free_bits * (bit_groups == group), axis=1)
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "mask": masks | extra_bits}
            )


def _verify_candidate_pairs(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join signature-sorted rows with earlier rows in their bucket and yield the pairs within ``distance``."""
    values = masks = np.zeros(0, np.int64)
    for batch in batches:
        rows = len(values) + np.arange(len(batch))
        values = np.append(values, batch["fingerprint"])
        masks = np.append(masks, batch["mask"])
        bucket_start = np.maximum.accumulate(
            np.arange(len(values)) * run_start_mask(masks, values & masks)
        )
        for lag in count(1):
            if not len(rows := rows[rows - lag >= bucket_start[rows]]):
                break
            matches = rows[
                np.bitwise_count((values[rows] ^ values[rows - lag]).view(np.uint64))
                <= distance
            ]
            yield pa.record_batch(
                {"node": values[matches], "root": values[matches - lag]}
            )
        values = values[bucket_start[-1] :]
        masks = masks[bucket_start[-1] :]
