"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

A single shuffle partitions the suffixes into buckets by their windows' anchors, as compressed blocks of segments.
Each bucket is then sorted independently (see :mod:`creditloom.llm.suffixes`). Hashes are only used for
partitioning: duplicates are detected by comparing bytes.

Segments are deduplicated both before and after the shuffle. To limit skew, windows with a hot anchor
are partitioned by a hash of all their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from creditloom.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    flatten_strings,
    to_list_array,
    run_start_mask,
    offsets_to_segment_ids,
    segment_sums,
)
from creditloom.llm.documents import precedence, text_or_empty, join_annotations
from creditloom.llm.suffixes import (
    ANCHOR_BYTES,
    SPAN_COLUMNS,
    deduplicate_segments,
    split_into_segments,
    find_duplicate_spans,
    explode_windows,
)
from creditloom.runtime import default_settings, parallelism

# Expected number of sampled segments per hot anchor. The sample only affects partitioning, not the result.
SAMPLES_PER_HOT_ANCHOR = 50
MAX_HOT_ANCHORS = 2**16
# Enough bits to distinguish nearly all anchors within a bucket.
ANCHOR_BITS = 24
COMPRESSION_LEVEL = 5

_BLOCK_SCHEMA = "bucket bigint, numbers binary, content binary"
_SPAN_SCHEMA = ", ".join(f"{name} bigint" for name in SPAN_COLUMNS)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, piece_bytes: int = 2**22
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs in a document with a smaller id.

    For every row, return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, ``end`` exclusive), and
    the ``kept`` bytes, which may not be valid UTF-8. Substrings are matched on the original input and never cross texts.
    Duplicates within one text, or among rows with the same id or a null id, are kept. Null text is treated as empty.

    Each task processes the suffixes of about ``piece_bytes`` of text at a time, using roughly 40 times that memory.
    Larger values compress better and do not change the result.
    """
    if window < ANCHOR_BYTES:
        raise ValueError(f"The window must have at least {ANCHOR_BYTES} bytes.")
    id_stats = docs.groupBy(precedence()).agg(
        F.sum(octet_length(text_or_empty())).alias("size"), count("*").alias("n")
    )
    n_bytes, max_rows_per_id = id_stats.agg(F.sum("size"), F.max("n")).first()
    # Distinguishing texts that share an id adds eight bytes per segment, so skip the hash when ids are unique.
    variant = (
        xxhash64(text_or_empty()) if max_rows_per_id != 1 else lit(0).cast("bigint")
    )
    row_key = struct(precedence().alias("id"), variant.alias("variant")).alias(
        "row_key"
    )
    keyed_docs = docs.select(
        "doc_id", row_key, text_or_empty().cast("binary").alias("text")
    )
    texts = keyed_docs.select("row_key.*", "text")

    n_partitions = parallelism(docs.sparkSession)
    n_buckets = n_partitions * max(
        round((n_bytes or 0) / (n_partitions * piece_bytes)), 1
    )
    shuffle = _SuffixShuffle(
        window, piece_bytes, n_buckets, _find_hot_anchors(texts, window, piece_bytes)
    )
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(piece_bytes),
        # The blocks are larger than the corpus, so delete their shuffle files as soon as the spans are materialized.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    with default_settings(docs.sparkSession, settings):
        blocks = texts.mapInArrow(shuffle.deal, _BLOCK_SCHEMA).repartitionById(
            n_partitions, col("bucket").cast("int")
        )
        spans = blocks.sortWithinPartitions("bucket").mapInArrow(
            shuffle.sort, _SPAN_SCHEMA
        )
        packed_spans = expr(
            "sort_array(collect_set(shiftleft(start, 32) + end)) AS spans"
        )
        annotated = join_annotations(
            keyed_docs,
            spans.groupBy(struct("id", "variant").alias("row_key")).agg(packed_spans),
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return annotated.select("doc_id", "text", "spans").mapInArrow(
        lambda batches: map(_remove_spans, batches), schema
    )


@dataclass(frozen=True)
class _SuffixShuffle:
    """The map and reduce sides of the shuffle. A block with null content holds duplicate spans found map-side."""

    window: int
    piece_bytes: int
    buckets: int
    crowded: np.ndarray

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition texts into compressed blocks, one per input chunk and bucket."""
        return map(self._blocks, _iter_segments(batches, self.window, self.piece_bytes))

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove. The input blocks must be sorted by bucket."""
        blocks = (block for batch in batches for block in batch.to_pylist())
        for _, bucket_blocks in groupby(blocks, lambda block: block["bucket"]):
            for spans in self._spans(bucket_blocks):
                yield from spans.to_batches()

    def _blocks(self, segments: pa.Table) -> pa.RecordBatch:
        segments, duplicate_spans = deduplicate_segments(segments)
        if (is_hot := np.isin(segments["anchor"], self.crowded)).any():
            windows, window_duplicates = deduplicate_segments(
                explode_windows(segments.filter(is_hot), self.window)
            )
            segments = pa.concat_tables([segments.filter(~is_hot), windows])
            duplicate_spans = pa.concat_tables([duplicate_spans, window_duplicates])

        anchor_keys, bucket_ids = np.divmod(segments["anchor"].to_numpy(), self.buckets)
        order = np.argsort(bucket_ids, kind="stable")
        metadata = np.array(
            [*segments.select(SPAN_COLUMNS).columns, anchor_keys % 2**ANCHOR_BITS]
        )[:, order]
        data, offsets = flatten_strings(
            segments["content"].take(order).combine_chunks()
        )
        compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
        blocks = [
            (
                bucket_ids[0],
                compress(_encode_byte_planes(np.array(duplicate_spans.columns))),
                None,
            )
        ]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(bucket_ids[order])), len(order)]
        ):
            content = compress(data[offsets[start] : offsets[end]])
            blocks.append(
                (
                    bucket_ids[order[start]],
                    compress(_encode_byte_planes(metadata[:, start:end])),
                    content,
                )
            )
        return pa.record_batch(list(zip(*blocks)), ["bucket", "numbers", "content"])

    def _spans(self, blocks: Iterable[dict]) -> Iterator[pa.Table]:
        decompress = zstandard.ZstdDecompressor().decompress
        buffer = []
        buffer_bytes = 0
        buffer_limit = 6 * self.piece_bytes
        for block in blocks:
            if block["content"] is None:
                yield pa.table(
                    _decode_byte_planes(decompress(block["numbers"]), SPAN_COLUMNS)
                )
                continue
            metadata = _decode_byte_planes(
                decompress(block["numbers"]), [*SPAN_COLUMNS, "anchor"]
            )
            content = to_binary_array(
                decompress(block["content"]),
                sizes_to_offsets(metadata["end"] - metadata["start"]),
            )
            buffer.append(pa.table({**metadata, "content": content}))
            if (buffer_bytes := buffer_bytes + content.nbytes) > buffer_limit:
                segments, duplicate_spans = deduplicate_segments(
                    pa.concat_tables(buffer)
                )
                yield duplicate_spans
                buffer = [segments]
                buffer_bytes = segments["content"].nbytes
                buffer_limit = max(buffer_limit, 2 * buffer_bytes)
        if buffer:
            segments, duplicate_spans = deduplicate_segments(pa.concat_tables(buffer))
            buffer.clear()
            yield from (duplicate_spans, find_duplicate_spans(segments, self.window))


def _iter_segments(
    batches: Iterator[pa.RecordBatch], window: int, piece_bytes: int
) -> Iterator[pa.Table]:
    """Yield all segments in chunks of about ``piece_bytes`` of text, even if a single text is longer."""
    for batch in batches:
        n_windows = len(flatten_strings(batch["text"])[0]) - window + 1
        if n_windows > 0:
            boundaries = np.linspace(
                0, n_windows, max(round(n_windows / piece_bytes), 1) + 1, dtype=int
            ).tolist()
            yield from filter(
                len,
                (
                    split_into_segments(batch, start, end, window)
                    for start, end in pairwise(boundaries)
                ),
            )


def _find_hot_anchors(texts: DataFrame, window: int, piece_bytes: int) -> np.ndarray:
    """Sample the texts for the most frequent anchors that would each fill at least about a third of a bucket."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _iter_segments(batches, window, piece_bytes):
            yield from segments.select(["anchor"]).to_batches()

    sample = texts.sample(
        min(SAMPLES_PER_HOT_ANCHOR * window / piece_bytes, 1.0), seed=0
    )
    counts = (
        sample.mapInArrow(extract_anchors, "anchor bigint").groupBy("anchor").count()
    )
    hot_anchors = (
        counts.filter(col("count") >= SAMPLES_PER_HOT_ANCHOR)
        .orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
    )
    return np.array([row.anchor for row in hot_anchors.collect()], np.int64)


def _encode_byte_planes(columns: np.ndarray) -> bytes:
    """Encode columns starting with ``SPAN_COLUMNS`` as byte planes, storing ends as lengths, to improve compression."""
    encoded = columns.astype("<i8", order="C")
    encoded[SPAN_COLUMNS.index("end")] -= encoded[SPAN_COLUMNS.index("start")]
    return encoded.reshape(-1, 1).view(np.uint8).T.tobytes()


def _decode_byte_planes(
    planes: bytes, column_names: list[str]
) -> dict[str, np.ndarray]:
    """Decode the output of :func:`_encode_byte_planes` into named columns."""
    values = np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8")
    columns = dict(zip(column_names, values.reshape(len(column_names), -1)))
    return columns | {"end": columns["start"] + columns["end"]}


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each row's overlapping or adjacent ``spans`` (sorted and packed) and remove them from its text."""
    data, offsets = flatten_strings(rows["text"])
    row_ids = offsets_to_segment_ids(
        sizes_to_offsets(rows["spans"].value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        offsets[row_ids] + positions
        for positions in np.divmod(rows["spans"].flatten().to_numpy(), 2**32)
    )
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = run_start_mask(row_ids) | (starts > np.roll(running_max_end, 1))
    row_ids, starts, ends = (
        row_ids[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    kept_bytes, _ = flatten_strings(to_binary_array(data, boundaries)[::2])
    span_offsets = np.searchsorted(row_ids, np.arange(len(rows) + 1))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(removed_spans, span_offsets),
            "kept": to_binary_array(
                kept_bytes,
                offsets - sizes_to_offsets(segment_sums(ends - starts, span_offsets)),
            ).cast(pa.binary()),
        }
    )
