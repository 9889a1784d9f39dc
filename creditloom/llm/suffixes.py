"""Task-local suffix operations: splitting texts into segments and sorting the segments' suffixes.

A window is the prefix of a suffix, up to the threshold length. Its anchor (minimizer) is the minimum hash
over its substrings of ``ANCHOR_BYTES`` bytes, so equal windows have equal anchors. Adjacent windows usually
share an anchor; such a run is a segment, which represents all its windows by the bytes they cover
(the super k-mers of Deorowicz et al., 2015).

Segment tables have the columns ``id``, ``variant``, ``start``, ``end``, ``anchor`` and ``content``.
Span tables, which hold the byte ranges to remove, have the first four of these columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.arrays import (
    to_binary_array,
    factorize,
    distinct,
    flatten_strings,
    run_start_mask,
    concat_ranges,
)

ANCHOR_BYTES = 16
SPAN_COLUMNS = ["id", "variant", "start", "end"]
WINDOWS_PER_STEP = 2**15
# Odd multipliers with good bit mixing, taken from the SplitMix64 generator.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_into_segments(
    texts: pa.RecordBatch, start: int, stop: int, window: int
) -> pa.Table:
    """Return the segments for all windows starting in the byte range ``[start, stop)`` of the concatenated texts."""
    data, offsets = flatten_strings(texts["text"])
    run_starts, anchors = [], []
    for chunk_start in range(start, stop, WINDOWS_PER_STEP):
        window_anchors = _compute_anchors(
            data[chunk_start : min(chunk_start + WINDOWS_PER_STEP, stop) + window - 1],
            window,
        )
        run_starts.append(chunk_start + np.flatnonzero(run_start_mask(window_anchors)))
        anchors.append(window_anchors[run_starts[-1] - chunk_start])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    split_points = distinct(
        np.concatenate([run_starts, offsets, offsets - window + 1]).clip(start, stop)
    )
    rows = np.searchsorted(offsets, split_points[:-1], "right") - 1
    in_bounds = np.flatnonzero(split_points[:-1] + window <= offsets[rows + 1])
    rows = rows[in_bounds]
    starts = split_points[in_bounds]
    stops = split_points[in_bounds + 1]
    heads = to_binary_array(data, split_points).take(in_bounds)
    tails = _extract_slices(data, stops, window - 1)
    return pa.table(
        {
            "id": texts["id"].take(rows),
            "variant": texts["variant"].take(rows),
            "start": starts - offsets[rows],
            "end": stops + window - 1 - offsets[rows],
            "anchor": _mix_hashes(
                anchors[np.searchsorted(run_starts, starts, "right") - 1]
            ),
            "content": pc.binary_join_element_wise(
                heads, tails, pa.scalar(b"", pa.large_binary())
            ),
        }
    )


def explode_windows(segments: pa.Table, window: int) -> pa.Table:
    """Return one segment per window, using a hash of the whole window as its anchor."""
    data, segment_ids, positions, starts = _enumerate_suffixes(segments, window)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, window - 8, 8), window - 8]:
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIERS[0] + _sliding_uint64(
            data, "<"
        )[positions + offset]
    columns = {"start": starts, "end": starts + window, "anchor": _mix_hashes(hashes)}
    key_columns = {name: segments[name].take(segment_ids) for name in ("id", "variant")}
    return pa.table(
        {**key_columns, **columns, "content": _extract_slices(data, positions, window)}
    )


def deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the distinct segments with the minimum id per content, and the other ids' spans, which need no sorting."""
    content_codes = factorize(segments["content"].combine_chunks())
    duplicates = np.flatnonzero(np.bincount(content_codes)[content_codes] > 1)
    keys = [
        content_codes[duplicates],
        *(segments[name].to_numpy()[duplicates] for name in ("id", "variant", "start")),
    ]
    order = np.lexsort(keys[::-1])
    duplicates, keys = duplicates[order], [key[order] for key in keys]
    is_first = run_start_mask(*keys)
    has_larger_id = _exceeds_group_min(keys[1], run_start_mask(keys[0]))
    keep_mask = np.ones(len(segments), bool)
    keep_mask[duplicates[has_larger_id | ~is_first]] = False
    return segments.filter(keep_mask), segments.select(SPAN_COLUMNS).take(
        duplicates[has_larger_id & is_first]
    )


def find_duplicate_spans(segments: pa.Table, window: int) -> pa.Table:
    """Return the spans covered by windows that also occur under a smaller id.

    Suffixes are MSD radix sorted, to a depth of at most the window length. The anchor is the leading
    digit; each later digit is as many bytes as fit in a 64-bit word alongside the group number.
    Groups whose suffixes all have the same id are pruned. Suffixes still grouped at full depth are duplicates.
    """
    candidates, _ = _find_shared_key_groups(
        segments["anchor"].to_numpy(), segments["id"].to_numpy()
    )
    segments = segments.take(candidates)
    data, segment_ids, positions, starts = _enumerate_suffixes(segments, window)
    ids = segments["id"].to_numpy()[segment_ids]
    active = np.arange(len(segment_ids))
    depth = 0
    groups = np.zeros(len(segment_ids), np.int64)
    while depth < window and len(active):
        width = min(window - depth, (64 - int(groups[-1]).bit_length()) // 8)
        digits = _sliding_uint64(data, ">")[positions[active] + depth] >> (
            64 - 8 * width
        )
        matches, groups = _find_shared_key_groups(
            groups.astype(np.uint64) << 8 * width | digits, ids[active]
        )
        active, depth = active[matches], depth + width

    duplicates = np.sort(
        active[_exceeds_group_min(ids[active], run_start_mask(groups))]
    )
    is_run_start = run_start_mask(
        segment_ids[duplicates], duplicates - np.arange(len(duplicates))
    )
    first_windows = duplicates[is_run_start]
    last_windows = duplicates[np.roll(is_run_start, -1)]
    key_columns = {
        name: segments[name].take(segment_ids[first_windows])
        for name in ("id", "variant")
    }
    return pa.table(
        {
            **key_columns,
            "start": starts[first_windows],
            "end": starts[last_windows] + window,
        }
    )


def _find_shared_key_groups(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one sort pass: return the indices, in key order, whose key has several ids, and their group numbers."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    groups = np.cumsum(is_run_start) - 1
    has_multiple_ids = np.zeros(len(keys), bool)
    has_multiple_ids[groups[run_start_mask(ids[order]) & ~is_run_start]] = True
    return order[has_multiple_ids[groups]], groups[has_multiple_ids[groups]]


def _exceeds_group_min(ids: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that are greater than the minimum id of their run."""
    return (
        ids
        > np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )


def _enumerate_suffixes(segments: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Return the padded segment bytes and each window's segment index, offset in those bytes and offset in its text."""
    data, offsets = flatten_strings(segments["content"].combine_chunks())
    counts = np.diff(offsets) - window + 1
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(offsets[:-1], counts)
    return (
        np.pad(data, (0, window)),
        segment_ids,
        positions,
        concat_ranges(segments["start"].to_numpy(), counts),
    )


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    words = _sliding_uint64(data, "<").copy()
    min_hashes = (words[:-8] * HASH_MULTIPLIERS[0] + words[8:]) * HASH_MULTIPLIERS[1]
    covered = ANCHOR_BYTES
    while covered < window:
        step = min(covered - ANCHOR_BYTES + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=1)


def _extract_slices(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    return to_binary_array(
        sliding_window_view(data, length)[starts].ravel(),
        length * np.arange(len(starts) + 1),
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Rehash to uniformly distributed non-negative integers, since the minimum of several hashes is biased."""
    mixed = (hashes ^ hashes >> 30) * HASH_MULTIPLIERS[0]
    return ((mixed ^ mixed >> 31) >> 1).astype(np.int64)
