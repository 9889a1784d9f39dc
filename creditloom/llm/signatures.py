"""Bit-sliced Bloom signatures for a chunk of texts (Faloutsos and Christodoulakis, 1984; Goodwin et al., 2017).

A text's signature is a Bloom filter of its terms. A term that occurs at least 2**t times is also inserted
under tier t, so the filter also gives an upper bound on term frequency. Texts with the same filter size form a
block, which is stored transposed: each slice holds one bit position of the filter for every text in the block.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from creditloom.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    concat_ranges,
    offsets_to_segment_ids,
)
from creditloom.llm.layout import flatten_with_terminator, find_word_boundaries
from creditloom.models.draws import splitmix64

# With at least 12 bits and 4 probes per key, the false positive rate is below 0.7%.
BITS_PER_KEY = 12
NUM_PROBES = 4
MIN_SLICES = 1_024
TEXTS_PER_BLOCK = 2_048

# Terms are runs of ASCII letters (lowercased), digits and non-ASCII bytes. All other bytes map to 0.
_TERM_BYTE_TABLE = bytes(
    (
        byte
        if byte > 127
        else ord(chr(byte).lower())
        * (chr(byte) in string.ascii_letters + string.digits)
    )
    for byte in range(256)
)


class TermCounts:
    """Sparse term frequencies (``text``, ``term``, ``count``), with the ``vocabulary`` and text ``lengths`` in terms."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_with_terminator(texts, " ")
        data = np.frombuffer(data.tobytes().translate(_TERM_BYTE_TABLE), np.uint8)
        starts, ends = find_word_boundaries(data != 0)
        terms = to_binary_array(
            data[data != 0], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        term_offsets = np.searchsorted(starts, offsets)
        vocab_size = max(len(terms.dictionary), 1)
        self.vocabulary = terms.dictionary.cast(pa.string(), safe=False)
        self.lengths = np.diff(term_offsets)
        occurrence_keys = (
            offsets_to_segment_ids(term_offsets) * vocab_size + terms.indices.to_numpy()
        )
        self._keys, self.count = np.unique(occurrence_keys, return_counts=True)
        self.text, self.term = np.divmod(self._keys, vocab_size)

    def frequencies(self, text_idx: np.ndarray, term_idx: np.ndarray) -> np.ndarray:
        """Return the term frequency for each pair of text index and vocabulary index."""
        keys = text_idx * len(self.vocabulary) + term_idx
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return self.count[positions] * (self._keys[positions] == keys)


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each term."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, terms.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(terms),
    )


def build_signature_blocks(counts: TermCounts) -> Iterator[tuple[np.ndarray, bytes]]:
    """Yield the text indices and bit slices of each block. Texts with no terms are skipped."""
    n_tiers = np.frexp(counts.count)[1]
    text_idx = np.repeat(counts.text, n_tiers)
    keys = _tier_keys(
        np.repeat(hash_terms(counts.vocabulary)[counts.term], n_tiers),
        concat_ranges(np.zeros_like(n_tiers), n_tiers),
    )
    key_offsets = np.searchsorted(text_idx, np.arange(len(counts.lengths) + 1))
    n_keys = np.diff(key_offsets)
    filter_sizes = np.maximum(
        1 << np.frexp(BITS_PER_KEY * n_keys)[1].astype(np.int64), MIN_SLICES
    ) * (n_keys > 0)
    for filter_size in np.unique(filter_sizes[filter_sizes > 0]).tolist():
        same_size_texts = np.flatnonzero(filter_sizes == filter_size)
        for block_texts in np.array_split(
            same_size_texts, -(-len(same_size_texts) // TEXTS_PER_BLOCK)
        ):
            bits = np.zeros((len(block_texts), filter_size), bool)
            block_keys = keys[
                concat_ranges(key_offsets[block_texts], n_keys[block_texts])
            ]
            bits[
                np.repeat(np.arange(len(block_texts)), n_keys[block_texts]),
                _probe_positions(block_keys, filter_size),
            ] = True
            yield block_texts, np.packbits(bits, axis=0).T.tobytes()


def find_candidate_texts(
    slices: bytes, n_texts: int, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tier from 0, yield the indices of terms that match in a block, and a row of per-text flags for each.

    There are no false negatives: at tier t, a text that contains a term at least 2**t times is always flagged.
    """
    bitmaps = np.frombuffer(slices, np.uint8).reshape(-1, -(-n_texts // 8))
    term_idx = np.arange(len(hashes))
    matches = np.uint8(255)
    # Term frequencies are always below 2**31.
    for tier in range(31):
        matches = matches & np.bitwise_and.reduce(
            bitmaps[_probe_positions(_tier_keys(hashes[term_idx], tier), len(bitmaps))]
        )
        has_match = matches.any(axis=1)
        if not has_match.any():
            return
        term_idx = term_idx[has_match]
        matches = matches[has_match]
        yield term_idx, np.unpackbits(matches, axis=1, count=n_texts)


def _tier_keys(hashes: np.ndarray, tiers: np.ndarray | int) -> np.ndarray:
    return splitmix64(hashes + np.asarray(tiers, np.uint64))


def _probe_positions(keys: np.ndarray, filter_size: int) -> np.ndarray:
    """Return each key's bit positions by double hashing, one row per probe. ``filter_size`` must be a power of two."""
    base = keys.view(np.int64)
    stride = (keys >> 32 | 1).view(np.int64)
    return (base + np.arange(NUM_PROBES)[:, None] * stride) & (filter_size - 1)
