"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import count

import numpy as np

BUCKETS = 2**14
SLOTS_PER_BUCKET = 4
# A load factor of about 75%, at which the false positive rate is about 1 in 10,000.
CAPACITY = 50_000
MAX_KICKS = 200


class CuckooFilter:
    """Stores a 16-bit fingerprint per key in one of two buckets, with no false negatives. 0 marks an empty slot."""

    def __init__(self, data: bytes = bytes(2 * BUCKETS * SLOTS_PER_BUCKET)):
        self.slots = np.frombuffer(data, "<u2").reshape(BUCKETS, -1).copy()

    def __bytes__(self) -> bytes:
        return self.slots.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = _bucket_and_fingerprint(keys)
        return (
            np.hstack(
                [
                    self.slots[buckets],
                    self.slots[_alternate_bucket(buckets, fingerprints)],
                ]
            )
            == fingerprints[:, None]
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys that are not already in the filter. If they do not all fit, grow every bucket by one slot."""
        (buckets, fingerprints), rng = _bucket_and_fingerprint(
            keys
        ), np.random.default_rng(0)
        for kicks in count(1):
            if not len(fingerprints):
                return
            if kicks % MAX_KICKS == 0:
                self.slots = np.pad(self.slots, [(0, 0), (0, 1)])
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            entries = self.slots[unique_buckets]
            slots = np.where(
                entries.all(axis=1),
                rng.integers(entries.shape[1], size=len(entries)),
                entries.argmin(axis=1),
            )
            self.slots[unique_buckets, slots], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.slots[unique_buckets, slots],
            )
            buckets[first_idx] = _alternate_bucket(
                unique_buckets, fingerprints[first_idx]
            )
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key could remove a colliding key's fingerprint."""
        buckets, fingerprints = _bucket_and_fingerprint(keys)
        not_deleted = np.ones(len(keys), bool)
        for candidate_buckets in (buckets, _alternate_bucket(buckets, fingerprints)):
            pending = np.flatnonzero(not_deleted)
            while len(pending):
                unique_buckets, first_idx = np.unique(
                    candidate_buckets[pending], return_index=True
                )
                matches = (
                    self.slots[unique_buckets] == fingerprints[pending[first_idx], None]
                )
                found = matches.any(axis=1)
                self.slots[unique_buckets[found], matches[found].argmax(axis=1)] = 0
                not_deleted[pending[first_idx[found]]] = False
                pending = np.delete(pending, first_idx)
        if not_deleted.any():
            raise KeyError(
                f"{not_deleted.sum()} of the keys to delete were never inserted."
            )


def _bucket_and_fingerprint(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys % BUCKETS, (keys >> 32) % 0xFFFF + 1


def _alternate_bucket(buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's other candidate bucket, given either of the two."""
    return buckets ^ (fingerprints * 0x9E3779B1 >> 16) % BUCKETS
