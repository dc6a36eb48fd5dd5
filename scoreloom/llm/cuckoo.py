"""A cuckoo filter: approximate set membership with deletion support, using about two bytes per hash.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

from __future__ import annotations

import numpy as np

from scoreloom.llm.words import mix64

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit key in one of two buckets; zero marks a free slot.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, slots: bytes):
        self._slots = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build the smallest filter that holds `keys` with spare capacity."""
        num_buckets = 1 << (len(keys) // 3).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys, which must not already be present. Return False if the filter overflowed and must be rebuilt."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return True
            # Insert one fingerprint per bucket per iteration. A full bucket evicts an entry to its alternate bucket.
            target_buckets, indices = np.unique(buckets, return_index=True)
            is_free = self._slots[target_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.choice(_SLOTS_PER_BUCKET, len(indices)),
            )
            fingerprints[indices], self._slots[target_buckets, slots] = (
                self._slots[target_buckets, slots],
                fingerprints[indices],
            )
            buckets[indices] = self._other(target_buckets, fingerprints[indices])
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                buckets[fingerprints > 0],
            )
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, which must be present in the filter."""
        fingerprints, buckets = self._locate(keys)
        for fingerprint, primary, alternate in zip(
            fingerprints, buckets, self._other(buckets, fingerprints)
        ):
            bucket = self._slots[
                primary if fingerprint in self._slots[primary] else alternate
            ]
            bucket[bucket.tolist().index(fingerprint)] = 0

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> 32) % 0xFFFF + 1).astype(np.uint16), keys % len(self._slots)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ mix64(fingerprints).view(np.int64) % len(self._slots)
