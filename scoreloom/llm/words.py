"""Vectorized tokenization, shingling and MinHash signatures for batches of texts.

Texts are split into words on ASCII whitespace, and A-Z is lowercased. Words and shingles are identified by 64-bit
hashes, so the collision probability for any two distinct values is about 1e-19.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from scoreloom.llm.batches import (
    to_binary_column,
    to_matrix_column,
    sizes_to_offsets,
    ragged_bytes,
    concat_ranges,
)

# Odd 64-bit constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


class Words:
    """A tokenized text column, with words indexed consecutively across all texts.

    Text `i` contains the words from `offsets[i]` to `offsets[i + 1]`, and word `j` is `data[starts[j]:ends[j]]`.
    Set `keep_case` to make the hashes case-sensitive.
    """

    def __init__(self, texts: pa.Array, keep_case: bool = False):
        self._case_shift = np.uint8(0 if keep_case else ord("a") - ord("A"))
        self.data, self.text_offsets = ragged_bytes(texts)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in 8-byte chunks starting from the end of the word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.endings) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, chunk_counts)
        end_offsets = 8 * concat_ranges(1, chunk_counts)
        chunk_hashes = mix64(
            self._bytes_before(
                self.ends[word_ids] - end_offsets, lengths[word_ids] - end_offsets
            )
            ^ mix64(end_offsets)
        )
        hashes[long_word_ids] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]
        )
        return mix64(hashes)

    @cached_property
    def endings(self) -> np.ndarray:
        """The last eight bytes of each word, packed into a uint64 with the final byte most significant."""
        return self._bytes_before(self.ends, self.ends - self.starts)

    def line_offsets(self) -> np.ndarray:
        """Return the word offsets of the non-blank lines across all texts, in the same format as `offsets`."""
        return np.union1d(
            self.offsets,
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n"))),
        )

    def span_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each word span `[start, end)` in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def shingle_sets(
        self, starts: np.ndarray, ends: np.ndarray, shingle_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated shingle hashes of each span, and their offsets.

        A span with fewer than `shingle_size` words yields one shingle, and an empty span yields none.
        """
        lengths = ends - starts
        counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        positions = concat_ranges(starts, counts)
        offsets = sizes_to_offsets(counts)
        shingles = self.span_hashes(
            positions, positions + np.repeat(np.minimum(lengths, shingle_size), counts)
        ).view(np.int64)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_duplicate = np.zeros(len(shingles) + 1, bool)
        is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
        is_duplicate[offsets] = False
        return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
            np.flatnonzero(is_duplicate), offsets
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts), base, np.uint64))

        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes * compute_powers(_GOLDEN_GAMMA), out=prefix_sums[1:])
        return prefix_sums, compute_powers(pow(_GOLDEN_GAMMA, -1, 2**64))

    @cached_property
    def _eight_before(self) -> np.ndarray:
        """The eight bytes before each position as a uint64, lowercased unless `keep_case` is set."""
        padded = np.zeros(len(self.data) + 8, np.uint8)
        np.add(
            self.data,
            (self.data - np.uint8(ord("A")) < 26).view(np.uint8) * self._case_shift,
            out=padded[8:],
        )
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

    def _bytes_before(
        self, positions: np.ndarray, byte_counts: np.ndarray
    ) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - byte_counts, 0)).view(np.uint64)
        return self._eight_before[positions] >> unused_bits << unused_bits


def sketch_sets(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> dict[str, pa.Array]:
    """Compute the `digest` (128-bit fingerprint) and `signature` (32-bit MinHash values) of each shingle set.

    The digest of an empty set is empty.
    """
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    digests = np.column_stack(
        [
            np.add.reduceat(part, starts)
            for part in (shingles, mix64(shingles).view(np.int64))
        ]
    )
    hashes32 = (shingles >> 32).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(hashes32)
    signatures = np.zeros((len(is_nonempty), num_hashes), np.uint32)
    multipliers = mix64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes32, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    signatures[is_nonempty] = np.column_stack(min_hashes)
    return {
        "digest": to_binary_column(digests.ravel(), sizes_to_offsets(2 * is_nonempty)),
        "signature": to_matrix_column(signatures),
    }
