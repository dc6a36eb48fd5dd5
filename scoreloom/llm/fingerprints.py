"""Compact MinHash fingerprints for estimating text similarity, using only native Spark expressions.

Each shingle is hashed once. The top bits select a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin is filled from the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the lowest bits are stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.corpus import select_texts

# Number of probes per empty bin before falling back to ranking the non-empty bins.
_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` values of `bits` bits each, packed into an array of longs.

    Shingles are lowercase n-grams of `shingle_words` words. A shorter text forms a single shingle, so null, empty and
    blank texts share one fingerprint, which is dissimilar to all others. Empty input returns no rows. A task holds all
    words and shingle hashes of a text in memory at once.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least 64 bits, with bits up to 16"
            )

    def fingerprint_all(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id` and `fingerprint` for every row, including null or duplicate ids, without a shuffle."""
        texts_df = select_texts(docs, id_column, text_column)
        return texts_df.select(
            "doc_id", self.fingerprint(F.col("text")).alias("fingerprint")
        )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text."""
        words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s"), "")
        shingle_hashes = _bind(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingles
        )
        return _bind(
            _bind(_bind(F.sort_array(shingle_hashes), self._minima), self._densified),
            self._packed,
        )

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, correcting for bins whose bits match by chance."""
        low_bit_mask = (
            -1
            if self.bits == 1
            else sum(1 << shift for shift in range(0, 64, self.bits))
        )

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        num_mismatches = F.aggregate(
            F.zip_with(first, second, count_mismatched_bins),
            F.lit(0),
            lambda total, count: total + count,
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(
            first.isNotNull() & second.isNotNull(), F.greatest(estimate, F.lit(0.0))
        )

    @staticmethod
    def as_hex(fingerprint: Column) -> Column:
        """Format a fingerprint as a lowercase hexadecimal string."""
        return F.lower(
            F.array_join(
                F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""
            )
        )

    def _shingles(self, word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(word_hashes, start, self.shingle_words)),
        )

    def _bin(self, shingle_hash: Column) -> Column:
        """Return the bin of a hash, numbered from `-bins / 2` so that bin order matches signed hash order."""
        return F.shiftright(shingle_hash, 65 - self.bins.bit_length())

    def _minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda shingle_hash, i: ~self._bin(shingle_hash).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            ),
        )

    def _densified(self, min_hashes: Column) -> Column:
        def prepend_empty_bins(min_hash: Column, i: Column) -> Column:
            previous_bin = F.coalesce(
                self._bin(F.get(min_hashes, i - 1)), F.lit(-self.bins // 2 - 1)
            )
            return F.array_insert(
                F.array().cast("array<long>"),
                (self._bin(min_hash) - previous_bin).cast("int"),
                min_hash,
            )

        def fill_bin(bin_values: Column, bin_index: Column) -> Column:
            probes = (
                F.hash(bin_index * _PROBES + attempt).bitwiseAND(self.bins - 1)
                for attempt in range(_PROBES)
            )
            # If every probe hits an empty bin, fall back to ranking the non-empty bins by hash.
            ranked = F.transform(
                min_hashes,
                lambda m: F.struct(
                    F.xxhash64(bin_index, self._bin(m)), m.alias("minimum")
                ),
            )
            source_hash = F.coalesce(
                *(F.get(bin_values, probe) for probe in probes),
                F.array_min(ranked)["minimum"],
            )
            # Rehash to avoid correlated collisions among bins filled from the same source bin.
            return F.coalesce(
                F.get(bin_values, bin_index), F.xxhash64(source_hash, bin_index)
            )

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        sparse_bins = F.flatten(F.transform(min_hashes, prepend_empty_bins))
        return _bind(
            sparse_bins,
            lambda bin_values: F.transform(
                bin_indices, lambda bin_index: fill_bin(bin_values, bin_index)
            ),
        )

    def _packed(self, values: Column) -> Column:
        def append_bits(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        values_per_long = 64 // self.bits
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(values_per_long)),
            lambda start: F.aggregate(
                F.slice(values, start, values_per_long),
                F.lit(0).cast("long"),
                append_bits,
            ),
        )


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), body)[0]
