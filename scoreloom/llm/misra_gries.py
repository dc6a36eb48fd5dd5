"""Find heavy hitters among too many keys to count exactly, and return them as a broadcastable Bloom filter.

Keys are hash-partitioned, with one Misra-Gries summary per partition. Merging summaries with capacity k undercounts
any key by at most mass / (k + 1), where mass is the total count (Agarwal et al., "Mergeable Summaries", 2012). Each
partition's capacity exceeds its mass divided by the threshold, so a frequent key is never evicted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import (
    to_binary_column,
    coalesce_batches,
    unpack_binary_column,
    find_run_offsets,
    stream_groups,
)
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.llm.words import mix64
from scoreloom.operators.skew import (
    DEFAULT_MAX_BROADCAST_BYTES,
    MAX_BROADCAST_BYTES_SETTING,
)

_KEYS_PER_CHUNK = 2**22
_COUNTERS_PER_MERGE = 2**20

# Counts saturate at this value, well above any threshold plus a summary's error.
MAX_COUNT = 2**32 - 1

# Doubling the minimum capacity keeps the error below half the threshold, which rules out most rare keys.
_SPARE_CAPACITY = 2

_FILTER_BYTES_PER_KEY = 2


class MisraGriesSummary(NamedTuple):
    """Approximate `counts` for 32-bit `keys`. Absent keys count as 0, and no key is undercounted by over `error`."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0


def merge(summaries: Sequence[MisraGriesSummary], capacity: int) -> MisraGriesSummary:
    """Sum the counts by key, then decrement them all just enough to leave at most `capacity` counters."""
    packed = np.concatenate(
        [summary.keys.astype(np.uint64) << 32 | summary.counts for summary in summaries]
    )
    packed.sort()
    starts = find_run_offsets(packed >> 32)[:-1]
    totals = np.minimum(np.add.reduceat(packed & MAX_COUNT, starts), MAX_COUNT)
    decrement = (
        int(np.partition(totals, -capacity - 1)[-capacity - 1])
        if len(totals) > capacity
        else 0
    )
    keep_mask = totals > decrement
    keys = (packed[starts[keep_mask]] >> 32).astype(np.uint32)
    counts = (totals[keep_mask] - decrement).astype(np.uint32)
    return MisraGriesSummary(
        keys, counts, decrement + sum(summary.error for summary in summaries)
    )


@dataclass(frozen=True, eq=False)
class FrequentKeyFilter:
    """A blocked Bloom filter that matches all frequent keys and few others. A key sets three bits in one of `words`."""

    partitions: int
    words: np.ndarray

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the 64-bit hashes that may be frequent."""
        slots, masks = _bloom_probes(_pack_partition_keys(hashes, self.partitions))
        return self.words[slots % len(self.words)] & masks == masks


def find_frequent_keys(
    source_df: DataFrame,
    emit: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
    threshold: int,
    partitions: int,
) -> FrequentKeyFilter:
    """Build a filter of the uint64 hashes that `emit` yields at least `threshold` times from batches of `source_df`.

    Tasks pre-aggregate a few million hashes at a time and shuffle the packed counts, so a hot key costs one counter
    per chunk. Hashes with the same partition and low 32 bits share a counter, which can only add false positives.
    The filter size is capped at the session's broadcast limit; beyond that, the false positive rate rises.
    """
    if not 0 < threshold <= MAX_COUNT // 2:
        raise ValueError(
            f"The threshold must be from 1 to {MAX_COUNT // 2:,}, not {threshold}"
        )

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batches = (
            pa.record_batch({"address": _pack_partition_keys(hashes, partitions)})
            for hashes in emit(batches)
        )
        for chunk in coalesce_batches(key_batches, _KEYS_PER_CHUNK):
            yield from _summarize_exactly(chunk["address"].to_numpy())

    def emit_candidate_probes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in stream_groups(batches, "partition"):
            summary = _merge_partition(partition_batches, threshold)
            keys = summary.keys[summary.counts >= threshold - summary.error].astype(
                np.uint64
            )
            yield pa.record_batch(
                list(_bloom_probes(keys | partition_id << 32)), ["slot", "mask"]
            )

    spark = source_df.sparkSession
    partial_counts_df = source_df.mapInArrow(
        count_keys, "partition int, mass long, keys binary, counts binary"
    )
    partitioned_df = partial_counts_df.repartitionById(
        partitions, "partition"
    ).sortWithinPartitions("partition", F.desc("mass"))
    max_broadcast_bytes = int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    with ScratchDirectory(spark) as scratch:
        probes_df, num_candidates = scratch.keep_counted(
            partitioned_df.mapInArrow(emit_candidate_probes, "slot long, mask long")
        )
        words = np.zeros(
            max(
                min(num_candidates * _FILTER_BYTES_PER_KEY, max_broadcast_bytes) // 8, 1
            ),
            np.int64,
        )
        word_masks = (
            probes_df.groupBy(F.col("slot") % len(words))
            .agg(F.bit_or("mask"))
            .toArrow()
        )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return FrequentKeyFilter(partitions, words)


def _pack_partition_keys(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Pack each hash's partition id into the high 32 bits and its key within that partition into the low 32 bits."""
    return (hashes >> 32) * np.uint64(partitions) >> 32 << 32 | hashes & MAX_COUNT


def _bloom_probes(packed_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix64(packed_keys)
    masks = (
        np.uint64(1) << (mixed & 63)
        | np.uint64(1) << (mixed >> 6 & 63)
        | np.uint64(1) << (mixed >> 12 & 63)
    )
    return (mixed >> 18).view(np.int64), masks.view(np.int64)


def _summarize_exactly(packed_keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield two rows per partition: its mass, which sorts ahead of all counter rows, and its exact key counts."""
    sorted_keys = np.sort(packed_keys)
    run_offsets = find_run_offsets(sorted_keys)
    distinct_keys = sorted_keys[run_offsets[:-1]]
    partition_offsets = find_run_offsets(distinct_keys >> 32)
    partition_ids = (distinct_keys[partition_offsets[:-1]] >> 32).astype(np.int32)
    masses = np.diff(run_offsets[partition_offsets])
    for mass, offsets in (
        (masses, 0 * partition_offsets),
        (0 * masses, partition_offsets),
    ):
        keys, counts = (
            to_binary_column(values.astype(np.uint32), offsets)
            for values in (distinct_keys, np.diff(run_offsets))
        )
        yield pa.record_batch(
            {"partition": partition_ids, "mass": mass, "keys": keys, "counts": counts}
        )


def _merge_partition(
    batches: Iterable[pa.RecordBatch], threshold: int
) -> MisraGriesSummary:
    mass = 0
    capacity = 0
    summaries = []
    pending_counters = 0
    for batch in batches:
        mass += int(batch["mass"].to_numpy().sum())
        capacity = _SPARE_CAPACITY * mass // threshold + 1
        summaries.append(
            MisraGriesSummary(
                *(
                    unpack_binary_column(batch[name], np.uint32)[0]
                    for name in ("keys", "counts")
                )
            )
        )
        pending_counters += len(summaries[-1].keys)
        if pending_counters >= max(len(summaries[0].keys), _COUNTERS_PER_MERGE):
            summaries = [merge(summaries, capacity)]
            pending_counters = 0
    return merge(summaries, capacity)
