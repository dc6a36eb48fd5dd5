"""Pack documents into training sequences by best-fit decreasing, splitting only those longer than a sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Run `tokenize_and_chunk`, then `pack_chunks`
and, to build the sequences themselves, `assemble_sequences`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.frames import column, materialize_with_metrics
from scoreloom.llm.batches import to_binary_column, concat_ranges, slices
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.tokenizing import (
    TEXT_SLICE_BYTES,
    broadcast_tokenizer,
    append_end_id,
)


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and the binary
    `ids`. A null or empty text yields one chunk containing the end id. Rows are chunked independently regardless of
    id, and empty input returns no rows. A worker needs memory for several copies of the longest text and its token ids.
    """
    get_tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def chunk_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_SLICE_BYTES):
            token_ids, doc_offsets = append_end_id(
                *get_tokenizer().encode(batch["text"]), end_id
            )
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                doc_offsets[row_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_column(token_ids, chunk_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs_df, id_column, text_column).mapInArrow(chunk_texts, schema)


def pack_chunks(
    chunks_df: DataFrame, capacity: int, chunks_per_shard: int = 100_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, with no gaps between chunks.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns pass through, so drop the token ids if
    only the layout is needed. Chunks are hashed evenly into shards that are packed independently. Each shard is a
    random sample of the lengths, so this costs about one partially filled sequence per shard. The lower id wins ties.
    """
    row_struct = F.struct(*map(column, chunks_df.drop("sequence_id", "offset").columns))
    materialized_df, metrics = materialize_with_metrics(
        chunks_df.select(
            row_struct.alias("row"), F.monotonically_increasing_id().alias("n")
        ),
        total=F.count("*"),
        fitting=F.count_if(F.col("row.length").between(1, capacity)),
    )
    if metrics["fitting"] < metrics["total"]:
        raise ValueError(
            f"{metrics['total'] - metrics['fitting']:,} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(1, -(-metrics["total"] // chunks_per_shard))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if shard != current_shard:
                    current_shard, bins = shard, BestFitBins(capacity)
                bin_id, offset = bins.place(length)
                assignments.append((bin_id * num_shards + shard, offset))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    return (
        materialized_df.select(
            "row", "n", F.pmod(F.xxhash64("n"), F.lit(num_shards)).alias("shard")
        )
        .repartition(num_shards, "shard")
        .sortWithinPartitions(
            "shard", F.desc("row.length"), "row.doc_id", "row.piece", "n"
        )
        .mapInArrow(
            pack_partition,
            StructType([materialized_df.schema["row"]])
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, the binary `ids`, and `segments` for attention masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids)
            ).alias("ids"),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


class BestFitBins:
    """Equal-capacity bins, indexed by a segment tree with one leaf per possible amount of free space.

    Each node stores the maximum free space of any open bin in its subtree, so one root-to-leaf pass finds the best fit.
    """

    def __init__(self, capacity: int):
        self.count = 0
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin, or to a new one if none fits; return the bin id and the item's offset."""
        if self._most_room[1] < length:
            bin_id, free_space = self.count, self._capacity
            self.count += 1
        else:
            free_space = self._tightest(length)
            bin_id = self._open[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._open[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        max_free_space = free_space if self._open[free_space] else 0
        while node and tree[node] != max_free_space:
            tree[node] = max_free_space
            max_free_space = max(max_free_space, tree[node ^ 1])
            node = node // 2
