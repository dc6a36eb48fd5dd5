"""Detect near-duplicate documents with a chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A document's tokens are the
values of its MinHash signature. Each tree node samples about 1 / threshold signature positions and has one child per
token found at those positions. Two documents at the threshold therefore share one child on average, while less
similar pairs diverge quickly. Small nodes are compared exhaustively, and independent trees recover missed pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import materialize, materialize_with_metrics, union_all
from scoreloom.llm.batches import (
    unpack_matrix_column,
    to_list_column,
    ragged_lists,
    concat_ranges,
    offsets_to_row_indices,
    slices,
)
from scoreloom.llm.corpus import (
    join_on_doc_version,
    unwrap_rows,
    select_versioned_texts,
    wrap_rows,
)
from scoreloom.llm.linking import BLOCK_SHINGLES, cluster_sets, shared_buckets
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.llm.words import Words, mix64, sketch_sets

_SIGNATURE_LENGTH = 128

# Each document traverses a tree independently, so nodes are only shuffled and counted after this many levels.
_LEVELS_PER_SHUFFLE = 4


@dataclass(frozen=True)
class ChosenPathJoin:
    """Clusters documents whose word shingle sets are connected by a Jaccard similarity of at least `threshold`.

    Candidate pairs are verified on the full sets, so there are no false positives. A pair exactly at the threshold is
    found with probability at least `recall`, even if it goes through all `descents` rounds of four levels. Nodes that
    still exceed `leaf_size` documents by then are too homogeneous to split by token, and are compared in blocks.

    A text with fewer than `shingle_words` words is a single shingle. A text with no words matches nothing. Rows that
    share an id are separate documents, and null ids sort last. Empty input returns no rows. A worker needs memory of
    about 25 times the size of the longest text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 250
    descents: int = 3
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.descents > 0
        ):
            raise ValueError(f"Parameters out of range: {self}")

    @property
    def trees(self) -> int:
        """The number of trees needed to reach `recall`, accounting for MinHash estimation error."""
        match_counts = np.arange(_SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [math.comb(_SIGNATURE_LENGTH, count) for count in match_counts], float
        )
        match_pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (_SIGNATURE_LENGTH - match_counts)
        )
        fan_out_frac, fan_out_floor = math.modf(1 / self.threshold)
        miss_prob = np.zeros(_SIGNATURE_LENGTH + 1)
        for _ in range(self.descents * _LEVELS_PER_SHUFFLE):
            child_miss_prob = 1 - match_counts / _SIGNATURE_LENGTH * (1 - miss_prob)
            miss_prob = child_miss_prob**fan_out_floor * (
                1 - fan_out_frac + fan_out_frac * child_miss_prob
            )
        return next(
            num_trees
            for num_trees in itertools.count(1)
            if match_pmf[1:] @ miss_prob[1:] ** num_trees <= 1 - self.recall
        )

    def cluster(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag."""
        return self._cluster(docs_df, id_column, text_column).drop("version")

    def drop_duplicates(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
        kept_df = (
            self._cluster(docs_df, id_column, text_column)
            .filter("kept")
            .groupBy("doc_id", "version")
            .count()
        )
        kept_df, metrics = materialize_with_metrics(
            kept_df, repeated=F.count_if(F.col("count") > 1)
        )
        result_df = join_on_doc_version(
            wrap_rows(docs_df, id_column, text_column), kept_df, "inner"
        )
        if metrics["repeated"]:
            result_df = result_df.filter("count = 1").union(
                result_df.filter("count > 1").dropDuplicates(["doc_id", "version"])
            )
        return unwrap_rows(result_df, docs_df.columns, text_column)

    def _cluster(
        self, docs_df: DataFrame, id_column: str, text_column: str
    ) -> DataFrame:
        texts_df = select_versioned_texts(docs_df, id_column, text_column)

        def load_shingle_sets(candidates_df: DataFrame) -> DataFrame:
            candidate_texts_df = join_on_doc_version(
                texts_df, candidates_df.select("doc_id", "version", "item"), "inner"
            ).select("item", "text")
            return candidate_texts_df.mapInArrow(
                partial(_compute_shingles, self.shingle_words),
                "item long, shingles array<long>",
            )

        sketches_df = texts_df.mapInArrow(
            partial(_compute_sketches, self.shingle_words),
            "doc_id long, version long, n_shingles long, digest binary, signature binary",
        )
        with ScratchDirectory(docs_df.sparkSession) as scratch:
            find_leaves = partial(self._leaves, scratch)
            clustered_df = cluster_sets(
                scratch,
                sketches_df,
                find_leaves,
                load_shingle_sets,
                self.threshold,
                self.block_shingles,
            )
            return materialize(
                clustered_df.selectExpr(
                    "doc_id",
                    "version",
                    "n_shingles",
                    "earliest.doc_id AS component_id",
                    "doc_id <=> earliest.doc_id AND version = earliest.version AS kept",
                )
            )

    def _leaves(self, scratch: ScratchDirectory, signatures_df: DataFrame) -> DataFrame:
        """Return the leaf nodes that contain at least two documents."""
        descend = partial(_descend, 1 / self.threshold)
        is_oversized = F.col("members") > self.leaf_size
        frontier_df = signatures_df.withColumn(
            "nodes", F.sequence(F.lit(1).cast("long"), F.lit(self.trees))
        )
        leaf_dfs = []
        for descent in range(1, self.descents + 1):
            nodes_df, num_oversized = scratch.keep_counted(
                shared_buckets(scratch, frontier_df, descend), is_oversized
            )
            if not num_oversized or descent == self.descents:
                break
            leaf_dfs.append(nodes_df.filter(~is_oversized))
            pending_df = (
                nodes_df.filter(is_oversized)
                .groupBy("item")
                .agg(F.collect_list("bucket").alias("nodes"))
            )
            frontier_df = signatures_df.join(pending_df, "item")
        return union_all([*leaf_dfs, nodes_df])


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.shingle_sets(words.offsets[:-1], words.offsets[1:], shingle_words)


def _compute_sketches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        shingles, offsets = _shingle_sets(batch["text"], shingle_words)
        metadata = {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "n_shingles": np.diff(offsets),
        }
        yield pa.record_batch(
            metadata | sketch_sets(shingles, offsets, _SIGNATURE_LENGTH)
        )


def _compute_shingles(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.record_batch(
            {
                "item": batch["item"],
                "shingles": to_list_column(
                    *_shingle_sets(batch["text"], shingle_words)
                ),
            }
        )


def _descend(
    fan_out: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Advance each document a few levels below its `nodes`. A node id is a hash of its path and seeds its sampling."""
    for batch in slices(batches, "signature"):
        signatures = unpack_matrix_column(batch["signature"], np.uint32)
        nodes, offsets = ragged_lists(batch["nodes"])
        row_indices = offsets_to_row_indices(offsets)
        for _ in range(_LEVELS_PER_SHUFFLE):
            seeds = mix64(nodes)
            child_counts = (fan_out + (seeds >> 11) / 2**53).astype(np.int64)
            row_indices = np.repeat(row_indices, child_counts)
            position_hashes = mix64(
                np.repeat(seeds, child_counts)
                + concat_ranges(0, child_counts).view(np.uint64)
            )
            nodes = (
                position_hashes
                + signatures[row_indices, position_hashes % _SIGNATURE_LENGTH]
            )
        yield pa.record_batch(
            {"key": nodes.view(np.int64), "owner": batch["item"].take(row_indices)}
        )
