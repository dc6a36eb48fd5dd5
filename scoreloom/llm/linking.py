"""Cluster similar sets from candidate buckets, verifying every link by exact Jaccard similarity.

Candidate pairs are never materialized:

1. Identical sets are linked by digest and deduplicated to one representative.
2. Buckets with the same most central member (the centre) are merged into one cell, so each set is shuffled about once
   rather than once per bucket or pair.
3. Each cell is split into bounded blocks, with the centre replicated to each. A task compares a block's sets exactly
   and returns only a spanning forest. This resolves a near-duplicate cluster of any size in linear time.
4. Members not connected to the centre within their block are also compared with every other member that could meet
   the threshold, again in bounded blocks, so no link within a bucket is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.batches import (
    ragged_lists,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    slices,
    align_batches_to_groups,
)
from scoreloom.llm.components import find_connected_components, find_local_roots
from scoreloom.llm.grouping import (
    BatchFunction,
    find_key_collisions,
    map_grouped_batches,
    with_group_aggregates,
)
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.llm.words import mix64

BLOCK_SHINGLES = 2**20

_BLOCK_ROWS = 1024
_SHINGLES_PER_SLICE = 2**16
_COLUMNS_PER_PRODUCT = 2048

# Sets in the same size bucket differ in size by less than this factor.
_SIZE_BUCKET_RATIO = 1.02
_ROUNDING_TOLERANCE = 1e-6


def shared_buckets(
    scratch: ScratchDirectory, source: DataFrame, emit: BatchFunction
) -> DataFrame:
    """Return `item`, `bucket` and the bucket size `members` for the (`owner`, `key`) rows of `emit` whose keys collide."""
    collisions = scratch.keep(
        find_key_collisions(source, ["item"], emit).selectExpr(
            "owner AS item", "key AS bucket"
        )
    )
    return with_group_aggregates(
        collisions, ["bucket"], "item", members=(F.sum, F.lit(1))
    )


def cluster_sets(
    scratch: ScratchDirectory,
    sketches: DataFrame,
    find_buckets: Callable[[DataFrame], DataFrame],
    load_sets: Callable[[DataFrame], DataFrame],
    threshold: float,
    block_shingles: int = BLOCK_SHINGLES,
    id_columns: Sequence[str] = ("doc_id", "version"),
) -> DataFrame:
    """Add an `earliest` struct to each sketch, holding the smallest `id_columns` values in its connected component.

    `sketches` must contain `id_columns` (`doc_id` first), `digest` and `signature`. Each row is assigned an `item` id.
    `find_buckets` maps items and their signatures to rows in the `shared_buckets` schema. `load_sets` maps sketches to
    rows of `item` and a `shingles` array.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    items = scratch.keep(sketches.withColumn("item", F.monotonically_increasing_id()))
    metadata = items.drop("digest", "signature")
    nonempty_items = items.filter("length(digest) > 0")
    duplicates = with_group_aggregates(
        nonempty_items.select("item", "digest"),
        ["digest"],
        "item",
        root=(F.min, "item"),
    )
    duplicates = scratch.keep(duplicates.filter("item != root").select("item", "root"))

    cells = scratch.keep(
        _assign_cells(
            find_buckets(
                nonempty_items.select("item", "signature").join(
                    duplicates, "item", "left_anti"
                )
            )
        )
    )
    sets = load_sets(metadata.join(cells, "item", "left_semi")).dropDuplicates(["item"])
    sets = scratch.keep(sets.withColumn("size", F.size("shingles")))
    links = _link_cells(scratch, cells, sets, threshold, block_shingles)

    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), *id_columns)
    components = scratch.keep(
        find_connected_components(scratch, duplicates.union(links)).join(
            metadata, "item"
        )
    )
    representatives = with_group_aggregates(
        components, ["component"], "item", earliest=(F.min, sort_key)
    ).select("item", "earliest")
    return (
        metadata.join(representatives, "item", "left")
        .withColumn("earliest", F.coalesce("earliest", sort_key))
        .drop("item")
    )


def _assign_cells(buckets: DataFrame) -> DataFrame:
    """Assign each bucket to a cell, keyed by its member with the most bucket collisions."""
    ranked = buckets.withColumn(
        "rank", F.struct(F.sum("members").over(Window.partitionBy("item")), "item")
    )
    with_centre = with_group_aggregates(
        ranked, ["bucket"], "item", centre=(F.max, "rank")
    )
    return with_centre.selectExpr("centre.item AS cell", "item").distinct()


def _link_cells(
    scratch: ScratchDirectory,
    cells: DataFrame,
    sets: DataFrame,
    threshold: float,
    block_shingles: int,
) -> DataFrame:
    load = F.greatest(F.col("size") / block_shingles, F.lit(1 / _BLOCK_ROWS))
    members = cells.join(
        sets.select("item", "size", F.least(load, F.lit(0.5)).alias("load")), "item"
    )
    members = with_group_aggregates(
        members, ["cell"], "item", blocks=(F.sum, F.col("load").cast("decimal(9, 8)"))
    )
    members = scratch.keep(members.withColumn("blocks", F.ceil("blocks").cast("long")))
    block_ids = F.expr(
        "explode(if(item = cell, sequence(0, blocks - 1), array(pmod(xxhash64(item), blocks))))"
    )
    assignments = members.select("cell", "item", "blocks", block_ids.alias("block"))

    is_unmatched = F.expr("blocks > 1 AND NOT reaches_centre")
    forest, num_unmatched = scratch.keep_counted(
        _compare_sets(assignments, ["cell", "blocks", "block"], sets, threshold),
        is_unmatched,
    )
    links = forest.select("item", "root")
    if num_unmatched:
        comparison_blocks = _build_comparison_blocks(
            scratch,
            forest.filter(is_unmatched),
            members.filter("blocks > 1"),
            sets,
            threshold,
        )
        links = links.union(
            _compare_sets(
                comparison_blocks, ["cell", "class", "left", "right"], sets, threshold
            ).select("item", "root")
        )
    return links.filter("item != root")


def _build_comparison_blocks(
    scratch: ScratchDirectory,
    unmatched: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Build blocks that pair each unmatched member with every member of its cell whose size allows a link.

    A set of size n with u shingles unique within its cell has similarity at most (n - u) / (u + m) to a set of size m.
    This bound prunes nearly all comparisons for texts that share a template or are too heavily edited to match.
    """
    unique_shingle_counts = (
        members.join(sets.select("item", "shingles"), "item")
        .select("cell", "item", F.explode("shingles").alias("shingle"))
        .groupBy("cell", "shingle")
        .agg(F.min("item").alias("item"), F.max("item").alias("last"))
        .filter("item = last")
        .groupBy("cell", "item")
        .agg(F.count("*").alias("unshared"))
    )

    def to_size_bucket(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(_SIZE_BUCKET_RATIO))

    min_size = F.greatest(
        F.ceil(F.col("size") * threshold - _ROUNDING_TOLERANCE), F.lit(1)
    )
    max_size = F.floor(
        (F.col("size") - F.col("unshared")) / threshold
        - F.col("unshared")
        + _ROUNDING_TOLERANCE
    )
    probes = (
        members.join(unmatched, ["cell", "item"], "left_semi")
        .join(unique_shingle_counts, ["cell", "item"], "left")
        .fillna({"unshared": 0})
        .filter(min_size <= max_size)
        .withColumn(
            "class",
            F.explode(F.sequence(to_size_bucket(min_size), to_size_bucket(max_size))),
        )
        .selectExpr("cell", "class", "item", "load", "true AS seeks")
    )
    candidates = members.select(
        "cell", to_size_bucket(F.col("size")), "item", "load", F.lit(False)
    )
    both_sides = with_group_aggregates(
        scratch.keep(probes.union(candidates)),
        ["cell", "class"],
        "item",
        lefts=(F.sum, F.expr("if(seeks, load, NULL)").cast("decimal(9, 8)")),
        rights=(F.sum, F.expr("if(seeks, NULL, load)").cast("decimal(9, 8)")),
    )

    def explode_block_ids(side_condition: str, count_column: str) -> Column:
        return F.expr(
            f"explode(if({side_condition}, array(pmod(hash(item), {count_column})), sequence(0, {count_column} - 1)))"
        )

    return (
        both_sides.dropna()
        .withColumns({name: F.ceil(name).cast("long") for name in ("lefts", "rights")})
        .withColumn("left", explode_block_ids("seeks", "lefts"))
        .select(
            "cell",
            "class",
            "item",
            "left",
            explode_block_ids("NOT seeks", "rights").alias("right"),
        )
        .distinct()
    )


def _compare_sets(
    assignments: DataFrame, keys: Sequence[str], sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare the sets in each block and return each set's block-local `root` and `reaches_centre` flag."""
    compare = partial(
        _compare_blocks, keys, Fraction(threshold).limit_denominator(10**6)
    )
    schema = ", ".join(
        [
            *(f"`{name}` long" for name in (*keys, "item", "root")),
            "reaches_centre boolean",
        ]
    )
    return map_grouped_batches(
        assignments.hint("shuffle_hash").join(sets.select("item", "shingles"), "item"),
        keys,
        compare,
        schema,
    )


def _compare_blocks(
    keys: Sequence[str], threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each set with its block's centre, vectorized across blocks. Only unresolved blocks compare all pairs."""

    def meets_threshold(
        intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * threshold.denominator
            >= (size_sums - intersection_sizes) * threshold.numerator
        )

    for batch in align_batches_to_groups(
        slices(batches, "shingles", _SHINGLES_PER_SLICE), *keys
    ):
        (shingles, offsets), items = (
            ragged_lists(batch["shingles"]),
            batch["item"].to_numpy(),
        )
        block_offsets = find_run_offsets(*(batch[name].to_numpy() for name in keys))
        sizes = np.diff(offsets)
        block_ids = offsets_to_row_indices(block_offsets)
        is_centre = items == batch["cell"].to_numpy()
        pivots = block_offsets[:-1].copy()
        pivots[block_ids[is_centre]] = np.flatnonzero(is_centre)

        salted_shingles = shingles + np.repeat(block_ids, sizes)
        is_shared = np.asarray(
            pc.is_in(
                salted_shingles,
                pa.array(
                    salted_shingles[concat_ranges(offsets[pivots], sizes[pivots])]
                ),
            )
        )
        matches_pivot = meets_threshold(
            row_sums(is_shared, offsets), sizes + sizes[pivots[block_ids]]
        )
        is_unresolved = row_sums(~matches_pivot, block_offsets) > 0
        roots = np.where(
            is_unresolved[block_ids], np.arange(len(items)), block_offsets[block_ids]
        )
        for block in np.flatnonzero(is_unresolved & (np.diff(block_offsets) > 2)):
            start, end = block_offsets[block : block + 2]
            intersection_sizes = _intersection_sizes(
                shingles[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            links = np.nonzero(
                meets_threshold(
                    intersection_sizes, sizes[start:end, None] + sizes[start:end]
                )
            )
            roots[start:end] = start + find_local_roots(end - start, *links)

        reaches_centre = is_centre[pivots[block_ids]] & (
            roots == roots[pivots[block_ids]]
        )
        result_columns = {
            "item": items,
            "root": items[roots],
            "reaches_centre": reaches_centre,
        }
        yield pa.record_batch({name: batch[name] for name in keys} | result_columns)


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise intersection sizes. Shingles that occur in the same sets share one weighted column."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    set_indices = offsets_to_row_indices(offsets)[order]
    run_offsets = find_run_offsets(shingles[order])
    membership_hashes = np.add.reduceat(
        mix64(np.arange(num_sets))[set_indices], run_offsets[:-1]
    )
    _, representatives, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    intersection_sizes = np.zeros((num_sets, num_sets))
    for start in range(0, len(representatives), _COLUMNS_PER_PRODUCT):
        chunk = representatives[start : start + _COLUMNS_PER_PRODUCT]
        run_lengths = run_offsets[chunk + 1] - run_offsets[chunk]
        incidence = np.zeros((num_sets, len(chunk)))
        incidence[
            set_indices[concat_ranges(run_offsets[chunk], run_lengths)],
            np.repeat(np.arange(len(chunk)), run_lengths),
        ] = 1
        intersection_sizes += (
            incidence * weights[start : start + _COLUMNS_PER_PRODUCT]
        ) @ incidence.T
    return intersection_sizes
