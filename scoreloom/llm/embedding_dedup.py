"""Find near-duplicate vectors with an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, the radius. Each vector is assigned
to the cell of its nearest pivot, its home cell. By the triangle inequality, the distances from two matching vectors to
the boundary between their cells sum to at most the radius. It is therefore enough to replicate vectors across the
boundary in one direction within the full radius, or in both directions within half of it. Cells are joined
independently, and large cells are split into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import column, materialize
from scoreloom.llm.batches import unpack_matrix_column, iter_groups, to_matrix_column
from scoreloom.llm.components import find_connected_components, find_local_roots
from scoreloom.llm.grouping import (
    map_grouped_batches,
    salted_join,
    with_group_aggregates,
)
from scoreloom.llm.scratch import ScratchDirectory

_TILE_KEYS = ("space", "cell", "left", "right")
_ROWS_PER_ASSIGNMENT = 256

# Widens the boundary margin enough to cover floating-point rounding error.
_TOLERANCE = 1e-6

# With more pivots, vectors lie closer to their nearest one. From about this count, two-way replication within half the
# radius copies fewer vectors than one-way replication within the full radius.
_MUTUAL_REPLICATION_PIVOTS = 48


@dataclass(frozen=True)
class CosineRangeJoin:
    """Links vectors of the same label and dimension whose double-precision cosine similarity is at least `threshold`.

    Each label gets one pivot per `cell_rows` distinct vectors, up to `max_pivots`. Pivots are randomly sampled and,
    like `block_rows`, only affect partitioning. Identical vectors are deduplicated before the join. Pairs are never
    emitted: tasks return counts and spanning forests.

    A vector has no links if its label is null, or if it is null, empty, zero or contains a null or non-finite value.
    Each row counts as a separate vector, so duplicate rows link to each other. Null ids sort last.
    Empty input returns no rows.
    """

    threshold: float
    cell_rows: int = 1024
    block_rows: int = 1536
    max_pivots: int = 4096

    def cluster(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        label_column: str | None = None,
    ) -> DataFrame:
        """Return each row's `vec_id`, `n_links`, `component_id` (smallest id in its connected component) and `kept`."""
        input_df = vectors.select(
            column(id_column).cast("long").alias("vec_id"),
            (column(label_column) if label_column else F.lit(0)).alias("label"),
            column(vector_column).alias("vector"),
            F.monotonically_increasing_id().alias("item"),
        )
        is_valid = F.expr(
            "label IS NOT NULL AND exists(vector, x -> x != 0) "
            "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        )
        digest = F.struct(
            F.xxhash64("vector").alias("high"),
            F.xxhash64(F.lit(1), "vector").alias("low"),
        )
        with ScratchDirectory(vectors.sparkSession) as scratch:
            hashed_df = scratch.keep(
                input_df.withColumn("digest", F.when(is_valid, digest))
            )
            valid_df = hashed_df.filter("digest IS NOT NULL").drop("vector")
            aggregates = {
                "original": (F.min, "item"),
                "weight": (F.sum, F.lit(1)),
                "least_id": (F.min, "vec_id"),
            }
            dedup_map_df = with_group_aggregates(
                valid_df, ["label", "digest"], "item", **aggregates
            )
            dedup_map_df = scratch.keep(dedup_map_df.select("item", *aggregates))
            distinct_df = dedup_map_df.filter("item = original")
            matches_df = scratch.keep(
                self._join(scratch, scratch.keep(hashed_df.join(distinct_df, "item")))
            )

            components_df = find_connected_components(
                scratch, matches_df.filter("item != root").select("item", "root")
            )
            linked_df = (
                distinct_df.join(
                    matches_df.groupBy("item").agg(F.sum("links").alias("links")),
                    "item",
                    "left",
                )
                .join(components_df, "item", "left")
                .withColumn("group", F.coalesce("component", "item"))
                .selectExpr(
                    "original",
                    "least_id",
                    "group",
                    "weight - 1 + nvl(links, 0) AS links",
                )
                .filter("links > 0")
            )
            linked_df = with_group_aggregates(
                scratch.keep(linked_df),
                ["group"],
                "original",
                reached=(F.min, "least_id"),
            )
            results_df = salted_join(
                dedup_map_df,
                linked_df.drop("least_id", "group"),
                ["original"],
                "inner",
                "item",
            )
            return materialize(
                hashed_df.join(results_df, "item", "left")
                .selectExpr(
                    "vec_id",
                    "nvl(links, 0) AS n_links",
                    "nvl(reached, vec_id) AS component_id",
                )
                .withColumn("kept", F.expr("vec_id <=> component_id"))
            )

    def _join(self, scratch: ScratchDirectory, distinct_df: DataFrame) -> DataFrame:
        """Return `item`, its `links` count and its local `root` per tile. A `space` is a (label, dimension) pair."""
        sampled_vectors = (
            distinct_df.orderBy("digest")
            .limit(self.max_pivots)
            .select("vector")
            .toArrow()["vector"]
        )
        pivots = distinct_df.sparkSession.sparkContext.broadcast(
            [vector.values.to_numpy() for vector in sampled_vectors]
        )
        spaces_df = with_group_aggregates(
            distinct_df.select(
                "item", "weight", "vector", "label", F.size("vector").alias("length")
            ),
            ["label", "length"],
            "item",
            space=(F.min, "item"),
            size=(F.sum, F.lit(1)),
        )
        assigned_df = spaces_df.select(
            "item",
            "weight",
            "vector",
            "space",
            "length",
            F.ceil(F.col("size") / self.cell_rows).alias("pivots"),
        ).mapInArrow(
            partial(
                _assign_to_cells,
                pivots,
                math.sqrt(max(0, 2 - 2 * self.threshold)) + _TOLERANCE,
            ),
            f"item long, weight long, vector {dict(distinct_df.dtypes)['vector']}, space long, "
            "cell long, home int, hosts binary",
        )
        cells_df = with_group_aggregates(
            scratch.keep(assigned_df).withColumn("visits", F.expr("cell != home")),
            ["space", "cell"],
            "item",
            residents=(F.sum, F.expr("int(NOT visits)")),
            visitors=(F.sum, F.expr("int(visits)")),
        )
        # Blocks of home vectors (`residents`) come first. Each is paired with itself and all later blocks.
        tiles_df = (
            cells_df.filter("residents > 0")
            .withColumns(
                {
                    name: F.ceil(F.col(name) / self.block_rows)
                    for name in ("residents", "visitors")
                }
            )
            .withColumn(
                "block",
                F.expr(
                    "if(visits, residents, 0) + pmod(hash(item), if(visits, visitors, residents))"
                ),
            )
            .withColumn(
                "other",
                F.expr("explode(sequence(0, residents + if(visits, 0, visitors) - 1))"),
            )
            .withColumns(
                {
                    "left": F.least("block", "other"),
                    "right": F.greatest("block", "other"),
                }
            )
            .select(*_TILE_KEYS, "block", "item", "weight", "vector", "home", "hosts")
        )
        return map_grouped_batches(
            tiles_df,
            _TILE_KEYS,
            partial(_join_tiles, self.threshold),
            "item long, links long, root long",
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows stay zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    scaled = vectors.astype(np.float64)
    scaled /= np.maximum(np.abs(scaled).max(axis=1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def _extract_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return _l2_normalize(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))


def _assign_to_cells(
    drawn: Broadcast, radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each vector for its `home` cell and every replica cell. Only the home row carries the `hosts` bitmask."""
    for batch in batches:
        for group in iter_groups(
            [batch.sort_by([("length", "ascending"), ("pivots", "ascending")])],
            ["length", "pivots"],
        ):
            dimension, num_pivots = (
                group["length"][0].as_py(),
                group["pivots"][0].as_py(),
            )
            pivots = _l2_normalize(
                np.array(
                    [np.resize(pivot, dimension) for pivot in drawn.value[:num_pivots]]
                )
            )
            for start in range(0, len(group), _ROWS_PER_ASSIGNMENT):
                chunk = group.slice(start, _ROWS_PER_ASSIGNMENT).drop_columns(
                    ["length", "pivots"]
                )
                home_cells, is_assigned, is_host = _route_vectors(
                    _extract_unit_vectors(chunk), pivots, radius
                )
                host_masks = to_matrix_column(np.packbits(is_host, axis=1))
                assignments = np.argwhere(is_assigned).T
                for row_indices, cells in np.array_split(
                    assignments, assignments.shape[1] // 2**13 + 1, axis=1
                ):
                    yield (
                        chunk.take(row_indices)
                        .append_column("cell", pa.array(cells))
                        .append_column(
                            "home", pa.array(home_cells[row_indices], pa.int32())
                        )
                        .append_column(
                            "hosts",
                            host_masks.take(
                                pa.array(
                                    row_indices, mask=cells != home_cells[row_indices]
                                )
                            ),
                        )
                    )


def _route_vectors(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's home cell, a mask of all its assigned cells, and a mask of the host cells among those.

    To avoid double counting, one of any two cells is the host, which counts the pairs that appear in both. The host is
    chosen by parity to balance the load.
    """
    similarities = vectors @ pivots.T
    cells = np.arange(len(pivots))
    home_cells = similarities.argmax(axis=1, keepdims=True)
    is_host = (cells < home_cells) == ((cells + home_cells) % 2 == 0)
    margin = (
        radius / 2 if len(pivots) >= _MUTUAL_REPLICATION_PIVOTS else radius * is_host
    )
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[home_cells.ravel()] @ pivots.T, 0)
    )
    # Distance to the boundary = (home pivot similarity - other pivot similarity) / distance between the pivots.
    is_assigned = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= margin * pivot_distances + _TOLERANCE
    )
    return home_cells.ravel(), is_assigned, is_assigned & is_host


def _join_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, _TILE_KEYS):
        vectors = _extract_unit_vectors(tile)
        items, weights, blocks, home_cells = (
            tile[name].to_numpy() for name in ("item", "weight", "block", "home")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("left", "right")
        )
        is_match = vectors[left] @ vectors[right].T >= threshold
        src, dst = np.nonzero(
            np.triu(is_match, 1) if np.array_equal(left, right) else is_match
        )
        if not len(src):
            continue
        host_masks = np.unpackbits(
            unpack_matrix_column(tile["hosts"].take(left), np.uint8), axis=1
        )
        is_owned_by_cell = host_masks[src, home_cells[right[dst]]] == 0
        src = left[src[is_owned_by_cell]]
        dst = right[dst[is_owned_by_cell]]
        link_counts = np.bincount(src, weights[dst], len(items)) + np.bincount(
            dst, weights[src], len(items)
        )
        columns = {
            "item": items,
            "links": link_counts.astype(np.int64),
            "root": items[find_local_roots(len(items), src, dst)],
        }
        yield pa.record_batch(columns).filter(link_counts > 0)
