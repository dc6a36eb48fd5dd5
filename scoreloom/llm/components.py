"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.batches import coalesce_batches
from scoreloom.llm.grouping import salted_join
from scoreloom.llm.scratch import ScratchDirectory

LINKS_PER_TASK = 2**20


def find_connected_components(
    scratch: ScratchDirectory, edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `item` in an edge list of two long columns with its `component`: the smallest reachable item.

    Each task contracts the edges in its partition. When tasks assign different roots to an item, those roots are
    connected in a smaller graph, which is contracted in turn until no edges remain. The result is independent of
    partitioning, so Spark can split the edges of a high-degree node, and an item has at most one row per task.
    """
    remaining_df, num_edges = scratch.keep_counted(edges_df.toDF("item", "root"))
    level_dfs = []
    for level in itertools.count():
        # Partition each edge by one of its endpoints, chosen by a hash that is salted with the level.
        endpoint = F.when(
            F.xxhash64("item", F.lit(level)) < F.xxhash64("root", F.lit(level)),
            F.col("item"),
        )
        roots_df = (
            remaining_df.withColumn("end", endpoint.otherwise(F.col("root")))
            .hint("rebalance", "end")
            .coalesce(num_edges // links_per_task + 1)
            .sortWithinPartitions("end", "item", "root")
            .mapInArrow(_contract_edges, "item long, root long")
            .withColumn("component", F.min("root").over(Window.partitionBy("item")))
        )
        roots_df, num_edges = scratch.keep_counted(
            roots_df, F.expr("root != component")
        )
        resolved_df = (
            roots_df.filter("root = component").select("item", "component").distinct()
        )
        level_dfs.append(resolved_df)
        if not num_edges:
            break
        remaining_df = roots_df.filter("root != component").selectExpr(
            "root AS item", "component AS root"
        )

    components_df = level_dfs.pop()
    for level_df in reversed(level_dfs):
        joined_df = salted_join(
            level_df,
            components_df.toDF("component", "merged"),
            ["component"],
            "left",
            "item",
        )
        components_df = scratch.keep(
            joined_df.select(
                "item", F.coalesce("merged", "component").alias("component")
            )
        )
    return components_df


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node via the undirected edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, 2 * LINKS_PER_TASK):
        nodes, endpoints = np.unique(
            [edges["item"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        yield pa.record_batch(
            {
                "item": nodes,
                "root": nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))],
            }
        )
