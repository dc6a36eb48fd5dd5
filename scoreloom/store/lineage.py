"""Trace the lineage of merged documents back to their source records."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import materialize, materialize_with_metrics, union_all
from scoreloom.functions.payloads import Payload
from scoreloom.operators.skew import lookup_join
from scoreloom.store.entries import LIVE
from scoreloom.store.reader import StoreReader

MERGE_CLASS = "Merge"


def trace_sources(store: StoreReader) -> DataFrame:
    """Trace each live merge record through any nested merges to its non-merge source IDs.

    Returns one row per (`record_id`, `source_id`) pair, with the shortest path length (`hops`), the source's `place`
    (live, archive or missing) and its `source_step`. Uses breadth-first search with one join per merge level.
    Visited pairs are skipped, so the search terminates even if there are cycles.
    """
    merge_runs = [
        run
        for run in store.find_runs()
        if store.steps[run.step_id].step_class == MERGE_CLASS
    ]
    merges_df = store.live_and_archived(merge_runs)
    ids = Payload.of(merges_df, "meta").map_elements(
        lambda element: F.when(
            F.schema_of_variant(element.value) == "BIGINT", element.value.cast("long")
        )
    )
    edges_df = materialize(
        merges_df.select(
            "record_id",
            "place",
            F.explode(F.array_distinct(F.array_compact(ids))).alias("source_id"),
        )
    )
    next_hop_df = edges_df.selectExpr("record_id AS source_id", "source_id AS next_id")

    levels = [
        edges_df.filter(F.col("place") == LIVE).select(
            "record_id", "source_id", F.lit(1).alias("hops")
        )
    ]
    for hops in count(2):
        neighbors_df = lookup_join(
            levels[-1], next_hop_df, ["source_id"], "inner", row_id="record_id"
        )
        frontier_df, metrics = materialize_with_metrics(
            neighbors_df.selectExpr("record_id", "next_id AS source_id")
            .distinct()
            .join(union_all(levels), ["record_id", "source_id"], "left_anti")
            .withColumn("hops", F.lit(hops)),
            pairs=F.count("*"),
        )
        if not metrics["pairs"]:
            break
        levels.append(frontier_df)

    locations_df = store.live_and_archived().selectExpr(
        "record_id AS source_id", "place", "step_run_id"
    )
    lineage_df = lookup_join(
        union_all(levels), locations_df, ["source_id"], "left", row_id="record_id"
    )
    return (
        store.with_run_columns(lineage_df, "step_number", "step_class")
        .filter(~F.col("step_class").eqNullSafe(MERGE_CLASS))
        .selectExpr(
            "record_id",
            "source_id",
            "hops",
            "coalesce(place, 'missing') AS place",
            "step_number AS source_step",
        )
    )
