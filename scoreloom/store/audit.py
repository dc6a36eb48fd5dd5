"""Audit reports on the contents of a record store."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import (
    with_column_no_inline,
    create_local_df,
    materialize_with_metrics,
)
from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload, parse_json_column
from scoreloom.store.entries import ARCHIVE, FINISHED, LIVE, StepRun
from scoreloom.store.reader import StoreReader, filter_by_runs


def count_records(store: StoreReader) -> DataFrame:
    """Return the run table with each step run's `live_count` and `archived_count`."""
    runs_df = store.run_table()
    for table, count_column in ((LIVE, "live_count"), (ARCHIVE, "archived_count")):
        counts = (
            store.keys(table)
            .groupBy("step_run_id")
            .agg(F.count("*").alias(count_column))
        )
        runs_df = runs_df.join(counts, "step_run_id", "left").fillna(0, [count_column])
    return runs_df


def summarize_steps(store: StoreReader, runs: Sequence[StepRun]) -> DataFrame:
    """Return the run table for `runs` with each run's live `record_count` and distinct `key_count`."""
    counts = (
        store.keys(LIVE, runs)
        .groupBy("step_run_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("common_id").alias("key_count"),
        )
    )
    runs_df = filter_by_runs(store.run_table(), runs)
    return runs_df.join(counts, "step_run_id", "left").fillna(
        0, ["record_count", "key_count"]
    )


def audit_store(store: StoreReader) -> DataFrame:
    """Count records and keys per step run, and flag inconsistencies left by an interrupted run or archive operation."""
    archive = store.table(ARCHIVE)
    live_counts = (
        store.table(LIVE)
        .join(
            archive.select("record_id", F.lit(True).alias("in_archive")),
            "record_id",
            "left",
        )
        .groupBy("step_run_id")
        .agg(
            F.count("*").alias("live_count"),
            F.count("in_archive").alias("both_count"),
            F.count_distinct("common_id").alias("key_count"),
            F.count_if(F.isnull("common_id")).alias("null_key_count"),
        )
    )
    count_columns = [
        "live_count",
        "archived_count",
        "both_count",
        "key_count",
        "null_key_count",
    ]
    finding = (
        F.when(F.col("status") != FINISHED, "unfinished")
        .when(F.expr("both_count > 0"), "half_archived")
        .when(F.expr("is_deleted AND live_count > 0"), "not_purged")
        .otherwise("ok")
    )
    return (
        store.run_table()
        .join(live_counts, "step_run_id", "left")
        .join(
            archive.groupBy("step_run_id").agg(F.count("*").alias("archived_count")),
            "step_run_id",
            "left",
        )
        .fillna(0, count_columns)
        .select("step_run_id", "job_id", *count_columns, finding.alias("finding"))
    )


def profile_payloads(store: StoreReader, runs: Sequence[StepRun]) -> DataFrame:
    """Count the JSON types of payload roots (`$`) and their members (`$.key`) per flow and step number."""
    payload = F.col("payload")
    root = F.struct(
        F.lit("$").alias("path"),
        F.coalesce(variants.json_type(payload), F.lit("missing")).alias("type"),
    )
    members = F.transform(
        F.map_entries(variants.members(payload)),
        lambda m: F.struct(
            F.concat(F.lit("$."), m["key"]).alias("path"),
            variants.json_type(m["value"]).alias("type"),
        ),
    )
    counts_per_run = (
        parse_json_column(store.table(LIVE, runs), "payload")
        .select(
            "step_run_id",
            F.inline(F.array_append(F.coalesce(members, F.array()), root)),
        )
        .groupBy("step_run_id", "path", F.col("type").alias("json_type"))
        .count()
    )
    return (
        store.with_run_columns(counts_per_run, "flow_name", "step_number")
        .groupBy("flow_name", "step_number", "path", "json_type")
        .agg(F.sum("count").alias("record_count"))
    )


def diff_scores(store: StoreReader, score_runs: Sequence[StepRun]) -> DataFrame:
    """List the keys whose score was added, removed or changed between consecutive jobs that have scores.

    Includes both live and archived records. Duplicate keys within a job use the latest scored record.
    """
    records = store.live_and_archived(score_runs).filter("common_id IS NOT NULL")
    scored = with_column_no_inline(
        records, "score", Payload.of(records, "payload").member("score").number()
    ).dropna(subset="score")
    scores, metrics = materialize_with_metrics(
        store.with_run_columns(scored, "job_id")
        .groupBy("job_id", "common_id")
        .agg(F.max_by("score", "record_id").alias("score")),
        job_ids=F.collect_set("job_id"),
    )
    # Safe to broadcast: there are no more job pairs than step runs.
    job_pairs = F.broadcast(
        create_local_df(
            store.spark,
            pairwise(sorted(metrics["job_ids"])),
            "previous_job_id bigint, job_id bigint",
        )
    )
    new_scores = scores.withColumnRenamed("score", "new_score").join(
        job_pairs, "job_id"
    )
    old_scores = scores.toDF("previous_job_id", "common_id", "old_score").join(
        job_pairs, "previous_job_id"
    )
    change_kind = "CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        new_scores.join(old_scores, ["job_id", "common_id", "previous_job_id"], "full")
        .filter("old_score IS DISTINCT FROM new_score")
        .selectExpr(
            "job_id",
            "common_id",
            "previous_job_id",
            f"{change_kind} AS change_kind",
            "old_score",
            "new_score",
        )
    )
