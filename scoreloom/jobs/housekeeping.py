"""Jobs that export, archive, resume, backfill and audit earlier runs.

The source store is read-only, so jobs that modify it work on a copy in their output folder. They are idempotent:
rerunning with the same folder reuses that copy and returns the same result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import run_concurrently, create_local_df, union_all
from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload
from scoreloom.jobs.saved_payloads import CLINIC_MESSAGES
from scoreloom.jobs.tables import Tables
from scoreloom.plans.backfill import backfill
from scoreloom.plans.environment import Environment
from scoreloom.plans.flow import Flow
from scoreloom.plans.resuming import discard_unfinished_records, resume_job
from scoreloom.session import new_output_path, create_temp_folder
from scoreloom.sinks.json_files import check_file_type, read_json_arrays, write_file
from scoreloom.store.archive import archive_flow
from scoreloom.store.audit import (
    audit_store,
    count_records,
    diff_scores,
    profile_payloads,
)
from scoreloom.store.entries import ARCHIVE, FINISHED, LIVE, StepRun
from scoreloom.store.export import (
    SavedResult,
    export_result,
    get_latest_results,
    list_saved_results,
)
from scoreloom.store.lineage import trace_sources
from scoreloom.store.reader import StoreReader
from scoreloom.store.record_store import RecordStore
from scoreloom.store.step_table import STEP_KEY_COLUMNS, StepTable

_ADDRESSED_COLUMNS = (
    "record_id",
    "flow_name",
    "step_number",
    "job_id",
    "common_id",
    "payload",
    "meta",
    "created_at",
)

# Fallback parameters for the readmission flow, keyed by step number. Used when the store is missing them.
READMIT_WATCH_PARAMETERS = {
    1: {
        "file_name": "encounters.csv",
        "file_type": "csv",
        "common_id_field_name": "eid",
    },
    2: {
        "file_name": "diagnoses.csv",
        "file_type": "csv",
        "common_id_field_name": "eid",
    },
    3: {"step_number": 2, "field_name": "dx_list"},
    4: {"step_numbers": [1, 3]},
    5: {
        "step_number": 4,
        "fields_to_map": ["dx_list", "code"],
        "mapping_rules": {"N10": "watch", "N11": "watch", "Q47": "common"},
    },
    6: {"step_number": 5},
    7: {
        "step_number": 6,
        "model_name": "Logistic regression",
        "model_parameters": {"intercept": -2.5, "common": 0.25, "watch": 1.25},
    },
    8: {"step_number": 7, "file_name": "readmit_watch.json", "file_type": "JSON"},
}


def read_step(
    spark: SparkSession, folder: str, flow_name: str = "ward_risk", step_number: int = 7
) -> DataFrame:
    """Read the live records of one flow step across all jobs."""
    store = Tables(spark, folder).store()
    return _read_with_run_metadata(store, store.find_runs(flow_name, [step_number]))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of each flow's latest job with live records, even if that job did not finish."""
    store = Tables(spark, folder).store()
    return _read_with_run_metadata(store, _get_latest_job_runs(store))


def last_step(spark: SparkSession, folder: str) -> DataFrame:
    """Read the last step with live records for each flow and job, whether its output is final or intermediate."""
    store = Tables(spark, folder).store()
    last_results = {
        (result.flow_name, result.job_id): result
        for result in list_saved_results(store, store.find_runs())
    }
    return _read_with_run_metadata(
        store, [run for result in last_results.values() for run in result.runs]
    )


def export_latest_results(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    job_id: int | None = None,
    step_number: int | None = None,
) -> DataFrame:
    """Export each flow's latest finished result, or the given job or step, as indented JSON, and read it back."""
    store = Tables(spark, folder).store()
    output = output or new_output_path(spark, "exports")

    def export_and_read(result: SavedResult) -> DataFrame:
        payloads_df = read_json_arrays(spark, export_result(store, result, output))
        return payloads_df.select(
            F.lit(result.export_name).alias("export_name"), "payload"
        )

    runs = store.find_runs(
        None, None if step_number is None else [step_number], job_id, FINISHED
    )
    return _write_and_union(
        spark,
        get_latest_results(store, runs),
        export_and_read,
        "export_name string, payload string",
    )


def export_step_json_lines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    flow_name: str = "ward_risk",
    step_number: int = 8,
    job_id: int | None = None,
) -> DataFrame:
    """Export a step of one or all jobs as JSON Lines for a document database, and read it back."""
    store = Tables(spark, folder).store()
    output = output or new_output_path(spark, "exports")

    def export_and_read(result: SavedResult) -> DataFrame:
        lines_df = spark.read.text(
            export_result(store, result, output, json_lines=True)
        )
        metadata_columns = [
            F.lit(result.job_id).cast("long").alias("job_id"),
            F.lit(result.export_name).alias("export_name"),
        ]
        return lines_df.select(*metadata_columns, F.col("value").alias("payload"))

    results = list_saved_results(
        store, store.find_runs(flow_name, [step_number], job_id)
    )
    return _write_and_union(
        spark,
        results,
        export_and_read,
        "job_id bigint, export_name string, payload string",
    )


def write_selected_fields(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    fields: Sequence[str] = ("amount", "claim", "site"),
    file_type: str = "JSON",
) -> DataFrame:
    """Write each job's clinic messages with only the selected top-level keys, and read them back."""
    check_file_type(file_type)
    store = Tables(spark, folder).store()
    output = output or new_output_path(spark, "selected-fields")

    def write_and_read(result: SavedResult) -> DataFrame:
        path = files.resolve_path(output, result.export_name)
        write_file(store.records(result.runs), path, fields=fields)
        return read_json_arrays(spark, path).select(
            F.lit(result.job_id).cast("long").alias("job_id"), "payload"
        )

    flow_name, step_number = CLINIC_MESSAGES
    results = list_saved_results(store, store.find_runs(flow_name, [step_number]))
    return _write_and_union(
        spark, results, write_and_read, "job_id bigint, payload string"
    )


def save_step_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save all live records to a table keyed by flow, job and step, then refresh each flow's latest job.

    The latest job is refreshed because it may have still been running or may be retried. Returns the table.
    """
    store = Tables(spark, folder).store()
    table = StepTable(
        spark,
        files.resolve_path(output or new_output_path(spark, "saved-steps"), "steps"),
    )
    latest_runs = _get_latest_job_runs(store)
    table.save(_read_with_run_metadata(store, store.find_runs()))
    table.save(_read_with_run_metadata(store, latest_runs))

    lookup_latest_job = variants.build_constant_lookup(
        {store.steps[run.step_id].flow_name: run.job_id for run in latest_runs},
        "bigint",
    )
    is_latest = F.col("job_id") == lookup_latest_job(F.col("flow_name"))
    return table.read().select(*_ADDRESSED_COLUMNS, is_latest.alias("is_latest"))


def archive_finished_steps(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    flow_name: str = "ward_risk",
) -> DataFrame:
    """Archive all finished steps of a flow, then return all live and archived records in the store."""
    store = _create_working_copy(spark, folder, output)
    archive_flow(store, flow_name)
    tier_dfs = [
        store.table(tier).drop("archived_at").withColumn("place", F.lit(tier))
        for tier in (LIVE, ARCHIVE)
    ]
    records_df = store.with_run_columns(
        union_all(tier_dfs), "is_archived", "is_deleted"
    )
    return records_df.select(
        "place", *store.table(LIVE).columns, "is_archived", "is_deleted"
    )


def archive_selected_steps(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    flow_name: str = "ward_risk",
    step_numbers: Collection[int] = (7, 8),
) -> DataFrame:
    """Archive a flow's selected steps, purge its other finished steps, and return record counts per step run."""
    store = _create_working_copy(spark, folder, output)
    archive_flow(store, flow_name, step_numbers)
    return count_records(store).select(
        "step_run_id", "is_archived", "is_deleted", "live_count", "archived_count"
    )


def resume_stopped_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resume readmission jobs that stopped after the code nesting step, and return the resulting scores."""
    flow_name = "readmit_watch"
    stays_step = 1
    codes_step = 3
    score_step = 7
    output = output or new_output_path(spark, "resumed")
    source_store = Tables(spark, folder).store()
    store = RecordStore.copy_of(source_store, files.resolve_path(output, "store"))
    if steps_missing_params := [
        step for step in store.steps_of(flow_name) if step.params is None
    ]:
        store.commit(
            *(
                replace(
                    step, params=json.dumps(READMIT_WATCH_PARAMETERS[step.step_number])
                )
                for step in steps_missing_params
            )
        )

    def get_jobs_with_finished_step(
        step_number: int, require_records: bool = True
    ) -> set[int]:
        runs = source_store.find_runs(flow_name, [step_number], status=FINISHED)
        return {run.job_id for run in runs if not (require_records and run.is_deleted)}

    def resume(job_id: int) -> None:
        resume_job(
            store,
            job_id,
            Environment(spark, files.resolve_path(output, f"job-{job_id}")),
            flow_name,
        )

    stopped_job_ids = (
        get_jobs_with_finished_step(stays_step)
        & get_jobs_with_finished_step(codes_step)
    ) - get_jobs_with_finished_step(score_step, require_records=False)
    discard_unfinished_records(
        store,
        [run for run in store.find_runs(flow_name) if run.job_id in stopped_job_ids],
    )
    run_concurrently([partial(resume, job_id) for job_id in stopped_job_ids], spark)

    scores_df = store.records(
        [
            run
            for run in store.find_runs(flow_name, [score_step])
            if run.job_id in stopped_job_ids
        ],
        "job_id",
    )
    return scores_df.select(
        "job_id",
        "common_id",
        Payload.of(scores_df).member("score").number().alias("score"),
    )


def backfill_saved_jobs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    dictionary_file: str = "groups_2022.json",
) -> DataFrame:
    """Rescore all earlier ward flow jobs from their saved nested documents, using a different dictionary.

    Returns each document's new labels and score. Existing results are unchanged; see `backfill` for what is written.
    """
    mapping_step, indicator_step, score_step = 5, 6, 7
    tables = Tables(spark, folder)
    store = tables.store(with_archive=True)
    backfilled_df = backfill(
        store,
        Flow.from_store(store, "ward_risk"),
        [mapping_step, indicator_step, score_step],
        {mapping_step: {"json_file_name": dictionary_file}},
        Environment(spark, tables.flow_folder(create_temp_folder(spark))),
        output or new_output_path(spark, "backfill"),
    ).records
    payload = Payload.of(backfilled_df, "payload")
    step_column = F.col("step_number")
    labels_df = backfilled_df.filter(step_column == indicator_step).withColumn(
        "labels", F.sort_array(payload.keys())
    )
    scores_df = backfilled_df.filter(step_column == score_step).select(
        "record_id", payload.member("score").number().alias("score")
    )
    return labels_df.join(scores_df, "record_id").select(
        "record_id", "job_id", "common_id", "place", "labels", "score"
    )


def audit_record_store(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per step run and flag data left by interrupted runs or incomplete archiving."""
    return audit_store(Tables(spark, folder).store(with_archive=True))


def diff_scores_between_runs(
    spark: SparkSession, folder: str, flow_name: str = "ward_risk", score_step: int = 7
) -> DataFrame:
    """Report encounter scores that were added, removed or changed between consecutive finished runs of a flow."""
    store = Tables(spark, folder).store(with_archive=True)
    return diff_scores(store, store.find_runs(flow_name, [score_step], status=FINISHED))


def profile_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each step's payload schema: top-level keys, their JSON types and their frequencies."""
    store = Tables(spark, folder).store()
    return profile_payloads(store, store.find_runs())


def trace_merge_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the lineage of each live merged document back to its source records."""
    return trace_sources(Tables(spark, folder).store(with_archive=True))


def _read_with_run_metadata(store: StoreReader, runs: Sequence[StepRun]) -> DataFrame:
    return store.with_run_columns(store.table(LIVE, runs), *STEP_KEY_COLUMNS).select(
        *_ADDRESSED_COLUMNS
    )


def _get_latest_job_runs(store: StoreReader) -> list[StepRun]:
    latest_results = get_latest_results(store, store.find_runs())
    return [
        run
        for result in latest_results
        for run in store.find_runs(result.flow_name, job_id=result.job_id)
    ]


def _create_working_copy(
    spark: SparkSession, folder: str, output: str | None
) -> RecordStore:
    store_path = files.resolve_path(
        output or new_output_path(spark, "archiving"), "store"
    )
    return RecordStore.copy_of(
        Tables(spark, folder).store(with_archive=True), store_path
    )


def _write_and_union(
    spark: SparkSession,
    results: Sequence[SavedResult],
    write: Callable[[SavedResult], DataFrame],
    schema: str,
) -> DataFrame:
    output_dfs = run_concurrently([partial(write, result) for result in results], spark)
    return union_all(output_dfs or [create_local_df(spark, [], schema)])
