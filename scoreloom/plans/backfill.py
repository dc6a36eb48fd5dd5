"""Replay flow steps with parameter overrides, using the records persisted by earlier jobs."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import create_local_df, materialize, union_all
from scoreloom.functions.variants import compact_json
from scoreloom.operators.merging import MergeInput, concatenate
from scoreloom.plans.environment import Environment
from scoreloom.plans.flow import Flow, InvalidFlow
from scoreloom.plans.operations import Operation, WriteJson
from scoreloom.records import serialized_columns
from scoreloom.sinks.outputs import write_table
from scoreloom.store.entries import FINISHED, Step, StepRun
from scoreloom.store.reader import StoreReader, as_records


@dataclass(frozen=True)
class Backfill:
    """Backfill results: replayed `records` by `job_id` and `step_number`, and `skipped` jobs with their `problem`.

    A record derived from a single stored record inherits its `record_id` and `place`.
    """

    records: DataFrame
    skipped: DataFrame


def backfill(
    store: StoreReader,
    flow: Flow,
    step_numbers: Collection[int],
    overrides: Mapping[int, Mapping[str, Any]],
    environment: Environment,
    output_dir: str,
) -> Backfill:
    """Rerun the given steps for all jobs of a flow, applying parameter `overrides` keyed by step number.

    Inputs are the live or archived records of finished steps; no source is loaded and the store is not modified. Jobs
    are isolated from each other, and a job is skipped if its input was purged or never finished. The `records` and
    `skipped` tables are written under `output_dir`, overwriting any previous backfill.
    """
    new_flow = Flow(
        flow.name,
        [
            _override_params(step, overrides.get(step.step_number))
            for step in flow.steps
        ],
    )
    replay_ops = {
        step: op
        for step, op in new_flow.operations().items()
        if step.step_number in step_numbers
    }
    if {step.step_number for step in replay_ops} != {
        *step_numbers,
        *overrides,
    } or not replay_ops:
        raise InvalidFlow(
            f"Only steps of flow {flow.name!r} can be replayed, and only replayed ones changed"
        )
    if any(
        operation.is_source or isinstance(operation, WriteJson)
        for operation in replay_ops.values()
    ):
        raise InvalidFlow("Steps that load a source or write a file cannot be replayed")
    new_flow.check(environment, list(replay_ops))

    upstream = {
        number for operation in replay_ops.values() for number in operation.inputs
    } - set(step_numbers)
    runs = store.find_runs(flow.name, upstream, status=FINISHED)
    stored_df = materialize(
        store.with_run_columns(store.live_and_archived(runs), "job_id", "step_number")
    )
    skip_reasons = _find_job_problems(store, flow.name, upstream, runs, stored_df)
    job_ids = sorted({run.job_id for run in runs} - skip_reasons.keys())

    def replay(batch_job_ids: Sequence[int]) -> DataFrame:
        df = stored_df.filter(F.col("job_id").isin(list(batch_job_ids)))
        inputs = {
            number: as_records(
                df.filter(F.col("step_number") == number), "job_id", "place"
            )
            for number in upstream
        }
        return _replay_steps(
            replay_ops,
            inputs,
            environment.for_flow(flow.name),
            max(batch_job_ids, default=None),
        )

    # Record-level steps never combine records, so they can process all jobs in a single pass.
    single_pass = (
        all(operation.is_record_wise for operation in replay_ops.values())
        or not job_ids
    )
    records = (
        replay(job_ids)
        if single_pass
        else union_all(replay([job_id]) for job_id in job_ids)
    )
    clustered = records.hint("rebalance", "job_id", "step_number").sortWithinPartitions(
        "job_id", "step_number"
    )
    skipped = create_local_df(
        store.spark, sorted(skip_reasons.items()), "job_id bigint, problem string"
    )
    tables = {"records": clustered, "skipped": skipped}
    return Backfill(
        **{
            name: write_table(df, files.resolve_path(output_dir, name))
            for name, df in tables.items()
        }
    )


def _override_params(step: Step, overrides: Mapping[str, Any] | None) -> Step:
    return (
        replace(
            step, params=compact_json(json.loads(step.params or "{}") | dict(overrides))
        )
        if overrides
        else step
    )


def _find_job_problems(
    store: StoreReader,
    flow_name: str,
    upstream: Collection[int],
    runs: Sequence[StepRun],
    stored_df: DataFrame,
) -> dict[int, str]:
    stored_ids = {
        row.step_run_id for row in stored_df.select("step_run_id").distinct().collect()
    }
    skip_reasons = {}
    for job_id in {run.job_id for run in store.find_runs(flow_name)}:
        for number in sorted(upstream):
            step_runs = [
                run
                for run in runs
                if run.job_id == job_id
                and store.steps[run.step_id].step_number == number
            ]
            if all(
                run.is_deleted
                and not run.is_archived
                and run.step_run_id not in stored_ids
                for run in step_runs
            ):
                skip_reasons[job_id] = (
                    f"step {number} {'was purged' if step_runs else 'never finished'}"
                )
    return skip_reasons


def _replay_steps(
    steps: Mapping[Step, Operation],
    stored_dfs: Mapping[int, DataFrame],
    environment: Environment,
    job_id: int | None,
) -> DataFrame:
    """Run `steps` and union their outputs, using `job_id` as the default for outputs without that column."""
    null = F.lit(None)
    defaults = {
        "job_id": F.lit(job_id).cast("long"),
        "record_id": null.cast("long"),
        "place": null.cast("string"),
    }
    outputs = {number: [records] for number, records in stored_dfs.items()}
    results = []
    for step, operation in steps.items():
        inputs = [
            MergeInput(concatenate(outputs[number])) for number in operation.inputs
        ]
        records = materialize(operation.run(inputs, environment))
        outputs.setdefault(step.step_number, []).append(records)
        lineage = [
            F.col(name) if name in records.columns else value.alias(name)
            for name, value in defaults.items()
        ]
        number = F.lit(step.step_number).alias("step_number")
        results.append(
            records.select(number, *lineage, "common_id", *serialized_columns(records))
        )
    return union_all(results)
