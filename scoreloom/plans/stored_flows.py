"""Run a set of stored flows, tolerating invalid flows and missing input files."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import run_concurrently, create_local_df
from scoreloom.functions.payloads import Payload
from scoreloom.plans.environment import Environment
from scoreloom.plans.flow import Flow, InvalidFlow
from scoreloom.plans.operations import WriteJson
from scoreloom.plans.runner import carry_out, plan_job
from scoreloom.sources.delimited import steady_splits
from scoreloom.store.audit import summarize_steps
from scoreloom.store.buckets import task_per_bucket
from scoreloom.store.entries import FINISHED, LIVE, NOT_STARTED, STARTED
from scoreloom.store.reader import StoreReader
from scoreloom.store.record_store import RecordStore

logger = logging.getLogger(__name__)

REFUSED = "Refused"


def run_stored_flows(
    definitions: StoreReader,
    store: RecordStore,
    environment: Environment,
    flow_names: Sequence[str] | None = None,
) -> DataFrame:
    """Run each named flow (default: all in `definitions`) as a separate job and return one status row per step.

    A flow that fails validation is marked 'Refused' and never runs. A runtime failure, such as a missing file, does
    not block other flows: completed steps stay 'Finished', the failed step is 'Started', and the rest are
    'Not started'. In both cases `problem` holds the error message. Finished steps report `record_count` and
    `key_count`, and score steps also report `score_sum`.

    Flows run concurrently unless they write the same file. Input rows without a key are written under `quarantine`.
    """
    output_locks: dict[str, threading.Lock] = {}

    def validate_and_run(flow: Flow) -> list[tuple]:
        try:
            flow.check(environment, needs_files=False)
        except InvalidFlow as error:
            logger.warning("%s", error)
            return [
                (step.step_id, flow.name, REFUSED, None, str(error))
                for step in flow.steps
            ]
        outputs = {
            environment.path(op.file_name)
            for op in flow.operations().values()
            if isinstance(op, WriteJson)
        }
        with ExitStack() as stack:
            for path in sorted(outputs):
                stack.enter_context(output_locks.setdefault(path, threading.Lock()))
            return _try_run_flow(store, flow, environment)

    flows = [
        Flow.from_store(definitions, name)
        for name in flow_names or definitions.flow_names()
    ]
    with steady_splits(store.spark), task_per_bucket(store.spark):
        rows = [
            row
            for result in run_concurrently(
                [partial(validate_and_run, flow) for flow in flows], store.spark
            )
            for row in result
        ]
    finished_runs = [store.runs[run_id] for *_, run_id, _ in rows if run_id is not None]
    counts = summarize_steps(store, finished_runs).select(
        "step_run_id", "record_count", "key_count"
    )
    scores = store.table(
        LIVE,
        [
            run
            for run in finished_runs
            if store.steps[run.step_id].step_class == "Score"
        ],
    )
    score_sum = F.sum(Payload.of(scores, "payload").member("score").number()).alias(
        "score_sum"
    )
    schema = "step_id bigint, flow_name string, status string, step_run_id bigint, problem string"
    return (
        create_local_df(store.spark, rows, schema)
        .join(counts, "step_run_id", "left")
        .join(scores.groupBy("step_run_id").agg(score_sum), "step_run_id", "left")
        .select(
            "step_id",
            "flow_name",
            "status",
            "record_count",
            "key_count",
            "score_sum",
            "problem",
        )
    )


def _try_run_flow(
    store: RecordStore, flow: Flow, environment: Environment
) -> list[tuple]:
    job, flow_plans = plan_job(store, [flow])
    error_message = None
    try:
        carry_out(
            store,
            job,
            flow_plans,
            replace(
                environment, quarantine_folder=f"quarantine/{quote(flow.name, safe='')}"
            ),
        )
    except (OSError, ValueError, Py4JJavaError, PySparkException) as error:
        error_message = str(error)
        logger.warning("Flow %r has stopped: %s", flow.name, error_message)
    runs = {run.step_id: run for run in store.find_runs(job_id=job.job_id)}

    def get_status(step_id: int) -> tuple:
        if step_id in runs and runs[step_id].status == FINISHED:
            return FINISHED, runs[step_id].step_run_id, None
        return STARTED if step_id in runs else NOT_STARTED, None, error_message

    return [
        (step.step_id, flow.name, *get_status(planned.step_id))
        for step, planned in zip(flow.steps, flow_plans[0].flow.steps)
    ]
