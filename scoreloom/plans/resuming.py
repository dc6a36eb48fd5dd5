"""Resume interrupted jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreloom.operators.merging import concatenate
from scoreloom.plans.environment import Environment
from scoreloom.plans.flow import Flow
from scoreloom.plans.runner import Work, carry_out
from scoreloom.store.entries import FINISHED, Job, Step, StepRun
from scoreloom.store.reader import NotInStoreError
from scoreloom.store.record_store import RecordStore


class SourceReloadRequiredError(RuntimeError):
    """Raised when a job cannot be resumed without reloading a source."""


def resume_job(
    store: RecordStore,
    job_id: int,
    environment: Environment,
    flow_name: str | None = None,
    reload_sources: bool = False,
) -> list[StepRun]:
    """Resume an interrupted job, or one of its flows, and return the new step runs.

    Finished steps are reused, and partial output from unfinished steps is discarded. Sources may have changed
    since the job started, so loading one requires `reload_sources`. Resuming a finished job is a no-op.
    """
    started_flows = [
        store.steps[run.step_id].flow_name for run in store.find_runs(job_id=job_id)
    ]
    unfinished_flows = [
        run.flow_name for run in store.flow_runs_of(job_id) if run.status != FINISHED
    ]
    flow_names = list(dict.fromkeys(started_flows + unfinished_flows))
    flows = [
        Flow.from_store(store, name, job_id)
        for name in flow_names
        if flow_name in (None, name)
    ]
    if not flows:
        raise NotInStoreError(
            f"There is no job {job_id}"
            + (f" with the flow {flow_name!r}" if flow_name else "")
        )

    plans = [_plan_remaining_work(store, job_id, flow) for flow in flows]
    pending = [
        plan for plan in plans if plan.steps or plan.flow.name in unfinished_flows
    ]
    for plan in pending:
        operations = plan.flow.operations()
        if not reload_sources and any(
            operations[step].is_source for step in plan.steps
        ):
            raise SourceReloadRequiredError(
                f"Job {job_id} stopped before flow {plan.flow.name!r} had loaded its sources"
            )
        plan.flow.check(environment, plan.steps)
    if not pending:
        return []

    discard_unfinished_records(
        store,
        [
            run
            for plan in pending
            for run in store.find_runs(plan.flow.name, job_id=job_id)
        ],
    )
    return carry_out(
        store,
        store.jobs.get(job_id, Job(job_id, flow_names=flow_names)),
        pending,
        environment,
    )


def discard_unfinished_records(store: RecordStore, runs: list[StepRun]) -> None:
    """Remove the partial output of any unfinished `runs` from the live table."""
    if unfinished_runs := store.with_live_records(
        [run for run in runs if run.status != FINISHED]
    ):
        store.move_out(unfinished_runs)


def _plan_remaining_work(store: RecordStore, job_id: int, flow: Flow) -> Work:
    """Traverse upstream from the flow's unfinished terminal steps, stopping at steps whose output can be reused."""
    operations = flow.operations()
    finished_runs = store.find_runs(flow.name, job_id=job_id, status=FINISHED)
    all_inputs = {
        number for operation in operations.values() for number in operation.inputs
    }

    pending_steps: list[Step] = []
    reused_outputs: dict[Step, DataFrame] = {}
    required_inputs: set[int] = set()
    for step, operation in reversed(operations.items()):
        runs = [run for run in finished_runs if run.step_id == step.step_id]
        live_runs = [run for run in runs if not run.is_deleted]
        if step.step_number in required_inputs and live_runs:
            reused_outputs[step] = concatenate(
                [store.output_of(run) for run in live_runs]
            )
        elif step.step_number in required_inputs or (
            step.step_number not in all_inputs and not runs
        ):
            pending_steps.insert(0, step)
            required_inputs.update(operation.inputs)
    return Work(flow, pending_steps, reused_outputs)
