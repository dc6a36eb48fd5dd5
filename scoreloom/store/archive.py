"""Move the records of finished steps out of the live table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from scoreloom.store.entries import FINISHED, StepRun
from scoreloom.store.record_store import RecordStore


def archive_flow(
    store: RecordStore, flow_name: str, step_numbers: Collection[int] | None = None
) -> list[StepRun]:
    """Archive a flow's finished step runs across all jobs, skipping those already archived or deleted.

    If `step_numbers` is given, only those steps are archived; the flow's other finished steps are still purged from the
    live table. The copy, delete and flag updates commit atomically, so an interruption cannot lose or duplicate
    records, and the operation is idempotent. Returns the step runs that were processed.
    """
    finished_runs = store.find_runs(flow_name, status=FINISHED)
    eligible_runs = [
        run
        for run in finished_runs
        if run.is_archived is False and run.is_deleted is False
    ]
    if not eligible_runs:
        return []

    def should_archive(run: StepRun) -> bool:
        return (
            step_numbers is None or store.steps[run.step_id].step_number in step_numbers
        )

    updated_runs = [
        replace(run, is_archived=should_archive(run), is_deleted=True)
        for run in eligible_runs
    ]
    store.move_out(
        updated_runs, archived=[run for run in updated_runs if run.is_archived]
    )
    return updated_runs
