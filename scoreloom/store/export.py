"""Export the payloads of a saved step as JSON."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from urllib.parse import quote

from scoreloom import files
from scoreloom.sinks.json_files import write_file, write_json_lines
from scoreloom.store.entries import FINISHED, StepRun
from scoreloom.store.reader import NotInStoreError, StoreReader


@dataclass(frozen=True, order=True)
class SavedResult:
    """The step runs that hold the records for a given flow, job and step number."""

    flow_name: str
    job_id: int
    step_number: int
    runs: tuple[StepRun, ...]

    @property
    def export_name(self) -> str:
        """The file or directory name used when exporting this result."""
        return f"{self.flow_name}__{self.step_number}__{self.job_id}.json"


def list_saved_results(store: StoreReader, runs: list[StepRun]) -> list[SavedResult]:
    """Return the runs that have live records, grouped and sorted by flow, job and step number."""
    groups = defaultdict(list)
    for run in store.with_live_records(runs):
        step = store.steps[run.step_id]
        groups[step.flow_name, run.job_id, step.step_number].append(run)
    return [SavedResult(*key, tuple(group)) for key, group in sorted(groups.items())]


def get_latest_results(store: StoreReader, runs: list[StepRun]) -> list[SavedResult]:
    """Return the latest result with live records for each flow in `runs`, by job ID and then step number."""
    return list(
        {
            result.flow_name: result for result in list_saved_results(store, runs)
        }.values()
    )


def export_result(
    store: StoreReader,
    result: SavedResult,
    output_dir: str,
    json_lines: bool = False,
    single_file: bool = False,
) -> str:
    """Write a result's payloads to `output_dir/<export_name>`, overwriting any previous export, and return the path."""
    path = files.resolve_path(output_dir, quote(result.export_name, safe=" "))
    (write_json_lines if json_lines else write_file)(
        store.records(result.runs), path, single_file=single_file
    )
    return path


def export_step(
    store: StoreReader,
    flow_name: str,
    output_dir: str,
    step_number: int | None = None,
    job_id: int | None = None,
    json_lines: bool = False,
    single_file: bool = False,
) -> str:
    """Export a flow step from one job as indented JSON arrays or JSON Lines, and return the path.

    An omitted job or step defaults to the latest finished one with live records. If both are specified, the step is
    exported regardless of status. With `single_file`, payloads are sorted by record ID.
    """
    step_numbers = None if step_number is None else [step_number]
    status = FINISHED if None in (step_number, job_id) else None
    results = get_latest_results(
        store, store.find_runs(flow_name, step_numbers, job_id, status)
    )
    if not results:
        filters = [
            f"{name} {value}"
            for name, value in (("step", step_number), ("job", job_id))
            if value is not None
        ]
        raise NotInStoreError(
            " in ".join([f"Flow {flow_name!r} has no live records", *filters])
        )
    return export_result(store, results[0], output_dir, json_lines, single_file)
