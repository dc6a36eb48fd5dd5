"""Store metadata for flows and their runs. Entries scale with the number of runs, not with data volume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import attrgetter

NOT_STARTED = "Not started"
STARTED = "Started"
FINISHED = "Finished"
FAILED = "Failed"

LIVE = "live"
ARCHIVE = "archive"

LIVE_SCHEMA = "record_id bigint, step_run_id bigint, common_id string, payload string, meta string, created_at timestamp_ntz"
ARCHIVE_SCHEMA = f"{LIVE_SCHEMA}, archived_at timestamp_ntz"


@dataclass(frozen=True)
class Step:
    """A step in a flow. `step_id` reflects declaration order and `params` is a JSON object."""

    step_id: int
    flow_name: str
    step_number: int
    step_name: str | None
    step_class: str
    params: str | None
    description: str | None = None

    key = property(attrgetter("step_id"))


@dataclass(frozen=True)
class StepRun:
    """A run of a step in a job. The flags track whether its records were archived and deleted from the live table."""

    step_run_id: int
    job_id: int
    step_id: int
    status: str
    started_at: str | None = None
    ended_at: str | None = None
    is_archived: bool | None = False
    is_deleted: bool | None = False

    key = property(attrgetter("step_run_id"))


@dataclass(frozen=True)
class FlowRun:
    """A run of a flow in a job, with its configured steps."""

    job_id: int
    flow_name: str
    status: str = NOT_STARTED
    started_at: str | None = None
    ended_at: str | None = None
    step_ids: Sequence[int] = ()

    key = property(attrgetter("job_id", "flow_name"))


@dataclass(frozen=True)
class Job:
    """An execution of one or more flows. Newer jobs have higher IDs."""

    job_id: int
    name: str | None = None
    status: str = NOT_STARTED
    started_at: str | None = None
    ended_at: str | None = None
    flow_names: Sequence[str] = ()

    key = property(attrgetter("job_id"))


@dataclass(frozen=True)
class Location:
    """The directories containing a step run's `live` and `archived` records, if any.

    Live records are stored with `schema` and optionally bucketed into `buckets`. Their ID is `ordinal + id_shift`.
    """

    step_run_id: int
    live: str | None = None
    archived: str | None = None
    schema: str | None = None
    buckets: int | None = None
    id_shift: int = 0

    key = property(attrgetter("step_run_id"))


@dataclass(frozen=True)
class Import:
    """The directories containing records imported from another store.

    A step run's imported live records are superseded once it has a `Location`.
    """

    live: str
    archived: str

    key = None


Entry = Step | StepRun | Job | FlowRun | Location | Import


def utc_now() -> str:
    """Return the current UTC timestamp in the format used by entries."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")
