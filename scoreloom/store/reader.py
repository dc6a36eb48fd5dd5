"""Query and read saved records."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.frames import collect_bounded, create_local_df
from scoreloom.store.entries import ARCHIVE, ARCHIVE_SCHEMA, LIVE, Step, StepRun

# Steps and step runs are held in memory and broadcast, at a few dozen bytes each.
MAX_ENTRIES = 1_000_000

KEY_SCHEMA = StructType().add("step_run_id", "long").add("common_id", "string")

_RUN_TABLE_SCHEMA = (
    "step_run_id bigint, job_id bigint, status string, is_archived boolean, is_deleted boolean, "
    "flow_name string, step_number int, step_name string, step_class string"
)


class NotInStoreError(LookupError):
    """Raised when a flow, job or result is not found in the store."""


class StoreReader(ABC):
    """Read interface for a store of flows, runs and records.

    Step runs are selected from the small control tables first. Their IDs are then pushed down as a filter on the
    record scan, so reading one step does not require a full scan of the store.
    """

    spark: SparkSession
    steps: dict[int, Step]
    runs: dict[int, StepRun]

    @abstractmethod
    def table(self, tier: str, runs: Sequence[StepRun] | None = None) -> DataFrame:
        """Return the live or archived records of `runs` (default: all), with payload and meta as JSON strings."""

    def keys(self, tier: str, runs: Sequence[StepRun] | None = None) -> DataFrame:
        """Return only the `step_run_id` and `common_id` columns of `table`, which are sufficient for counts."""
        return self.table(tier, runs).select(*KEY_SCHEMA.names)

    def flow_names(self) -> list[str]:
        """Return the stored flow names in definition order."""
        return list(
            dict.fromkeys(step.flow_name for _, step in sorted(self.steps.items()))
        )

    def steps_of(self, flow_name: str, job_id: int | None = None) -> list[Step]:
        """Return a flow's steps in declaration order. If they differ between jobs, use the given or latest job."""
        return [
            step
            for _, step in sorted(self.steps.items())
            if step.flow_name == flow_name
        ]

    def find_runs(
        self,
        flow_name: str | None = None,
        step_numbers: Collection[int] | None = None,
        job_id: int | None = None,
        status: str | None = None,
    ) -> list[StepRun]:
        """Return the runs of known steps that match all given filters, oldest first. Names must match exactly."""
        return [
            run
            for _, run in sorted(self.runs.items())
            if (step := self.steps.get(run.step_id))
            and flow_name in (None, step.flow_name)
            and (step_numbers is None or step.step_number in step_numbers)
            and job_id in (None, run.job_id)
            and status in (None, run.status)
        ]

    def with_live_records(self, runs: Sequence[StepRun]) -> list[StepRun]:
        """Filter `runs` to those with at least one live record."""
        ids_df = self.keys(LIVE, runs).select("step_run_id").distinct()
        live_run_ids = (
            {row.step_run_id for row in collect_bounded(ids_df, len(runs), "step runs")}
            if runs
            else set()
        )
        return [run for run in runs if run.step_run_id in live_run_ids]

    def run_table(self) -> DataFrame:
        """Return one row per step run with its job, status and flags, and its step's flow, number, name and class."""

        def to_row(run: StepRun) -> tuple:
            step = self.steps.get(run.step_id)
            step_fields = (
                (step.flow_name, step.step_number, step.step_name, step.step_class)
                if step
                else (None,) * 4
            )
            return (
                run.step_run_id,
                run.job_id,
                run.status,
                run.is_archived,
                run.is_deleted,
                *step_fields,
            )

        return create_local_df(
            self.spark, map(to_row, self.runs.values()), _RUN_TABLE_SCHEMA
        )

    def with_run_columns(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join `columns` from the run table on `step_run_id`. Unknown runs get nulls."""
        runs_df = self.run_table().select("step_run_id", *columns)
        return df.join(
            F.broadcast(runs_df) if len(self.runs) <= MAX_ENTRIES else runs_df,
            "step_run_id",
            "left",
        )

    def live_and_archived(self, runs: Sequence[StepRun] | None = None) -> DataFrame:
        """Union the live and archive tables, adding a `place` column. A record in both appears once, as live."""
        live_ids_df = self.table(LIVE).select("record_id")
        archived_df = (
            self.table(ARCHIVE, runs)
            .drop("archived_at")
            .join(live_ids_df, "record_id", "left_anti")
        )
        live_df = self.table(LIVE, runs)
        return live_df.withColumn("place", F.lit(LIVE)).unionByName(
            archived_df.withColumn("place", F.lit(ARCHIVE))
        )

    def records(self, runs: Sequence[StepRun], *run_columns: str) -> DataFrame:
        """Return the live records of `runs` in the operator input schema, plus any requested run table columns."""
        df = (
            self.with_run_columns(self.table(LIVE, runs), *run_columns)
            if run_columns
            else self.table(LIVE, runs)
        )
        return as_records(df, *run_columns)

    def read_step(
        self,
        flow_name: str,
        step_number: int,
        *run_columns: str,
        job_id: int | None = None,
    ) -> DataFrame:
        """Read the live records of a flow step, for one job or across all jobs."""
        return self.records(
            self.find_runs(flow_name, [step_number], job_id), *run_columns
        )


class TableStore(StoreReader):
    """A read-only store backed by four plain tables."""

    def __init__(
        self,
        flow_steps: DataFrame,
        step_runs: DataFrame,
        live: DataFrame,
        archived: DataFrame | None = None,
    ):
        self.spark = live.sparkSession
        timestamp_casts = {
            name: F.col(name).cast("string") for name in ("started_at", "ended_at")
        }
        self.steps = {step.step_id: step for step in _entries(flow_steps, Step)}
        self.runs = {
            run.step_run_id: run
            for run in _entries(step_runs.withColumns(timestamp_casts), StepRun)
        }
        self._tables = {
            LIVE: live,
            ARCHIVE: (
                create_local_df(self.spark, [], ARCHIVE_SCHEMA)
                if archived is None
                else archived
            ),
        }

    def table(self, tier: str, runs: Sequence[StepRun] | None = None) -> DataFrame:
        return filter_by_runs(self._tables[tier], runs)


def as_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert rows from a live or archive table to the record schema."""
    return df.selectExpr(
        "common_id",
        "payload AS data",
        "meta",
        "record_id AS seq",
        "record_id",
        *extra_columns,
    )


def filter_by_runs(df: DataFrame, runs: Sequence[StepRun] | None) -> DataFrame:
    """Return the rows belonging to `runs`, or all rows if `runs` is None."""
    if runs is None:
        return df
    return df.filter(
        f"step_run_id IN ({', '.join(f'{run.step_run_id}L' for run in runs)})"
        if runs
        else "false"
    )


def _entries(df: DataFrame, entry_type: type) -> list:
    rows = collect_bounded(
        df.select(*(field.name for field in fields(entry_type))),
        MAX_ENTRIES,
        "store entries",
    )
    return [entry_type(*row) for row in rows]
