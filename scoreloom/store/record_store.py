"""Writable store for job output: one Parquet directory per step run, tracked in a status table.

    <root>/status/         jobs, their flows and steps, and the location of each step run's records
    <root>/live/<id>/      records from one step run or import
    <root>/archive/<id>/   records moved by one archive operation

Directories are immutable and written before the status that references them, so an interruption never loses or
duplicates records. Only one application may write at a time, but it can use any number of threads.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import astuple, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, VariantType

from scoreloom import files
from scoreloom.frames import (
    COMPACT_PARQUET,
    run_concurrently,
    create_local_df,
    union_all,
)
from scoreloom.functions import variants
from scoreloom.operators.numbering import ROW_BITS
from scoreloom.records import serialized_columns
from scoreloom.store.buckets import read_bucketed, write_bucketed
from scoreloom.store.entries import (
    ARCHIVE,
    ARCHIVE_SCHEMA,
    FINISHED,
    LIVE,
    LIVE_SCHEMA,
    STARTED,
    Entry,
    FlowRun,
    Import,
    Job,
    Location,
    Step,
    StepRun,
    utc_now,
)
from scoreloom.store.reader import KEY_SCHEMA, StoreReader, filter_by_runs
from scoreloom.store.statuses import Status, StatusTable

# Bits reserved for the partition ID. Records without a row number are identified by partition ID and row offset.
_TASK_BITS = 20


class RecordStore(StoreReader):
    """A record store at `root`, which need not exist yet. Pass `flow_names` or `job_id` to load only that subset."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        flow_names: Collection[str] | None = None,
        job_id: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.steps: dict[int, Step] = {}
        self.runs: dict[int, StepRun] = {}
        self.jobs: dict[int, Job] = {}
        self.flow_runs: dict[tuple[int, str], FlowRun] = {}
        self._locations: dict[int, Location] = {}
        self._imports: dict[None, Import] = {}
        self._bucketed_scans: dict[str, DataFrame] = {}
        self._import_scans: dict[tuple[str, str], DataFrame] = {}
        self._is_whole = flow_names is None and job_id is None
        self._lock = threading.RLock()
        if files.exists(spark, files.resolve_path(root, "ledger")):
            raise ValueError(
                f"{root} was written by version 0.1, whose statuses cannot be read; use a new folder"
            )
        self._statuses = StatusTable(spark, files.resolve_path(root, "status"))
        self._remember(self._statuses.read(flow_names, job_id))

    @classmethod
    def copy_of(cls, source: StoreReader, root: str) -> RecordStore:
        """Copy the flows, runs and records of `source` to a new store at `root`, or open it if it already exists.

        The copy is committed only once complete, so an interrupted job is safe to retry.
        """
        store = cls(source.spark, root)
        if store._statuses.batch_no:
            return store
        folders = Import(_new_folder_path(LIVE), _new_folder_path(ARCHIVE))
        dfs = source.table(LIVE).hint("rebalance", "step_run_id"), source.table(ARCHIVE)
        metrics = run_concurrently(
            [partial(store._copy, *pair) for pair in zip(dfs, astuple(folders))],
            source.spark,
        )
        # Also reserve the IDs of step runs and steps that are referenced but missing from the source.
        used_ids = {
            "job": [run.job_id for run in source.runs.values()],
            "step": [*source.steps, *(run.step_id for run in source.runs.values())],
            "step_run": [*source.runs, *(max_ids["step_run"] for max_ids in metrics)],
            "record": [max_ids["record"] for max_ids in metrics],
        }
        store._statuses.last_ids.update(
            {id_type: max([0, *ids]) for id_type, ids in used_ids.items()}
        )
        store.commit(*source.steps.values(), *source.runs.values(), folders)
        return store

    def steps_of(self, flow_name: str, job_id: int | None = None) -> list[Step]:
        runs = [
            run
            for _, run in sorted(self.flow_runs.items())
            if run.flow_name == flow_name and run.step_ids
        ]
        if matching_runs := [run for run in runs if job_id in (None, run.job_id)]:
            return [self.steps[step_id] for step_id in matching_runs[-1].step_ids]
        job_step_ids = {step_id for run in runs for step_id in run.step_ids}
        return [
            step
            for step in super().steps_of(flow_name)
            if step.step_id not in job_step_ids
        ]

    def table(self, tier: str, runs: Sequence[StepRun] | None = None) -> DataFrame:
        schema = StructType.fromDDL(LIVE_SCHEMA if tier == LIVE else ARCHIVE_SCHEMA)
        runs = self._opened(runs)
        if tier == ARCHIVE:
            return self._read(tier, runs, schema)
        locations_by_schema = defaultdict(list)
        for location in self._located(runs):
            if location.live:
                locations_by_schema[location.schema].append(location)
        dfs = [
            _serialize_rows(self._scan_typed(locations))
            for locations in locations_by_schema.values()
        ]
        return filter_by_runs(
            union_all(
                self._imported(LIVE, runs, schema) + dfs or [self._scan([], schema)]
            ),
            runs,
        )

    def keys(self, tier: str, runs: Sequence[StepRun] | None = None) -> DataFrame:
        # The key columns do not depend on the payload schema, so all step directories can share one scan.
        return self._read(tier, self._opened(runs), KEY_SCHEMA)

    def output_of(self, run: StepRun) -> DataFrame:
        """Return a step run's live records, preserving their stored types and bucketing."""
        loc = self._locations.get(run.step_run_id)
        if not (loc and loc.live):
            return self.records([run])
        if not loc.buckets:
            df = self._scan([loc.live], _parse_schema(loc))
        elif (df := self._bucketed_scans.get(loc.live)) is None:
            df = read_bucketed(
                self.spark,
                files.resolve_path(self.root, loc.live),
                _parse_schema(loc),
                loc.buckets,
            )
        return _with_record_ids(df, [loc]).select(
            "common_id", "data", "meta", "seq", "record_id"
        )

    def flow_runs_of(self, job_id: int) -> list[FlowRun]:
        """Return a job's flow runs in declaration order."""
        runs = [run for run in list(self.flow_runs.values()) if run.job_id == job_id]
        return sorted(runs, key=lambda run: list(run.step_ids))

    def has_finished_all_flows(self, job: Job) -> bool:
        """Return whether all of a job's flows have finished. Flows that were not loaded are treated as unfinished."""
        statuses = {run.flow_name: run.status for run in self.flow_runs_of(job.job_id)}
        return set(statuses.values()) <= {FINISHED} and (
            self._is_whole or statuses.keys() >= set(job.flow_names)
        )

    def obsolete_folders(self) -> list[str]:
        """List directories no longer referenced by any status. A retention job can delete them while no job runs."""
        if not self._is_whole:
            return RecordStore(self.spark, self.root).obsolete_folders()
        entries = [*self._locations.values(), *self._imports.values()]
        referenced = {
            name for entry in entries for name in (entry.live, entry.archived)
        }
        existing_paths = files.glob_paths(
            self.spark, files.resolve_path(self.root, f"{{{LIVE},{ARCHIVE}}}/*")
        )
        stale = [
            f"{entry.live}/step_run_id={run_id}"
            for entry in self._imports.values()
            for run_id in self._locations
        ]
        return [
            *(
                path
                for path in existing_paths
                if "/".join(path.split("/")[-2:]) not in referenced
            ),
            *(
                path
                for name in stale
                for path in files.glob_paths(
                    self.spark, files.resolve_path(self.root, name)
                )
            ),
        ]

    def create_job(
        self, flows: Mapping[str, Sequence[Step]], name: str | None = None
    ) -> Job:
        """Register a job and the steps of each of its flows, so it can be resumed with its original definition."""
        with self._lock:
            job = Job(self._statuses.take_ids("job"), name, flow_names=list(flows))
            entries: list[Entry] = [job]
            for flow_name, steps in flows.items():
                job_steps = [
                    replace(
                        s, step_id=self._statuses.take_ids("step"), flow_name=flow_name
                    )
                    for s in steps
                ]
                entries += [
                    *job_steps,
                    FlowRun(
                        job.job_id, flow_name, step_ids=[s.step_id for s in job_steps]
                    ),
                ]
            self.commit(*entries)
        return job

    def start_step(self, job_id: int, step: Step) -> StepRun:
        """Mark a step as started, reusing the ID of its unfinished run in this job if there is one."""
        with self._lock:
            previous_runs = [
                run
                for run in self.find_runs(job_id=job_id)
                if run.step_id == step.step_id
            ]
            unfinished_ids = [
                run.step_run_id for run in previous_runs if run.status != FINISHED
            ]
            run_id = (
                unfinished_ids[0]
                if unfinished_ids
                else self._statuses.take_ids("step_run")
            )
            run = StepRun(run_id, job_id, step.step_id, STARTED, started_at=utc_now())
            self.commit(run)
        return run

    def finish_step(
        self, run: StepRun, df: DataFrame | None, num_buckets: int | None = None
    ) -> StepRun:
        """Save a step's records, if any, and mark it finished. Bucketing is suitable for data without hot keys."""
        location = Location(run.step_run_id)
        ordinals = range(0)
        if df is not None:
            location, ordinals = self._write_step(run, df, num_buckets)
        finished_run = replace(run, status=FINISHED, ended_at=utc_now())
        with self._lock:
            first_id = self._statuses.take_ids("record", len(ordinals))
            self.commit(
                finished_run, replace(location, id_shift=first_id - ordinals.start)
            )
        return finished_run

    def move_out(
        self, runs: Sequence[StepRun], archived: Sequence[StepRun] = ()
    ) -> None:
        """Remove the records of `runs` from the live table, archive those of `archived`, and commit `runs`."""
        folder = _new_folder_path(ARCHIVE)
        archived_ids = {run.step_run_id for run in archived}
        if archived:
            df = self.table(LIVE, archived).withColumn(
                "archived_at", F.lit(utc_now()).cast("timestamp_ntz")
            )
            # Deduplicate against the imported archive; only imported records can be in both tables.
            for existing_df in self._imported(
                ARCHIVE, None, StructType().add("record_id", "long")
            ):
                df = (
                    df.join(existing_df, "record_id", "left_anti")
                    if archived_ids - self._locations.keys()
                    else df
                )
            df.write.options(**COMPACT_PARQUET).parquet(
                files.resolve_path(self.root, folder)
            )
        locations = [
            Location(
                r.step_run_id,
                archived=folder if r.step_run_id in archived_ids else None,
            )
            for r in runs
        ]
        self.commit(*runs, *locations)

    def commit(self, *entries: Entry) -> None:
        """Atomically upsert `entries`. Fails if another writer has committed in the meantime."""
        with self._lock:
            self._statuses.append(self._as_statuses(entries))
            self._remember(entries)

    def _remember(self, entries: Iterable[Entry]) -> None:
        tables = {
            Step: self.steps,
            StepRun: self.runs,
            Job: self.jobs,
            FlowRun: self.flow_runs,
        }
        tables |= {Location: self._locations, Import: self._imports}
        for entry in entries:
            tables[type(entry)][entry.key] = entry

    def _as_statuses(self, entries: Sequence[Entry]) -> Iterable[Status]:
        steps = self.steps | {
            entry.key: entry for entry in entries if isinstance(entry, Step)
        }
        runs = self.runs | {
            entry.key: entry for entry in entries if isinstance(entry, StepRun)
        }
        step_jobs = {
            step_id: [run.job_id]
            for run in entries
            if isinstance(run, FlowRun)
            for step_id in run.step_ids
        }

        def get_flow_names(run: StepRun) -> list[str]:
            return [steps[run.step_id].flow_name] if run.step_id in steps else []

        @cache
        def get_job_ids(flow_name: str) -> list[int]:
            return sorted(
                {
                    run.job_id
                    for run in runs.values()
                    if flow_name in get_flow_names(run)
                }
            )

        for entry in entries:
            match entry:
                case Step():
                    yield Status(
                        entry,
                        [entry.flow_name],
                        step_jobs.get(entry.step_id) or get_job_ids(entry.flow_name),
                    )
                case StepRun() | Location():
                    yield Status(
                        entry, get_flow_names(runs[entry.key]), [runs[entry.key].job_id]
                    )
                case FlowRun():
                    yield Status(entry, [entry.flow_name], [entry.job_id])
                case Job():
                    yield Status(entry, list(entry.flow_names), [entry.job_id])
                case Import():
                    yield Status(entry, None, None)

    def _copy(self, df: DataFrame, folder: str) -> dict[str, int]:
        observation = Observation()
        metrics = (
            F.expr(f"nvl(max({id_type}_id), 0) AS {id_type}")
            for id_type in ("step_run", "record")
        )
        partition_by = "step_run_id" if folder.startswith(LIVE) else None
        df.observe(observation, *metrics).write.parquet(
            files.resolve_path(self.root, folder), partitionBy=partition_by
        )
        return observation.get

    def _write_step(
        self, run: StepRun, records_df: DataFrame, num_buckets: int | None
    ) -> tuple[Location, range]:
        folder = _new_folder_path(LIVE)
        observation = Observation()
        df = (
            records_df.repartition(num_buckets, "common_id")
            if num_buckets
            else records_df
        ).select(
            _ordinal(records_df).alias("ordinal"),
            F.lit(run.step_run_id).cast("long").alias("step_run_id"),
            F.lit(run.job_id).cast("long").alias("job_id"),
            "common_id",
            *(
                _to_storage_column(records_df, name).alias(name)
                for name in ("data", "meta")
            ),
            "seq",
            F.lit(utc_now()).cast("timestamp_ntz").alias("created_at"),
        )
        df = df.observe(
            observation,
            *(F.expr(f"nvl({agg}(ordinal), 0) AS {agg}") for agg in ("min", "max")),
        )
        if num_buckets:
            self._bucketed_scans[folder] = write_bucketed(
                df, files.resolve_path(self.root, folder), num_buckets
            )
        else:
            df.write.options(**COMPACT_PARQUET).parquet(
                files.resolve_path(self.root, folder)
            )
        metrics = observation.get
        location = Location(
            run.step_run_id, folder, schema=df.schema.json(), buckets=num_buckets
        )
        return location, range(metrics["min"], metrics["max"] + 1)

    def _opened(self, runs: Sequence[StepRun] | None) -> Sequence[StepRun] | None:
        return list(self.runs.values()) if runs is None and not self._is_whole else runs

    def _located(self, runs: Sequence[StepRun] | None) -> list[Location]:
        run_ids = (
            list(self._locations) if runs is None else [run.step_run_id for run in runs]
        )
        return [
            self._locations[run_id] for run_id in run_ids if run_id in self._locations
        ]

    def _read(
        self, tier: str, runs: Sequence[StepRun] | None, schema: StructType
    ) -> DataFrame:
        folders = {
            loc.live if tier == LIVE else loc.archived for loc in self._located(runs)
        } - {None}
        return filter_by_runs(
            union_all(
                [
                    *self._imported(tier, runs, schema),
                    self._scan(sorted(folders), schema),
                ]
            ),
            runs,
        )

    def _imported(
        self, tier: str, runs: Sequence[StepRun] | None, schema: StructType
    ) -> list[DataFrame]:
        """Return a scan of the imported data, if it exists and may contain records for `runs`."""
        if tier == ARCHIVE:
            return [
                self._scan_import(entry.archived, schema)
                for entry in self._imports.values()
            ]
        if runs is not None and len(self._located(runs)) == len(runs):
            return []
        is_live = ~F.col("step_run_id").isin(list(self._locations))
        scans = (
            self._scan_import(entry.live, schema) for entry in self._imports.values()
        )
        return [scan.select(*schema.names).filter(is_live) for scan in scans]

    def _scan_import(self, folder: str, schema: StructType) -> DataFrame:
        """Return a memoized scan. Imports are immutable, so their step run partitions only need to be listed once."""
        if (key := (folder, schema.json())) not in self._import_scans:
            self._import_scans[key] = self._scan([folder], schema)
        return self._import_scans[key]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [files.resolve_path(self.root, folder) for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _scan_typed(self, locations: Sequence[Location]) -> DataFrame:
        return _with_record_ids(
            self._scan([loc.live for loc in locations], _parse_schema(locations[0])),
            locations,
        )


def _parse_schema(location: Location) -> StructType:
    return StructType.fromJson(json.loads(location.schema))


def _with_record_ids(df: DataFrame, locations: Sequence[Location]) -> DataFrame:
    offset_cases = " ".join(
        f"WHEN {loc.step_run_id}L THEN {loc.id_shift}L" for loc in locations
    )
    return df.selectExpr(
        "*", f"ordinal + CASE step_run_id {offset_cases} END AS record_id"
    )


def _new_folder_path(tier: str) -> str:
    return f"{tier}/{uuid.uuid4().hex}"


def _ordinal(df: DataFrame) -> Column:
    """Return a unique ordinal for each record, preserving record order when `seq` is a long."""
    if isinstance(df.schema["seq"].dataType, LongType):
        return F.col("seq")
    partition_id = f"if(spark_partition_id() < {2**_TASK_BITS}, spark_partition_id(), raise_error('Too many tasks'))"
    return F.expr(
        f"shiftleft(monotonically_increasing_id() % {2**ROW_BITS}, {_TASK_BITS}) + {partition_id}"
    )


def _to_storage_column(df: DataFrame, name: str) -> Column:
    return (
        variants.write(F.col(name))
        if isinstance(df.schema[name].dataType, VariantType)
        else F.col(name)
    )


def _serialize_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "record_id", "step_run_id", "common_id", *serialized_columns(df), "created_at"
    )
