"""The status table: an append-only JSON Lines log in which the latest row for each key is current.

Each row lists the flows and jobs it applies to. Filtering and deduplication run in Spark, so the driver never loads
the history of unrelated flows.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict
from typing import NamedTuple, get_args

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import collect_bounded
from scoreloom.store.entries import Entry
from scoreloom.store.reader import MAX_ENTRIES

_SCHEMA = (
    "batch_no bigint, kind string, id string, flow_names array<string>, job_ids array<bigint>, entry string, "
    "last_ids struct<job: bigint, step: bigint, step_run: bigint, record: bigint>"
)

_ENTRY_TYPES = {entry_type.__name__: entry_type for entry_type in get_args(Entry)}


class Status(NamedTuple):
    """An entry and the flows and jobs it applies to. None means all."""

    entry: Entry
    flow_names: list[str] | None
    job_ids: list[int] | None


class StatusTable:
    """A status table at `path`, which need not exist yet. `last_ids` holds the highest allocated ID of each type."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._rows = (
            spark.read.schema(_SCHEMA).json(path, mode="FAILFAST")
            if files.exists(spark, path)
            else None
        )
        latest = (
            self._rows
            and self._rows.agg(F.max(F.struct("batch_no", "last_ids"))).first()[0]
        )
        self.batch_no = latest.batch_no if latest else 0
        self.last_ids = (
            latest.last_ids.asDict()
            if latest
            else dict.fromkeys(("job", "step", "step_run", "record"), 0)
        )

    def read(
        self, flow_names: Collection[str] | None, job_id: int | None
    ) -> list[Entry]:
        """Return the latest entries as of when the table was opened, optionally filtered by flow and job."""
        if (df := self._rows) is None:
            return []
        if flow_names is not None:
            df = df.filter(
                F.isnull("flow_names")
                | F.exists("flow_names", lambda name: name.isin(list(flow_names)))
            )
        if job_id is not None:
            df = df.filter(F.isnull("job_ids") | F.array_contains("job_ids", job_id))
        latest_df = df.groupBy("kind", "id").agg(
            F.max_by("entry", "batch_no").alias("entry")
        )
        rows = collect_bounded(
            latest_df, MAX_ENTRIES, "statuses; open the store for one flow or job"
        )
        return [_ENTRY_TYPES[row.kind](**json.loads(row.entry)) for row in rows]

    def append(self, statuses: Iterable[Status]) -> None:
        """Append statuses atomically as a single file. Fails if another writer has appended in the meantime."""
        batch = {"batch_no": self.batch_no + 1, "last_ids": self.last_ids}

        def serialize_status(status: Status) -> str:
            key_fields = {
                "kind": type(status.entry).__name__,
                "id": json.dumps(status.entry.key),
            }
            return json.dumps(
                batch
                | key_fields
                | status._asdict()
                | {"entry": json.dumps(asdict(status.entry))}
            )

        path = files.resolve_path(self._path, f"{batch['batch_no']:08d}.json")
        files.write_text(self._spark, path, "\n".join(map(serialize_status, statuses)))
        self.batch_no += 1

    def take_ids(self, id_type: str, count: int = 1) -> int:
        """Reserve `count` consecutive IDs of the given type and return the first."""
        self.last_ids[id_type] += count
        return self.last_ids[id_type] - count + 1
