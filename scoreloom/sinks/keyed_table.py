"""A Parquet table that supports idempotent upserts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import create_local_df
from scoreloom.operators.picking import latest_per_key
from scoreloom.operators.skew import fits_broadcast

BATCH_COLUMN = "batch_no"

_LOOKUP_RANGES = 64
_BYTES_PER_KEY = 32

_PART = re.compile(r".*/(?P<batch_no>\d+)-(?P<kind>batch|snapshot)-[0-9a-f]+")


class _Part(NamedTuple):
    """A folder containing either one batch or a snapshot of the table as of that batch."""

    batch_no: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    Each batch writes only its own rows, to a new folder that becomes visible once committed. Write cost is therefore
    independent of table size, a failed write leaves the previous state readable, and replayed batches are ignored.
    Reads deduplicate by key, keeping the row with the greatest `newest_by` values (default: the latest batch). With
    `append_only`, rows are never replaced and reads need no shuffle.

    Only one writer may upsert at a time, and files are never modified or deleted. An upsert triggers compaction if it
    would leave more than `max_folders` folders to read; if that is None, call `compact` explicitly.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    append_only: bool = False
    max_folders: int | None = 32

    def last_batch_no(self) -> int:
        """Return the latest committed batch number, or -1 for an empty table."""
        return max((part.batch_no for part in self._current_parts()), default=-1)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to those whose first key (an integer) appears in `only`."""
        return self.read_with_batch_no(only).drop(BATCH_COLUMN)

    def read_with_batch_no(self, only: DataFrame | None = None) -> DataFrame:
        """Like `read`, but include the `batch_no` that wrote each row."""
        return self._merge(self._current_parts(), only)

    def upsert(self, changes: DataFrame, batch_no: int | None = None) -> bool:
        """Write `changes`, which must have one row per key, as batch `batch_no` (default: the next batch).

        Return False without writing if that batch or a later one is already committed.
        """
        parts = self._current_parts()
        last_batch_no = parts[-1].batch_no if parts else -1
        batch_no = last_batch_no + 1 if batch_no is None else batch_no
        if batch_no <= last_batch_no:
            return False
        self._write(
            changes.withColumn(BATCH_COLUMN, F.lit(batch_no).cast("long")),
            batch_no,
            "batch",
        )
        if self.max_folders is not None and len(parts) >= self.max_folders:
            self.compact()
        return True

    def compact(self) -> None:
        """Write the current rows, sorted by key, as a snapshot that supersedes all batches so far.

        Concurrent upserts are safe: their batches have higher numbers and remain visible.
        """
        if len(parts := self._current_parts()) > 1:
            self._write(
                self._merge(parts).orderBy(*self.keys), parts[-1].batch_no, "snapshot"
            )

    def obsolete_folders(self) -> list[str]:
        """Return superseded or uncommitted folders, which a retention job can delete while the table is not in use."""
        active_paths = {part.path for part in self._current_parts()}
        folders = files.glob_paths(self.spark, files.resolve_path(self.path, "*"))
        return [
            folder
            for folder in folders
            if _PART.fullmatch(folder) and folder not in active_paths
        ]

    def _merge(
        self, parts: Sequence[_Part], only: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {BATCH_COLUMN} bigint"
        if not parts:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*(part.path for part in parts))
        if only is not None:
            df = _filter_by_batch_keys(df, only, self.keys[0]).select(*df.columns)
        if self.append_only or len(parts) == 1:
            return df
        return latest_per_key(df, self.keys, [*self.newest_by, BATCH_COLUMN])

    def _write(self, df: DataFrame, batch_no: int, kind: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            files.resolve_path(self.path, f"{batch_no:09d}-{kind}-{uuid.uuid4().hex}")
        )

    def _current_parts(self) -> list[_Part]:
        markers = files.glob_paths(
            self.spark, files.resolve_path(self.path, "*/_SUCCESS")
        )
        matches = [
            _PART.fullmatch(marker.removesuffix("/_SUCCESS")) for marker in markers
        ]
        if not all(matches):
            raise ValueError(
                f"{self.path} holds written folders that are neither batches nor snapshots"
            )
        parts = sorted(
            _Part(int(match["batch_no"]), match["kind"] == "snapshot", match[0])
            for match in matches
        )
        last_snapshot_index = max(
            (index for index, part in enumerate(parts) if part.is_snapshot), default=0
        )
        return parts[last_snapshot_index:]


def _filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the keys in `batch_df`. Key range predicates are pushed down so the scan skips unrelated files."""
    keys_df = batch_df.select(key).dropna().distinct()
    min_key, max_key = batch_df.selectExpr(
        f"nvl(min({key}), 0)", f"nvl(max({key}), 0)"
    ).first()
    range_bucket = F.shiftright(
        key, ((max_key - min_key) // _LOOKUP_RANGES).bit_length()
    )
    ranges = (
        keys_df.groupBy(range_bucket)
        .agg(F.min(key), F.max(key), F.count("*"))
        .collect()
    )
    predicate = " OR ".join(
        f"{key} >= {lower}L AND {key} <= {upper}L" for _, lower, upper, _ in ranges
    )
    can_broadcast = fits_broadcast(
        keys_df, _BYTES_PER_KEY * sum(count for *_, count in ranges)
    )
    return df.filter(predicate or "false").join(
        F.broadcast(keys_df) if can_broadcast else keys_df, key, "left_semi"
    )
