"""Read streaming file sources and write streams to keyed tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom import files
from scoreloom.operators.skew import HotKeys, find_hot_keys
from scoreloom.sinks.keyed_table import KeyedTable


def read_feed(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that arrive in `input_dir` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def current_batch_time() -> Column:
    """Return the micro-batch timestamp, used to identify new data in streaming state. It is stable across replays."""
    return F.current_timestamp()


@dataclass(frozen=True)
class RunningStream:
    """Streaming queries and their target table. An optional `view` transforms the table into the job's result."""

    table: KeyedTable
    queries: Sequence[StreamingQuery]
    view: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.view(self.table.read()) if self.view else self.table.read()

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job with the same workspace resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamWorkspace:
    """The shared directory that holds a streaming job's tables and checkpoints.

    With a trigger `interval` such as '1 minute', the job runs until stopped. Otherwise it processes all available
    data and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of `name` within the workspace."""
        return files.resolve_path(self.folder, name)

    def table(
        self, name: str, schema: str, keys: Sequence[str], append_only: bool = False
    ) -> KeyedTable:
        """Return the named keyed table in the workspace."""
        return KeyedTable(
            self.spark, self.path(name), schema, keys, append_only=append_only
        )

    def hot_keys(self, sample_df: DataFrame | None, columns: Sequence[str]) -> HotKeys:
        """Return the hot keys detected in `sample_df` on the job's first run.

        They are persisted and reused because the layout of the streaming state depends on them.
        """
        path = self.path("hot_keys.json")
        if not files.exists(self.spark, path):
            detected_keys = (
                () if sample_df is None else find_hot_keys(sample_df, columns).values
            )
            files.write_text(self.spark, path, json.dumps(sorted(detected_keys)))
        return HotKeys(
            tuple(columns), frozenset(json.loads(files.read_text(self.spark, path)))
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        return (
            self._writer(stream_df, "batches")
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )

    def upsert(self, updates_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into `table` on each micro-batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.upsert(batch_df, batch_id):
                # The batch is already committed, but it must still be evaluated to advance the aggregation state.
                batch_df.write.format("noop").mode("append").save()

        return self.for_each_batch(updates_df, upsert_batch)

    def append(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to a plain Parquet table with exactly-once semantics."""
        return self._writer(stream_df, name).format("parquet").start(self.path(name))

    def _writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.path(f"progress/{name}")
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
