"""Step output as a plain partitioned Parquet table, for external tools that cannot read the store format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.sinks.outputs import write_partitions

STEP_KEY_COLUMNS = ("flow_name", "job_id", "step_number")

_SCHEMA = (
    "record_id bigint, common_id string, payload string, meta string, created_at timestamp_ntz, "
    "step_number int, flow_name string, job_id bigint"
)


@dataclass(frozen=True)
class StepTable:
    """Records partitioned by flow and job, and sorted by step number within each file."""

    spark: SparkSession
    path: str

    def save(self, df: DataFrame) -> None:
        """Overwrite each (flow, job) partition present in `df`, so that a retry leaves no stale rows."""
        columns = [
            "record_id",
            "common_id",
            "payload",
            "meta",
            "created_at",
            *STEP_KEY_COLUMNS,
        ]
        # Rebalancing keeps the file count low for small jobs while still splitting large steps across many files.
        sorted_df = (
            df.select(*columns)
            .hint("rebalance", *STEP_KEY_COLUMNS)
            .sortWithinPartitions(*STEP_KEY_COLUMNS)
        )
        write_partitions(sorted_df, self.path, ["flow_name", "job_id"])

    def read(self) -> DataFrame:
        """Read all saved records."""
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def read_step(
        self, flow_name: str, step_number: int, job_id: int | None = None
    ) -> DataFrame:
        """Read a step's records for one job (default: the flow's latest). Other jobs' partitions are pruned."""
        flow_df = self.read().filter(F.col("flow_name") == flow_name)
        if job_id is None:
            job_id = flow_df.agg(F.max("job_id")).first()[0]
        return flow_df.filter(
            (F.col("job_id") == job_id) & (F.col("step_number") == step_number)
        )
