"""Sync a DataFrame to an external database table, writing only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import materialize, materialize_with_metrics
from scoreloom.sources.connections import Connection
from scoreloom.sources.writable import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    TableLayout,
    WritableConnection,
)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with one row per key, accessed through at most `connections` concurrent connections.

    Changes are computed against the table's current contents, not against saved state from the last publish. This
    makes publishing idempotent: a rerun completes an interrupted publish and writes nothing after a successful one.
    """

    database: Connection
    layout: TableLayout
    connections: int = 8

    def __post_init__(self) -> None:
        if not isinstance(self.database, WritableConnection):
            raise ValueError(
                f"The table {self.layout.name} needs a JDBC or DB-API connection"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a materialized snapshot of the table."""
        key_query = f"SELECT {self.layout.key} FROM {self.layout.name}"
        partitions = self.database.slices_by(
            spark, key_query, self.layout.key, self.connections
        )
        return materialize(self.database.read_table(spark, self.layout, partitions))

    def publish(
        self, df: DataFrame, compare_columns: Sequence[str] | None = None
    ) -> dict[str, int]:
        """Sync the table to `df` and return the insert, update and delete counts. Keys must be unique and non-null.

        The table is created if it does not exist. An existing row is updated only if one of `compare_columns`
        (default: all columns) differs.
        """
        spark = df.sparkSession
        key = self.layout.key
        columns = self.layout.schema.names
        self.database.create_table(spark, self.layout)
        source_df = df.to(self.layout.schema).select(
            key, F.struct(*columns).alias("_new")
        )
        target_df = self.read(spark).select(key, F.struct(*columns).alias("_old"))
        is_unchanged = F.expr(
            " AND ".join(
                f"_new.{name} <=> _old.{name}" for name in compare_columns or columns
            )
        )
        change_type = (
            F.when(F.isnull("_old"), INSERT)
            .when(F.isnull("_new"), DELETE)
            .when(~is_unchanged, UPDATE)
        )
        diff_df = source_df.join(target_df, key, "full").select(
            F.coalesce("_new", "_old").alias("_row"), change_type.alias(CHANGE)
        )
        metrics = {
            op: F.count_if(F.col(CHANGE) == op) for op in (INSERT, UPDATE, DELETE)
        }
        changes_df, counts = materialize_with_metrics(
            diff_df.dropna(subset=CHANGE).select("_row.*", CHANGE), **metrics
        )
        if any(counts.values()):
            # Give each connection a disjoint key range to avoid lock contention.
            partitioned_df = changes_df.repartitionByRange(
                self.connections, key
            ).sortWithinPartitions(key)
            self.database.apply_changes(self.layout, partitioned_df)
        return counts
