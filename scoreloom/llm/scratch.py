"""Temporary storage for intermediate tables, scoped to a single operator."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.session import create_temp_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """Context manager that creates a temporary directory under the shared directory and deletes it on exit.

    A materialized table no longer needs its upstream shuffle files, so eager shuffle cleanup is enabled in the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchDirectory:
        self._folder = create_temp_folder(self._spark)
        self._cleanup_before = self._spark.conf.get(_SHUFFLE_CLEANUP)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP, self._cleanup_before)
        file_system, path = files.get_filesystem_and_path(self._spark, self._folder)
        file_system.delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a scan of the files, which survives executor loss."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path
        )  # Most columns are hashes.
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df

    def release(self, df: DataFrame) -> None:
        """Delete the files of `df` before the block exits. Do nothing if it was not materialized in this directory."""
        if df in self._paths:
            file_system, path = files.get_filesystem_and_path(
                self._spark, self._paths.pop(df)
            )
            file_system.delete(path, True)

    def keep_counted(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize `df` and count its rows in the same pass. If `condition` is given, count only matching rows."""
        observation = Observation()
        count = F.count("*") if condition is None else F.count_if(condition)
        return (
            self.keep(df.observe(observation, count.alias("rows"))),
            observation.get["rows"],
        )
