"""Write outputs that are overwritten on rerun."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.records import serialized_columns, has_key

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d+-.*|_SUCCESS(\.crc)?|_temporary|spark-staging-.*)"
)


def replacing(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at `path`. Raise FileExistsError on any other content."""
    spark = frame.sparkSession
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return frame.write
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    if unexpected_files := [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is no earlier output, so it is not replaced: it holds {unexpected_files[0]}"
        )
    return frame.write.mode("overwrite")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and return a DataFrame that reads it back."""
    replacing(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the Parquet partitions present in `frame`, and return a DataFrame that reads the whole table."""
    frame.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def quarantine_missing_keys(records: DataFrame, path: str) -> DataFrame:
    """Quarantine records with a null or empty key, which cannot be merged, and return the rest."""
    invalid_df = records.filter(~has_key())
    write_table(
        invalid_df.select(
            "common_id", *serialized_columns(records), F.lit("no key").alias("problem")
        ),
        path,
    )
    return records.filter(has_key())


def quarantine_unscored(results_df: DataFrame, path: str) -> DataFrame:
    """Quarantine records that `try_score` failed to score, with their payload and error, and return the rest."""
    rejected_df = results_df.filter("problem IS NOT NULL")
    write_table(
        rejected_df.selectExpr(
            "common_id", "seq", "rejected_payload AS payload", "problem"
        ),
        path,
    )
    return results_df.filter("problem IS NULL").drop("problem", "rejected_payload")
