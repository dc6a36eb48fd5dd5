"""Parquet directories bucketed by `common_id`, so that two of them can be merged without a shuffle.

Spark only supports bucketing for catalog tables, so each directory is temporarily registered as an external table to
obtain a bucketed scan. Dropping the table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom import files
from scoreloom.frames import COMPACT_PARQUET
from scoreloom.models.features import sql_string
from scoreloom.session import create_temp_folder

# Each task sorts its bucket in memory, where records with explanations are dozens of times larger than the source.
SOURCE_BYTES_SETTING = "spark.scoreloom.sourceBytesPerBucket"
DEFAULT_SOURCE_BYTES = 2 * 2**20

_AUTO_BUCKETED_SCAN_SETTING = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


def choose_bucket_count(spark: SparkSession, source_bytes: int) -> int:
    """Return a bucket count for the source size, clamped between the shuffle partition count and Spark's limit."""
    required_buckets = source_bytes // int(
        spark.conf.get(SOURCE_BYTES_SETTING, str(DEFAULT_SOURCE_BYTES))
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(required_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        max_buckets,
    )


@contextmanager
def task_per_bucket(spark: SparkSession) -> Iterator[None]:
    """Force one task per bucket. By default, a scan that does not feed a join combines small buckets into one task."""
    if spark.conf.get(_AUTO_BUCKETED_SCAN_SETTING).lower() == "false":
        yield
        return
    spark.conf.set(_AUTO_BUCKETED_SCAN_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_AUTO_BUCKETED_SCAN_SETTING, "true")


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, scan_path: str | None = None
) -> DataFrame:
    """Write `df` to a new directory and return a bucketed scan. Matching partitioning yields one file per bucket."""
    spark = df.sparkSession
    table_name = f"scoreloom_{uuid.uuid4().hex}"
    try:
        writer = df.write.options(**COMPACT_PARQUET).bucketBy(num_buckets, "common_id")
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
        if scan_path is not None:
            spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {sql_string(files.qualify_path(spark, scan_path))}"
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed`.

    The table is created from an empty DataFrame because SQL DDL would lose field metadata.
    """
    empty_df = spark.createDataFrame([], schema).limit(0)
    return write_bucketed(
        empty_df, f"{create_temp_folder(spark)}/none", num_buckets, path
    )
