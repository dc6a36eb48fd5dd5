"""DataFrame helpers that keep results stable across retries and enforce size limits on collected data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.session import create_temp_folder

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Parquet v2 uses delta encoding, so row numbers and sorted keys take very little space.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to the shared temp directory as Parquet with the given writer `options`, and read it back.

    Unlike a cache, the result is not recomputed after executor loss, so it can safely hold nondeterministic
    values such as row positions, service responses or rows from a live database.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark)}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining its expression into downstream filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError rather than truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small list of tuples without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def run_concurrently(
    actions: Iterable[Callable[[], T]], spark: SparkSession
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
