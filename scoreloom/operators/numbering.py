"""Row numbers and running totals computed without moving a whole table or group into one partition.

Rows are materialized once with their position in the source partition. A chunk is a contiguous run of rows: a file
split, a query slice or a sort range. The row counts of the chunks determine each chunk's starting row number.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.frames import (
    COMPACT_PARQUET,
    collect_bounded,
    create_local_df,
    materialize,
)
from scoreloom.operators.skew import find_hot_keys

POSITION_COLUMN = "_place"

# Select these columns in the file scan before calling `number_in_file_order`.
FILE_SPLIT_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _offset",
)

# monotonically_increasing_id stores the row index in this many low bits, and the partition id above them.
ROW_BITS = 33

# For scale, 100 TB in 128 MB splits is about 800,000 chunks.
MAX_CHUNKS = 5_000_000
MAX_BROADCAST_CHUNKS = 1_000_000


class Chunk(NamedTuple):
    """A range of `rows` consecutive row positions starting at `first_place`."""

    key: tuple
    first_place: int
    rows: int


def with_positions(df: DataFrame) -> DataFrame:
    """Add each row's position in the current order, materialized so that executor loss cannot change it."""
    return materialize(
        df.withColumn(POSITION_COLUMN, F.monotonically_increasing_id()),
        **COMPACT_PARQUET,
    )


def describe_chunks(
    indexed_df: DataFrame, chunk_cols: Sequence[str], *extra_aggs: Column
) -> list[tuple[Chunk, Row]]:
    """Return the chunks sorted by `chunk_cols`, each paired with a summary row that includes any `extra_aggs`."""
    summary_df = indexed_df.groupBy(*chunk_cols).agg(
        F.min(POSITION_COLUMN).alias("first_place"),
        F.count("*").alias("row_count"),
        *extra_aggs,
    )
    rows = collect_bounded(summary_df, MAX_CHUNKS, "chunks to number")
    chunk_stats = [
        (Chunk(tuple(row[: len(chunk_cols)]), row.first_place, row.row_count), row)
        for row in rows
    ]
    return sorted(chunk_stats, key=lambda pair: pair[0].key)


def attach_to_chunks(
    indexed_df: DataFrame,
    chunk_cols: Sequence[str],
    rows: Sequence[tuple],
    value_cols: Sequence[str],
) -> DataFrame:
    """Left-join per-chunk long columns `value_cols`. Each tuple in `rows` is a chunk key followed by its values."""
    schema = StructType([indexed_df.schema[name] for name in chunk_cols])
    for name in value_cols:
        schema = schema.add(name, "long")
    lookup_df = create_local_df(indexed_df.sparkSession, rows, schema)
    return indexed_df.join(
        F.broadcast(lookup_df) if len(rows) <= MAX_BROADCAST_CHUNKS else lookup_df,
        list(chunk_cols),
        "left",
    )


def number_chunks(
    indexed_df: DataFrame,
    chunk_cols: Sequence[str],
    chunks: Sequence[Chunk],
    output_col: str,
) -> DataFrame:
    """Number the rows of `chunks` consecutively from 1, dropping rows before their chunk's `first_place`."""
    chunk_offsets, next_number = [], 1
    for chunk in chunks:
        chunk_offsets.append(
            (*chunk.key, chunk.first_place, next_number - chunk.first_place)
        )
        next_number += chunk.rows
    return (
        attach_to_chunks(
            indexed_df, chunk_cols, chunk_offsets, ["_first_place", "_shift"]
        )
        .filter(f"{POSITION_COLUMN} >= _first_place")
        .withColumn(output_col, F.expr(f"{POSITION_COLUMN} + _shift"))
        .drop(*chunk_cols, POSITION_COLUMN, "_first_place", "_shift")
    )


def number_in_read_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 in their current order: by partition, then by position within the partition."""
    indexed_df = with_positions(df).withColumn(
        "_task", F.shiftright(POSITION_COLUMN, ROW_BITS)
    )
    return number_chunks(
        indexed_df,
        ["_task"],
        [chunk for chunk, _ in describe_chunks(indexed_df, ["_task"])],
        output_col,
    )


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 by file path, then by position within the file. `df` must include `FILE_SPLIT_COLUMNS`."""
    indexed_df = with_positions(df)
    chunk_cols = ["_file", "_offset"]
    return number_chunks(
        indexed_df,
        chunk_cols,
        [chunk for chunk, _ in describe_chunks(indexed_df, chunk_cols)],
        output_col,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order, using a range-partitioned sort."""
    return number_in_read_order(df.orderBy(*order_by), output_col)


def number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Number the rows of each key from 1 in the given order. Null keys form one group.

    Non-skewed keys use a window function. Rows with hot keys use a distributed sort instead.
    """
    hot_keys = find_hot_keys(df, keys)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if not hot_keys:
        return df.withColumn(output_col, row_number)

    # Use the row position as a tiebreaker so that even long runs of equal rows can be range-partitioned.
    hot_df = with_positions(
        df.filter(hot_keys.holds_row).withColumn("_label", hot_keys.label)
    ).withColumnRenamed(POSITION_COLUMN, "_tie")
    numbered_df = number_rows(hot_df, ["_label", *order_by, "_tie"], output_col)
    offsets_df = numbered_df.groupBy("_label").agg(F.min(output_col).alias("_start"))
    renumbered_df = (
        numbered_df.join(
            F.broadcast(offsets_df), "_label"
        )  # The broadcast side has at most MAX_HOT_KEYS rows.
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_label", "_tie", "_start")
    )
    return (
        df.filter(~hot_keys.holds_row)
        .withColumn(output_col, row_number)
        .unionByName(renumbered_df)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows with the same non-null key.

    Rows are summed within each range partition; a second, small window adds the totals of preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(
        col_name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(col_name).over(window), F.lit(0))

    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *keys, "_range", sum_preceding("_total", keys, "_range").alias("_carried")
        )
    )
    return (
        partitioned_df.join(offsets_df, [*keys, "_range"])
        .withColumn(
            output_col,
            F.col("_carried") + sum_preceding(value_col, [*keys, "_range"], order_by),
        )
        .drop("_range", "_carried")
    )
