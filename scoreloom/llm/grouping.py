"""Grouping and join helpers for skewed data, where one key may hold a large share of rows. Keys must not be null."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.batches import (
    to_binary_column,
    coalesce_batches,
    iter_groups,
    unpack_binary_column,
    find_run_offsets,
)
from scoreloom.llm.words import mix64
from scoreloom.operators.skew import scanned_bytes

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# An aggregate function that can merge its own partial results (such as min, max or sum), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

_ROWS_PER_CHUNK = 2**20
_ROWS_PER_BATCH = 2**16

# A worker holds one bucket in memory at a time. The per-task limit only matters when the source size is unknown.
_SOURCE_BYTES_PER_BUCKET = 2**22
_MAX_BUCKETS_PER_TASK = 1024


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], row_id: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function, but salt the keys to spread them across all tasks.

    `row_id` identifies rows within a key. `rows` is read twice, so it should be materialized or cheap to recompute.
    """
    salted_df = _add_salt(rows, row_id)
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    final_aggregates = (
        agg_func(name).over(Window.partitionBy(*keys)).alias(name)
        for name, (agg_func, _) in aggregates.items()
    )
    return salted_df.join(
        partial_df.select(*keys, "_salt", *final_aggregates).hint("shuffle_merge"),
        [*keys, "_salt"],
    ).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join to a lookup table with one row per key, replicating each lookup row only to the salts used by its key."""
    salted_df = _add_salt(rows, row_id)
    replicated_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(lookup_df.hint("shuffle_merge"), list(keys))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_merge"), [*keys, "_salt"], how
    ).drop("_salt")


def map_grouped_batches(
    rows: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Stream Arrow batches to `func`, keeping rows with equal `keys` contiguous for use with `batches.iter_groups`."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def apply_and_coalesce(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(func(batches), _ROWS_PER_BATCH)

    return (
        rows.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_and_coalesce, schema)
    )


def find_key_collisions(
    source_df: DataFrame,
    row_ids: Sequence[str],
    emit: BatchFunction,
    *extra_fields: str,
) -> DataFrame:
    """Apply `emit` to `source_df` and return the emitted rows whose `key` occurs with more than one `owner`.

    Both columns are longs, and `extra_fields` declares additional long or int columns. `is_later` is true if a smaller
    owner has the same key. Uses a single shuffle, with rows packed by the hash bucket of their key. Within each chunk
    of about a million rows, only a key's smallest owner is sent to that bucket; the others are already flagged
    `is_later` and are salted by owner. This reduces hot keys before the shuffle. `row_ids` must uniquely identify the
    rows of `source_df`, so that a retried task sees them in the same order and partitions them deterministically.
    """
    fields = ["key long", "owner long", *extra_fields]
    dtypes = {
        name: {"long": np.int64, "int": np.int32}[sql_type]
        for name, sql_type in map(str.split, fields)
    }
    dtypes |= {"is_shared": np.bool_, "is_later": np.bool_}
    num_partitions = int(
        source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = min(
        max(scanned_bytes(source_df) // _SOURCE_BYTES_PER_BUCKET, num_partitions),
        _MAX_BUCKETS_PER_TASK * num_partitions,
    )

    def pack_into_buckets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(emit(batches), _ROWS_PER_CHUNK):
            rows = _flag_duplicates(
                {name: chunk[name].to_numpy() for name in chunk.schema.names}
            )
            bucket_ids = (
                mix64(rows["key"] + rows["owner"] * rows["is_later"]) % num_buckets
            ).astype(np.min_scalar_type(num_buckets))
            order = np.argsort(bucket_ids, kind="stable")
            offsets = find_run_offsets(bucket_ids[order])
            packed = {
                name: to_binary_column(np.asarray(rows[name], dtype)[order], offsets)
                for name, dtype in dtypes.items()
            }
            yield pa.record_batch(
                {"lot": bucket_ids[order[offsets[:-1]]].astype(np.int64), **packed}
            )

    def find_bucket_collisions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in iter_groups(batches, ["lot"]):
            rows = _flag_duplicates(
                {
                    name: unpack_binary_column(bucket[name], dtype)[0]
                    for name, dtype in dtypes.items()
                }
            )
            yield pa.record_batch(rows).filter(rows["is_shared"]).drop_columns(
                "is_shared"
            )

    schema = ", ".join(["lot long", *(f"{name} binary" for name in dtypes)])
    shuffled_df = (
        source_df.sortWithinPartitions(*row_ids)
        .mapInArrow(pack_into_buckets, schema)
        .repartition("lot")
    )
    return shuffled_df.sortWithinPartitions("lot").mapInArrow(
        find_bucket_collisions, ", ".join([*fields, "is_later boolean"])
    )


def _flag_duplicates(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    owners = rows["owner"]
    keys = pa.array(rows["key"]).dictionary_encode()
    key_indices = keys.indices.to_numpy()
    min_owners = np.full(len(keys.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, key_indices, owners)
    is_later = (owners > min_owners[key_indices]) | rows.get("is_later", False)
    has_collision = np.zeros(len(min_owners), bool)
    has_collision[key_indices[is_later]] = True
    return rows | {
        "is_shared": has_collision[key_indices] | rows.get("is_shared", False),
        "is_later": is_later,
    }


def _add_salt(rows: DataFrame, row_id: str) -> DataFrame:
    num_salts = max(32, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(num_salts)))
