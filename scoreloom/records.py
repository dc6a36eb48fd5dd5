"""The record schema that all steps read and write.

A set of records is a DataFrame with these columns:

- `common_id`: the entity key, as a string. Nullable and not necessarily unique.
- `data`: the payload, any JSON value.
- `meta`: provenance or an explanation, any JSON value.
- `seq`: the arrival order, of any orderable type and unique within the set.

`data` and `meta` are structs, arrays or maps when their schema is known, so that Spark can prune them; a null
struct field represents a missing key, unless it is marked `ALWAYS_PRESENT`. When the schema varies they are
variants or JSON strings. Records read from a store also have a `record_id`. Row-level steps preserve extra
columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import column
from scoreloom.functions.payloads import ALWAYS_PRESENT, Payload

# Name of the row number column added by sources.
ROW_NO = "_row_no"


def empty_meta() -> Column:
    """Return a null `meta` column for records without metadata."""
    return F.lit(None).cast("string")


def to_keyed_records(
    df: DataFrame,
    key: str,
    order_by: str | Column,
    fields: Sequence[str] | None = None,
    meta: Column | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Convert each row to a record whose payload contains `fields` (default: all columns).

    Null values are treated as missing keys, or as JSON nulls if `keep_nulls` is set.
    """
    field_metadata = ALWAYS_PRESENT if keep_nulls else None
    order_col = column(order_by) if isinstance(order_by, str) else order_by
    return df.select(
        column(key).cast("string").alias("common_id"),
        F.struct(
            *(
                column(name).alias(name, metadata=field_metadata)
                for name in fields or df.columns
            )
        ).alias("data"),
        (empty_meta() if meta is None else meta).alias("meta"),
        order_col.alias("seq"),
    )


def to_source_records(df: DataFrame, key: Column, payload: Column) -> DataFrame:
    """Convert source rows to records, storing their `ROW_NO` in `meta.row` and `seq`."""
    return df.select(
        key.cast("string").alias("common_id"),
        payload.alias("data"),
        F.struct(F.col(ROW_NO).alias("row")).alias("meta"),
        F.col(ROW_NO).alias("seq"),
    )


def serialized_columns(records: DataFrame) -> list[Column]:
    """Return the `payload` and `meta` columns serialized as JSON strings for storage."""
    return [
        Payload.of(records, "data").json_as_stored().alias("payload"),
        Payload.of(records, "meta").json_as_stored().alias("meta"),
    ]


def has_key() -> Column:
    """Return a predicate matching records whose key is neither null nor empty."""
    return F.expr("common_id IS NOT NULL AND common_id <> ''")
