"""Operators that combine record sets by joining on their key or by union."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from scoreloom.frames import union_all
from scoreloom.functions.payloads import (
    Payload,
    always_present,
    merge_struct_types,
    is_same_type,
)
from scoreloom.operators.picking import first_per_key
from scoreloom.operators.skew import find_hot_join_keys, salted_join


@dataclass(frozen=True)
class MergeInput:
    """One input of a merge.

    `name` nests its payloads under that key. `unique_keys` declares that there are no duplicate keys, saving a pass.
    `even_keys` declares that the keys are not skewed, which avoids hot key detection.
    """

    records: DataFrame
    name: str | None = None
    unique_keys: bool = False
    even_keys: bool = False


def merge(
    inputs: Sequence[DataFrame | MergeInput], extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join inputs on their key and overlay their payloads from left to right.

    The first input determines the output keys; its unmatched records pass through, and null keys never match.
    Duplicate keys join many-to-many between the first two inputs. Later inputs add no rows: they are deduplicated
    to the earliest record per key. `meta` lists the record id from each input, or null where there was no match.
    `extra_join_keys` names additional columns to join on, such as a job id.
    """
    if len(inputs) < 2:
        raise ValueError("A merge needs at least two inputs")
    inputs = [
        item if isinstance(item, MergeInput) else MergeInput(item) for item in inputs
    ]
    join_keys = ["common_id", *extra_join_keys]
    left_df, *other_dfs = [
        _with_suffix(item.records, join_keys, index)
        for index, item in enumerate(inputs)
    ]
    right_df, *remaining_dfs = [df.dropna(subset=join_keys) for df in other_dfs]

    skip_skew_check = all(item.unique_keys or item.even_keys for item in inputs[:2])
    skew_candidates = (
        None if skip_skew_check or item.unique_keys else df
        for item, df in zip(inputs, (left_df, right_df))
    )
    left_hot, right_hot = find_hot_join_keys(*skew_candidates, join_keys)
    joined_df = salted_join(
        left_df,
        right_df,
        join_keys,
        "left",
        left_id="seq_0",
        left_hot=left_hot,
        right_id="seq_1",
        right_hot=right_hot,
    ).withColumn(
        "seq", F.col("seq_0") if inputs[1].unique_keys else F.struct("seq_0", "seq_1")
    )
    for index, df in enumerate(remaining_dfs, start=2):
        deduped_df = (
            df
            if inputs[index].unique_keys
            else first_per_key(df, join_keys, [f"seq_{index}"])
        )
        joined_df = salted_join(
            joined_df,
            deduped_df,
            join_keys,
            "left",
            left_id="seq",
            left_hot=left_hot | right_hot,
        )

    payload = Payload.of(joined_df, "data_0").wrapped(inputs[0].name)
    for index, item in enumerate(inputs[1:], start=1):
        payload = payload.overlaid_with(
            Payload.of(joined_df, f"data_{index}").wrapped(item.name)
        )
        joined_df = joined_df.withColumn("data", payload.value)
        payload = Payload(F.col("data"), payload.dtype)
    return joined_df.select(
        *join_keys, "data", _lineage(joined_df, len(inputs)).alias("meta"), "seq"
    )


def concatenate(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union the inputs, setting `seq` so that all records of an earlier input sort first.

    Objects with different schemas keep their own keys. Extra columns are kept only if every input has them.
    """
    if len(inputs) == 1:
        return inputs[0]
    common_cols = [
        name for name in inputs[0].columns if all(name in df.columns for df in inputs)
    ]
    seq_types = [df.schema["seq"].dataType for df in inputs]

    def align_schema(index: int, df: DataFrame) -> DataFrame:
        seq_cols = [
            (F.col("seq") if seq_index == index else F.lit(None).cast(dtype)).alias(
                f"seq_{seq_index}"
            )
            for seq_index, dtype in enumerate(seq_types)
        ]
        columns = {
            name: _cast_to_common_type(df, inputs, name) for name in ("data", "meta")
        }
        return df.select(*common_cols).withColumns(
            {**columns, "seq": F.struct(F.lit(index).alias("input"), *seq_cols)}
        )

    return union_all(align_schema(index, df) for index, df in enumerate(inputs))


def _with_suffix(records: DataFrame, join_keys: Sequence[str], index: int) -> DataFrame:
    id_col = "record_id" if "record_id" in records.columns else "seq"
    renamed_df = records.selectExpr(
        *join_keys,
        f"data AS data_{index}",
        f"seq AS seq_{index}",
        f"{id_col} AS id_{index}",
    )
    # Spark chooses broadcast joins by file size, but arrays and JSON can be dozens of times larger in memory.
    return (
        renamed_df
        if index == 0 or _is_flat(records.schema["data"].dataType)
        else renamed_df.hint("merge")
    )


def _is_flat(dtype: DataType) -> bool:
    nested_types = (StructType, ArrayType, MapType, VariantType)
    return isinstance(dtype, StructType) and not any(
        isinstance(field.dataType, nested_types) for field in dtype
    )


def _lineage(joined_df: DataFrame, input_count: int) -> Column:
    """Return the input record ids as longs if all are longs, otherwise as strings with composite ids joined by "/"."""
    fields = [joined_df.schema[f"id_{index}"] for index in range(input_count)]
    if all(isinstance(field.dataType, LongType) for field in fields):
        return F.array(*(field.name for field in fields))

    def format_id(value: Column, dtype: DataType) -> Column:
        if not isinstance(dtype, StructType):
            return value.cast("string")
        parts = [
            format_id(value[part.name], part.dataType)
            for part in dtype
            if part.name != "no_key"
        ]
        return F.when(value.isNotNull(), F.concat_ws("/", *parts))

    return F.array(*(format_id(F.col(field.name), field.dataType) for field in fields))


def _cast_to_common_type(
    df: DataFrame, inputs: Sequence[DataFrame], col_name: str
) -> Column:
    dtypes = [input_df.schema[col_name].dataType for input_df in inputs]
    if all(is_same_type(dtypes[0], dtype) for dtype in dtypes):
        return F.col(col_name)
    payload = Payload.of(df, col_name)
    merged_type = merge_struct_types(dtypes)
    if merged_type is None or any(
        always_present(dtype) != always_present(merged_type) for dtype in dtypes
    ):
        return payload.variant()

    def get_field_or_null(field: StructField) -> Column:
        has_field = field.name in payload.dtype.names
        value = (
            payload.value.getField(field.name)
            if has_field
            else F.lit(None).cast(field.dataType)
        )
        return value.alias(field.name, metadata=field.metadata)

    return F.when(
        payload.value.isNotNull(), F.struct(*map(get_field_or_null, merged_type))
    )
