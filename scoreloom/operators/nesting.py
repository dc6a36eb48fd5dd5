"""Operators that group records by key and collect them into lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from scoreloom.functions.payloads import Payload, sort_by_field
from scoreloom.operators.numbering import number_per_key
from scoreloom.operators.skew import HotKeys, find_hot_keys


def nest(
    records: DataFrame, field_name: str | None = None, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one record per key, with `data` and `meta` collected into parallel lists in arrival order.

    Null keys form one group, and keys without records produce no output. The output `seq` orders records
    lexicographically by key, nulls last. With `field_name`, the payload list is wrapped as `{field_name: list}`.

    Records with a hot key are range-partitioned, sorted and collected in parallel, then concatenated by one task. The
    resulting list must still fit in a single row; use `nest_in_pages` if it might not. `hot_keys` is estimated
    when not provided.
    """
    hot_keys = find_hot_keys(records, ["common_id"]) if hot_keys is None else hot_keys
    if not hot_keys:
        return _wrap_in_field(_collect_by_key(records), field_name).withColumn(
            "seq", key_order()
        )
    hot_df = _collect(nest_in_ranges(records.filter(hot_keys.holds_row)), ["common_id"])
    nested_df = _collect_by_key(records.filter(~hot_keys.holds_row)).union(
        hot_df.select("common_id", F.flatten("data"), F.flatten("meta"))
    )
    return _wrap_in_field(nested_df, field_name).withColumn("seq", key_order())


def nest_in_ranges(records: DataFrame, field_name: str | None = None) -> DataFrame:
    """Like `nest`, but return one partial list per key and range partition.

    `seq` holds the sort key of the complete record (`whole`) and the partition id (`part`).
    """
    partitioned_df = records.repartitionByRange("common_id", "seq").withColumn(
        "part", F.spark_partition_id()
    )
    parts_df = _wrap_in_field(
        _collect(partitioned_df, ["common_id", "part"]), field_name
    )
    return parts_df.withColumn(
        "seq", F.struct(key_order().alias("whole"), "part")
    ).drop("part")


def key_order() -> Column:
    """Return the `seq` value for records aggregated by key, which sorts by key with nulls last."""
    return F.expr("named_struct('no_key', common_id IS NULL, 'key', common_id)")


def nest_in_pages(
    records: DataFrame, page_size: int, field_name: str | None = None
) -> DataFrame:
    """Like `nest`, but split each list into records of at most `page_size` elements, numbered by `page_no`.

    All elements are preserved, and the pages of a hot key are built by different tasks.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered_df = number_per_key(records, ["common_id"], ["seq"], "_element_no")
    paged_df = numbered_df.withColumn(
        "page_no", F.expr(f"(_element_no - 1) div {page_size:d} + 1")
    )
    nested_df = _wrap_in_field(_collect(paged_df, ["common_id", "page_no"]), field_name)
    return nested_df.withColumn("seq", key_order().withField("page", F.col("page_no")))


def collect_in_order(
    value: Column,
    sort_key: Column,
    where: Column | None = None,
    comparable: bool = True,
) -> Column:
    """Aggregate `value` into a list sorted by `sort_key`, keeping nulls and duplicates.

    Pass `comparable=False` for values that contain maps or variants, which need a slower sort.
    """
    pair = F.struct(sort_key.alias("order"), value.alias("value"))
    pairs = F.collect_list(pair if where is None else F.when(where, pair))
    return (F.sort_array(pairs) if comparable else sort_by_field(pairs, "order"))[
        "value"
    ]


def _collect_by_key(records: DataFrame) -> DataFrame:
    # Avoid map-side aggregation: it would not shrink the data, and each task would sort and spill its whole split.
    return _collect(records.repartition("common_id"), ["common_id"])


def _collect(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Collect `data` and `meta` separately so that Spark can prune `meta` when it is unused.
    def collect_column(col_name: str) -> Column:
        payload = Payload.of(records, col_name)
        return collect_in_order(
            payload.value, F.col("seq"), comparable=_is_orderable(payload.dtype)
        )

    return records.groupBy(*keys).agg(
        collect_column("data").alias("data"), collect_column("meta").alias("meta")
    )


def _wrap_in_field(df: DataFrame, field_name: str | None) -> DataFrame:
    return (
        df
        if field_name is None
        else df.withColumn("data", F.struct(F.col("data").alias(field_name)))
    )


def _is_orderable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_orderable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_orderable(dtype.elementType)
    return not isinstance(dtype, (MapType, VariantType))
