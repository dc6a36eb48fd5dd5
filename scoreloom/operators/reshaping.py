"""Record-level transformations that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.conditions import expand_json_accessors
from scoreloom.functions.payloads import Payload, parse_json_column
from scoreloom.records import empty_meta

Condition = str | Callable[[Payload, Payload], Column]


def filter_records(
    records: DataFrame, condition: Condition, field_name: str | None = None
) -> DataFrame:
    """Return the records that match `condition`, optionally nesting each payload under `field_name`.

    The condition is either Spark SQL over `common_id`, `data` and `meta`, where `data->>'code'` extracts a field as a
    string, or a function of the payload and metadata. Matching records are otherwise unchanged.
    """
    parsed = parse_json_column(
        records.withColumns(
            {"_stored_data": F.col("data"), "_stored_meta": F.col("meta")}
        )
    )
    parsed = parsed.withColumn("meta", Payload.of(parsed, "meta").value)
    data = Payload.of(parsed)
    meta = Payload.of(parsed, "meta")

    if isinstance(condition, str):
        sql, operands = expand_json_accessors(condition, {"data": data, "meta": meta})
        filtered = parsed.withColumns(operands).filter(sql)
    else:
        filtered = parsed.filter(condition(data, meta))
    payload = (
        F.col("_stored_data") if field_name is None else data.wrapped(field_name).value
    )
    return filtered.withColumns(
        {"data": payload, "meta": F.col("_stored_meta")}
    ).select(*records.columns)


def swap_meta(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its metadata so that downstream steps can filter, merge or export it."""
    return records.withColumns({"data": F.col("meta"), "meta": empty_meta()})


def to_indicators(records: DataFrame) -> DataFrame:
    """Convert an array's strings or an object's keys to indicator features `{name: 1.0}`.

    Indicators record presence, not counts. Any other payload becomes null.
    """
    records = parse_json_column(records)
    payload = Payload.of(records)
    names = F.coalesce(
        F.array_compact(payload.map_elements(Payload.text)), payload.keys()
    )
    return records.withColumns(
        {
            "data": indicators(F.sort_array(F.array_distinct(names))),
            "meta": empty_meta(),
        }
    )


def merge_indicators(pages: DataFrame, group_seq: Column) -> DataFrame:
    """Aggregate all pages of a list into one record of indicator features, using `group_seq` as its `seq`."""
    name = F.explode_outer(F.map_keys("data")).alias("name")
    names = to_indicators(pages).select("common_id", group_seq.alias("seq"), name)
    merged = names.groupBy("common_id", "seq").agg(
        indicators(F.sort_array(F.collect_set("name"))).alias("data")
    )
    return merged.withColumn("meta", empty_meta())


def indicators(distinct_names: Column) -> Column:
    """Build a map from each name to 1.0."""
    return F.map_from_entries(
        F.transform(distinct_names, lambda name: F.struct(name, F.lit(1.0)))
    )
