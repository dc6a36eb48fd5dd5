"""Read a file containing a single JSON object of any size as a table of its members.

Tasks read the file's splits as comma-delimited fragments. Running totals of quotes and brackets then identify the
commas that separate top-level members. Only one member is parsed or held in memory at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import with_column_no_inline, materialize_with_metrics
from scoreloom.functions import variants
from scoreloom.operators.numbering import (
    FILE_SPLIT_COLUMNS,
    number_in_file_order,
    with_exclusive_prefix_sum,
)


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialize each member's `key` and `value` (as JSON text). Duplicate keys keep the last value."""
    objects = _read_object_members(spark, path)
    objects = with_column_no_inline(
        objects, "members", variants.members(variants.parse(F.col("text")))
    )
    is_valid = F.expr(
        "nvl(size(members) = 1 OR size(members) = 0 AND member_no = 0 AND closes, false)"
    )
    deduplicated = (
        objects.select(
            "member_no",
            "closes",
            is_valid.alias("is_sound"),
            F.explode_outer("members"),
        )
        .withColumn("value", variants.write(F.col("value")))
        .groupBy("key")
        .agg(
            *map(
                F.expr,
                (
                    "max_by(value, member_no) AS value",
                    "max(closes) AS closes",
                    "min(is_sound) AS is_sound",
                ),
            )
        )
    )
    members, metrics = materialize_with_metrics(
        deduplicated, is_whole=F.max("closes") & F.min("is_sound")
    )
    if not metrics["is_whole"]:
        raise ValueError(f"{path} does not hold a JSON object")
    return members.dropna(subset="key").select("key", "value")


def _read_object_members(spark: SparkSession, path: str) -> DataFrame:
    """Return each member's `text` as a standalone object, its `member_no`, and whether it `closes` the root object."""
    fragments = number_in_file_order(
        spark.read.text(path, lineSep=",").selectExpr(*FILE_SPLIT_COLUMNS, "value"),
        "piece_no",
    )

    def with_prefix_sum(df: DataFrame, name: str, value: Column) -> DataFrame:
        return with_exclusive_prefix_sum(
            df.withColumn(name, value.cast("long")),
            [],
            "piece_no",
            name,
            f"{name}_before",
        )

    def count_chars(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    without_escapes = F.regexp_replace("value", r"\\.", "")
    in_string = F.col("quotes_before") % 2 == 1
    fragments = with_prefix_sum(fragments, "quotes", count_chars(without_escapes, '"'))
    without_strings = F.regexp_replace(
        F.concat(F.when(in_string, '"').otherwise(""), without_escapes), '"[^"]*+"?', ""
    )
    fragments = with_prefix_sum(
        fragments,
        "depth",
        count_chars(without_strings, "[{") - count_chars(without_strings, "]}"),
    )
    fragments = with_prefix_sum(
        fragments, "starts", ~in_string & (F.col("depth_before") == 1)
    )
    member_text_sql = "array_join(sort_array(collect_list(struct(piece_no, value))).value, ',') AS text"
    return (
        fragments.groupBy(F.expr("starts_before + starts AS member_no"))
        .agg(F.expr(member_text_sql), F.expr("max(depth_before + depth = 0) AS closes"))
        .withColumn(
            "text",
            F.expr("concat(if(member_no = 0, '', '{'), text, if(closes, '', '}'))"),
        )
    )
