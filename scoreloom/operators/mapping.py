"""Dictionary-based code mapping for nested documents and flat child rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import materialize, materialize_with_metrics
from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload, parse_json_column
from scoreloom.operators.nesting import collect_in_order
from scoreloom.operators.skew import fits_broadcast
from scoreloom.sources.dictionaries import MAX_CONSTANT_BYTES, CodeDictionary


def map_codes(
    records: DataFrame,
    path: str | Sequence[str],
    dictionary: CodeDictionary,
    field_name: str | None = None,
) -> DataFrame:
    """Replace each payload with the list of values its codes map to, preserving order and duplicates.

    The leading segments of `path` traverse objects to a list or a single element; the last names the code field in
    each element. Records without that list are dropped, while records with no matches get an empty list.
    Only exact string matches count. `meta` lists `{code: rule}` for every matched rule.
    """
    *parent_path, code_field = [path] if isinstance(path, str) else path
    records = parse_json_column(records)
    container = Payload.of(records).at(parent_path)

    def extract_code(element: Payload) -> Column:
        return element.member(code_field).text()

    passthrough_cols = [
        name for name in records.columns if name not in ("data", "meta")
    ]
    codes = F.coalesce(
        container.map_elements(extract_code), F.array(extract_code(container))
    )
    codes_df = records.filter(container.is_filled()).select(
        *passthrough_cols, codes.alias("_codes")
    )

    size_bytes = dictionary.size_in_bytes
    is_small = size_bytes <= MAX_CONSTANT_BYTES and fits_broadcast(
        dictionary.rules, size_bytes
    )
    mapped_df, only_labels = (
        _match_by_literal_map(codes_df, dictionary)
        if is_small
        else _match_by_join(codes_df, dictionary)
    )
    values = (
        F.col("_values")
        if only_labels
        else variants.reparse(json_list(F.col("_values")))
    )
    data = values if field_name is None else F.struct(values.alias(field_name))
    return mapped_df.select(
        *passthrough_cols, data.alias("data"), json_list(F.col("_fired")).alias("meta")
    )


def translate_rows(
    df: DataFrame,
    key_col: str,
    order_col: str,
    dictionary: CodeDictionary,
    array_exprs: dict[str, Column],
) -> DataFrame:
    """Map the `code` column of flat child rows and collect the results per key, preserving order and duplicates.

    `array_exprs` maps output column names to array expressions over the dictionary entries. Mapping before nesting
    means only matches are shuffled. Keys with no matches get empty lists.
    """
    mapped_df = dictionary.attach(
        df, [expr.alias(name) for name, expr in array_exprs.items()], row_id=order_col
    )
    return mapped_df.groupBy(key_col).agg(
        *(concat_in_order(name, order_col).alias(name) for name in array_exprs)
    )


def concat_in_order(array_col: str, order_col: str) -> Column:
    """Aggregate an array column into one array, ordering rows by `order_col` and skipping null arrays."""
    return F.flatten(
        collect_in_order(
            F.col(array_col), F.col(order_col), where=F.col(array_col).isNotNull()
        )
    )


def distinct_labels(labels: str | Column = "labels") -> Column:
    """Aggregate label lists into a sorted, deduplicated array, bounded by dictionary size regardless of row count."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(labels))))


def mapped_values_as_json() -> Column:
    """Serialize each mapped value of a dictionary entry to a JSON string."""
    return F.transform("given", variants.write)


def json_list(json_elements: Column) -> Column:
    """Build a JSON array string from elements that are already serialized as JSON."""
    return F.concat(F.lit("["), F.array_join(json_elements, ","), F.lit("]"))


def resolve_replacements(dictionary: CodeDictionary) -> DataFrame:
    """Resolve string replacement rules transitively, returning `code`, `current_code`, `hops` and `loops`.

    Uses pointer doubling, so a chain of n links takes about log2(n) iterations. Once an iteration resolves no new
    chains, all remaining chains lead into cycles.
    """
    successor = variants.text(variants.parse(F.col("rule_json")))
    chains_df = materialize(
        dictionary.rules.select(
            "code", successor.alias("reached"), F.lit(1).cast("long").alias("hops")
        )
        .filter("reached IS NOT NULL")
        .withColumn("ended", F.lit(False))
    )
    prev_resolved_count = 0
    while True:
        next_hop_df = chains_df.selectExpr(
            "code AS reached",
            "reached AS further",
            "hops AS more_hops",
            "ended AS ends",
        )
        extended_df = chains_df.join(next_hop_df, "reached", "left").selectExpr(
            "code",
            "coalesce(further, reached) AS reached",
            "hops + coalesce(more_hops, 0) AS hops",
            "coalesce(ends, true) AS ended",
        )
        chains_df, metrics = materialize_with_metrics(
            extended_df, ended=F.count_if("ended")
        )
        if metrics["ended"] == prev_resolved_count:
            break
        prev_resolved_count = metrics["ended"]
    return chains_df.selectExpr(
        "code",
        "if(ended, reached, NULL) AS current_code",
        "int(if(ended, hops, NULL)) AS hops",
        "NOT ended AS loops",
    )


def _matched_rule() -> Column:
    return F.when(
        F.isnotnull("given"),
        variants.restore_numbers(F.to_json(F.create_map("code", "rule"))),
    )


def _match_by_literal_map(
    codes_df: DataFrame, dictionary: CodeDictionary
) -> tuple[DataFrame, bool]:
    """Look up `_codes` in a literal map, adding the mapped values (`_values`) and matched rules (`_fired`).

    Also returns whether the values are plain labels rather than JSON strings.
    """
    entries_df = dictionary.entries.filter("given IS NOT NULL")
    rules = entries_df.select(
        "code",
        "labels",
        mapped_values_as_json().alias("texts"),
        _matched_rule().alias("fired"),
    ).collect()
    only_labels = all(len(rule.labels) == len(rule.texts) for rule in rules)
    lookup_code = variants.build_constant_lookup(
        {
            rule.code: {
                "values": rule.labels if only_labels else rule.texts,
                "fired": rule.fired,
            }
            for rule in rules
        },
        "struct<values:array<string>,fired:string>",
    )
    mapped_df = codes_df.withColumn(
        "_hits", F.array_compact(F.transform("_codes", lookup_code))
    )
    return (
        mapped_df.withColumns(
            {"_values": F.flatten("_hits.values"), "_fired": F.col("_hits.fired")}
        ),
        only_labels,
    )


def _match_by_join(
    codes_df: DataFrame, dictionary: CodeDictionary
) -> tuple[DataFrame, bool]:
    """Like `_match_by_literal_map`, but explode, join and regroup the codes to support dictionaries of any size."""
    only_labels = dictionary.entries.filter("size(given) > size(labels)").isEmpty()
    values = F.col("labels") if only_labels else mapped_values_as_json()
    passthrough_cols = codes_df.drop("_codes").columns
    exploded_df = codes_df.select(
        *passthrough_cols, F.posexplode_outer("_codes").alias("_position", "code")
    )
    mapped_df = (
        dictionary.attach(
            exploded_df,
            [values.alias("_values"), _matched_rule().alias("_fired")],
            row_id="seq",
        )
        .groupBy(*passthrough_cols)
        .agg(
            concat_in_order("_values", "_position").alias("_values"),
            collect_in_order(
                F.col("_fired"), F.col("_position"), where=F.isnotnull("_fired")
            ).alias("_fired"),
        )
    )
    return mapped_df, only_labels
