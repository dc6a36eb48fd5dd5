"""Jobs that map diagnosis codes and help maintain the code dictionaries."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import materialize
from scoreloom.functions import variants
from scoreloom.jobs.tables import Tables
from scoreloom.models.features import LabelFeatures
from scoreloom.operators.mapping import (
    concat_in_order,
    distinct_labels,
    resolve_replacements,
    mapped_values_as_json,
    json_list,
    translate_rows,
)
from scoreloom.operators.nesting import collect_in_order
from scoreloom.operators.numbering import number_per_key
from scoreloom.operators.skew import join_dimension
from scoreloom.sources.dictionaries import CodeDictionary


def label_encounters(diagnoses: DataFrame, dictionary: CodeDictionary) -> DataFrame:
    """Map each encounter's codes to `labels` (in order, with duplicates) and `indicators` (sorted, deduplicated)."""
    keyed = diagnoses.filter("eid IS NOT NULL")
    labelled = translate_rows(
        keyed, "eid", "line_id", dictionary, {"labels": F.col("labels")}
    )
    return labelled.withColumn("indicators", F.sort_array(F.array_distinct("labels")))


def map_codes_mixed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Map each encounter's codes to a `{"tags": [...]}` document, using rules of any type."""
    tables = Tables(spark, folder)
    tagged = translate_rows(
        _read_keyed_diagnoses(tables),
        "eid",
        "line_id",
        tables.dictionary("mixed"),
        {"tags": mapped_values_as_json()},
    )
    payload = F.concat(F.lit('{"tags":'), json_list(F.col("tags")), F.lit("}"))
    return tagged.select(
        "eid", payload.alias("payload"), F.size("tags").cast("long").alias("tag_count")
    )


def map_codes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Record which code triggered which rule for each encounter, providing lineage for every derived feature."""
    tables = Tables(spark, folder)
    columns = ["rule_json", F.isnotnull("given").alias("fires")]
    matches = (
        tables.dictionary("mixed")
        .attach(_read_keyed_diagnoses(tables), columns, "line_id", "inner")
        .filter("fires")
    )
    return number_per_key(matches, ["eid"], ["line_id"], "hit_no").select(
        "eid", "hit_no", "code", "rule_json"
    )


def map_codes_chained(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each encounter's codes to categories, and the categories to body systems.

    The two dictionaries are joined first, so the diagnoses are joined and shuffled only once.
    """
    tables = Tables(spark, folder)
    categories = F.array_compact(
        F.transform(
            "given", lambda value: variants.text(variants.member(value, "category"))
        )
    )
    code_categories = tables.dictionary("categories").entries.select(
        F.col("code").alias("diagnosis_code"),
        F.posexplode(categories).alias("position", "code"),
    )
    hierarchy = materialize(
        tables.dictionary("systems")
        .attach(code_categories, ["labels"], row_id="diagnosis_code")
        .groupBy("diagnosis_code")
        .agg(
            collect_in_order(F.col("code"), F.col("position")).alias("categories"),
            concat_in_order("labels", "position").alias("systems"),
        )
        .withColumnRenamed("diagnosis_code", "code")
    )
    return (
        join_dimension(
            _read_keyed_diagnoses(tables), hierarchy, ["code"], "left", row_id="line_id"
        )
        .groupBy("eid")
        .agg(
            *(
                concat_in_order(name, "line_id").alias(name)
                for name in ("categories", "systems")
            )
        )
    )


def unmapped_code_report(
    spark: SparkSession, folder: str, dictionary_name: str = "conditions"
) -> DataFrame:
    """Report codes missing from a dictionary, with row and encounter counts and any match after normalization."""
    tables = Tables(spark, folder)
    dictionary = tables.dictionary(dictionary_name)
    diagnoses = tables.read("diagnoses").filter("code IS NOT NULL")
    unmapped = (
        dictionary.attach(diagnoses, [F.lit(True).alias("is_known")], row_id="line_id")
        .filter("is_known IS NULL")
        .groupBy(F.col("code").alias("as_written"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("eid").alias("encounter_count"),
        )
        .withColumn(
            "code",
            F.translate(
                "as_written", string.ascii_lowercase + " .", string.ascii_uppercase
            ),
        )
    )
    suggestions = dictionary.attach(
        unmapped, [F.col("code").alias("likely_code")], row_id="as_written"
    )
    return suggestions.selectExpr(
        "as_written AS code", "row_count", "encounter_count", "likely_code"
    )


def dictionary_change_impact(
    spark: SparkSession,
    folder: str,
    old: str = "conditions",
    new: str = "conditions_next",
) -> DataFrame:
    """Report the encounters whose labels would change under a new dictionary version, with old and new scores."""
    tables = Tables(spark, folder)
    model = tables.model("condition_risk")
    diagnoses = _read_keyed_diagnoses(tables)
    for version, name in (("old", old), ("new", new)):
        diagnoses = tables.dictionary(name).attach(
            diagnoses, [F.col("labels").alias(version)], row_id="line_id"
        )
    return (
        diagnoses.groupBy("eid")
        .agg(distinct_labels("old").alias("old"), distinct_labels("new").alias("new"))
        .filter("old <> new")
        .select(
            "eid",
            F.array_except("new", "old").alias("gained"),
            F.array_except("old", "new").alias("lost"),
            model.score(LabelFeatures("old")).alias("old_score"),
            model.score(LabelFeatures("new")).alias("new_score"),
        )
    )


def resolve_replaced_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the current code for each diagnosis with a retired code, flagging cycles in the replacement chain."""
    tables = Tables(spark, folder)
    replacements = resolve_replacements(tables.dictionary("replaced_by"))
    retired = join_dimension(
        tables.read("diagnoses"), replacements, ["code"], "inner", row_id="line_id"
    )
    return retired.select("line_id", "eid", "code", "current_code", "hops", "loops")


def _read_keyed_diagnoses(tables: Tables) -> DataFrame:
    return tables.read("diagnoses").filter("eid IS NOT NULL")
