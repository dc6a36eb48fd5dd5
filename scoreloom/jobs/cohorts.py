"""Cohort selections and features shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import with_column_no_inline
from scoreloom.functions.text import parse_strict_date
from scoreloom.jobs.tables import Tables
from scoreloom.models.features import Features, LabelFeatures, with_features
from scoreloom.operators.mapping import distinct_labels
from scoreloom.operators.picking import latest_per_key
from scoreloom.operators.skew import find_hot_keys, salted_join
from scoreloom.sources.dictionaries import CodeDictionary

HAS_PERSON = "person_id IS NOT NULL AND person_id <> ''"


def get_latest_encounters(tables: Tables) -> DataFrame:
    """Deduplicate encounters by `eid`, keeping the row with the highest `line_id`."""
    return latest_per_key(
        tables.read("encounters").filter("eid IS NOT NULL"), ["eid"], ["line_id"]
    )


def get_dated_encounters(tables: Tables) -> DataFrame:
    """Return deduplicated encounters with a valid admission date, parsed into `admitted`."""
    return (
        get_latest_encounters(tables)
        .withColumn("admitted", parse_strict_date(F.col("admit_date")))
        .dropna(subset="admitted")
    )


def get_encounter_labels(
    diagnoses_df: DataFrame, dictionary: CodeDictionary
) -> DataFrame:
    """Map diagnosis codes to sorted, distinct `labels`, returning one row per encounter with diagnoses."""
    mapped_df = dictionary.attach(
        diagnoses_df.filter("eid IS NOT NULL"), ["labels"], row_id="line_id"
    )
    return mapped_df.groupBy("eid").agg(distinct_labels().alias("labels"))


def get_condition_labels(tables: Tables) -> DataFrame:
    """Return the condition labels for each encounter.

    Encounters without diagnoses are omitted. Those with only unmapped codes get an empty array.
    """
    return get_encounter_labels(
        tables.read("diagnoses"), tables.dictionary("conditions")
    )


def condition_risk(tables: Tables) -> DataFrame:
    """Return each encounter's condition labels with the condition model's linear predictor `z` and `score`."""
    model = tables.model("condition_risk")
    predictions_df = get_condition_labels(tables).withColumn(
        "z", model.predictor(LabelFeatures("labels"))
    )
    return predictions_df.withColumn("score", model.response(F.col("z")))


def get_stays_with_outcomes(tables: Tables) -> DataFrame:
    """Return deduplicated encounters that have diagnoses and a known outcome, with their condition risk."""
    return (
        get_latest_encounters(tables)
        .join(condition_risk(tables), "eid")
        .join(get_mortality_outcomes(tables), "eid")
    )


def aggregate_labels(stays_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate stays into `stay_count`, `coded_count` (stays with non-null labels) and distinct `labels` per group.

    Labels are exploded before aggregation, so memory per group is bounded by the number of labels in the dictionary.
    """
    is_first = F.expr("coalesce(pos, 0) = 0")
    return (
        stays_df.select(
            *group_keys,
            F.isnotnull("labels").alias("is_coded"),
            F.posexplode_outer("labels").alias("pos", "label"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_first).alias("stay_count"),
            F.count_if(is_first & F.col("is_coded")).alias("coded_count"),
            F.sort_array(F.collect_set("label")).alias("labels"),
        )
    )


def get_mortality_outcomes(tables: Tables) -> DataFrame:
    """Return `eid` and `died` for encounters with a known mortality outcome in the registry."""
    return tables.read("outcomes").filter("died IS NOT NULL").select("eid", "died")


def load_assessment_features(tables: Tables) -> tuple[DataFrame, Features]:
    """Load all assessments and parse their features once for reuse across models."""
    return with_features(tables.read("feature_records"), "features")


def compute_mortality_scores(tables: Tables) -> DataFrame:
    """Add the mortality model's linear predictor `z` and `score`, dropping assessments that cannot be scored."""
    model = tables.model("mortality")
    assessments_df, features = load_assessment_features(tables)
    predictions_df = (
        with_column_no_inline(assessments_df, "z", model.predictor(features))
        .drop(features.column)
        .dropna(subset="z")
    )
    return predictions_df.withColumn("score", model.response(F.col("z")))


def join_mortality_outcomes(
    assessments_df: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add `died` to assessment-level rows, using a salted join because assessments can be skewed on `eid`."""
    hot_keys = find_hot_keys(tables.read("feature_records"), ["eid"])
    return salted_join(
        assessments_df,
        get_mortality_outcomes(tables),
        ["eid"],
        how,
        left_id="feature_id",
        left_hot=hot_keys,
    )
