"""Jobs that score encounters and persons using conditions derived from their diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.functions.text import coalesce_to_empty_array
from scoreloom.jobs.cohorts import (
    HAS_PERSON,
    get_condition_labels,
    condition_risk,
    get_latest_encounters,
    get_dated_encounters,
    get_encounter_labels,
    aggregate_labels,
)
from scoreloom.jobs.site_plugins import site_plugins
from scoreloom.jobs.tables import Tables
from scoreloom.models.evaluation import risk_order
from scoreloom.models.features import LabelFeatures
from scoreloom.models.regression import RegressionModel
from scoreloom.operators.mapping import distinct_labels
from scoreloom.operators.picking import top_per_key
from scoreloom.operators.reshaping import indicators
from scoreloom.operators.scoring import score
from scoreloom.operators.skew import find_hot_keys, salted_join
from scoreloom.records import to_keyed_records
from scoreloom.sinks.keyed_table import BATCH_COLUMN, KeyedTable
from scoreloom.sources.dictionaries import CodeDictionary


def score_custom_model(
    spark: SparkSession, folder: str, model_name: str = "condition_points"
) -> DataFrame:
    """Score each encounter with the hospital's custom points index, counting the most severe condition per organ."""
    tables = Tables(spark, folder)
    indicators_df = to_keyed_records(
        get_condition_labels(tables), "eid", "eid"
    ).withColumn("data", indicators(F.col("data.labels")))
    scored_df = score(
        indicators_df, tables.model(model_name, site_plugins()), model_name
    )
    return scored_df.selectExpr("seq AS eid", "data.score", "meta.counted")


def score_present_on_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Score each encounter on all diagnoses and on those present on admission (POA), and list acquired conditions."""
    tables = Tables(spark, folder)
    model = tables.model("condition_risk")
    is_poa = F.col("poa") == "1"
    return (
        tables.dictionary("conditions")
        .attach(
            tables.read("diagnoses").filter("eid IS NOT NULL"),
            ["labels"],
            row_id="line_id",
        )
        .groupBy("eid")
        .agg(
            distinct_labels().alias("all_labels"),
            F.when(
                F.bool_or(is_poa), distinct_labels(F.when(is_poa, F.col("labels")))
            ).alias("admitted_with"),
        )
        .select(
            "eid",
            model.score(LabelFeatures("all_labels")).alias("full_score"),
            model.score(LabelFeatures("admitted_with")).alias("admission_score"),
            F.array_except(
                "all_labels", coalesce_to_empty_array(F.col("admitted_with"))
            ).alias("acquired"),
        )
    )


def score_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Score each person on conditions across all their stays. Persons without diagnoses get a null score."""
    tables = Tables(spark, folder)
    stays_df = (
        get_latest_encounters(tables)
        .filter(HAS_PERSON)
        .join(get_condition_labels(tables), "eid", "left")
    )
    persons_df = aggregate_labels(stays_df, ["person_id"]).withColumn(
        "labels", F.expr("if(coded_count > 0, labels, NULL)")
    )
    person_score = tables.model("condition_risk").score(LabelFeatures("labels"))
    return persons_df.select(
        "person_id", "stay_count", "labels", person_score.alias("score")
    )


def lookback_indicators(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    """Return, for each encounter, the count and conditions of the person's stays in the preceding `days` days.

    Stays are pre-aggregated by person and day. This limits each window partition to one row per calendar day
    and avoids a self-join on stays.
    """
    tables = Tables(spark, folder)
    stays_df = (
        get_dated_encounters(tables)
        .filter(HAS_PERSON)
        .select("eid", "person_id", F.unix_date("admitted").alias("day"))
    )
    lookback_window = (
        Window.partitionBy("person_id").orderBy("day").rangeBetween(-days, -1)
    )
    history_df = aggregate_labels(
        stays_df.join(get_condition_labels(tables), "eid", "left"), ["person_id", "day"]
    ).select(
        "person_id",
        "day",
        F.coalesce(F.sum("stay_count").over(lookback_window), F.lit(0)).alias(
            "earlier_stays"
        ),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("labels").over(lookback_window)))
        ).alias("earlier_labels"),
    )
    hot_keys = find_hot_keys(tables.read("encounters"), ["person_id"])
    joined_df = salted_join(
        stays_df,
        history_df,
        ["person_id", "day"],
        "inner",
        left_id="eid",
        left_hot=hot_keys,
    )
    return joined_df.select("eid", "earlier_stays", "earlier_labels")


def high_risk_worklist(
    spark: SparkSession, folder: str, top_n: int = 20, max_reasons: int = 3
) -> DataFrame:
    """List the highest-risk encounters per care unit, with the conditions that contribute most to their risk."""
    tables = Tables(spark, folder)
    stays_df = (
        get_latest_encounters(tables)
        .join(condition_risk(tables), "eid")
        .withColumn("risk", risk_order(F.col("z")))
    )
    worklist_df = top_per_key(
        stays_df, ["group_code"], [F.desc("risk"), "eid"], top_n, "risk_rank"
    )
    terms = RegressionModel(tables.model("condition_risk").weights).included_terms(
        LabelFeatures("labels")
    )
    reasons = F.slice(
        F.filter(terms, lambda term: term["value"] > 0)["term"], 1, max_reasons
    )
    return worklist_df.select(
        "eid", "group_code", "risk_rank", "score", reasons.alias("reasons")
    )


def apply_diagnosis_delivery(
    batch_df: DataFrame, dictionary: CodeDictionary, model: RegressionModel, path: str
) -> DataFrame:
    """Incrementally rescore the encounters in a diagnosis batch and upsert them into the score table at `path`.

    New labels are merged with the stored labels, so earlier diagnoses are not reread. Files are clustered by key
    range, so those outside the batch's range can be skipped. Returns the full table, with `change_kind` indicating
    how this batch affected each row.
    """
    schema = "eid bigint, labels array<string>, score double, change_kind string"
    table = KeyedTable(batch_df.sparkSession, path, schema, ["eid"])
    existing_df = table.read(only=batch_df).selectExpr("eid", "labels AS stored")
    change_kind_sql = "CASE WHEN stored IS NULL THEN 'inserted' WHEN stored = labels THEN 'unchanged' ELSE 'updated' END"
    table.upsert(
        get_encounter_labels(batch_df, dictionary)
        .join(existing_df, "eid", "left")
        .withColumn(
            "labels",
            F.sort_array(
                F.array_union("labels", coalesce_to_empty_array(F.col("stored")))
            ),
        )
        .withColumn("change_kind", F.expr(change_kind_sql))
        .filter("change_kind <> 'unchanged'")
        .select(
            "eid",
            "labels",
            model.score(LabelFeatures("labels")).alias("score"),
            "change_kind",
        )
        .orderBy("eid")
    )
    batch_change_kind = F.when(
        F.col(BATCH_COLUMN) == table.last_batch_no(), F.col("change_kind")
    ).otherwise("unchanged")
    return table.read_with_batch_no().select(
        "eid", "labels", "score", batch_change_kind.alias("change_kind")
    )
