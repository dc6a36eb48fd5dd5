"""Jobs that evaluate models against outcomes and monitor score and coding drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.frames import (
    with_column_no_inline,
    create_local_df,
    materialize_with_metrics,
)
from scoreloom.functions import variants
from scoreloom.functions.text import format_year_month
from scoreloom.jobs.cohorts import (
    HAS_PERSON,
    load_assessment_features,
    get_condition_labels,
    get_dated_encounters,
    get_stays_with_outcomes,
    compute_mortality_scores,
    join_mortality_outcomes,
)
from scoreloom.jobs.tables import Tables
from scoreloom.models.evaluation import (
    evaluate_calibration,
    evaluate_discrimination,
    evaluate_drift,
    risk_order,
)
from scoreloom.models.regression import RegressionModel, logistic
from scoreloom.operators.picking import top_per_key

CURRENT_MODEL = "mortality"
CANDIDATE_MODEL = "mortality_next"

RISK_BANDS = ("low", "medium", "high")
MEDIUM_RISK, HIGH_RISK = 0.05, 0.2

DRIFT_BIN_EDGES = (0.01, 0.02, 0.05, 0.1, 0.2)
ALERT_PERCENTILES = (50, 90, 95, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def assign_risk_band(score: Column) -> Column:
    """Map a score to one of `RISK_BANDS`."""
    return (
        F.when(score < MEDIUM_RISK, "low")
        .when(score < HIGH_RISK, "medium")
        .otherwise("high")
    )


def observed_expected_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed-to-expected mortality ratio per care unit, risk-adjusted for patient conditions."""
    return (
        get_stays_with_outcomes(Tables(spark, folder))
        .groupBy("group_code")
        .agg(
            F.count("*").alias("stay_count"),
            F.count_if("died").alias("observed"),
            F.sum("score").alias("expected"),
        )
        .withColumn("ratio", F.try_divide("observed", "expected"))
    )


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed mortality by risk decile."""
    tables = Tables(spark, folder)
    labelled_df = join_mortality_outcomes(
        compute_mortality_scores(tables), tables
    ).withColumn("risk", risk_order(F.col("z")))
    return evaluate_calibration(
        labelled_df, ["risk", "feature_id"], "died", groups=10, name="decile"
    )


def model_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AUC and Brier score of the current and candidate mortality models."""
    tables = Tables(spark, folder)
    labelled_df = (
        join_mortality_outcomes(
            _compute_current_and_candidate_predictors(tables), tables
        )
        .unpivot("died", [CURRENT_MODEL, CANDIDATE_MODEL], "model_name", "z")
        .dropna(subset="z")
        .withColumns({"risk": risk_order(F.col("z")), "score": logistic(F.col("z"))})
    )
    return evaluate_discrimination(
        labelled_df, "model_name", "risk", "died"
    ).withColumnRenamed("event_count", "death_count")


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a risk band reclassification table from the current to the candidate model, with death counts."""
    tables = Tables(spark, folder)
    scored_df = _compute_current_and_candidate_predictors(tables).dropna(
        subset=[CURRENT_MODEL, CANDIDATE_MODEL]
    )
    return (
        join_mortality_outcomes(scored_df, tables, "left")
        .withColumns(
            {
                "old": logistic(F.col(CURRENT_MODEL)),
                "new": logistic(F.col(CANDIDATE_MODEL)),
            }
        )
        .groupBy(
            assign_risk_band(F.col("old")).alias("old_band"),
            assign_risk_band(F.col("new")).alias("new_band"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count("died").alias("labelled_count"),
            F.count_if("died").alias("death_count"),
            F.avg("old").alias("mean_old"),
            F.avg("new").alias("mean_new"),
        )
    )


def term_contribution_summary(
    spark: SparkSession, folder: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Report each term's frequency, mean absolute contribution and count as the top positive contributor."""
    tables = Tables(spark, folder)
    model = RegressionModel(tables.model(model_name).weights)
    assessments_df, features = load_assessment_features(tables)
    # Append a null sentinel to every array so that the null group counts the assessments.
    entries = F.array_append(
        model.included_terms(features),
        F.lit(None).cast("struct<term:string,value:double>"),
    )
    term_stats_df, metrics = materialize_with_metrics(
        assessments_df.filter(model.can_score(features))
        .select(F.posexplode(entries).alias("position", "entry"))
        .groupBy("entry.term")
        .agg(
            F.expr("count(*) AS present_count"),
            F.expr("avg(abs(entry.value)) AS mean_abs_contribution"),
            F.expr("count_if(position = 0 AND entry.value > 0) AS lead_count"),
        ),
        assessments=F.expr("coalesce(sum(if(term IS NULL, present_count, 0)), 0)"),
    )
    absent_count = (metrics["assessments"] - F.col("present_count")).alias(
        "absent_count"
    )
    return (
        create_local_df(spark, [(term,) for term in model.weights], "term string")
        .join(term_stats_df, "term", "left")
        .fillna(0, ["present_count", "lead_count"])
        .select(
            "term", "present_count", absent_count, "mean_abs_contribution", "lead_count"
        )
    )


def score_drift_by_month(
    spark: SparkSession, folder: str, baseline_cutoff: str = "2023-01"
) -> DataFrame:
    """Measure monthly mortality score drift against a baseline of all months before `baseline_cutoff`."""
    scored_df = _get_monthly_scores(Tables(spark, folder), "recorded_month")
    return evaluate_drift(
        scored_df,
        "recorded_month",
        F.col("recorded_month") < baseline_cutoff,
        DRIFT_BIN_EDGES,
    )


def indicator_prevalence_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each condition's prevalence among coded stays per admission month, to detect coding changes."""
    tables = Tables(spark, folder)
    # Every coded stay also counts under the null label, which gives the month's total.
    labels_and_total = F.array_append("labels", F.lit(None).cast("string"))
    return (
        get_dated_encounters(tables)
        .join(get_condition_labels(tables), "eid")
        .select(format_year_month(F.col("admitted")).alias("admit_month"), "labels")
        .select("admit_month", F.explode(labels_and_total).alias("label"))
        .groupBy("admit_month", "label")
        .agg(F.count("*").alias("stay_count"))
        .withColumn(
            "coded_count", F.max("stay_count").over(Window.partitionBy("admit_month"))
        )
        .dropna(subset="label")
        .withColumn("prevalence", F.expr("stay_count / coded_count"))
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the mortality score per month and overall, to set alert thresholds."""
    quantile_levels = [pct / 100 for pct in ALERT_PERCENTILES]
    return (
        _get_monthly_scores(Tables(spark, folder), "month")
        .select(F.explode(F.array("month", F.lit("all"))).alias("period"), "score")
        .groupBy("period")
        .agg(
            F.count("*").alias("record_count"),
            F.percentile_approx("score", quantile_levels, _QUANTILE_ACCURACY).alias(
                "threshold"
            ),
        )
        .select(
            "period",
            "record_count",
            F.inline(
                F.arrays_zip(F.lit(list(ALERT_PERCENTILES)).alias("pct"), "threshold")
            ),
        )
        .select("period", "pct", "record_count", "threshold")
    )


def approx_persons_per_label(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct person count for each condition, per admission year and overall."""
    tables = Tables(spark, folder)
    return (
        get_dated_encounters(tables)
        .filter(HAS_PERSON)
        .join(get_condition_labels(tables), "eid")
        .select(
            F.explode("labels").alias("label"),
            F.substring("admit_date", 1, 4).alias("year"),
            "person_id",
        )
        .groupBy("label", "year")
        .agg(
            F.count("*").alias("stays"),
            F.hll_sketch_agg("person_id", _SKETCH_BITS).alias("persons"),
        )
        .withColumn("period", F.explode(F.array("year", F.lit("all"))))
        .groupBy("label", "period")
        .agg(
            F.sum("stays").alias("stay_count"),
            F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("person_estimate"),
        )
    )


def sample_scores_for_review(
    spark: SparkSession, folder: str, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` scored assessments per risk band for clinical review, with sampling weights.

    Rows are selected by a hash of the id, so the sample is deterministic regardless of partitioning.
    """
    scored_df = compute_mortality_scores(Tables(spark, folder))
    banded_df, band_counts = materialize_with_metrics(
        scored_df.select(
            "feature_id", assign_risk_band(F.col("score")).alias("band"), "score"
        ),
        **{band: F.count_if(F.col("band") == band) for band in RISK_BANDS},
    )
    weights = variants.literal(
        {band: max(count / sample_size, 1.0) for band, count in band_counts.items()},
        "map<string,double>",
    )
    sample_df = top_per_key(
        banded_df,
        ["band"],
        [F.xxhash64("feature_id", F.lit(seed)), "feature_id"],
        sample_size,
        "draw",
    )
    return sample_df.select(
        "feature_id", "band", "score", weights[F.col("band")].alias("weight")
    )


def _compute_current_and_candidate_predictors(tables: Tables) -> DataFrame:
    """Return each assessment's current and candidate linear predictors, in columns named after the models."""
    models = {name: tables.model(name) for name in (CURRENT_MODEL, CANDIDATE_MODEL)}
    assessments_df, features = load_assessment_features(tables)
    predictors = F.struct(
        *(model.predictor(features).alias(name) for name, model in models.items())
    )
    return with_column_no_inline(assessments_df, "predictors", predictors).select(
        "feature_id", "eid", "predictors.*"
    )


def _get_monthly_scores(tables: Tables, month_col: str) -> DataFrame:
    return (
        compute_mortality_scores(tables)
        .dropna(subset="recorded_at")
        .withColumn(month_col, format_year_month(F.col("recorded_at")))
    )
