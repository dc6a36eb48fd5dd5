"""Jobs that fit models on the outcome registry and save them in the format expected by a score step.

Saved models are never overwritten, so each fit needs its own output folder.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import create_local_df, materialize
from scoreloom.jobs.cohorts import (
    get_condition_labels,
    get_stays_with_outcomes,
    get_mortality_outcomes,
    compute_mortality_scores,
    join_mortality_outcomes,
)
from scoreloom.jobs.tables import Tables
from scoreloom.models.evaluation import evaluate_discrimination
from scoreloom.models.features import LabelFeatures
from scoreloom.models.fitting import (
    LOG_LOSS,
    SQUARED_ERROR,
    Candidate,
    TrainingSet,
    recalibrate,
)
from scoreloom.models.regression import INTERCEPT, RegressionModel, exponential
from scoreloom.models.trained import train_forest
from scoreloom.session import new_output_path
from scoreloom.sinks.outputs import write_table

logger = logging.getLogger(__name__)

NUM_FOLDS = 5

MODEL_FILE = "model.json"
REPORT_FILE = "report.json"


def fit_logistic_model(
    spark: SparkSession, folder: str, output: str | None = None, penalty: float = 0.0005
) -> DataFrame:
    """Fit a mortality model on encounter conditions. No model is fitted unless both outcome classes are present."""
    training_set = TrainingSet.of(_build_mortality_training_data(Tables(spark, folder)))
    if not training_set.has_both_outcomes():
        return _build_coefficient_table(spark, training_set, {})
    (fit,) = training_set.fit(LOG_LOSS, [Candidate(penalty)])
    _save_model(spark, output, "Logistic regression", fit.coefficients)
    return _build_coefficient_table(spark, training_set, fit.coefficients)


def fit_log_cost_model(
    spark: SparkSession, folder: str, output: str | None = None, penalty: float = 0.001
) -> DataFrame:
    """Fit a log-cost regression model on encounter conditions.

    Predictions transformed back to the cost scale are biased low. The correction factor compensates for this: it
    is the mean ratio of observed to fitted cost (Duan's smearing estimate).
    """
    tables = Tables(spark, folder)
    costs_df = tables.read("outcomes").filter(
        "total_cost > 0 AND total_cost < double('inf')"
    )
    examples_df = materialize(
        get_condition_labels(tables)
        .join(costs_df, "eid")
        .select("labels", F.ln("total_cost").alias("response"))
    )
    training_set = TrainingSet.of(examples_df)
    coefficients, factor = {}, None
    if training_set.totals().examples:
        coefficients = training_set.fit(SQUARED_ERROR, [Candidate(penalty)])[
            0
        ].coefficients
        residual = F.col("response") - RegressionModel(coefficients).predictor(
            LabelFeatures("labels")
        )
        factor = examples_df.agg(F.avg(F.exp(residual))).first()[0]
        _save_model(
            spark,
            output,
            "Log-linear regression",
            RegressionModel(coefficients, exponential, factor).parameters(),
        )
    return _build_coefficient_table(spark, training_set, coefficients).withColumn(
        "correction_factor", F.lit(factor).cast("double")
    )


def recalibrate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate the condition model with a separate intercept and slope for each care unit."""
    units_df = recalibrate(
        get_stays_with_outcomes(Tables(spark, folder)),
        "group_code",
        predictor="z",
        outcome="died",
    )
    return units_df.withColumnsRenamed(
        {"example_count": "stay_count", "event_count": "death_count"}
    )


def cross_validate_penalty(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    penalty_powers: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Cross-validate the condition mortality model for each penalty 10^-power and report the best one."""
    examples_df = _build_mortality_training_data(Tables(spark, folder)).withColumn(
        "fold", F.pmod("eid", F.lit(NUM_FOLDS))
    )
    training_set = TrainingSet.of(examples_df)
    trials = [(power, fold) for power in penalty_powers for fold in training_set.folds]
    valid_trials = [
        (power, fold)
        for power, fold in trials
        if training_set.has_both_outcomes(without_fold=fold)
    ]
    fits = training_set.fit(
        LOG_LOSS, [Candidate(10.0**-power, fold) for power, fold in valid_trials]
    )
    losses = {
        trial: fit.held_out_loss / training_set.folds[trial[1]].examples
        for trial, fit in zip(valid_trials, fits)
    }

    mean_losses = {
        power: fmean(loss for trial, loss in losses.items() if trial[0] == power)
        for power, _ in valid_trials
    }
    best_power = min(mean_losses, key=mean_losses.get, default=None)
    _write_report(
        spark,
        output,
        {"best_penalty_power": best_power, "mean_log_loss_by_power": mean_losses},
    )
    rows = [
        (power, fold, training_set.folds[fold].examples, losses.get((power, fold)))
        for power, fold in trials
    ]
    return create_local_df(
        spark, rows, "penalty_power int, fold int, test_count bigint, log_loss double"
    )


def fit_challenger_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a random forest on the measurements and score a holdout set with both it and the fixed model.

    One fifth of the encounters are held out from training, and the ROC AUC of both models is reported. If the
    training split is empty, no forest is trained and the challenger score defaults to 0.5.
    """
    tables = Tables(spark, folder)
    output = output or new_output_path(spark, "challenger")
    labeled_df = join_mortality_outcomes(compute_mortality_scores(tables), tables)
    examples_df = materialize(
        labeled_df.selectExpr(
            "feature_id",
            "died",
            "score AS fixed_score",
            "features AS data",
            f"eid % {NUM_FOLDS} = 0 AS held_out",
        )
    )
    if examples_df.filter("NOT held_out").isEmpty():
        return examples_df.selectExpr(
            "feature_id", "died", "fixed_score", "0.5D AS challenger_score"
        )
    forest = train_forest(
        examples_df.filter("NOT held_out"),
        "data",
        "died",
        files.resolve_path(output, "forest"),
    )
    _save_model(spark, output, "Spark ML classifier", forest.parameters())

    scored_df = forest.evaluate(examples_df.filter("held_out"))
    held_out_df = write_table(
        scored_df.selectExpr(
            "feature_id", "died", "fixed_score", "score AS challenger_score"
        ),
        files.resolve_path(output, "held_out"),
    )
    unpivoted_df = held_out_df.unpivot(
        "died", ["fixed_score", "challenger_score"], "model", "score"
    ).withColumn("risk", F.col("score"))
    _write_report(
        spark,
        output,
        {
            f"{row.model}_auc": row.auc
            for row in evaluate_discrimination(
                unpivoted_df, "model", "risk", "died"
            ).collect()
        },
    )
    return held_out_df


def _build_mortality_training_data(tables: Tables) -> DataFrame:
    return (
        get_condition_labels(tables)
        .join(get_mortality_outcomes(tables), "eid")
        .withColumnRenamed("died", "response")
    )


def _build_coefficient_table(
    spark: SparkSession, training_set: TrainingSet, coefficients: Mapping[str, float]
) -> DataFrame:
    counts = {**training_set.label_counts, INTERCEPT: training_set.totals().examples}
    rows = [
        (term, counts[term], coefficient) for term, coefficient in coefficients.items()
    ]
    return create_local_df(
        spark, rows, "term string, stay_count bigint, coefficient double"
    )


def _save_model(
    spark: SparkSession,
    output: str | None,
    model_name: str,
    parameters: Mapping[str, Any],
) -> None:
    text = json.dumps(
        {"model_name": model_name, "model_parameters": parameters},
        indent=4,
        sort_keys=True,
    )
    files.write_text(
        spark,
        files.resolve_path(output or new_output_path(spark, "model"), MODEL_FILE),
        text,
    )


def _write_report(
    spark: SparkSession, output: str | None, metrics: Mapping[str, Any]
) -> None:
    logger.info("Findings: %s", metrics)
    text = json.dumps(metrics, indent=4, sort_keys=True)
    files.write_text(
        spark,
        files.resolve_path(output or new_output_path(spark, "report"), REPORT_FILE),
        text,
    )
