"""Jobs that score assessment measurements and explain the scores."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import create_local_df
from scoreloom.functions.payloads import Payload
from scoreloom.functions.text import coalesce_to_empty_array
from scoreloom.jobs.cohorts import load_assessment_features, get_condition_labels
from scoreloom.jobs.site_plugins import site_plugins
from scoreloom.jobs.tables import Tables
from scoreloom.models.features import (
    Features,
    SparseFeatures,
    densify_features,
    with_features,
)
from scoreloom.models.pmml import PmmlModel, UnsupportedPmmlError, text_values
from scoreloom.models.remote import SCORED, RemoteModel
from scoreloom.operators.reshaping import indicators
from scoreloom.operators.scoring import MODEL_NAME_KEY, try_score
from scoreloom.operators.skew import lookup_join
from scoreloom.records import empty_meta
from scoreloom.session import new_output_path
from scoreloom.sinks.outputs import write_partitions, write_table

logger = logging.getLogger(__name__)

PANEL_MODELS = (
    "mortality",
    "mortality_next",
    "stay_days",
    "care_load",
    "cost",
    "visits",
)

# Baseline mean and standard deviation of each vital sign, and the correlation shared by all pairs.
BASELINE_VITALS = {
    "fever": (0, 1),
    "oxygen_gap": (3, 2),
    "pressure_drop": (0, 15),
    "pulse_excess": (10, 15),
}
VITALS_CORRELATION = 0.3


def score_assessments(
    spark: SparkSession, folder: str, model_name: str, output: str | None = None
) -> DataFrame:
    """Score every assessment with a stored model, returning null for those that cannot be scored.

    Scores are written to `scores`, tagged with the model name. Assessments that cannot be scored are written to
    `quarantine` with the failure reason.
    """
    tables = Tables(spark, folder)
    output = output or new_output_path(spark, "assessment-scores")
    results = try_score(
        _to_records(tables.read("feature_records")),
        tables.model(model_name),
        model_name,
    )
    tagged = results.selectExpr(
        "seq AS feature_id", "*", f"meta.`{MODEL_NAME_KEY}` AS model_name"
    )
    columns = [
        "feature_id",
        "eid",
        "model_name",
        "data.score",
        "problem",
        "rejected_payload",
    ]
    scores = write_table(tagged.select(*columns), files.resolve_path(output, "scores"))
    write_table(
        scores.filter("problem IS NOT NULL").drop("score"),
        files.resolve_path(output, "quarantine"),
    )
    return scores.select("feature_id", "eid", "score")


def score_linear(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the length of stay with a linear model."""
    return score_assessments(spark, folder, "stay_days", output)


def score_logistic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of death with a logistic model."""
    return score_assessments(spark, folder, "mortality", output)


def score_log_linear(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the number of subsequent visits with a log-linear model."""
    return score_assessments(spark, folder, "visits", output)


def score_log_linear_corrected(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the cost with a log-linear model, applying a correction factor for retransformation bias."""
    return score_assessments(spark, folder, "cost", output)


def explain_included_terms(
    spark: SparkSession, folder: str, model_name: str = "mortality"
) -> DataFrame:
    """For each score, list the contributions of the model terms present in the assessment, largest first."""
    tables = Tables(spark, folder)
    model = tables.model(model_name)
    df, features = load_assessment_features(tables)
    return _explode_terms(
        df.filter(model.can_score(features)),
        model.included_terms(features),
        "contribution",
    )


def explain_absent_terms(
    spark: SparkSession, folder: str, model_name: str = "mortality"
) -> DataFrame:
    """For each score, list the model terms missing from the assessment, largest coefficient first."""
    tables = Tables(spark, folder)
    model = tables.model(model_name)
    df, features = load_assessment_features(tables)
    return _explode_terms(
        df.filter(model.can_score(features)),
        model.absent_terms(features),
        "coefficient",
    )


def score_model_panel(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model_names: Sequence[str] = PANEL_MODELS,
) -> DataFrame:
    """Score every assessment with multiple models in one pass, and write a table partitioned by model."""
    tables = Tables(spark, folder)
    models = {name: tables.model(name) for name in model_names}
    df, features = load_assessment_features(tables)
    scores = _unpivot_scores(
        df, {name: model.score(features) for name, model in models.items()}
    )
    return write_partitions(
        scores,
        files.resolve_path(output or new_output_path(spark, "panel"), "scores"),
        ["model_name"],
    )


def score_stacked_models(spark: SparkSession, folder: str) -> DataFrame:
    """Use each assessment's mortality and length-of-stay scores as features for the escalation model."""
    tables = Tables(spark, folder)
    base_models = {name: tables.model(name) for name in ("mortality", "stay_days")}
    df, features = load_assessment_features(tables)
    scored = df.withColumns(
        {name: model.score(features) for name, model in base_models.items()}
    )
    stacked, scores = with_features(
        scored.withColumn("scores", F.struct(*base_models)),
        "scores",
        base_models,
        into="_scores",
    )
    escalation = F.when(
        F.isnotnull("mortality") & F.isnotnull("stay_days"),
        tables.model("escalation").score(scores),
    )
    return stacked.select(
        "feature_id", "eid", *base_models, escalation.alias("escalation")
    )


def score_combined_features(spark: SparkSession, folder: str) -> DataFrame:
    """Score each assessment on its measurements plus indicator features for its encounter's conditions."""
    tables = Tables(spark, folder)
    model = tables.model("combined_risk")
    joined = lookup_join(
        tables.read("feature_records"),
        get_condition_labels(tables),
        ["eid"],
        "left",
        row_id="feature_id",
    )
    df, measurements = with_features(
        joined.withColumn("labels", coalesce_to_empty_array(F.col("labels"))),
        "features",
    )
    non_label_entries = F.filter(
        measurements.entries(), lambda entry: ~F.array_contains("labels", entry["key"])
    )
    combined = df.withColumn(
        "combined",
        F.map_concat(
            F.map_from_entries(non_label_entries), indicators(F.col("labels"))
        ),
    )
    score = model.score(SparseFeatures("combined"))
    return combined.select(
        "feature_id", "eid", F.size("labels").alias("label_count"), score.alias("score")
    )


def score_pmml_regression(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score every assessment with the stored plain regression PMML models, and report the rest as unsupported.

    Features are used as is, ignoring any valid-value constraints in the PMML document.
    """

    def parse_plain_regression(document: str) -> PmmlModel:
        if not (model := PmmlModel(document, validate=False)).is_plain_regression:
            raise UnsupportedPmmlError(f"this {model.kind} is no plain regression")
        return model

    tables = Tables(spark, folder)
    models = _load_pmml_models(
        spark, output, {"scoring_models": tables.stored_pmml()}, parse_plain_regression
    )
    df, features = _prepare_pmml_inputs(tables, models.values())
    return _unpivot_scores(
        df,
        {name: model.score(features, "texts") for (_, name), model in models.items()},
    )


def score_pmml_any_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score every assessment with all stored and uploaded PMML documents, and report invalid or unsupported ones.

    `source` is the table the document came from. Classifiers also return the predicted class as `label`.
    """
    tables = Tables(spark, folder)
    documents = {
        "scoring_models": tables.stored_pmml(),
        "pmml_documents": tables.uploaded_pmml(),
    }
    models = _load_pmml_models(spark, output, documents, PmmlModel)
    df, features = _prepare_pmml_inputs(tables, models.values())
    candidate_cols = {key: f"best_{index}" for index, key in enumerate(models)}
    df = df.select(
        "*",
        *(
            model.best_candidate(features, "texts").alias(candidate_cols[key])
            for key, model in models.items()
        ),
    )
    structs = [
        F.struct(*map(F.lit, key), model.prediction_of(F.col(candidate_cols[key])))
        for key, model in models.items()
    ]
    predictions = F.array(*structs).cast(
        "array<struct<source:string,model_name:string,own:struct<score:double,label:string>>>"
    )
    return df.select("feature_id", F.inline(predictions)).select(
        "source", "model_name", "feature_id", "own.*"
    )


def score_unusual_vitals(
    spark: SparkSession,
    folder: str,
    baselines: Mapping[str, tuple] = BASELINE_VITALS,
    correlation: float = VITALS_CORRELATION,
) -> DataFrame:
    """Compute a multivariate anomaly score for each assessment's vital signs.

    Use it to detect faulty devices before relying on a risk score. `farthest` is the vital sign that deviates most
    from its baseline. Both `farthest` and `score` are null if any vital sign is non-numeric.
    """
    correlations = [
        [1 if row == col else correlation for col in baselines] for row in baselines
    ]
    model = site_plugins().models.get("Unusualness")(
        {"usual": baselines, "correlations": correlations}
    )
    scored = try_score(
        _to_records(Tables(spark, folder).read("feature_records")), model, "Unusualness"
    )
    return scored.selectExpr("seq AS feature_id", "eid", "data.score", "meta.farthest")


def score_by_service(
    assessments: DataFrame, model: RemoteModel, base_path: str
) -> DataFrame:
    """Score assessments with a remote service, checkpointing responses under `base_path` so a restart can resume.

    Assessments that are rejected or get no response are written to `quarantine` with the failure reason.
    """
    responses = model.ask_once(
        _to_records(assessments), files.resolve_path(base_path, "replies")
    ).selectExpr(
        "seq AS feature_id",
        "eid",
        "status",
        "try_cast(score AS double) AS score",
        "data AS features",
        "problem",
    )
    write_table(
        responses.filter(F.col("status") != SCORED).drop("score"),
        files.resolve_path(base_path, "quarantine"),
    )
    return responses.drop("features", "problem")


def _to_records(assessments: DataFrame) -> DataFrame:
    records = assessments.selectExpr(
        "string(eid) AS common_id", "features AS data", "feature_id AS seq", "eid"
    )
    return records.withColumn("meta", empty_meta())


def _explode_terms(assessments: DataFrame, terms: Column, value_name: str) -> DataFrame:
    exploded = assessments.select(
        "feature_id", F.posexplode(terms).alias("position", "entry")
    )
    return exploded.selectExpr(
        "feature_id",
        "entry.term",
        "position + 1 AS term_no",
        f"entry.value AS {value_name}",
    )


def _unpivot_scores(assessments: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("model_name"), score.alias("score"))
        for name, score in scores.items()
    ]
    score_array = F.array(*structs).cast(
        "array<struct<model_name:string,score:double>>"
    )
    return assessments.select("feature_id", F.inline(score_array)).select(
        "model_name", "feature_id", "score"
    )


def _load_pmml_models(
    spark: SparkSession,
    output: str | None,
    documents: Mapping[str, Mapping[str, str]],
    model_factory: Callable[[str], PmmlModel],
) -> dict[tuple[str, str], PmmlModel]:
    """Return the supported models keyed by source and name. Write the rest to `unsupported` with the reason."""
    models, skipped = {}, []
    for source, name, document in (
        (source, *item)
        for source, by_name in documents.items()
        for item in by_name.items()
    ):
        try:
            models[source, name] = model_factory(document)
        except UnsupportedPmmlError as error:
            logger.warning("PMML model %r is left out: %s", name, error)
            skipped.append((source, name, str(error)))
    report = create_local_df(
        spark, skipped, "source string, model_name string, problem string"
    )
    write_table(
        report,
        files.resolve_path(output or new_output_path(spark, "pmml"), "unsupported"),
    )
    return models


def _prepare_pmml_inputs(
    tables: Tables, models: Collection[PmmlModel]
) -> tuple[DataFrame, Features]:
    text_fields = sorted({name for model in models for name in model.text_fields})
    numeric_fields = {name for model in models for name in model.numeric_fields}
    df, features = densify_features(*load_assessment_features(tables), numeric_fields)
    return (
        df.withColumn("texts", text_values(Payload.of(df, "features"), text_fields)),
        features,
    )
