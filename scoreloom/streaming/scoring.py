"""Streaming queries that update scores incrementally.

State per encounter is bounded by the size of the model or the dictionary, and rows are pre-aggregated before they
reach the state store, so an encounter's cost does not grow with its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.models.features import (
    LabelFeatures,
    sql_number,
    sql_string,
    with_features,
)
from scoreloom.models.regression import RegressionModel, feature_error
from scoreloom.operators.mapping import distinct_labels
from scoreloom.sources.dictionaries import CodeDictionary
from scoreloom.streaming.feeds import RunningStream, StreamWorkspace, current_batch_time


def track_current_risk(
    assessments: DataFrame, model: RegressionModel, workspace: StreamWorkspace
) -> RunningStream:
    """Score incoming assessments and upsert each encounter's latest score. Late rows never overwrite a newer score.

    Assessments that have a null `eid` or cannot be scored are quarantined with the reason.
    """
    df, features = with_features(assessments, "features")
    scored = df.withColumn("score", model.score(features)).withColumn(
        "problem", F.when(F.isnull("eid"), "no key").otherwise(feature_error(features))
    )
    latest_scores = (
        scored.filter("problem IS NULL")
        .groupBy("eid")
        .agg(
            F.max(F.struct("recorded_at", "feature_id", "score")).alias("newest"),
            F.count("*").alias("scored_count"),
        )
        .select(
            "eid",
            "newest.feature_id",
            "newest.recorded_at",
            "newest.score",
            "scored_count",
        )
    )
    table = workspace.table("current_risk", latest_scores.schema.toDDL(), ["eid"])
    rejected = scored.filter("problem IS NOT NULL").select(
        *assessments.columns, "problem"
    )
    return RunningStream(
        table,
        [
            workspace.upsert(latest_scores, table),
            workspace.append(rejected, "quarantine"),
        ],
    )


def track_condition_scores(
    diagnoses: DataFrame,
    dictionary: CodeDictionary,
    model: RegressionModel,
    workspace: StreamWorkspace,
) -> RunningStream:
    """Upsert each encounter's diagnosis count, labels and label-based score as diagnoses arrive."""
    scores = (
        dictionary.attach(
            diagnoses.filter("eid IS NOT NULL"), ["labels"], row_id="line_id"
        )
        .groupBy("eid")
        .agg(F.count("*").alias("dx_count"), distinct_labels().alias("labels"))
        .withColumn("score", model.score(LabelFeatures("labels")))
    )
    table = workspace.table("scores", scores.schema.toDDL(), ["eid"])
    return RunningStream(table, [workspace.upsert(scores, table)])


def emit_risk_alerts(
    diagnoses: DataFrame,
    dictionary: CodeDictionary,
    model: RegressionModel,
    threshold: float,
    workspace: StreamWorkspace,
) -> RunningStream:
    """Append one alert per encounter, for the diagnosis at which its score first reaches `threshold`.

    Diagnoses arrive in `line_id` order. A score only changes on the first occurrence of a model term,
    so Spark's keyed state holds one row per term; the intercept is attributed to the encounter's first row.
    """
    terms = [("true", model.intercept)]
    terms += [
        (f"array_contains(labels, {sql_string(term)})", weight)
        for term, weight in model.weights.items()
    ]
    term_aggs = (
        f"named_struct('row', min(row) FILTER (WHERE {cond}), 'weight', {sql_number(w)})"
        for cond, w in terms
    )
    first_occurrences = F.col("sightings")

    def accumulate_score(acc: Column, index: Column) -> Column:
        row = first_occurrences[index]["row"]
        z = acc["z"] + first_occurrences[index]["weight"]
        is_row_end = ~row.eqNullSafe(F.get(first_occurrences, index + 1)["row"])
        next_acc = F.struct(
            z.alias("z"),
            F.when(is_row_end & (model.response(z) >= threshold), index).alias("place"),
        )
        return F.when(acc["place"].isNull(), next_acc).otherwise(acc)

    initial_acc = F.expr("named_struct('z', 0D, 'place', int(NULL))")
    new_alerts = (
        dictionary.attach(
            diagnoses.filter("eid IS NOT NULL"), ["labels"], row_id="line_id"
        )
        .withColumn(
            "row", F.struct("line_id", "code", current_batch_time().alias("batch"))
        )
        .groupBy("eid")
        .agg(
            F.expr(
                f"sort_array(filter(array({', '.join(term_aggs)}), term -> term.row IS NOT NULL)) AS sightings"
            )
        )
        .withColumn(
            "alert",
            F.aggregate(
                F.sequence(F.lit(0), F.size(first_occurrences) - 1),
                initial_acc,
                accumulate_score,
            ),
        )
        .select(
            "eid",
            F.get(first_occurrences, F.col("alert.place"))["row"].alias("row"),
            "alert.z",
        )
        .filter(F.col("row.batch") == current_batch_time())
        .select(
            "eid", "row.line_id", "row.code", model.response(F.col("z")).alias("score")
        )
    )
    table = workspace.table(
        "alerts",
        "eid bigint, line_id bigint, code string, score double",
        ["eid"],
        append_only=True,
    )
    return RunningStream(table, [workspace.upsert(new_alerts, table)])
