"""Model evaluation and score drift monitoring. All metrics are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import materialize_with_metrics
from scoreloom.operators.numbering import number_rows, with_exclusive_prefix_sum


def risk_order(predictor: Column) -> Column:
    """Round a linear predictor to six decimals so that floating-point summation order cannot break ties."""
    return F.round(predictor, 6)


def evaluate_calibration(
    scored_df: DataFrame, order_by: Sequence[str], outcome: str, groups: int, name: str
) -> DataFrame:
    """Split records into `groups` equal-sized bins by `order_by`, and compare expected with observed outcomes."""
    materialized_df, metrics = materialize_with_metrics(
        scored_df.select(*order_by, "score", outcome), total=F.count("*")
    )
    group_number = F.expr(
        f"int({groups:d} * (place - 1) div {max(metrics['total'], 1)} + 1)"
    )
    return (
        number_rows(materialized_df, order_by, "place")
        .groupBy(group_number.alias(name))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(outcome).alias("observed"),
            F.sum("score").alias("expected"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )


def evaluate_discrimination(
    scored_df: DataFrame, model: str, risk: str, outcome: str
) -> DataFrame:
    """Compute `record_count`, `event_count`, the `auc` of `risk` and the `brier` score of `score` for each `model`.

    ROC AUC is the fraction of positive-negative pairs in which the positive has the higher risk, with ties counting
    as half. It is computed from the counts per distinct risk value, which avoids generating the pairs.
    """
    risk_stats_df = scored_df.groupBy(model, risk).agg(
        F.count_if(outcome).alias("events"),
        F.count_if(~F.col(outcome)).alias("others"),
        F.sum(F.pow(F.col("score") - F.col(outcome).cast("double"), 2)).alias(
            "squared_error"
        ),
    )
    return (
        with_exclusive_prefix_sum(
            risk_stats_df, [model], risk, "others", "others_below"
        )
        .groupBy(model)
        .agg(
            F.expr("sum(events + others) AS record_count"),
            F.expr("sum(events) AS event_count"),
            F.expr(
                "try_divide(sum(events * (others_below + others / 2)), double(sum(events)) * sum(others)) AS auc"
            ),
            F.expr("sum(squared_error) / sum(events + others) AS brier"),
        )
    )


def evaluate_drift(
    scored_df: DataFrame, period: str, is_baseline: Column, bin_edges: Sequence[float]
) -> DataFrame:
    """Compute `record_count`, `mean_score` and `stability_index` (PSI against the baseline) for each `period`.

    Scores are binned at `bin_edges`, with each bin including its lower edge. A pseudocount of 0.5 is added to every
    bin so that empty bins have a nonzero proportion.
    """
    bin_columns = [f"bin_{index}" for index in range(len(bin_edges) + 1)]
    bin_index = sum((F.col("score") >= edge).cast("int") for edge in bin_edges)
    periods_df, baseline_counts = materialize_with_metrics(
        scored_df.withColumn("bin_no", bin_index)
        .groupBy(period)
        .agg(
            F.count("*").alias("record_count"),
            F.avg("score").alias("mean_score"),
            *(
                F.expr(f"count_if(bin_no = {index}) AS {name}")
                for index, name in enumerate(bin_columns)
            ),
        ),
        **{
            name: F.coalesce(F.sum(F.when(is_baseline, F.col(name))), F.lit(0))
            for name in bin_columns
        },
    )

    def compute_bin_psi(name: str) -> Column:
        proportion = (F.col(name) + 0.5) / (
            F.col("record_count") + len(bin_columns) / 2
        )
        baseline_proportion = (baseline_counts[name] + 0.5) / (
            sum(baseline_counts.values()) + len(bin_columns) / 2
        )
        return (proportion - baseline_proportion) * F.ln(
            proportion / baseline_proportion
        )

    return periods_df.select(
        period,
        "record_count",
        "mean_score",
        sum(map(compute_bin_psi, bin_columns)).alias("stability_index"),
    )
