"""DuckDB reference queries defining the expected output of the monitoring jobs."""

from scoreloom.jobs.cohorts_sql import (
    CONDITION_RISK,
    LATEST_ENCOUNTERS,
    DATED_ENCOUNTERS,
    MORTALITY_OUTCOMES,
    MEASUREMENTS,
    labels,
    predicted,
    select_model_terms,
)


def assign_risk_band(score: str) -> str:
    """Return a SQL expression that maps a score to its risk band."""
    return f"CASE WHEN {score} < 0.05 THEN 'low' WHEN {score} < 0.2 THEN 'medium' ELSE 'high' END"


OBSERVED_EXPECTED_BY_GROUP = f"""
    SELECT group_code, count(*) AS stay_count, count(*) FILTER (died) AS observed, sum(score) AS expected,
           observed / nullif(expected, 0) AS ratio
    FROM {LATEST_ENCOUNTERS} JOIN {CONDITION_RISK} USING (eid) JOIN {MORTALITY_OUTCOMES} USING (eid) GROUP BY group_code
"""

CALIBRATION_BY_DECILE = f"""
    SELECT decile, count(*) AS record_count, count(*) FILTER (died) AS observed, sum(probability) AS expected,
           min(probability) AS min_score, max(probability) AS max_score
    FROM (SELECT *, (10 * (row_number() OVER (ORDER BY round(z, 6), feature_id) - 1)
                     // count(*) OVER () + 1)::INT AS decile
          FROM {predicted("mortality")} JOIN {MORTALITY_OUTCOMES} USING (eid))
    GROUP BY decile
"""

MODEL_DISCRIMINATION = f"""
    WITH judged AS (
        SELECT *, round(z, 6) AS risk FROM (
            SELECT 'mortality' AS model_name, * FROM {predicted("mortality")}
            UNION ALL SELECT 'mortality_next', * FROM {predicted("mortality_next")})
        JOIN {MORTALITY_OUTCOMES} USING (eid)),
    pairs AS (
        SELECT model_name, avg((sign(d.risk - s.risk) + 1) / 2) AS auc
        FROM judged d JOIN judged s USING (model_name) WHERE d.died AND NOT s.died GROUP BY model_name)
    SELECT model_name, count(*) AS record_count, count(*) FILTER (died) AS death_count, auc,
           avg(pow(probability - died::INT, 2)) AS brier
    FROM judged LEFT JOIN pairs USING (model_name) GROUP BY model_name, auc
"""

COMPARE_MODEL_VERSIONS = f"""
    SELECT {assign_risk_band("o.probability")} AS old_band, {assign_risk_band("n.probability")} AS new_band, count(*) AS record_count,
           count(died) AS labelled_count, count(*) FILTER (died) AS death_count,
           avg(o.probability) AS mean_old, avg(n.probability) AS mean_new
    FROM {predicted("mortality")} o JOIN {predicted("mortality_next")} n USING (feature_id)
    LEFT JOIN outcomes ON outcomes.eid = o.eid GROUP BY old_band, new_band
"""

TERM_CONTRIBUTION_SUMMARY = f"""
    WITH scored AS {predicted("mortality")},
    parts AS (
        SELECT term, coefficient * value AS contribution,
               row_number() OVER (PARTITION BY feature_id ORDER BY coefficient * value DESC, term) AS place
        FROM {MEASUREMENTS} JOIN {select_model_terms("mortality")} USING (term) SEMI JOIN scored USING (feature_id))
    SELECT term, count(place) AS present_count, (SELECT count(*) FROM scored) - count(place) AS absent_count,
           avg(abs(contribution)) AS mean_abs_contribution,
           count(*) FILTER (place = 1 AND contribution > 0) AS lead_count
    FROM {select_model_terms("mortality")} LEFT JOIN parts USING (term) WHERE term <> 'intercept' GROUP BY term
"""

SCORE_DRIFT_BY_MONTH = f"""
    WITH scored AS (
        SELECT strftime(recorded_at, '%Y-%m') AS recorded_month, probability,
               len([c FOR c IN [0.01, 0.02, 0.05, 0.1, 0.2] IF probability >= c]) AS bin
        FROM {predicted("mortality")} WHERE recorded_at IS NOT NULL),
    shares AS (
        SELECT recorded_month, b, count(*) AS record_count, avg(probability) AS mean_score,
               (count(*) FILTER (bin = b) + 0.5) / (count(*) + 3) AS share,
               (SELECT (count(*) FILTER (bin = b) + 0.5) / (count(*) + 3)
                FROM scored WHERE recorded_month < '2023') AS base
        FROM scored, range(6) bins(b) GROUP BY recorded_month, b)
    SELECT recorded_month, record_count, avg(mean_score) AS mean_score,
           sum((share - base) * ln(share / base)) AS stability_index
    FROM shares GROUP BY recorded_month, record_count
"""

INDICATOR_PREVALENCE_BY_MONTH = f"""
    SELECT admit_month, label, count(*) AS stay_count, coded_count, count(*) / coded_count AS prevalence
    FROM (SELECT *, unnest(labels) AS label FROM (
        SELECT admit_date[:7] AS admit_month, labels, count(*) OVER (PARTITION BY admit_date[:7]) AS coded_count
        FROM {DATED_ENCOUNTERS} JOIN {labels()} USING (eid)))
    GROUP BY admit_month, label, coded_count
"""
