"""DuckDB reference queries that define the expected output of the assessment jobs."""

from scoreloom.jobs.cohorts_sql import (
    MEASUREMENTS,
    safe_exp,
    labels,
    predicted,
    select_model_terms,
)


def _scores(model: str) -> str:
    return f"""
        SELECT feature_id, f.eid, CASE model_type
            WHEN 'Linear regression' THEN z WHEN 'Logistic regression' THEN probability
            WHEN 'Log-linear regression' THEN {safe_exp("z")} * coalesce(correction_factor, 1) END AS score
        FROM feature_records f LEFT JOIN {predicted(model)} USING (feature_id)
        JOIN scoring_models ON model_name = '{model}'"""


def _extract_xml_attribute(element: str, name: str) -> str:
    return rf"""nullif(regexp_extract({element}, '\s{name}="([^"]*)"', 1), '')"""


SCORE_LINEAR = _scores("stay_days")
SCORE_LOGISTIC = _scores("mortality")
SCORE_LOG_LINEAR = _scores("visits")
SCORE_LOG_LINEAR_CORRECTED = _scores("cost")

SCORE_MODEL_PANEL = " UNION ALL ".join(
    f"SELECT '{model}' AS model_name, feature_id, score FROM ({_scores(model)})"
    for model in (
        "mortality",
        "mortality_next",
        "stay_days",
        "care_load",
        "cost",
        "visits",
    )
)

EXPLAIN_INCLUDED_TERMS = f"""
    SELECT feature_id, term,
           row_number() OVER (PARTITION BY feature_id ORDER BY coefficient * value DESC, term)::INT AS term_no,
           coefficient * value AS contribution
    FROM (SELECT * FROM {MEASUREMENTS} UNION ALL SELECT feature_id, 'intercept', 1 FROM feature_records)
    JOIN {select_model_terms("mortality")} USING (term) SEMI JOIN {predicted("mortality")} USING (feature_id)
"""

EXPLAIN_ABSENT_TERMS = f"""
    SELECT feature_id, term,
           row_number() OVER (PARTITION BY feature_id ORDER BY coefficient DESC, term)::INT AS term_no, coefficient
    FROM (SELECT * FROM {predicted("mortality")} JOIN {select_model_terms("mortality")} ON term <> 'intercept')
    ANTI JOIN {MEASUREMENTS} USING (feature_id, term)
"""

SCORE_STACKED_MODELS = f"""
    SELECT feature_id, f.eid, m.probability AS mortality, s.z AS stay_days,
           CASE WHEN m.z + s.z IS NOT NULL THEN 1 / (1 + exp(least(709, -(
               SELECT sum(coefficient * CASE term WHEN 'intercept' THEN 1 WHEN 'mortality' THEN m.probability
                                                  WHEN 'stay_days' THEN s.z END)
               FROM {select_model_terms("escalation")})))) END AS escalation
    FROM feature_records f
    LEFT JOIN {predicted("mortality")} m USING (feature_id) LEFT JOIN {predicted("stay_days")} s USING (feature_id)
"""

SCORE_COMBINED_FEATURES = f"""
    WITH flags AS (
        SELECT feature_id, unnest(labels) AS term, 1::DOUBLE AS value FROM feature_records JOIN {labels()} USING (eid)),
    combined AS (SELECT * FROM {MEASUREMENTS} ANTI JOIN flags USING (feature_id, term)
                 UNION ALL SELECT * FROM flags WHERE term <> 'intercept')
    SELECT feature_id, f.eid, coalesce(len(labels), 0)::INT AS label_count, probability AS score
    FROM feature_records f LEFT JOIN {labels()} l ON l.eid = f.eid
    LEFT JOIN {predicted("combined_risk", "combined")} USING (feature_id)
"""

SCORE_PMML_REGRESSION = f"""
    WITH models AS (
        SELECT model_name, pmml, coalesce({_extract_xml_attribute("pmml", "normalizationMethod")}, 'none') AS method,
               {_extract_xml_attribute("pmml", "intercept")}::DOUBLE AS intercept
        FROM scoring_models
        WHERE len(regexp_extract_all(pmml, '<RegressionTable')) = 1 AND method IN ('none', 'exp', 'logit', 'softmax')
          AND NOT regexp_matches(pmml, '<(CategoricalPredictor|PredictorTerm|MiningModel)')),
    predictors AS (
        SELECT model_name, {_extract_xml_attribute("tag", "name")} AS term, {
            _extract_xml_attribute("tag", "coefficient")
        }::DOUBLE AS coefficient,
               coalesce({_extract_xml_attribute("tag", "exponent")}::DOUBLE, 1) AS exponent
        FROM (SELECT model_name, unnest(regexp_extract_all(pmml, '<NumericPredictor[^>]*>')) AS tag FROM models)),
    fields AS (
        SELECT model_name, {_extract_xml_attribute("tag", "name")} AS term,
               {_extract_xml_attribute("tag", "missingValueReplacement")}::DOUBLE AS replacement
        FROM (SELECT model_name, unnest(regexp_extract_all(pmml, '<MiningField[^>]*>')) AS tag FROM models)),
    parts AS (
        SELECT model_name, f.feature_id, coefficient * pow(CASE WHEN m.term IS NOT NULL THEN value
            WHEN json_valid(features) THEN CASE json_type(features) WHEN 'OBJECT' THEN replacement END END,
            exponent) AS part
        FROM (SELECT * FROM predictors LEFT JOIN fields USING (model_name, term)) p JOIN feature_records f ON true
        LEFT JOIN {MEASUREMENTS} m ON m.feature_id = f.feature_id AND m.term = p.term),
    sums AS (
        SELECT model_name, feature_id, method, CASE WHEN count(part) = count(*) THEN intercept + sum(part) END AS z
        FROM parts JOIN models USING (model_name) GROUP BY model_name, feature_id, method, intercept)
    SELECT model_name, feature_id,
           CASE WHEN method = 'none' OR z IS NULL THEN z WHEN method = 'exp' THEN {safe_exp("z")}
                ELSE 1 / (1 + exp(least(-z, 709))) END AS score
    FROM sums
"""

# All pairs of vital signs share the same correlation, so the correlation matrix has a closed-form inverse.
SCORE_UNUSUAL_VITALS = f"""
    WITH usual(term, mean, spread) AS (
        VALUES ('fever', 0, 1), ('oxygen_gap', 3, 2), ('pressure_drop', 0, 15), ('pulse_excess', 10, 15)),
    standard AS (
        SELECT f.feature_id, u.term, if(m.term IS NULL, 0, (value - mean) / spread) AS z
        FROM feature_records f CROSS JOIN usual u
        LEFT JOIN {MEASUREMENTS} m ON m.feature_id = f.feature_id AND m.term = u.term
        WHERE CASE WHEN json_valid(features) THEN json_type(features) = 'OBJECT' END),
    scored AS (
        SELECT feature_id, sqrt((sum(z * z) - 0.3 / (1 + 3 * 0.3) * sum(z) ** 2) / (1 - 0.3)) AS score,
               first(term ORDER BY abs(z) DESC, term) AS farthest
        FROM standard GROUP BY feature_id HAVING count(z) = 4)
    SELECT feature_id, eid, score, farthest FROM feature_records LEFT JOIN scored USING (feature_id)
"""
