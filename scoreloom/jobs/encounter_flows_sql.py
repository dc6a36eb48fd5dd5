"""DuckDB reference queries for the expected output of the main encounter scoring flows."""

from scoreloom.jobs.cohorts_sql import clean_text, labels, with_condition_risk


def map_kidney_tags(codes: str) -> str:
    """Build an expression that maps N10 to X and N11 to Y in a list of codes, dropping all other codes."""
    return f"[CASE c WHEN 'N10' THEN 'X' ELSE 'Y' END FOR c IN {codes} IF c IN ('N10', 'N11')]"


def build_kidney_predictor(intercept: float, x_weight: float, y_weight: float) -> str:
    """Build a linear predictor expression over the X and Y tags in `transformed_dx`."""
    return f"({intercept} + {x_weight} * ('X' IN transformed_dx)::DOUBLE + {y_weight} * ('Y' IN transformed_dx)::DOUBLE)"


SCORE_ENCOUNTERS_FROM_DATABASE = f"""
    WITH fetched AS (
        SELECT eid, list({clean_text("code")} ORDER BY e.line_id, d.line_id) AS codes
        FROM encounters e JOIN diagnoses d USING (eid) GROUP BY eid),
    mapped AS (SELECT eid, {map_kidney_tags("codes")} AS transformed_dx FROM encounters JOIN fetched USING (eid))
    SELECT eid::VARCHAR AS common_id, {clean_text("person_id")} AS person_id, {clean_text("drg")} AS drg,
           codes, transformed_dx, 1 / (1 + exp(-{build_kidney_predictor(-5, 2, 1.5)})) AS score
    FROM encounters LEFT JOIN fetched USING (eid) LEFT JOIN mapped USING (eid)
"""


def _score_with_code_expr(code_expr: str) -> str:
    return with_condition_risk(
        labels(diagnoses=f"(SELECT eid, {code_expr} AS code FROM diagnoses)")
    )


RUN_FLOWS_WITH_OWN_PLUGINS = f"""
    SELECT 'ward' AS flow_name, eid, labels, score
    FROM {_score_with_code_expr("translate(code, 'abcdefghijklmnopqrstuvwxyz. ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")}
    UNION ALL SELECT 'billing', eid, labels, exp(z) FROM {_score_with_code_expr("code[:3]")}
"""
