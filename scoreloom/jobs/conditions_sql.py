"""DuckDB reference queries for the expected output of the condition scoring jobs."""

from scoreloom.jobs.cohorts_sql import (
    CONDITION_RISK,
    LATEST_ENCOUNTERS,
    DATED_ENCOUNTERS,
    labels,
    select_model_terms,
    with_condition_risk,
)

SCORE_CUSTOM_MODEL = f"""
    WITH worst AS (
        SELECT * FROM (SELECT eid, unnest(labels) AS term FROM {labels()}) JOIN {select_model_terms("condition_points")} USING (term)
        QUALIFY row_number() OVER (PARTITION BY eid, split_part(term, '_', 1) ORDER BY coefficient DESC, term) = 1)
    SELECT eid, coalesce(sum(coefficient), 0) AS score,
           coalesce(list(term ORDER BY term) FILTER (term IS NOT NULL), []) AS counted
    FROM {labels()} LEFT JOIN worst USING (eid) GROUP BY eid
"""

_ADMISSION_LABELS = labels(diagnoses="(SELECT * FROM diagnoses WHERE poa = '1')")

SCORE_PRESENT_ON_ADMISSION = f"""
    SELECT eid, f.score AS full_score, a.score AS admission_score,
           [l FOR l IN f.labels IF NOT list_contains(coalesce(a.labels, []), l)] AS acquired
    FROM {CONDITION_RISK} f LEFT JOIN {with_condition_risk(_ADMISSION_LABELS)} a USING (eid)
"""

SCORE_PERSONS = f"""
    WITH persons AS (
        SELECT person_id, count(*) AS stay_count,
               list_sort(list_distinct(flatten(list(labels) FILTER (labels IS NOT NULL)))) AS labels
        FROM {LATEST_ENCOUNTERS} LEFT JOIN {labels()} USING (eid) WHERE person_id <> '' GROUP BY person_id)
    SELECT person_id, stay_count, labels, score FROM {with_condition_risk("persons")}
"""

LOOKBACK_INDICATORS = f"""
    WITH stays AS (SELECT * FROM {DATED_ENCOUNTERS} LEFT JOIN {labels()} USING (eid) WHERE person_id <> '')
    SELECT s.eid, count(e.eid) AS earlier_stays,
           list_sort(list_distinct(flatten(list(coalesce(e.labels, []))))) AS earlier_labels
    FROM stays s LEFT JOIN stays e ON e.person_id = s.person_id AND s.admitted - e.admitted BETWEEN 1 AND 365
    GROUP BY s.eid
"""

HIGH_RISK_WORKLIST = f"""
    SELECT eid, group_code,
           row_number() OVER (PARTITION BY group_code ORDER BY round(z, 6) DESC, eid)::INT AS risk_rank,
           score, (SELECT coalesce(list(term ORDER BY coefficient DESC, term), [])[1:3] FROM {select_model_terms("condition_risk")}
                   WHERE coefficient > 0 AND list_contains(labels, term)) AS reasons
    FROM {LATEST_ENCOUNTERS} JOIN {CONDITION_RISK} USING (eid) QUALIFY risk_rank <= 20
"""
