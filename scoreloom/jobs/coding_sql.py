"""DuckDB reference queries for the expected output of the code mapping jobs."""

from scoreloom.jobs.cohorts_sql import (
    CONDITION_RISK,
    labels,
    build_json_array,
    rules,
    filter_json_strings,
    with_condition_risk,
)

MAP_CODES_MIXED_RULES = f"""
    SELECT eid, '{{"tags":' || {build_json_array("tags")} || '}}' AS payload, len(tags) AS tag_count FROM (
        SELECT eid, flatten(list(coalesce(given, []) ORDER BY line_id)) AS tags
        FROM diagnoses LEFT JOIN {rules("mixed")} USING (code) WHERE eid IS NOT NULL GROUP BY eid)
"""

MAP_CODES_AUDIT = f"""
    SELECT eid, row_number() OVER (PARTITION BY eid ORDER BY line_id) AS hit_no, code, rule_json
    FROM diagnoses JOIN {rules("mixed")} USING (code) WHERE eid IS NOT NULL AND given IS NOT NULL
"""

MAP_CODES_CHAINED = f"""
    WITH categorized AS (
        SELECT eid, flatten(list(coalesce({filter_json_strings("[json_extract(g, '$.category') FOR g IN given]")}, [])
                                 ORDER BY line_id)) AS categories
        FROM diagnoses LEFT JOIN {rules("categories")} USING (code) WHERE eid IS NOT NULL GROUP BY eid),
    rolled_up AS (
        SELECT eid, flatten(list({filter_json_strings("given")} ORDER BY place)) AS systems
        FROM (SELECT eid, unnest(categories) AS code, generate_subscripts(categories, 1) AS place FROM categorized)
        JOIN {rules("systems")} USING (code) WHERE given IS NOT NULL GROUP BY eid)
    SELECT eid, categories, coalesce(systems, []) AS systems FROM categorized LEFT JOIN rolled_up USING (eid)
"""

UNMAPPED_CODE_REPORT = f"""
    WITH unknown AS (
        SELECT code, count(*) AS row_count, count(DISTINCT eid) AS encounter_count
        FROM diagnoses ANTI JOIN {rules("conditions")} USING (code) WHERE code IS NOT NULL GROUP BY code)
    SELECT unknown.*, known.code AS likely_code FROM unknown LEFT JOIN {rules("conditions")} known
        ON known.code = translate(unknown.code, 'abcdefghijklmnopqrstuvwxyz .', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
"""

DICTIONARY_CHANGE_IMPACT = f"""
    SELECT eid, [l FOR l IN n.labels IF NOT list_contains(o.labels, l)] AS gained,
           [l FOR l IN o.labels IF NOT list_contains(n.labels, l)] AS lost, o.score AS old_score, n.score AS new_score
    FROM {CONDITION_RISK} o JOIN {with_condition_risk(labels("conditions_next"))} n USING (eid)
    WHERE o.labels <> n.labels
"""

RESOLVE_REPLACED_CODES = f"""
    WITH RECURSIVE links AS (
        SELECT code, given[1] ->> '$' AS successor FROM {rules("replaced_by")}
        WHERE given IS NOT NULL AND starts_with(rule_json, '"')),
    chains AS (
        SELECT code, successor, [code] AS passed FROM links
        UNION ALL
        SELECT c.code, l.successor, list_append(passed, l.code)
        FROM chains c JOIN links l ON l.code = c.successor WHERE NOT list_contains(passed, l.code)),
    ends AS (SELECT * FROM chains WHERE successor NOT IN (SELECT code FROM links))
    SELECT line_id, eid, code, successor AS current_code, len(passed)::INT AS hops, successor IS NULL AS loops
    FROM diagnoses SEMI JOIN links USING (code) LEFT JOIN ends USING (code)
"""
