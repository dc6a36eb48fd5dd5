"""DuckDB reference queries that define the expected output of the assembly jobs."""

from scoreloom.jobs.cohorts_sql import (
    CONDITION_RISK,
    LATEST_ENCOUNTERS,
    parse_strict_date,
    select_model_terms,
)

_DIAGNOSIS_LISTS = """
    list({'seq_id': seq_id, 'poa': poa, 'code': code} ORDER BY line_id) AS dx_list,
    list(line_id ORDER BY line_id) AS line_ids"""

COLLECT_BY_KEY = f"""
    SELECT row_number() OVER (ORDER BY eid::VARCHAR NULLS LAST) AS group_no, eid::VARCHAR AS common_id,
           {_DIAGNOSIS_LISTS}
    FROM diagnoses GROUP BY eid
"""

COLLECT_BY_KEY_NESTED = """
    SELECT eid::VARCHAR AS common_id,
           {'lab_list': list({'result_id': result_id, 'test_code': test_code, 'result_value': result_value}
                             ORDER BY taken_at NULLS FIRST, result_id)} AS payload
    FROM lab_results GROUP BY eid
"""

COLLECT_IN_PAGES = f"""
    SELECT eid::VARCHAR AS common_id, page_no, {_DIAGNOSIS_LISTS}
    FROM (SELECT *, (row_number() OVER (PARTITION BY eid ORDER BY line_id) - 1) // 50 + 1 AS page_no FROM diagnoses)
    GROUP BY eid, page_no
"""

UNION_SHARED_STEP_NUMBER = """
    SELECT eid::VARCHAR AS common_id, row_number() OVER (PARTITION BY eid ORDER BY step_name, source_id) AS arrival_no,
           step_name, source_id, code, poa, test_code, result_value
    FROM (
        SELECT eid, 'codes' AS step_name, line_id AS source_id, code, poa FROM diagnoses
        UNION ALL BY NAME
        SELECT eid, 'labs' AS step_name, result_id AS source_id, test_code, result_value FROM lab_results)
"""

MERGE_OVERLAY = """
    SELECT e.line_id AS encounter_line_id, d.line_id AS diagnosis_line_id, e.eid, person_id, drg, code, poa,
           coalesce(d.recorded_at, e.recorded_at) AS recorded_at
    FROM encounters e LEFT JOIN diagnoses d ON d.eid = e.eid AND d.seq_id = 1
"""

MERGE_MANY_NAMED = """
    SELECT e.line_id, feature_id, e.eid, {'person_id': person_id, 'drg': drg} AS stay,
           CASE WHEN feature_id IS NOT NULL THEN {'features': features} END AS assessment,
           CASE WHEN d.line_id IS NOT NULL THEN {'seq_id': seq_id, 'code': code} END AS first_dx,
           CASE WHEN o.eid IS NOT NULL THEN {'died': died} END AS outcome,
           [e.line_id, feature_id, d.line_id, o.eid] AS lineage
    FROM encounters e
    LEFT JOIN feature_records f ON f.eid = e.eid
    LEFT JOIN (SELECT * FROM diagnoses QUALIFY line_id = min(line_id) OVER (PARTITION BY eid)) d ON d.eid = e.eid
    LEFT JOIN outcomes o ON o.eid = e.eid
"""

DERIVE_STAY_FEATURES = f"""
    WITH cells AS (
        SELECT line_id, eid, {parse_strict_date("admit_date")} AS admitted, {
            parse_strict_date("discharge_date")
        } - admitted AS days,
               CASE WHEN regexp_full_match(year_of_birth, '[0-9]{{4}}') THEN year_of_birth::INT END AS born_year,
               CASE WHEN regexp_full_match(month_of_birth, '0?[1-9]|1[0-2]') THEN month_of_birth::INT END AS born_month,
               year(admitted) - born_year - (month(admitted) < born_month)::INT AS years
        FROM encounters),
    features AS (
        SELECT line_id, eid, CASE WHEN years BETWEEN 0 AND 120 THEN years::INT END AS age,
               CASE WHEN days >= 0 THEN days::INT END AS stay_days, (isodow(admitted) >= 6)::INT AS weekend
        FROM cells)
    SELECT *, [n FOR n IN [CASE WHEN age IS NULL THEN 'age' END, CASE WHEN stay_days IS NULL THEN 'stay_days' END,
                           CASE WHEN weekend IS NULL THEN 'weekend' END] IF n IS NOT NULL] AS missing
    FROM features
"""

SUMMARIZE_LABS_BY_FUNCTION = """
    WITH placed AS (
        SELECT *, row_number() OVER taken AS place, count(*) FILTER (abnormal IS NOT TRUE) OVER taken AS run
        FROM (SELECT DISTINCT * FROM lab_results WHERE eid IS NOT NULL)
        WINDOW taken AS (PARTITION BY eid ORDER BY taken_at NULLS FIRST, result_id)),
    runs AS (SELECT *, count(*) FILTER (abnormal) OVER (PARTITION BY eid, run) AS run_length FROM placed)
    SELECT eid, count(*) AS result_count, count(*) FILTER (abnormal) AS abnormal_count,
           max(run_length) AS longest_abnormal_run,
           arg_max(result_id, place) FILTER (result_value IS NOT NULL) AS last_result_id,
           arg_max(result_value, place) FILTER (result_value IS NOT NULL) AS last_value
    FROM runs GROUP BY eid
"""

ASSEMBLE_ENCOUNTER_DOCUMENTS = f"""
    SELECT eid, person_id, codes, result_ids, score,
           (SELECT list(term ORDER BY coefficient DESC, term) FROM {select_model_terms("condition_risk")}
            WHERE labels IS NOT NULL AND (term = 'intercept' OR list_contains(labels, term))) AS reasons
    FROM {LATEST_ENCOUNTERS}
    LEFT JOIN (SELECT eid, list(code ORDER BY line_id) AS codes FROM diagnoses GROUP BY eid) USING (eid)
    LEFT JOIN (SELECT eid, list(result_id ORDER BY result_id) AS result_ids FROM lab_results GROUP BY eid) USING (eid)
    LEFT JOIN {CONDITION_RISK} USING (eid)
"""
