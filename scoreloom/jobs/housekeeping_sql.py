"""DuckDB reference queries for the expected output of the housekeeping jobs."""

from scoreloom.jobs.cohorts_sql import (
    CLINIC_MESSAGES,
    SAVED_RECORDS,
    get_json_members,
    number,
    build_json_object,
    filter_json_strings,
)

_RUNS_TO_ARCHIVE = """(
    SELECT step_run_id, step_number FROM step_runs JOIN flow_steps USING (step_id)
    WHERE flow_name = 'ward_risk' AND status = 'Finished' AND NOT is_archived AND NOT is_deleted)"""

_NOT_YET_ARCHIVED = (
    "(SELECT * FROM step_records ANTI JOIN archived_records USING (record_id))"
)

_ALL_RECORDS = """(
    SELECT *, 'live' AS place FROM step_records
    UNION ALL BY NAME
    SELECT *, 'archive' AS place FROM archived_records ANTI JOIN step_records USING (record_id))"""

_RECORDS_WITH_RUN_METADATA = f"""
    SELECT record_id, flow_name, step_number, job_id, common_id, payload, meta, created_at FROM {SAVED_RECORDS}"""

READ_STEP = (
    f"{_RECORDS_WITH_RUN_METADATA} WHERE flow_name = 'ward_risk' AND step_number = 7"
)

LATEST_RUN = f"{_RECORDS_WITH_RUN_METADATA} QUALIFY job_id = max(job_id) OVER (PARTITION BY flow_name)"

LAST_STEP = f"{_RECORDS_WITH_RUN_METADATA} QUALIFY step_number = max(step_number) OVER (PARTITION BY flow_name, job_id)"

EXPORT_LATEST_RESULTS = f"""
    SELECT concat(flow_name, '__', step_number, '__', job_id, '.json') AS export_name,
           coalesce(document::VARCHAR, 'null') AS payload
    FROM {SAVED_RECORDS} WHERE status = 'Finished'
    QUALIFY rank() OVER (PARTITION BY flow_name ORDER BY job_id DESC, step_number DESC) = 1
"""

EXPORT_STEP_JSON_LINES = f"""
    SELECT job_id, concat('ward_risk__8__', job_id, '.json') AS export_name,
           coalesce(document::VARCHAR, 'null') AS payload
    FROM {SAVED_RECORDS} WHERE flow_name = 'ward_risk' AND step_number = 8
"""

_SELECTED_MEMBERS = (
    f"[s FOR s IN {get_json_members('document')} IF s.k IN ('amount', 'claim', 'site')]"
)

WRITE_SELECTED_FIELDS = f"""
    SELECT job_id, CASE WHEN json_type(document) = 'OBJECT' THEN {build_json_object(_SELECTED_MEMBERS)}
                        ELSE coalesce(document::VARCHAR, 'null') END AS payload
    FROM {CLINIC_MESSAGES}
"""

SAVE_STEP_RECORDS = f"""
    SELECT record_id, flow_name, step_number, job_id, common_id, payload, meta, created_at,
           job_id = max(job_id) OVER (PARTITION BY flow_name) AS is_latest
    FROM {SAVED_RECORDS}
"""

ARCHIVE_FINISHED_STEPS = f"""
    WITH afterwards AS (
        SELECT 'live' AS place, * FROM step_records ANTI JOIN {_RUNS_TO_ARCHIVE} USING (step_run_id)
        UNION ALL BY NAME SELECT 'archive' AS place, * FROM archived_records
        UNION ALL BY NAME
        SELECT 'archive' AS place, * FROM {_NOT_YET_ARCHIVED} SEMI JOIN {_RUNS_TO_ARCHIVE} USING (step_run_id))
    SELECT place, record_id, step_run_id, common_id, payload, meta, created_at,
           is_archived OR step_number IS NOT NULL AS is_archived, is_deleted OR step_number IS NOT NULL AS is_deleted
    FROM afterwards LEFT JOIN step_runs USING (step_run_id) LEFT JOIN {_RUNS_TO_ARCHIVE} USING (step_run_id)
"""

ARCHIVE_SELECTED_STEPS = f"""
    WITH runs AS (
        SELECT *, step_number IS NOT NULL AS is_due, coalesce(step_number IN (7, 8), false) AS is_chosen
        FROM step_runs LEFT JOIN {_RUNS_TO_ARCHIVE} USING (step_run_id))
    SELECT step_run_id, is_archived OR is_chosen AS is_archived, is_deleted OR is_due AS is_deleted,
           (SELECT count(*) FROM step_records l WHERE l.step_run_id = runs.step_run_id AND NOT is_due) AS live_count,
           (SELECT count(*) FROM archived_records a WHERE a.step_run_id = runs.step_run_id)
           + (SELECT count(*) FROM {_NOT_YET_ARCHIVED} n WHERE n.step_run_id = runs.step_run_id AND is_chosen)
               AS archived_count
    FROM runs
"""

RESUME_STOPPED_RUN = f"""
    WITH finished AS (SELECT * FROM {SAVED_RECORDS} WHERE flow_name = 'readmit_watch' AND status = 'Finished'),
    scored_jobs AS (
        SELECT job_id FROM step_runs JOIN flow_steps USING (step_id)
        WHERE flow_name = 'readmit_watch' AND status = 'Finished' AND step_number = 7),
    merged AS (
        SELECT job_id, common_id,
               if(json_exists(n.document, '$.dx_list'), n.document, s.document) -> '$.dx_list' AS found
        FROM (FROM finished WHERE step_number = 1) s
        LEFT JOIN (FROM finished WHERE step_number = 3) n USING (job_id, common_id) ANTI JOIN scored_jobs USING (job_id)
        WHERE json_type(s.document) = 'OBJECT' AND coalesce(json_type(n.document), 'OBJECT') = 'OBJECT'),
    coded AS (
        SELECT *, {filter_json_strings("json_extract(found, '$[*].code') || [json_extract(found, '$.code')]")} AS codes
        FROM merged WHERE json_type(found) <> 'NULL')
    SELECT job_id, common_id,
           1 / (1 + exp(2.5 - 0.25 * ('Q47' IN codes)::DOUBLE
                            - 1.25 * list_has_any(codes, ['N10', 'N11'])::DOUBLE)) AS score
    FROM coded
"""

BACKFILL_SAVED_JOBS = f"""
    WITH documents AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload -> '$.dx_list' END AS found
        FROM {_ALL_RECORDS} JOIN step_runs USING (step_run_id) JOIN flow_steps USING (step_id)
        WHERE flow_name = 'ward_risk' AND step_number = 4 AND status = 'Finished'),
    codes AS (
        SELECT record_id,
               unnest({filter_json_strings("json_extract(found, '$[*].code') || [json_extract(found, '$.code')]")}) AS code
        FROM documents),
    rules AS (
        SELECT r.key AS code, unnest({filter_json_strings("json_extract(r.value, '$[*]') || [r.value]")}) AS label
        FROM (FROM flow_files WHERE file_name = 'groups_2022.json'), json_each(content) r),
    labelled AS (
        SELECT record_id, list(DISTINCT label ORDER BY label) AS given FROM codes JOIN rules USING (code) GROUP BY ALL),
    terms AS (
        SELECT t.key AS term, t.value::DOUBLE AS coefficient
        FROM (FROM flow_steps WHERE flow_name = 'ward_risk' AND step_number = 7),
             json_each(params -> '$.model_parameters') t)
    SELECT record_id, job_id, common_id, place, coalesce(given, []) AS labels,
           (SELECT 1 / (1 + exp(-sum(coefficient))) FROM terms WHERE term = 'intercept' OR term IN given) AS score
    FROM documents LEFT JOIN labelled USING (record_id) WHERE json_type(found) <> 'NULL'
"""

AUDIT_RECORD_STORE = """
    WITH counts AS (
        SELECT step_run_id, job_id, status, is_deleted, count(record_id) AS live_count,
               count(record_id) FILTER (record_id IN (SELECT record_id FROM archived_records)) AS both_count,
               count(DISTINCT common_id) AS key_count, count(record_id) - count(common_id) AS null_key_count
        FROM step_runs LEFT JOIN step_records USING (step_run_id) GROUP BY step_run_id, job_id, status, is_deleted)
    SELECT step_run_id, job_id, live_count,
           (SELECT count(*) FROM archived_records a WHERE a.step_run_id = counts.step_run_id) AS archived_count,
           both_count, key_count, null_key_count,
           CASE WHEN status <> 'Finished' THEN 'unfinished' WHEN both_count > 0 THEN 'half_archived'
                WHEN is_deleted AND live_count > 0 THEN 'not_purged' ELSE 'ok' END AS finding
    FROM counts
"""

DIFF_SCORES_BETWEEN_RUNS = f"""
    WITH scores AS (
        SELECT job_id, common_id, arg_max(score, record_id) AS score FROM (
            SELECT *, CASE WHEN json_valid(payload) THEN {number("payload -> '$.score'")} END AS score
            FROM {_ALL_RECORDS} JOIN step_runs USING (step_run_id) JOIN flow_steps USING (step_id))
        WHERE flow_name = 'ward_risk' AND step_number = 7 AND status = 'Finished'
          AND common_id IS NOT NULL AND score IS NOT NULL
        GROUP BY job_id, common_id),
    jobs AS (
        SELECT job_id, lag(job_id) OVER (ORDER BY job_id) AS previous_job_id FROM (SELECT DISTINCT job_id FROM scores)
        QUALIFY previous_job_id IS NOT NULL),
    compared AS (
        SELECT jobs.job_id, common_id, previous_job_id,
               max(score) FILTER (scores.job_id = previous_job_id) AS old_score,
               max(score) FILTER (scores.job_id = jobs.job_id) AS new_score
        FROM jobs JOIN scores ON scores.job_id IN (jobs.job_id, previous_job_id) GROUP BY ALL)
    SELECT job_id, common_id, previous_job_id,
           CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           old_score, new_score
    FROM compared WHERE old_score IS DISTINCT FROM new_score
"""

PROFILE_PAYLOAD_KEYS = f"""
    WITH parts AS (
        SELECT flow_name, step_number, '$' AS path, json_type(document) AS kind FROM {SAVED_RECORDS}
        UNION ALL
        SELECT flow_name, step_number, '$.' || m.key, m.type FROM {SAVED_RECORDS}, json_each(document) m
        WHERE json_type(document) = 'OBJECT')
    SELECT flow_name, step_number, path,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
                ELSE coalesce(lower(kind), 'missing') END AS json_type,
           count(*) AS record_count
    FROM parts GROUP BY ALL
"""

TRACE_MERGE_LINEAGE = f"""
    WITH RECURSIVE known AS (
        SELECT record_id, meta, place, step_number, coalesce(step_class = 'Merge', false) AS is_merge
        FROM {_ALL_RECORDS} LEFT JOIN step_runs USING (step_run_id) LEFT JOIN flow_steps USING (step_id)),
    pointers AS (
        SELECT record_id, place, unnest([try_cast(e AS BIGINT) FOR e IN
            CASE WHEN json_valid(meta) THEN json_extract(meta, '$[*]') END
            IF json_type(e) IN ('BIGINT', 'UBIGINT')]) AS target
        FROM known WHERE is_merge),
    ways AS (
        SELECT record_id, target, [record_id] AS passed FROM pointers WHERE place = 'live'
        UNION ALL
        SELECT w.record_id, p.target, list_append(passed, w.target)
        FROM ways w JOIN pointers p ON p.record_id = w.target WHERE NOT list_contains(passed, w.target))
    SELECT w.record_id, target AS source_id, min(len(passed))::INT AS hops, coalesce(place, 'missing') AS place,
           step_number AS source_step
    FROM ways w LEFT JOIN known k ON k.record_id = target WHERE is_merge IS NOT TRUE GROUP BY ALL
"""
