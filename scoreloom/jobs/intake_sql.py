"""DuckDB reference queries defining the expected output of the intake jobs."""

from scoreloom.jobs.cohorts_sql import clean_text, parse_strict_date

LOAD_DATABASE_QUERY = f"""
    SELECT row_number() OVER (ORDER BY line_id) AS row_no, e.person_id AS common_id, eid,
           {clean_text("e.person_id")} AS person_id, {clean_text("admit_date")} AS admit_date,
           CASE died WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END AS died
    FROM encounters e JOIN outcomes USING (eid)
"""

LOAD_DATABASE_BY_ID = f"""
    WITH newest AS (
        SELECT *, row_number() OVER (PARTITION BY eid ORDER BY taken_at DESC NULLS LAST, result_id DESC) AS place
        FROM lab_results QUALIFY place <= 3)
    SELECT row_number() OVER (ORDER BY line_id, place) AS row_no, eid::VARCHAR AS common_id, result_id,
           {clean_text("test_code")} AS test_code, result_value
    FROM encounters JOIN newest USING (eid)
"""

FETCH_PERSON_HISTORIES = f"""
    SELECT line_id, person_id AS common_id, row_number() OVER (PARTITION BY person_id ORDER BY line_id) AS entry_no,
           eid, {clean_text("admit_date")} AS admit_date, {clean_text("group_code")} AS group_code, total_cost
    FROM encounters LEFT JOIN outcomes USING (eid)
    WHERE person_id IN (SELECT person_id FROM encounters JOIN outcomes USING (eid) WHERE total_cost > 10000)
"""

NORMALIZE_DATABASE_ROWS = f"""
    SELECT result_id, eid, {clean_text("test_code")} AS test_code, result_value,
           CASE abnormal WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END AS abnormal,
           coalesce(charge::VARCHAR, 'None') AS charge,
           coalesce(service_date::VARCHAR, 'None') AS service_date,
           coalesce(replace(strftime(taken_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None') AS taken_at,
           {clean_text("remark")} AS remark
    FROM lab_results
"""

VALIDATE_ENCOUNTERS = f"""
    WITH dated AS (
        SELECT *, {parse_strict_date("admit_date")} AS admitted, {parse_strict_date("discharge_date")} AS discharged,
               max(line_id) OVER (PARTITION BY eid) AS last_line_id
        FROM encounters)
    SELECT line_id, eid, problems, len(problems) = 0 AS accepted FROM (
        SELECT *, [p FOR p IN [
            CASE WHEN eid IS NULL THEN 'no_key' END,
            CASE WHEN eid IS NOT NULL AND line_id < last_line_id THEN 'superseded' END,
            CASE WHEN admitted IS NULL THEN 'bad_admit_date' END,
            CASE WHEN discharge_date <> '' AND discharged IS NULL THEN 'bad_discharge_date' END,
            CASE WHEN discharged < admitted THEN 'discharge_before_admit' END] IF p IS NOT NULL] AS problems
        FROM dated)
"""

RECONCILE_PARENT_CHILD_KEYS = """
    WITH parents AS (SELECT eid, count(*) AS n FROM encounters GROUP BY eid),
    children AS (SELECT eid, count(*) AS n FROM diagnoses GROUP BY eid),
    keys AS (
        SELECT coalesce(p.eid, c.eid) AS eid, coalesce(p.n, 0) AS parent_rows, coalesce(c.n, 0) AS child_rows
        FROM parents p FULL JOIN children c ON p.eid IS NOT DISTINCT FROM c.eid)
    SELECT *, CASE WHEN eid IS NULL THEN 'no_key' WHEN parent_rows = 0 THEN 'orphan'
                   WHEN parent_rows > 1 THEN 'repeated_parent' WHEN child_rows = 0 THEN 'childless' END AS finding
    FROM keys WHERE finding IS NOT NULL
"""
