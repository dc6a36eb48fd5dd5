"""DuckDB reference queries defining the expected output of the timeline jobs."""

from scoreloom.jobs.cohorts_sql import DATED_ENCOUNTERS, parse_strict_date

LAB_FEATURES_AS_OF = """
    WITH usable AS (
        SELECT DISTINCT result_id, eid, rtrim(test_code, ' ') AS test, result_value, taken_at FROM lab_results
        WHERE test_code IS NOT NULL AND result_value IS NOT NULL),
    known AS (
        SELECT feature_id, f.eid, test, result_id, result_value,
               row_number() OVER (PARTITION BY feature_id, test ORDER BY taken_at DESC, result_id DESC) AS place
        FROM feature_records f LEFT JOIN usable u ON u.eid = f.eid AND taken_at <= recorded_at)
    SELECT feature_id, eid, count(test) AS known_count,
           coalesce(list({'test': test, 'result_id': result_id, 'result_value': result_value} ORDER BY test)
                    FILTER (place = 1 AND test IS NOT NULL), []) AS latest
    FROM known GROUP BY feature_id, eid
"""

LABEL_READMISSIONS = f"""
    WITH stays AS (
        SELECT eid, person_id, admitted, {parse_strict_date("discharge_date")} AS discharged
        FROM {DATED_ENCOUNTERS} WHERE person_id <> '')
    SELECT s.eid, n.eid AS next_eid, (n.admitted - s.discharged)::INT AS gap_days,
           CASE WHEN gap_days <= 30 THEN true
                WHEN (SELECT max(admitted) FROM stays) - s.discharged >= 30 THEN false END AS readmitted
    FROM stays s LEFT JOIN stays n ON n.person_id = s.person_id AND n.admitted > s.discharged
    WHERE s.discharged >= s.admitted
    QUALIFY row_number() OVER (PARTITION BY s.eid ORDER BY n.admitted, n.eid) = 1
"""

LINK_STAYS_INTO_EPISODES = f"""
    WITH stays AS (
        SELECT eid, person_id, admitted, greatest(admitted, {parse_strict_date("discharge_date")}) AS last_day
        FROM {DATED_ENCOUNTERS} WHERE person_id <> ''),
    openings AS (
        SELECT DISTINCT person_id, admitted AS episode_start FROM stays own
        WHERE NOT EXISTS (
            FROM stays WHERE person_id = own.person_id AND admitted < own.admitted AND last_day >= own.admitted))
    SELECT eid, first(eid) OVER episode AS episode_id, row_number() OVER episode AS stay_no, episode_start,
           max(last_day) OVER (PARTITION BY s.person_id, episode_start) AS episode_end
    FROM stays s ASOF JOIN openings o ON s.person_id = o.person_id AND admitted >= episode_start
    WINDOW episode AS (PARTITION BY s.person_id, episode_start ORDER BY admitted, eid)
"""
