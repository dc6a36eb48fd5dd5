"""DuckDB reference queries defining the expected output of the publishing jobs."""

PUBLISH_SINGLE_ORDERED_FILES = """
    WITH nested AS (
        SELECT eid, list({'code': coalesce(code, ''), 'eid': eid::VARCHAR, 'poa': coalesce(poa, ''),
                          'seq_id': coalesce(seq_id::VARCHAR, '')} ORDER BY line_id) AS dx_list
        FROM diagnoses WHERE eid IS NOT NULL GROUP BY eid)
    SELECT 'codes.json' AS file_name, row_number() OVER (ORDER BY eid::VARCHAR) AS element_no,
           json_object('dx_list', dx_list)::VARCHAR AS payload
    FROM nested
    UNION ALL
    SELECT 'stays.json', row_number() OVER (ORDER BY line_id),
           json_merge_patch('{}', json_object('drg', coalesce(drg, ''), 'dx_list', dx_list, 'eid', eid::VARCHAR,
               'group_code', coalesce(group_code, ''), 'person_id', coalesce(person_id, '')))::VARCHAR
    FROM encounters LEFT JOIN nested USING (eid) WHERE eid IS NOT NULL
"""
