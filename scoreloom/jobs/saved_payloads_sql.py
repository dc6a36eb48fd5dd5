"""DuckDB reference queries defining the expected output of the saved payload jobs."""

from scoreloom.jobs.cohorts_sql import (
    CLINIC_MESSAGES,
    SAVED_RECORDS,
    build_json_array,
    get_json_members,
    number,
    build_json_object,
    rules,
    parse_strict_date,
    filter_json_strings,
)


def _text(json_expr: str, field_name: str) -> str:
    return f"(CASE WHEN json_type({json_expr}, '$.{field_name}') = 'VARCHAR' THEN {json_expr} ->> '$.{field_name}' END)"


def _as_list(json_expr: str) -> str:
    return f"CASE WHEN json_type({json_expr}) = 'ARRAY' THEN json_extract({json_expr}, '$[*]') ELSE [{json_expr}] END"


FILTER_BY = f"""
    SELECT record_id, common_id, payload, meta FROM {SAVED_RECORDS}
    WHERE flow_name = 'lab_review' AND step_number = 2
      AND (document ->> 'abnormal') = 'True' AND try_cast(document ->> 'result_value' AS DOUBLE) > 20
"""

TOTAL_CLAIMS = f"""
    WITH claims AS (
        SELECT record_id, common_id, document -> '$.claim.lines' AS given,
               CASE WHEN json_type(given) IN ('ARRAY', 'OBJECT') THEN {_as_list("given")} END AS lines,
               [json_extract(l, '$.units')::BIGINT FOR l IN lines IF json_type(l, '$.units') IN ('BIGINT', 'UBIGINT')]
                   AS units
        FROM {CLINIC_MESSAGES})
    SELECT record_id, common_id,
           coalesce('{{"lines":' || len(lines) || ',"units":' || coalesce(list_sum(units), 0) || '}}', 'null')
               AS payload,
           '{{"without_units":' || len(lines) - len(units) || '}}' AS meta
    FROM claims
"""

MAP_SAVED_CODES = f"""
    WITH hits AS (
        SELECT record_id, common_id,
               [c FOR c IN {filter_json_strings(f"[json_extract(e, '$.code') FOR e IN {_as_list('listed')}]")}
                IF c IN ('N10', 'N11', 'Q47')] AS codes,
               MAP {{'N10': '"kidney"', 'N11': '["kidney","chronic"]', 'Q47': '"common"'}} AS rules
        FROM (SELECT *, document -> '$.dx_list' AS listed FROM {SAVED_RECORDS})
        WHERE flow_name = 'ward_risk' AND step_number = 4 AND json_type(listed) <> 'NULL')
    SELECT record_id, common_id, '{{"flags":' || {
        build_json_array("[trim(rules[c], '[]') FOR c IN codes]")
    } || '}}' AS payload,
           {build_json_array("['{' || to_json(c) || ':' || rules[c] || '}' FOR c IN codes]")} AS meta
    FROM hits
"""

RESCORE_SAVED_INDICATORS = f"""
    WITH flags AS (
        SELECT record_id, common_id, CASE json_type(document) WHEN 'OBJECT' THEN json_keys(document) END AS names
        FROM {SAVED_RECORDS} WHERE flow_name = 'ward_risk' AND step_number = 6)
    SELECT record_id, common_id,
           1 / (1 + exp(3.2 - 1.1 * ('grp_a' IN names)::DOUBLE - 0.9 * ('grp_b' IN names)::DOUBLE
                            - 1.6 * ('grp_g' IN names)::DOUBLE)) AS score,
           CASE WHEN names IS NOT NULL THEN [t FOR t IN ['grp_g', 'grp_a', 'grp_b'] IF t IN names] || ['intercept'] END
               AS included,
           CASE WHEN names IS NOT NULL THEN [t FOR t IN ['grp_g', 'grp_a', 'grp_b'] IF t NOT IN names] END
               AS not_included
    FROM flags
"""

FILTER_DOCUMENTS = f"""
    SELECT record_id, common_id, payload, meta FROM {SAVED_RECORDS}
    WHERE flow_name = 'ward_risk' AND step_number = 8 AND {number("document -> '$.model_score.score'")} > 0.05
      AND len([d FOR d IN json_extract(document, '$.dx_list[*]')
               IF json_extract(d, '$.code')::VARCHAR = '"Q47"' AND json_extract(d, '$.poa')::VARCHAR = '"1"']) > 0
"""

FILTER_AND_WRAP_PAYLOADS = f"""
    SELECT record_id, common_id, '{{"message":' || document || '}}' AS payload, meta FROM {CLINIC_MESSAGES}
    WHERE common_id IS NOT NULL AND list_contains(json_keys(document), 'claim')
      AND CASE WHEN json_valid(meta) THEN {number("meta -> '$.version'")} END >= 2
"""

SWAP_META_TO_PAYLOAD = f"""
    SELECT record_id, step_number, common_id, s.meta AS payload, NULL::VARCHAR AS meta
    FROM {SAVED_RECORDS} s WHERE flow_name = 'ward_risk'
"""

_MERGED_MEMBERS = f"""{get_json_members("b.document")}
    || [o FOR o IN {get_json_members("a.document")} IF NOT list_contains(json_keys(b.document), o.k)]"""

MERGE_SCHEMALESS = f"""
    SELECT a.record_id AS left_id, b.record_id AS right_id, a.common_id,
           CASE WHEN a.document IS NULL OR b.document IS NULL THEN a.document::VARCHAR
                WHEN json_type(a.document) = 'OBJECT' AND json_type(b.document) = 'OBJECT' THEN {build_json_object(_MERGED_MEMBERS)}
                ELSE {build_json_array(f"{_as_list('a.document')} || {_as_list('b.document')}")} END AS payload
    FROM {CLINIC_MESSAGES} a
    LEFT JOIN (SELECT * FROM {SAVED_RECORDS} WHERE flow_name = 'clinic_feed' AND step_number = 5) b
        ON a.job_id = b.job_id AND a.common_id = b.common_id
"""

TRANSFORM_IDENTITY = (
    "SELECT record_id, common_id, payload, NULL::VARCHAR AS meta FROM step_records"
)

_LOWERCASED_ELEMENT = f"""[
    {{'k': f.k, 'v': CASE WHEN f.k = 'code' AND json_type(f.v) = 'VARCHAR'
                          THEN to_json(lower(f.v ->> '$'))::VARCHAR ELSE f.v END}}
    FOR f IN {get_json_members("e")}]"""
_LOWERCASED_LIST = f"""[
    CASE WHEN json_type(e) = 'OBJECT' THEN {build_json_object(_LOWERCASED_ELEMENT)} ELSE e::VARCHAR END
    FOR e IN json_extract(t.v, '$[*]')]"""
_LOWERCASED_MEMBERS = f"""[
    {{'k': t.k, 'v': CASE WHEN json_type(t.v) = 'ARRAY' THEN {build_json_array(_LOWERCASED_LIST)} ELSE t.v END}}
    FOR t IN {get_json_members("document")}]"""

LOWER_CASE_NESTED_CODES = f"""
    SELECT record_id, common_id,
           CASE WHEN json_type(document) = 'OBJECT' THEN {build_json_object(_LOWERCASED_MEMBERS)}
                ELSE document::VARCHAR END AS payload,
           NULL::VARCHAR AS meta
    FROM {CLINIC_MESSAGES}
"""

MAP_CODES_DEEP_PATH = f"""
    WITH claims AS (
        SELECT record_id, common_id, document -> '$.claim.lines' AS lines FROM {CLINIC_MESSAGES}
        WHERE json_type(lines) <> 'NULL'),
    listed AS (
        SELECT record_id, {filter_json_strings(f"[json_extract(e, '$.code') FOR e IN {_as_list('lines')}]")} AS codes
        FROM claims),
    hits AS (
        SELECT record_id, flatten(list(given ORDER BY place)) AS given
        FROM (SELECT record_id, unnest(codes) AS code, generate_subscripts(codes, 1) AS place FROM listed)
        JOIN {rules("mixed")} USING (code) WHERE given IS NOT NULL GROUP BY record_id)
    SELECT record_id, common_id, {build_json_array("given")} AS mapped FROM claims LEFT JOIN hits USING (record_id)
"""

INDICATORS_FROM_PAYLOADS = f"""
    SELECT record_id, common_id, [{{'name': n, 'value': 1::DOUBLE}} FOR n IN list_sort(list_distinct(
        CASE json_type(document) WHEN 'OBJECT' THEN json_keys(document)
                                 WHEN 'ARRAY' THEN {filter_json_strings("json_extract(document, '$[*]')")} END))] AS indicators
    FROM {CLINIC_MESSAGES}
"""

FLATTEN_SAVED_DOCUMENTS = f"""
    WITH parents AS (
        SELECT *, json_extract(document, '$.dx_list[*]') AS elements FROM {SAVED_RECORDS}
        WHERE flow_name = 'ward_risk' AND step_number = 8 AND status = 'Finished' AND json_type(document) = 'OBJECT'),
    children AS (
        SELECT record_id, generate_subscripts(elements, 1)::INT AS element_no, unnest(elements) AS element FROM parents)
    SELECT record_id, element_no, job_id, common_id, {_text("document", "person_id")} AS person_id,
           {parse_strict_date(_text("document", "admit_date"))} AS admit_date,
           {number("document -> '$.model_score.score'")} AS score,
           {_text("element", "code")} AS code, {_text("element", "poa")} AS poa
    FROM parents LEFT JOIN children USING (record_id)
"""
