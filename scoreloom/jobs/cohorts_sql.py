"""DuckDB subqueries for the cohort selections and features shared across jobs."""


def rules(dictionary_name: str) -> str:
    """Build a subquery of a dictionary's rules: `code`, `rule_json` and `given` (JSON values, null if malformed)."""
    return f"""(
        SELECT code, rule_json, CASE WHEN json_valid(rule_json) THEN
            CASE WHEN json_type(rule_json) = 'ARRAY' THEN json_extract(rule_json, '$[*]')
                 WHEN json_type(rule_json) IN ('VARCHAR', 'OBJECT') THEN [json(rule_json)] END END AS given
        FROM code_rules WHERE dict_name = '{dictionary_name}')"""


def filter_json_strings(values: str) -> str:
    """Build an expression that extracts the strings from a list of JSON values."""
    return f"[v ->> '$' FOR v IN {values} IF json_type(v) = 'VARCHAR']"


def labels(dictionary_name: str = "conditions", diagnoses: str = "diagnoses") -> str:
    """Build a subquery of `eid` and sorted, distinct `labels` for each encounter with diagnoses."""
    return f"""(
        SELECT eid, list_sort(list_distinct(flatten(list(coalesce({filter_json_strings("given")}, []))))) AS labels
        FROM {diagnoses} LEFT JOIN {rules(dictionary_name)} USING (code) WHERE eid IS NOT NULL GROUP BY eid)"""


def select_model_terms(model_name: str) -> str:
    """Build a subquery of each `term` and `coefficient` in a model."""
    return f"""(
        SELECT t.key AS term, t.value::DOUBLE AS coefficient
        FROM scoring_models, json_each(coefficients) t WHERE model_name = '{model_name}')"""


def with_condition_risk(relation: str) -> str:
    """Build a subquery that adds the condition model's `z` and `score`; both are null when `labels` is null."""
    return f"""(
        SELECT *, 1 / (1 + exp(-z)) AS score FROM (
            SELECT *, CASE WHEN labels IS NOT NULL THEN (
                SELECT coalesce(sum(coefficient), 0) FROM {select_model_terms("condition_risk")}
                WHERE term = 'intercept' OR list_contains(labels, term)) END AS z
            FROM {relation}))"""


def number(value: str) -> str:
    """Build an expression that casts a JSON number to a double and returns null for other types."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END"


# Assessments whose features are a valid JSON object, and those features exploded into key-value rows.
_VALID_FEATURE_RECORDS = """(
    SELECT * FROM feature_records WHERE CASE WHEN json_valid(features) THEN json_type(features) = 'OBJECT' END)"""
MEASUREMENTS = f"""(
    SELECT feature_id, f.key AS term, {number("f.value")} AS value
    FROM {_VALID_FEATURE_RECORDS}, json_each(features) f WHERE f.type <> 'NULL' AND f.key <> 'intercept')"""


def predicted(model_name: str, measurements: str = MEASUREMENTS) -> str:
    """Build a subquery of scorable assessments: `feature_id`, `eid`, `recorded_at`, `z` and `probability`."""
    return f"""(
        SELECT *, 1 / (1 + exp(least(-z, 709))) AS probability FROM (
            SELECT feature_id, eid, recorded_at, coalesce(sum(coefficient * value), 0)
                + (SELECT coalesce(sum(coefficient), 0) FROM {select_model_terms(model_name)} WHERE term = 'intercept') AS z
            FROM {_VALID_FEATURE_RECORDS} LEFT JOIN (SELECT * FROM {measurements} JOIN {select_model_terms(model_name)} USING (term)) USING (feature_id)
            GROUP BY feature_id, eid, recorded_at HAVING count(term) = count(value)))"""


def safe_exp(z: str) -> str:
    """Build an expression for exp(z) that returns infinity on overflow."""
    return f"CASE WHEN {z} > 709.782712893384 THEN 'infinity'::DOUBLE ELSE exp({z}) END"


def parse_strict_date(column: str) -> str:
    """Build an expression that parses a date in exactly yyyy-MM-dd format, returning null if invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({column} AS DATE) END"


def clean_text(column: str) -> str:
    """Build an expression that normalizes database text to match its representation in a record.

    Replaces NUL characters with spaces, trims trailing whitespace and converts null to the string 'None'.
    """
    return rf"coalesce(regexp_replace(replace({column}, chr(0), ' '), '[\t-\r\x85\p{{Z}}]+$', ''), 'None')"


LATEST_ENCOUNTERS = """(
    SELECT * FROM encounters WHERE eid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eid ORDER BY line_id DESC) = 1)"""

DATED_ENCOUNTERS = f"""(
    SELECT *, {parse_strict_date("admit_date")} AS admitted FROM {LATEST_ENCOUNTERS} WHERE admitted IS NOT NULL)"""

CONDITION_RISK = with_condition_risk(labels())

MORTALITY_OUTCOMES = "(SELECT eid, died FROM outcomes WHERE died IS NOT NULL)"

# Live records inner-joined to their run and step metadata, with the payload parsed as `document`.
SAVED_RECORDS = """(
    SELECT *, CASE WHEN json_valid(payload) THEN json(payload) END AS document
    FROM step_records JOIN step_runs USING (step_run_id) JOIN flow_steps USING (step_id))"""

CLINIC_MESSAGES = f"(SELECT * FROM {SAVED_RECORDS} WHERE flow_name = 'clinic_feed' AND step_number = 4)"


def build_json_object(members: str) -> str:
    """Build an expression that serializes a list of structs (key `k`, JSON text `v`) as a JSON object."""
    serialized_members = f"[to_json(m.k) || ':' || m.v FOR m IN list_sort({members})]"
    return f"'{{' || coalesce(array_to_string({serialized_members}, ','), '') || '}}'"


def get_json_members(value: str) -> str:
    """Build an expression that lists a JSON object's members in the format `build_json_object` expects."""
    return f"[{{'k': p[1], 'v': p[2]::VARCHAR}} FOR p IN list_zip(json_keys({value}), json_extract({value}, '$.*'))]"


def build_json_array(elements: str) -> str:
    """Build an expression that combines serialized JSON elements into a JSON array string."""
    return f"'[' || coalesce(array_to_string({elements}, ','), '') || ']'"
