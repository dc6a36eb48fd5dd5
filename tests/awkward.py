"""Small synthetic tables in which nearly every row is an edge case. Some JSON is intentionally malformed."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.functions.variants import compact_json

FIXED_TABLES = (
    "code_rules",
    "scoring_models",
    "flow_steps",
    "step_runs",
    "flow_files",
    "pmml_documents",
)

# The first ID is a hot key with a third of the child rows.
EIDS = [7, -3, 0, 9, 10, 15, 5_000_000_000, 21, 22, 23, 24, None]
CODES = [
    "N10",
    "N11",
    "n10",
    "Q47",
    "Q47 ",
    "q.47",
    "",
    None,
    "250",
    "Ä1",
    'a,"b"',
    "two\nlines",
    "OLD",
    "L1",
    "SELF",
]
DATES = [
    "2022-01-01",
    "2023-01-01",
    "2022-01-02",
    "2023-01-02",
    "2022-06-04",
    "2023-02-30",
    "2022-1-5",
    "",
    None,
]
COSTS = [0.0, -1.0, None, float("inf"), float("nan"), 900.0, 4e4, 7e3]
TIMES = [
    None,
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 12, 31, 23, 59, 59, 120000),
    datetime(2023, 7, 1),
]

RULES = {
    "conditions": {
        "N10": '"kidney_acute"',
        "N11": '["kidney_failure","heart_failure",7,"kidney_failure"]',
        "Q47": '["bone_failure","gut_minor","intercept"]',
        "": '"Lung_acute"',
        "250": '{"a":1}',
        "Ä1": '["fièvre longue","frail.elder",""]',
        "OLD": "0",
        "L1": "[",
    },
    "conditions_next": {
        "N10": '"kidney_acute"',
        "N11": '"kidney_failure"',
        "n10": '"liver_acute"',
    },
    "mixed": {
        "N10": '""',
        "N11": '[["a"],null,1.5]',
        "Q47": '{"b":"é"}',
        "": "[]",
        "250": '"x"',
        "L1": "{",
        "OLD": "true",
    },
    "categories": {
        "N10": '{"category":"a"}',
        "N11": '[{"category":"b"},"a",{"category":1},{"category":"c"}]',
        "": '"a"',
    },
    "systems": {"a": '["gut",2,"skin"]', "b": '"bone"'},
    "replaced_by": {
        "OLD": '"v0"',
        **{f"v{index}": f'"v{index + 1}"' for index in range(40)},
        "v40": "null",
        "L1": '"L2"',
        "L2": '"L3"',
        "L3": '"L2"',
        "SELF": '"SELF"',
        "N10": '["N11"]',
        "": '"v39"',
    },
}

FEATURES = [
    "{}",
    "[]",
    "null",
    None,
    "",
    '{"age":',
    '{"age":1} x',
    '{"age":1}{"age":2}',
    '[{"age":1}]',
    '{"age":"72"}',
    '{"age":"NaN"}',
    '{"age":true}',
    '{"Age":"x","age":null,"fever":0,"med_006":0}',
    '{"age":99999,"fever":99999}',
    '{"age":-99999}',
    '{"age":61,"device":{"kind":"}"},"intercept":"x"}',
    '{"age":70,"bed.moves":[1],"emergency":1}',
    '{"age":90,"emergency":1,"kidney_acute":"yes","oxygen_gap":12}',
    '{"med_001":1,"med_002":1,"med_005":3,"med_009":1}',
    '{"age":55,"marker_b":-2.25,"prior_stays":2,"pulse_excess":30}',
]
METAS = [
    None,
    "null",
    '{"version":2}',
    '{"version":2.5}',
    '{"version":"3"}',
    '{"version":1}',
    "[1,",
]


def write_tables(tables: dict[str, pa.Table], data_dir: Path) -> str:
    """Write the tables as Parquet in the layout the jobs expect, and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_clinical_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-5, 10 * count), count)

    def sample_fields(*field_choices: list) -> list:
        return [rng.choice(values) for values in field_choices]

    child_eids = [*EIDS[:1] * 5, *EIDS, 404]
    person_ids = ["p1", "p1", "p1", "P1", "p1 ", "p2", "", None]
    birth_fields = (
        ["09", "1", "13", "", None, "١"],
        ["1950", "2030", "50", "1890", None],
    )
    unit_fields = (
        ["701", "", None, "7\0 "],
        ["03", "", None, 'Ward "B", east', "two\r\nlines"],
    )
    lab_rows = [
        (
            result_id,
            *sample_fields(
                child_eids,
                ["A  ", None],
                [1.5, None, -999.0],
                [True, True, False, None],
            ),
        )
        + tuple(
            sample_fields(
                [Decimal("0.00"), Decimal("-12.50"), None],
                [date(2022, 1, 5), None],
                TIMES,
            )
        )
        + (
            rng.choice(
                [
                    None,
                    "",
                    "None",
                    'a|"b"\\',
                    "x\0\r\ny\n",
                    "\n\n",
                    '"',
                    " é\N{IDEOGRAPHIC SPACE}\t\0",
                ]
            ),
        )
        for result_id in sample_ids(60)
    ]
    return {
        "encounters": [
            (
                line_id,
                *sample_fields(
                    [*EIDS, *range(30, 45)],
                    person_ids,
                    *birth_fields,
                    DATES,
                    DATES,
                    *unit_fields,
                    TIMES,
                ),
            )
            for line_id in sample_ids(60)
        ],
        "diagnoses": [
            (
                line_id,
                *sample_fields(
                    [*child_eids, *range(30, 40)],
                    [1, 1, 2, None],
                    ["1", "1", "0", " 1", None],
                    CODES,
                    TIMES,
                ),
            )
            for line_id in sample_ids(150)
        ],
        "lab_results": lab_rows + lab_rows[:1] * 20 + lab_rows[5:9],
        "feature_records": [
            (feature_id, rng.choice(child_eids), features, rng.choice(TIMES))
            for feature_id, features in zip(sample_ids(80), FEATURES * 4)
        ],
        "outcomes": [
            (eid, *sample_fields([True, False, False, None], COSTS))
            for eid in [*EIDS[:-2], *range(30, 45), 405]
        ],
    }
