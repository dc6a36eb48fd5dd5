"""Tests that compare schemaless operators with plain Python reference implementations on random JSON."""

import random

import pytest

from scoreloom.functions.payloads import Payload
from scoreloom.functions.variants import compact_json
from scoreloom.jobs.site_plugins import lower_case_codes
from scoreloom.operators.merging import merge
from scoreloom.operators.nesting import nest
from scoreloom.operators.reshaping import to_indicators
from scoreloom.operators.transforms import apply_transform
from tests.helpers import MISSING, collect_key_values, make_records, values

NAMES = ["code", "Code", "", "a.b", 'q"', "it's", "$", "[0]", "é", "😀", "\\", "İß"]
SCALARS = [
    *NAMES,
    "null",
    "1",
    "\n\t\0",
    None,
    True,
    False,
    0,
    -7,
    2**70,
    0.1,
    -1234.5678,
    0.001,
]


def random_value(rng, depth=3):
    kind = rng.randrange(3) if depth else 0
    if kind == 0:
        return rng.choice(SCALARS)
    items = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        items
        if kind == 1
        else {rng.choice(NAMES + ["code"] * 6): item for item in items}
    )


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(11)
    return [random_value(rng) for _ in range(2000)]


def numbered(spark, payloads):
    return make_records(
        spark, [(str(index), payload) for index, payload in enumerate(payloads)]
    )


def texts(records):
    return [
        row[0]
        for row in records.orderBy("seq").select(Payload.of(records).json()).collect()
    ]


def test_serializes_to_compact_json_with_sorted_keys(spark, payloads):
    assert texts(numbered(spark, payloads)) == list(map(compact_json, payloads))


def test_nest_preserves_all_payloads(spark, payloads):
    records = make_records(
        spark, [(str(index % 7), payload) for index, payload in enumerate(payloads)]
    )
    assert collect_key_values(nest(records.repartition(5))) == [
        (str(key), payloads[key::7]) for key in range(7)
    ]


def test_merge_matches_python_reference(spark, payloads):
    def merge_payloads(*sides):
        if all(isinstance(side, dict) for side in sides):
            return sides[0] | sides[1]
        return [
            item
            for side in sides
            for item in (side if isinstance(side, list) else [side])
        ]

    merged = merge([numbered(spark, payloads), numbered(spark, payloads[::-1])])
    assert texts(merged) == list(
        map(compact_json, map(merge_payloads, payloads, payloads[::-1]))
    )


def test_to_indicators_matches_python_reference(spark, payloads):
    assert values(to_indicators(numbered(spark, payloads))) == [
        (
            {name: 1.0 for name in payload if isinstance(name, str)}
            if isinstance(payload, (list, dict))
            else MISSING
        )
        for payload in payloads
    ]


def test_lower_case_codes_matches_python_reference(spark, payloads):
    def lowercase_element_code(element):
        has_code = isinstance(element, dict) and isinstance(element.get("code"), str)
        return element | {"code": element["code"].lower()} if has_code else element

    expected = [
        (
            {
                name: (
                    list(map(lowercase_element_code, item))
                    if isinstance(item, list)
                    else item
                )
                for name, item in payload.items()
            }
            if isinstance(payload, dict)
            else payload
        )
        for payload in payloads
    ]
    assert expected != payloads
    assert texts(apply_transform(numbered(spark, payloads), lower_case_codes)) == list(
        map(compact_json, expected)
    )


def test_large_payload_is_not_truncated(spark):
    payload = {"note": "x" * 5_000_000, "codes": list(range(1000))}
    assert values(numbered(spark, [payload])) == [payload]
