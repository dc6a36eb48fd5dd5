"""Tests for filters, indicators and user-defined transforms."""

import pytest
from pyspark.sql import functions as F

from scoreloom.frames import create_local_df
from scoreloom.jobs.site_plugins import lower_case_codes
from scoreloom.operators.reshaping import swap_meta, to_indicators
from scoreloom.operators.transforms import (
    ListSummary,
    apply_transform,
    python_transform,
    aggregate_payloads_by_key,
)
from scoreloom.plugins import Plugins
from tests.helpers import MISSING, collect_key_values, make_records, values


@pytest.mark.parametrize("size", [1000, 5 * 2**20])
def test_duplicate_json_keys_keep_last_value_regardless_of_payload_size(spark, size):
    padding = "x" * size
    texts = [
        '{"a":1,"z":"%s","b":{"c":[1],"c":null},"a":2}' % padding,
        "{'z':'%s'}" % padding,
    ]
    records = create_local_df(
        spark, list(enumerate(texts)), "seq int, data string"
    ).withColumn("common_id", F.lit("k"))
    assert values(records) == [{"a": 2, "b": {"c": None}, "z": padding}, MISSING]


def test_swap_meta_replaces_payload_and_clears_meta(spark):
    swapped = swap_meta(make_records(spark, [("k", 1, {"row": 1}), ("k", 2)]))
    assert (values(swapped), values(swapped, "meta")) == (
        [{"row": 1}, MISSING],
        [MISSING, MISSING],
    )


@pytest.mark.parametrize(
    ("payload", "schema", "expected"),
    [
        (["X", "x", "X", None], "array<string>", {"X": 1.0, "x": 1.0}),
        (["X", 1, {"a": 1}], None, {"X": 1.0}),
        ([], None, {}),
        ({"tags": ["X"]}, "tags array<string>, absent int", {"tags": 1.0}),
        ({"a": None}, None, {"a": 1.0}),
        ("X", None, MISSING),
    ],
)
def test_to_indicators_encodes_presence(spark, payload, schema, expected):
    assert values(to_indicators(make_records(spark, [("k", payload)], schema))) == [
        expected
    ]


def test_built_in_transforms_take_precedence_and_unknown_names_are_rejected(spark):
    plugins = Plugins()
    plugins.transforms.register("Identity", lambda payload: (F.lit("0"), None))
    transformed = apply_transform(
        make_records(spark, [("k", [1], "old")]), plugins.transforms.get("Identity")
    )
    assert (values(transformed), values(transformed, "meta")) == ([[1]], [MISSING])
    with pytest.raises(ValueError, match="Unknown transform 'identity'"):
        plugins.transforms.get("identity")


def test_python_transform_wraps_plain_function(spark):
    def sum_payload(payload):
        return {"total": sum(payload)}, {"count": len(payload)} if payload else None

    summed = apply_transform(
        make_records(spark, [("a", [1, 2]), ("b", [])], "array<int>"),
        python_transform(sum_payload),
    )
    assert collect_key_values(summed) == [("a", {"total": 3}), ("b", {"total": 0})]
    assert values(summed, "meta") == [{"count": 2}, MISSING]


@pytest.mark.parametrize("schema", [None, "dx array<struct<code:string,poa:string>>"])
def test_lower_case_codes_modifies_only_code_fields(spark, schema):
    records = make_records(
        spark,
        [("k", {"dx": [{"code": "ÄN10 ", "poa": "Y"}, {"poa": "N"}, None]})],
        schema,
    )
    assert values(apply_transform(records, lower_case_codes)) == [
        {"dx": [{"code": "än10 ", "poa": "Y"}, {"poa": "N"}, None]}
    ]


def test_list_summary_preserves_order_for_hot_key(spark, strained):
    concat_summary = ListSummary(lambda items: items["n"], F.concat)
    records = make_records(
        spark, [("hot", {"n": n}) for n in range(20)] + [("rare", {"n": 0})], "n int"
    )
    assert collect_key_values(
        aggregate_payloads_by_key(records.repartition(3), concat_summary)
    ) == [("hot", list(range(20))), ("rare", [0])]
