"""Tests for nesting, merging and concatenating records."""

import pytest

from scoreloom.operators.merging import MergeInput, concatenate, merge
from scoreloom.operators.nesting import nest, nest_in_pages
from tests.helpers import MISSING, collect_key_values, make_records, values


@pytest.mark.parametrize("schema", [None, "n int", "map<string,int>"])
def test_nest_preserves_input_order_duplicates_and_meta_alignment(spark, schema):
    rows = [
        ("9", {"n": 3}, 1),
        (None, {"n": 0}, 2),
        ("9", MISSING, 3),
        ("10", {"n": 2}),
        ("9", {"n": 3}, 5),
    ]
    nested = nest(make_records(spark, rows, schema).repartition(3), "items")
    assert collect_key_values(nested) == [
        ("10", {"items": [{"n": 2}]}),
        ("9", {"items": [{"n": 3}, None, {"n": 3}]}),
        (None, {"items": [{"n": 0}]}),
    ]
    assert values(nested, "meta") == [[None], [1, 3, 5], [2]]


def test_nest_in_pages_preserves_all_elements_of_hot_key(spark, strained):
    records = make_records(spark, [("hot", n) for n in range(7)] + [("rare", 7)])
    assert collect_key_values(nest_in_pages(records, 3)) == [
        ("hot", [0, 1, 2]),
        ("hot", [3, 4, 5]),
        ("hot", [6]),
        ("rare", [7]),
    ]


@pytest.mark.parametrize(
    ("left", "left_schema", "right", "right_schema", "expected"),
    [
        ({"a": 1, "b": 1}, "a int, b int", {"b": 2}, "a int, b int", {"a": 1, "b": 2}),
        (
            {"a": {"x": 1}},
            "a struct<x:int>",
            {"a": {"y": 2}},
            "a struct<y:int>",
            {"a": {"y": 2}},
        ),
        ({"site": 1}, "site int", {"Site": 2}, "Site int", {"site": 1, "Site": 2}),
        ({"a.b": 1}, "`a.b` int", {"c": 2}, "map<string,int>", {"a.b": 1, "c": 2}),
        ({"a": 1}, "a int", ["X"], "array<string>", [{"a": 1}, "X"]),
        ([1], "array<int>", [2, 3], "array<int>", [1, 2, 3]),
        ({"a": 1}, "a int", MISSING, "b int", {"a": 1}),
        (MISSING, "a int", {"b": 1}, "b int", MISSING),
        ({"a": 1}, None, {"a": None}, None, {"a": None}),
        (None, None, "x", None, [None, "x"]),
    ],
)
def test_typed_and_schemaless_payloads_merge_identically(
    spark, left, left_schema, right, right_schema, expected
):
    for first_schema, second_schema in {
        (left_schema, right_schema),
        (None, right_schema),
        (None, None),
    }:
        merged = merge(
            [
                make_records(spark, [("k", left)], first_schema),
                make_records(spark, [("k", right)], second_schema),
            ]
        )
        assert values(merged) == [expected]


def test_merge_left_joins_and_fans_out_only_on_first_two_inputs(spark):
    first = make_records(spark, [("a", 1), (None, 2), ("b", 3)])
    second = make_records(spark, [("a", 10), ("a", 20), (None, 30), ("c", 40)])
    third = make_records(spark, [("b", 100), ("a", 200), ("a", 300)])
    merged = merge(
        [MergeInput(first, "x"), MergeInput(second, "y"), MergeInput(third, "z")]
    )
    assert collect_key_values(merged) == [
        ("a", {"x": 1, "y": 10, "z": 200}),
        ("a", {"x": 1, "y": 20, "z": 200}),
        (None, {"x": 2}),
        ("b", {"x": 3, "z": 100}),
    ]
    assert values(merged, "meta") == [
        [1, 1, 2],
        [1, 2, 2],
        [2, None, None],
        [3, None, 1],
    ]


def test_lineage_identifies_nested_record_by_key(spark):
    records = make_records(spark, [("a", {}), ("b", {})])
    assert values(
        merge([records, nest(records.filter("seq = 1"), "items")]), "meta"
    ) == [["1", "a"], ["2", None]]


def test_merge_requires_at_least_two_inputs(spark):
    with pytest.raises(ValueError, match="at least two"):
        merge([make_records(spark, [])])


@pytest.mark.parametrize("second_schema", ["b string", "b string, A int", None])
def test_concatenate_preserves_payload_structure_and_input_order(spark, second_schema):
    first = make_records(spark, [("k", {"a": 1}), ("k", {"a": 2})], "a int")
    second = make_records(spark, [("k", {"b": "x"})], second_schema)
    assert values(nest(concatenate([first, second, first]))) == [
        [{"a": 1}, {"a": 2}, {"b": "x"}, {"a": 1}, {"a": 2}]
    ]
