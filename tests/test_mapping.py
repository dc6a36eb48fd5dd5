"""Tests for mapping codes with lookup dictionaries."""

import json

import pytest

from scoreloom.operators.mapping import resolve_replacements, map_codes
from scoreloom.sources.dictionaries import CodeDictionary, load_dictionary
from tests.helpers import (
    MISSING,
    collect_key_values,
    get_physical_plan,
    make_records,
    values,
)

RULES = {
    "a": ["X", "Y"],
    "b": 7,
    "c": [],
    "1": "one",
    "o": {"k": [1]},
    "n": [[1], None],
    "null": None,
    'q"': "Q",
}


@pytest.fixture(params=["inline", "file", "file too large to broadcast"])
def dictionary(request, spark, tmp_path):
    if request.param == "inline":
        return load_dictionary(spark, rules=RULES)
    if request.param != "file":
        request.getfixturevalue("strained")
    (tmp_path / "rules.json").write_text(json.dumps(RULES, indent=2))
    return load_dictionary(
        spark, str(tmp_path / "rules.json"), rules={"A": "overridden"}
    )


@pytest.mark.parametrize("schema", [None, "dx array<struct<code:string>>"])
def test_maps_codes_in_order_and_records_applied_rules_in_meta(
    spark, dictionary, schema
):
    codes = ["a", "b", "A", "c", None, "o", "n", "null", 'q"', "a"]
    mapped = map_codes(
        make_records(spark, [("k", {"dx": [{"code": c} for c in codes]})], schema),
        ["dx", "code"],
        dictionary,
    )
    assert values(mapped) == [["X", "Y", {"k": [1]}, [1], None, "Q", "X", "Y"]]
    assert values(mapped, "meta") == [
        [{code: RULES[code]} for code in ("a", "c", "o", "n", 'q"', "a")]
    ]


def test_drops_records_with_missing_list_but_keeps_unmatched_records(spark, dictionary):
    payloads = {
        "no parent": {"other": 1},
        "null list": {"claim": {"lines": None}},
        "list on the way": {"claim": [{"lines": [{"code": "1"}]}]},
        "no payload": MISSING,
        "empty": {"claim": {"lines": []}},
        "no hits": {
            "claim": {"lines": [{"code": 1}, {"Code": "1"}, "1", [{"code": "1"}]]}
        },
        "lone element": {"claim": {"lines": {"code": "1"}}},
    }
    mapped = map_codes(
        make_records(spark, list(payloads.items())),
        ["claim", "lines", "code"],
        dictionary,
        "tags",
    )
    assert collect_key_values(mapped) == [
        ("empty", {"tags": []}),
        ("no hits", {"tags": []}),
        ("lone element", {"tags": ["one"]}),
    ]


@pytest.mark.parametrize(
    ("payload", "schema", "expected"),
    [("1", "code string", ["one"]), (1, "code int", [])],
)
def test_accepts_field_name_as_path_and_ignores_numeric_codes(
    spark, payload, schema, expected
):
    records = make_records(spark, [("k", {"code": payload})] * 2, schema)
    assert (
        values(
            map_codes(records, "code", CodeDictionary.from_mapping(spark, {"1": "one"}))
        )
        == [expected] * 2
    )


@pytest.mark.parametrize(
    ("size", "is_shuffled"), [(0, False), (500, False), (60_000, True)]
)
def test_shuffles_only_for_large_dictionaries(spark, size, is_shuffled):
    rules = {f"é{n}": f"label {n % 7}" for n in range(size)}
    codes = [f"é{n}" for n in range(501)]
    records = make_records(spark, [("k", [{"code": code} for code in codes])] * 2)
    mapped = map_codes(records, ["code"], CodeDictionary.from_mapping(spark, rules))
    assert values(mapped) == [[rules[code] for code in codes if code in rules]] * 2
    assert ("Exchange" in get_physical_plan(mapped)) == is_shuffled


def test_dictionary_file_must_contain_json_object(spark, tmp_path):
    (tmp_path / "rules.json").write_text("[1]")
    with pytest.raises(ValueError, match="does not hold a JSON object"):
        CodeDictionary.from_json_file(
            spark, str(tmp_path / "rules.json")
        ).rules.collect()


def test_resolves_replacements_transitively_and_flags_cycles(spark):
    chain = {f"c{n}": f"c{n + 1}" for n in range(33)}
    dictionary = CodeDictionary.from_mapping(
        spark, {**chain, "c33": None, "in": "x", "x": "y", "y": "x", "me": "me"}
    )
    assert {
        code: tuple(rest) for code, *rest in resolve_replacements(dictionary).collect()
    } == {
        **{f"c{n}": ("c33", 33 - n, False) for n in range(33)},
        **dict.fromkeys(["in", "x", "y", "me"], (None, None, True)),
    }
