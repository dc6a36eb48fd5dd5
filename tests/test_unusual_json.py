"""Tests that valid JSON exceeding default parser limits is never dropped or altered. All test data is synthetic."""

import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom.frames import create_local_df, materialize
from scoreloom.functions import exact_json, variants
from scoreloom.functions.payloads import Payload
from scoreloom.jobs.site_plugins import lower_case_codes
from scoreloom.operators.mapping import map_codes
from scoreloom.operators.merging import MergeInput, merge
from scoreloom.operators.reshaping import filter_records, to_indicators
from scoreloom.operators.transforms import apply_transform
from scoreloom.sinks.json_files import read_json_arrays, write_file, write_json_lines
from scoreloom.sources.dictionaries import CodeDictionary
from tests.helpers import make_records, settings, values

EDGE_CASE_JSON = {
    "long string": f'"{"a" * 20_000_001}"',
    "long key": f'{{"{"k" * 50_001}":1}}',
    "long integer": "9" * 1001,
    "deep": "[" * 1100 + "]" * 1100,
    "wide numbers": f'[1e400,-2.5E-400,{"1" * 45},0.{"3" * 40},"1e400 {"1" * 45}",7]',
}

MALFORMED_JSON = [
    *(
        "",
        "[1,]",
        "{,}",
        '{"a"}',
        '{"a":1,}',
        "{1:2}",
        "[1 2]",
        "[}",
        "01",
        "-",
        "1.",
        "+1",
        "nul",
        "NaN",
        "'a'",
    ),
    *(
        '"a',
        '"\\x"',
        '"\t"',
        "1,2",
        '1,"a":2',
        "{},0] x",
        "{} {}",
        "[[]",
        f'{{{"1" * 45}:1}}',
        "0" + "1" * 45,
    ),
    *(
        "[" * 5000,
        f'{{"a":[{"{},"  * 5000}',
        f'"{"a" * 5000}","b":1',
        f'{{"{"k" * 50_001}":}}',
    ),
]

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(max_size=3), children, max_size=4),
)


def document(value: str, code: str = "A") -> str:
    return f'{{"dx":[{{"code":"{code}"}}],"k":"x","note":{value}}}'


def stored(spark, payloads: list[str]):
    rows = [("key", payload, None, seq) for seq, payload in enumerate(payloads)]
    return materialize(
        create_local_df(
            spark, rows, "common_id string, data string, meta string, seq bigint"
        )
    )


def assert_texts(df, expected: list[str]) -> None:
    actual_rows = (
        df.select("seq", Payload.of(df).json())
        .toArrow()
        .to_pandas()
        .to_numpy()
        .tolist()
    )
    is_equal = [
        payload for _, payload in sorted(actual_rows, key=lambda row: str(row[0]))
    ] == expected
    assert is_equal  # Comparing inside the assert would make pytest print millions of characters on failure.


@pytest.fixture(params=[False, True], ids=["in the JVM", "long keys"])
def notes(request, spark):
    with settings(spark, {variants.LONG_KEYS_SETTING: str(request.param).lower()}):
        yield [
            value
            for name, value in EDGE_CASE_JSON.items()
            if (name == "long key") == request.param
        ] + ["1"]


def test_filter_records_keeps_and_wraps_edge_case_json(spark, notes):
    df = stored(spark, list(map(document, notes)))
    assert filter_records(df, "data->>'k' = 'x'").count() == len(notes)
    assert_texts(
        filter_records(df, "data->>'k' = 'x'", "all"),
        [f'{{"all":{document(note)}}}' for note in notes],
    )


def test_code_mapping_indicators_and_lowercasing_handle_edge_case_json(spark, notes):
    df = stored(spark, list(map(document, notes)))
    mapped_df = map_codes(
        df, ["dx", "code"], CodeDictionary.from_mapping(spark, {"A": "hit"})
    )
    assert values(mapped_df) == [["hit"]] * len(notes)
    assert values(to_indicators(df)) == [{"dx": 1, "k": 1, "note": 1}] * len(notes)
    assert_texts(
        apply_transform(df, lower_case_codes), [document(note, "a") for note in notes]
    )


def test_merge_preserves_edge_case_json(spark, notes):
    update_input = MergeInput(
        make_records(spark, [("key", {"dx": [{"code": "B"}]})]), unique_keys=True
    )
    merged_df = merge([stored(spark, list(map(document, notes))), update_input])
    assert_texts(merged_df, [document(note, "B") for note in notes])


def test_sinks_write_edge_case_json_with_default_config(spark, tmp_path):
    payloads = sorted(map(document, [*EDGE_CASE_JSON.values(), '{"Ａ":1,"😀":2}']))
    df = stored(spark, payloads)
    write_file(df, str(tmp_path / "arrays"))
    write_json_lines(df, str(tmp_path / "lines"), single_file=True)
    array_payloads = sorted(
        read_json_arrays(spark, str(tmp_path / "arrays")).toArrow()[0].to_pylist()
    )
    is_equal = (
        array_payloads == Path(tmp_path, "lines").read_text().splitlines() == payloads
    )
    assert is_equal


def test_derived_payloads_are_written_with_keys_sorted_by_code_point(spark, tmp_path):
    write_json_lines(
        stored(spark, ['{"😀":1,"x":2,"Ａ":3}']),
        str(tmp_path / "out"),
        ["😀", "Ａ"],
        single_file=True,
    )
    assert Path(tmp_path, "out").read_text() == '{"Ａ":3,"😀":1}\n'


def test_filters_and_indicators_treat_oversized_numbers_as_numeric(spark):
    df = stored(
        spark, [f'{{"n":{"1" * 45}}}', '{"n":1e400}', '{"n":5}', f'[{"1" * 45},"a"]']
    )
    assert (
        filter_records(df, "try_variant_get(data, '$.n', 'double') > 1e44").count() == 2
    )
    assert (
        filter_records(df, lambda data, _: data.member("n").number() > 1e44).count()
        == 2
    )
    assert filter_records(df, f"data->>'n' = '{'1' * 45}'").count() == 1
    assert values(to_indicators(df))[-1] == {"a": 1}


@pytest.mark.parametrize(
    "text",
    [
        EDGE_CASE_JSON["long key"],
        "[" * 2500 + "]" * 2500,
        json.dumps(f"{variants.NUMBER_SENTINEL}1"),
    ],
    ids=["long key", "too deep", "reserved characters"],
)
def test_raises_when_json_is_not_representable_as_variant(spark, text):
    with pytest.raises(PySparkException, match="cannot be held"):
        to_indicators(stored(spark, [text])).collect()


def test_jvm_and_python_parsers_return_null_for_malformed_json_of_any_size(spark):
    assert (
        stored(spark, MALFORMED_JSON)
        .where(variants.parse(F.col("data")).isNotNull())
        .select("seq")
        .collect()
        == []
    )
    assert set(map(exact_json.compact, MALFORMED_JSON)) == {None}


@given(JSON_VALUES, st.sampled_from([None, 2]))
@hypothesis_settings(max_examples=200, deadline=None)
def test_compact_preserves_values_and_sorts_keys(value, indent):
    compacted = exact_json.compact(json.dumps(value, indent=indent))
    assert json.dumps(json.loads(compacted)) == json.dumps(value, sort_keys=True)
    assert exact_json.compact(compacted) == compacted


def test_jvm_and_python_serialize_json_identically(spark):
    numbers = "[0, -0, -0.0, 1.50, 100, 10.0, 0.000001, 1e-7, 1.25E+10, 5e-3, 12345678901234567890123, 1e400]"
    payloads = [
        numbers,
        r'["\u001f\u007f\b\f\n\/é\\u001f", "😀", "\ud800"]',
        '{"b":1, "a":{}, "b":null}',
    ]
    jvm_df = (
        stored(spark, [*payloads, " null "])
        .orderBy("seq")
        .select(variants.write(variants.parse(F.col("data"))))
    )
    assert [row[0] for row in jvm_df.collect()] == [
        *map(exact_json.compact, payloads),
        "null",
    ]
