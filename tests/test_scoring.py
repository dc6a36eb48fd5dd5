"""Tests for the score step with regression and user-defined models."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from scoreloom.models.regression import RegressionModel, regression
from scoreloom.operators.scoring import score, try_score
from scoreloom.plugins import Plugins
from tests.helpers import MISSING, make_records, values

COEFFICIENTS = {"intercept": -5.0, "X": 2.0, "Y": 1.5}
SPECIAL_CHARS_NAME = "it's `${x}` \"}\\"


def scores(spark, payloads, model_name, parameters, schema=None, plugins=None):
    model = (plugins or Plugins()).models.get(model_name)(parameters)
    return score(
        make_records(spark, [("k", payload) for payload in payloads], schema),
        model,
        model_name,
    )


def test_terms_sort_by_signed_value_then_name_and_allow_special_characters(spark):
    coefficients = {
        "b": 1,
        "B": 1,
        "a.b": -9,
        SPECIAL_CHARS_NAME: 0.5,
        "zero": -1,
        "nil": 1,
    }
    features = {"b": 2, "B": 2, "a.b": 1, SPECIAL_CHARS_NAME: 1, "zero": 0, "nil": 0}
    (meta,) = values(
        scores(spark, [features], "Linear regression", coefficients), "meta"
    )
    assert [term for term, _ in meta["coefficients_included"]] == [
        "B",
        "b",
        SPECIAL_CHARS_NAME,
        "nil",
        "zero",
        "a.b",
    ]


def test_non_numeric_features_are_not_coerced(spark):
    records = make_records(
        spark,
        [
            ("a", {"X": "1"}),
            ("b", {"X": True}),
            ("c", [1]),
            ("d", MISSING),
            ("e", {"Z": "1"}),
        ],
    )
    results = (
        try_score(records, RegressionModel(COEFFICIENTS), "m").orderBy("seq").collect()
    )
    assert [row.data.score for row in results] == [None, None, None, None, -5.0]
    assert [row.rejected_payload for row in results] == [
        '{"X": "1"}',
        '{"X": true}',
        "[1]",
        None,
        None,
    ]
    with pytest.raises(
        PySparkException, match="key a: a feature that the model needs is no number"
    ):
        score(records.limit(1), RegressionModel(COEFFICIENTS), "m").collect()


@pytest.mark.parametrize(
    "text", ['null,"numbers":{"X":1}', '{"X":1}}', "{'X':1}", '{"X":NaN}']
)
def test_malformed_json_is_not_scored(spark, text):
    # The JSON payloads are intentionally malformed.
    records = make_records(spark, [("k", {})]).withColumn("data", F.lit(text))
    assert (
        try_score(records, RegressionModel(COEFFICIENTS), "m").first().problem
        == "the features are no JSON object"
    )


def test_coefficients_must_be_numbers():
    with pytest.raises(ValueError, match="'X' is no finite number"):
        RegressionModel({"X": "2"})
