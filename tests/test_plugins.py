"""Tests for plugins that run on chunks of hot-key lists and on typed batches. All records are synthetic."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import PySparkException
from scoreloom.operators.scoring import score
from scoreloom.operators.skew import HOT_KEY_ROWS_SETTING
from scoreloom.operators.transforms import apply_transform, batch_transform
from tests.helpers import MISSING, make_records, values

HOT_KEY_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "50",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
WEIGHTS = {"age": 0.02, "bed.moves": -0.5, "fever": 1.5}


def test_batch_transform_returns_typed_payloads_and_raises_on_schema_or_length_mismatch(
    spark,
):
    double_transform = batch_transform(
        lambda batch: {"twice": 2 * batch["n"].to_numpy()}, "n long", "twice long"
    )
    records = make_records(
        spark, [("k", {"n": 2**60 + 1}), ("k", MISSING), ("k", {"n": 2})]
    ).coalesce(1)
    assert values(apply_transform(records, double_transform)) == [
        {"twice": 2**61 + 2},
        MISSING,
        {"twice": 4},
    ]
    with pytest.raises(PySparkException, match="does not fit"):
        apply_transform(
            make_records(spark, [("k", {"n": "two"})]), double_transform
        ).collect()
    with pytest.raises(PySparkException, match="1 results for a batch of 2"):
        apply_transform(
            records, batch_transform(lambda _: {"n": [1]}, "n long", "n long")
        ).collect()
