"""Tests for random forests on sparse features, using Spark ML as the reference. All data is synthetic."""

import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from scoreloom.frames import create_local_df
from scoreloom.models import sparse_forest
from scoreloom.models.features import with_features
from scoreloom.models.trained import MAX_ABSENT_VALUES_SETTING, train_forest
from tests.helpers import settings
from tests.test_training import sigmoid


@pytest.fixture(autouse=True)
def always_sparse(spark):
    with settings(spark, {MAX_ABSENT_VALUES_SETTING: "-1"}):
        yield


def random_examples(spark, num_examples):
    rng, rows = np.random.default_rng(0), []
    specs = {
        "age": (0.9, 20, 45),
        "shift": (0.4, -6, 7),
        "drop": (0.3, -9, 0),
        "dose": (0.2, 1, 5),
    }
    for i in range(num_examples):
        features = {
            name: int(rng.integers(*bounds))
            for name, (density, *bounds) in specs.items()
            if rng.random() < density
        }
        z = (
            (features.get("age", 32) - 32) / 6
            + abs(features.get("shift", 0)) / 3
            + features.get("drop", 0) / 3
            + features.get("dose", 0)
        )
        features[f"noise_{i % 100}"] = 1
        rows.append((i, json.dumps(features), bool(rng.random() < sigmoid(z))))
    return create_local_df(spark, rows, "number int, data string, died boolean")


def test_tree_matches_spark_ml_when_sampling_is_disabled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sparse_forest, "_DRAWS", np.ones(2**16))
    monkeypatch.setattr(sparse_forest, "_FEATURES_PER_CANDIDATE", 1)
    monkeypatch.setattr(sparse_forest, "_STEPS_PER_BLOCK", 1000)
    train_df = random_examples(spark, 4000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        forest = train_forest(
            train_df, "data", "died", str(tmp_path / "forest"), trees=2, depth=5
        )

    df, features = with_features(train_df, "data")
    vectors_df = df.withColumns(
        {"features": forest.vector(features), "label": F.col("died").cast("double")}
    )
    tree = DecisionTreeClassifier(
        maxDepth=5, minInstancesPerNode=20, impurity="entropy"
    ).fit(vectors_df)
    expected = {
        row.number: row.probability[1] for row in tree.transform(vectors_df).collect()
    }
    assert tree.numNodes > 20
    assert {
        row.number: row.score for row in forest.evaluate(train_df).collect()
    } == pytest.approx(expected)
    saved_model = PipelineModel.load(forest.path).stages[0]
    assert saved_model.featureImportances.toArray() == pytest.approx(
        tree.featureImportances.toArray()
    )


def test_each_tree_bootstraps_rows_and_samples_a_third_of_features(spark, tmp_path):
    rows = [
        (json.dumps({"telling": n % 2, "idle": 1, "blank": 1}), n % 2 == 1)
        for n in range(900)
    ]
    train_df = create_local_df(spark, rows, "data string, died boolean")
    train_forest(train_df, "data", "died", str(tmp_path / "forest"), trees=300, depth=1)
    nodes_df = spark.read.parquet(str(next(tmp_path.glob("forest/stages/*/data"))))
    roots = nodes_df.select("nodeData.*").filter("id = 0").collect()
    assert len(roots) == 300
    assert np.mean([root.rawCount for root in roots]) == pytest.approx(900, abs=6)
    assert np.std([root.rawCount for root in roots]) == pytest.approx(30, abs=5)
    assert sum(root.gain > 0.9 for root in roots) == pytest.approx(100, abs=25)


@pytest.mark.parametrize(
    "payloads",
    [
        ["{}", "[1]", None, '{"a":"text"}'],
        [
            '{"a":1.7e308}',
            '{"a":1.7e308,"b":null}',
            '{"a":-1.7e308,"b":[1]}',
            '{"a":2,"b":-0.0}',
            None,
        ],
    ],
    ids=["no numbers", "extreme numbers"],
)
def test_single_class_training_predicts_that_class_regardless_of_features(
    spark, tmp_path, payloads
):
    train_df = create_local_df(
        spark, [(data, True) for data in payloads * 20], "data string, died boolean"
    )
    forest = train_forest(train_df, "data", "died", str(tmp_path / "forest"), trees=3)
    assert {
        row.score
        for row in forest.evaluate(train_df).filter("problem IS NULL").collect()
    } == {1.0}


def test_rejects_null_label(spark, tmp_path):
    train_df = create_local_df(
        spark, [('{"a":1}', True), ('{"a":2}', None)], "data string, died boolean"
    )
    with pytest.raises(Exception, match="An example has no label"):
        train_forest(train_df, "data", "died", str(tmp_path / "forest"))
