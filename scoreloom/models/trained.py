"""Non-linear classifiers, saved and applied as Spark ML pipelines."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.frames import collect_bounded
from scoreloom.functions.variants import build_constant_lookup
from scoreloom.models import sparse_forest
from scoreloom.models.base import Model
from scoreloom.models.features import Features, with_features
from scoreloom.models.fitting import MAX_TERMS
from scoreloom.models.regression import feature_error

MAX_ABSENT_VALUES_SETTING = "spark.scoreloom.maxAbsentForestValues"
DEFAULT_MAX_ABSENT_VALUES = 2**25


@dataclass(frozen=True)
class TrainedClassifier(Model):
    """A classifier that predicts the probability of class 1 using the Spark ML pipeline saved at `path`.

    The input is a sparse vector of each value in `features` minus its default. Missing and non-numeric values are
    imputed with the default.
    """

    path: str
    features: Sequence[str]
    defaults: Sequence[float]

    @classmethod
    def from_parameters(cls, parameters: Mapping[str, Any]) -> TrainedClassifier:
        """Build the model from the parameters of a score step."""
        return cls(**parameters)

    def parameters(self) -> dict[str, Any]:
        """Return the parameters a score step needs to rebuild this model."""
        return asdict(self)

    def evaluate(self, records: DataFrame) -> DataFrame:
        df, features = with_features(records, "data", self.features)
        predictions_df = PipelineModel.load(self.path).transform(
            df.withColumn("features", self.vector(features))
        )
        return (
            predictions_df.withColumn(
                "score",
                F.when(
                    F.col(features.column).isNotNull(),
                    vector_to_array("probability")[1],
                ),
            )
            .withColumns(
                {
                    "details": F.struct(F.lit(self.path).alias("path")),
                    "problem": feature_error(features),
                }
            )
            .select(*records.columns, "score", "details", "problem")
        )

    def vector(self, features: Features) -> Column:
        """Build the sparse feature vector that the pipeline takes as input."""
        indexed_features = enumerate(zip(self.features, self.defaults, strict=True))
        lookup_feature = build_constant_lookup(
            {
                name: {"index": index, "default": default}
                for index, (name, default) in indexed_features
            },
            "struct<index: int, default: double>",
        )

        def to_vector_entry(entry: Column) -> Column:
            feature = lookup_feature(entry["key"])
            return F.struct(
                feature["index"].alias("index"),
                (entry["value"] - feature["default"]).alias("value"),
            )

        entries = F.sort_array(
            F.filter(
                F.transform(features.entries(), to_vector_entry),
                lambda e: F.abs(e["value"]) < math.inf,
            )
        )
        # Parsing JSON is the only way to build a sparse vector without a Python worker. These fields match VectorUDT.
        fields = {
            "type": 0,
            "size": max(len(self.features), 1),
            "indices": entries["index"],
            "values": entries["value"],
        }
        vector_json = F.to_json(
            F.struct(
                F.struct(
                    *(F.lit(value).alias(name) for name, value in fields.items())
                ).alias("v")
            )
        )
        return F.from_json(vector_json, StructType().add("v", VectorUDT()))["v"]


def train_forest(
    examples: DataFrame,
    payload_col: str,
    label_col: str,
    path: str,
    trees: int = 60,
    depth: int = 7,
    seed: int = 0,
) -> TrainedClassifier:
    """Train a random forest to predict the boolean `label_col` from the numeric features in `payload_col`.

    Every numeric feature is used, however rare. Non-constant features present in more than half of the examples
    default to their median, and all others to zero. The model is saved at `path`.

    Training uses Spark ML unless it would have to fill in more missing values than `MAX_ABSENT_VALUES_SETTING` allows.
    In that case it uses `sparse_forest`, which follows the same rules but has its own random sampling and bin edges.
    """
    if not (example_count := examples.count()):
        raise ValueError("There are no examples to train on")
    df, features = with_features(examples, payload_col)
    use_median = (F.count("*") > example_count / 2) & (F.min("value") < F.max("value"))
    percentiles = sparse_forest.quantiles("value")
    default = F.when(use_median, sparse_forest.median(percentiles)).otherwise(0.0)
    centres = sparse_forest.bin_centres(F.col("ranked"), F.col("default"))
    stats_df = (
        df.select(F.inline(features.entries()))
        .filter("abs(value) < double('inf')")
        .groupBy("key")
        .agg(
            default.alias("default"),
            F.count("*").alias("present"),
            percentiles.alias("ranked"),
        )
        .select("key", "default", "present", centres.alias("centres"))
    )
    feature_stats = sorted(collect_bounded(stats_df, MAX_TERMS, "features"))
    model = TrainedClassifier(
        path, [row.key for row in feature_stats], [row.default for row in feature_stats]
    )

    max_absent = int(
        examples.sparkSession.conf.get(
            MAX_ABSENT_VALUES_SETTING, str(DEFAULT_MAX_ABSENT_VALUES)
        )
    )
    if sum(example_count - row.present for row in feature_stats) > max_absent:
        entries_df = df.select(
            features.entries().alias("entries"), F.col(label_col).alias("label")
        )
        PipelineModel(
            [sparse_forest.fit_forest(entries_df, feature_stats, trees, depth, seed)]
        ).save(path)
        return model

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.col(label_col).cast("double").alias("label", metadata=label_metadata)
    training_df = df.select(model.vector(features).alias("features"), label).persist()
    try:
        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=sparse_forest.MIN_EXAMPLES_PER_NODE,
            featureSubsetStrategy="onethird",  # With many rare features, the default "sqrt" misses the useful ones.
            impurity="entropy",
            seed=seed,
        )
        Pipeline(stages=[forest]).fit(training_df).save(path)
    finally:
        training_df.unpersist()
    return model
