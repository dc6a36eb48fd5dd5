"""Generalized linear models implemented as column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import variants
from scoreloom.functions.payloads import PAIR_SCHEMA
from scoreloom.models.base import Model, ModelFactory
from scoreloom.models.features import Features, with_features

INTERCEPT = "intercept"

# Maps the linear predictor to the score.
InverseLink = Callable[[Column], Column]


def linear(predictor: Column) -> Column:
    """Return the linear predictor unchanged (identity link)."""
    return predictor


def logistic(predictor: Column) -> Column:
    """Apply the logistic function, in a form that saturates at 0 and 1 instead of overflowing."""
    return 1 / (1 + F.exp(-predictor))


def exponential(predictor: Column) -> Column:
    """Apply the exponential function (inverse of the log link)."""
    return F.exp(predictor)


@dataclass(frozen=True)
class RegressionModel(Model):
    """A model that scores `inverse_link(z) * correction_factor`, where z is the weighted sum of the features.

    The `intercept` term always has the value 1, regardless of the record. Missing and null features contribute
    nothing, and features without a coefficient are ignored. Types are not coerced: a string in a numeric feature
    results in a null score.
    """

    coefficients: Mapping[str, float]
    inverse_link: InverseLink = linear
    correction_factor: float = 1.0

    def __post_init__(self) -> None:
        for term, value in self.coefficients.items():
            if (
                isinstance(value, bool)
                or not isinstance(value, (int, float))
                or not math.isfinite(value)
            ):
                raise ValueError(
                    f"The coefficient of {term!r} is no finite number: {value!r}"
                )

    @property
    def weights(self) -> dict[str, float]:
        """The coefficients, excluding the intercept."""
        return {
            term: float(value)
            for term, value in self.coefficients.items()
            if term != INTERCEPT
        }

    @property
    def intercept(self) -> float:
        """The intercept coefficient, or 0 if the model has none."""
        return float(self.coefficients.get(INTERCEPT, 0.0))

    def predictor(self, features: Features) -> Column:
        """Return the linear predictor z, or null if the record cannot be scored."""
        return F.nanvl(
            features.weighted_sum(self.weights) + self.intercept,
            F.lit(None).cast("double"),
        )

    def can_score(self, features: Features) -> Column:
        """Check that the features are an object in which every model term is numeric, null or missing."""
        return self.predictor(features).isNotNull()

    def response(self, predictor: Column) -> Column:
        """Apply the inverse link and correction factor to a linear predictor."""
        score = self.inverse_link(predictor)
        return score if self.correction_factor == 1 else score * self.correction_factor

    def score(self, features: Features) -> Column:
        """Return the score, or null if the record cannot be scored."""
        return self.response(self.predictor(features))

    def included_terms(self, features: Features) -> Column:
        """Return each `term` in the record with its contribution `value`, sorted by value descending, then name."""
        get_weight = variants.build_constant_lookup(self.weights, "double")

        def with_sort_key(term: Column, value: Column) -> Column:
            return F.struct(
                (-value).alias("rank"), term.alias("term"), value.alias("value")
            )

        terms = F.filter(
            F.transform(
                features.entries(),
                lambda kv: with_sort_key(
                    kv["key"], get_weight(kv["key"]) * kv["value"]
                ),
            ),
            lambda term: term["value"].isNotNull(),
        )
        if INTERCEPT in self.coefficients:
            terms = F.array_append(
                terms, with_sort_key(F.lit(INTERCEPT), F.lit(self.intercept))
            )
        return F.transform(F.sort_array(terms), lambda term: term.dropFields("rank"))

    def absent_terms(self, features: Features) -> Column:
        """Return each missing `term` with its coefficient `value`, sorted by value descending, then name."""
        sorted_weights = sorted(
            self.weights.items(), key=lambda item: (-item[1], item[0])
        )
        entries = [{"term": term, "value": value} for term, value in sorted_weights]
        terms = variants.literal(entries, "array<struct<term:string,value:double>>")
        return variants.bind(
            features.entries()["key"],
            lambda names: F.filter(
                terms, lambda t: ~F.array_contains(names, t["term"])
            ),
        )

    def explanation(self, features: Features) -> Column:
        """Return a struct of the included and missing terms, each as an array of `[term, value]` pairs."""
        return F.struct(
            self.included_terms(features)
            .cast(f"array<{PAIR_SCHEMA}>")
            .alias("coefficients_included"),
            self.absent_terms(features)
            .cast(f"array<{PAIR_SCHEMA}>")
            .alias("coefficients_not_included"),
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        features_df, features = with_features(df, "data", self.weights)
        return (
            features_df.withColumn("score", self.score(features))
            .withColumns(
                {
                    "details": self.explanation(features),
                    "problem": feature_error(features),
                }
            )
            .drop(features.column)
        )

    def parameters(self) -> dict[str, Any]:
        """Return the score step parameters needed to rebuild this model."""
        if self.correction_factor == 1:
            return dict(self.coefficients)
        return {
            "coefficients": dict(self.coefficients),
            "correction_factor": self.correction_factor,
        }


def regression(inverse_link: InverseLink) -> ModelFactory:
    """Create a regression model factory that can be registered by name.

    The factory accepts either the coefficients or a mapping with `coefficients` and a `correction_factor`.
    """

    def build_model(parameters: Mapping[str, Any]) -> RegressionModel:
        if not isinstance(parameters.get("coefficients"), Mapping):
            return RegressionModel(parameters, inverse_link)
        factor = parameters.get("correction_factor")
        return RegressionModel(
            parameters["coefficients"],
            inverse_link,
            1.0 if factor is None else float(factor),
        )

    return build_model


def feature_error(features: Features) -> Column:
    """Return an error message explaining a null `score`, or null if the record was scored."""
    return F.expr(
        f"CASE WHEN {features.column} IS NULL THEN 'the features are no JSON object' "
        "WHEN score IS NULL THEN 'a feature that the model needs is no number' END"
    )
