"""The model interface used by the score step."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload, parse_json_column
from scoreloom.operators.transforms import apply_batch_udf, apply_json_udf


class Model(ABC):
    """Base class for models that score record payloads."""

    @abstractmethod
    def evaluate(self, records_df: DataFrame) -> DataFrame:
        """Add `score`, `details` and `problem` columns to the records.

        `score` is the result, usually a double. `details` is an object explaining the score, or null. `problem`
        holds the error message if the record cannot be scored, and is null otherwise.
        """


# Builds a model from the parameters of a score step.
ModelFactory = Callable[[Mapping[str, Any]], Model]


@dataclass(frozen=True)
class PythonModel(Model):
    """A model written in plain Python: `model_class(parameters).score(payload)` returns `(score, details)`.

    The model is instantiated once per task, and its input is transferred in Arrow batches.
    """

    model_class: Callable[[Mapping[str, Any]], Any]
    parameters: Mapping[str, Any]

    def evaluate(self, records_df: DataFrame) -> DataFrame:
        model_class = self.model_class
        parameters = self.parameters
        result = apply_json_udf(
            lambda: model_class(parameters).score, Payload.of(records_df).json()
        )
        null_string = F.lit(None).cast("string")
        return records_df.withColumns(
            {
                "score": variants.reparse(result["first"]),
                "details": result["second"],
                "problem": null_string,
            }
        )


def python_model(model_class: Callable[[Mapping[str, Any]], Any]) -> ModelFactory:
    """Return a `PythonModel` factory that can be registered by name."""
    return partial(PythonModel, model_class)


@dataclass(frozen=True)
class BatchModel(Model):
    """A vectorized model that scores Arrow batches, e.g. with NumPy. No JSON is serialized or parsed in Python.

    `model_class(parameters)` is instantiated once per task. Its `score_batch` receives the fields in the `inputs`
    schema (null if missing) and returns arrays keyed by name: `score` plus the fields in the `details` schema.
    Records that do not match `inputs` are not passed to the model and get an error message in `problem` instead.
    """

    model_class: Callable[[Mapping[str, Any]], Any]
    parameters: Mapping[str, Any]
    inputs: str
    details: str | None = None

    def evaluate(self, records_df: DataFrame) -> DataFrame:
        model_class = self.model_class
        parameters = self.parameters
        parsed_df = parse_json_column(
            records_df.withColumn("_payload", F.col("data")), "_payload"
        )
        typed_payload, is_invalid = Payload.of(parsed_df, "_payload").as_type(
            StructType.fromDDL(self.inputs)
        )
        output_schema = StructType.fromDDL(
            ", ".join(filter(None, ["score double", self.details]))
        )
        result = apply_batch_udf(
            lambda: model_class(parameters).score_batch,
            F.when(~is_invalid, typed_payload),
            output_schema,
        )
        columns = {
            "score": F.col("_result.score"),
            "details": (
                F.col("_result").dropFields("score")
                if self.details
                else F.lit(None).cast("string")
            ),
            "problem": F.when(
                F.isnull("_result"),
                f"the payload does not fit the schema {self.inputs}",
            ),
        }
        return (
            parsed_df.withColumn("_result", result)
            .withColumns(columns)
            .drop("_payload", "_result")
        )


def batch_model(
    model_class: Callable[[Mapping[str, Any]], Any],
    input_schema: str | Callable[[Mapping[str, Any]], str],
    details: str | None = None,
) -> ModelFactory:
    """Return a `BatchModel` factory that can be registered by name.

    `input_schema` is a DDL string, or a function that builds one from the step's parameters.
    """
    return lambda params: BatchModel(
        model_class,
        params,
        input_schema(params) if callable(input_schema) else input_schema,
        details,
    )
