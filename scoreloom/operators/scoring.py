"""Score records with a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload
from scoreloom.models.base import Model

MODEL_NAME_KEY = "model name"


def try_score(records: DataFrame, model: Model, model_name: str) -> DataFrame:
    """Replace each record's payload with `{score}` and its metadata with the model's details and `model_name`.

    A record that cannot be scored gets a null score, an error message in the new `problem` column, and its original
    payload as a JSON string in `rejected_payload`. Both columns are null for successfully scored records.
    """
    evaluated = model.evaluate(records)
    is_scored = F.col("problem").isNull()
    return evaluated.withColumns(
        {
            "data": F.struct(F.when(is_scored, F.col("score")).alias("score")),
            "meta": _tag_details(
                Payload.of(evaluated, "details"), model_name, is_scored
            ),
            "rejected_payload": F.when(
                ~is_scored, Payload.of(evaluated).json_as_stored()
            ),
        }
    ).drop("score", "details")


def score(records: DataFrame, model: Model, model_name: str) -> DataFrame:
    """Like `try_score`, but fail the job on the first record that cannot be scored."""
    error = F.raise_error(
        F.expr(
            "format_string('Cannot score the record with key %s: %s', common_id, problem)"
        )
    )
    validated = F.when(F.col("problem").isNull(), F.col("data")).otherwise(error)
    return (
        try_score(records, model, model_name)
        .withColumn("data", validated)
        .drop("problem", "rejected_payload")
    )


def _tag_details(details: Payload, model_name: str, is_scored: Column) -> Column:
    """Add the model name to the details object. Non-object details are nested under `details`."""
    name = F.lit(model_name).alias(MODEL_NAME_KEY)
    if isinstance(details.dtype, StructType):
        fields = [field for field in details.dtype.names if field != MODEL_NAME_KEY]
        return F.struct(
            *(
                F.when(is_scored, details.member(field).value).alias(field)
                for field in fields
            ),
            name,
        )

    def add_model_name(value: Column) -> Column:
        entries = F.coalesce(
            variants.members(value), F.create_map(F.lit("details"), value)
        )
        filtered = F.map_filter(
            entries, lambda k, v: v.isNotNull() & (k != MODEL_NAME_KEY)
        )
        return F.to_variant_object(
            F.map_concat(
                filtered, F.create_map(F.lit(MODEL_NAME_KEY), name.cast("variant"))
            )
        )

    return variants.bind(details.variant(), add_model_name)
