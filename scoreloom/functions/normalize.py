"""Normalize database values for JSON: keep integers and floats, and convert everything else to cleaned strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from scoreloom.frames import column
from scoreloom.functions.text import clean_text

# String representations of database null, true and false in a record.
NULL_TEXT = "None"
TRUE_TEXT = "True"
FALSE_TEXT = "False"

_NUMBER_TYPES = (IntegralType, FloatType, DoubleType)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize columns to strings. Integer and float columns are left unchanged, including their nulls."""
    string_cols = {
        field.name: _normalize_to_string(field)
        for field in df.schema
        if not isinstance(field.dataType, _NUMBER_TYPES)
    }
    return df.withColumns(string_cols)


def build_normalized_payload(fields: Iterable[StructField]) -> Column:
    """Build a row's payload struct. Integer and float columns become variants, since their nulls become strings too."""

    def normalize_field(field: StructField) -> Column:
        if isinstance(field.dataType, _NUMBER_TYPES):
            return F.coalesce(
                column(field.name).cast("variant"), F.lit(NULL_TEXT).cast("variant")
            )
        return _normalize_to_string(field)

    return F.struct(
        *(
            normalize_field(field).alias(field.name)
            for field in sorted(fields, key=lambda field: field.name)
        )
    )


def _normalize_to_string(field: StructField) -> Column:
    return F.coalesce(
        _format_value(column(field.name), field.dataType), F.lit(NULL_TEXT)
    )


def _format_value(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return clean_text(value)
    if isinstance(dtype, BooleanType):
        return F.when(value, TRUE_TEXT).when(~value, FALSE_TEXT)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        # Casting drops trailing zeros from fractional seconds, which should have six digits or be omitted.
        text = value.cast("string")
        fraction = F.when(
            text.contains("."), F.rpad(F.substring_index(text, ".", -1), 6, "0")
        )
        return F.when(
            value.isNotNull(),
            F.concat_ws(".", F.substring_index(text, ".", 1), fraction),
        )
    if isinstance(dtype, BinaryType):
        return F.hex(value)
    return value.cast("string")
