"""Numeric feature vectors extracted from payloads with any schema.

Missing and null features are null. Non-numeric values become NaN, which propagates only to the results of models
that use the feature. The whole vector is null if the payload is not an object.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StructType

from scoreloom.frames import with_column_no_inline
from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "rejected",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def sql_number(value: float | str) -> str:
    """Format a double as a SQL literal without losing precision."""
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def sql_string(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


@dataclass(frozen=True)
class Features(ABC):
    """A feature vector stored in `column`.

    Expressions with one term per feature are built as SQL strings, so they take a single call regardless of the
    number of features.
    """

    column: str

    @abstractmethod
    def value_sql(self, name: str) -> str:
        """Return the SQL expression for a feature's value."""

    @abstractmethod
    def entries(self) -> Column:
        """Return the non-null features as an array of (`key`, `value`) structs."""

    def weighted_sum(self, weights: Mapping[str, float]) -> Column:
        """Return the weighted sum of the features. Features without a weight are ignored, whatever their value."""
        get_weight = variants.build_constant_lookup(weights, "double")
        return F.aggregate(
            self.entries(),
            F.lit(0.0),
            lambda acc, e: acc
            + F.coalesce(get_weight(e["key"]) * e["value"], F.lit(0.0)),
        )


@dataclass(frozen=True)
class DenseFeatures(Features):
    """Features stored as a struct whose fields `f0`, `f1`, ... correspond to `names`."""

    names: tuple[str, ...]

    def value_sql(self, name: str) -> str:
        return (
            f"{self.column}.f{self.names.index(name)}"
            if name in self.names
            else "double(NULL)"
        )

    def entries(self) -> Column:
        names = variants.literal(self.names, "array<string>").alias("key")
        values = F.expr(f"array({', '.join(map(self.value_sql, self.names))})").alias(
            "value"
        )
        non_null_entries = F.filter(
            F.arrays_zip(names, values), lambda entry: entry["value"].isNotNull()
        )
        return F.when(F.col(self.column).isNotNull(), non_null_entries)

    def weighted_sum(self, weights: Mapping[str, float]) -> Column:
        terms = [
            f"{sql_number(weight)} * coalesce({self.value_sql(name)}, 0D)"
            for name, weight in weights.items()
        ]
        return F.expr(f"if({self.column} IS NULL, NULL, {sql_sum(terms)})")


@dataclass(frozen=True)
class SparseFeatures(Features):
    """Features stored as a map from name to value."""

    def value_sql(self, name: str) -> str:
        return f"{self.column}[{sql_string(name)}]"

    def entries(self) -> Column:
        return F.expr(
            f"filter(map_entries({self.column}), entry -> entry.value IS NOT NULL)"
        )


@dataclass(frozen=True)
class LabelFeatures(Features):
    """Binary features stored as an array of distinct names, each with the value 1."""

    def value_sql(self, name: str) -> str:
        return f"if(array_contains({self.column}, {sql_string(name)}), 1D, NULL)"

    def entries(self) -> Column:
        return F.expr(
            f"transform({self.column}, label -> named_struct('key', label, 'value', 1D))"
        )


def sql_sum(terms: Sequence[str]) -> str:
    """Build SQL that sums `terms` pairwise, which keeps the expression tree shallow for wide models."""
    if len(terms) < 2:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({sql_sum(terms[:middle])} + {sql_sum(terms[middle:])})"


def with_features(
    df: DataFrame,
    source: str,
    names: Collection[str] | None = None,
    into: str = "_features",
) -> tuple[DataFrame, Features]:
    """Extract features from the payload column `source` into the new column `into`.

    If `names` is given, other features may be omitted.
    """
    payload = Payload.of(df, source)
    if isinstance(payload.dtype, StructType):
        if fields := tuple(
            name for name in payload.dtype.names if names is None or name in names
        ):
            values = [
                _number_or_nan(payload.member(name)).alias(f"f{index}")
                for index, name in enumerate(fields)
            ]
            vector = F.when(payload.value.isNotNull(), F.struct(*values))
            return df.withColumn(into, vector), DenseFeatures(into, fields)

    if payload.stored_text is not None:
        vector = _parse_numbers(payload)
    elif isinstance(payload.dtype, MapType) and isinstance(
        payload.dtype.valueType, NumericType
    ):
        vector = payload.value.cast("map<string,double>")
    else:
        vector = _check_numbers(payload)
    return with_column_no_inline(df, into, vector), SparseFeatures(into)


def densify_features(
    df: DataFrame, features: Features, names: Collection[str]
) -> tuple[DataFrame, Features]:
    """Convert the features in `names` to a struct, so models that read them often avoid a map scan per access."""
    if isinstance(features, DenseFeatures) or not names:
        return df, features
    dense = DenseFeatures(features.column, tuple(sorted(names)))
    fields = ", ".join(
        f"{features.value_sql(name)} AS f{index}"
        for index, name in enumerate(dense.names)
    )
    return (
        with_column_no_inline(
            df,
            dense.column,
            F.expr(f"if({features.column} IS NULL, NULL, struct({fields}))"),
        ),
        dense,
    )


def _number_or_nan(value: Payload) -> Column:
    return F.when(value.is_filled(), F.coalesce(value.number(), F.lit(float("nan"))))


def _check_numbers(payload: Payload) -> Column:
    return F.transform_values(
        variants.members(payload.variant()),
        lambda _, value: _number_or_nan(Payload(value)),
    )


def _parse_numbers(payload: Payload) -> Column:
    """Parse JSON directly into doubles, falling back to per-value validation for the few rows that need it."""
    text = payload.stored_text
    wrapped_json = F.concat(F.lit('{"numbers":'), text, F.lit("}"))

    def get_numbers_if_valid(parsed: Column) -> Column:
        is_single_flat_object = text.startswith("{") & (
            F.instr(text, "}") == F.length(text)
        )
        has_distinct_keys = F.size(
            F.array_distinct(F.map_keys(parsed["numbers"]))
        ) == F.size(parsed["numbers"])
        is_valid = (
            parsed["rejected"].isNull() & is_single_flat_object & has_distinct_keys
        )
        return F.when(is_valid, parsed["numbers"])

    parsed = F.from_json(
        wrapped_json,
        "numbers map<string,double>, rejected string",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        variants.bind(parsed, get_numbers_if_valid), _check_numbers(payload)
    )
