"""Site-specific transforms and models. This module also shows how to write a plugin."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload
from scoreloom.functions.text import (
    get_matching_names,
    parse_strict_date,
    parse_strict_integer,
)
from scoreloom.models.base import Model, batch_model
from scoreloom.models.regression import regression
from scoreloom.operators.transforms import ElementWise, ListSummary, python_transform
from scoreloom.plugins import Plugins

MAX_AGE = 120


def register(plugins: Plugins) -> None:
    """Register this module's transforms, summaries and models with `plugins`."""
    plugins.transforms.register("lower_case", ElementWise(lower_case_codes))
    plugins.transforms.register("decode_message", decode_message)
    plugins.transforms.register("stay_features", stay_features)
    plugins.transforms.register("claim_totals", python_transform(claim_totals))
    plugins.summaries.register(
        "lab_features", ListSummary(summarize_labs, combine_lab_summaries)
    )
    plugins.models.register("Expected count", regression(F.exp))
    plugins.models.register("Points index", PointsIndex)
    plugins.models.register(
        "Unusualness",
        batch_model(Unusualness, Unusualness.inputs, details="farthest string"),
    )


def site_plugins() -> Plugins:
    """Return a registry of the built-in and site-specific plugins."""
    plugins = Plugins()
    register(plugins)
    return plugins


def lower_case_codes(payload: Payload) -> tuple[Column, None]:
    """Lowercase the string `code` in each object of each top-level array, leaving other values unchanged."""
    if isinstance(payload.dtype, StructType) and all(
        _is_code_list(field.dataType) for field in payload.dtype
    ):
        array_cols = [
            F.transform(
                payload.value.getField(name),
                lambda e: e.withField("code", F.lower(e["code"])),
            ).alias(name)
            for name in payload.dtype.names
        ]
        return (
            F.when(
                payload.value.isNotNull(),
                F.struct(*array_cols).cast(payload.dtype.toNullable()),
            ),
            None,
        )

    def transform_members(value: Column, transform_fn) -> Column:
        return F.coalesce(
            F.to_variant_object(
                F.transform_values(variants.members(value), transform_fn)
            ),
            value,
        )

    def lowercase_code(key: Column, value: Column) -> Column:
        return F.coalesce(
            F.when(key == "code", F.lower(variants.text(value)).cast("variant")), value
        )

    def lowercase_array_codes(_key: Column, value: Column) -> Column:
        lowercased = F.transform(
            variants.elements(value),
            lambda element: transform_members(element, lowercase_code),
        )
        return F.coalesce(F.to_variant_object(lowercased), value)

    return (
        variants.bind(
            payload.variant(),
            lambda value: transform_members(value, lowercase_array_codes),
        ),
        None,
    )


def decode_message(row: Payload) -> tuple[Column, Column]:
    """Parse a row's `message` as JSON. The metadata `status` is 'decoded', 'empty' or 'unparsable'."""
    message = row.member("message").text()
    decoded = variants.compact(message)
    is_non_blank = message.rlike(r"[^ \t\r\n]")
    status = (
        F.when(decoded.isNotNull(), "decoded")
        .when(is_non_blank, "unparsable")
        .otherwise("empty")
    )
    return decoded, F.struct(status.alias("status"))


def stay_features(stay: Payload) -> tuple[Column, Column]:
    """Derive `age`, `stay_days` and `weekend` from string fields; the metadata lists null features in `missing`."""
    admit_date, discharge_date = (
        parse_strict_date(stay.member(name).text())
        for name in ("admit_date", "discharge_date")
    )
    birth_year = parse_strict_integer(stay.member("year_of_birth").text(), 4, 4)
    birth_month = parse_strict_integer(stay.member("month_of_birth").text(), 1, 2)
    age = (
        F.year(admit_date)
        - birth_year
        - (F.month(admit_date) < birth_month).cast("int")
    )
    stay_days = F.datediff(discharge_date, admit_date)
    features = {
        "age": F.when(birth_month.between(1, 12) & age.between(0, MAX_AGE), age),
        "stay_days": F.when(stay_days >= 0, stay_days),
        "weekend": (F.weekday(admit_date) >= 5).cast("int"),
    }
    missing = get_matching_names(
        {name: value.isNull() for name, value in features.items()}
    )
    return F.struct(*(value.alias(name) for name, value in features.items())), F.struct(
        missing.alias("missing")
    )


def claim_totals(message: Any) -> tuple[dict | None, dict | None]:
    """Count a message's claim lines and sum their integer units; the metadata counts lines without integer units.

    Implemented in plain Python, which suits data with an irregular schema.
    """
    match message:
        case {"claim": {"lines": list(lines)}}:
            pass
        case {"claim": {"lines": dict(line)}}:
            lines = [line]
        case _:
            return None, None
    units = [
        line["units"]
        for line in lines
        if isinstance(line, dict) and type(line.get("units")) is int
    ]
    return {"lines": len(lines), "units": sum(units)}, {
        "without_units": len(lines) - len(units)
    }


def summarize_labs(results: Column) -> Column:
    """Summarize ordered lab results with counts, the longest abnormal run and the last non-null value."""

    def summarize_result(result: Column) -> Column:
        abnormal = F.coalesce(result["abnormal"].cast("long"), F.lit(0))
        result_struct = F.struct(
            result["result_id"].alias("result_id"),
            result["result_value"].alias("value"),
        )
        last = F.when(result["result_value"].isNotNull(), result_struct)
        return _build_lab_summary(
            F.lit(1).cast("long"), abnormal, abnormal, abnormal, abnormal, last
        )

    remaining = F.slice(results, 2, F.size(results))
    return F.aggregate(
        F.transform(remaining, summarize_result),
        summarize_result(results[0]),
        combine_lab_summaries,
    )


def combine_lab_summaries(earlier: Column, later: Column) -> Column:
    """Merge the summaries of two consecutive chunks of lab results. An abnormal run may span the boundary."""

    def get_run_extension(summary: Column, adjacent_run: Column) -> Column:
        return F.when(
            summary["abnormal"] == summary["results"], adjacent_run
        ).otherwise(0)

    return _build_lab_summary(
        results=earlier["results"] + later["results"],
        abnormal=earlier["abnormal"] + later["abnormal"],
        opening_run=earlier["opening_run"]
        + get_run_extension(earlier, later["opening_run"]),
        closing_run=later["closing_run"]
        + get_run_extension(later, earlier["closing_run"]),
        longest_run=F.greatest(
            earlier["longest_run"],
            later["longest_run"],
            earlier["closing_run"] + later["opening_run"],
        ),
        last=F.coalesce(later["last"], earlier["last"]),
    )


@dataclass(frozen=True)
class PointsIndex(Model):
    """Model that sums the points of the highest-scoring condition per organ.

    The organ is the label prefix before the first underscore. The details list the contributing labels in
    `counted`. Ties are broken by label in ascending order.
    """

    points: Mapping[str, float]

    def evaluate(self, records: DataFrame) -> DataFrame:
        lookup_points = variants.build_constant_lookup(self.points, "double")

        def build_rank_entry(label: Column) -> Column:
            organ = F.substring_index(label, "_", 1)
            return F.struct(
                organ.alias("organ"),
                (-lookup_points(label)).alias("rank"),
                label.alias("label"),
            )

        def select_top_per_organ(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry["organ"].eqNullSafe(
                    F.get(sorted_entries, i - 1)["organ"]
                ),
            )

        matched_entries = F.filter(
            F.transform(Payload.of(records).keys(), build_rank_entry),
            lambda entry: entry["rank"].isNotNull(),
        )
        top_entries = F.col("_worst")
        columns = {
            "score": F.aggregate(
                top_entries, F.lit(0.0), lambda total, entry: total - entry["rank"]
            ),
            "details": F.struct(F.sort_array(top_entries["label"]).alias("counted")),
            "problem": F.when(
                top_entries.isNull(), "the indicators are no JSON object"
            ),
        }
        top_entries_df = records.withColumn(
            "_worst", variants.bind(F.sort_array(matched_entries), select_top_per_organ)
        )
        return top_entries_df.withColumns(columns).drop("_worst")


class Unusualness:
    """Mahalanobis distance model, parameterized by means and standard deviations (`usual`) and `correlations`.

    Missing measurements are imputed with the mean. In the details, `farthest` names the measurement with the
    largest absolute z-score, taking the first on ties. Uses NumPy on whole batches, which suits matrix operations.
    """

    def __init__(self, parameters: Mapping[str, Any]):
        self._names = np.array(list(parameters["usual"]))
        self._means, self._spreads = np.array(
            list(parameters["usual"].values()), float
        ).T
        self._whitening = np.linalg.inv(
            np.linalg.cholesky(parameters["correlations"])
        ).T

    @staticmethod
    def inputs(parameters: Mapping[str, Any]) -> str:
        """Return the DDL schema of the input measurements."""
        return ", ".join(f"`{name}` double" for name in parameters["usual"])

    def score_batch(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Compute the `score` and details for each row in the batch."""
        z_scores = np.nan_to_num(
            (np.column_stack(batch.columns) - self._means) / self._spreads
        )
        distances = np.linalg.norm(z_scores @ self._whitening, axis=1)
        return {
            "score": distances,
            "farthest": self._names[np.abs(z_scores).argmax(axis=1)],
        }


def _is_code_list(dtype: DataType) -> bool:
    element_type = dtype.elementType if isinstance(dtype, ArrayType) else None
    return (
        isinstance(element_type, StructType)
        and "code" in element_type.names
        and element_type["code"].dataType == StringType()
    )


def _build_lab_summary(
    results: Column,
    abnormal: Column,
    opening_run: Column,
    closing_run: Column,
    longest_run: Column,
    last: Column,
) -> Column:
    return F.struct(
        results.alias("results"),
        abnormal.alias("abnormal"),
        opening_run.alias("opening_run"),
        closing_run.alias("closing_run"),
        longest_run.alias("longest_run"),
        last.alias("last"),
    )
