"""Apply user-defined functions to individual records or to each entity's list of records."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scoreloom.functions.payloads import Payload
from scoreloom.functions.variants import compact_json
from scoreloom.operators.nesting import collect_in_order, nest_in_pages
from scoreloom.operators.skew import hot_key_rows
from scoreloom.records import empty_meta

# Maps a payload to a new payload and metadata. String columns are interpreted as JSON.
Transform = Callable[[Payload], tuple[Column, Column | None]]

# The equivalent of `Transform` for plain Python values.
PairFunction = Callable[[Any], tuple[Any, Any]]

# Maps a batch of typed payloads to named Arrow or NumPy arrays, with one result per payload.
BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch | Mapping[str, Any]]


@dataclass(frozen=True)
class ElementWise:
    """Marks a transform that processes each element of a nested list independently and returns no metadata.

    It may modify, drop or expand elements, but must keep the list at the same path and derive no other field from it.
    A flow can then run it in parallel on chunks of a hot key's list and pass those chunks downstream.
    """

    transform: Transform

    def __call__(self, payload: Payload) -> tuple[Column, None]:
        return self.transform(payload)[0], None


@dataclass(frozen=True)
class ListSummary:
    """A user-defined aggregation over the ordered list of an entity's payloads.

    `summarize` reduces a list. `combine` merges the partial aggregates of two consecutive pages and must match the
    result of `summarize` on their concatenation. This allows a list of any length to be aggregated page by page.
    """

    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def identity(payload: Payload) -> tuple[Column, None]:
    """Return the payload unchanged, with no metadata."""
    return payload.unchanged, None


def apply_transform(records: DataFrame, transform: Transform) -> DataFrame:
    """Replace each record's payload and metadata with the result of applying `transform` to the payload."""
    data, meta = transform(Payload.of(records))
    return records.withColumns(
        {"data": data, "meta": empty_meta() if meta is None else meta}
    )


def aggregate_payloads_by_key(records: DataFrame, summary: ListSummary) -> DataFrame:
    """Aggregate each key's payloads in arrival order, returning one record per key."""
    pages = nest_in_pages(records, page_size=hot_key_rows(records.sparkSession))
    partials = (
        pages.select(
            "common_id", "page_no", summary.summarize(F.col("data")).alias("part")
        )
        .groupBy("common_id")
        .agg(
            collect_in_order(F.col("part"), F.col("page_no"), comparable=False).alias(
                "parts"
            )
        )
    )
    data = F.aggregate(
        F.expr("slice(parts, 2, size(parts))"),
        F.col("parts")[0],
        lambda a, b: summary.combine(a, b),
    )
    return partials.select(
        "common_id",
        data.alias("data"),
        empty_meta().alias("meta"),
        F.col("common_id").alias("seq"),
    )


def python_transform(func: PairFunction) -> Transform:
    """Wrap a plain Python function `f(payload) -> (payload, meta)` as a transform.

    It runs in Python workers on Arrow batches. Prefer native column expressions where possible.
    """

    def transform(payload: Payload) -> tuple[Column, Column]:
        pair = apply_json_udf(lambda: func, payload.json())
        return pair["first"], pair["second"]

    return transform


def batch_transform(
    func: BatchFunction, input_schema: str, output_schema: str
) -> Transform:
    """Wrap a vectorized function over Arrow batches as a transform. No JSON is serialized or parsed in Python.

    The function receives the fields in `input_schema` and returns those in `output_schema`. Null payloads stay null,
    and a payload that does not match `input_schema` fails the step.
    """

    def transform(payload: Payload) -> tuple[Column, None]:
        typed, invalid = payload.as_type(StructType.fromDDL(input_schema))
        validated = F.when(
            invalid, F.raise_error(f"A payload does not fit the schema {input_schema}")
        ).otherwise(typed)
        return (
            apply_batch_udf(lambda: func, validated, StructType.fromDDL(output_schema)),
            None,
        )

    return transform


def apply_batch_udf(
    func_factory: Callable[[], BatchFunction],
    struct_col: Column,
    output_schema: StructType,
) -> Column:
    """Apply a function to batches of non-null structs, returning a struct with `output_schema` for each input.

    `func_factory` is called once per task.
    """
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            if not len(non_null := batch.drop_null()):
                yield pa.nulls(len(batch), pa.struct(fields))
                continue
            results = func(pa.RecordBatch.from_struct_array(non_null))
            columns = [
                pa.array(results[field.name]).cast(field.type) for field in fields
            ]
            if bad_lengths := {len(column) for column in columns} - {len(non_null)}:
                raise ValueError(
                    f"A function gave {bad_lengths.pop()} results for a batch of {len(non_null)} payloads"
                )
            is_valid = np.array(batch.is_valid())
            indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
            yield pa.StructArray.from_arrays(columns, fields=fields).take(indices)

    return process_batches(struct_col)


def apply_json_udf(
    func_factory: Callable[[], PairFunction], json_col: Column
) -> Column:
    """Apply a function to each JSON value, returning its two results as the JSON strings `first` and `second`.

    `func_factory` is called once per task, so use it for expensive setup such as loading a model.
    """

    @F.pandas_udf("first string, second string")
    def process_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        func = func_factory()
        for batch in batches:
            pairs = (
                func(None if value is None else json.loads(value)) for value in batch
            )
            rows = [
                (compact_json(first), None if second is None else compact_json(second))
                for first, second in pairs
            ]
            yield pd.DataFrame(rows, columns=["first", "second"], dtype=object)

    return process_batches(json_col)
