"""Helpers for building and reading small sets of test records."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import create_local_df
from scoreloom.functions.payloads import Payload

# Sentinel for a SQL NULL payload; None represents JSON null.
MISSING = ...


def make_records(
    spark: SparkSession, rows: Sequence[tuple], schema: str | None = None
) -> DataFrame:
    """Build records from `(key, payload[, meta])` tuples. Payloads are JSON strings, parsed with `schema` if given."""

    def serialize(value: Any = MISSING) -> str | None:
        return None if value is MISSING else json.dumps(value)

    json_rows = [
        (key, serialize(data), serialize(*meta), seq)
        for seq, (key, data, *meta) in enumerate(rows, start=1)
    ]
    records = create_local_df(
        spark, json_rows, "common_id string, data string, meta string, seq bigint"
    )
    return (
        records.withColumn("data", F.from_json("data", schema)) if schema else records
    )


def collect_key_values(records: DataFrame, column: str = "data") -> list[tuple]:
    """Collect each record's `(key, value)` pair in arrival order."""
    rows = (
        records.orderBy("seq")
        .select("common_id", Payload.of(records, column).json())
        .collect()
    )
    return [(key, MISSING if text is None else json.loads(text)) for key, text in rows]


def values(records: DataFrame, column: str = "data") -> list:
    """Collect the payload or metadata values in arrival order."""
    return [value for _, value in collect_key_values(records, column)]


def read_output_documents(output_dir: Path | str) -> list:
    """Read the JSON arrays from all part files in `output_dir` into one list."""
    return [
        item
        for path in sorted(Path(output_dir).glob("part-*"))
        for item in json.loads(path.read_text())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
