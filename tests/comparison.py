"""Comparing a job's result with what a DuckDB statement says it must be."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import ModuleType
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.tables import SCHEMAS


def assert_jobs_match_sql(
    jobs: ModuleType,
    statements: ModuleType,
    spark: SparkSession,
    folder: str,
    subtests: pytest.Subtests,
) -> None:
    """Check each job for which `statements` has one of its name in capitals. They run side by side to save time."""

    def check(name: str) -> None:
        assert_matches_sql(
            getattr(jobs, name)(spark, folder),
            folder,
            getattr(statements, name.upper()),
        )

    defined = [
        name
        for name, value in vars(jobs).items()
        if getattr(value, "__module__", None) == jobs.__name__
    ]
    names = [
        name
        for name in defined
        if hasattr(statements, name.upper()) and not name.startswith("_")
    ]
    assert names
    with ThreadPoolExecutor(4) as pool:
        checks = {name: pool.submit(check, name) for name in names}
    for name, outcome in checks.items():
        with subtests.test(name):
            outcome.result()


def open_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_rows(folder: str, sql: str) -> list[dict[str, Any]]:
    """The rows of a DuckDB statement on the tables in `folder`."""
    with open_tables(folder) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Check that `result` has the statement's columns and, in any order, its rows."""
    with open_tables(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Check that two lists hold the same rows in any order, floats being equal to nine digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert _is_close(got, wanted), f"{got} instead of {wanted}"


def _order(row: dict) -> tuple:
    exact = ["" if isinstance(value, float) else repr(value) for value in row.values()]
    return exact, [value for value in row.values() if isinstance(value, float)]


def _is_close(first: Any, second: Any) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(first) and math.isnan(second)
        )
    if isinstance(first, dict) and isinstance(second, dict):
        return first.keys() == second.keys() and all(
            _is_close(first[key], second[key]) for key in first
        )
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(map(_is_close, first, second))
    return type(first) is type(second) and first == second
