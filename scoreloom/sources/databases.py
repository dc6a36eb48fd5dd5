"""Create external database connections from settings and look them up by name."""

from __future__ import annotations

import importlib
import sqlite3
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from scoreloom import files
from scoreloom.sources.connections import Connection, SparkConnection
from scoreloom.sources.db_api import DbApiConnection
from scoreloom.sources.jdbc import JdbcConnection

# SQLite allows one writer at a time; other tasks wait up to this long for the lock.
_LOCK_SECONDS = 600


def connection_from_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Connection:
    """Build a connection from its entry in a configuration file.

    `connection_string` is a JDBC URL, `sqlite:///path`, `parquet:` followed by a directory of `<table>.parquet` tables,
    or a SQLAlchemy URL if that package is installed. If omitted, the Spark catalog is used, with `tables` mapping
    additional names to Parquet paths. If `module` is set, the string is passed to that DB-API module's `connect`.
    SQLite files are opened read-only unless `writable` is set.
    """
    options = dict(settings)
    url = options.pop("connection_string", None)
    if url is None:
        return SparkConnection(**options)
    if "module" in options:
        module = importlib.import_module(options["module"])
        return DbApiConnection(lambda: module.connect(url), module.paramstyle)
    if url.startswith("parquet:"):
        paths = files.glob_paths(
            spark, files.resolve_path(url.removeprefix("parquet:"), "*.parquet")
        )
        return SparkConnection({Path(path).stem: path for path in paths}, **options)
    if url.startswith("jdbc:"):
        return JdbcConnection(url, **options)
    if url.startswith("sqlite:///"):
        file_uri = Path(url.removeprefix("sqlite:///")).absolute().as_uri()
        mode = "rwc" if options.pop("writable", False) else "ro"
        connect = partial(
            sqlite3.connect, f"{file_uri}?mode={mode}", timeout=_LOCK_SECONDS, uri=True
        )
        return DbApiConnection(connect, **options)
    try:
        from sqlalchemy import create_engine
    except ImportError as error:
        raise RuntimeError(
            "This connection string needs SQLAlchemy; a JDBC URL or a DB-API module does not"
        ) from error
    return DbApiConnection(
        lambda: create_engine(url).raw_connection(),
        create_engine(url).dialect.paramstyle,
    )


def open_connections(
    spark: SparkSession, settings: Mapping[str, Mapping[str, Any]]
) -> dict[str, Connection]:
    """Build each named connection from its settings."""
    return {
        name: connection_from_settings(spark, config)
        for name, config in settings.items()
    }


def get_connection(connections: Mapping[str, Connection], name: str) -> Connection:
    """Return the named connection, or raise ValueError if it is unknown."""
    if name not in connections:
        raise ValueError(
            f"Unknown connection {name!r}; the known ones are {sorted(connections)}"
        )
    return connections[name]
