"""Load the same test tables for each connection type. The databases are embedded, so no server is needed."""

from __future__ import annotations

import sqlite3
from collections.abc import Mapping
from contextlib import closing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATABASE_KINDS = ("parquet", "sqlite", "jdbc")


def create_database(
    spark: SparkSession, kind: str, db_dir: Path, tables: Mapping[str, DataFrame]
) -> dict:
    """Create a database populated with `tables` and return its connection settings."""
    if kind == "parquet":
        for name, df in tables.items():
            df.write.parquet(str(db_dir / f"{name}.parquet"))
        return {"connection_string": f"parquet:{db_dir}"}
    if kind == "jdbc":
        spark._jvm.System.setProperty(
            "derby.stream.error.file", str(db_dir / "derby.log")
        )
        url = f"jdbc:derby:{db_dir}/db;create=true"
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(url)
        ) as connection:
            for name, df in tables.items():
                # Spark writes strings as CLOBs, which Derby cannot compare.
                df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(
                    url, f"raw_{name}"
                )
                exprs = (
                    f"CAST({col} AS VARCHAR(99)) {col}" if dtype == "string" else col
                    for col, dtype in df.dtypes
                )
                query = f"SELECT {', '.join(exprs)} FROM raw_{name}"
                connection.createStatement().execute(
                    f"CREATE TABLE {name} AS {query} WITH NO DATA"
                )
                connection.createStatement().execute(f"INSERT INTO {name} {query}")
        return {"connection_string": url}
    with closing(sqlite3.connect(db_dir / "db")) as connection, connection:
        for name, df in tables.items():
            datetime_columns = [
                col
                for col, dtype in df.dtypes
                if dtype.startswith(("date", "timestamp"))
            ]
            cast_df = df.withColumns(
                {col: F.col(col).cast("string") for col in datetime_columns}
            )
            connection.execute(
                f"CREATE TABLE {name} ({cast_df.schema.toDDL().replace('STRING', 'TEXT')})"
            )
            connection.executemany(
                f"INSERT INTO {name} VALUES ({','.join('?' * len(cast_df.columns))})",
                cast_df.collect(),
            )
    return {"connection_string": f"sqlite:///{db_dir}/db", "writable": True}
