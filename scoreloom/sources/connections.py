"""The base interface for external databases, and its Spark SQL implementation.

Every load is read once and materialized, so its records and row numbers stay stable even if the database
changes or executors are lost while later steps run.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import column, union_all
from scoreloom.functions.normalize import build_normalized_payload
from scoreloom.functions.payloads import ALWAYS_PRESENT
from scoreloom.operators.numbering import number_in_read_order, number_rows
from scoreloom.records import ROW_NO, to_source_records, empty_meta
from scoreloom.sources.keyed_queries import (
    MATCH,
    TIE,
    KeyedQuery,
    bind_key,
    resolve_column_name,
)
from scoreloom.sources.slicing import (
    Cut,
    build_range_predicates,
    slice_boundaries,
    order_by_sql,
)

# Spark plan operators that sort or limit rows, which a lateral join would not apply per key.
_ORDERING_OPERATORS = {"Sort", "GlobalLimit", "Offset"}


class Connection(ABC):
    """A connection to an external database.

    Payloads are normalized: numbers are preserved, null becomes 'None', and all other values become strings without
    NULs or trailing whitespace. `meta.row` is the 1-based row number across the whole load.
    """

    @abstractmethod
    def load_query(
        self, spark: SparkSession, query: str, key: str, slices: Sequence[str] = ()
    ) -> DataFrame:
        """Load one record per row of `query`, in query order, keyed by the raw value of the `key` column.

        `slices` are non-overlapping partition predicates that together cover the result. They are read in
        parallel and numbered consecutively.
        """

    def load_by_id(self, records: DataFrame, query: KeyedQuery | str) -> DataFrame:
        """Load the rows of `query` for each record's key, in input order. Only matching rows are fetched.

        Each row becomes a record with that key. Duplicate keys repeat their rows, and null keys are skipped.
        """
        query = KeyedQuery(query) if isinstance(query, str) else query
        self.check(records.sparkSession, query)
        inputs = records.filter("common_id IS NOT NULL").selectExpr(
            "common_id AS _key", "seq AS _input"
        )
        fetched = self._load_for(inputs, query)
        return fetched if query.numbered else fetched.withColumn("meta", empty_meta())

    def check(self, spark: SparkSession, query: KeyedQuery) -> None:
        """Raise ValueError if this connection type does not support the keyed query. No data is read."""

    def slices_by(
        self,
        spark: SparkSession,
        query: str,
        columns: str | Sequence[str],
        num_slices: int,
    ) -> list[str]:
        """Build predicates for up to `num_slices` equal-sized slices at quantiles of numeric, string or date columns.

        Sorting runs in the database, so its collation applies and only the boundaries are fetched. Rows that tie on all
        `columns` share a slice; add a second column to split up a hot or null value in the first.
        """
        columns = [columns] if isinstance(columns, str) else list(columns)
        ((row_count,),) = self.few_rows(
            spark, f"SELECT count(*) AS row_count FROM {as_subquery(query)}"
        )
        positions = slice_boundaries(row_count, num_slices)
        return (
            build_range_predicates(
                columns, self._cuts(spark, query, columns, positions)
            )
            if positions
            else []
        )

    @abstractmethod
    def few_rows(self, spark: SparkSession, query: str) -> list[Sequence]:
        """Collect the raw rows of a query with a small result."""

    @abstractmethod
    def _load_for(self, inputs: DataFrame, query: KeyedQuery) -> DataFrame:
        """Load the records for each `_key`, ordered by `_input`."""

    def _cuts(
        self,
        spark: SparkSession,
        query: str,
        columns: Sequence[str],
        positions: Sequence[int],
    ) -> list[Cut]:
        ranked = as_subquery(
            self._ranked(
                query,
                ", ".join(columns),
                order_by_sql([(name, False) for name in columns]),
            )
        )
        boundary_sql = f"SELECT * FROM {ranked} WHERE row_place IN ({', '.join(map(str, positions))}) ORDER BY row_place"
        rows = sorted(self.few_rows(spark, boundary_sql), key=lambda row: row[-1])
        return [
            [None if value is None else self._literal(value) for value in row[:-1]]
            for row in rows
        ]

    def _ranked(self, query: str, select_list: str, order_by: str) -> str:
        return f"SELECT {select_list}, ROW_NUMBER() OVER (ORDER BY {order_by}) AS row_place FROM {as_subquery(query)}"

    def _literal(self, value: Any) -> str:
        match value:
            case str():
                return "'" + value.replace("'", "''") + "'"
            case datetime():
                return f"TIMESTAMP '{value.isoformat(' ')}'"
            case date():
                return f"DATE '{value}'"
            case int() | float() | Decimal():
                return str(value)
        raise ValueError(
            f"Only numbers, texts, dates and times can be sent to a database, not {value!r}"
        )


@dataclass(frozen=True)
class SparkConnection(Connection):
    """A connection that runs Spark SQL on tables Spark can read, such as those in a catalog or data lake.

    `tables` supplements the session catalog, mapping names to DataFrames or Parquet paths. If `normalize` is false,
    payloads keep their native types and nulls.

    A load by id runs as a single join: a salted join if `key_column` is set, otherwise a lateral join. A lateral join
    cannot sort or limit rows per key, so its SQL must not do either; use `order_by` and `limit` instead.
    """

    tables: Mapping[str, DataFrame | str] = field(default_factory=dict)
    normalize: bool = True

    def load_query(
        self, spark: SparkSession, query: str, key: str, slices: Sequence[str] = ()
    ) -> DataFrame:
        result = self.run(spark, query)
        df = (
            union_all(result.filter(predicate) for predicate in slices)
            if slices
            else result
        )
        return rows_to_records(df, key, self.normalize)

    def few_rows(self, spark: SparkSession, query: str) -> list[Sequence]:
        return self.run(spark, query).collect()

    def run(
        self, spark: SparkSession, query: str, **extra_tables: DataFrame
    ) -> DataFrame:
        """Run a query and return its raw result. Only tables whose names appear in the query text are opened."""
        referenced = {
            name: table
            for name, table in {**self.tables, **extra_tables}.items()
            if name.lower() in query.lower()
        }
        dfs = {
            f"table_{i}": spark.read.parquet(t) if isinstance(t, str) else t
            for i, t in enumerate(referenced.values())
        }
        statement = f"SELECT * FROM {as_subquery(query)}"
        if not dfs:
            return spark.sql(statement)
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(referenced, dfs)
        )
        return spark.sql(
            f"WITH {ctes} {statement.replace('{', '{{').replace('}', '}}')}", **dfs
        )

    def check(self, spark: SparkSession, query: KeyedQuery) -> None:
        try:
            plan = (
                spark._jsparkSession.sessionState()
                .sqlParser()
                .parsePlan(query.sql)
                .treeString()
            )
        except ParseException as error:
            raise ValueError(f"The query {query.sql!r} is malformed") from error
        operators = {
            line.lstrip(" :+-'").partition(" ")[0] for line in plan.splitlines()
        }
        if query.key_column is None and operators & _ORDERING_OPERATORS:
            raise ValueError(
                "Spark cannot sort or cut the rows of each :common_id; give order_by and limit instead"
            )

    def rows_for(self, inputs: DataFrame, query: KeyedQuery) -> DataFrame:
        """Fetch rows for at least the keys in `inputs`, with the `MATCH` and `TIE` columns `KeyedQuery` expects."""
        spark = inputs.sparkSession
        if query.key_column is None:
            lateral_sql = f"SELECT * FROM _keys, LATERAL {as_subquery(bind_key(query.sql, f'_keys.{MATCH}')[0])}"
            df = self.run(
                spark,
                lateral_sql,
                _keys=inputs.select(F.col("_key").alias(MATCH)).distinct(),
            )
        else:
            df = self.run(spark, query.sql)
            df = df.withColumn(
                MATCH, column(resolve_column_name(df, query.key_column))
            ).dropna(subset=MATCH)
        # A row hash keeps tie-breaking deterministic across task retries.
        return df.withColumn(
            TIE, F.xxhash64(*(column(name).cast("string") for name in df.columns))
        )

    def _load_for(self, inputs: DataFrame, query: KeyedQuery) -> DataFrame:
        return join_rows_to_inputs(
            inputs, query, self.rows_for(inputs, query), self.normalize
        )

    def _cuts(
        self,
        spark: SparkSession,
        query: str,
        columns: Sequence[str],
        positions: Sequence[int],
    ) -> list[Cut]:
        df = self.run(spark, query).selectExpr(*columns)
        boundaries = number_rows(df, list(map(column, df.columns)), ROW_NO).filter(
            F.col(ROW_NO).isin(positions)
        )

        def to_sql_literal(name: str, dtype: str) -> Column:
            return F.concat(
                F.lit("CAST(string(x'"),
                F.hex(column(name).cast("string")),
                F.lit(f"') AS {dtype})"),
            )

        return (
            boundaries.orderBy(ROW_NO)
            .select(*(to_sql_literal(*name_and_type) for name_and_type in df.dtypes))
            .collect()
        )


def as_subquery(query: str) -> str:
    """Wrap a query as an aliased subquery for use in a FROM clause."""
    return "(" + query.rstrip("; \t\r\n") + "\n) loaded"


def rows_to_records(df: DataFrame, key: str, normalize: bool) -> DataFrame:
    """Number typed rows in read order and convert them to records."""
    keyed = df.withColumn("_key", column(resolve_column_name(df, key)))
    return _as_records(number_in_read_order(keyed, ROW_NO), df.columns, normalize)


def join_rows_to_inputs(
    inputs: DataFrame, query: KeyedQuery, fetched: DataFrame, normalize: bool
) -> DataFrame:
    """Join typed rows to the inputs they were fetched for and convert them to records."""
    return _as_records(
        query.answer(inputs, fetched), fetched.drop(MATCH, TIE).columns, normalize
    )


def _as_records(
    numbered: DataFrame, columns: Sequence[str], normalize: bool
) -> DataFrame:
    raw_payload = F.struct(
        *(column(name).alias(name, metadata=ALWAYS_PRESENT) for name in columns)
    )
    payload = (
        build_normalized_payload(numbered.schema[name] for name in columns)
        if normalize
        else raw_payload
    )
    return to_source_records(numbered, F.col("_key"), payload)
