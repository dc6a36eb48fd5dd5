"""Test that Parquet, SQLite and JDBC connections return the same records.

The databases are embedded, so no server is required.
"""

import sqlite3
import sys
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from scoreloom.frames import create_local_df
from scoreloom.sources.connections import SparkConnection
from scoreloom.sources.databases import connection_from_settings, get_connection
from scoreloom.sources.keyed_queries import KeyedQuery
from tests.helpers import MISSING, collect_key_values, make_records, values

ROWS = [
    (1, "a", "x\t ", 1.5),
    (2, "a", None, None),
    (3, "b ", "{y}", 2.5),
    (4, "a", "z", 0.5),
    (5, None, "", 1.5),
]
PAYLOADS = {
    1: {"ID": 1, "K": "a", "NOTE": "x", "V": 1.5},
    2: {"ID": 2, "K": "a", "NOTE": "None", "V": "None"},
    3: {"ID": 3, "K": "b", "NOTE": "{y}", "V": 2.5},
    4: {"ID": 4, "K": "a", "NOTE": "z", "V": 0.5},
    5: {"ID": 5, "K": "None", "NOTE": "", "V": 1.5},
}
STATEMENTS = [
    "create table T (ID bigint, K varchar(9), NOTE varchar(9), V double)",
    *(
        f"insert into T values {row}".replace("None", "NULL").replace("\\t", "\t")
        for row in ROWS
    ),
]


@pytest.fixture(scope="module")
def jdbc_url(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("derby") / "db"
    spark._jvm.System.setProperty("derby.stream.error.file", f"{path}.log")
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(
            f"jdbc:derby:{path};create=true"
        )
    ) as conn:
        for statement in STATEMENTS:
            conn.createStatement().execute(statement)
    return f"jdbc:derby:{path}"


@pytest.fixture(scope="module", params=["parquet", "sqlite", "jdbc"])
def connection(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(request.param) / "db")
    if request.param == "parquet":
        create_local_df(
            spark, ROWS, "ID bigint, K string, NOTE string, V double"
        ).coalesce(1).write.parquet(path)
        return connection_from_settings(spark, {"tables": {"T": path}})
    if request.param == "sqlite":
        with closing(sqlite3.connect(path)) as conn:
            conn.executescript(";".join(STATEMENTS))
        return connection_from_settings(
            spark, {"connection_string": f"sqlite:///{path}"}
        )
    return connection_from_settings(
        spark, {"connection_string": request.getfixturevalue("jdbc_url")}
    )


def test_load_query_returns_normalized_numbered_records_with_raw_keys(
    spark, connection
):
    records = connection.load_query(
        spark, "select * from T where coalesce(NOTE, '') <> '{' order by ID desc;", "K"
    )
    assert collect_key_values(records) == [
        (key, PAYLOADS[row_id]) for row_id, key, *_ in reversed(ROWS)
    ]
    assert values(records, "meta") == [
        {"row": row_number} for row_number in range(1, 6)
    ]


def test_rows_are_numbered_in_slice_order(spark, connection):
    records = connection.load_query(
        spark, "select * from T", "ID", slices=["ID > 3", "ID <= 3"]
    )
    assert [key for key, _ in collect_key_values(records)] == ["4", "5", "1", "2", "3"]


@pytest.mark.parametrize(
    "query",
    [
        KeyedQuery(
            "select * from T where K = :common_id and ':common_id' <> ''",
            order_by=["-ID"],
        ),
        KeyedQuery(
            "select * from T -- without :common_id", key_column="k", order_by=["-id"]
        ),
    ],
    ids=["placeholder", "key column"],
)
def test_load_by_id_runs_query_for_each_input_record(spark, connection, query):
    inputs = make_records(
        spark, [(key, {}) for key in ("a", None, "unknown", "b ", "a")]
    )
    for limit, ids in ((None, [4, 2, 1, 3, 4, 2, 1]), (2, [4, 2, 3, 4, 2])):
        records = connection.load_by_id(inputs, replace(query, limit=limit))
        assert collect_key_values(records) == [
            (ROWS[row_id - 1][1], PAYLOADS[row_id]) for row_id in ids
        ]
        assert values(records, "meta") == [
            {"row": row_number} for row_number in range(1, len(ids) + 1)
        ]


def test_jdbc_connection_does_not_require_table_list(spark, jdbc_url):
    conn = connection_from_settings(spark, {"connection_string": jdbc_url})
    query = KeyedQuery("select * from T", key_column="K")
    inputs = make_records(spark, [(key, {}) for key in ("b ", "b", "it's")])
    assert collect_key_values(conn.load_by_id(inputs, query)) == [("b ", PAYLOADS[3])]
    assert collect_key_values(conn.load_by_id(inputs.limit(0), query)) == []


@pytest.mark.parametrize(
    "query",
    ["select * from T where ID = :common_id", KeyedQuery("select * from T", "ID")],
)
def test_string_keys_match_numeric_jdbc_column(spark, jdbc_url, query):
    inputs = make_records(
        spark, [(key, {}) for key in ("4", "no number", "2", "0) or (1=1", "4")]
    )
    records = connection_from_settings(
        spark, {"connection_string": jdbc_url}
    ).load_by_id(inputs, query)
    assert [payload["ID"] for payload in values(records)] == [4, 2, 4]


def test_jdbc_load_by_id_uses_native_sql_dialect(spark, jdbc_url):
    query = "select ID from T where K = :common_id order by ID desc offset 1 row fetch next 1 row only"
    inputs = make_records(spark, [(key, {}) for key in ("a", "x' or 'x' = 'x", "b ")])
    records = connection_from_settings(
        spark, {"connection_string": jdbc_url}
    ).load_by_id(inputs, query)
    assert collect_key_values(records) == [("a", {"ID": 2})]


@pytest.mark.parametrize(("order_by", "ids"), [(["V"], [2, 4, 1]), (["-V"], [1, 4, 2])])
def test_order_is_preserved_without_row_numbers(spark, order_by, ids):
    df = create_local_df(
        spark, ROWS + ROWS[2:3], "ID bigint, K string, NOTE string, V double"
    )
    conn = SparkConnection({"T": df})
    inputs = make_records(spark, [(key, {}) for key in ("a", "b ", "a")])
    records = conn.load_by_id(
        inputs, KeyedQuery("select * from T", "K", order_by, numbered=False)
    )
    assert [payload["ID"] for payload in values(records)] == [*ids, 3, 3, *ids]
    assert (
        values(records, "meta") == [MISSING] * records.select("seq").distinct().count()
    )


def test_slices_by_partitions_query_on_numeric_column(spark, connection):
    slices = connection.slices_by(spark, "select * from T", "V", 3)
    assert len(slices) == 3
    records = connection.load_query(spark, "select * from T", "ID", slices)
    assert sorted(key for key, _ in collect_key_values(records)) == list("12345")


@pytest.mark.parametrize(
    ("query", "order", "order_by"),
    [
        ("select ID, V from T where K = :common_id", "2 desc, 1", ["-V", "ID"]),
        ("select -ID as ID, NOTE from T where K = :common_id", "ID", ["ID"]),
        ("select NOTE, V from T where K = :common_id /* limit 1 */", "V", ["V"]),
        (
            "select t.ID, coalesce(t.V, 1.0) as W from T t where t.K = :common_id",
            "W, t.ID desc",
            ["W", "-ID"],
        ),
        (
            "select ID % 2 as HALF, ID from T where K = :common_id or ID = 5",
            "ID % 2, ID desc",
            ["HALF", "-ID"],
        ),
        (
            "select min(ID) as ID, count(*) as N from T where K = :common_id group by ID % 2",
            "N desc",
            ["-N"],
        ),
        (
            "select ID from T where K = :common_id and NOTE is distinct from 'x'",
            "ID desc",
            ["-ID"],
        ),
    ],
)
@pytest.mark.parametrize("limit", [None, 2])
def test_order_by_and_limit_match_sqlite(spark, query, order, order_by, limit):
    keys, expected = ["a", "unknown", "b ", "a"], []
    with closing(sqlite3.connect(":memory:")) as sqlite_conn:
        sqlite_conn.executescript(";".join(STATEMENTS))
        for key in keys:
            rows = sqlite_conn.execute(
                f"{query} order by {order} limit {limit or -1}", {"common_id": key}
            )
            expected += [(key, [str(value).rstrip() for value in row]) for row in rows]
    spark_conn = SparkConnection(
        {
            "T": create_local_df(
                spark, ROWS, "ID bigint, K string, NOTE string, V double"
            )
        }
    )
    records = spark_conn.load_by_id(
        make_records(spark, [(key, {}) for key in keys]),
        KeyedQuery(query, None, order_by, limit),
    )
    assert [
        (key, list(map(str, payload.values())))
        for key, payload in collect_key_values(records)
    ] == expected


def test_connects_through_configured_dbapi_module(spark):
    conn = connection_from_settings(
        spark, {"module": "duckdb", "connection_string": ":memory:"}
    )
    records = conn.load_by_id(
        make_records(spark, [("k", {})]),
        "select :common_id || '%' || :common_id as joined",
    )
    assert values(records) == [{"joined": "k%k"}]


def test_load_by_id_returns_aggregate_for_unmatched_keys(spark, connection):
    inputs = make_records(spark, [("a", {}), ("unknown", {})])
    records = connection.load_by_id(
        inputs, "select count(*) as N from T where K = :common_id"
    )
    assert collect_key_values(records) == [("a", {"N": 3}), ("unknown", {"N": 0})]


def test_non_json_types_are_serialized_as_strings(spark):
    row = (
        True,
        Decimal("-0.50"),
        datetime(2022, 1, 2, 3, 4, 5, 120000),
        b"\x01\xff",
        "a\0b\0\N{NO-BREAK SPACE}",
    )
    df = create_local_df(
        spark,
        [row],
        "flag boolean, fee decimal(5,2), at timestamp_ntz, raw binary, note string",
    )
    assert values(
        SparkConnection({"t": df}).load_query(spark, "select * from t", "flag")
    ) == [
        {
            "flag": "True",
            "fee": "-0.50",
            "at": "2022-01-02 03:04:05.120000",
            "raw": "01FF",
            "note": "a b",
        }
    ]


def test_column_names_do_not_collide_with_row_number(spark):
    records = SparkConnection().load_query(
        spark, "select 7 as row_no, 8 as `row`, '{}' as `a.b`", "a.b"
    )
    assert collect_key_values(records) == [("{}", {"row_no": 7, "row": 8, "a.b": "{}"})]


def test_rejects_unknown_connections_and_invalid_queries(spark):
    conn = SparkConnection({"t": spark.range(3)})
    inputs = make_records(spark, [("1", {})])
    with pytest.raises(ValueError, match="Unknown connection 'lake'"):
        get_connection({"warehouse": conn}, "lake")
    with pytest.raises(ValueError, match="no column 'eid'"):
        conn.load_query(spark, "select * from t", "eid")
    with pytest.raises(ValueError, match="placeholder"):
        conn.load_by_id(inputs, "select * from t")
    with pytest.raises(ValueError, match="either the placeholder"):
        KeyedQuery("select * from t where id = :common_id", key_column="id")
    for query in (
        "select * from ({} limit 1)",
        "{} order by id",
        "{} offset 1",
        "select ({} limit 1) as id",
    ):
        with pytest.raises(ValueError, match="give order_by and limit"):
            conn.load_by_id(
                inputs, query.format("select * from t where id = :common_id")
            )
    with pytest.raises(ValueError, match="malformed"):
        conn.load_by_id(
            inputs, "select * from t where id = :common_id limit 1 union all select 1"
        )
    with pytest.raises(ValueError, match="no column 'other'"):
        conn.load_by_id(inputs, KeyedQuery("select * from t", "id", order_by=["other"]))


def test_sqlalchemy_url_uses_engine_connection_and_paramstyle(spark, monkeypatch):
    def create_engine(url):
        """Stub SQLAlchemy's `create_engine` with an engine whose database stores the connection URL."""

        def raw_connection():
            conn = sqlite3.connect(":memory:")
            conn.execute("create table opened as select ? as url", (url,))
            return conn

        return SimpleNamespace(
            raw_connection=raw_connection, dialect=SimpleNamespace(paramstyle="qmark")
        )

    settings = {"connection_string": "postgresql+driver://registry.example.org/stays"}
    monkeypatch.setitem(
        sys.modules, "sqlalchemy", SimpleNamespace(create_engine=create_engine)
    )
    query = "select url, :common_id || :common_id as twice from opened"
    records = connection_from_settings(spark, settings).load_by_id(
        make_records(spark, [("k", {})]), query
    )
    assert values(records) == [{"url": settings["connection_string"], "twice": "kk"}]
    monkeypatch.setitem(sys.modules, "sqlalchemy", None)
    with pytest.raises(RuntimeError, match="needs SQLAlchemy"):
        connection_from_settings(spark, settings)
