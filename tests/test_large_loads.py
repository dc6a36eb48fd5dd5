"""Tests for large key sets, balanced read partitions and publishing on each database type. All rows are synthetic."""

import sqlite3
from dataclasses import replace

import pytest
from scoreloom.sources.databases import connection_from_settings
from tests.embedded import DATABASE_KINDS, create_database

ROW_COUNT = 1200


@pytest.fixture(scope="module", params=DATABASE_KINDS)
def uneven(request, spark, tmp_path_factory):
    """Return a connection to a database with a skewed `stays` table.

    The table has sparse IDs with an extreme outlier, strings with special characters, dates, timestamps,
    and a column dominated by a single value and nulls.
    """
    stays_df = spark.range(ROW_COUNT).selectExpr(
        "if(id = 0, 4000000000000000, id * id) AS eid",
        r"""concat(substring("aB'é\\%", int(id % 6) + 1, 1), id) AS name""",
        "date'2022-01-01' + int(id * id DIV 2000) AS seen",
        "timestamp_ntz'2022-03-13 00:00:00' + make_dt_interval(0, 0, 0, id * 20.5) AS taken",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS ward",
    )
    db_dir = tmp_path_factory.mktemp(request.param)
    return connection_from_settings(
        spark, create_database(spark, request.param, db_dir, {"stays": stays_df})
    )


@pytest.mark.parametrize(
    "columns", ["eid", "name", "seen", "taken", ["ward", "eid"]], ids=str
)
def test_quantile_partitions_are_balanced_and_cover_each_row_once(
    spark, uneven, columns
):
    predicates = uneven.slices_by(spark, "select * from stays", columns, 8)
    flags_sql = ", ".join(
        f"CASE WHEN {predicate} THEN 1 ELSE 0 END AS s{index}"
        for index, predicate in enumerate(predicates)
    )
    rows = uneven.few_rows(spark, f"SELECT {flags_sql} FROM stays")
    assert len(predicates) == 8 and {sum(row) for row in rows} == {1}
    assert max(map(sum, zip(*rows))) <= 1.2 * ROW_COUNT / 8


def test_partitioning_handles_empty_result_and_all_null_column(spark, uneven):
    assert uneven.slices_by(spark, "select * from stays where eid < 0", "eid", 4) == []
    query = "select * from stays where ward is null"
    assert (
        uneven.load_query(
            spark, query, "eid", uneven.slices_by(spark, query, "ward", 4)
        ).count()
        == ROW_COUNT / 3
    )
