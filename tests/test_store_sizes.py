"""Tests for the disk and memory usage of saved steps. All data is synthetic."""

from __future__ import annotations

import re

from scoreloom.operators.nesting import nest
from scoreloom.records import to_keyed_records

ROW_COUNT = 60_000


def total_part_bytes(folder):
    return sum(part.stat().st_size for part in folder.rglob("part-*"))


def test_nest_collects_lists_only_after_single_shuffle(spark):
    nested_df = nest(
        to_keyed_records(
            spark.range(0, 6, 1, 3).selectExpr("id", "id % 2 AS eid"), "eid", "id"
        )
    )
    _, pre_shuffle_plan = (
        nested_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "collect_list" not in pre_shuffle_plan
    assert dict(nested_df.select("common_id", "data.id").collect()) == {
        "0": [0, 2, 4],
        "1": [1, 3, 5],
    }
