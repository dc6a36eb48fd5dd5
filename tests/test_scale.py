"""Tests that hot keys are distributed across tasks without changing results, and that query plans scale."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from scoreloom.frames import collect_bounded, create_local_df
from scoreloom.jobs import assembly, assessments, coding, conditions, monitoring
from scoreloom.operators.merging import merge
from scoreloom.operators.nesting import nest
from scoreloom.operators.numbering import (
    number_rows,
    number_per_key,
    with_exclusive_prefix_sum,
)
from scoreloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    find_hot_join_keys,
    join_dimension,
    salted_join,
)
from scoreloom.records import to_keyed_records
from scoreloom.sources.connections import SparkConnection
from scoreloom.sources.keyed_queries import KeyedQuery
from tests.helpers import get_physical_plan, settings, values

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, strained):
    """Yield a DataFrame with key 0 in a third of its rows, with the threshold set so only that key is hot."""
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "2000", "spark.sql.shuffle.partitions": "16"}
    ):
        yield spark.range(ROW_COUNT).selectExpr(
            "id", "if(id % 3 = 0, 0, id div 4 + 1) AS k"
        )


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_returns_only_keys_above_threshold(skewed):
    assert find_hot_keys(skewed, ["k"]).values == {'{"k":0}'}


def test_detects_hot_join_key_by_output_row_count(spark, skewed):
    single_key_df = spark.range(500).withColumn("k", F.lit(1))
    assert not find_hot_keys(single_key_df, ["k"])
    assert any(find_hot_join_keys(single_key_df, single_key_df, ["k"]))


def test_detects_hot_join_key_when_one_side_is_small(spark):
    small_df, large_df = (
        spark.range(num_rows).withColumn("k", F.lit(1)) for num_rows in (500, 60_000)
    )
    assert [
        hot_keys.values for hot_keys in find_hot_join_keys(small_df, large_df, ["k"])
    ] == [set(), {'{"k":1}'}]


def test_nest_range_partitions_hot_key_and_preserves_order(skewed):
    df = skewed.selectExpr("*", "string(NULL) AS note").repartition(5)
    nested_df = nest(
        to_keyed_records(df, "k", "id", meta=F.col("id"), keep_nulls=True), "rows"
    )
    assert "rangepartitioning" in get_physical_plan(nested_df)
    assert nested_df.count() == skewed.select("k").distinct().count()
    hot_df = nested_df.filter("common_id = '0'")
    assert values(hot_df) == [
        {
            "rows": [
                {"id": row_id, "k": 0, "note": None}
                for row_id in range(0, ROW_COUNT, 3)
            ]
        }
    ]
    assert values(hot_df, "meta") == [list(range(0, ROW_COUNT, 3))]


def test_keyed_query_distributes_hot_key_matches_across_partitions(spark, skewed):
    inputs_df = spark.range(ROW_COUNT // 4 + 1).selectExpr(
        "string(id) AS _key", "id AS _input"
    )
    query = KeyedQuery(
        "select k, id from children where id >= 0", key_column="k", order_by=["-id"]
    )
    matched_df = query.matches(
        inputs_df, SparkConnection({"children": skewed}).rows_for(inputs_df, query)
    )
    assert matched_df.count() == ROW_COUNT
    assert largest_partition_fraction(matched_df) < 0.15


@pytest.mark.parametrize("hot_side", [0, 1])
def test_merge_distributes_hot_key_from_either_input(spark, skewed, hot_side):
    inputs = [to_keyed_records(spark.range(ROW_COUNT // 4 + 1), "id", "id")]
    inputs.insert(hot_side, to_keyed_records(skewed, "k", "id"))
    merged_df = merge(inputs)
    assert merged_df.count() == ROW_COUNT
    assert largest_partition_fraction(merged_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, strained, how):
    rng = random.Random(5)

    def make_join_input(id_column, keys):
        rows = [
            (rng.choice(keys), rng.choice([1, 1, 2, None]), row_id)
            for row_id in range(120)
        ]
        return create_local_df(spark, rows, f"k string, job int, {id_column} int")

    left = make_join_input("a", [*"LLLLLLBBBBR", None, None, *"lmnopqrs"])
    right = make_join_input("b", [*"RRRRRRBBBBLZZZZ", None, None, *"pqrstuvw"])
    left_hot, right_hot = find_hot_join_keys(left, right, ["k", "job"])
    assert left_hot and right_hot
    salted_df = salted_join(
        left,
        right,
        ["k", "job"],
        how,
        left_id="a",
        left_hot=left_hot,
        right_id="b",
        right_hot=right_hot,
    )
    assert Counter(salted_df.collect()) == Counter(
        left.join(right, ["k", "job"], how).collect()
    )


def test_dimension_is_broadcast_only_within_size_limit(spark, skewed):
    dimension_df = spark.range(10).toDF("k")
    assert "Broadcast" not in get_physical_plan(
        join_dimension(skewed, dimension_df, ["k"], "left", "id")
    )
    with settings(spark, {"spark.scoreloom.maxBroadcastBytes": "1000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            join_dimension(skewed, dimension_df, ["k"], "left", "id")
        )


@pytest.mark.parametrize("order", ["id", "k"], ids=["distinct rows", "copies"])
def test_number_per_key_range_partitions_hot_key(skewed, order):
    numbered_df = number_per_key(skewed, ["k"], [F.desc(order)], "n")
    hot_rows = numbered_df.filter("k = 0").orderBy("n").collect()
    assert [row.n for row in hot_rows] == list(range(1, ROW_COUNT // 3 + 1))
    assert [row[order] for row in hot_rows] == sorted(
        (row[order] for row in hot_rows), reverse=True
    )
    assert largest_partition_fraction(numbered_df.filter("k = 0")) < 0.5
    assert numbered_df.count() == ROW_COUNT


def test_row_numbers_and_prefix_sums_span_partitions(spark, strained):
    df = spark.range(500).selectExpr(
        "id * 7 % 500 AS place", "id % 5 AS amount", "'all' AS part"
    )
    result_df = with_exclusive_prefix_sum(
        number_rows(df, ["place"], "n"), ["part"], "place", "amount", "before"
    )
    assert "SinglePartition" not in get_physical_plan(result_df)
    rows = result_df.orderBy("place").collect()
    assert [row.n for row in rows] == list(range(1, 501))
    assert [row.before for row in rows] == list(
        accumulate((row.amount for row in rows[:-1]), initial=0)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 3 models"):
        collect_bounded(spark.range(4), 3, "models")


@pytest.mark.parametrize(
    "job",
    [
        assembly.merge_many_named,
        assembly.summarize_labs_by_function,
        assessments.explain_included_terms,
        assessments.score_pmml_any_model,
        coding.map_codes_audit,
        conditions.lookback_indicators,
        conditions.score_custom_model,
        monitoring.approx_score_quantiles,
    ],
)
def test_jobs_stay_distributed_and_in_the_jvm(spark, small_tables, job):
    assert not re.search(
        "Python|MapInArrow|SinglePartition|Cartesian|NestedLoop",
        get_physical_plan(job(spark, small_tables)),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit \[group_code.*20, Partial",
        get_physical_plan(conditions.high_risk_worklist(spark, small_tables)),
    )


def test_unused_meta_aggregation_is_pruned(spark):
    nested_df = nest(to_keyed_records(spark.range(9), "id", "id", meta=F.col("id") + 1))
    assert get_physical_plan(nested_df).count("partial_collect_list") == 2
    assert (
        get_physical_plan(nested_df.select("data")).count("partial_collect_list") == 1
    )


def test_nested_payloads_are_never_broadcast_and_are_shuffled_once(spark):
    flat_df = to_keyed_records(spark.range(9), "id", "id")
    children_df = to_keyed_records(
        spark.range(99).withColumn("k", F.col("id") % 9), "k", "id"
    )
    assert "Broadcast" in get_physical_plan(merge([flat_df, children_df]))
    plan = get_physical_plan(merge([flat_df, nest(children_df, "items")]))
    assert "Broadcast" not in plan and plan.count("Exchange") == 2
