"""Test near-duplicate detection for documents and vectors, and connected components, against brute force."""

import itertools
import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreloom.frames import create_local_df
from scoreloom.llm import queries, queries_sql
from scoreloom.llm.batches import align_batches_to_groups
from scoreloom.llm.components import find_connected_components
from scoreloom.llm.embedding_dedup import CosineRangeJoin
from scoreloom.llm.grouping import with_group_aggregates
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.llm.words import Words
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    jaccard,
    make_shingles,
    smallest_reachable,
)


def min_component_ids(ids: list, edges: list[tuple]) -> list:
    """Return the smallest non-null ID in each row's connected component."""
    roots = smallest_reachable(range(len(ids)), edges)
    components = [
        [ids[other] for other in roots if roots[other] == roots[row]]
        for row in range(len(ids))
    ]
    return [
        min((row_id for row_id in component if row_id is not None), default=None)
        for component in components
    ]


def brute_force_groups(rows: list[tuple], shingle_words: int = 5) -> list[tuple]:
    sets = [make_shingles(text, shingle_words) for _, text in rows]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if jaccard(sets[a], sets[b]) >= 0.8
    ]
    ids = [doc_id for doc_id, _ in rows]
    return sort_rows(zip(ids, map(len, sets), min_component_ids(ids, edges)))


@pytest.mark.parametrize("size", [1, 4])
def test_distinct_shingle_counts_match_reference(size):
    rng = random.Random(0)
    parts = ["a", "A", "\0", "é", "abcdefgh", " ", "\v"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=40)) for _ in range(200)]
    words = Words(pa.array(["cut off", *texts])[1:])
    _, offsets = words.shingle_sets(words.offsets[:-1], words.offsets[1:], size)
    assert np.diff(offsets).tolist() == [
        len(make_shingles(text, size)) for text in texts
    ]


@pytest.mark.parametrize("cell_rows", [20, 4], ids=["one-way visits", "mutual visits"])
def test_vector_clusters_match_brute_force_across_cells_and_tiles(spark, cell_rows):
    rng = np.random.default_rng(0)
    vectors = [
        (vector.tolist(), int(rng.integers(2))) for vector in rng.normal(size=(400, 5))
    ]
    vectors += [((1 + rng.normal(size=5) / 20).tolist(), 0) for _ in range(100)] + [
        ([1.0, -2.0, 0, 0, 0], 1)
    ] * 100
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1, 1, 1],
        [math.nan] * 5,
        [math.inf, 1, 1, 1, 1],
    ]
    vectors += [(vector, 0) for vector in invalid_vectors * 2] + [([1.0] * 5, None)] * 2
    vectors += [([1.0, 1.0], 0), ([1e300, 1.1e300], 0), ([1e-300, 1e-300], 0)]
    ids = [None, 5, 5, *rng.permutation(len(vectors) - 3).tolist()]

    unit_vectors = {
        row: np.array(vector) / math.hypot(*vector)
        for row, (vector, label) in enumerate(vectors)
        if label is not None
        and not any(vector is invalid for invalid in invalid_vectors)
    }
    candidate_pairs = [
        (a, b)
        for a, b in itertools.combinations(unit_vectors, 2)
        if vectors[a][1] == vectors[b][1]
        and len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [
        (a, b) for a, b in candidate_pairs if unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(ids)).tolist()

    rows = [
        (vec_id, vector, label, "theirs")
        for vec_id, (vector, label) in zip(ids, vectors)
    ]
    df = create_local_df(
        spark, rows, "vec_id long, embedding array<double>, label int, item string"
    )
    actual = (
        CosineRangeJoin(0.93, cell_rows, block_rows=16)
        .cluster(df, label_column="label")
        .collect()
    )
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        zip(ids, degrees, min_component_ids(ids, edges))
    )


@pytest.mark.parametrize(
    "name", ["group_near_duplicates", "group_similar_embeddings", "drop_common_lines"]
)
def test_jobs_match_reference_sql(spark, small_tables, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{Path(small_tables, table)}.parquet'"
            )
        expected = (
            conn.sql(getattr(queries_sql, name.upper())).to_arrow_table().to_pylist()
        )
    assert_same_rows(
        getattr(queries, name)(spark, small_tables).toArrow().to_pylist(), expected
    )


def test_connected_components_are_exact_when_edges_span_tasks(spark, strained):
    rng = random.Random(0)
    path = rng.sample(range(1000), 60)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1400, 1700)),
        (2000, 2001),
        (2001, 2000),
    ]
    with ScratchDirectory(spark) as scratch:
        actual = find_connected_components(
            scratch, create_local_df(spark, edges, "a long, b long"), links_per_task=20
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        smallest_reachable(set(np.ravel(edges).tolist()), edges).items()
    )


def test_skewed_key_is_distributed_across_partitions(spark, strained):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    result_df = with_group_aggregates(
        df, ["key"], "id", size=(F.sum, F.lit(1))
    ).withColumn("task", F.spark_partition_id())
    partition_counts = (
        result_df.filter("key = -1").groupBy("task", "size").count().collect()
    )
    assert {row.size for row in partition_counts} == {10_000}
    assert max(row["count"] for row in partition_counts) < 5_000


def test_groups_ending_at_batch_boundaries_are_not_split_or_merged():
    batch = pa.record_batch({"cell": [1, 1, 1, 2, 2, 3], "block": [0, 0, 1, 1, 1, 0]})
    single_row_batches = (batch[i : i + 1] for i in range(len(batch)))
    assert [
        len(group)
        for group in align_batches_to_groups(single_row_batches, "cell", "block")
    ] == [2, 1, 2, 1]
