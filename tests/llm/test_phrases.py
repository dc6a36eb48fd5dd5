"""Test phrase mining against brute force and check the error bound of its Misra-Gries summaries."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

from scoreloom.frames import create_local_df
from scoreloom.llm import queries_sql
from scoreloom.llm.misra_gries import MisraGriesSummary, find_frequent_keys, merge
from scoreloom.llm.phrases import PhraseMiner
from scoreloom.llm.queries import mine_phrases
from scoreloom.llm.words import mix64
from scoreloom.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests.helpers import settings
from tests.llm.samples import EDGE_CASE_TEXTS, ascii_lower, sort_rows, generate_text


def expected_top_phrases(
    rows: list[tuple], miner: PhraseMiner, limit: int
) -> list[tuple]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\n-\r]", ascii_lower(text)):
            words = tuple(re.findall(r"[^ \t]+", segment))
            spans = (
                (start, size)
                for start in range(len(words))
                for size in range(miner.max_words + 1)
            )
            lang_code = "und" if lang is None else lang
            counts.update(
                (lang_code, words[start : start + size])
                for start, size in spans
                if start + size <= len(words)
            )
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= miner.min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in frequent.items()
        for subphrase in (
            words[start : start + size]
            for size in range(2, len(words))
            for start in range(len(words))
        )
        if 100 * count >= miner.subsumed_percent * counts[lang, subphrase]
    }
    scored = []
    for lang, words in frequent.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * count * total // (pair[0] * pair[1])
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *rest)] * (ranks[lang] <= limit)
    return sort_rows(ranked)


def make_docs_df(spark, rows: list[tuple]):
    docs_df = create_local_df(spark, rows, "lang string, text string").repartition(3)
    return docs_df.selectExpr("*", "1 AS seed", "2 AS phrase", "3 AS count", "4 AS a")


@pytest.mark.parametrize("capacity", [1, 7, 60])
def test_merged_summaries_satisfy_misra_gries_error_bound(capacity):
    rng = np.random.default_rng(capacity)
    keys = rng.zipf(1.4, 5000).astype(np.uint32)
    summaries = [
        MisraGriesSummary(chunk, np.ones_like(chunk))
        for chunk in np.array_split(keys, 40)
    ]
    while len(summaries) > 1:
        summaries.insert(
            rng.integers(len(summaries) - 1),
            merge([summaries.pop(), summaries.pop()], capacity),
        )
    estimates = dict(zip(summaries[0].keys.tolist(), summaries[0].counts.tolist()))
    assert len(estimates) <= capacity and 0 < summaries[0].error <= len(keys) / (
        capacity + 1
    )
    assert all(
        0 <= count - estimates.get(key, 0) <= summaries[0].error
        for key, count in Counter(keys.tolist()).items()
    )


def test_filter_keeps_threshold_keys_and_drops_rare_keys_under_skew(spark):
    def hash_keys(batches):
        return (mix64(batch["key"].to_numpy()) for batch in batches)

    key_expr = (
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 3000 ELSE id + 3000 END AS key"
    )
    frequent = find_frequent_keys(
        spark.range(300_000, numPartitions=5).selectExpr(key_expr),
        hash_keys,
        threshold=100,
        partitions=7,
    )
    assert frequent.admits(mix64(np.append(np.arange(1, 3000, 3), -1))).all()
    assert frequent.admits(mix64(np.arange(3002, 300_000, 3))).mean() < 0.03


@pytest.mark.parametrize(
    ("miner", "limit", "filter_bytes"),
    [(PhraseMiner(3), 10**6, 2**20), (PhraseMiner(8, 4, 60), 25, 8)],
)
def test_edge_cases_and_ties_match_brute_force_regardless_of_filter_size(
    spark, miner, limit, filter_bytes
):
    rng = random.Random(0)
    parts = [
        "a",
        "A",
        "b c",
        "É",
        "é",
        "Ａ",
        "😀",
        "d.",
        "e,f",
        "\t",
        "\r",
        "g\x0bh",
        "\xa0",
        "new york city",
    ]
    rows = [
        (
            rng.choice(["en", "en", "", "und", None]),
            " ".join(rng.choices(parts, k=rng.randrange(40))),
        )
        for _ in range(300)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] * 9 + [
        ("la", "la " * 500),
        ("long", generate_text(1, 200_000)),
    ]
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: str(filter_bytes)}):
        assert sort_rows(
            miner.best(make_docs_df(spark, rows), limit).collect()
        ) == expected_top_phrases(rows, miner, limit)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 + 7
    left = 3 * 10**15 + 1
    right = 10**16 + 3
    total = 9 * 10**16 + 1
    rows = [
        ("en", "a b", 2, count),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "", 0, total),
    ]
    scored_df = PhraseMiner().score_counts(
        create_local_df(spark, rows, "lang string, phrase string, size int, count long")
    )
    assert sort_rows(scored_df.collect()) == [
        ("en", "a b", count, left, right, total, 1000 * count * total // (left * right))
    ]


def test_empty_input_returns_no_rows(spark):
    assert PhraseMiner().best(make_docs_df(spark, []), 10).collect() == []


def test_job_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(medium_tables, "documents.parquet"))).create_view(
            "documents"
        )
        expected = conn.sql(queries_sql.MINE_PHRASES).to_arrow_table()
    actual = mine_phrases(spark, medium_tables).toArrow()
    assert len(actual) and actual.schema.types == expected.schema.types
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )
