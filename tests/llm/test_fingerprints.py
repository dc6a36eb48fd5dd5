"""Test fingerprint similarity estimates against exact Jaccard similarity."""

import statistics

import pytest
from pyspark.sql import functions as F

from scoreloom.frames import create_local_df
from scoreloom.llm.fingerprints import Fingerprinter
from tests.llm.samples import replace_words, jaccard, generate_text, make_shingles


def estimate_similarities(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple]
) -> list[float]:
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(F.col("a")), fingerprinter.fingerprint(F.col("b"))
    )
    return [
        row[0]
        for row in create_local_df(spark, pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [14, 600])
def test_similarity_is_unbiased_for_sparse_and_dense_bins(spark, bits, words):
    pairs = [
        (
            generate_text(seed, words),
            replace_words(generate_text(seed, words), 1 + words // 15, seed),
        )
        for seed in range(60)
    ]
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = [
        value - jaccard(make_shingles(a, 5), make_shingles(b, 5))
        for value, (a, b) in zip(estimates, pairs)
    ]
    assert abs(statistics.mean(errors)) < 0.02
    assert statistics.stdev(errors) < (0.08 if bits == 1 else 0.045)


def test_similarity_is_one_for_equal_normalized_texts_and_low_for_distinct_short_texts(
    spark,
):
    assert estimate_similarities(
        spark, Fingerprinter(), [(None, " \n"), ("One  two", "one\ttwo\n")]
    ) == [1.0, 1.0]
    estimates = estimate_similarities(
        spark, Fingerprinter(), [("", "word"), *((f"a{n}", f"b{n}") for n in range(60))]
    )
    assert 0 <= min(estimates) and max(estimates) < 0.1


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 20_000)
    [similarity] = estimate_similarities(
        spark, Fingerprinter(), [(prefix, f"{prefix} {generate_text(2, 20_000)}")]
    )
    assert similarity == pytest.approx(0.5, abs=0.12)


def test_rejects_bin_count_that_cannot_be_packed():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
