"""Test the quality rules against brute force and held-out labels. Menus and other low-quality text are synthetic."""

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from scoreloom.llm.batches import sizes_to_offsets
from scoreloom.llm.crf import LinearChainCrf
from scoreloom.llm.queries import apply_quality_rules
from tests.helpers import get_physical_plan
from tests.llm.samples import sort_rows, generate_text, read_table_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_menu_text(seed: int, n_words: int) -> str:
    return generate_text(seed, n_words).replace(" ", " | ")


def make_small_crf(seed: int) -> tuple[LinearChainCrf, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(np.array([0, 1, 6, 3, 0, 5, 2, 0]))
    crf = LinearChainCrf(rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)))
    return crf, rng.normal(size=(offsets[-1], 4)), offsets


def score_all_label_sequences(
    crf: LinearChainCrf, features: np.ndarray
) -> dict[tuple, float]:
    emissions = features @ crf.weights
    return {
        path: sum(emissions[pos, label] for pos, label in enumerate(path))
        + sum(crf.transitions[pair] for pair in itertools.pairwise(path))
        for path in itertools.product(range(len(crf.transitions)), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_likelihood_match_brute_force(seed):
    crf, features, offsets = make_small_crf(seed)
    labels = crf.decode(features, offsets)
    expected_loss = 0.0
    for start, end in itertools.pairwise(offsets):
        scores = score_all_label_sequences(crf, features[start:end])
        assert tuple(labels[start:end]) == max(scores, key=scores.get)
        expected_loss += np.logaddexp.reduce(list(scores.values())) - max(
            scores.values()
        )
    assert crf.loss(features, offsets, labels)[0] == pytest.approx(expected_loss)


def test_decode_breaks_ties_by_smallest_label():
    assert (
        LinearChainCrf(np.zeros((1, 2)), np.eye(2))
        .decode(np.ones((4, 1)), np.array([0, 4]))
        .tolist()
        == [0] * 4
    )


def test_fitted_crf_is_local_minimum_of_regularized_loss():
    (prior, features, offsets), rng = make_small_crf(0), np.random.default_rng(1)
    labels = rng.integers(3, size=len(features))
    fitted = prior.fitted(features, offsets, labels, penalty=0.5)

    def objective(weights: np.ndarray, transitions: np.ndarray) -> float:
        squared_distance = ((weights - prior.weights) ** 2).sum() + (
            (transitions - prior.transitions) ** 2
        ).sum()
        return (
            LinearChainCrf(weights, transitions).loss(features, offsets, labels)[0]
            + 0.25 * squared_distance
        )

    fitted_loss = objective(fitted.weights, fitted.transitions)
    for _ in range(50):
        assert fitted_loss < objective(
            *(
                param + 0.01 * rng.normal(size=param.shape)
                for param in vars(fitted).values()
            )
        )


def test_job_matches_reference_counts_and_held_out_labels(spark, medium_tables):
    report_df = apply_quality_rules(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(report_df)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in read_table_rows(medium_tables, "documents", "doc_id", "text"):
        assert tuple(
            rows_by_id[doc_id][column] for column in COUNT_COLUMNS[1:]
        ) == counted(text)
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality")
    held_out = [
        (rows_by_id[doc_id], label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    predictions = [
        (row.kept, bool(label)) for row, label in held_out if not row.base_failed
    ]
    assert sum(not label for _, label in predictions) >= 3
    assert sum(predicted == label for predicted, label in predictions) >= 0.97 * len(
        predictions
    )
