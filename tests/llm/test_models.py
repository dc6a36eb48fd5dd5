"""Test the quality ranker and language model on held-out data and against brute-force references."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from scoreloom.llm.language_model import train_language_model
from scoreloom.llm.maxent import (
    NUM_CLASSES,
    FEATURES,
    NUM_HEAD_SYMBOLS,
    NUM_LEVELS,
    BRANCHING_FACTOR,
    HashedSoftmax,
    Lexicon,
    Tokens,
)
from scoreloom.llm.quality import extract_text_features
from scoreloom.llm.queries import score_quality, score_by_language_model
from scoreloom.llm.words import mix64
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    make_shingles,
    read_table_rows,
    split_words,
)

END = " end "


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_corrupted_text(seed: int, noise_fraction: float) -> str:
    """Generate synthetic text with the given fraction of its words corrupted."""
    words = generate_text(seed, 100).split()
    return " ".join(
        f"{word.upper()}$$!" if i < 100 * noise_fraction else word
        for i, word in enumerate(words)
    )


def compute_token_stats(counts: Counter, text: str | None) -> tuple:
    tokens = [*split_words(text), END]
    total = counts.total() + len(counts) + 1
    base_score = math.fsum(math.log10((counts[token] + 1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), round(base_score, 5)


def test_predicts_quality_of_held_out_documents(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels", "doc_id", "quality"))
    scored = score_quality(spark, medium_tables).collect()
    assert len(scored) == len(read_table_rows(medium_tables, "documents", "doc_id"))
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    for label, min_recall in [(1, 0.98), (0, 0.85)]:
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_language_model_beats_exact_unigram_baseline_on_held_out_documents(
    spark, small_tables
):
    texts = dict(read_table_rows(small_tables, "documents", "doc_id", "text"))
    counts = Counter(
        token
        for doc_id in texts
        if fold(doc_id, 7) != 2
        for token in [*split_words(texts[doc_id]), END]
    )
    scored = score_by_language_model(spark, small_tables).collect()
    assert len(scored) == len(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            fold(row.doc_id, 7) == 2,
            counts.total(),
        )
        assert (
            row.n_tokens,
            row.n_known,
            round(row.base_score, 5),
        ) == compute_token_stats(counts, texts[row.doc_id])
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def plain_features(text: str | None) -> list[float]:
    byte_classes = [
        rb"a-z",
        rb"A-Z",
        rb"0-9",
        rb" \t",
        rb"\r\n",
        rb".",
        rb",;:",
        rb"!?",
        rb"\"'()-",
    ]
    byte_classes += [rb"\x80-\xbf", rb"\xc0-\xdf", rb"\xe0-\xff"]
    data = (text or "").encode()
    words = split_words(text)
    class_ids = [
        m.lastindex or 0
        for m in re.finditer(
            b"([" + b"])|([".join(byte_classes) + b"])|.", b"\n" + data
        )
    ]
    bigrams = Counter(zip(class_ids[1:], class_ids))
    lengths = Counter(min(len(word.encode()), 20) for word in words)
    ratios = [
        bigrams[current, previous] / max(len(data), 1)
        for current in range(13)
        for previous in range(13)
    ]
    ratios += [
        class_ids[1:].count(class_id) / max(len(data), 1) for class_id in range(13)
    ]
    ratios += [lengths[length] / max(len(words), 1) for length in range(1, 21)]
    repeats = [
        (
            1 - len(make_shingles(text, size)) / max(len(words) - size + 1, 1)
            if words
            else 0
        )
        for size in (1, 3)
    ]
    repeats.append(sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1))
    return [
        *map(math.sqrt, ratios + repeats),
        *repeats,
        math.log1p(len(words)),
        (len(words) + 1) ** -0.5,
    ]


def test_quality_features_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_corrupted_text(seed, 0.5) for seed in range(5)),
        "a a a b a a a",
    ]
    assert extract_text_features(pa.array(texts)) == pytest.approx(
        np.array(list(map(plain_features, texts)))
    )


def reference_score(model, counts: Counter, text: str) -> float:
    """Compute the text's log10 probability token by token, with one softmax per tree node on the token's path."""

    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    lexicon = model.lexicon()
    tokens = Tokens.of(pa.array([text]))
    log_prob = 0.0
    for pos, (word, symbol) in enumerate(
        zip([*split_words(text), END], lexicon.look_up(tokens)[1].tolist())
    ):
        contexts = list(map(hash64, range(len(FEATURES))))
        for i, lag in (
            (i, lag) for i, feature in enumerate(FEATURES) for lag in feature
        ):
            contexts[i] = hash64(
                contexts[i] + (int(tokens.hashes[pos - lag]) if pos >= lag else 1)
            )
        (leaf, head), path = divmod(symbol, NUM_HEAD_SYMBOLS), []
        for level in range(NUM_LEVELS):
            node, branch = divmod(
                head // BRANCHING_FACTOR ** (NUM_LEVELS - 1 - level), BRANCHING_FACTOR
            )
            path.append(
                (level * NUM_CLASSES + node, lexicon.biases[level][node], branch)
            )
        while leaf:
            leaf, branch = divmod(leaf - 1, BRANCHING_FACTOR)
            node = int(lexicon.first_forks[head // BRANCHING_FACTOR]) + leaf
            path.append((NUM_HEAD_SYMBOLS + node, lexicon.tail_log_mass[node], branch))
        for node, bias, branch in path:
            odds = np.exp(
                bias
                + sum(
                    model.weights[(ctx ^ hash64(node)) % len(model.weights)]
                    for ctx in contexts
                )
            )
            log_prob += math.log10(odds[branch] / odds.sum())
        log_prob += math.log10(
            (counts[word] + 1) / math.exp(lexicon.log_mass(np.array([symbol]))[0])
        )
    return log_prob


def test_training_step_matches_reference_gradient_for_unique_and_repeated_rows():
    empty = np.zeros(0, np.int64)
    rng = np.random.default_rng(0)
    tails = (
        np.zeros(NUM_CLASSES, np.int64),
        np.ones(NUM_CLASSES, np.int64),
        np.zeros((0, BRANCHING_FACTOR), np.float32),
    )
    lexicon = Lexicon(
        empty, empty, empty, empty, rng.uniform(1, 9, NUM_HEAD_SYMBOLS), *tails
    )
    initial_weights = rng.normal(0, 0.3, (2**12, BRANCHING_FACTOR)).astype(np.float32)
    tokens = (
        rng.integers(NUM_HEAD_SYMBOLS, size=500),
        rng.zipf(1.5, 500),
        np.array([0, 200, 500]),
    )

    model, weights, visits = (
        HashedSoftmax(lexicon, initial_weights),
        initial_weights.astype(float),
        Counter(),
    )
    for _, rows, targets, biases in model._choices(*tokens, model._biases):
        odds = np.exp(biases + weights[rows].sum(axis=0))
        batch_visits = Counter(rows.ravel().tolist())
        gradients = np.eye(BRANCHING_FACTOR)[
            targets % BRANCHING_FACTOR
        ] - odds / odds.sum(axis=1, keepdims=True)
        for (_, token), row in np.ndenumerate(rows):
            weights[row] += (
                6
                * gradients[token]
                / (24 + visits[row] + len(FEATURES) * batch_visits[row])
            )
        visits += batch_visits

    initial_log_prob = model.log_probabilities(*tokens).sum()
    model.learn(*tokens)
    assert (
        np.abs(model.weights - weights).max()
        < 0.01
        < np.abs(initial_weights - weights).max() / 20
    )
    assert model.visits.tolist() == [visits[row] for row in range(len(initial_weights))]
    assert model.log_probabilities(*tokens).sum() > initial_log_prob


def test_broadcast_size_stays_bounded_as_vocabulary_grows(spark):
    def measure_model_size(num_docs: int) -> tuple[int, int]:
        docs_df = spark.range(num_docs).selectExpr(
            "id AS doc_id", "concat('common', id % 40, ' rare', id) AS text"
        )
        model = train_language_model(docs_df, lexicon_size=100, rare_leaves=2000)
        return (
            model.lexicon().tail_log_mass.nbytes + model.weights.nbytes,
            model.rare_counts.count(),
        )

    (small_bytes, small_count), (large_bytes, large_count) = measure_model_size(
        5000
    ), measure_model_size(50_000)
    assert (small_count, large_count) == (
        5000,
        50_000,
    ) and large_bytes - small_bytes < 1000
