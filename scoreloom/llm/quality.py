"""Rank documents by quality with a Bradley-Terry model, and reject those below a quantile of the corpus.

A text's utility is linear in its features, and the probability of preferring one text to another is the sigmoid of
their utility difference. The features capture writing style: character distribution, word lengths and repetition.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import column
from scoreloom.llm.batches import (
    SLICE_BYTES,
    unpack_matrix_column,
    to_matrix_column,
    iter_row_ranges,
    ragged_bytes,
    offsets_to_row_indices,
    slices,
)
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.words import Words

# Unlisted bytes form one extra class. The last three cover the continuation and lead bytes of multi-byte UTF-8.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, byte_class in enumerate(_BYTE_CLASSES, 1)
            if byte in byte_class
        ),
        0,
    )
    for byte in range(256)
)

_MAX_WORD_LENGTH = 20
_REPEAT_LENGTHS = (1, 3)
_NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2
    + _NUM_BYTE_CLASSES
    + _MAX_WORD_LENGTH
    + 2 * (len(_REPEAT_LENGTHS) + 1)
    + 2
)

_PAIRS_PER_EXAMPLE = 16

# Prevents scaling from amplifying features that are nearly constant in the training examples.
_MIN_FEATURE_SCALE = 0.02

# Bin width and symmetric clipping limit of the utility histogram.
_GRID_STEP = 0.005
_GRID_LIMIT = 100.0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Scores texts from 0 to 1; those below `threshold` are rejected.

    A score depends only on the text, so identical texts are kept or rejected together. A null text is scored as empty.
    A model trained without any preference pairs rejects nothing.
    """

    weights: np.ndarray
    bias: float = 0.0
    threshold: float = 0.5

    def utility(self, text: Column) -> Column:
        """Return the log-odds of the score."""
        weights, bias = self.weights, self.bias

        def compute_utilities(texts: pa.Array) -> pa.Array:
            result = np.full(len(texts), bias)
            for start, end in iter_row_ranges(ragged_bytes(texts)[1], SLICE_BYTES):
                result[start:end] += (
                    extract_text_features(texts[start:end]) * weights
                ).sum(axis=1)
            return pa.array(result)

        # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
        return F.arrow_udf(compute_utilities, "double").asNondeterministic()(text)

    def score(self, text: Column) -> Column:
        """Return the quality score of the full text."""
        return 1 / (1 + F.exp(-self.utility(text)))

    def keep_good(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns. Does not shuffle."""
        return docs_df.filter(self.score(column(text_column)) >= self.threshold)

    def cut_at_quantile(
        self,
        docs_df: DataFrame,
        threshold: float = 0.5,
        reject_fraction: float | None = None,
        text_column: str = "text",
    ) -> QualityModel:
        """Return a model with its bias shifted so that `threshold` falls at the `reject_fraction` quantile of `docs_df`.

        The fraction defaults to the share of low-quality documents that the scores predict, so a clean corpus loses no
        rows. The quantile is computed from a histogram of all rows. Documents tied at the quantile are kept.
        """
        utilities_df = docs_df.select(
            self.utility(column(text_column)).alias("utility")
        )
        bin_index = F.floor(
            F.least(F.greatest("utility", F.lit(-_GRID_LIMIT)), F.lit(_GRID_LIMIT))
            / _GRID_STEP
        )
        histogram = sorted(utilities_df.groupBy(bin_index).count().collect())
        if not histogram:
            return replace(self, threshold=threshold)
        bins, counts = np.array(histogram).T
        num_rejected = (
            counts @ _sigmoid(-bins * _GRID_STEP)
            if reject_fraction is None
            else reject_fraction * counts.sum()
        )
        first_kept = np.searchsorted(np.cumsum(counts), round(num_rejected), "right")
        # Any cutoff between the last rejected and first kept document works, so shift the bias as little as possible.
        cutoff_bounds = (
            np.r_[-np.inf, bins + 1][first_kept] * _GRID_STEP,
            np.r_[bins, np.inf][first_kept] * _GRID_STEP - 1e-9,
        )
        log_odds = math.log(threshold / (1 - threshold))
        return QualityModel(
            self.weights,
            self.bias + float(log_odds - np.clip(log_odds, *cutoff_bounds)),
            threshold,
        )


def learn_from_preferences(
    docs_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on a reproducible random sample of up to `max_pairs` (`winner_id`, `loser_id`) pairs.

    Pairs with a null or unknown id are ignored. Preferences do not reveal how many documents are low quality, so pass
    an explicit `reject_fraction` to `cut_at_quantile`.
    """
    texts_df = select_texts(docs_df, id_column, text_column)
    pairs_df = preferences_df.select("winner_id", "loser_id")
    for join_key in pairs_df.columns:
        pairs_df = pairs_df.join(
            texts_df.select(F.col("doc_id").alias(join_key)), join_key, "left_semi"
        )
    sample = (
        pairs_df.orderBy(F.xxhash64("winner_id", "loser_id")).limit(max_pairs).toArrow()
    )
    doc_ids, pair_indices = np.unique(
        [sample["winner_id"].to_numpy(), sample["loser_id"].to_numpy()],
        return_inverse=True,
    )
    if not len(doc_ids):
        return QualityModel(np.zeros(_NUM_FEATURES))
    features = _collect_features(texts_df, doc_ids)
    weights = _fit_pairwise(features, *pair_indices.reshape(2, -1), penalty)
    return QualityModel(weights, -float(features.mean(axis=0) @ weights))


def learn_from_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on a reproducible random sample of up to `max_examples` labelled documents, preferring label 1 to 0.

    Each example is paired with examples of the opposite label. Utilities are then calibrated so that a score is the
    probability of label 1. Other labels, null or unknown ids, and ids with conflicting labels are ignored.
    """
    texts_df = select_texts(docs_df, id_column, text_column)
    sample = (
        labels_df.select(
            column(id_column).cast("long").alias("doc_id"),
            column(label_column).cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        .toArrow()
        .sort_by("doc_id")
    )
    is_positive = sample["label"].to_numpy() == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    if not (len(positives) and len(negatives)):
        return QualityModel(np.zeros(_NUM_FEATURES))
    features = _collect_features(texts_df, sample["doc_id"].to_numpy())
    rng = np.random.default_rng(0)
    num_pairs = min(max_examples, _PAIRS_PER_EXAMPLE * len(sample))
    winners, losers = (
        rng.permutation(np.resize(indices, num_pairs))
        for indices in (positives, negatives)
    )
    weights = _fit_pairwise(features, winners, losers, penalty)

    utilities = features @ weights
    midpoint = (utilities[positives].mean() + utilities[negatives].mean()) / 2
    signed_features = (
        np.column_stack([utilities - midpoint, np.ones(len(utilities))])
        * np.where(is_positive, 1, -1)[:, None]
    )
    slope, intercept = _fit_logistic(signed_features, penalty=0.01)
    return QualityModel(weights * slope, float(intercept - slope * midpoint))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, computed from all of its bytes and words."""
    words = Words(texts)
    class_ids = np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    bigrams = class_ids * np.uint8(_NUM_BYTE_CLASSES)
    bigrams[1:] += class_ids[:-1]
    text_starts = words.text_offsets[:-1][np.diff(words.text_offsets) > 0]
    bigrams[text_starts] = (
        class_ids[text_starts] * _NUM_BYTE_CLASSES + _BYTE_TO_CLASS[ord("\n")]
    )
    bigram_counts = np.array(
        [
            np.bincount(text_bigrams, minlength=_NUM_BYTE_CLASSES**2)
            for text_bigrams in np.split(bigrams, words.text_offsets[1:-1])
        ]
    )
    bigram_freqs = bigram_counts / np.maximum(np.diff(words.text_offsets), 1)[:, None]

    num_words = np.diff(words.offsets)
    row_indices = offsets_to_row_indices(words.offsets)
    length_bins = (
        row_indices * _MAX_WORD_LENGTH
        + np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH)
        - 1
    )
    length_counts = np.bincount(
        length_bins, minlength=len(texts) * _MAX_WORD_LENGTH
    ).reshape(len(texts), -1)

    def compute_repeat_ratio(ngram_size: int) -> np.ndarray:
        total = np.maximum(num_words - ngram_size + 1, num_words > 0)
        distinct = np.diff(
            words.shingle_sets(words.offsets[:-1], words.offsets[1:], ngram_size)[1]
        )
        return (total - distinct) / np.maximum(total, 1)

    is_adjacent_repeat = (np.diff(words.hashes) == 0) & (np.diff(row_indices) == 0)
    adjacent_repeat_ratio = np.bincount(
        row_indices[1:][is_adjacent_repeat], minlength=len(texts)
    ) / np.maximum(num_words, 1)
    repeat_ratios = [*map(compute_repeat_ratio, _REPEAT_LENGTHS), adjacent_repeat_ratio]
    class_freqs = bigram_freqs.reshape(
        len(texts), _NUM_BYTE_CLASSES, _NUM_BYTE_CLASSES
    ).sum(axis=2)
    ratios = np.column_stack(
        [
            bigram_freqs,
            class_freqs,
            length_counts / np.maximum(num_words, 1)[:, None],
            *repeat_ratios,
        ]
    )
    return np.column_stack(
        [
            np.sqrt(ratios),
            *repeat_ratios,
            np.log1p(num_words),
            1 / np.sqrt(num_words + 1),
        ]
    )


def _collect_features(texts_df: DataFrame, doc_ids: np.ndarray) -> np.ndarray:
    """Collect features for a bounded, ascending list of existing ids. If several texts share an id, only one is used."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features = to_matrix_column(
                extract_text_features(batch["text"]).astype(np.float32)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    ids_df = texts_df.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
    features_df = texts_df.join(F.broadcast(ids_df), "doc_id").mapInArrow(
        featurize, "doc_id long, features binary"
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return unpack_matrix_column(table["features"].combine_chunks(), np.float32)


def _fit_pairwise(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    return (
        _fit_logistic((features[winners] - features[losers]) / scale, penalty) / scale
    )


def _fit_logistic(signed_features: np.ndarray, penalty: float) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, treating every row as a positive example."""

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return signed_features @ weights.astype(signed_features.dtype)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).sum(dtype=float)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        errors = _sigmoid(-compute_margins(weights))
        prev_loss = compute_loss(weights)
        hessian = (
            signed_features.T * (errors * (1 - errors))
        ) @ signed_features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, errors @ signed_features - penalty * weights)
        while compute_loss(weights + step) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - compute_loss(weights) <= 1e-5 * prev_loss:
            return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
