"""Vectorized training and scoring for a hashed maximum-entropy language model.

Token probabilities use a hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001): the first
level picks one of 16 groups, the second one of its 16 classes, and the third one of that class's 15 most frequent words
or its tail. The tail is a subtree, as deep as needed, with a leaf for each remaining word. Words are assigned to
classes by suffix, so unseen words also have a class. A token's symbol encodes its full path through the tree.
Weights are looked up by hashing the context words together with the tree node
(Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models", 2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from scoreloom.llm.batches import sizes_to_offsets, concat_ranges
from scoreloom.llm.words import Words, mix64

BITS_PER_CHOICE = 4
BRANCHING_FACTOR = 2**BITS_PER_CHOICE
NUM_LEVELS = 3
NUM_CLASSES = BRANCHING_FACTOR ** (NUM_LEVELS - 1)
OTHER_WORDS = BRANCHING_FACTOR - 1

# symbol = head + NUM_HEAD_SYMBOLS * tail node, where the head encodes the first three choices. Tail nodes are in heap
# order: 0 is the root, the children of n start at BRANCHING_FACTOR * n + 1, and all internal nodes precede all leaves.
NUM_HEAD_SYMBOLS = NUM_CLASSES * BRANCHING_FACTOR

# Token lags for each context feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_STEP = 4096

# A row's step size is the learning rate / (prior + visit count), so it learns quickly at first and then averages.
_LEARNING_RATE = 6.0
_PRIOR_VISITS = 24

_MAX_LOGIT = 80
_ONES = np.ones(BRANCHING_FACTOR, np.float32)


class Tokens(NamedTuple):
    """A batch of tokenized texts. Each text is followed by an end token whose hash and suffix are 0."""

    hashes: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize a text column. `endings` holds each word's four-byte suffix."""
        words = Words(texts)
        hashes, suffixes = (
            np.insert(values, words.offsets[1:], 0)
            for values in (words.hashes, words.endings >> 32)
        )
        return cls(
            hashes.view(np.int64),
            suffixes.view(np.int64),
            words.offsets + np.arange(len(words.offsets)),
        )


class Lexicon:
    """The most frequent tokens with their counts and symbols, plus the class suffix boundaries and symbol masses.

    Each class's tail has `num_internal_nodes` internal nodes. Out-of-vocabulary (OOV) tokens are hashed to its last
    `num_hash_leaves` leaves.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        symbols: np.ndarray,
        bounds: np.ndarray,
        mass: np.ndarray,
        num_internal_nodes: np.ndarray,
        num_hash_leaves: np.ndarray,
        tail_log_mass: np.ndarray,
    ):
        self._index = pd.Index(tokens)
        self._symbols = np.append(symbols, 0)
        self._bounds = bounds
        self.log_counts = np.log1p(np.append(counts, 0))
        self._log_mass = np.log(np.maximum(mass, 1))
        self._spare = num_hash_leaves
        self.forks = num_internal_nodes
        self.first_forks = sizes_to_offsets(num_internal_nodes)
        self.tail_log_mass = tail_log_mass
        # With all weights at zero, these biases give a smoothed unigram model.
        level_masses = [
            mass.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(axis=2)
            + 1e-12
            for level in range(NUM_LEVELS)
        ]
        self.biases = [
            np.log(level_mass / level_mass.sum(axis=1, keepdims=True)).astype(
                np.float32
            )
            for level_mass in level_masses
        ]

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon index (-1 if absent) and symbol."""
        indices = self._index.get_indexer(tokens.hashes)
        symbols = self._symbols[indices]
        oov_indices = np.flatnonzero(indices < 0)
        classes = np.searchsorted(self._bounds, tokens.endings[oov_indices], "right")
        leaves = (
            BRANCHING_FACTOR * self.forks[classes]
            - tokens.hashes[oov_indices] % self._spare[classes]
        )
        symbols[oov_indices] = (
            leaves * NUM_HEAD_SYMBOLS + classes * BRANCHING_FACTOR + OTHER_WORDS
        )
        return indices, symbols

    def log_mass(self, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log of each symbol's mass."""
        leaves, heads = np.divmod(symbols, NUM_HEAD_SYMBOLS)
        log_masses = self._log_mass[heads]
        tail_indices = np.flatnonzero(leaves)
        log_masses[tail_indices] = self.tail_log_mass.ravel()[
            BRANCHING_FACTOR * self.first_forks[heads[tail_indices] // BRANCHING_FACTOR]
            + leaves[tail_indices]
            - 1
        ]
        return log_masses


class HashedSoftmax:
    """A hierarchical softmax over a hashed weight table. Each row holds one node's branch weights in one context.

    `weights` is copied, and its row count must be a power of two.
    """

    def __init__(self, lexicon: Lexicon, weights: np.ndarray):
        self.weights = _cache_aligned_copy(weights)
        self.visits = np.zeros(len(weights), np.int32)
        self._lexicon = lexicon
        node_hashes = mix64(np.arange(NUM_LEVELS * NUM_CLASSES)) % len(weights)
        self._node_hashes = node_hashes.view(np.int64).reshape(NUM_LEVELS, NUM_CLASSES)

    def log_probabilities(
        self, symbols: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's probability, given the `hashes` of the preceding tokens."""
        log_probs, (exp_weights, *priors) = np.zeros(len(symbols)), self._exponentials
        for positions, rows, targets, scores in self._choices(
            symbols, hashes, offsets, priors
        ):
            for feature_rows in rows:
                scores *= exp_weights.take(feature_rows, axis=0)
            log_probs[positions] += np.log(
                scores.ravel().take(targets) / (scores @ _ONES)
            )
        return log_probs

    def learn(
        self, symbols: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Take gradient steps on the symbols' log-likelihood and update each row's visit count."""
        vars(self).pop("_exponentials", None)
        buffers = np.empty(
            (len(FEATURES), _TOKENS_PER_STEP, BRANCHING_FACTOR), np.float32
        )
        for _, rows, targets, logits in self._choices(
            symbols, hashes, offsets, self._biases
        ):
            weights = [
                self.weights.take(feature_rows, 0, buffer[: len(feature_rows)], "clip")
                for feature_rows, buffer in zip(rows, buffers)
            ]
            for feature_weights in weights:
                logits += feature_weights
            errors = _approx_exp(logits)
            normalizers = errors @ _ONES
            errors.ravel()[targets] -= normalizers
            self._step(rows, weights, errors, -_LEARNING_RATE / normalizers)

    @property
    def _biases(self) -> list[np.ndarray]:
        return [*self._lexicon.biases, self._lexicon.tail_log_mass]

    @cached_property
    def _exponentials(self) -> list[np.ndarray]:
        """The exponentiated weights and biases, which reduce a softmax to a product of rows."""
        return [
            np.exp(table, out=table)
            for table in map(_cache_aligned_copy, [self.weights, *self._biases])
        ]

    def _step(
        self,
        rows: np.ndarray,
        weights: list[np.ndarray],
        errors: np.ndarray,
        rates: np.ndarray,
    ) -> None:
        """Apply one gradient update to each feature's rows, whose current values are in `weights`."""
        previous_visits = self.visits.take(rows)
        np.add.at(self.visits, rows.ravel(), np.int32(1))
        batch_visits = self.visits.take(rows) - previous_visits
        # Visits in the current mini-batch count more, because their gradients accumulate without correcting each other.
        step_sizes = rates / (
            _PRIOR_VISITS + previous_visits + len(FEATURES) * batch_visits
        ).astype(np.float32)

        # Overwrite rows that were visited once, which is much faster than a scatter-add.
        for feature_rows, feature_weights, step_size in zip(
            rows, weights, step_sizes * (batch_visits == 1)
        ):
            feature_weights += errors * step_size[:, None]
            _view_rows_as_scalars(self.weights).put(
                feature_rows, _view_rows_as_scalars(feature_weights)
            )

        # For the remaining rows, add pairs of deltas as complex numbers to halve the number of scatter-adds.
        weight_pairs = self.weights.view(np.complex64).ravel()
        columns = np.arange(BRANCHING_FACTOR // 2)[:, None]
        for feature_rows, step_size, repeated in zip(
            rows, step_sizes, map(np.flatnonzero, batch_visits > 1)
        ):
            deltas = (
                errors.take(repeated, axis=0) * step_size.take(repeated)[:, None]
            ).view(np.complex64)
            np.add.at(
                weight_pairs,
                (
                    feature_rows.take(repeated) * (BRANCHING_FACTOR // 2) + columns
                ).ravel(),
                deltas.T.ravel(),
            )

    def _choices(
        self,
        symbols: np.ndarray,
        hashes: np.ndarray,
        offsets: np.ndarray,
        priors: list[np.ndarray],
    ) -> Iterator[tuple]:
        """Yield token positions, weight row indices, flat target indices and `priors` per mini-batch and tree level."""
        contexts = self._contexts(hashes, offsets)
        row_starts = BRANCHING_FACTOR * np.arange(_TOKENS_PER_STEP)

        def get_target_indices(path: np.ndarray) -> np.ndarray:
            return row_starts[: len(path)] + (path & BRANCHING_FACTOR - 1)

        for start in range(0, len(symbols), _TOKENS_PER_STEP):
            batch_slice = slice(start, start + _TOKENS_PER_STEP)
            tail_nodes = symbols[batch_slice] >> BITS_PER_CHOICE * NUM_LEVELS
            heads = symbols[batch_slice] & NUM_HEAD_SYMBOLS - 1
            for level in range(NUM_LEVELS):
                path = heads >> BITS_PER_CHOICE * (NUM_LEVELS - 1 - level)
                nodes = path >> BITS_PER_CHOICE
                rows = contexts[:, batch_slice] ^ self._node_hashes[level].take(nodes)
                yield batch_slice, rows, get_target_indices(path), priors[level].take(
                    nodes, axis=0
                )
            while len(tail_indices := np.flatnonzero(tail_nodes > 0)):
                path = tail_nodes.take(tail_indices) - 1
                tail_nodes[tail_indices] = parents = path >> BITS_PER_CHOICE
                nodes = (
                    self._lexicon.first_forks.take(
                        heads.take(tail_indices) >> BITS_PER_CHOICE
                    )
                    + parents
                )
                rows = contexts.take(start + tail_indices, axis=1) ^ (
                    mix64(NUM_HEAD_SYMBOLS + nodes) & len(self.weights) - 1
                ).view(np.int64)
                yield start + tail_indices, rows, get_target_indices(path), priors[
                    NUM_LEVELS
                ].take(nodes, axis=0)

    def _contexts(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each context feature at each token, padding the beginning of each text with a start token."""
        positions = concat_ranges(0, np.diff(offsets))
        start_token = 1
        lagged_hashes = {
            lag: np.where(positions < lag, start_token, np.roll(hashes, lag))
            for lag in set().union(*FEATURES)
        }
        contexts = np.empty((len(FEATURES), len(hashes)), np.int64)
        for feature_index, feature in enumerate(FEATURES):
            feature_hash = mix64(np.array([feature_index]))
            for lag in feature:
                feature_hash = mix64(feature_hash + lagged_hashes[lag].view(np.uint64))
            contexts[feature_index] = feature_hash & len(self.weights) - 1
        return contexts


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a copy in which each row occupies exactly one CPU cache line."""
    buffer = np.empty(table.size + BRANCHING_FACTOR, np.float32)
    aligned = buffer[-buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR :][
        : table.size
    ].reshape(table.shape)
    aligned[...] = table
    return aligned


def _view_rows_as_scalars(table: np.ndarray) -> np.ndarray:
    """View each row as a single scalar so that NumPy copies it in one operation."""
    return table.view(f"V{BRANCHING_FACTOR * table.itemsize}").ravel()


def _approx_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate exp to within 3%, up to a common factor, which is enough for gradients. Overwrites `logits`.

    A float's bit pattern approximates its logarithm (Schraudolph, "A Fast, Compact Approximation of the Exponential
    Function", 1999).
    """
    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    logits *= 2**23 / math.log(2)
    logits += 127 * 2**23
    return logits.astype(np.int32).view(np.float32)
