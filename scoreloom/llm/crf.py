"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over a batch of sequences.

Sequences are stored as a ragged array: `features` has one row per position, and `offsets` marks sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from scoreloom.llm.batches import iter_indices_by_position, offsets_to_row_indices

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-10


@dataclass(frozen=True, eq=False)
class LinearChainCrf:
    """Scores a label sequence using feature-by-label emission `weights` and label-to-label `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for each sequence. Ties resolve to the smaller label, starting from the end."""
        best_scores = features @ self.weights
        backpointers = np.zeros(best_scores.shape, np.int8)
        for idx in iter_indices_by_position(offsets):
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in iter_indices_by_position(offsets, backwards=True):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, LinearChainCrf]:
        """Compute the negative log-likelihood of `labels` and its gradient with the forward-backward algorithm."""
        emissions = features @ self.weights
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in iter_indices_by_position(offsets):
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + self.transitions, axis=1
            )
        log_partition = np.logaddexp.reduce(
            forward[offsets[1:][offsets_to_row_indices(offsets)] - 1], axis=1
        )

        expected_counts, observed_counts = np.zeros((2, *self.transitions.shape))
        for idx in iter_indices_by_position(offsets, backwards=True):
            suffix_scores = (
                self.transitions + (emissions[idx] + backward[idx])[:, None, :]
            )
            backward[idx - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            expected_counts += np.exp(
                forward[idx - 1, :, None]
                + suffix_scores
                - log_partition[idx, None, None]
            ).sum(axis=0)
            np.add.at(observed_counts, (labels[idx - 1], labels[idx]), 1)

        one_hot_labels = np.eye(len(self.transitions))[labels]
        residuals = np.exp(forward + backward - log_partition[:, None]) - one_hot_labels
        score = (emissions * one_hot_labels).sum() + (
            self.transitions * observed_counts
        ).sum()
        gradient = LinearChainCrf(
            features.T @ residuals, expected_counts - observed_counts
        )
        return log_partition[np.unique(offsets)[:-1]].sum() - score, gradient

    def fitted(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> LinearChainCrf:
        """Fit a new CRF to `labels` by MAP estimation, with a Gaussian prior centered on this model's parameters."""

        def unpack_params(params: np.ndarray) -> LinearChainCrf:
            return LinearChainCrf(
                *np.split(
                    params.reshape(-1, len(self.transitions)), [len(self.weights)]
                )
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            (loss, gradient), delta = (
                unpack_params(params).loss(features, offsets, labels),
                params - self._packed(),
            )
            scale = len(labels) + 1
            return (loss + penalty * delta @ delta / 2) / scale, (
                gradient._packed() + penalty * delta
            ) / scale

        return unpack_params(_minimize_bfgs(objective, self._packed()))

    def _packed(self) -> np.ndarray:
        return np.vstack([self.weights, self.transitions]).ravel()


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with a backtracking line search."""
    (loss, gradient), inverse_hessian = objective(params), np.eye(len(params))
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -step @ gradient < _TOLERANCE:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := step @ gradient_delta) > 0:
            projection = (
                np.eye(len(params)) - np.outer(step, gradient_delta) / curvature
            )
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
