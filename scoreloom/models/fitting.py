"""Fit L2-regularized regression models on label sets, and recalibrate a fixed model per group.

Both use Newton's method, which converges in a few passes where gradient methods need dozens. Identical examples
are pre-aggregated, and all models are updated in the same pass over the data.

Design matrices and gradients are sparse. The Hessian is exact for the most frequent labels. For the rest, a diagonal
approximation is corrected using the last few steps (L-BFGS), so memory grows only linearly with the number of labels.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import collect_bounded, materialize, materialize_with_metrics
from scoreloom.models.regression import INTERCEPT, logistic
from scoreloom.operators.skew import join_dimension, measure_bytes

# The full model is sent to every task, so it must stay within a few tens of megabytes.
MAX_TERMS = 2_000_000
MAX_PASSES = 500

# Step size thresholds. The remaining error is about the step squared for Newton, and a few times the step for L-BFGS.
CONVERGENCE_TOLERANCE = 1e-3
_INEXACT_TOLERANCE = 2e-5

# Each task holds a square matrix of this size for every model.
_EXACT_HESSIAN_TERMS = 256
_HISTORY_SIZE = 10

_CELLS_PER_BLOCK = 2**19


class Family(NamedTuple):
    """A GLM family. The per-example loss is `cumulant(z) - response * z`, up to a constant."""

    cumulant: Callable[[np.ndarray], np.ndarray]
    mean: Callable[[np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]
    link: Callable[[float], float]
    loss_scale: float


LOG_LOSS = Family(
    cumulant=lambda z: np.logaddexp(0, z),
    mean=lambda z: 0.5 + 0.5 * np.tanh(z / 2),
    variance=lambda mean: mean * (1 - mean),
    link=lambda mean: math.log(mean / (1 - mean)),
    loss_scale=1.0,
)
SQUARED_ERROR = Family(
    cumulant=lambda z: z * z / 2,
    mean=lambda z: z,
    variance=np.ones_like,
    link=lambda mean: mean,
    loss_scale=2.0,
)


class Candidate(NamedTuple):
    """A model configuration to fit.

    The objective is the mean loss excluding `held_out_fold`, plus `penalty` times the sum of squared weights.
    """

    penalty: float
    held_out_fold: int | None = None


class FitResult(NamedTuple):
    """Fitted coefficients. `held_out_loss` is the total loss on the held-out fold."""

    coefficients: dict[str, float]
    held_out_loss: float


class Totals(NamedTuple):
    """The number of examples and the sum of their responses."""

    examples: int
    response: float


@dataclass(frozen=True)
class TrainingSet:
    """Training examples with binary features, aggregated in `cells` to one row per fold and distinct label set."""

    cells: DataFrame
    label_counts: dict[str, int]
    folds: dict[int, Totals]

    @classmethod
    def of(cls, examples_df: DataFrame) -> TrainingSet:
        """Build a training set from rows with sorted distinct `labels`, a numeric `response` and an optional `fold`."""
        fold = F.col("fold") if "fold" in examples_df.columns else F.lit(0)
        aggregated_df = materialize(
            examples_df.groupBy(
                fold.cast("int").alias("fold"),
                F.array_remove("labels", INTERCEPT).alias("labels"),
            ).agg(
                F.count("*").alias("examples"),
                F.sum(F.col("response").cast("double")).alias("response"),
            )
        )
        term_totals_df = (
            aggregated_df.withColumn(
                "term", F.explode(F.array_append("labels", INTERCEPT))
            )
            .groupBy(
                "term", F.when(F.col("term") == INTERCEPT, F.col("fold")).alias("fold")
            )
            .agg(
                F.sum("examples").alias("examples"), F.sum("response").alias("response")
            )
        )
        rows = collect_bounded(term_totals_df, MAX_TERMS, "labels and folds to fit")
        return cls(
            aggregated_df,
            label_counts=dict(
                sorted(
                    (row.term, row.examples) for row in rows if row.term != INTERCEPT
                )
            ),
            folds=dict(
                sorted(
                    (r.fold, Totals(r.examples, r.response))
                    for r in rows
                    if r.term == INTERCEPT
                )
            ),
        )

    def totals(self, without_fold: int | None = None) -> Totals:
        """Return the totals across all folds except `without_fold`."""
        fold_totals = [
            totals for fold, totals in self.folds.items() if fold != without_fold
        ]
        return Totals(
            sum(totals.examples for totals in fold_totals),
            sum(totals.response for totals in fold_totals),
        )

    def has_both_outcomes(self, without_fold: int | None = None) -> bool:
        """Return whether a binary response contains both classes. A logistic model has no optimum otherwise."""
        totals = self.totals(without_fold)
        return 0 < totals.response < totals.examples

    def fit(self, family: Family, candidates: Sequence[Candidate]) -> list[FitResult]:
        """Fit all candidates. The intercept is not regularized and the features are not scaled."""
        labels = sorted(self.label_counts, key=self.label_counts.get, reverse=True)
        solvers = [
            _NewtonState(family, c, self.totals(c.held_out_fold), len(labels) + 1)
            for c in candidates
        ]
        for _ in range(MAX_PASSES):
            if not (active := [solver for solver in solvers if not solver.is_done]):
                return [
                    FitResult(
                        dict(zip([INTERCEPT, *labels], s.point.tolist())),
                        s.held_out_loss,
                    )
                    for s in solvers
                ]
            models = [
                (solver.point, solver.candidate.held_out_fold) for solver in active
            ]
            for solver, sums in zip(
                active, _compute_derivatives(self.cells, labels, family, models)
            ):
                solver.advance(sums)
        raise ArithmeticError(f"The fit did not converge in {MAX_PASSES} passes")


class _NewtonState:
    """Newton solver state for one model. The step is halved whenever the objective increases."""

    def __init__(self, family: Family, candidate: Candidate, totals: Totals, size: int):
        self.candidate = candidate
        self.point = np.r_[
            family.link(totals.response / totals.examples), np.zeros(size - 1)
        ]
        self.held_out_loss = math.nan
        self.is_done = False
        self._scale = family.loss_scale / totals.examples
        self._penalties = np.r_[0.0, np.full(size - 1, candidate.penalty)]
        self._best_point = self.point
        self._best_objective = math.inf
        self._best_gradient = None
        self._is_exact = size <= _EXACT_HESSIAN_TERMS
        self._history = deque(maxlen=0 if self._is_exact else _HISTORY_SIZE)

    def advance(self, sums: np.ndarray) -> None:
        size = len(self.point)
        exact_size = min(len(self.point), _EXACT_HESSIAN_TERMS)
        (loss, self.held_out_loss), loss_gradient, hessian_diag, hessian_block = (
            np.split(sums, [2, 2 + size, 2 + 2 * size])
        )
        objective = self._scale * loss + self._penalties @ self.point**2
        if objective > self._best_objective + 1e-12 * abs(self._best_objective):
            self.point = (self.point + self._best_point) / 2
            return
        gradient = self._scale * loss_gradient + 2 * self._penalties * self.point
        if self._best_gradient is not None:
            coef_delta = self.point - self._best_point
            grad_delta = gradient - self._best_gradient
            self._history.extend(
                [(coef_delta, grad_delta)] if coef_delta @ grad_delta > 0 else []
            )
        self._best_point, self._best_objective, self._best_gradient = (
            self.point,
            objective,
            gradient,
        )

        step, alphas = gradient.copy(), []
        for coef_delta, grad_delta in reversed(self._history):
            alphas.append(coef_delta @ step / (coef_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        hessian = self._scale * hessian_block.reshape(exact_size, exact_size) + np.diag(
            2 * self._penalties[:exact_size]
        )
        step[:exact_size] = np.linalg.lstsq(hessian, step[:exact_size])[0]
        step[exact_size:] /= np.maximum(
            self._scale * hessian_diag + 2 * self._penalties, 1e-12
        )[exact_size:]
        for (coef_delta, grad_delta), alpha in zip(self._history, reversed(alphas)):
            step += (alpha - grad_delta @ step / (coef_delta @ grad_delta)) * coef_delta
        self.point = self.point - step
        self.is_done = np.abs(step).max() < (
            CONVERGENCE_TOLERANCE if self._is_exact else _INEXACT_TOLERANCE
        )


def _compute_derivatives(
    aggregated_df: DataFrame,
    labels: Sequence[str],
    family: Family,
    models: Sequence[tuple[np.ndarray, int | None]],
) -> np.ndarray:
    """Return one row per model: training loss, held-out loss, gradient, Hessian diagonal and leading Hessian block."""
    size = len(labels) + 1
    exact_size = min(len(labels) + 1, _EXACT_HESSIAN_TERMS)
    shape = (len(models), 2 + 2 * size + exact_size * exact_size)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        vocabulary = pa.array(labels, pa.string())
        for batch in batches:
            design = _DesignMatrix(batch["labels"], vocabulary)
            counts, response, folds = (
                batch[name].to_numpy() for name in ("examples", "response", "fold")
            )
            for row, (coefficients, held_out_fold) in zip(sums, models):
                is_training = folds != held_out_fold
                z = design.predict(coefficients)
                mean = family.mean(z)
                losses = counts * family.cumulant(z) - response * z
                weights = is_training * counts * family.variance(mean)
                gradient = design.term_sums(is_training * (counts * mean - response))
                hessian_entries = np.r_[
                    design.term_sums(weights),
                    design.cross_products(weights, exact_size).ravel(),
                ]
                row += np.r_[
                    losses[is_training].sum(),
                    losses[~is_training].sum(),
                    gradient,
                    hessian_entries,
                ]
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], ["position", "value"]
        )

    # Sum the partial results in Spark so the collected size depends on the models, not on the number of tasks.
    totals = (
        aggregated_df.mapInArrow(aggregate_partition, "position long, value double")
        .groupBy("position")
        .sum("value")
        .toArrow()
    )
    return totals.sort_by("position")[1].to_numpy().reshape(shape)


class _DesignMatrix:
    """A sparse binary design matrix with one row per label set and the intercept in the first column."""

    def __init__(self, label_sets: pa.ListArray, labels: pa.Array):
        self._shape = len(label_sets), len(labels) + 1
        self._rows = np.repeat(
            np.arange(len(label_sets)), label_sets.value_lengths().to_numpy()
        )
        self._terms = pc.index_in(label_sets.flatten(), labels).to_numpy() + 1

    def predict(self, coefficients: np.ndarray) -> np.ndarray:
        return coefficients[0] + np.bincount(
            self._rows, coefficients[self._terms], self._shape[0]
        )

    def term_sums(self, values: np.ndarray) -> np.ndarray:
        return np.r_[
            values.sum(),
            np.bincount(self._terms, values[self._rows], self._shape[1])[1:],
        ]

    def cross_products(self, weights: np.ndarray, num_terms: int) -> np.ndarray:
        """Compute the weighted Gram matrix of the first `num_terms` columns, one block of rows at a time."""
        products = np.zeros((num_terms, num_terms))
        block_rows = _CELLS_PER_BLOCK // num_terms
        for start in range(0, self._shape[0], block_rows):
            block_weights = weights[start : start + block_rows]
            in_block = (
                (self._rows >= start)
                & (self._rows < start + block_rows)
                & (self._terms < num_terms)
            )
            dense = np.zeros((len(block_weights), num_terms))
            dense[:, 0] = dense[self._rows[in_block] - start, self._terms[in_block]] = 1
            products += (dense.T * block_weights) @ dense
        return products


def recalibrate(
    examples_df: DataFrame, group: str, predictor: str, outcome: str
) -> DataFrame:
    """Fit the `shift` and `slope` of the recalibration model `logistic(shift + slope * predictor)` for each group.

    The objective is the group's total log loss plus `shift**2 + (slope - 1)**2`, which shrinks small groups toward the
    fixed model. The result also includes `example_count` and `event_count`. Each pass is a plain aggregation, so
    there is no limit on the number or size of groups.
    """
    # Wrap the join key in a struct to make the join null-safe.
    aggregated_df = materialize(
        examples_df.groupBy(
            F.struct(group).alias("unit"), F.col(predictor).alias("z")
        ).agg(F.count("*").alias("examples"), F.count_if(outcome).alias("events"))
    )
    initial_state_sql = "named_struct('shift', 0D, 'slope', 1D, 'best_shift', 0D, 'best_slope', 1D, 'best', double('inf'))"
    with_state_df = aggregated_df.withColumn("at", F.expr(initial_state_sql))
    state_bytes = None
    for _ in range(MAX_PASSES):
        state_df, metrics = materialize_with_metrics(
            _recalibration_pass(with_state_df), moving=F.count_if("is_moving")
        )
        if not metrics["moving"]:
            return state_df.select(
                "unit.*", "example_count", "event_count", "at.shift", "at.slope"
            )
        state_bytes = state_bytes or measure_bytes(state_df)
        with_state_df = join_dimension(
            aggregated_df,
            state_df.select("unit", "at"),
            ["unit"],
            "inner",
            "z",
            state_bytes,
        )
    raise ArithmeticError(f"The recalibration did not converge in {MAX_PASSES} passes")


def _recalibration_pass(with_state_df: DataFrame) -> DataFrame:
    """Take one Newton step per group, or backtrack by half the previous step if the objective increased."""
    derivatives_df = (
        with_state_df.withColumn("local", F.expr("at.shift + at.slope * z"))
        .withColumn("p", logistic(F.col("local")))
        .withColumns(
            {
                "excess": F.expr("examples * p - events"),
                "weight": F.expr("examples * p * (1 - p)"),
            }
        )
        .groupBy("unit", "at")
        .agg(
            F.expr("sum(examples) AS example_count"),
            F.expr("sum(events) AS event_count"),
            F.expr(
                "sum(examples * (greatest(local, 0) + log1p(exp(-abs(local)))) - events * local)"
                " + pow(at.shift, 2) + pow(at.slope - 1, 2) AS objective"
            ),
            F.expr("sum(excess) + 2 * at.shift AS g0"),
            F.expr("sum(excess * z) + 2 * (at.slope - 1) AS g1"),
            F.expr("sum(weight) + 2 AS h00"),
            F.expr("sum(weight * z) AS h01"),
            F.expr("sum(weight * z * z) + 2 AS h11"),
        )
    )
    return derivatives_df.selectExpr(
        "*",
        "(h11 * g0 - h01 * g1) / (h00 * h11 - h01 * h01) AS d0",
        "(h00 * g1 - h01 * g0) / (h00 * h11 - h01 * h01) AS d1",
        "objective > at.best * (1 + 1e-9) AS overshot",
    ).selectExpr(
        "unit",
        "example_count",
        "event_count",
        """named_struct(
            'shift', if(overshot, (at.shift + at.best_shift) / 2, at.shift - d0),
            'slope', if(overshot, (at.slope + at.best_slope) / 2, at.slope - d1),
            'best_shift', if(overshot, at.best_shift, at.shift),
            'best_slope', if(overshot, at.best_slope, at.slope),
            'best', if(overshot, at.best, objective)) AS at""",
        f"overshot OR greatest(abs(d0), abs(d1)) >= {CONVERGENCE_TOLERANCE} AS is_moving",
    )
