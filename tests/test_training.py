"""Tests that compare fitted models with a reference gradient descent and check holdout accuracy."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from scoreloom.frames import create_local_df
from scoreloom.jobs.cohorts_sql import MORTALITY_OUTCOMES, labels, predicted
from scoreloom.models.fitting import (
    LOG_LOSS,
    SQUARED_ERROR,
    Candidate,
    TrainingSet,
    recalibrate,
)
from scoreloom.models.trained import train_forest
from scoreloom.operators.scoring import score
from tests.helpers import values

DEATHS = f"SELECT eid, labels, died::DOUBLE AS y FROM {labels()} JOIN {MORTALITY_OUTCOMES} USING (eid)"
LOG_COSTS = f"""
    SELECT labels, ln(total_cost) AS y FROM {labels()} JOIN outcomes USING (eid)
    WHERE total_cost > 0 AND isfinite(total_cost)"""
HELD_OUT = f"""
    SELECT feature_id, died, probability AS fixed_score
    FROM {predicted("mortality")} JOIN {MORTALITY_OUTCOMES} USING (eid) WHERE eid % 5 = 0"""


@pytest.fixture(params=["small_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def sigmoid(z):
    return 0.5 + 0.5 * np.tanh(z / 2)


def gradient_descent(gradient_fn, num_weights, smoothness):
    weights = np.zeros(num_weights)
    while np.abs(gradient := gradient_fn(weights)).max() > 1e-8 * smoothness:
        weights -= gradient / smoothness
    return weights


def build_design_matrix(examples):
    terms = [
        "intercept",
        *sorted({label for row in examples for label in row["labels"]} - {"intercept"}),
    ]
    x = np.array(
        [
            [term == "intercept" or term in row["labels"] for term in terms]
            for row in examples
        ],
        float,
    )
    return terms, x, np.array([row["y"] for row in examples])


def fit_regularized(x, y, penalty, loss_gradient):
    penalties = np.r_[0, np.full(x.shape[1] - 1, 2 * penalty)]
    smoothness = 2 * np.linalg.norm(x, 2) ** 2 / len(y) + 2 * penalty
    return gradient_descent(
        lambda w: x.T @ loss_gradient(x @ w, y) / len(y) + penalties * w,
        x.shape[1],
        smoothness,
    )


def log_loss_gradient(z, y):
    return sigmoid(z) - y


def fit_recalibration(z, y):
    x = np.c_[np.ones(len(z)), z]
    return gradient_descent(
        lambda w: x.T @ (sigmoid(x @ w) - y) + 2 * (w - [0, 1]),
        2,
        np.linalg.norm(x, 2) ** 2 / 4 + 2,
    )


def test_recalibration_converges_for_severely_miscalibrated_model(spark):
    z = [-12.0, -9.0, 10.0, 14.0] * 50
    died = [True, True, False, False] * 49 + [False] * 3 + [True]
    train_df = create_local_df(
        spark, zip(["a"] * 200, z, died), "ward string, z double, died boolean"
    )
    row = recalibrate(train_df, "ward", "z", "died").first()
    assert [row.shift, row.slope] == pytest.approx(
        fit_recalibration(z, np.array(died, float)), abs=1e-3
    )


def test_forest_learns_rare_features_among_hundreds_of_noise_features(spark, tmp_path):
    predictors = {0: "rare_a", 1: "rare_b"}
    rows = [
        (
            json.dumps({predictors.get(n % 25, "other"): 1, f"noise_{n % 301}": n}),
            n % 25 < 2,
        )
        for n in range(2500)
    ]
    train_df = create_local_df(spark, rows, "data string, died boolean")
    forest = train_forest(train_df, "data", "died", str(tmp_path / "forest"), trees=20)
    assert len(forest.features) == 304
    scored = forest.evaluate(train_df).collect()
    assert (
        max(row.score for row in scored if not row.died)
        < 0.2
        < min(row.score for row in scored if row.died)
    )


def test_forest_does_not_densify_large_sparse_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("Every absent value would be stored"),
    )
    rows = [
        (
            json.dumps({"other" if n % 25 else "rare": 1, f"n_{n % 2001}": n}),
            n % 25 == 0,
        )
        for n in range(20_000)
    ]
    train_df = create_local_df(spark, rows, "data string, died boolean")
    forest = train_forest(train_df, "data", "died", str(tmp_path / "forest"))
    assert len(forest.features) == 2003
    scored = forest.evaluate(train_df).collect()
    assert (
        max(row.score for row in scored if not row.died)
        < 0.2
        < min(row.score for row in scored if row.died)
    )


@pytest.mark.parametrize(
    ("family", "penalty"),
    [(LOG_LOSS, 0.0005), (SQUARED_ERROR, 0.001)],
    ids=["logit", "linear"],
)
def test_fit_converges_to_optimum_with_five_thousand_labels(spark, family, penalty):
    rng = np.random.default_rng(0)
    num_examples = 10_000
    # Each example has one of a few common labels, plus two rare labels that usually co-occur.
    rare_labels = np.arange(num_examples) % 2490
    correlated_labels = np.where(
        np.arange(num_examples) < 8000, rare_labels, rare_labels % 300
    )
    terms = np.c_[
        rng.integers(20, size=num_examples), 20 + rare_labels, 2510 + correlated_labels
    ]
    y = (
        rng.random(num_examples) < sigmoid(rng.normal(size=5000)[terms].sum(axis=1) - 1)
    ).astype(float)
    folds = np.arange(num_examples) % 7
    rows = zip(
        (sorted(map(str, row_terms)) for row_terms in terms), y.tolist(), folds.tolist()
    )
    training_set = TrainingSet.of(
        create_local_df(spark, rows, "labels array<string>, response double, fold int")
    )

    for holdout_fold, fit in zip(
        (None, 0), training_set.fit(family, [Candidate(penalty), Candidate(penalty, 0)])
    ):
        weights = np.array([fit.coefficients[str(term)] for term in range(5000)])
        train_mask = folds != holdout_fold
        z = fit.coefficients["intercept"] + weights[terms[train_mask]].sum(axis=1)
        grad_z = family.loss_scale * (family.mean(z) - y[train_mask]) / train_mask.sum()
        gradient = (
            np.bincount(terms[train_mask].ravel(), np.repeat(grad_z, 3), 5000)
            + 2 * penalty * weights
        )
        # The L2 penalty makes the objective strongly convex, so this bounds the distance to the optimum.
        assert np.linalg.norm([grad_z.sum(), *gradient]) / (2 * penalty) < 0.005
