"""Tests for the Newton solver on data where full steps overshoot."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.models import logistic
from riskloom.settings import LogisticSettings


def test_newton_converges_without_fallback_on_imbalanced_heavy_tailed_data(
    monkeypatch, spark
):
    monkeypatch.setattr(
        logistic,
        "_by_descent",
        lambda *_: pytest.fail("Newton's method did not settle"),
    )
    rng = np.random.default_rng(62)
    features = ["a", "b", "c"]
    inputs = rng.lognormal(sigma=3, size=(400, 3))
    labels = (np.log(inputs[:, 0] / inputs[:, 1]) + rng.normal(size=400) > 8).astype(
        int
    )
    df = spark.createDataFrame(
        pd.DataFrame(inputs, columns=features).assign(y=labels)
    ).coalesce(2)
    model = logistic.LogisticModel.fit(df, features, "y", LogisticSettings())
    scores = np.exp(-np.logaddexp(0, -(inputs @ model.coefficients + model.intercept)))
    weighted_residuals = (
        (scores - labels) * len(labels) / (2 * np.bincount(labels)[labels])
    )
    assert [
        *(weighted_residuals @ inputs + model.coefficients),
        weighted_residuals.sum(),
    ] == pytest.approx([0] * 4, abs=1e-6)


def test_step_halving_does_not_trigger_fallback_solver(monkeypatch, spark):
    monkeypatch.setattr(
        logistic, "_by_descent", lambda *_: pytest.fail("Newton's method was given up")
    )
    original_loss_at = logistic._loss_at
    evaluations = []
    monkeypatch.setattr(
        logistic,
        "_loss_at",
        lambda *args: (evaluations.append(original_loss_at(*args)), evaluations[-1])[1],
    )
    rng = np.random.default_rng(91)
    features = ["a", "b", "c"]
    inputs = rng.lognormal(sigma=3, size=(400, 3))
    labels = (np.log(inputs[:, 0] / inputs[:, 1]) + rng.normal(size=400) > 8).astype(
        int
    )
    df = spark.createDataFrame(
        pd.DataFrame(inputs, columns=features).assign(y=labels)
    ).coalesce(2)
    logistic.LogisticModel.fit(df, features, "y", LogisticSettings())
    _, gradient, _ = evaluations[-1]
    assert len(evaluations) > logistic._MAX_NEWTON_STEPS
    assert gradient == pytest.approx([0] * 4, abs=1e-3)
