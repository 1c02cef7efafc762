"""Ridge logistic regression on a bounded, sparse sample, using a truncated Newton method (Lin et al., 2008).

A classifier chain needs one fit per category and fold. With Spark ML, each fit would launch dozens of
jobs over a few megabytes, so scheduling overhead would dominate the runtime.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_SATURATION_LOG_ODDS = 20.0


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float, copy=False)

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a copy with `values` appended as a dense column."""
        n_rows, n_columns = self.shape
        new_entries = (np.arange(n_rows), np.full(n_rows, n_columns), values)
        return SparseMatrix(
            *map(np.concatenate, zip(self, new_entries)), (n_rows, n_columns + 1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    l2: float,
    max_steps: int = 100,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit on the examples in `train_mask` and return the intercept, weights and probabilities for all examples.

    Raises `ArithmeticError` if not converged within `max_steps`. With fewer than two classes, the model is constant.
    """
    design = features.with_column(np.ones(len(labels)))
    penalty = np.append(np.full(features.shape[1], l2), 0.0)
    weights, design_t = np.zeros(len(penalty)), design.transposed()

    def build_result() -> tuple[float, np.ndarray, np.ndarray]:
        return float(weights[-1]), weights[:-1], sigmoid(design.times(weights))

    def loss(trial_weights: np.ndarray) -> float:
        log_odds = design.times(trial_weights)
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds, where=train_mask)
            + np.sum(penalty * trial_weights**2) / 2
        )

    if not 0 < (n_positive := labels[train_mask].sum()) < train_mask.sum():
        weights[-1] = _SATURATION_LOG_ODDS if n_positive else -_SATURATION_LOG_ODDS
        return build_result()
    for _ in range(max_steps):
        probabilities = sigmoid(design.times(weights))
        current_loss = loss(weights)
        gradient = (
            design_t.times((probabilities - labels) * train_mask) + penalty * weights
        )
        curvature = probabilities * (1 - probabilities) * train_mask
        step = _solve_conjugate_gradient(
            lambda vector: design_t.times(curvature * design.times(vector))
            + penalty * vector,
            -gradient,
        )
        if -np.sum(gradient * step) <= 1e-12 * current_loss:
            return build_result()
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    raise ArithmeticError(
        f"The logistic model has not converged in {max_steps} steps; a larger penalty will help"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` to a relative residual of 1% using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    residual_sq = np.sum(rhs**2)
    tolerance_sq = 1e-4 * residual_sq
    while residual_sq > tolerance_sq:
        product = matvec(direction)
        step_size = residual_sq / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = np.sum(residual**2)
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution
