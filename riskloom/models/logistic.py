"""Class-balanced logistic regression, fitted by Newton's method and scored as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, spark_partition_id

from riskloom.functions.numeric import sigmoid
from riskloom.models.training import TrainingSummary, mean_imputation_exprs
from riskloom.operators.reshape import literal_table
from riskloom.runtime import ship_library
from riskloom.settings import LogisticSettings
from riskloom.sources.files import to_single_partition, write_parquet

logger = logging.getLogger(__name__)

_MAX_NEWTON_STEPS = 30
# The fit has converged when a full Newton step is expected to reduce the total loss by less than this.
_MIN_EXPECTED_IMPROVEMENT = 1e-9
# Relative tolerance for loss differences caused by floating-point summation order.
_LOSS_TOLERANCE = 1e-12
_CODEC = "zstd"
# Every pass scans each partition in full. Below this many rows, that is cheaper than a shuffle to rebalance them.
_MAX_ROWS_PER_TASK = 4_000_000

_MODEL_COLUMNS = {
    "features": "array<string>",
    "means": "array<double>",
    "coefficients": "array<double>",
    "intercept": "double",
}


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model. Coefficients apply to unscaled features; nulls are imputed with the training mean."""

    features: list[str]
    means: list[float]
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        settings: LogisticSettings,
    ) -> LogisticModel:
        """Fit on rows with a non-null `label`, giving both classes the same total weight.

        Minimizes the total weighted log loss plus the L2 penalty `sum(coefficients**2) / (2 * settings.c)`.
        If either class is missing, returns a constant model that scores every row 0.5.
        """
        labelled_df = rows.filter(isnotnull(label))
        summary = TrainingSummary.of(labelled_df, features, label)
        n, n_positive = summary.n_rows, summary.n_positive
        if not summary.has_both_classes:
            logger.warning(
                "%s has fewer than two classes; the model scores 0.5 throughout", label
            )
            return cls(list(features), summary.means, [0.0] * len(features), 0.0)

        examples_df = labelled_df.selectExpr(
            f"array({', '.join(mean_imputation_exprs(features, summary.means))}) AS values",
            f"double({label}) AS label",
            f"{n}D / (2 * IF({label} = 1, {n_positive}D, {n - n_positive}D)) AS weight",
        )
        solution = _fit_newton(
            _build_blocks(examples_df, n), len(features), settings
        ) or _by_descent(examples_df, n, settings)
        *coefficients, intercept = solution
        return cls(list(features), summary.means, coefficients, intercept)

    def score(self) -> Column:
        """Return the predicted probability of the positive class."""
        feature_exprs = mean_imputation_exprs(self.features, self.means)
        terms = (
            f"{coef!r}D * {expr}"
            for coef, expr in zip(self.coefficients, feature_exprs)
        )
        return sigmoid(F.expr(" + ".join(terms)) + self.intercept)

    def importances(self) -> list[float]:
        """Return the absolute value of each feature's coefficient."""
        return [abs(coef) for coef in self.coefficients]

    def base_log_odds(self) -> float:
        """Return the log-odds of a row whose features all equal their training means."""
        return self.intercept + sum(
            coef * mean for coef, mean in zip(self.coefficients, self.means)
        )

    def contributions(self) -> Column:
        """Return an array of exact Shapley values: each feature's contribution relative to `base_log_odds`."""
        terms = (
            f"{coef!r}D * ({expr} - ({mean!r}D))"
            for coef, expr, mean in zip(
                self.coefficients,
                mean_imputation_exprs(self.features, self.means),
                self.means,
            )
        )
        return F.expr(f"array({', '.join(terms)})")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        write_parquet(
            to_single_partition(literal_table(spark, [astuple(self)], _MODEL_COLUMNS)),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load the model saved at `path`."""
        return cls(**spark.read.parquet(path).first().asDict())


def _build_blocks(examples_df: DataFrame, n_rows: int) -> DataFrame:
    """Pack the examples into compressed matrices, repartitioning if any input partition has too many rows."""
    ship_library(examples_df.sparkSession)
    blocks = examples_df.mapInArrow(_compress_batches, "n_rows int, matrix binary")
    if n_rows <= _MAX_ROWS_PER_TASK:
        return blocks
    (max_partition_rows,) = (
        examples_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    if max_partition_rows <= _MAX_ROWS_PER_TASK:
        return blocks
    n_cores = examples_df.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(max(n_cores, 2 * n_rows // _MAX_ROWS_PER_TASK))


def _fit_newton(
    blocks: DataFrame, n_features: int, settings: LogisticSettings
) -> list[float] | None:
    """Fit the coefficients and intercept by Newton's method in about ten passes. Return None if it does not converge.

    Partitions are cached as compressed matrices, and each pass aggregates their losses, gradients and Hessians.
    With imbalanced labels and heavy-tailed features a full step can overshoot, so a step that increases the loss is halved.
    Only accepted steps count towards `_MAX_NEWTON_STEPS`, since the fallback solver would start from scratch.
    """
    penalty = np.array([1 / settings.c] * n_features + [0.0])
    best_coefficients = np.zeros(n_features + 1)
    step = np.zeros(n_features + 1)
    best_loss = np.inf
    steps_left = _MAX_NEWTON_STEPS
    blocks.persist()
    try:
        for _ in range(settings.max_iterations):
            trial_coefficients = best_coefficients - step
            loss, gradient, hessian = _loss_at(blocks, trial_coefficients, penalty)
            if not loss <= best_loss * (1 + _LOSS_TOLERANCE):
                step /= 2
                continue
            scale = np.sqrt(hessian.diagonal())
            step = (
                np.linalg.solve(hessian / np.outer(scale, scale), gradient / scale)
                / scale
            )
            best_coefficients, best_loss = trial_coefficients, loss
            if gradient @ step / 2 < _MIN_EXPECTED_IMPROVEMENT:
                return (best_coefficients - step).tolist()
            if not (steps_left := steps_left - 1):
                break
    finally:
        blocks.unpersist()
    return None


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each batch as one matrix that stacks the features, a row of ones for the intercept, labels and weights."""
    for batch in filter(len, batches):
        values = batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
        matrix = np.vstack(
            [
                values,
                np.ones(len(batch)),
                batch["label"].to_numpy(),
                batch["weight"].to_numpy(),
            ]
        )
        compressed = pa.compress(matrix.tobytes(), _CODEC, asbytes=True)
        yield pa.record_batch(
            {"n_rows": pa.array([len(batch)], pa.int32()), "matrix": [compressed]}
        )


def _loss_at(
    blocks: DataFrame, coefficients: np.ndarray, penalty: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the L2-regularized loss over all rows, along with its gradient and Hessian."""
    partial_sums_df = blocks.mapInArrow(
        partial(_compute_partition_sums, coefficients=coefficients),
        "place bigint, value double",
    )
    sums = (
        partial_sums_df.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    (loss,), gradient, hessian = np.split(sums, [1, 1 + len(penalty)])
    return (
        loss + penalty @ coefficients**2 / 2,
        gradient + penalty * coefficients,
        hessian.reshape(len(penalty), -1) + np.diag(penalty),
    )


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch], coefficients: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n = len(coefficients)
    loss = 0.0
    gradient = np.zeros(n)
    hessian = np.zeros((n, n))
    for batch in batches:
        for n_rows, compressed in zip(batch["n_rows"].to_pylist(), batch["matrix"]):
            matrix = np.frombuffer(
                pa.decompress(compressed.as_buffer(), 8 * (n + 2) * n_rows, _CODEC)
            ).reshape(n + 2, -1)
            inputs, (labels, weights) = matrix[:n], matrix[n:]
            signs = 1 - 2 * labels
            error_log_odds = signs * (coefficients @ inputs)
            losses = np.logaddexp(0, error_log_odds)
            error_probability = np.exp(error_log_odds - losses)
            scaled_inputs = inputs * np.sqrt(
                weights * error_probability * np.exp(-losses)
            )
            loss += weights @ losses
            gradient += inputs @ (weights * signs * error_probability)
            hessian += scaled_inputs @ scaled_inputs.T
    sums = np.concatenate([[loss], gradient, hessian.ravel()])
    yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})


def _by_descent(
    examples_df: DataFrame, n_rows: int, settings: LogisticSettings
) -> list[float]:
    """Fit the coefficients and intercept with L-BFGS, which takes several times as many passes as Newton's method."""
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (settings.c * n_rows),
        standardization=False,
        maxIter=settings.max_iterations,
    )
    model = estimator.fit(
        examples_df.withColumn("features", array_to_vector(col("values")))
    )
    return [*model.coefficients.toArray().tolist(), model.intercept]
