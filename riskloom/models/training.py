"""Training data statistics and mean imputation shared by all models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Round means to this many significant digits to remove floating-point noise from summation order.
_MEAN_DIGITS = 11


@dataclass(frozen=True)
class TrainingSummary:
    """Row counts and the feature means used to impute nulls (0 for an all-null feature)."""

    n_rows: int
    n_positive: int
    means: list[float]

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label_col: str | None = None
    ) -> TrainingSummary:
        """Compute the summary of `df` in a single pass."""
        n_rows, n_positive, *means = df.selectExpr(
            "count(*)",
            f"count_if({label_col} = 1)" if label_col else "0",
            *(f"coalesce(avg({feature}), 0D)" for feature in features),
        ).first()
        return cls(
            n_rows, n_positive, [float(f"{mean:.{_MEAN_DIGITS}g}") for mean in means]
        )


def mean_imputation_exprs(features: Sequence[str], means: Sequence[float]) -> list[str]:
    """Return SQL expressions that cast each feature to double and replace nulls with its mean."""
    return [
        f"coalesce(double({feature}), {mean!r}D)"
        for feature, mean in zip(features, means)
    ]
