"""Null-aware arithmetic that never raises under ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition (a column or SQL expression) is true, or 0 if it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def count_where(condition: str) -> Column:
    """Count the rows that match the SQL condition."""
    return expr(f"count_if({condition})")


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high], preserving nulls, which `least` and `greatest` would skip."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def band(
    value: Column,
    thresholds: Sequence[tuple[float, str | float]],
    otherwise: str | None,
) -> Column:
    """Label `value` by the first `(lower_bound, label)` threshold it meets; `otherwise` if null or unmatched."""
    (lower_bound, label), *rest = thresholds
    result = when(value >= lower_bound, label)
    for lower_bound, label in rest:
        result = result.when(value >= lower_bound, label)
    return result.otherwise(otherwise)
