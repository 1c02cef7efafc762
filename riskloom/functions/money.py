"""Monetary arithmetic in integer cents, so that sums are exact regardless of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, expr, lit


def cents(amount: str) -> Column:
    """Convert an amount (a column name or SQL expression) to integer cents."""
    return expr(f"CAST(rint(({amount}) * 100) AS BIGINT)")


def money_sum(amount: str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(cents(amount)), lit(0)) / 100


def percent_of(amount: str, percent: int) -> Column:
    """Return the given percentage of an amount, rounded half-even to the nearest cent."""
    hundredths_of_cents = cents(amount).cast("decimal(24, 0)") * percent
    return bround(hundredths_of_cents / 100, 0).cast("double") / 100
