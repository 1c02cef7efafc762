"""Skew-tolerant joins and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def lookup(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-key aggregate back onto rows whose join keys may be skewed.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. An adjacent aggregation or join on
    `keys` prevents that, and would send each hot key to a single task. Wrapping the keys in a no-op
    expression hides the partitioning from the optimizer. Spark still broadcasts `summary` if its
    measured size is small.
    """
    wrapped_keys = {key: expr(f"greatest({key}, {key})") for key in keys}
    joined_df = rows.withColumns(wrapped_keys).join(
        summary.withColumns(wrapped_keys), list(keys), how
    )
    return joined_df.withColumns(wrapped_keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter(f"_position <= {n}")
        .drop("_position")
    )
