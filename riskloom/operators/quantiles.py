"""Exact quantiles of groups of any size, without sorting or shuffling their values.

Spark's `percentile` collects all distinct values of a group in one task. Here, a first pass counts the
values in narrow buckets to find those containing the target ranks. Each later pass splits only those
buckets, until each holds a single distinct value. This takes two passes for millions of rows per group,
plus one for every additional factor of about 4,000.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, materialize_measured, release

MEDIAN = Fraction(1, 2)

# Veltkamp splitting keeps the nine most significant bits of a value, giving 256 buckets per power of two.
_SCALED_VALUE_SQL = f"greatest(least(value, 1e290), -1e290) * {2**44 + 1}D"
_INITIAL_BUCKET_SQL = f"{_SCALED_VALUE_SQL} - ({_SCALED_VALUE_SQL} - greatest(least(value, 1e290), -1e290))"

# Split small buckets by distinct value and larger ones into equal-width ranges. The minimum and maximum
# always get their own buckets, so that even a bucket with an infinite bound gets narrower.
_REFINED_BUCKET_SQL = (
    "IF(parent_rows <= 32768, value, floor((value - parent_low) / (parent_high - parent_low) * 4096))",
    "value = parent_low",
    "value = parent_high",
)


def value_counts(
    df: DataFrame, keys: Sequence[str], value_sql: str = "value"
) -> DataFrame:
    """Compute and materialize the row count `n` per group and distinct non-null `value`."""
    values_df = df.selectExpr(*keys, f"{value_sql} AS value").filter(
        "value IS NOT NULL"
    )
    return materialize(values_df.groupBy(*keys, "value").agg(count("*").alias("n")))


def order_statistics(
    df: DataFrame, keys: Sequence[str], levels: Sequence[Fraction]
) -> DataFrame:
    """Return the two values that bracket each quantile of `value`, per group of non-null `keys`.

    `df` is read once per pass. If it has a column `n`, as produced by `value_counts`, that is used as a
    frequency weight. The quantile at level q lies at the 0-based sorted position q * (n_values - 1).
    Returns one row per group and `level_no`, with `low`, `high` and the exact interpolation fraction
    `part` / `whole`.
    """
    weight_sql = "n" if "n" in df.columns else "1 AS n"
    df = df.filter("value IS NOT NULL").selectExpr(
        *keys, "value", weight_sql, f"{_INITIAL_BUCKET_SQL} AS first_cell"
    )
    bucket_aggs = [
        F.sum("n").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    contains_quantile = " OR ".join(
        _contains_quantile_sql(level.numerator, level.denominator) for level in levels
    )

    group_window = Window.partitionBy(*keys)
    buckets_df = (
        df.groupBy(*keys, "first_cell")
        .agg(*bucket_aggs)
        .withColumns(
            {
                "n_values": F.sum("n").over(group_window),
                "up_to": F.sum("n").over(group_window.orderBy("low")),
            }
        )
    )
    previous_buckets_df = buckets_df
    while True:
        buckets_df, metrics = materialize_measured(
            buckets_df.filter(contains_quantile), mixed=expr("count_if(low < high)")
        )
        release(previous_buckets_df)
        previous_buckets_df = buckets_df
        if not metrics["mixed"]:
            break
        parent_buckets_df = buckets_df.filter("low < high").selectExpr(
            *keys,
            "first_cell",
            "n_values",
            "up_to - n AS below",
            "n AS parent_rows",
            "low AS parent_low",
            "high AS parent_high",
        )
        parent_window = Window.partitionBy(*keys, "below").orderBy("low")
        buckets_df = (
            lookup(df, parent_buckets_df, [*keys, "first_cell"], "inner")
            .filter("value BETWEEN parent_low AND parent_high")
            .groupBy(
                *keys,
                "first_cell",
                "n_values",
                "below",
                *map(expr, _REFINED_BUCKET_SQL),
            )
            .agg(*bucket_aggs)
            .withColumn("up_to", col("below") + F.sum("n").over(parent_window))
            .select(*buckets_df.columns)
            .union(buckets_df.filter("low = high"))
        )

    levels_sql = ", ".join(
        f"{i}, {level.numerator}, {level.denominator}" for i, level in enumerate(levels)
    )
    return (
        buckets_df.selectExpr(
            "*", f"stack({len(levels)}, {levels_sql}) AS (level_no, numerator, whole)"
        )
        .filter(_contains_quantile_sql("numerator", "whole"))
        .groupBy(
            *keys,
            "n_values",
            "level_no",
            expr("numerator * (n_values - 1) % whole AS part"),
            "whole",
        )
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )


def _contains_quantile_sql(numerator: int | str, denominator: int | str) -> str:
    """Return a SQL predicate for whether a bucket contains the floor or ceiling of a quantile's position."""
    position = f"{numerator} * (n_values - 1)"
    return f"({position} < up_to * {denominator} AND {position} > (up_to - n - 1) * {denominator})"


def quantiles(
    df: DataFrame, keys: Sequence[str], levels: Sequence[Fraction]
) -> DataFrame:
    """Compute each group's `quantiles` array of `value` at `levels`, using linear interpolation."""
    quantiles_sql = ", ".join(
        f"max(IF(level_no = {i}, low + (high - low) * (part / whole), NULL))"
        for i in range(len(levels))
    )
    return (
        order_statistics(df, keys, levels)
        .groupBy(*keys)
        .agg(expr(f"array({quantiles_sql}) AS quantiles"))
    )


def medians(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Compute the exact median of `value` per group, averaging the middle two values for an even count."""
    return order_statistics(df, keys, [MEDIAN]).selectExpr(
        *keys, f"(low + high) / 2 AS {output_col}"
    )
