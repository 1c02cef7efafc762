"""Equal-width histograms. Bins include their lower edge; the last bin also includes its upper edge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from riskloom.operators.joins import lookup
from riskloom.runtime import materialize


def exact_histogram(
    counts_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute `n_bins` bins per group, including empty bins, assigning values with integer arithmetic.

    `counts_df` holds an integer `value` and its row count `n`. `ranges_df` holds each group's integer
    `low` and `high`, and `unit`, the even fixed-point scale factor. Values above `high` are clipped
    to `high`. Returns `bin_no`, `bin_low`, `bin_high` and `n`.
    """
    ranges_df = _widen_point_ranges(
        ranges_df.withColumn("cap", col("high")), "unit DIV 2"
    )
    bin_index_sql = f"int(least(CAST(least(value, cap) - low AS DECIMAL(20)) * {n_bins} DIV (high - low), {n_bins - 1}))"
    bin_counts_df = (
        lookup(counts_df, ranges_df, keys)
        .groupBy(*keys, expr(f"{bin_index_sql} AS bin_no"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        ranges_df.withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
        .join(bin_counts_df, [*keys, "bin_no"], "left")
        .selectExpr(
            *keys,
            "bin_no",
            f"{_bin_edge_sql('bin_no', n_bins)} / unit AS bin_low",
            f"{_bin_edge_sql('bin_no + 1', n_bins)} / unit AS bin_high",
            "coalesce(n, 0) AS n",
        )
    )


def with_bins(
    df: DataFrame, keys: Sequence[str], n_bins: int, tolerance: float
) -> DataFrame:
    """Add `bin_no`, `bin_low` and `bin_high` for a non-null floating-point `value`.

    Each group's bins span its own range. A value within `tolerance` of an edge is treated as equal to it.
    """
    ranges_df = df.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_index_sql = f"int(least((value - low + {tolerance}D) / (high - low) * {n_bins}, {n_bins - 1}))"
    return (
        lookup(df, _widen_point_ranges(ranges_df, "0.5D"), keys)
        .withColumn("bin_no", expr(bin_index_sql))
        .withColumns(
            {
                "bin_low": expr(_bin_edge_sql("bin_no", n_bins)),
                "bin_high": expr(_bin_edge_sql("bin_no + 1", n_bins)),
            }
        )
        .drop("low", "high")
    )


def _widen_point_ranges(ranges_df: DataFrame, half_width_sql: str) -> DataFrame:
    """Expand zero-width ranges to a width of 1."""
    margin = expr(f"IF(low = high, {half_width_sql}, 0)")
    return materialize(
        ranges_df.withColumns(
            {"low": col("low") - margin, "high": col("high") + margin}
        )
    )


def _bin_edge_sql(index_sql: str, n_bins: int) -> str:
    return f"(low + (high - low) * (({index_sql}) / {n_bins}))"
