"""Mergeable quantile sketches with bounded relative error, stored as DataFrame rows.

A sketch counts values in buckets of geometrically growing width (DDSketch: Masson, Rim and Lee,
2019). Merging sums the counts, so it is exact, and results never depend on how the rows were
partitioned. Twelve orders of magnitude need about 1,400 buckets, regardless of the number of values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01
# Smaller values, such as zero, are clamped to this minimum.
RESOLUTION = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of each group's non-null values, as rows of `keys`, `bucket` and `count`."""
    bucket = ceil(
        log(greatest(value_col, lit(RESOLUTION))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys`. The result is identical to sketching all of a group's values at once."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float | Column],
) -> DataFrame:
    """Return each sketch's `n_values` and one named quantile (inverse CDF) column per entry in `probabilities`."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket")),
            "n_values": F.sum("count").over(window),
        }
    )

    def estimate_quantile(probability: float | Column) -> Column:
        bucket = F.min(
            when(col("reached") >= probability * col("n_values"), col("bucket"))
        )
        return (
            2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) / (_BUCKET_GROWTH_FACTOR + 1)
        )

    return cumulative_df.groupBy(*keys, "n_values").agg(
        *(estimate_quantile(p).alias(name) for name, p in probabilities.items())
    )
