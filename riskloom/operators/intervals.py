"""Per-key sums over time intervals, without a range join between intervals and events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, zeroifnull

from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.operators.reshape import union_all
from riskloom.runtime import materialize


def interval_sums(
    intervals_df: DataFrame,
    events_df: DataFrame,
    key: str,
    interval_id_col: str,
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Sum the integer `value_exprs` over matching events per `key` and `interval_id_col`; 0 if none match.

    An event matches if it has the same key and its time `at` is between the interval's `opens` and
    `closes`, inclusive. Intervals may overlap. Each sum is the difference between the key's running
    totals at the two endpoints.
    """
    endpoints_df = intervals_df.selectExpr(
        key, interval_id_col, "stack(2, opens - 1, -1, closes, 1) AS (at, sign)"
    )
    event_totals_df = (
        lookup(events_df, intervals_df.select(key).distinct(), [key], "left_semi")
        .groupBy(key, "at")
        .agg(*(F.sum(value).alias(name) for name, value in value_exprs.items()))
    )
    # Events have a null interval ID, so they sort before endpoints with the same timestamp.
    return (
        DistributedOrdering(
            materialize(union_all([endpoints_df, event_totals_df])),
            [key],
            ["at", interval_id_col],
        )
        .running(sums={name: col(name) for name in value_exprs})
        .filter(isnotnull(interval_id_col))
        .groupBy(interval_id_col, key)
        .agg(
            *(
                zeroifnull(F.sum(col("sign") * col(name))).alias(name)
                for name in value_exprs
            )
        )
    )
