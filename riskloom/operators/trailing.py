"""Exact sums and distinct counts over a trailing time window.

Spark's sliding window frames re-aggregate the whole frame for every row, which is quadratic for a
high-volume account. Here a trailing value is the difference of two cumulative sums (values that
entered the window minus values that expired), so the cost per row is constant. Distinct counts
apply this to *sessions*: consecutive occurrences of one value that are at most `span` apart.

Rows are partitioned by key and week, and rows near the end of a week are replicated into the next
one for lookback. Skewed weeks that are still too large for one task use a distributed cumulative sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    zeroifnull,
)

from riskloom.functions.numeric import flag
from riskloom.functions.time import DAY, floor_to
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import (
    SLICES_PER_TASK,
    DistributedOrdering,
    get_slice_rows,
)
from riskloom.operators.reshape import union_all
from riskloom.operators.sampling import hash_sample_filter
from riskloom.runtime import materialize

_WEEK = 7 * DAY
_SAMPLES_PER_TASK = 64


@dataclass(frozen=True)
class Total:
    """The sum of an integer `value` over the last `span` microseconds."""

    value: Column
    span: int


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct non-null `value`s in the last `span` microseconds."""

    value: Column
    span: int


Measures = Mapping[str, Total | DistinctCount]


def with_trailing_measures(
    rows: DataFrame,
    keys: Sequence[str],
    at: Column,
    measures: Measures,
    row_id: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add each measure, aggregated per key over the window [at - span, at); 0 if the window is empty.

    `at` is in microseconds. Weekly partition sizes are estimated from a hash sample on `row_id`. If
    `rows` is expensive to compute, pass a cheaper DataFrame with the same keys and times as `sized_by`.
    """
    max_span = max(measure.span for measure in measures.values())
    if max_span > _WEEK:
        raise ValueError("A trailing span may be a week at most")
    partition_cols = [*keys, "_week"]
    event_week = floor_to(col("_at"), _WEEK)
    expiry_week = floor_to(col("_at") + max_span, _WEEK)
    exploded = rows.withColumns(
        {"_at": at, **{name: measure.value for name, measure in measures.items()}}
    ).withColumn("_week", explode(sequence(event_week, expiry_week, lit(_WEEK))))

    sample_source = rows if sized_by is None else sized_by
    skewed_weeks = _find_skewed_weeks(
        sample_source.withColumn("_week", floor_to(at, _WEEK)), partition_cols, row_id
    )
    if skewed_weeks is None:
        result = _aggregate_within_partitions(
            exploded.repartition(*partition_cols), partition_cols, measures
        )
    else:
        result = _aggregate_within_partitions(
            exploded.join(skewed_weeks, partition_cols, "left_anti").repartition(
                *partition_cols
            ),
            partition_cols,
            measures,
        )
        skewed_result = _aggregate_across_partitions(
            exploded.join(skewed_weeks, partition_cols, "left_semi"),
            partition_cols,
            measures,
        )
        result = result.unionByName(skewed_result)
    return result.filter(col("_week") == event_week).select(*rows.columns, *measures)


def with_trailing_measures_prepartitioned(
    rows: DataFrame, keys: Sequence[str], at: Column, measures: Measures
) -> DataFrame:
    """Add the same measures as `with_trailing_measures` without a shuffle.

    `rows` must already be partitioned by `keys` and have no skewed keys (see `find_skewed_keys`).
    """
    inputs = rows.withColumns(
        {"_at": at, **{name: measure.value for name, measure in measures.items()}}
    )
    return _aggregate_within_partitions(
        inputs.filter("_at IS NOT NULL"), list(keys), measures
    ).select(*rows.columns, *measures)


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Return the `keys` with too many rows for one task, estimated from a hash sample on `row_id`."""
    stride = max(
        get_slice_rows(rows.sparkSession) * SLICES_PER_TASK // _SAMPLES_PER_TASK, 1
    )
    sample_counts = (
        rows.filter(hash_sample_filter(stride, *row_id)).groupBy(*keys).count()
    )
    return sample_counts.filter(col("count") >= _SAMPLES_PER_TASK).drop("count")


def _find_skewed_weeks(
    rows: DataFrame, partition_cols: list[str], row_id: Sequence[str]
) -> DataFrame | None:
    """Return skewed weeks and the following weeks that look back into them, or None if there is no skew."""
    skewed_weeks = find_skewed_keys(rows, partition_cols, row_id)
    if skewed_weeks.isEmpty():
        return None
    week_and_next = explode(array("_week", col("_week") + _WEEK))
    return materialize(skewed_weeks.withColumn("_week", week_and_next).distinct())


def _run_bounds(
    value_col: str, span: int, partition_cols: list[str], start_col: str, end_col: str
) -> tuple[Column, Column]:
    """Return 0/1 flags for whether a value's interval [`start_col`, `end_col`] starts and ends a session."""
    value_window = Window.partitionBy(*partition_cols, value_col).orderBy(start_col)
    has_previous = flag(col(start_col) - lag(end_col).over(value_window) <= span)
    has_next = flag(lead(start_col).over(value_window) - col(end_col) <= span)
    has_value = flag(isnotnull(value_col))
    return has_value * (1 - has_previous), has_value * (1 - has_next)


def _aggregate_within_partitions(
    rows: DataFrame, partition_cols: list[str], measures: Measures
) -> DataFrame:
    """Compute all measures without another shuffle, given `rows` already partitioned by `partition_cols`."""
    window = Window.partitionBy(*partition_cols).orderBy("_at")
    session_flags, results = {}, {}
    for name, measure in measures.items():
        entry_col = expiry_col = name
        if isinstance(measure, DistinctCount):
            entry_col = f"_{name}_enters"
            expiry_col = f"_{name}_leaves"
            session_flags[entry_col], session_flags[expiry_col] = _run_bounds(
                name, measure.span, partition_cols, "_at", "_at"
            )
        entered_sum = F.sum(entry_col).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        expired_sum = F.sum(expiry_col).over(
            window.rangeBetween(Window.unboundedPreceding, -measure.span - 1)
        )
        results[name] = zeroifnull(entered_sum) - zeroifnull(expired_sum)
    return rows.withColumns(session_flags).withColumns(results).drop(*session_flags)


def _aggregate_across_partitions(
    rows: DataFrame, partition_cols: list[str], measures: Measures
) -> DataFrame:
    """Compute all measures as cumulative sums of per-timestamp deltas and join them back to `rows`."""
    rows = materialize(rows)
    deltas = [rows.select(*partition_cols, "_at")]
    for name, measure in measures.items():
        if isinstance(measure, DistinctCount):
            intervals = rows.groupBy(
                *partition_cols, name, floor_to(col("_at"), measure.span)
            ).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
            increment, decrement = _run_bounds(
                name, measure.span, partition_cols, "_first", "_last"
            )
        else:
            intervals = rows.withColumns({"_first": col("_at"), "_last": col("_at")})
            increment = decrement = col(name)
        delta_expr = f"stack(2, _first + 1, _enters, _last + {measure.span + 1}, -_leaves) AS (_at, {name})"
        weighted = intervals.withColumns({"_enters": increment, "_leaves": decrement})
        deltas.append(weighted.selectExpr(*partition_cols, delta_expr))

    net_deltas = union_all(deltas).groupBy(*partition_cols, "_at")
    net_deltas = materialize(
        net_deltas.agg(*(zeroifnull(F.sum(name)).alias(name) for name in measures))
    )
    cumulative_sums = DistributedOrdering(net_deltas, partition_cols, ["_at"]).running(
        sums={name: col(name) for name in measures}
    )
    return lookup(rows.drop(*measures), cumulative_sums, [*partition_cols, "_at"])
