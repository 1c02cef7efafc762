"""Distributed window calculations over groups of any size.

A window function sorts each group in one task, which fails for a global ordering or a hot key such as
a pooled account. `DistributedOrdering` range-partitions the rows into slices of similar size, evaluates
the window within each slice, and carries over the minimal state needed from preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc_nulls_last,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from riskloom.operators.buckets import EXACT_JSON_OPTIONS, constant_array, with_bucket
from riskloom.operators.joins import first_per_key
from riskloom.operators.sampling import hash_sample_filter
from riskloom.runtime import get_shuffle_partitions

SLICE_ROWS_CONF = "spark.riskloom.sliceRows"
SLICES_PER_TASK = 8

_DEFAULT_SLICE_ROWS = 32_768
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 32_768
_INTERNAL_COLUMNS = ("_slice", "_goes_on")


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which sorting in one task is faster than splitting further."""
    return int(spark.conf.get(SLICE_ROWS_CONF, str(_DEFAULT_SLICE_ROWS)))


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for `n_rows` that gives each task roughly one to eight slices."""
    n_slices = n_rows // get_slice_rows(spark) + 1
    return max(
        min(n_slices, get_shuffle_partitions(spark)),
        math.ceil(n_slices / SLICES_PER_TASK),
    )


class DistributedOrdering:
    """Window operations on `rows`, grouped by `keys` and sorted by `order_by` ascending, nulls first.

    The constructor samples the rows to choose up to 32,768 slice boundaries. Boundaries affect only
    load balance, never results. Rows tied on `order_by` stay in one slice, so add an ID as a tiebreaker
    or aggregate ties first. `rows` is read more than once and must be deterministic.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)

        sort_keys_df = rows.select(*keys, *order_by)
        boundaries = _choose_slice_boundaries(sort_keys_df, keys)
        data_type = sort_keys_df.schema.simpleString()
        self._is_cut = bool(boundaries)
        self._within_slice = Window.partitionBy("_slice", *keys).orderBy(*order_by)

        # A slice includes its upper boundary, so only that boundary's group can continue into the next slice.
        upper_boundary = get(constant_array(boundaries, data_type), "_slice")
        is_boundary_group = col("_slice") < len(boundaries)
        for key in keys:
            is_boundary_group &= upper_boundary[key].eqNullSafe(col(key))
        self._sliced = with_bucket(
            rows, "_slice", struct(*keys, *order_by), boundaries, data_type
        ).withColumn("_goes_on", is_boundary_group)

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima within each group, including the current row and its ties."""
        aggregations = {name: (F.sum, value) for name, value in (sums or {}).items()}
        aggregations |= {name: (F.max, value) for name, value in (maxima or {}).items()}
        return self._folded(aggregations, self._within_slice).drop(*_INTERNAL_COLUMNS)

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group. The ordering must have no ties."""
        return self.running(sums={output_col: lit(1)})

    def with_earlier_maximum(
        self, output_col: str, value: Column
    ) -> DistributedOrdering:
        """Return a copy with the maximum over the group's preceding rows added. The ordering must have no ties."""
        preceding_window = self._within_slice.rowsBetween(Window.unboundedPreceding, -1)
        ordering = copy(self)
        ordering._sliced = self._folded({output_col: (F.max, value)}, preceding_window)
        return ordering

    def looking_back(
        self,
        n: int,
        column: str,
        build_exprs: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window expressions that read `column` at most `n` rows back. The ordering must have no ties."""
        if n > _SAMPLES_PER_SLICE:
            raise ValueError(
                f"A slice is only certain to hold {_SAMPLES_PER_SLICE} rows, not {n}"
            )

        def get_last_rows(boundary_groups_df: DataFrame) -> DataFrame:
            projected_df = boundary_groups_df.select(
                *dict.fromkeys(["_slice", *self._keys, *self._order, column])
            )
            return first_per_key(
                projected_df, ["_slice"], *map(desc_nulls_last, self._order), n=n
            )

        return self._evaluate(
            self._sliced, get_last_rows, build_exprs(self._within_slice)
        ).drop(*_INTERNAL_COLUMNS)

    def _folded(
        self,
        aggregations: Mapping[str, tuple[Callable[[str], Column], Column]],
        frame: WindowSpec,
    ) -> DataFrame:
        """Add each `(agg_fn, value)` aggregate over a window `frame` that starts at the group's first row."""

        def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregations.items()
            }

        def compute_running_totals(boundary_groups_df: DataFrame) -> DataFrame:
            """Accumulate totals across slices. With at most one row per slice, the window is small even without keys."""
            return (
                boundary_groups_df.groupBy(*_INTERNAL_COLUMNS, *self._keys)
                .agg(
                    *(
                        agg_fn(name).alias(name)
                        for name, (agg_fn, _) in aggregations.items()
                    )
                )
                .withColumns(
                    build_window_exprs(
                        Window.partitionBy("_goes_on", *self._keys).orderBy("_slice")
                    )
                )
            )

        rows = self._sliced.withColumns(
            {name: value for name, (_, value) in aggregations.items()}
        )
        return self._evaluate(rows, compute_running_totals, build_window_exprs(frame))

    def _evaluate(
        self,
        rows: DataFrame,
        carry_fn: Callable[[DataFrame], DataFrame],
        window_exprs: dict[str, Column],
    ) -> DataFrame:
        """Evaluate `window_exprs` with each slice's carry-over rows from `carry_fn` prepended to the next slice."""
        rows = rows.withColumn("_carried", lit(False))
        if self._is_cut:
            carry_cols = {"_slice": col("_slice") + 1, "_carried": lit(True)}
            rows = rows.unionByName(
                carry_fn(rows.filter("_goes_on")).withColumns(carry_cols),
                allowMissingColumns=True,
            )
        return rows.withColumns(window_exprs).filter("NOT _carried").drop("_carried")


def _choose_slice_boundaries(sort_keys_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return evenly spaced rows of a sorted sample as JSON, or an empty list if every group fits in a slice."""
    spark = sort_keys_df.sparkSession
    columns = sort_keys_df.columns
    target_sample_size = _SAMPLES_PER_SLICE * min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES
    )
    stride = max(get_slice_rows(spark) // _SAMPLES_PER_SLICE, 1)
    group_sizes_df = (
        sort_keys_df.filter(hash_sample_filter(stride, *columns)).groupBy(*keys).count()
    )
    n_sampled, max_group_size = group_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not n_sampled or max_group_size <= _SAMPLES_PER_SLICE:
        return []
    return (
        sort_keys_df.filter(
            hash_sample_filter(
                stride * math.ceil(n_sampled / target_sample_size), *columns
            )
        )
        .agg(sort_array(collect_set(struct(*columns))).alias("sample"))
        .selectExpr(
            f"filter(sample, (_, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0) AS cuts"
        )
        .select(
            transform("cuts", lambda boundary: to_json(boundary, EXACT_JSON_OPTIONS))
        )
        .first()[0]
    )


def rank_descending(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's distinct non-null values as 1 plus the number of rows with a higher value."""
    counts_df = (
        rows.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_tied"))
    )
    ordering = DistributedOrdering(
        counts_df.withColumn("_negated", -col(value_col)), keys, ["_negated"]
    )
    ranked_df = ordering.running(sums={"_at_or_above": col("_tied")})
    return ranked_df.selectExpr(
        *keys, value_col, f"_at_or_above - _tied + 1 AS {output_col}"
    )
