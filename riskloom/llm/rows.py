"""Helpers for keying, packing and numbering the rows of a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from riskloom.llm.text import null_to_empty
from riskloom.runtime import materialize, get_shuffle_partitions


def document_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64(null_to_empty("text")).alias("text_hash"))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with the working `columns`.

    The working columns are cast to nullable types to match materialized tables. Otherwise a join with
    such a table would cast the key, hiding the partitioning from the next step and causing a second shuffle.
    """
    df = df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )
    nullable_schema = df.schema.toNullable()
    return df.withColumns(
        {name: col(name).cast(nullable_schema[name].dataType) for name in columns}
    )


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the `row` struct and append `extra_cols`, which replace any fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in passthrough_cols),
        *extra_cols,
    )


def hash_range(hash_value: Column, n_ranges: int) -> Column:
    """Map a 64-bit hash to the index of one of `n_ranges` equal-width ranges, preserving order."""
    return shiftright((shiftright(hash_value, 32) + 2**31) * n_ranges, 32).cast("int")


def with_position(
    df: DataFrame,
    output_col: str,
    group_col: str,
    key_cols: Sequence[str],
    width: Column,
) -> DataFrame:
    """Add each row's zero-based start offset within its `group_col` group as `output_col`.

    Each row occupies `width` positions, and `key_cols` must uniquely identify it. Rows are ordered by
    key hash, so every group splits evenly into hash ranges. The ranges are numbered in parallel, then
    offset by the total width of the preceding ranges. `df` is scanned twice.
    """
    key_hash = xxhash64(*key_cols)
    df = df.withColumns(
        {
            "_width": width,
            "_range": hash_range(key_hash, get_shuffle_partitions(df.sparkSession)),
        }
    )

    def preceding_width(*order_by: Column | str, partition_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_width").over(window) - col("_width")

    range_widths = df.groupBy(group_col, "_range").agg(F.sum("_width").alias("_width"))
    offsets = range_widths.select(
        group_col,
        "_range",
        preceding_width("_range", partition_by=[group_col]).alias("_offset"),
    )
    position = col("_offset") + preceding_width(
        key_hash, *key_cols, partition_by=[group_col, "_range"]
    )
    return (
        df.join(offsets, [group_col, "_range"])
        .withColumn(output_col, position)
        .drop("_width", "_range", "_offset")
    )


def with_duplicate_index(df: DataFrame, key: str) -> DataFrame:
    """Add `repeat_no`, a zero-based row number within each `key` that scales to heavily skewed keys.

    Identical rows have no distinguishing column to partition by, so each first gets a surrogate id.
    Materializing the ids keeps them stable across task retries.
    """
    with_ids = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    return with_position(with_ids, "repeat_no", key, ["_serial"], lit(1)).drop(
        "_serial"
    )
