"""Bucketing by a sorted list of constant bounds, of any orderable type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, from_json, get, lit

# JSON options that preserve microsecond precision in timestamps.
EXACT_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def constant_array(json_items: Sequence[str], element_type: str) -> Column:
    """Build a constant array of `element_type` from JSON values. Spark parses it once, during planning."""
    return from_json(
        lit(f"[{','.join(json_items)}]"), f"array<{element_type}>", EXACT_JSON_OPTIONS
    )


def with_bucket(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence[str], data_type: str
) -> DataFrame:
    """Add the bucket index: the number of `bounds` (ascending JSON values of `data_type`) below `value`.

    The binary search is unrolled into one projection per step, so it runs as generated code.
    """
    df = df.withColumns({"_sought": value, output_col: lit(0)})
    for step in reversed(range(max(len(bounds).bit_length(), 1))):
        midpoints = constant_array(bounds[2**step - 1 :: 2 ** (step + 1)], data_type)
        df = df.withColumn("_bound", get(midpoints, output_col))
        df = df.withColumn(
            output_col, expr(f"2 * {output_col} + IF(_bound < _sought, 1, 0)")
        )
    # The explode blocks predicate pushdown, which would inline every search step into later filters.
    return df.withColumn(output_col, explode(array(output_col))).drop(
        "_sought", "_bound"
    )
