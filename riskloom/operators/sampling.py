"""Deterministic hash-based sampling, independent of row order and file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode


def hash_sample_filter(stride: int, *exprs: str) -> Column:
    """Return a predicate that keeps about one in `stride` values of the SQL expressions `exprs`.

    Unlike `DataFrame.sample`, it can be pushed down through a `distinct` to the scan.
    """
    return expr(f"pmod(xxhash64({', '.join(exprs)}), {stride}) = 0")


def safe_stride(n_rows: int, min_rows: int) -> int:
    """Return a `hash_sample_filter` stride whose probability of keeping fewer than `min_rows` rows is below 1e-17."""
    return max(n_rows // (2 * min_rows + 64), 1)


def uniform_sample(
    df: DataFrame, sample_size: int, n_rows: int, seed: int
) -> DataFrame:
    """Sample `sample_size` of the `n_rows` distinct rows, or all if there are fewer, numbered in `sample_no`."""
    sort_key_sql = f"xxhash64({seed}, {', '.join(df.columns)}) AS lot"
    return (
        df.filter(
            hash_sample_filter(safe_stride(n_rows, sample_size), *df.columns, str(seed))
        )
        .selectExpr(
            f"slice(sort_array(collect_list(struct({sort_key_sql}, *))), 1, {sample_size}) AS drawn"
        )
        .select(posexplode("drawn"))
        .selectExpr("pos + 1 AS sample_no", "col.*")
        .drop("lot")
    )
