"""Convert embeddings to integer vectors so that sums are exact regardless of order or platform."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    floor,
    forall,
    size,
    transform,
)

from riskloom.runtime import materialize_measured


class IntegerVectors(NamedTuple):
    """Materialized `rows`, with their maximum vector `length` and `largest` absolute component value."""

    rows: DataFrame
    length: int
    largest: int

    def require_room(self, factor: int) -> None:
        """Raise `ValueError` if `factor` times an inner product of these vectors could overflow int64."""
        if factor * self.length * self.largest**2 >= 2**63:
            raise ValueError(
                f"Scaled components of up to {self.largest} overflow 64 bits; choose a smaller scale"
            )


def to_integer_vectors(
    df: DataFrame, scale: int, *passthrough_cols: Column | str
) -> IntegerVectors:
    """Multiply each `embedding` by `scale` and floor it, returning `vec_id`, `passthrough_cols` and `vector`.

    Rows whose embedding is null or has a null or non-finite component are dropped.
    """
    is_valid = forall("embedding", lambda component: F.abs(component) < math.inf)
    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    vectors_df, metrics = materialize_measured(
        df.filter(is_valid).select(
            col("vec_id").cast("long"), *passthrough_cols, vector.alias("vector")
        ),
        length=F.max(size("vector")),
        low=F.min(array_min("vector")),
        high=F.max(array_max("vector")),
    )
    return IntegerVectors(
        vectors_df,
        metrics["length"] or 0,
        max(-(metrics["low"] or 0), metrics["high"] or 0),
    )


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width` columns."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
