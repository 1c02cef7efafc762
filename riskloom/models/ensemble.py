"""Shared code for tree models: scoring in Arrow batches and saving trees as a Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from riskloom.models import kernels
from riskloom.models.training import mean_imputation_exprs
from riskloom.operators.reshape import literal_table
from riskloom.runtime import ship_library
from riskloom.sources.files import to_single_partition, write_parquet

TREE_COLUMNS = "feature array<bigint>, threshold array<double>, gain array<double>, value array<double>, rows array<double>"


def feature_array(features: Sequence[str], means: Sequence[float]) -> Column:
    """Assemble the mean-imputed features into the single-precision float array that the trees take as input."""
    return expr(
        f"array({', '.join(f'float({value})' for value in mean_imputation_exprs(features, means))})"
    )


def group_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[tuple[Batch, ...]]:
    """Group Spark's Arrow batches in threes, slicing them so no group exceeds `kernels.MAX_BLOCK_ROWS` rows."""
    max_slice_rows = kernels.MAX_BLOCK_ROWS // 3
    return batched(
        (
            batch.slice(start, max_slice_rows)
            for batch in batches
            for start in range(0, len(batch), max_slice_rows)
        ),
        3,
    )


def to_matrix(arrays: pa.ListArray, n_features: int) -> np.ndarray:
    """Convert a `feature_array` column to a matrix of shape (n_features, n_rows)."""
    return np.ascontiguousarray(arrays.flatten().to_numpy().reshape(-1, n_features).T)


def to_trees(rows: Iterable[Row]) -> list[kernels.Tree]:
    """Deserialize trees from rows with the `TREE_COLUMNS` schema."""
    return [
        kernels.Tree(*(np.array(row[name]) for name in kernels.Tree._fields))
        for row in rows
    ]


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Base class for tree models. Nulls in `features` are imputed with `means`. Subclasses add numeric fields.

    Model size depends on the number and depth of the trees, not on the size of the training data.
    """

    features: list[str]
    means: list[float]
    trees: list[kernels.Tree]

    def sum_of_trees(self) -> Column:
        """Return the sum of each row's leaf values across all trees."""
        trees = self.trees
        return self._per_batch(
            lambda matrix: pa.array(kernels.sum_of_trees(trees, matrix)), "double"
        )

    def _per_batch(
        self, batch_fn: Callable[[np.ndarray], pa.Array], result_type: str
    ) -> Column:
        ship_library(SparkSession.active())
        n_features = len(self.features)

        def evaluate_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch_group in group_batches(batches):
                yield batch_fn(to_matrix(pa.concat_arrays(batch_group), n_features))

        # Mark the UDF nondeterministic, or Spark would inline it into every filter on the score and evaluate it twice.
        return arrow_udf(evaluate_trees, result_type).asNondeterministic()(
            feature_array(self.features, self.means)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        column_types = {
            "features": "array<string>",
            "means": "array<double>",
            "trees": f"array<struct<{TREE_COLUMNS}>>",
        }
        record = {field.name: getattr(self, field.name) for field in fields(self)}
        record["trees"] = [tree._asdict() for tree in self.trees]
        model_df = literal_table(
            spark,
            [list(record.values())],
            {name: column_types.get(name, "double") for name in record},
        )
        write_parquet(to_single_partition(model_df), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`."""
        record = spark.read.parquet(path).first().asDict()
        return cls(**{**record, "trees": to_trees(record["trees"])})
