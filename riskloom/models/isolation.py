"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are scored as anomalies."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from riskloom.models import kernels
from riskloom.models.ensemble import (
    TREE_COLUMNS,
    TreeEnsemble,
    to_matrix,
    to_trees,
    feature_array,
)
from riskloom.models.training import TrainingSummary
from riskloom.operators.joins import first_per_key
from riskloom.operators.sampling import hash_sample_filter, safe_stride
from riskloom.runtime import ship_library
from riskloom.settings import IsolationSettings


@dataclass(frozen=True, eq=False)
class IsolationForest(TreeEnsemble):
    """Isolation forest model. `usual_path_length` is the expected path length for the per-tree sample size."""

    usual_path_length: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        row_id: str,
        settings: IsolationSettings,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree in its own task, on a uniform sample of all rows.

        Sampling is based on hashes of `row_id`, so it is independent of the input partitioning.
        """
        ship_library(rows.sparkSession)
        summary = TrainingSummary.of(rows, features)
        sample_size = min(settings.rows_per_tree, summary.n_rows)
        depth = math.ceil(math.log2(max(sample_size, 2)))
        n_features = len(features)
        if not sample_size:
            return cls(list(features), summary.means, [kernels.BLANK_TREE], 1.0)

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_no = sample["tree_no"][0].as_py()
            matrix = to_matrix(sample["values"].combine_chunks(), n_features)
            tree = kernels.build_isolation_tree(
                matrix, depth, np.random.default_rng([seed, tree_no])
            )
            return pa.Table.from_pylist([{"tree_no": tree_no, **tree._asdict()}])

        candidates_df = _assign_rows_to_trees(
            rows, row_id, summary.n_rows, sample_size, settings.trees, seed
        )
        sampled_df = first_per_key(
            candidates_df.select(
                "tree_no",
                row_id,
                feature_array(features, summary.means).alias("values"),
            ),
            ["tree_no"],
            expr(f"xxhash64(tree_no, {row_id}, {seed})"),
            n=sample_size,
        )
        trees_df = sampled_df.groupBy("tree_no").applyInArrow(
            fit_tree, f"tree_no bigint, {TREE_COLUMNS}"
        )
        trees = to_trees(sorted(trees_df.collect(), key=lambda row: row.tree_no))
        return cls(
            list(features),
            summary.means,
            trees,
            kernels.expected_path_length(sample_size) or 1.0,
        )

    def score(self) -> Column:
        """Return the anomaly score in (0, 1], computed as 2 ** -(mean path length / expected path length)."""
        return F.pow(
            lit(2.0), -self.sum_of_trees() / (len(self.trees) * self.usual_path_length)
        )


def _assign_rows_to_trees(
    df: DataFrame, row_id: str, n_rows: int, sample_size: int, n_trees: int, seed: int
) -> DataFrame:
    """Sample candidate rows for each `tree_no`. Every row has the same probability of selection for every tree.

    A pool large enough for all trees is sampled first, so only the rows in that pool are exploded per tree.
    """
    pool_stride = safe_stride(n_rows, sample_size * n_trees)
    return (
        df.filter(hash_sample_filter(pool_stride, row_id, str(seed)))
        .withColumn("tree_no", explode(sequence(lit(0), lit(n_trees - 1))))
        .filter(
            hash_sample_filter(
                safe_stride(n_rows // pool_stride, sample_size),
                row_id,
                "tree_no",
                str(seed),
            )
        )
    )
