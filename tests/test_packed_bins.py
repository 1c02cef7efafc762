"""Tests for packing multiple binned features into one byte and for partitioning the binned blocks."""

from __future__ import annotations

import numpy as np

from riskloom.models import boosting, kernels


def test_byte_packing_preserves_per_feature_splits_and_histograms():
    rng = np.random.default_rng(0)
    n_bins = (2, 256, 5, 1, 100, 12, 3, 2)
    n_rows = 30_000
    bins = np.array([rng.integers(n, size=n_rows) for n in n_bins], np.uint8)
    labels = rng.integers(2, size=n_rows, dtype=np.int8)
    block = kernels.Block(
        kernels.pack_bins(bins, n_bins), labels, np.zeros(n_rows), False, n_bins
    )
    tree = kernels.Tree(
        np.array([2, 0, 5]),
        np.array([1.0, 0.0, 6.0]),
        np.zeros(3),
        np.arange(4.0),
        np.zeros(4),
    )
    leaf_by_row = kernels.predict_leaves(tree, bins)
    leaves = np.array([3, 0])
    assert len(block.bins) == 4
    np.testing.assert_equal(
        kernels.update_log_odds(block, [tree]).log_odds, leaf_by_row
    )

    def compute_histograms(row_mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(feature_bins[row_mask], weights[row_mask], n)
                for feature_bins, n in zip(bins, n_bins)
            ]
        )

    histogram_weights = (0.5 - labels, np.full(n_rows, 0.25), np.ones(n_rows))
    expected = np.array(
        [
            [compute_histograms(leaf_by_row == leaf, weights) for leaf in leaves]
            for weights in histogram_weights
        ]
    )
    np.testing.assert_equal(
        kernels.gradient_histograms(block, tree, leaves, n_bins), expected
    )
    filtered_blocks = list(
        kernels.filter_blocks_by_leaves(
            [block._replace(held_back=True), *[block] * 4], tree, leaves
        )
    )
    assert len(filtered_blocks) == 2
    total = sum(
        kernels.gradient_histograms(filtered_block, tree, leaves, n_bins)
        for filtered_block in filtered_blocks
    )
    np.testing.assert_equal(total, 4 * expected)


def test_partition_count_rounds_up_to_multiple_of_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    examples_df = spark.range(99).selectExpr(
        "id AS row_id", "array(0F) AS `values`", "0Y AS label", "false AS held_back"
    )
    blocks = boosting._build_binned_blocks(
        examples_df,
        [np.empty(0)],
        [1],
        0.0,
        (parallelism + 1) * boosting._MAX_ROWS_PER_TASK,
    )
    assert blocks.getNumPartitions() == 2 * parallelism
