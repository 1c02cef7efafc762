"""Tests for how much data a boosting pass sends to the driver."""

from __future__ import annotations

from contextlib import closing

import numpy as np
import pytest
from pyspark import SparkContext

from riskloom.models import boosting, kernels
from riskloom.runtime import ship_library
from riskloom.settings import BoostingSettings
from tests.support import logged_tasks


def test_task_histograms_are_merged_exactly_before_collect(spark, tmp_path):
    ship_library(spark)
    rng = np.random.default_rng(0)
    n_bins = [250] * 40
    root = np.zeros(1, np.intp)
    bins = rng.integers(250, size=(40, 2000), dtype=np.uint8)
    labels = rng.integers(2, size=2000, dtype=np.int8)
    block = kernels.update_log_odds(
        kernels.Block(bins, labels, rng.normal(size=2000), False), []
    )
    with logged_tasks(spark, tmp_path) as stages:
        total, _ = boosting._one_pass(
            spark.sparkContext.parallelize([block] * 8, 8),
            boosting._ROOT_ONLY_TREE,
            root,
            n_bins,
        )
    np.testing.assert_equal(
        total,
        8 * kernels.gradient_histograms(block, boosting._ROOT_ONLY_TREE, root, n_bins),
    )
    assert (
        0
        < sum(task["Result Size"] for tasks in stages.values() for task in tasks)
        < total.nbytes
    )


def test_tree_growth_collects_splits_instead_of_histograms(spark, tmp_path):
    ship_library(spark)
    rng = np.random.default_rng(0)
    n_bins = [250] * 40
    settings = BoostingSettings()
    bins = rng.integers(250, size=(40, 20_000), dtype=np.uint8)
    labels = (bins[:8].mean(axis=0) > 125).astype(np.int8)
    block = kernels.Block(bins, labels, rng.normal(size=20_000), False, tuple(n_bins))
    two_task_rdd, eight_task_rdd = (
        spark.sparkContext.parallelize([block] * 8, n_tasks) for n_tasks in (2, 8)
    )
    root_histogram, _ = boosting._one_pass(
        two_task_rdd, boosting._ROOT_ONLY_TREE, np.zeros(1, np.intp), n_bins
    )
    with logged_tasks(spark, tmp_path) as stages:
        tree = boosting._grown(eight_task_rdd, root_histogram, n_bins, settings)
    np.testing.assert_equal(
        tree, boosting._grown(two_task_rdd, root_histogram, n_bins, settings)
    )
    assert np.count_nonzero(tree.rows) == 64
    assert (
        0
        < sum(task["Result Size"] for tasks in stages.values() for task in tasks)
        < root_histogram.nbytes
    )


def test_storing_large_partitions_does_not_increase_task_count(spark, tmp_path):
    ship_library(spark)
    n_bins, n = [250] * 40, 30_000
    block = kernels.Block(
        np.zeros((40, n), np.uint8),
        np.zeros(n, np.int8),
        np.zeros(n),
        False,
        tuple(n_bins),
    )
    # Each task writes 44 MB, which exceeds the local file system's block size.
    blocks = spark.sparkContext.range(60, numSlices=2).map(lambda _: block)
    with closing(boosting._TrainingRows(spark, blocks, 60 * n)) as training_rows:
        before = training_rows.advance([], n_bins)
        training_rows.store()
        with logged_tasks(spark, tmp_path) as stages:
            after = training_rows.advance([], n_bins)
    np.testing.assert_equal(after, before)
    assert sum(map(len, stages.values())) == 2


def test_large_fit_result_size_is_independent_of_core_count(
    spark, tmp_path, monkeypatch
):
    features = [f"x{i}" for i in range(12)]
    df = spark.range(0, 200_000, 1, 2).selectExpr(
        "id", *(f"xxhash64(id, '{x}') & 127 AS {x}" for x in features)
    )
    df = df.selectExpr("*", f"int({' + '.join(features)} > 760) AS y")

    def fit_and_measure(cores: int) -> tuple[list[kernels.Tree], int]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with logged_tasks(spark, tmp_path / f"on-{cores}-cores") as stages:
            model = boosting.BoostedTrees.fit(
                df, features, "y", "id", BoostingSettings(max_trees=3), seed=1
            )
        return model.trees, sum(
            task["Result Size"] for tasks in stages.values() for task in tasks
        )

    (trees_3_cores, bytes_3_cores), (trees_8_cores, bytes_8_cores) = fit_and_measure(
        3
    ), fit_and_measure(8)
    np.testing.assert_equal(trees_3_cores, trees_8_cores)
    assert 0 < bytes_3_cores == pytest.approx(bytes_8_cores, rel=0.05)


def test_partition_count_grows_only_when_partitions_are_full(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    examples = spark.range(99).selectExpr(
        "id AS row_id", "0Y AS label", "false AS held_back"
    )

    def count_partitions(n_rows: int, n_features: int) -> int:
        df = examples.selectExpr("*", f"array_repeat(0F, {n_features}) AS `values`")
        bin_edges = [np.arange(255.0)] * n_features
        n_bins = [256] * n_features
        return boosting._build_binned_blocks(
            df, bin_edges, n_bins, 0.0, n_rows
        ).getNumPartitions()

    assert [
        count_partitions(n_rows, 20) for n_rows in (10**6, 10**7, 10**8, 10**9)
    ] == [12, 12, 12, 120]
    assert count_partitions(10**8, 200) == 84


def test_binned_blocks_reduce_shuffle_size_and_produce_same_trees(
    spark, tmp_path, monkeypatch
):
    features = [f"x{i}" for i in range(8)]
    df = spark.range(0, 90_000, 1, 3).selectExpr(
        "id", *(f"xxhash64(id, '{x}') / 1e18 AS {x}" for x in features)
    )
    # Use few bins so the shuffle that computes bin edges stays small and the training data shuffle is the largest.
    df, settings = df.selectExpr("*", "int(x0 * x1 > x2) AS y"), BoostingSettings(
        max_trees=2, max_bins=16
    )

    def fit_and_measure(run_name: str) -> tuple[list[kernels.Tree], int]:
        with logged_tasks(spark, tmp_path / run_name) as stages:
            model = boosting.BoostedTrees.fit(df, features, "y", "id", settings, seed=1)
        sizes = (
            [task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks]
            for tasks in stages.values()
        )
        return model.trees, max(map(sum, sizes))

    trees_from_rows, row_shuffle_bytes = fit_and_measure("rows")
    monkeypatch.setattr(boosting, "_ROWS_DEALT_IN_BLOCKS", 1)
    trees_from_blocks, block_shuffle_bytes = fit_and_measure("blocks")
    np.testing.assert_equal(trees_from_blocks, trees_from_rows)
    assert 0 < 3 * block_shuffle_bytes < row_shuffle_bytes
