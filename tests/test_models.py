"""Tests of the models against their mathematical definitions, using synthetic data from a known distribution."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations, count
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, signum

from riskloom.models import boosting, kernels
from riskloom.models.binning import compute_bin_edges
from riskloom.models.boosting import BoostedTrees
from riskloom.models.isolation import IsolationForest
from riskloom.models.logistic import LogisticModel
from riskloom.settings import BoostingSettings, IsolationSettings, LogisticSettings
from tests.support import pairwise_auc

FEATURES = ["linear", "left", "right", "noise", "constant"]
BOOSTING = BoostingSettings(max_trees=25, max_depth=4, learning_rate=0.2)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate data whose log-odds depend linearly on one feature and on two others only through their interaction."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(8000, 4)), columns=FEATURES[:4]).assign(
        constant=0.0, id=range(8000)
    )
    log_odds = pdf.linear + 3 * (pdf.left > 0) * np.sign(pdf.right) - 2.5
    pdf["y"] = (rng.random(8000) < 1 / (1 + np.exp(-log_odds))).astype(int)
    return (
        spark.createDataFrame(pdf)
        .withColumn("linear", expr("IF(id % 50 = 0, NULL, 100 * linear)"))
        .withColumn("y", expr("IF(id % 37 = 0, NULL, y)"))
        .cache()
    )


@pytest.fixture(scope="module")
def training(rows):
    return rows.where("id < 6000")


@pytest.fixture(scope="module")
def logistic(training):
    return LogisticModel.fit(training, FEATURES, "y", LogisticSettings(c=0.01))


@pytest.fixture(scope="module")
def boosted(training):
    return BoostedTrees.fit(training, FEATURES, "y", "id", BOOSTING, seed=1)


@pytest.fixture(scope="module")
def forest(training):
    return IsolationForest.fit(
        training, FEATURES, "id", IsolationSettings(trees=40), seed=1
    )


def _score_to_pandas(rows, model) -> pd.DataFrame:
    return rows.withColumn("score", model.score()).orderBy("id").toPandas()


@pytest.mark.parametrize(
    "newton_steps, log_odds_error", [(30, 1e-7), (1, 0.01)], ids=["newton", "fallback"]
)
def test_logistic_fit_minimises_balanced_penalised_loss(
    monkeypatch, training, newton_steps, log_odds_error
):
    monkeypatch.setattr("riskloom.models.logistic._MAX_NEWTON_STEPS", newton_steps)
    model = LogisticModel.fit(training, FEATURES, "y", LogisticSettings(c=0.01))
    pdf = _score_to_pandas(training, model).dropna(subset="y")
    inputs = pdf[FEATURES].fillna(pdf[FEATURES].mean()).assign(intercept=1.0).to_numpy()
    weights = len(pdf) / (2 * pdf.groupby("y").y.transform("size").to_numpy())
    penalty = np.array([1 / 0.01] * len(FEATURES) + [0.0])
    gradient = inputs.T @ (weights * (pdf.score - pdf.y)) + penalty * [
        *model.coefficients,
        0.0,
    ]
    hessian = inputs.T * (
        weights * pdf.score * (1 - pdf.score)
    ).to_numpy() @ inputs + np.diag(penalty)
    assert np.abs(inputs @ np.linalg.solve(hessian, gradient)).max() < log_odds_error
    assert pdf.groupby("y").score.mean().sum() == pytest.approx(1, abs=0.001)
    assert model.coefficients[-1] == 0


def test_boosting_learns_interaction_that_linear_model_misses(rows, logistic, boosted):
    def compute_holdout_auc(model):
        pdf = _score_to_pandas(rows.where("id >= 6000 AND y IS NOT NULL"), model)
        return pairwise_auc(pdf.score, pdf.y)

    assert compute_holdout_auc(boosted) > max(
        0.88, compute_holdout_auc(logistic) + 0.02
    )
    importances = dict(zip(FEATURES, boosted.importances()))
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["constant"] == 0
    assert importances["noise"] < min(
        importances["linear"], importances["left"], importances["right"]
    )


def test_leaf_values_equal_newton_step_on_full_training_set(training):
    settings = BoostingSettings(max_trees=12, max_depth=3, held_back_percent=0)
    model = BoostedTrees.fit(training, FEATURES, "y", "id", settings, seed=1)
    pdf = training.where("y IS NOT NULL").toPandas()
    matrix = (
        pdf[FEATURES]
        .fillna(dict(zip(FEATURES, model.means)))
        .to_numpy(np.float32)
        .T.copy()
    )
    log_odds = np.full(len(pdf), model.prior_log_odds)
    assert len(model.trees) == 12
    for tree in model.trees:
        leaves = kernels.predict_leaves(tree, matrix)
        probability = 1 / (1 + np.exp(-log_odds))
        gradient = np.bincount(leaves, probability - pdf.y, 8)
        hessian = (
            np.bincount(leaves, probability * (1 - probability), 8)
            + settings.l2_penalty
        )
        assert list(tree.rows) == list(np.bincount(leaves, minlength=8))
        assert tree.rows[tree.rows > 0].min() >= settings.min_leaf_rows
        assert tree.value == pytest.approx(
            -settings.learning_rate * gradient / hessian, abs=1e-6
        )
        log_odds += tree.value[leaves]
    assert model.base_log_odds() == pytest.approx(log_odds.mean())


def test_every_split_maximises_gain_on_current_gradients(training):
    features = FEATURES[1:4]
    settings = BoostingSettings(0.5, max_depth=3, max_trees=5, held_back_percent=0)
    rounded_df = training.where("y IS NOT NULL").withColumns(
        {name: F.round(name, 1) for name in features}
    )
    model = BoostedTrees.fit(rounded_df, features, "y", "id", settings, seed=1)
    pdf = rounded_df.toPandas()
    matrix, log_odds = pdf[features].to_numpy(np.float32).T.copy(), np.full(
        len(pdf), model.prior_log_odds
    )

    def compute_gain(node_mask, right_mask):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient = probability - pdf.y.to_numpy()
        hessian = probability * (1 - probability)
        masks = [node_mask & ~right_mask, node_mask & right_mask, node_mask]
        left, right, parent = (
            gradient[mask].sum() ** 2 / (hessian[mask].sum() + settings.l2_penalty)
            for mask in masks
        )
        return (
            left + right - parent
            if min(mask.sum() for mask in masks) >= settings.min_leaf_rows
            else 0
        )

    for tree in model.trees:
        node_masks = [np.ones(len(pdf), bool)]
        for node, (feature, threshold) in enumerate(zip(tree.feature, tree.threshold)):
            best_gain = max(
                compute_gain(node_masks[node], feature_values > value)
                for feature_values in matrix
                for value in np.unique(feature_values)
            )
            right_mask = matrix[feature] > threshold
            assert compute_gain(node_masks[node], right_mask) == pytest.approx(
                best_gain, abs=1e-4
            )
            node_masks += [
                node_masks[node] & ~right_mask,
                node_masks[node] & right_mask,
            ]
        log_odds += tree.value[kernels.predict_leaves(tree, matrix)]


def test_bin_edges_separate_rare_values_and_match_exact_quantiles_on_large_input(spark):
    values_expr = "array(IF(id < 3, id + 1, 0), IF(id < 254, id + 1, 0), id DIV 100)"
    examples_df = spark.range(510_000).selectExpr(
        f"CAST({values_expr} AS ARRAY<FLOAT>) AS `values`"
    )
    rare_edges, at_limit_edges, uniform_edges = compute_bin_edges(
        examples_df, 3, 510_000, BoostingSettings().max_bins
    )
    assert list(rare_edges) == [0, 1, 2]
    assert list(at_limit_edges) == list(range(254))
    assert list(uniform_edges) == list(range(19, 5099, 20))


def test_bin_edges_match_sort_based_reference_across_signs_and_magnitudes(spark):
    rng, n = np.random.default_rng(0), 5_000
    wide_range = rng.normal(size=n) * 10.0 ** rng.integers(-40, 38, n)
    narrow_range = 1 + rng.integers(300, size=n) * 2.0**-23
    matrix = np.array(
        [wide_range, -narrow_range, rng.normal(size=n).round()], np.float32
    )
    examples_df = spark.createDataFrame(zip(matrix.T.tolist()), "`values` array<float>")
    for edges, sorted_values in zip(
        compute_bin_edges(examples_df, 3, n, 16), np.sort(matrix)
    ):
        upper_bounds = np.unique(
            sorted_values
            if len(np.unique(sorted_values)) <= 16
            else sorted_values[-(-np.arange(1, 17) * n // 16) - 1]
        )
        assert edges.tolist() == upper_bounds[:-1].tolist()


def test_boosting_stops_early_when_validation_loss_stops_improving(training):
    model = BoostedTrees.fit(
        training, ["noise"], "y", "id", BoostingSettings(patience=3), seed=1
    )
    assert len(model.trees) < 30


def test_tree_fits_are_independent_of_row_order(rows, training, boosted, forest):
    shuffled_df = training.repartition(5, "noise")
    refit_model = BoostedTrees.fit(shuffled_df, FEATURES, "y", "id", BOOSTING, seed=1)
    assert _score_to_pandas(rows, refit_model).score.equals(
        _score_to_pandas(rows, boosted).score
    )
    refit_model = IsolationForest.fit(
        shuffled_df, FEATURES, "id", IsolationSettings(trees=40), seed=1
    )
    assert _score_to_pandas(rows, refit_model).score.equals(
        _score_to_pandas(rows, forest).score
    )


def test_multi_stage_histogram_aggregation_gives_same_trees(
    monkeypatch, training, boosted
):
    monkeypatch.setattr(boosting, "_MAX_ROWS_PER_TASK", 600)
    monkeypatch.setattr(boosting, "_FAN_IN", 3)
    multi_stage_model = BoostedTrees.fit(
        training, FEATURES, "y", "id", replace(BOOSTING, max_trees=2), seed=1
    )
    np.testing.assert_equal(multi_stage_model.trees, boosted.trees[:2])


def test_boosting_recomputes_evicted_blocks(monkeypatch, rows, training, boosted):
    original_advance = boosting._advanced
    call_counter = count()

    def evict_cache_then_advance(blocks, trees):
        if next(call_counter) == 20:
            blocks.unpersist(blocking=True)
        return original_advance(blocks, trees)

    monkeypatch.setattr(boosting, "_advanced", evict_cache_then_advance)
    refit_model = BoostedTrees.fit(training, FEATURES, "y", "id", BOOSTING, seed=1)
    assert next(call_counter) > 20
    assert _score_to_pandas(rows, refit_model).score.equals(
        _score_to_pandas(rows, boosted).score
    )


def test_resumed_fit_matches_uninterrupted_fit_and_new_settings_ignore_checkpoint(
    monkeypatch, training, boosted, tmp_path
):
    original_grow = boosting._grown
    call_counter = count()

    def interrupt_on_23rd_call(*args):
        if next(call_counter) == 22:
            raise InterruptedError
        return original_grow(*args)

    monkeypatch.setattr(boosting, "_grown", interrupt_on_23rd_call)
    with pytest.raises(InterruptedError):
        BoostedTrees.fit(training, FEATURES, "y", "id", BOOSTING, 1, str(tmp_path))
    monkeypatch.setattr(boosting, "_ROWS_WORTH_CACHING", 1)
    resumed_model = BoostedTrees.fit(
        training.repartition(3), FEATURES, "y", "id", BOOSTING, 1, str(tmp_path)
    )
    assert next(call_counter) == 23 + 5
    np.testing.assert_equal(resumed_model.trees, boosted.trees)
    new_model = BoostedTrees.fit(
        training, FEATURES, "y", "id", BoostingSettings(max_trees=2), 1, str(tmp_path)
    )
    assert len(new_model.trees) == 2


def test_boosting_skips_data_pass_for_levels_with_no_splittable_nodes(
    monkeypatch, training
):
    original_one_pass = boosting._one_pass
    call_counter = count()
    monkeypatch.setattr(
        boosting,
        "_one_pass",
        lambda *args: (next(call_counter), original_one_pass(*args))[1],
    )
    signs_df = training.withColumn("right", signum("right"))
    model = BoostedTrees.fit(
        signs_df, ["right"], "y", "id", BoostingSettings(max_trees=3), seed=1
    )
    assert ([tree.depth for tree in model.trees], next(call_counter)) == (
        [6, 6, 6],
        3 * 2,
    )


@pytest.mark.parametrize("kind", ["logistic", "boosted", "forest"])
def test_save_load_round_trip_preserves_scores(request, spark, rows, tmp_path, kind):
    model = request.getfixturevalue(kind)
    model.save(spark, str(tmp_path))
    scores = _score_to_pandas(rows, type(model).load(spark, str(tmp_path))).score
    assert scores.equals(_score_to_pandas(rows, model).score)
    assert scores.between(0, 1).all()


def test_isolation_forest_detects_injected_outliers(training, forest):
    outliers_df = training.limit(50).selectExpr(
        "id", *(f"{name} + 900 AS {name}" for name in FEATURES)
    )
    assert {(tree.rows.sum(), tree.depth) for tree in forest.trees} == {(256, 8)}
    assert _score_to_pandas(outliers_df, forest).score.min() > _score_to_pandas(
        training, forest
    ).score.quantile(0.99)


def test_models_handle_small_single_class_dataset(training):
    small_df = training.where("y = 0 AND id < 6")
    for model in (
        LogisticModel.fit(small_df, FEATURES, "y", LogisticSettings()),
        BoostedTrees.fit(small_df, FEATURES, "y", "id", BOOSTING, seed=1),
        IsolationForest.fit(
            small_df, FEATURES, "id", IsolationSettings(trees=3), seed=1
        ),
    ):
        assert _score_to_pandas(small_df, model).score.between(0, 1).all()


def test_tree_shapley_values_match_brute_force_sum_over_coalitions(boosted):
    matrix = np.random.default_rng(1).normal(size=(len(FEATURES), 6)) * [
        [100],
        [1],
        [1],
        [1],
        [0],
    ]
    n = len(FEATURES)

    def compute_expected_value(tree, row, coalition, node=0):
        """Return the expected leaf value given the features in `coalition`, and the node's training row count."""
        if node >= len(tree.feature):
            return (
                tree.value[node - len(tree.feature)],
                tree.rows[node - len(tree.feature)],
            )
        (left, n_left), (right, n_right) = (
            compute_expected_value(tree, row, coalition, 2 * node + offset)
            for offset in (1, 2)
        )
        if tree.feature[node] in coalition:
            return (
                right if row[tree.feature[node]] > tree.threshold[node] else left
            ), n_left + n_right
        return (left * n_left + right * n_right) / max(
            n_left + n_right, 1
        ), n_left + n_right

    def compute_shapley_value(tree, row, feature):
        other_features = [other for other in range(n) if other != feature]
        return sum(
            (
                compute_expected_value(tree, row, {*coalition, feature})[0]
                - compute_expected_value(tree, row, coalition)[0]
            )
            / (n * comb(n - 1, size))
            for size in range(n)
            for coalition in combinations(other_features, size)
        )

    for tree in boosted.trees[::6]:
        expected = [
            [compute_shapley_value(tree, row, feature) for row in matrix.T]
            for feature in range(n)
        ]
        np.testing.assert_allclose(
            kernels.shapley_values(tree, matrix), expected, atol=1e-12
        )
