"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.score_summaries import summarise_scores, auc_from_summaries
from riskloom.plans.monitoring import approx_feature_drift, approx_score_auc
from riskloom.plans.network import (
    approx_entity_fanout,
    approx_linked_account_reach,
    counterparty_edge_sample,
)
from riskloom.plans.profiling import approx_peer_amount_quantiles
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    pairwise_auc,
    get_sample_data_dir,
    run_reference_sql,
    write_tables,
)


def _assert_close_counts(
    estimates, exact, p99_tolerance: tuple[float, int], max_tolerance: tuple[float, int]
):
    errors = (estimates - exact).abs()
    assert (
        errors <= np.maximum(p99_tolerance[0] * exact, p99_tolerance[1])
    ).mean() >= 0.99
    assert (errors <= np.maximum(max_tolerance[0] * exact, max_tolerance[1])).all()


def test_approx_drift_is_close_to_exact_psi(spark):
    data_dir = get_sample_data_dir("sf0.1")
    payments = run_reference_sql(data_dir, "account_payments").to_pandas()
    rows = approx_feature_drift(spark, data_dir).collect()
    assert len(rows) == 4
    for row in rows:
        train, holdout = (
            payments[row.feature][payments.split == split].dropna()
            for split in ("train", "holdout")
        )
        edges = np.unique(np.percentile(train, range(0, 101, 10)))
        histograms = (
            np.bincount(
                np.searchsorted(edges[1:], values[values.between(edges[0], edges[-1])]),
                minlength=len(edges),
            )
            for values in (train, holdout)
        )
        train_dist, holdout_dist = (
            counts / counts.sum() + 1e-6 for counts in histograms
        )
        exact_psi = (holdout_dist - train_dist) @ np.log(holdout_dist / train_dist)
        assert (row.n_train, row.n_holdout) == (len(train), len(holdout))
        assert abs(row.psi_estimate - exact_psi) <= 0.005 + 0.03 * exact_psi


def test_edge_sample_is_uniform_and_deterministic(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    edges = (
        run_duckdb_query(
            data_dir,
            "SELECT DISTINCT account_id, counterparty_account_id FROM payments",
        )
        .drop_null()
        .to_pandas()
    )
    sample_df = counterparty_edge_sample(spark, data_dir)
    sample = sample_df.toPandas()
    assert sorted(sample.sample_no) == list(range(1, 5001))
    assert set(sample.n_edges) == {len(edges)}
    assert len(sample.merge(edges).drop_duplicates(list(edges.columns))) == 5000
    for col in edges.columns:
        freq_diff = (
            edges[col]
            .value_counts(normalize=True)
            .sub(sample[col].value_counts(normalize=True), fill_value=0)
        )
        assert freq_diff.abs().max() < 0.03

    reversed_duplicates = (
        run_duckdb_query(data_dir, "FROM payments").to_pylist()[::-1] * 2
    )
    assert_same_rows(
        counterparty_edge_sample(
            spark, write_tables(tmp_path, payments=reversed_duplicates)
        ),
        sample_df,
    )


def test_approx_auc_stays_within_error_bound_for_tightly_clustered_scores(spark):
    df = spark.range(30_000).selectExpr(
        "'s' AS name",
        "id % 2 AS period",
        "int(id % 7 = 0) AS label",
        "0.5 + (rand(1) + label / 3) * 1e-12 AS score",
    )
    pdf = df.toPandas()
    last_period = (
        auc_from_summaries(summarise_scores(df, "name", "period"), "name", "period")
        .where("period = 1")
        .first()
    )
    assert last_period.cumulative_auc == pytest.approx(
        pairwise_auc(pdf.score, pdf.label), abs=0.0012
    )
