"""Tests for the shuffle volume of community detection sweeps."""

from __future__ import annotations

from itertools import combinations

from riskloom.graph import communities
from riskloom.operators.ordering import SLICE_ROWS_CONF
from tests.support import logged_tasks, spark_conf


def test_sweep_shuffles_edges_once_even_with_hub_node(monkeypatch, spark, tmp_path):
    original_assess = communities._assessed
    shuffle_record_counts = []

    def assess_and_measure(*args):
        with logged_tasks(
            spark, tmp_path / f"sweep-{len(shuffle_record_counts)}"
        ) as stages:
            partition = original_assess(*args)
        write_metrics = (
            task["Shuffle Write Metrics"] for tasks in stages.values() for task in tasks
        )
        shuffle_record_counts.append(
            sum(metrics["Shuffle Records Written"] for metrics in write_metrics)
        )
        return partition

    monkeypatch.setattr(communities, "_assessed", assess_and_measure)
    cliques = [range(60), range(60, 120)]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)] + [
        (999, n, 1) for n in range(120)
    ]
    with spark_conf(
        spark, {SLICE_ROWS_CONF: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")
        membership = dict(communities.detect_communities(edges_df).collect())
    assert [{membership[node] for node in clique} for clique in cliques] == [
        {membership[0]},
        {membership[60]},
    ]
    assert membership[0] != membership[60]
    assert shuffle_record_counts[1] < 1.3 * 2 * len(edges)
