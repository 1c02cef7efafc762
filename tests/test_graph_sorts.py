"""Tests for sort key order in graph feature joins when the node table is too large to broadcast."""

from __future__ import annotations

import re

from riskloom.graph import components, pagerank
from riskloom.graph.features import compute_graph_features
from riskloom.runtime import materialize_measured
from tests.support import spark_conf


def test_node_joins_sort_by_id_before_type(spark, monkeypatch, capsys):
    def explain_and_materialize(df, **metrics):
        df.explain()
        return materialize_measured(df, **metrics)

    for module in (components, pagerank):
        monkeypatch.setattr(module, "materialize_measured", explain_and_materialize)
    # Device 0 and counterparty 0 are different nodes, so the two account pairs form separate components.
    payments = spark.range(4).selectExpr(
        "id AS account_id",
        "id % 2 AS device_id",
        "1 - id % 2 AS counterparty_account_id",
        "int(id = 0) AS label_fraud",
    )
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        ratios = dict(
            compute_graph_features(payments)
            .select("account_id", "graph_community_fraud_ratio")
            .collect()
        )
    assert set(re.findall(r"Sort \[(node_[a-z]+)", capsys.readouterr().out)) == {
        "node_id"
    }
    assert ratios == {0: 0.5, 1: 0.0, 2: 0.5, 3: 0.0}
