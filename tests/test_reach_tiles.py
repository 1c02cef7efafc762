"""Tests for reach estimation when almost every account links to a different set of hubs."""

from __future__ import annotations

import numpy as np

from riskloom.graph.neighbours import estimate_neighbour_counts
from tests.support import logged_tasks


def test_reach_avoids_shuffling_hub_unions_and_merges_partials_for_high_degree_account(
    spark, tmp_path
):
    status_df = spark.range(6_000).selectExpr(
        "id AS account_id", "int(id % 2) AS is_fraud"
    )
    hubs_sql = (
        "filter(sequence(0L, 23L), hub -> pmod(xxhash64(account_id, hub), 2) = 0)"
    )
    nodes_sql = f"CASE WHEN account_id = 0 THEN sequence(5000L, 5999L) WHEN account_id < 5000 THEN {hubs_sql}"
    node_id_sql = f"explode({nodes_sql} ELSE array(account_id) END) AS node_id"
    links_df = status_df.selectExpr("account_id", "'device' AS node_type", node_id_sql)
    with logged_tasks(spark, tmp_path) as stages:
        result_pdf = estimate_neighbour_counts(links_df, status_df).toPandas()
    hub_links_pdf = links_df.where("node_id < 24").toPandas()
    hub_masks = (
        (2**hub_links_pdf.node_id).groupby(hub_links_pdf.account_id).sum().to_numpy()
    )
    reach = result_pdf.sort_values("account_id").reach_estimate
    assert len(reach) == 6_000
    assert 950 <= reach.iloc[0] <= 1_050
    np.testing.assert_allclose(
        reach.iloc[1:5_000],
        [np.count_nonzero(hub_masks & mask) for mask in hub_masks],
        rtol=0.05,
    )
    assert set(reach.iloc[5_000:]) == {2}
    shuffle_bytes = (
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for tasks in stages.values()
        for task in tasks
    )
    assert max(shuffle_bytes) < 400_000
