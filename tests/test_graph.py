"""Tests for graph algorithms against dense linear algebra, brute force and graphs with known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from riskloom.functions.time import DAY
from riskloom.graph.communities import detect_communities
from riskloom.graph.components import connected_components
from riskloom.graph.features import (
    GRAPH_FEATURES,
    compute_graph_features,
    with_graph_features,
)
from riskloom.graph.flows import find_pass_through_transfers
from riskloom.graph.neighbours import linked_accounts
from riskloom.graph.pagerank import compute_approx_pagerank
from riskloom.plans.network import (
    entity_pagerank_converged,
    network_community_detection,
)
from tests.support import get_sample_data_dir, run_reference_sql

LINKS_SCHEMA = (
    "account_id long, device_id long, counterparty_account_id long, label_fraud int"
)


def test_graph_feature_values_for_three_accounts(spark):
    rows = [
        (1, 100, 2, 1),
        (1, 100, 3, 1),
        (2, 100, 1, 0),
        (2, 101, 3, 0),
        (3, 102, 1, 0),
    ]
    features = (
        compute_graph_features(spark.createDataFrame(rows, LINKS_SCHEMA))
        .orderBy("account_id")
        .toPandas()
    )
    assert list(features.graph_degree) == [3, 4, 2]
    assert list(features.graph_neighbor_fraud_ratio) == [0, 0, 0]
    assert list(features.graph_community_fraud_ratio) == pytest.approx([1 / 3] * 3)
    assert (
        0
        < features.graph_pagerank[2]
        < features.graph_pagerank[0]
        < features.graph_pagerank[1]
    )


@pytest.mark.parametrize("absent", ["device_id", "label_fraud"])
def test_features_are_zero_when_required_column_is_missing(spark, absent):
    payments = spark.createDataFrame([(1, 100, 2, 1)], LINKS_SCHEMA).drop(absent)
    row = with_graph_features(payments, compute_graph_features(payments)).first()
    assert [row[name] for name in GRAPH_FEATURES] == [0, 0, 0, 0]


def test_pagerank_is_zero_when_not_converged(spark):
    star_edges = [(1, "device", 1), (1, "device", 2)]
    links = spark.createDataFrame(
        star_edges, "account_id long, node_type string, node_id long"
    )
    assert {
        row.pagerank
        for row in compute_approx_pagerank(links, max_iterations=2).collect()
    } == {0.0}


@pytest.mark.parametrize("few_edges", [0, 20, 10_000])
def test_connected_components_of_long_chains_and_star(spark, few_edges):
    ids = random.Random(2).sample(range(-(2**62), 2**62 - 1), 700)
    groups = [ids[:400], ids[400:402], ids[402:500], ids[500:]]
    edges = [pair for chain in groups[:3] for pair in pairwise(chain)] + [
        (ids[500], leaf) for leaf in groups[3]
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long").repartition(6), few_edges
    )
    assert dict(components_df.collect()) == {
        node: min(group) for group in groups for node in group
    }


@pytest.mark.parametrize("few_devices", [0, 1, 3, 8])
def test_linked_accounts_match_brute_force(spark, few_devices):
    rng = random.Random(4)
    devices = {
        account: {int(rng.paretovariate(0.3)) % 90 for _ in range(rng.randrange(7))}
        for account in range(150)
    }
    devices[0] = set(range(90))
    account_device_pairs = [
        (account, device)
        for account, device_ids in devices.items()
        for device in device_ids
    ]
    fraud_labels = [(account, int(account % 5 == 0)) for account in devices]
    actual_rows = linked_accounts(
        spark.createDataFrame(account_device_pairs, "account_id long, device_id long"),
        spark.createDataFrame(fraud_labels, "account_id long, is_fraud int"),
        few_devices,
    ).collect()
    assert len(actual_rows) == len(devices)
    for account, n_linked, n_linked_fraud in actual_rows:
        linked = [
            other
            for other in devices
            if other != account and devices[other] & devices[account]
        ]
        assert (n_linked, n_linked_fraud) == (
            len(linked),
            sum(other % 5 == 0 for other in linked),
        )


def _assert_pass_through_matches_brute_force(spark, transfers, min_percent):
    df = spark.createDataFrame(
        transfers, "transaction_id long, payer long, payee long, at long, cents long"
    )
    expected = {
        txn_id
        for txn_id, payer, payee, at, cents in transfers
        for _, onward_payer, onward_payee, onward_at, onward_cents in transfers
        if onward_payer == payee
        and onward_payee != payer
        and at < onward_at <= at + DAY
        if min_percent * cents <= 100 * onward_cents <= 100 * cents
    }
    assert 100 < len(expected) < len(transfers) - 100
    assert sorted(
        row.transaction_id
        for row in find_pass_through_transfers(df, min_percent).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("min_percent", [80, 33])
def test_pass_through_matches_brute_force(spark, min_percent):
    rng = random.Random(min_percent)
    transfers = [
        (
            txn_id,
            *rng.sample(range(3), 2),
            rng.randint(-80, 80) * DAY // 4 + rng.choice([0, 1]),
            rng.randint(1, 40),
        )
        for txn_id in range(1200)
    ]
    _assert_pass_through_matches_brute_force(spark, transfers, min_percent)


def test_pass_through_handles_burst_of_reciprocal_transfers_with_similar_amounts(
    strained,
):
    rng = random.Random(6)
    account_pairs = [(0, 1), (1, 0)] * 40 + [(1, 2), (2, 1)]
    transfers = [
        (
            txn_id,
            *rng.choice(account_pairs),
            rng.randrange(2 * DAY),
            rng.randint(900, 1200),
        )
        for txn_id in range(1200)
    ]
    _assert_pass_through_matches_brute_force(strained, transfers, 80)


def test_detects_planted_communities_despite_hub_node(spark):
    cliques = [range(start, start + 8) for start in range(0, 80, 8)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(a[0], b[1], 1) for a, b in pairwise(cliques)] + [
        (999, node, 1) for node in range(80)
    ]
    members = defaultdict(list)
    communities_df = detect_communities(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    for node, community in sorted(communities_df.collect()):
        if node != 999:
            members[community].append(node)
    assert sorted(members.values()) == [list(clique) for clique in cliques]


def _build_weighted_graph(data_dir: str) -> dict[tuple, Counter]:
    """Build an adjacency map with the same edge weights that community detection uses."""
    graph = defaultdict(Counter)
    for edge in sorted(
        run_reference_sql(data_dir, "link_edge_export").to_pylist(), key=repr
    ):
        src, dst = (
            (edge[f"{endpoint}_entity_type"], edge[f"{endpoint}_entity_id"])
            for endpoint in ("src", "dst")
        )
        graph[src][dst] += edge["weight"].bit_length()
        graph[dst][src] += edge["weight"].bit_length()
    return graph


def _contract_graph(graph: dict, membership: dict) -> dict:
    contracted = defaultdict(Counter)
    for node, neighbours in graph.items():
        for neighbour, weight in neighbours.items():
            contracted[membership[node]][membership[neighbour]] += weight
    return contracted


def _compute_modularity(community_graph: dict) -> float:
    total = sum(neighbours.total() for neighbours in community_graph.values())
    return sum(
        weights[node] / total - (weights.total() / total) ** 2
        for node, weights in community_graph.items()
    )


def _serial_louvain(graph: dict) -> dict:
    """Run serial Louvain: move nodes until modularity stops improving, contract the graph and repeat."""
    strength = {node: neighbours.total() for node, neighbours in graph.items()}
    membership = dict(zip(graph, graph))
    volumes = dict(strength)
    total = sum(strength.values())
    changed = True
    while changed:
        changed = False
        for node, neighbours in graph.items():
            old_community = membership[node]
            weights = defaultdict(int, {old_community: -neighbours[node]})
            for neighbour, weight in neighbours.items():
                weights[membership[neighbour]] += weight
            volumes[old_community] -= strength[node]
            membership[node] = max(
                weights, key=lambda c: weights[c] * total - strength[node] * volumes[c]
            )
            volumes[membership[node]] += strength[node]
            changed |= membership[node] != old_community
    contracted = _contract_graph(graph, membership)
    return contracted if len(contracted) == len(graph) else _serial_louvain(contracted)


def test_modularity_is_close_to_serial_louvain_and_never_decreases(spark, caplog):
    data_dir = get_sample_data_dir("sf0.1")
    with caplog.at_level("INFO", "riskloom.graph.communities"):
        nodes = network_community_detection(spark, data_dir).collect()
    membership = {(row.node_type, row.node_id): row.community_id for row in nodes}
    graph = _build_weighted_graph(data_dir)
    sizes = Counter(membership.values())
    modularity_history = [
        record.args[0]
        for record in caplog.records
        if record.name == "riskloom.graph.communities"
    ]

    assert len(nodes) == len(graph)
    assert modularity_history == sorted(modularity_history)
    assert modularity_history[-1] == pytest.approx(
        _compute_modularity(_contract_graph(graph, membership))
    )
    assert modularity_history[-1] > 0.95 * _compute_modularity(_serial_louvain(graph))
    assert max(sizes.values()) < len(nodes) / 4
    assert all(row.n_nodes == sizes[row.community_id] for row in nodes)
    assert {row.fraud_rich for row in nodes} == {True, False}


def test_empty_graph_has_no_communities(spark):
    assert detect_communities(
        spark.createDataFrame([], "src long, dst long, weight long")
    ).isEmpty()
