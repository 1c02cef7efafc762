"""Per-account risk features from the entity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from riskloom.graph.components import group_linked_accounts
from riskloom.graph.links import (
    ACCOUNT,
    LINK_INPUTS,
    NODE_KEYS_ID_FIRST,
    get_account_fraud_status,
    build_entity_links,
)
from riskloom.graph.pagerank import compute_approx_pagerank
from riskloom.operators.joins import lookup
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.files import conform_to_schema
from riskloom.sources.schemas import PAYMENTS

GRAPH_FEATURES = (
    "graph_degree",
    "graph_neighbor_fraud_ratio",
    "graph_pagerank",
    "graph_community_fraud_ratio",
)


def find_account_components(links: DataFrame, fraud_status: DataFrame) -> DataFrame:
    """Return each linked account with `is_fraud` and `component_id`, the component's smallest account id."""
    linked_accounts = fraud_status.join(
        links.select("account_id").distinct(), "account_id"
    )
    grouped_accounts = linked_accounts.join(
        group_linked_accounts(links, NODE_KEYS_ID_FIRST), "account_id", "left"
    )
    return grouped_accounts.selectExpr(
        "account_id", "is_fraud", "coalesce(group_id, account_id) AS component_id"
    )


def compute_graph_features(payments: DataFrame) -> DataFrame:
    """Compute `GRAPH_FEATURES` for every account in the graph. Missing input columns produce no links.

    An account's neighbours are devices and counterparties, never accounts, so its neighbour fraud
    ratio is always 0. See `riskloom.graph.neighbours` for informative alternatives.
    """
    payments = conform_to_schema(
        payments, {name: PAYMENTS.columns[name] for name in LINK_INPUTS}
    )
    links = materialize(build_entity_links(payments))
    ranks, membership = run_concurrently(
        payments.sparkSession,
        lambda: compute_approx_pagerank(links),
        lambda: materialize(
            find_account_components(links, get_account_fraud_status(payments))
        ),
    )
    fraud_ratios = membership.groupBy("component_id").agg(
        avg("is_fraud").alias("graph_community_fraud_ratio")
    )
    account_ranks = ranks.filter(col("node_type") == ACCOUNT).selectExpr(
        "node_id AS account_id",
        "degree AS graph_degree",
        "0D AS graph_neighbor_fraud_ratio",
        "pagerank AS graph_pagerank",
    )
    communities = lookup(membership, fraud_ratios, ["component_id"], "inner")
    return account_ranks.join(communities, "account_id").select(
        "account_id", *GRAPH_FEATURES
    )


def with_graph_features(df: DataFrame, features: DataFrame) -> DataFrame:
    """Join the output of `compute_graph_features` on `account_id`, filling 0 for accounts not in the graph."""
    return lookup(df, features, ["account_id"]).fillna(0, list(GRAPH_FEATURES))
