"""Connected components using only DataFrame operations, for nodes of any orderable type.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected components in MapReduce and beyond", 2014). The edge count never
grows, and even a long chain converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, materialize_measured, release


def find_equivalence_classes(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Edges with `src` == `dst` are ignored."""
    edges = materialize(
        edges.filter("src != dst").selectExpr(
            "greatest(src, dst) AS high", "least(src, dst) AS low"
        )
    )
    while True:
        nodes, metrics = materialize_measured(
            _find_min_neighbours(edges), misplaced=count_if("misplaced")
        )
        if not metrics["misplaced"]:
            return nodes.selectExpr("node", "lowest AS root")
        large_star_edges = materialize(_large_star(edges, nodes))
        stale_dfs = (edges, nodes, large_star_edges)
        edges = materialize(_small_star(large_star_edges))
        for df in stale_dfs:
            release(df)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find `lowest`, the minimum of each node and its neighbours. In a star, it equals `low` on all the node's edges."""
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), expr("min(low) != max(low) AS misplaced")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup(edges, nodes.selectExpr("node AS low", "lowest"), ["low"]).selectExpr(
        "high", "lowest AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour, which stays connected to the node."""
    joined = lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
