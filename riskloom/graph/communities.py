"""Community detection on weighted graphs using a parallel variant of the Louvain method.

See Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks",
2008. Nodes move to the neighbouring community with the highest modularity gain; each community is
then aggregated into one node and the process repeats. Modularity subtracts the weight a hub would
receive by chance, which prevents billers and kiosks from merging the whole graph into one community.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from riskloom.operators.joins import lookup
from riskloom.operators.ordering import choose_num_partitions, get_slice_rows
from riskloom.operators.reshape import union_all
from riskloom.runtime import materialize, materialize_measured, release

logger = logging.getLogger(__name__)

TOLERANCE = 0.002

# Maps nodes with their `community` and its `total` strength to their edge `weight` per candidate community (`option`).
_CandidateMovesFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _CommunityState:
    """Materialized `nodes` with their current `community` and proposed target community (`better`).

    `promise` is the estimated modularity gain of the proposed moves, assuming they are independent.
    """

    nodes: DataFrame
    modularity: float
    promise: float


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Assign a `community` to each `node`, given undirected edges `src`, `dst` with an integer `weight`.

    There is no iteration limit: sweeps, and then levels, repeat until the modularity gain falls below
    `tolerance`. A higher `resolution` gives smaller communities. The result is deterministic for a
    given set of edges.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    links = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    membership, to_release = None, []
    while True:
        merged_links = links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        graph, metrics = materialize_measured(merged_links, total=F.sum("weight"))
        for df in to_release:
            release(df)
        communities, gain = _run_local_moves(
            graph, metrics["total"] or 1, resolution, tolerance
        )
        to_release = (
            [graph, communities]
            if membership is None
            else [graph, communities, membership]
        )
        membership = (
            communities
            if membership is None
            else _map_to_communities(membership, "community", communities)
        )
        membership = materialize(membership.select("node", "community"))
        if gain < tolerance:
            return membership
        links = _map_to_communities(
            _map_to_communities(graph, "src", communities), "dst", communities
        )


def cohesion(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return the fraction of each community's edge weight that is internal to it."""
    return (
        _map_to_communities(
            _map_to_communities(edges, "src", membership), "dst", membership
        )
        .selectExpr(
            "explode(array(src, dst)) AS community",
            "weight",
            "IF(src = dst, weight, 0) AS inside",
        )
        .groupBy("community")
        .agg(expr("sum(inside) / sum(weight) AS cohesion"))
    )


def _map_to_communities(
    rows: DataFrame, column: str, communities: DataFrame
) -> DataFrame:
    mapping = communities.selectExpr(f"node AS {column}", "community AS _community")
    return (
        rows.join(mapping, column)
        .withColumn(column, col("_community"))
        .select(*rows.columns)
    )


def _run_local_moves(
    graph: DataFrame, total: int, resolution: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase for one level and return the community assignments and modularity gain.

    Nodes move simultaneously, so their gains may cancel out. A sweep that does not improve modularity
    is rolled back, and the fraction of nodes that move in later sweeps is halved.
    """
    nodes, metrics = materialize_measured(
        graph.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("strength"),
            expr("sum(IF(src = dst, weight, 0)) AS loops"),
            F.count("*").alias("degree"),
        ),
        links=zeroifnull(F.sum("degree")),
        hubs=count_if(_shard_count(graph.sparkSession) > 1),
    )
    with _partition_links(
        graph, nodes, metrics["links"], bool(metrics["hubs"])
    ) as get_candidates:
        initial = current = _assessed(
            get_candidates,
            nodes.withColumn("community", col("node")),
            total,
            resolution,
        )
        sweep_counter, stride, gain = count(), 1, tolerance
        while gain >= tolerance and current.promise / stride >= tolerance:
            new_community = expr(
                f"IF(pmod(xxhash64(node, {next(sweep_counter)}), {stride}) = 0, better, community)"
            )
            trial = _assessed(
                get_candidates,
                current.nodes.withColumn("community", new_community),
                total,
                resolution,
            )
            if trial.modularity > current.modularity:
                gain, current, trial = (
                    trial.modularity - current.modularity,
                    trial,
                    current,
                )
                logger.info("Modularity rose to %f", current.modularity)
            else:
                stride *= 2
            release(trial.nodes)
    release(nodes)
    return current.nodes, current.modularity - initial.modularity


def _shard_count(spark: SparkSession) -> Column:
    """Return the number of shards for a node's links, using `strength` as an upper bound on its degree."""
    return expr(f"abs(strength) DIV {get_slice_rows(spark)} + 1")


@contextmanager
def _partition_links(
    graph: DataFrame, nodes: DataFrame, n_links: int, has_hubs: bool
) -> Iterator[_CandidateMovesFn]:
    """Pre-partition the links by destination so that each sweep shuffles them only once, by source.

    Hub links are sharded on both endpoints to avoid skew. Yields a function that returns candidate
    moves, with `community` and `loops` set only on the row for a node's current community.
    """
    n_shards = _shard_count(graph.sparkSession)
    n_partitions = choose_num_partitions(graph.sparkSession, n_links)
    links = lookup(
        graph.filter("src != dst"),
        nodes.selectExpr("node AS src", "strength"),
        ["src"],
        "inner",
    )
    hubs = nodes.select(col("node").alias("dst"), n_shards.alias("n_shards")).filter(
        "n_shards > 1"
    )
    if has_hubs:
        links = lookup(links, hubs := materialize(hubs), ["dst"])
    shard = (
        f"pmod(xxhash64(src), {'coalesce(n_shards, 1)' if has_hubs else 1}) AS shard"
    )
    links = links.selectExpr("src AS node", "strength", "weight", "dst", shard)
    links = (
        links.repartition(n_partitions, "dst", "shard")
        .sortWithinPartitions("dst", "shard")
        .persist()
    )
    group_keys = ["node", "strength", "option", "total"]

    def get_candidates(membership: DataFrame) -> DataFrame:
        membership = membership.withColumn("option", col("community"))
        shards = explode(sequence(lit(0), n_shards - 1)).alias("shard")
        dst_communities = membership.select(
            col("node").alias("dst"), shards, "option", "total"
        )
        candidates = links.join(dst_communities.hint("merge"), ["dst", "shard"]).select(
            *group_keys, "weight"
        )
        if has_hubs:
            hub_candidates = (
                candidates.filter(n_shards > 1)
                .groupBy(*group_keys)
                .agg(F.sum("weight").alias("weight"))
            )
            candidates = candidates.filter(n_shards == 1).union(hub_candidates)
        return (
            union_all([candidates, membership.withColumn("weight", lit(0))])
            .withColumn("shard", pmod(xxhash64("option"), n_shards))
            .repartition(n_partitions, "node", "shard")
            .groupBy(*group_keys, "shard")
            .agg(
                F.sum("weight").alias("weight"),
                *(F.max(name).alias(name) for name in ("community", "loops")),
            )
        )

    try:
        yield get_candidates
    finally:
        links.unpersist()
        release(hubs)


def _assessed(
    options_of: _CandidateMovesFn, nodes: DataFrame, total: int, resolution: float
) -> _CommunityState:
    """Compute the modularity of a community assignment and each node's best move in a single pass.

    A node only moves to a community with higher total strength, so that two neighbours cannot simply
    swap communities. Sums use decimals to make them independent of row order.
    """
    nodes = nodes.select("node", "strength", "loops", "community")
    community_totals = nodes.groupBy("community").agg(F.sum("strength").alias("total"))
    null_model_factor = f"{resolution / total}D * strength"
    candidate = "(total, option, worth)"
    is_current = "community IS NOT NULL"
    best_moves = (
        options_of(lookup(nodes, community_totals, ["community"], "inner"))
        .withColumn(
            "worth",
            expr(
                f"weight - {null_model_factor} * (total - IF({is_current}, strength, 0))"
            ),
        )
        .groupBy("node", "strength")
        .agg(
            *(F.max(name).alias(name) for name in ("community", "loops")),
            expr(f"max_by({candidate}, (worth, {is_current}, option)) AS best"),
            expr(f"max(IF({is_current}, {candidate}, NULL)) AS own"),
        )
    )
    scored_nodes, metrics = materialize_measured(
        best_moves.selectExpr(
            *nodes.columns,
            "greatest(best, own).option AS better",
            f"own.worth + loops - {null_model_factor} * strength AS modularity",
            "2 * (greatest(best, own).worth - own.worth) AS promise",
        ),
        **{
            name: zeroifnull(F.sum(col(name).cast("decimal(28, 9)")))
            for name in ("modularity", "promise")
        },
    )
    return _CommunityState(
        scored_nodes,
        float(metrics["modularity"] / total),
        float(metrics["promise"] / total),
    )
