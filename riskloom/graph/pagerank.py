"""PageRank on the bipartite graph from `build_entity_links`.

Ranks are scaled by the number of nodes while iterating, so that every node starts at 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from riskloom.graph.links import (
    ACCOUNT,
    NODE_KEYS,
    NODE_KEYS_ID_FIRST,
    accounts_to_nodes,
)
from riskloom.operators.ordering import get_slice_rows
from riskloom.runtime import materialize, materialize_measured, release

DAMPING = 0.85

_SMALL_GRAPH_PARTITIONS = 8

# Joins nodes to one end of the links, attaching each node's `share` to its links as `received`.
MessageSender = Callable[[DataFrame], DataFrame]


def _to_bidirectional_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(f"""stack(2,
            '{ACCOUNT}', account_id, node_type, node_id,
            node_type, node_id, '{ACCOUNT}', account_id
        ) AS (node_type, node_id, to_type, to_id)""")


def _compute_degrees(links: DataFrame) -> tuple[DataFrame, int]:
    degrees = (
        _to_bidirectional_edges(links)
        .groupBy(*NODE_KEYS)
        .agg(count("*").alias("degree"))
    )
    degrees, metrics = materialize_measured(degrees, nodes=count("*"))
    return degrees, metrics["nodes"]


def compute_approx_pagerank(
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> DataFrame:
    """Compute the `degree` and approximate `pagerank` of every node, as used by the models.

    Power iteration stops once the ranks change by less than `tolerance` per node, so a large graph
    takes a single iteration. If it does not converge, all ranks are 0. Contributions are summed as
    decimals, which makes the ranks, and the models fitted on them, independent of row order.
    """
    degrees, n_nodes = _compute_degrees(links)
    edges = _to_bidirectional_edges(links)
    ranks = degrees.withColumn("rank", lit(1.0))
    for _ in range(max_iterations if n_nodes else 0):
        contributions = ranks.selectExpr(
            *NODE_KEYS, "CAST(rank / degree AS DECIMAL(38, 24)) AS share"
        )
        messages = edges.join(contributions, list(NODE_KEYS_ID_FIRST), "left")
        messages = messages.selectExpr(
            "to_type AS node_type", "to_id AS node_id", "share"
        )
        prev_ranks = ranks
        ranks, metrics = materialize_measured(
            messages.unionByName(ranks, allowMissingColumns=True)
            .groupBy(*NODE_KEYS)
            .agg(
                expr("max(degree) AS degree"),
                expr("max(rank) AS previous"),
                expr(
                    f"double(1 - {damping}) + {damping}D * double(sum(share)) AS rank"
                ),
            ),
            change=expr(f"sum(abs(rank - previous)) / {n_nodes}"),
        )
        release(prev_ranks)
        if metrics["change"] < n_nodes * tolerance:
            return ranks.selectExpr(
                *NODE_KEYS, "degree", f"rank / {n_nodes} AS pagerank"
            )
    return degrees.withColumn("pagerank", lit(0.0))


def compute_converged_pagerank(
    links: DataFrame,
    damping: float = DAMPING,
    relative_error: float = 5e-4,
    max_iterations: int = 200,
) -> DataFrame:
    """Compute the `degree` and `pagerank` of every node, within `relative_error` of the exact solution.

    Each iteration propagates contributions from accounts to their entities and back, then updates the
    accounts with Polyak momentum: the error falls by a factor of 0.31 per iteration instead of 0.85.

    The solution is a non-negative linear function of the teleport term. So once every node's residual
    is within a fraction of that term, the same fraction bounds the relative error of every rank.
    """
    degrees, n_nodes = _compute_degrees(links)
    if not n_nodes:
        return degrees.withColumn("pagerank", lit(0.0))
    teleport = 1 - damping
    sqrt_gap = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + sqrt_gap) ** 2
    momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2
    next_share = f"({teleport}D + {damping}D * sum(received)) / count(received)"

    # Each side of the graph has a fixed total rank; initializing to it removes the slowest-decaying error.
    accounts = degrees.filter(col("node_type") == ACCOUNT).selectExpr(
        "node_id AS account_id", "degree"
    )
    n_accounts, n_links = accounts.agg(count("*"), F.sum("degree")).first()
    initial_share = lit(
        (n_accounts + damping * (n_nodes - n_accounts)) / (1 + damping) / n_links
    )
    accounts = accounts.withColumns({"share": initial_share, "previous": initial_share})

    prev_accounts = accounts
    sender = (
        _broadcast_sender
        if n_nodes <= _SMALL_GRAPH_PARTITIONS * get_slice_rows(links.sparkSession)
        else _partitioned_sender
    )
    with sender(links, accounts, ["account_id"]) as send_from_accounts, sender(
        links, degrees, NODE_KEYS
    ) as send_from_entities:
        for _ in range(max_iterations):
            entities = send_from_accounts(accounts).groupBy(*NODE_KEYS)
            entities = entities.agg(
                count("*").alias("degree"), expr(f"{next_share} AS share")
            )
            accounts, metrics = materialize_measured(
                send_from_entities(entities)
                .unionByName(accounts, allowMissingColumns=True)
                .groupBy("account_id")
                .agg(
                    *(
                        F.max(name).alias(name)
                        for name in ("degree", "share", "previous")
                    ),
                    expr(f"{next_share} - max(share) AS correction"),
                ),
                residual=expr("max(abs(correction) * degree)"),
            )
            if metrics["residual"] <= relative_error * teleport:
                nodes = (
                    accounts_to_nodes(accounts)
                    .select(*entities.columns)
                    .unionByName(entities)
                )
                return materialize(
                    nodes.selectExpr(
                        *NODE_KEYS, "degree", f"share * degree / {n_nodes} AS pagerank"
                    )
                )
            release(prev_accounts)
            prev_accounts = accounts
            updated_share = expr(
                f"share + {step_size}D * correction + {momentum}D * (share - previous)"
            )
            accounts = accounts.withColumns(
                {"share": updated_share, "previous": col("share")}
            )
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")


@contextmanager
def _broadcast_sender(
    links: DataFrame, degrees: DataFrame, end: Sequence[str]
) -> Iterator[MessageSender]:
    """Yield a sender that broadcasts the nodes. The caller's count check limits them to a few megabytes."""
    yield lambda nodes: links.join(
        broadcast(nodes.selectExpr(*end, "share AS received")), list(end)
    )


@contextmanager
def _partitioned_sender(
    links: DataFrame, degrees: DataFrame, end: Sequence[str]
) -> Iterator[MessageSender]:
    """Yield a sender over links pre-partitioned by the `end` columns, so iterations shuffle only the nodes.

    To avoid skew, a hub's links are salted across several shards, and its `share` is replicated to each.
    """
    n_shards_expr = f"degree DIV {get_slice_rows(links.sparkSession)} + 1"
    hubs = degrees.selectExpr(*end, f"{n_shards_expr} AS n_shards").filter(
        "n_shards > 1"
    )
    shard = pmod(xxhash64(*links.columns), coalesce("n_shards", lit(1))).alias("shard")
    join_keys = [*end, "shard"]
    sharded_links = links.join(hubs, list(end), "left").select(*links.columns, shard)
    sharded_links = (
        sharded_links.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )

    def send(nodes: DataFrame) -> DataFrame:
        contributions = nodes.selectExpr(
            *end,
            f"explode(sequence(0, {n_shards_expr} - 1)) AS shard",
            "share AS received",
        )
        return sharded_links.join(contributions, join_keys, "left").drop("shard")

    try:
        yield send
    finally:
        sharded_links.unpersist()
