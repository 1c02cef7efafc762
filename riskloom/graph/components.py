"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020) shrinks the graph until its edge count is within a threshold. A single task then runs
union-find on the remaining edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, materialize_measured, release, ship_library

# Maximum number of edges (4 MB of ids) gathered into a single task.
MAX_LOCAL_EDGES = 250_000

_ARROW_BATCHES_PER_CHUNK = 100


def group_linked_accounts(
    links: DataFrame, keys: Sequence[str], max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Group accounts that are transitively linked by shared values of the `keys` columns.

    Returns `account_id` and `group_id`, the smallest account id in the group. Accounts with no shared
    values are omitted. Each account is linked only to the smallest account id per key, not pairwise.
    """
    min_accounts = links.groupBy(*keys).agg(F.min("account_id").alias("dst"))
    edges = lookup(links, min_accounts, keys, "inner").selectExpr(
        "account_id AS src", "dst"
    )
    return connected_components(edges, max_local_edges).toDF("account_id", "group_id")


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return each `node` and its `component` (smallest connected node id), ignoring edges with `src` = `dst`."""
    ship_library(edges.sparkSession)
    edges, n_edges = _reduce_to_forests(edges)
    contractions = []
    while n_edges > max_local_edges:
        representatives = materialize(
            _pick_min_hash_labels(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        previous = edges
        edges, n_edges = _reduce_to_forests(
            _relabel(_relabel(edges, "src", representatives), "dst", representatives)
        )
        release(previous)

    labels = edges.repartition(1).mapInArrow(
        _compute_final_labels, "node bigint, label bigint"
    )
    if not contractions:
        return materialize(labels.toDF("node", "component"))
    for representatives in reversed(contractions):
        previous = labels
        labels = materialize(_relabel(representatives, "label", labels))
        release(previous)
        release(representatives)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        lookup(labels, component_ids, ["label"]).select("node", "component")
    )


def _reduce_to_forests(edges: DataFrame) -> tuple[DataFrame, int]:
    """Reduce each partition to a forest with the same components and return the edges and their count.

    Edges are sorted first so that a retried task produces the same forest. Otherwise, tasks in the
    next stage could read parts of two different forests and lose connectivity.
    """
    forests = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").filter(
        "src != dst"
    )
    forests = forests.sortWithinPartitions("src", "dst").mapInArrow(
        _compute_local_labels, "src bigint, dst bigint"
    )
    forests, metrics = materialize_measured(
        forests.filter("src != dst").distinct(), size=count("*")
    )
    return forests, metrics["size"]


def _pick_min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the id that has the lowest hash among itself and its neighbours."""
    min_hash_endpoint = (
        f"IF(xxhash64(src, {seed}) < xxhash64(dst, {seed}), src, dst) AS candidate"
    )
    return (
        edges.selectExpr("explode(array(src, dst)) AS node", min_hash_endpoint)
        .groupBy("node")
        .agg(expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS label"))
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = rows.join(
        labels.selectExpr(f"node AS {column}", "label AS _label"), column, "left"
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*rows.columns)


def _compute_local_labels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
        yield pa.record_batch(_union_find(chunk), names=["src", "dst"])


def _compute_final_labels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if chunk := list(batches):
        yield pa.record_batch(_union_find(chunk), names=["node", "label"])


def _union_find(batches: Sequence[pa.RecordBatch]) -> list[np.ndarray]:
    return find_component_roots(
        *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    )


def find_component_roots(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return the nodes in a batch of edges and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return [nodes, nodes[parent]]
