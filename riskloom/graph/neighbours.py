"""Fraud exposure through shared devices and counterparties, computed without generating account pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.graph.links import NODE_KEYS
from riskloom.operators.bitmaps import CHUNK_MEMBERS, union_sizes
from riskloom.operators.joins import first_per_key, lookup
from riskloom.operators.ordering import DistributedOrdering, choose_num_partitions
from riskloom.operators.reshape import union_all
from riskloom.runtime import materialize, materialize_measured, ship_library

# 2^12 registers give a standard error of 1.6% in at most 4 kB; small sets are counted exactly.
SKETCH_PRECISION = 12
# An entity with more users than this is a hub; non-hub sketches take a few hundred bytes.
HUB_USER_THRESHOLD = 64

_SKETCH_COLUMNS = ("users", "frauds")
# An account with more links than this is split into chunks of roughly this size.
_LINKS_PER_CHUNK = 128
# Bounds on the number of hub links processed per task.
_MIN_LINKS_PER_TILE = 10_000
_MAX_LINKS_PER_TILE = 750_000
# Caps the sketches in one Arrow batch at about 64 MB.
_CHUNKS_PER_BATCH = 64
# Fraud account indices start at this offset, so a bitmap chunk never mixes fraud and non-fraud accounts.
_FRAUD_OFFSET = 2**40


def compute_entity_fraud_ratio(links: DataFrame, status: DataFrame) -> DataFrame:
    """Compute the fraction of linked accounts with fraud for each device and counterparty node."""
    return (
        lookup(links, status, ["account_id"], "inner")
        .groupBy(*NODE_KEYS)
        .agg(
            count("*").alias("n_accounts"), F.sum("is_fraud").alias("n_fraud_accounts")
        )
        .withColumn("neighbor_fraud_ratio", expr("n_fraud_accounts / n_accounts"))
    )


def linked_accounts(
    users: DataFrame, status: DataFrame, max_narrow_devices: int = 8
) -> DataFrame:
    """Return exact counts of the other accounts, total and fraud, sharing a device with each account in `status`.

    Devices with identical user sets are deduplicated, and accounts with identical device sets form one
    weighted group, so a device farm collapses to a few rows. A group is narrow if it shares at most
    `max_narrow_devices` devices, and wide otherwise. Links among narrow groups are counted by
    inclusion-exclusion over their device subsets. Links to and from wide groups are counted as unions
    of per-device account bitmaps. Neither method generates a row per account pair.
    """
    devices = users.groupBy("device_id").agg(
        count("*").alias("n"), _set_digest("account_id").alias("user_set")
    )
    deduped_devices = (
        devices.filter("n > 1")
        .groupBy("user_set")
        .agg(F.min("device_id").alias("device_id"))
    )
    device_links = materialize(
        lookup(users, deduped_devices, ["device_id"], "left_semi")
    )
    device_sets = device_links.groupBy("account_id").agg(
        _set_digest("device_id").alias("device_set")
    )
    accounts = materialize(status.join(device_sets, "account_id", "left"))
    groups = materialize(
        accounts.filter("device_set IS NOT NULL")
        .groupBy("device_set")
        .agg(
            F.min("account_id").alias("group_id"),
            count("*").alias("n"),
            F.sum("is_fraud").alias("n_fraud"),
        )
    )

    group_links = device_links.withColumnRenamed("account_id", "group_id").join(
        groups, "group_id", "left_semi"
    )
    shared_devices = (
        group_links.groupBy("device_id")
        .agg(count("*").alias("n_groups"))
        .filter("n_groups > 1")
    )
    shared_links = materialize(
        lookup(group_links, shared_devices, ["device_id"], "inner")
    )
    linked_groups, metrics = materialize_measured(
        first_per_key(
            shared_links,
            ["group_id"],
            desc("n_groups"),
            desc("device_id"),
            n=max_narrow_devices + 1,
        )
        .groupBy("group_id")
        .agg(
            sort_array(collect_list("device_id")).alias("devices"),
            max_by("device_id", struct("n_groups", "device_id")).alias("busiest"),
            (count("*") > max_narrow_devices).alias("is_wide"),
        )
        .join(groups, "group_id"),
        wide=count_if("is_wide"),
    )
    terms = [groups, _count_narrow_group_overlaps(linked_groups.filter("NOT is_wide"))]
    if metrics["wide"]:
        wide_devices = (
            lookup(
                shared_links, linked_groups.filter("is_wide"), ["group_id"], "left_semi"
            )
            .select("device_id")
            .distinct()
        )
        terms.append(
            _count_wide_group_overlaps(
                lookup(device_links, wide_devices, ["device_id"], "left_semi"),
                accounts,
                linked_groups,
            )
        )
    neighbour_counts = (
        union_all(terms)
        .groupBy("group_id")
        .agg(
            F.max("device_set").alias("device_set"),
            F.sum("n").alias("n"),
            F.sum("n_fraud").alias("n_fraud"),
        )
    )
    return lookup(accounts, neighbour_counts, ["device_set"]).selectExpr(
        "account_id",
        "zeroifnull(n - 1) AS n_linked",
        "zeroifnull(n_fraud - is_fraud) AS n_linked_fraud",
    )


def _set_digest(*columns: str, condition: str = "true") -> Column:
    """Aggregate distinct rows into an order-independent 128-bit hash without collecting the set."""
    hashes = {
        half: when(expr(condition), xxhash64(lit(half), *columns))
        for half in ("high", "low")
    }
    return struct(*(bit_xor(value).alias(half) for half, value in hashes.items()))


def _count_narrow_group_overlaps(narrow_groups: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms that sum to the accounts in other `narrow_groups` sharing a device."""
    masks = narrow_groups.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(devices)) - 1)) AS mask"
    )
    subsets = masks.selectExpr(
        "group_id",
        "n",
        "n_fraud",
        "filter(devices, (_, i) -> getbit(mask, i) = 1) AS subset",
        "IF(bit_count(mask) % 2 = 1, 1, -1) AS sign",
    )
    shared_subsets = (
        subsets.groupBy("subset")
        .agg(
            count("*").alias("n_groups"),
            F.sum("n").alias("all_n"),
            F.sum("n_fraud").alias("all_fraud"),
        )
        .filter("n_groups > 1")
    )
    return lookup(subsets, shared_subsets, ["subset"], "inner").selectExpr(
        "group_id", "sign * (all_n - n) AS n", "sign * (all_fraud - n_fraud) AS n_fraud"
    )


def _count_wide_group_overlaps(
    device_links: DataFrame, accounts: DataFrame, linked_groups: DataFrame
) -> DataFrame:
    """Return terms that sum to each group's count of linked accounts, for links involving a wide group.

    A wide group counts accounts in all other groups; a narrow group counts only those in wide groups.
    `device_links` covers the devices that wide groups share. Accounts are indexed so that the users of
    a high-degree device are clustered in few bitmaps. Each group's first account represents it in the lookup.
    """
    candidates = accounts.join(
        device_links.select("account_id").distinct(), "account_id", "left_semi"
    )
    group_attrs = linked_groups.select("device_set", "group_id", "is_wide", "busiest")
    candidates = materialize(lookup(candidates, group_attrs, ["device_set"], "inner"))
    indexed = DistributedOrdering(
        candidates, ["is_fraud"], ["is_wide", "busiest", "account_id"]
    ).numbered("number")
    indexed = materialize(
        indexed.withColumn("number", col("number") + col("is_fraud") * _FRAUD_OFFSET)
    )

    indexed_links = lookup(device_links, indexed, ["account_id"], "inner")
    target_is_wide = explode(
        expr("IF(is_wide, array(true, false), array(true))")
    ).alias("is_wide")
    probes = indexed_links.filter("account_id = group_id").select(
        "device_id", target_is_wide, col("number").alias("seeker")
    )
    union_counts = (
        union_sizes(
            probes,
            indexed_links.withColumnRenamed("number", "member"),
            ["device_id", "is_wide"],
        )
        .groupBy(col("seeker").alias("number"))
        .agg(
            F.sum("n").alias("n"),
            expr(
                f"sum(IF(chunk >= {_FRAUD_OFFSET // CHUNK_MEMBERS}, n, 0)) AS n_fraud"
            ),
        )
    )
    self_corrections = linked_groups.filter("is_wide").selectExpr(
        "group_id", "-n AS n", "-n_fraud AS n_fraud"
    )
    return (
        union_counts.join(indexed, "number")
        .select(*self_corrections.columns)
        .union(self_corrections)
    )


def estimate_neighbour_counts(links: DataFrame, status: DataFrame) -> DataFrame:
    """Estimate how many accounts, total and fraud, share an entity with each account in `status`.

    The account itself is included. Each entity's users form a HyperLogLog sketch, and an account
    takes the union of the sketches of its entities. To avoid replicating large hub sketches per link,
    accounts are hash-partitioned into tiles, and each tile gets one copy of every hub that it needs.
    Sketches are merged and estimated in the tile's task, so the unions are not shuffled or sorted either.
    Only the chunks of high-degree accounts need a second aggregation.
    """
    links, link_metrics = materialize_measured(links, n=count("*"))
    sketches = materialize(
        lookup(links, status, ["account_id"], "inner")
        .groupBy(*NODE_KEYS)
        .agg(
            count("*").alias("n_users"),
            hll_sketch_agg("account_id", SKETCH_PRECISION).alias("users"),
            hll_sketch_agg(
                expr("IF(is_fraud = 1, account_id, NULL)"), SKETCH_PRECISION
            ).alias("frauds"),
        )
        .filter("n_users > 1")
        .withColumn(
            "hub",
            when(col("n_users") > HUB_USER_THRESHOLD, monotonically_increasing_id()),
        )
    )
    small_sketches = sketches.withColumns(
        {name: when(isnull("hub"), col(name)) for name in _SKETCH_COLUMNS}
    )
    chunk_counts = links.groupBy("account_id").agg(
        expr(f"count(*) DIV {_LINKS_PER_CHUNK} + 1 AS n_pieces")
    )
    unions = [hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS]
    chunks, chunk_metrics = materialize_measured(
        lookup(
            lookup(
                links, materialize(chunk_counts.filter("n_pieces > 1")), ["account_id"]
            ),
            small_sketches,
            NODE_KEYS,
            "inner",
        )
        .withColumn("piece", pmod(xxhash64(*NODE_KEYS), col("n_pieces")))
        .repartition(
            choose_num_partitions(links.sparkSession, link_metrics["n"]),
            "account_id",
            "piece",
        )
        .groupBy("account_id", "piece")
        .agg(sort_array(collect_list("hub")).alias("hubs"), *unions),
        hub_links=zeroifnull(F.sum(size("hubs"))),
    )

    estimates = [
        hll_sketch_estimate(name).alias(f"n_{name}") for name in _SKETCH_COLUMNS
    ]
    merged = _merge_hub_sketches(
        chunks, sketches.filter("hub IS NOT NULL"), chunk_metrics["hub_links"]
    )
    partial_sketches = (
        when(isnotnull("piece"), col(name)).alias(name) for name in _SKETCH_COLUMNS
    )
    merged = materialize(
        merged.select("account_id", "piece", *estimates, *partial_sketches)
    )
    reaggregated = (
        merged.filter("piece IS NOT NULL")
        .groupBy("account_id")
        .agg(*unions)
        .select("account_id", *estimates)
    )
    neighbour_counts = (
        merged.filter("piece IS NULL").select(*reaggregated.columns).union(reaggregated)
    )
    return status.join(neighbour_counts, "account_id", "left").select(
        "account_id",
        coalesce("n_users", lit(1)).alias("reach_estimate"),
        coalesce(least("n_frauds", "n_users"), "is_fraud").alias(
            "fraud_reach_estimate"
        ),
    )


def _merge_hub_sketches(chunks: DataFrame, hubs: DataFrame, n_links: int) -> DataFrame:
    """Merge each chunk's sketches with those of its `hubs`. `n_links` is the total number of hub links."""
    spark = chunks.sparkSession
    ship_library(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_links // _MIN_LINKS_PER_TILE
    )
    n_tiles = max(parallelism, n_links // _MAX_LINKS_PER_TILE + 1)
    chunks = chunks.withColumn(
        "tile", expr(f"int(pmod(xxhash64(account_id, piece), {n_tiles}))")
    )
    # Repartition explicitly: the join output is far larger than its input, so Spark would use too few tasks.
    tile_hubs = (
        chunks.select("tile", explode("hubs").alias("hub"))
        .distinct()
        .repartition(n_tiles, "hub")
    )
    replicated_hubs = tile_hubs.join(
        hubs.select("hub", *_SKETCH_COLUMNS).hint("merge"), "hub"
    )
    sketch_schema = ", ".join(
        f"{name} binary, hub_{name} array<binary>" for name in _SKETCH_COLUMNS
    )
    tiles = (
        union_all([chunks, replicated_hubs])
        .repartitionById(n_tiles, "tile")
        .groupBy("tile")
    )
    enriched = tiles.applyInArrow(
        _attach_hub_sketches, f"account_id bigint, piece bigint, {sketch_schema}"
    )
    unions = {
        name: aggregate(f"hub_{name}", name, lambda acc, hub: hll_union(acc, hub))
        for name in _SKETCH_COLUMNS
    }
    return enriched.withColumns(unions)


def _attach_hub_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a tile's chunks in small batches, with each chunk's hub sketches attached."""
    tile = pa.Table.from_batches(batches)
    hubs = tile.filter(tile["hub"].is_valid()).sort_by("hub")
    hub_ids = hubs["hub"].to_numpy()
    sketches = {
        name: hubs[name].cast(pa.large_binary()).combine_chunks()
        for name in _SKETCH_COLUMNS
    }
    for batch in tile.filter(tile["hub"].is_null()).to_batches(_CHUNKS_PER_BATCH):
        hub_indices = np.searchsorted(hub_ids, batch["hubs"].flatten().to_numpy())
        offsets = batch["hubs"].offsets.to_numpy()
        columns = {
            "account_id": batch["account_id"].cast(pa.int64()),
            "piece": batch["piece"],
        }
        for name, hub_sketches in sketches.items():
            values = hub_sketches.take(hub_indices).cast(batch[name].type)
            columns |= {
                name: batch[name],
                f"hub_{name}": pa.ListArray.from_arrays(offsets - offsets[0], values),
            }
        yield pa.record_batch(columns)


def compute_hop_distances(
    sources: DataFrame, users: DataFrame, max_hops: int
) -> DataFrame:
    """Return `hops` and `nearest_source_id` for accounts within `max_hops` shared-device hops of a source.

    Runs a breadth-first search from accounts to their devices and on to those devices' users,
    keeping the minimum source id at each step.
    """
    shared_devices = (
        users.groupBy("device_id").count().filter("count > 1").drop("count")
    )
    shared_links = materialize(
        lookup(users, shared_devices, ["device_id"], "left_semi")
    )
    visited = frontier = materialize(
        sources.selectExpr("account_id", "account_id AS nearest_source_id", "0 AS hops")
    )
    nearest_source = F.min("nearest_source_id").alias("nearest_source_id")
    for hops in range(1, max_hops + 1):
        devices = (
            shared_links.join(frontier, "account_id")
            .groupBy("device_id")
            .agg(nearest_source)
        )
        frontier, metrics = materialize_measured(
            lookup(shared_links, devices, ["device_id"], "inner")
            .groupBy("account_id")
            .agg(nearest_source, lit(hops).alias("hops"))
            .join(visited, "account_id", "left_anti"),
            size=count("*"),
        )
        if not metrics["size"]:
            break
        visited = visited.unionByName(frontier)
    return visited
