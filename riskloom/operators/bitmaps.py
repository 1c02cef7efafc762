"""Exact cardinalities of many overlapping set unions, without enumerating query-member pairs.

Members and queries (the `seeker` column) have dense integer IDs. Each set is stored as one bitmap per
non-empty chunk of 32,768 members, and its queries as one list per block of 4,096. A task processes a
(block, chunk) tile, ORing each bitmap into the accumulators of the queries that reference it. One
shuffled row therefore represents up to 134 million pairs, and a task holds 16 MB regardless of the
number of sets per query or members per set.

Spark's `bitmap_or_agg` would need a 4 kB row for every query, set and chunk, and would sort them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
)

from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, ship_library, get_shuffle_partitions

# Number of bits in a Spark bitmap.
CHUNK_MEMBERS = 32_768
_QUERIES_PER_BLOCK = 4_096


def union_sizes(
    queries_df: DataFrame, members_df: DataFrame, set_keys: Sequence[str]
) -> DataFrame:
    """Count the distinct members `n` in the union of each query's sets, per `seeker` and `chunk`.

    Both inputs have the `set_keys` columns. `queries_df` also has the query ID `seeker`, and `members_df`
    the member ID `member`; both IDs must be non-negative. A member's chunk is its ID divided by
    `CHUNK_MEMBERS`. Closely clustered IDs within a set reduce the shuffle size.
    """
    spark = queries_df.sparkSession
    ship_library(spark)
    bitmaps_df = materialize(
        members_df.groupBy(*set_keys, expr(f"member DIV {CHUNK_MEMBERS} AS chunk")).agg(
            bitmap_construct_agg(col("member") % CHUNK_MEMBERS).alias("bitmap")
        )
    )
    blocks_df = queries_df.groupBy(
        *set_keys, expr(f"seeker DIV {_QUERIES_PER_BLOCK} AS block")
    ).agg(
        collect_set((col("seeker") % _QUERIES_PER_BLOCK).cast("short")).alias("lines")
    )
    # Repartition to spread a large set's blocks across tasks before exploding them by chunk.
    chunks_df = bitmaps_df.groupBy(*set_keys).agg(collect_list("chunk").alias("chunks"))
    requests_df = lookup(blocks_df, chunks_df, set_keys, "inner").repartition(
        get_shuffle_partitions(spark), *set_keys, "block"
    )
    requests_df = requests_df.select(
        *set_keys, "block", "lines", explode("chunks").alias("chunk")
    )
    # Force a sort-merge join: sparse bitmaps compress so well that Spark would broadcast a large table.
    tiles = (
        requests_df.join(bitmaps_df.hint("merge"), [*set_keys, "chunk"])
        .drop(*set_keys)
        .groupBy("block", "chunk")
    )
    return tiles.applyInArrow(_union_bitmaps, "seeker bigint, chunk bigint, n bigint")


def _union_bitmaps(
    tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, chunk = (key.as_py() for key in tile)
    unions = np.zeros((_QUERIES_PER_BLOCK, CHUNK_MEMBERS // 64), np.uint64)
    is_used = np.zeros(_QUERIES_PER_BLOCK, bool)
    for batch in batches:
        for query_offsets, bitmap in zip(batch["lines"], batch["bitmap"]):
            offsets = query_offsets.values.to_numpy()
            unions[offsets] |= np.frombuffer(bitmap.as_buffer(), np.uint64)
            is_used[offsets] = True
    used_offsets = np.flatnonzero(is_used)
    sizes = np.bitwise_count(unions[used_offsets]).sum(axis=1, dtype=np.int64)
    yield pa.record_batch(
        {
            "seeker": block * _QUERIES_PER_BLOCK + used_offsets,
            "chunk": np.full(len(used_offsets), chunk),
            "n": sizes,
        }
    )
