"""Balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard. The
maximum load is then within 4/3 of optimal, and the most-loaded shard exceeds the least-loaded by
no more than the size of its own smallest group.

Scheduling is sequential, but groups of equal size are interchangeable, so the heap only needs a
histogram of group sizes to compute per-shard quotas. B bytes allow at most sqrt(2B) distinct sizes,
which are streamed through the heap. Groups are then matched to the quotas in parallel. The
resulting loads are identical to scheduling one group at a time.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.rows import (
    pack_rows,
    unpack_rows,
    with_position,
    with_duplicate_index,
)
from riskloom.llm.text import null_to_empty
from riskloom.operators.joins import lookup
from riskloom.runtime import (
    materialize,
    materialize_measured,
    ship_library,
    get_shuffle_partitions,
)

DEFAULT_NUM_SHARDS = 24
# Size in bytes of each stored record's length prefix.
RECORD_OVERHEAD = 8

# An (id, group) key is skewed if its row count exceeds both _FEW_REPEATS and total rows / _MOST_CROWDS.
_FEW_REPEATS, _MOST_CROWDS = 1_000, 100_000
_QUOTA_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def stored_size() -> Column:
    """Return the number of bytes a document occupies in a shard."""
    return octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD


def text_group_key() -> Column:
    """Return a SHA-256 content hash for grouping identical texts."""
    return unhex(sha2(null_to_empty("text"), 256))


def assign_shards(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Assign each row of `docs` a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Rows with the same `group` (default: identical text) share a shard. Subject to that, shards are
    balanced by total `size` (default: `stored_size`). Slots are ordered by hash, so the rows of a
    group, including exact duplicates, are scattered throughout their shard.

    Null text is treated as empty, null groups form one group, and a null size counts as 1. A group or
    text larger than the average load gets its own shard. Ties go to the lowest shard id. Rows with a
    null `doc_id` and duplicate rows each get a slot, and empty input produces empty output. Existing
    `shard` or `slot` columns are replaced, and all others are preserved.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    group = struct((text_group_key() if group is None else group).alias("value"))
    size = greatest((stored_size() if size is None else size).cast("long"), lit(1))
    rows = pack_rows(docs, member=struct("doc_id", group.alias("group")), size=size)

    members = rows.groupBy("member").agg(
        F.count("*").alias("copies"), F.sum("size").alias("size")
    )
    members, metrics = materialize_measured(
        members, n_rows=F.sum("copies"), most_copies=F.max("copies")
    )
    members = members.withColumn("group", col("member.group"))
    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("size")))
    assignments = materialize(
        lookup(members, _assign_groups_to_shards(groups, shards), ["group"]).select(
            "member", "copies", "shard"
        )
    )
    slots = materialize(
        with_position(
            _explode_copies(assignments),
            "slot",
            "shard",
            ["member", "repeat_no"],
            lit(1),
        )
    )

    skew_threshold = max(_FEW_REPEATS, (metrics["n_rows"] or 0) // _MOST_CROWDS)
    has_skew = (metrics["most_copies"] or 0) > skew_threshold
    return unpack_rows(
        (
            _assign_slots_with_skew(rows, slots, skew_threshold)
            if has_skew
            else _assign_slots(rows, slots)
        ),
        "shard",
        "slot",
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def allocate_to_least_loaded(
    load_heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Allocate `count` groups of equal `size` to the least-loaded shards, updating the `(load, shard)` heap.

    Shards within `size` of the minimum load receive groups round-robin until they reach the next shard's
    load, so whole rounds are allocated at once. Returns the number of groups allocated to each shard.
    """
    allocation: Counter[int] = Counter()
    while count:
        least_loaded = [heapq.heappop(load_heap)]
        while (
            load_heap
            and len(least_loaded) < count
            and load_heap[0][0] < least_loaded[0][0] + size
        ):
            least_loaded.append(heapq.heappop(load_heap))
        rounds = count // len(least_loaded)
        if load_heap:
            rounds = min(
                rounds, max((load_heap[0][0] - least_loaded[-1][0]) // size, 1)
            )
        for load, shard in least_loaded:
            heapq.heappush(load_heap, (load + rounds * size, shard))
            allocation[shard] += rounds
        count -= rounds * len(least_loaded)
    return allocation


def _explode_copies(assignments: DataFrame) -> DataFrame:
    """Explode each member into `copies` rows numbered by `repeat_no`. Large counts are chunked across tasks."""
    chunks = assignments.withColumn(
        "first", explode(sequence(lit(0), col("copies") - 1, lit(_FEW_REPEATS)))
    )
    extra_chunks = chunks.where("first > 0").repartition(
        get_shuffle_partitions(assignments.sparkSession), "member", "first"
    )
    copy_indices = sequence("first", least(col("first") + _FEW_REPEATS, "copies") - 1)
    exploded = (
        chunks.where("first = 0")
        .union(extra_chunks)
        .select("member", "shard", explode(copy_indices).alias("repeat_no"))
    )
    return materialize(exploded)


def _assign_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each row of a non-skewed `member` one of its `slots`. The window and the join share one shuffle."""
    member_slots = slots.groupBy("member", "shard").agg(
        sort_array(collect_list("slot")).alias("slots")
    )
    repeat_no = row_number().over(Window.partitionBy("member").orderBy("size")) - 1
    joined = rows.withColumn("repeat_no", repeat_no).join(
        member_slots.hint("merge"), "member"
    )
    return joined.select("row", "shard", get("slots", "repeat_no").alias("slot"))


def _assign_slots_with_skew(
    rows: DataFrame, slots: DataFrame, skew_threshold: int
) -> DataFrame:
    """Assign slots like `_assign_slots`, but spread members with over `skew_threshold` rows across all tasks.

    Duplicates compress so well that adaptive query execution misses the skew, so skewed keys are split
    out with a broadcast join, avoiding a shuffle. There are at most `_MOST_CROWDS` such keys.
    """
    skewed_keys = broadcast(
        materialize(slots.where(col("repeat_no") == skew_threshold).select("member"))
    )
    regular_rows = _assign_slots(
        rows.join(skewed_keys, "member", "left_anti"),
        slots.join(skewed_keys, "member", "left_anti"),
    )
    skewed_rows = with_duplicate_index(rows.join(skewed_keys, "member"), "member")
    return regular_rows.union(
        skewed_rows.join(
            slots.join(skewed_keys, "member"), ["member", "repeat_no"]
        ).select(*regular_rows.columns)
    )


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Return the `shard` assigned to each `group`."""
    ship_library(groups.sparkSession)
    histogram = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    quotas = materialize(
        histogram.mapInArrow(
            partial(_compute_quotas, shards=shards), from_arrow_schema(_QUOTA_SCHEMA)
        )
    )
    ranked = with_position(groups, "rank", "size", ["group"], lit(1))
    shard = get("shards", F.size(F.filter("ends", lambda end: end <= col("rank"))))
    return lookup(ranked, quotas, ["size"]).select("group", shard.alias("shard"))


def _compute_quotas(
    histogram: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """For each group size, yield the target shards and the exclusive end rank of each shard's quota."""
    load_heap = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        allocations = [
            allocate_to_least_loaded(load_heap, **size_class)
            for size_class in batch.to_pylist()
        ]
        ends = [list(accumulate(allocation.values())) for allocation in allocations]
        yield pa.record_batch(
            [batch["size"], list(map(list, allocations)), ends], schema=_QUOTA_SCHEMA
        )
