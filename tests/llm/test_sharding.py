"""Tests for shard assignment against a greedy reference that assigns one group at a time."""

from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import jobs
from riskloom.llm.sharding import assign_shards, allocate_to_least_loaded, write_shards
from tests.llm.corpus import (
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    count_rows_by,
)
from tests.support import get_sample_data_dir


def _assert_valid_shard_assignment(
    assignments: list[tuple[str | None, int, int]], shards: int
) -> None:
    """Validate (text, shard, slot) rows.

    Shard loads must match greedy largest-first scheduling, identical texts must share a shard,
    and each shard's slots must be contiguous from zero.
    """
    group_sizes = Counter()
    shard_loads = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for text, shard, slot in assignments:
        size = len((text or "").encode()) + 8
        group_sizes[text or ""] += size
        shard_loads[shard] += size
        shards_by_text[text or ""].add(shard)
        slots_by_shard[shard].append(slot)
    heap = [(0, shard) for shard in range(shards)]
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    assert shard_loads == Counter({shard: load for load, shard in heap})
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_batch_allocation_matches_sequential_allocation():
    rng = random.Random(0)
    for _ in range(2000):
        batch_heap = sorted(
            (rng.choice([0, 5, rng.randrange(200)]), shard)
            for shard in range(rng.randint(1, 7))
        )
        sequential_heap = list(batch_heap)
        expected_counts = Counter()
        size = rng.randint(1, 30)
        count = rng.randint(1, 60)
        for _ in range(count):
            expected_counts[
                heapq.heapreplace(
                    sequential_heap,
                    (sequential_heap[0][0] + size, sequential_heap[0][1]),
                )[1]
            ] += 1
        assert allocate_to_least_loaded(batch_heap, size, count) == expected_counts
        assert sorted(batch_heap) == sorted(sequential_heap)


def test_allocation_scales_to_a_trillion_equal_sized_groups():
    assert allocate_to_least_loaded([(0, 0), (0, 1), (10**13, 2)], 10, 10**12) == {
        0: 5 * 10**11,
        1: 5 * 10**11,
    }


@pytest.mark.parametrize("shards", [1, 5, 400])
def test_edge_cases_and_hot_key_match_greedy_assignment(spark, shards):
    docs_df = create_test_df(
        spark,
        make_edge_case_documents()
        + [
            make_document(n, generate_text(n % 3 and n, n % 3 * 4 + 1))
            for n in range(300)
        ],
    )
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("stale")), shards)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs_df.collect()))
    _assert_valid_shard_assignment(
        [(row.text, row.shard, row.slot) for row in rows], shards
    )


def test_heavily_duplicated_rows_get_unique_slots(spark):
    duplicates = [make_document(None, None)] * 1500 + [
        make_document(1, "echo", source=f"s{n % 3}") for n in range(2500)
    ]
    docs_df = create_test_df(
        spark,
        duplicates
        + [make_document(2, "echo")] * 3
        + [make_document(n, generate_text(n, 90)) for n in range(200)],
    )
    rows = assign_shards(docs_df, 3).collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs_df.collect()))
    _assert_valid_shard_assignment([(row.text, row.shard, row.slot) for row in rows], 3)


def test_duplicate_rows_are_adjacent_no_more_often_than_by_chance(spark):
    rows = assign_shards(
        create_test_df(
            spark,
            [make_document(n % 1000, generate_text(n % 1000, 5)) for n in range(3000)],
        ),
        2,
    ).collect()
    doc_id_by_slot = {(row.shard, row.slot): row.doc_id for row in rows}
    # Each row has two duplicates among the 1,500 rows in its shard, so four adjacent pairs are expected by chance.
    assert (
        sum(
            doc_id_by_slot.get((shard, slot + 1)) == doc_id
            for (shard, slot), doc_id in doc_id_by_slot.items()
        )
        < 15
    )
    _assert_valid_shard_assignment([(row.text, row.shard, row.slot) for row in rows], 2)


def test_custom_groups_are_colocated_and_written_in_slot_order(spark, tmp_path):
    docs_df = create_test_df(
        spark,
        [
            make_document(n, generate_text(n, 5), source=[None, "a", "a", "b"][n % 4])
            for n in range(40)
        ],
    )
    sharded_df = assign_shards(docs_df, 2, group=col("source"), size=lit(None))
    assert count_rows_by(sharded_df, "source", "shard") == {
        ("a", 0): 20,
        ("b", 1): 10,
        (None, 1): 10,
    }
    write_shards(sharded_df, f"{tmp_path}/shards")
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / "shards" / "shard=1").glob("*.parquet")
    ]
    assert sum(sorted(slots_per_file), []) == list(range(20))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_test_df(spark, [])).isEmpty()


def test_sharding_job_reports_metadata_and_assigns_every_document(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    rows = jobs.balanced_shards(spark, get_sample_data_dir("sf0.01")).collect()
    expected_metadata = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        expected_metadata
    )
    _assert_valid_shard_assignment(
        [(texts[row.doc_id], row.shard, row.slot) for row in rows], 24
    )
