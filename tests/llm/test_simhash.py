"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from riskloom.graph.components import connected_components
from riskloom.llm import jobs
from riskloom.llm.anchors import assign_anchors, find_spanning_edges
from riskloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    count_rows_by,
)
from tests.support import get_sample_data_dir, spark_conf


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _compute_simhash(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def _find_connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Label each fingerprint with the minimum of its connected component, comparing all pairs."""
    labels = np.array(fingerprints, np.int64)
    adjacency = (
        np.bitwise_count((labels[:, None] ^ labels).view(np.uint64)) <= max_distance
    )
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def _expected_rows(rows: list[dict]) -> list[tuple]:
    fingerprints = [_compute_simhash(row["text"]) for row in rows]
    labels = _find_connected_components(fingerprints)
    id_label_pairs = sorted(
        (row["doc_id"], label)
        for row, label in zip(rows, labels)
        if row["doc_id"] is not None
    )
    min_id_by_label = {label: doc_id for doc_id, label in reversed(id_label_pairs)}
    return [
        (row["doc_id"], fingerprint, min_id_by_label.get(label))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        make_document(n, f"{generate_text(n % 4, 1500)} ending {n}") for n in range(40)
    ]
    return [
        *make_edge_case_documents(),
        *near_duplicates,
        make_document(50, generate_text(0, 1500).upper()),
        make_document(None, generate_text(1, 1500)),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, rows):
    groups_df = find_near_duplicate_groups(create_test_df(spark, rows))
    assert count_rows_by(groups_df, "doc_id", "fingerprint", "component_id") == Counter(
        _expected_rows(rows)
    )
    assert groups_df.filter("doc_id = 50").first().component_size > 5


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = create_test_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    _, fingerprints, min_ids = zip(*_expected_rows(rows))
    assert count_rows_by(deduplicated_df, "doc_id") == Counter(
        zip(dict(zip(_find_connected_components(fingerprints), min_ids)).values())
    )


@pytest.mark.parametrize("max_distance, tile", [(3, 1024), (3, 7), (0, 1024), (4, 50)])
def test_spanning_edges_preserve_components_across_tiles_and_batches(
    spark, max_distance, tile
):
    rng = random.Random(tile)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    noisy_fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 4 + centres[2:3] * 400
    ]
    fingerprints = sorted(set(map(_to_signed_int64, noisy_fingerprints)))
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 257}):
        edges_df = find_spanning_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"),
            max_distance,
            tile,
        )
        component_ids = dict(connected_components(edges_df).collect())
    assert [
        component_ids.get(fingerprint, fingerprint) for fingerprint in fingerprints
    ] == _find_connected_components(fingerprints, max_distance)


def test_each_half_has_one_primary_anchor_within_covering_radius(spark):
    assignments = assign_anchors(
        spark.range(300).selectExpr("xxhash64(id) AS fingerprint"), 3
    ).collect()
    assert Counter(row.fingerprint for row in assignments if not row.visitor) == {
        row.fingerprint: 2 for row in assignments
    }
    assert len(assignments) <= 300 * 36
    for fingerprint, anchor, is_secondary in assignments:
        half_index, codeword = divmod(anchor, 2**32)
        assert (
            (fingerprint >> 32 * half_index) % 2**32 ^ codeword
        ).bit_count() <= 1 + is_secondary


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_test_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark):
    result_df = jobs.simhash_near_duplicates(spark, get_sample_data_dir("sf0.01"))
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in _expected_rows(
            load_sample_rows("documents")
        )
    ]
    assert count_rows_by(result_df, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )
