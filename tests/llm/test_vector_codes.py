"""Test product quantisation codes against a brute-force implementation of Lloyd's algorithm."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import jobs
from riskloom.llm.pivots import choose_pivots, nearest_entries, pivot_distances
from riskloom.llm.vector_codes import (
    QuantisationSettings,
    compress_vectors,
    decode_vectors,
    encode_vectors,
    with_label_errors,
)
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    create_test_df,
    make_edge_case_embeddings,
    load_sample_rows,
    count_rows_by,
    get_valid_vectors,
)


def _find_nearest_centroid(
    subvector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), centroid_id)
        for centroid_id, centroid in enumerate(centroids)
    )


def _brute_force_quantization(
    rows: list[tuple], settings: QuantisationSettings
) -> tuple[list[tuple], list]:
    """Return (vec_id, label, code, error) for each valid row, along with the codebooks."""
    valid_rows = sorted(
        get_valid_vectors(rows, settings.scale),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    subvector_dim = -(
        -max(len(vector) for _, vector, _ in valid_rows) // settings.parts
    )
    codebooks, assignments = [], []
    for start in range(0, subvector_dim * settings.parts, subvector_dim):
        subvectors = [
            (vector[start : start + subvector_dim] + [0] * subvector_dim)[
                :subvector_dim
            ]
            for _, vector, _ in valid_rows
        ]
        centroids = subvectors[: settings.entries]
        for _ in range(settings.rounds):
            clusters = [[] for _ in centroids]
            for subvector in subvectors:
                clusters[_find_nearest_centroid(subvector, centroids)[1]].append(
                    subvector
                )
            centroids = [
                [sum(dim_values) // len(cluster) for dim_values in zip(*cluster)]
                or centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        codebooks.append(centroids)
        assignments.append(
            [_find_nearest_centroid(subvector, centroids) for subvector in subvectors]
        )
    codes_and_errors = [
        (
            bytes(centroid_id for _, centroid_id in row_assignments),
            sum(error for error, _ in row_assignments),
        )
        for row_assignments in zip(*assignments)
    ]
    return [
        (vec_id, label, *code_and_error)
        for (vec_id, _, label), code_and_error in zip(valid_rows, codes_and_errors)
    ], codebooks


def _make_clustered_embeddings(count: int, dim: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(16, dim))
    return [
        (n, (centres[n % 16] + rng.normal(0, 0.02, dim)).tolist(), n % 3)
        for n in range(count)
    ]


@pytest.mark.parametrize("offset", [0, 2**26], ids=["near", "far pivots"])
@pytest.mark.parametrize("length", [1, 2, 8])
def test_pivot_pruning_preserves_nearest_centroid_and_tie_breaking(length, offset):
    rng = np.random.default_rng(length)
    points = rng.integers(-3, 4, (3000, length))
    centroids = rng.integers(-3, 4, (20, length))
    pivots = choose_pivots(centroids, 3) + offset
    nearest = nearest_entries(
        points,
        pivot_distances(points, pivots),
        centroids,
        pivot_distances(centroids, pivots),
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert nearest.entry.tolist() == squared_distances.argmin(axis=1).tolist()
    assert nearest.squared_distance.tolist() == squared_distances.min(axis=1).tolist()


@pytest.mark.parametrize(
    "count, settings",
    [
        (150, QuantisationSettings()),
        (150, QuantisationSettings(parts=3, entries=5, rounds=2, scale=2, pivots=1)),
        (3, QuantisationSettings()),
    ],
    ids=["standard", "coarse", "fewer rows than entries"],
)
def test_codes_match_brute_force_on_edge_cases_and_ties(spark, count, settings):
    rng = random.Random(1)
    rows = make_edge_case_embeddings(14) + [
        (n, rng.choices([-1, -0.4, 0, 0.5, 1], k=14), n % 4) for n in range(count)
    ]
    codes_df, codebooks = compress_vectors(
        create_test_df(spark, rows, EMBEDDINGS_SCHEMA), settings
    )
    expected_rows, expected_codebooks = _brute_force_quantization(rows, settings)
    assert codebooks.tolist() == expected_codebooks
    assert count_rows_by(codes_df, "vec_id", "label", "code", "error") == Counter(
        expected_rows
    )


def test_clustered_vectors_need_few_distance_evaluations_and_decode_accurately(spark):
    rows = _make_clustered_embeddings(400, 32)
    codes_df, codebooks = compress_vectors(
        create_test_df(spark, rows[:300], EMBEDDINGS_SCHEMA)
    )
    assert codes_df.groupBy().avg("evaluations").first()[0] < 0.1 * 8 * 16
    decoded_rows = decode_vectors(
        encode_vectors(create_test_df(spark, rows[300:], EMBEDDINGS_SCHEMA), codebooks),
        codebooks,
    ).collect()
    assert len(decoded_rows) == 100
    assert (
        max(
            np.abs(np.subtract(row.embedding, rows[row.vec_id][1])).max()
            for row in decoded_rows
        )
        < 0.1
    )
    with pytest.raises(ValueError, match="32 components"):
        encode_vectors(
            create_test_df(spark, _make_clustered_embeddings(1, 33), EMBEDDINGS_SCHEMA),
            codebooks,
        )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]], ids=["empty", "unusable"])
def test_input_without_valid_vectors_returns_no_codes(spark, rows):
    codes_df, codebooks = compress_vectors(
        create_test_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert (codes_df.collect(), codebooks.size) == ([], 0)


def test_rejects_components_too_large_for_exact_sums(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        compress_vectors(
            create_test_df(spark, [(1, [3e38, -3e38], 1)], EMBEDDINGS_SCHEMA)
        )


def test_errors_are_summed_over_frequent_rare_and_null_labels(spark):
    codes_df = spark.range(30_000).selectExpr(
        "IF(id < 10000, NULL, id DIV 2) AS label", "3L AS error"
    )
    assert count_rows_by(with_label_errors(codes_df), "label_error") == {
        (30_000,): 10_000,
        (6,): 20_000,
    }


def test_job_matches_brute_force(spark, tmp_path):
    rows = [
        (*list(row.values())[:2], row["label"] or None)
        for row in load_sample_rows("embeddings")
    ]
    create_test_df(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    encoded_rows, codebooks = _brute_force_quantization(rows, QuantisationSettings())
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in encoded_rows:
        error_by_label[label] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in encoded_rows
    ]
    assert (
        sorted(row[:5] for row in jobs.vector_codes(spark, str(tmp_path)).collect())
        == expected
    )
    assert None in error_by_label
