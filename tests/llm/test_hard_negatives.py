"""Tests for hard negative mining against a brute-force reference that scores and sorts every row per anchor."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from riskloom.llm import jobs, strassen
from riskloom.llm.hard_negatives import (
    TRIPLET_SCHEMA,
    MiningSettings,
    mine_hard_negatives,
)
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    create_test_df,
    make_edge_case_embeddings,
    load_sample_rows,
    count_rows_by,
    get_valid_vectors,
)
from tests.support import get_sample_data_dir


def brute_force_triplets(
    rows: list[tuple], anchor_every: int, mining: MiningSettings = MiningSettings()
) -> Counter[tuple]:
    """Return the expected triplet rows and their counts."""
    valid_rows = [
        row for row in get_valid_vectors(rows, mining.scale) if None not in row
    ]
    triplets = Counter()
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_every == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row[:2] for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id in positives[: mining.positives]:
            low, high = (
                mining.low_percent * positive_score,
                mining.high_percent * positive_score,
            )
            negatives = [
                row[:2]
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, negative_id) in enumerate(
                negatives[: mining.negatives], start=1
            ):
                triplets[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triplets


@pytest.mark.parametrize("levels", range(5))
@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (3, 5, 7), (16, 64, 32), (33, 17, 65), (4, 0, 3)]
)
def test_strassen_products_are_exact_beyond_double_precision(shape, levels):
    rng, (n_rows, inner_dim, n_columns) = np.random.default_rng(levels), shape
    left = rng.integers(-(2**28), 2**28, (n_rows, inner_dim))
    right = rng.integers(-(2**28), 2**28, (inner_dim, n_columns))
    assert strassen.multiply(left, right, levels).tolist() == (left @ right).tolist()


def test_score_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 96, 3: 95, 5: 50, 4: 50, 6: 49}
    rows = [
        (0, [1.0], 0),
        *(
            (vec_id, [float(score)], int(vec_id > 1))
            for vec_id, score in scores.items()
        ),
    ]
    triplets_df = mine_hard_negatives(
        create_test_df(spark, rows, EMBEDDINGS_SCHEMA),
        col("vec_id") == 0,
        MiningSettings(negatives=9, scale=1),
    )
    assert sorted(map(tuple, triplets_df.collect())) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
        (0, 1, 3, 5, 100, 50),
    ]
    assert triplets_df.dtypes == list(TRIPLET_SCHEMA.items())


@pytest.mark.parametrize(
    "mining",
    [
        MiningSettings(),
        MiningSettings(
            2, 4, 0, 100, scale=2, block_components=64 * 16, strassen_levels=3
        ),
    ],
    ids=["one block", "many blocks"],
)
def test_edge_cases_and_ties_match_brute_force_for_any_block_count(spark, mining):
    rng = random.Random(2)
    rows = [
        (n, rng.choices([-1, -0.4, 0, 0.5, 1], k=5), n % 4) for n in range(-20, 200)
    ]
    rows += [
        *make_edge_case_embeddings(5),
        (1000, [1.0] * 5, 77),
        (1005, [1.0] * 5, 78),
        (1006, [-1.0] * 5, 78),
    ]
    triplets_df = mine_hard_negatives(
        create_test_df(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") % 5 == 0, mining
    )
    assert (
        count_rows_by(triplets_df, "*") == brute_force_triplets(rows, 5, mining) != {}
    )


def test_heaps_merge_across_tiles_with_duplicate_vectors_and_string_labels(spark):
    rng = random.Random(3)
    rows = [
        (n, [rng.uniform(-1, 1) if n % 3 else 0.5 for _ in range(3)], rng.randrange(5))
        for n in range(3600)
    ]
    embeddings_df = create_test_df(
        spark, rng.sample(rows, len(rows)), EMBEDDINGS_SCHEMA
    ).withColumn("label", expr("'kind ' || label"))
    assert count_rows_by(
        mine_hard_negatives(embeddings_df, col("vec_id") % 25 == 0), "*"
    ) == brute_force_triplets(rows, 25)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]],
    ids=["none", "alone", "alike"],
)
def test_returns_no_rows_without_anchors_positives_or_negatives(spark, rows):
    assert (
        mine_hard_negatives(
            create_test_df(spark, rows, EMBEDDINGS_SCHEMA), lit(True)
        ).collect()
        == []
    )


def test_triplets_job_matches_brute_force(spark):
    rows = [tuple(row.values()) for row in load_sample_rows("embeddings")]
    assert count_rows_by(
        jobs.hard_negative_triplets(spark, get_sample_data_dir("sf0.01")), "*"
    ) == brute_force_triplets(rows, 50)
