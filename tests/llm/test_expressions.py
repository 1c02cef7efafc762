"""Tests for the array, text, row position and quantile sketch helpers against pure Python equivalents."""

from __future__ import annotations

import math
import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import quantile_sketch
from riskloom.llm.arrays import positions_to_spans, prefix_sums
from riskloom.llm.rows import with_position
from riskloom.llm.text import extract_match_spans
from tests.support import spark_conf


def test_prefix_sums_handle_varying_array_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in (*range(10), 16, 17, 1000)]
    result_df = spark.createDataFrame(zip(arrays), "numbers array<int>").select(
        "numbers", prefix_sums(col("numbers"))
    )
    assert all(
        sums == list(accumulate(numbers)) for numbers, sums in result_df.collect()
    )


def test_consecutive_positions_merge_into_spans(spark):
    (spans,) = (
        spark.range(1).select(positions_to_spans(lit([7, 0, 1, 2, 9, 8, 4]))).first()
    )
    assert list(map(tuple, spans)) == [(0, 3), (4, 5), (7, 10)]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "k=1", "\U0001f600k=22 é k=333k=4", "none"]
    df = spark.createDataFrame(zip(texts), "text string")
    for text, spans in df.select(
        "text", extract_match_spans(col("text"), r"k=(\d+)", 1)
    ).collect():
        assert list(map(tuple, spans)) == [
            (*match.span(), match[1]) for match in re.finditer(r"k=(\d+)", text)
        ]


def test_positions_are_contiguous_and_independent_of_partition_count(spark):
    df = spark.range(500).selectExpr(
        "id", "least(id % 7, 2) AS team", "id % 3 + 1 AS width"
    )
    results = []
    for n_partitions in (1, 13):
        with spark_conf(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            results.append(
                with_position(df, "at", "team", ["id"], col("width"))
                .orderBy("team", "at")
                .collect()
            )
    assert results[0] == results[1]
    for team in range(3):
        team_rows = [row for row in results[0] if row.team == team]
        assert [row.at + row.width for row in team_rows] == list(
            accumulate(row.width for row in team_rows)
        )


def test_sketches_merge_exactly_and_stay_within_relative_error(spark):
    rng = random.Random(1)
    values = sorted(rng.lognormvariate(0, 3) for _ in range(3000))
    df = spark.createDataFrame(
        [("all", n % 5, x) for n, x in enumerate(values)],
        "k string, part int, x double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["k", "part"], "x"), ["k"]
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.build_sketch(df, ["k"], "x").collect()
    )

    probabilities = {"low": 0.01, "middle": 0.5, "top": 1.0}
    estimates = quantile_sketch.quantiles(merged_df, ["k"], probabilities).first()
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            values[math.ceil(probability * 3000) - 1],
            rel=quantile_sketch.RELATIVE_ERROR,
        )
