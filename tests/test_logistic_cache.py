"""Tests for the bytes read per task in each pass of a logistic regression fit."""

from __future__ import annotations

import pytest

from riskloom.models import logistic
from riskloom.models.logistic import LogisticModel
from riskloom.settings import LogisticSettings
from tests.support import logged_tasks


def test_training_pass_reads_less_than_two_bytes_per_flag(spark, tmp_path):
    flags = {f"x{bit}": f"getbit(xxhash64(id), {bit}) AS x{bit}" for bit in range(20)}
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        *flags.values(), "int(id % 7 = 0) AS y"
    )
    with logged_tasks(spark, tmp_path) as stages:
        LogisticModel.fit(df, list(flags), "y", LogisticSettings())
    max_bytes_read = max(
        task["Input Metrics"]["Bytes Read"]
        for tasks in stages.values()
        for task in tasks
    )
    assert 0 < max_bytes_read < 2 * len(flags) * 20_000


def test_oversized_input_partition_is_repartitioned(spark, tmp_path, monkeypatch):
    def fit_and_measure(n_rows: int, run_name: str) -> tuple[LogisticModel, int]:
        df = spark.range(0, n_rows, 1, 1).selectExpr(
            "xxhash64(id) / 1e18 + id % 7 AS x", "int(id % 7 = 0) AS y"
        )
        with logged_tasks(spark, tmp_path / run_name) as stages:
            model = LogisticModel.fit(df, ["x"], "y", LogisticSettings())
        return model, max(
            task["Input Metrics"]["Bytes Read"]
            for tasks in stages.values()
            for task in tasks
        )

    baseline_model, _ = fit_and_measure(400_000, "whole")
    monkeypatch.setattr(logistic, "_MAX_ROWS_PER_TASK", 100_000)
    (_, small_max_bytes), (repartitioned_model, large_max_bytes) = fit_and_measure(
        100_000, "small"
    ), fit_and_measure(400_000, "large")
    assert 0 < large_max_bytes <= small_max_bytes
    assert [
        *repartitioned_model.coefficients,
        repartitioned_model.intercept,
    ] == pytest.approx(
        [*baseline_model.coefficients, baseline_model.intercept], rel=1e-9
    )
