"""Tests for read parallelism, shuffle volume, data skew and cleanup of materialized tables."""

from __future__ import annotations

import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from riskloom.features.table import build_features
from riskloom.graph.neighbours import estimate_neighbour_counts, linked_accounts
from riskloom.plans.decisions import rule_engine_reason_codes
from riskloom.plans.features import (
    amount_deviation_features,
    novelty_from_history,
    velocity_features,
)
from riskloom.plans.ingestion import ordered_payment_numbering
from riskloom.runtime import run_concurrently, materialize, release, scratch_scope
from riskloom.sources import filesystem
from riskloom.sources.files import SPLIT_CSV_CONF, read_table
from riskloom.sources.tables import Tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    START_TIME,
    assert_same_rows,
    logged_tasks,
    make_payment,
    spark_conf,
    write_tables,
)


def _capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_without_multiline_fields_is_splittable(spark, tmp_path, line_end):
    lines = [
        "id,note",
        '0,""',
        "1,",
        *(f'{i},"a, ""b"" {i}"' for i in range(2, 2000)),
        "",
    ]
    (tmp_path / "large.csv").write_bytes(line_end.join(lines).encode())
    unsplit_df = read_table(spark, f"{tmp_path}/large.csv", {"id": "int"})
    with spark_conf(
        spark, {SPLIT_CSV_CONF: True, "spark.sql.files.maxPartitionBytes": "4k"}
    ):
        split_df = read_table(spark, f"{tmp_path}/large.csv", {"id": "int"})
        assert split_df.rdd.getNumPartitions() >= 8
        assert_same_rows(split_df, unsplit_df)


@pytest.fixture(scope="module")
def pooled_dir(tmp_path_factory):
    """Write skewed payments: half share one account and device, and the rest each have their own."""

    def make_account_payment(transaction_id, account_id):
        overrides = {
            "device_id": account_id,
            "counterparty_account_id": account_id,
            "label_fraud": 0,
        }
        return make_payment(
            transaction_id,
            account_id,
            START_TIME + timedelta(minutes=30 * transaction_id),
            merchant_category="retail",
            **overrides,
        )

    payments = [make_account_payment(i, i % 2 * i) for i in range(16_000)]
    return write_tables(tmp_path_factory.mktemp("pooled"), payments=payments)


def _build_all_features(spark, data_dir):
    tables = Tables(spark, data_dir)
    return build_features(
        tables.distinct("payments"), spark.range(16_000).toDF("account_id")
    )


@pytest.mark.parametrize(
    "job",
    [
        velocity_features,
        amount_deviation_features,
        novelty_from_history,
        ordered_payment_numbering,
        _build_all_features,
    ],
)
def test_pooled_account_does_not_cause_shuffle_skew(spark, pooled_dir, tmp_path, job):
    with spark_conf(spark, CLUSTER_LIKE_CONF), logged_tasks(spark, tmp_path) as stages:
        assert job(spark, pooled_dir).toArrow().num_rows == 16_000
    records_read = [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
        for tasks in stages.values()
    ]
    large_stages = [counts for counts in records_read if sum(counts) >= 8_000]
    assert large_stages
    assert all(max(counts) < sum(counts) / 4 for counts in large_stages)


def _sum_shuffle_writes(stages, metric: str) -> int:
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {metric} Written"]
        for tasks in stages.values()
        for task in tasks
    )


def test_device_farm_shuffle_scales_linearly_with_account_count(spark, tmp_path):
    def count_shuffled_records(n_accounts: int) -> int:
        status_df = spark.range(n_accounts).selectExpr(
            "id AS account_id", "int(id % 10 = 0) AS is_fraud"
        )
        account_devices_df = status_df.selectExpr(
            "account_id", "explode(sequence(0L, 11L)) AS device_id"
        )
        with logged_tasks(spark, tmp_path / f"farm-{n_accounts}") as stages:
            linked_pdf = linked_accounts(
                account_devices_df.where("device_id != account_id % 13"), status_df
            ).toPandas()
        assert set(linked_pdf.n_linked) == {n_accounts - 1}
        assert linked_pdf.n_linked_fraud.sum() == (n_accounts - 1) * n_accounts // 10
        return _sum_shuffle_writes(stages, "Records")

    assert count_shuffled_records(100_000) < 11 * count_shuffled_records(10_000)


@pytest.mark.parametrize("n_accounts, n_devices", [(10_000, 40), (40_000, 64)])
def test_linked_accounts_avoids_pairwise_shuffle_for_random_shared_devices(
    spark, tmp_path, n_accounts, n_devices
):
    device_ids = (
        np.random.default_rng(0).random((n_accounts, n_devices)).argsort(axis=1)[:, :12]
    )
    account_devices_pdf = pd.DataFrame(
        {
            "account_id": np.arange(device_ids.size) // 12,
            "device_id": device_ids.ravel(),
        }
    )
    status_df = spark.range(n_accounts).selectExpr(
        "id AS account_id", "int(id % 10 = 0) AS is_fraud"
    )
    with logged_tasks(spark, tmp_path) as stages:
        linked_table = (
            linked_accounts(
                materialize(spark.createDataFrame(account_devices_pdf)), status_df
            )
            .toArrow()
            .sort_by("account_id")
        )
    device_masks = np.bitwise_or.reduce(1 << device_ids, axis=1)
    assert linked_table["n_linked"].to_pylist() == [
        np.count_nonzero(device_masks & mask) - 1 for mask in device_masks
    ]
    expected_fraud_counts = [
        np.count_nonzero(device_masks[::10] & mask) - (account_id % 10 == 0)
        for account_id, mask in enumerate(device_masks)
    ]
    assert linked_table["n_linked_fraud"].to_pylist() == expected_fraud_counts
    assert _sum_shuffle_writes(stages, "Records") < 40 * n_accounts


def test_hub_sketches_are_not_shuffled_per_link(spark, tmp_path):
    status_df = spark.range(10_000).selectExpr(
        "id AS account_id", "int(id % 2) AS is_fraud"
    )
    links_df = status_df.selectExpr(
        "account_id",
        "'device' AS node_type",
        "explode(array(-1, account_id % 3)) AS node_id",
    )
    with spark_conf(spark, CLUSTER_LIKE_CONF), logged_tasks(spark, tmp_path) as stages:
        reach_pdf = estimate_neighbour_counts(links_df, status_df).toPandas()
    assert reach_pdf.reach_estimate.between(9_500, 10_500).all()
    assert _sum_shuffle_writes(stages, "Bytes") < 100 * 20_000


def test_release_deletes_files_without_affecting_downstream_table(spark):
    upstream_df = materialize(spark.range(3))
    upstream_files = upstream_df.inputFiles()
    downstream_df = materialize(upstream_df)
    release(upstream_df)
    assert not any(filesystem.exists(spark, path) for path in upstream_files)
    assert downstream_df.count() == 3


def test_scratch_scope_releases_only_tables_materialized_inside_it(spark):
    def input_files_exist(df):
        return all(filesystem.exists(spark, path) for path in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert input_files_exist(inner_df)
    assert input_files_exist(outer_df)
    assert not input_files_exist(inner_df)
