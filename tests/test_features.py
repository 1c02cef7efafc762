"""Tests for features against hand-computed values, and for the guarantees of persisted feature tables."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from riskloom.features.incremental import apply_load
from riskloom.features.logins import payments_after_risky_logins
from riskloom.features.table import MODEL_FEATURES, build_features
from riskloom.functions.time import HOUR
from riskloom.plans.features import (
    holdout_features_frozen,
    incremental_velocity_update,
    velocity_features,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import Tables
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_payment,
    run_reference_sql,
    write_tables,
)


def _collect_column(df, column):
    return [row[column] for row in df.orderBy("transaction_id").collect()]


def test_feature_values_for_two_small_accounts(spark, tmp_path):
    risk_cols = (
        "merchant_risk",
        "channel_risk",
        "device_risk",
        "geo_distance_score",
        "shared_counterparty_risk",
    )
    int_cols = (
        "failed_logins_24h",
        "new_payee_recent",
        "num_linked_accounts",
        "label_fraud",
    )
    defaults = {
        **dict.fromkeys(risk_cols, 0.2),
        **dict.fromkeys(int_cols, 0),
        "counterparty_account_id": 9,
    }

    def build_payment(txn_id, account, minute, amount, category):
        at = START_TIME + timedelta(minutes=minute)
        return make_payment(
            txn_id,
            account,
            at,
            amount=amount,
            merchant_category=category,
            device_id=txn_id,
            **defaults,
        )

    payments = [
        build_payment(0, 1, 0, 100.0, "retail"),
        build_payment(1, 1, 15, 200.0, "crypto"),
        build_payment(2, 1, 30, 150.0, "retail"),
        build_payment(3, 2, 0, 80.0, "grocery"),
        build_payment(4, 2, 5, 300.0, "travel"),
    ]
    tables = Tables(spark, write_tables(tmp_path, payments=payments))
    accounts = spark.createDataFrame(
        [(2, 2999.0)], "account_id long, avg_monthly_turnover double"
    )
    features = (
        build_features(tables.raw("payments"), accounts)
        .orderBy("transaction_id")
        .toPandas()
    )

    assert not features[list(MODEL_FEATURES)].isna().any(axis=None)
    assert list(features.txn_count_1h) == [0, 1, 2, 0, 1]
    assert list(features.txn_amount_sum_1h) == [0, 100, 300, 0, 80]
    assert (
        list(features.unique_merchants_1h)
        == list(features.unique_devices_24h)
        == [0, 1, 2, 0, 1]
    )
    assert list(features.amount_z) == [-50, 100, 0, -70, 220]
    assert list(features.graph_degree) == [4, 4, 4, 3, 3]
    assert features.log_amount[0] == pytest.approx(math.log(101))
    assert features.peer_amount_ratio[0] == pytest.approx(100 / 126)
    assert list(features.high_amount_vs_turnover[[0, 4]]) == pytest.approx(
        [100 / 5001, 0.1]
    )


def test_windows_include_start_and_exclude_end(spark, tmp_path):
    hour = timedelta(hours=1)
    epsilon = timedelta(microseconds=1)
    times = [
        START_TIME,
        START_TIME,
        START_TIME + hour,
        START_TIME + hour + epsilon,
        START_TIME + 24 * hour,
        START_TIME + 24 * hour + epsilon,
    ]
    data_dir = write_tables(
        tmp_path,
        payments=[make_payment(txn_id, at=at) for txn_id, at in enumerate(times)] * 2,
    )
    velocity = velocity_features(spark, data_dir).orderBy("transaction_id").toPandas()
    assert list(velocity.txn_count_1h) == [0, 0, 2, 1, 0, 1]
    assert list(velocity.txn_count_24h) == [0, 0, 2, 3, 4, 3]
    assert list(velocity.unique_geos_24h) == [0, 0, 1, 1, 1, 1]
    assert list(velocity.unique_devices_24h) == [0] * 6


def test_payments_after_risky_logins_match_reference_sql_for_dense_window(
    strained, tmp_path
):
    risky_login = {
        "account_id": 1,
        "success_flag": 1,
        "device_seen_before": 0,
        "password_reset_recent": 1,
    }
    times = [START_TIME + timedelta(seconds=10 * step) for step in range(900)]
    logins = [
        {**risky_login, "login_id": n, "event_time": at, "received_at": at}
        for n, at in enumerate(times[::7])
    ]
    payments = [
        make_payment(txn_id, at=at, amount=txn_id % 9 - 2.5)
        for txn_id, at in enumerate(times[400:] * 2)
    ]
    data_dir = write_tables(tmp_path, payments=payments, login_events=logins)
    tables = Tables(strained, data_dir)
    result_df = payments_after_risky_logins(
        tables.raw("login_events"), tables.raw("payments"), HOUR
    )
    assert_same_rows(result_df, run_reference_sql(data_dir, "stream_takeover_watch"))


def test_incremental_load_upserts_only_new_and_changed_rows(spark, tmp_path):
    def run_load(load_no, hours):
        rows = [
            make_payment(hour, at=START_TIME + timedelta(hours=hour)) for hour in hours
        ]
        apply_load(
            table,
            Tables(spark, write_tables(tmp_path / str(load_no), payments=rows)).raw(
                "payments"
            ),
            load_no,
        )

    table = KeyedTable(spark, f"{tmp_path}/table", ["transaction_id"])
    run_load(1, [20, 40, 60, 70, 200])
    run_load(2, [39, 200])
    run_load(2, [39, 200])
    assert _collect_column(
        spark.read.parquet(f"{tmp_path}/table/*/000001"), "transaction_id"
    ) == [39, 40, 60]
    assert _collect_column(table.read(), "txn_count_24h") == [0, 1, 2, 2, 1, 0]
    assert _collect_column(table.read(), "first_txn_count_24h") == [0, 1, 1, 1, 1, 0]
    assert len(list(tmp_path.glob("table/0*/*"))) == 2


def test_frozen_features_ignore_holdout_labels_and_later_payments(spark, tmp_path):
    def build_payment(txn_id, month, **overrides):
        defaults = {
            "device_id": 1,
            "counterparty_account_id": 2,
            "merchant_category": "retail",
            "label_fraud": 0,
        }
        return make_payment(
            txn_id, txn_id % 2, datetime(2025, month, 5), **defaults | overrides
        )

    train_payments = [build_payment(1, 3), build_payment(2, 4, label_fraud=1)]
    base_dir = write_tables(
        tmp_path / "plain", payments=[*train_payments, build_payment(3, 10)]
    )
    holdout_payments = [
        build_payment(3, 10, label_fraud=1),
        build_payment(5, 11, amount=9e6, device_id=8),
    ]
    altered_dir = write_tables(
        tmp_path / "altered", payments=train_payments + holdout_payments
    )
    assert_same_rows(
        holdout_features_frozen(spark, altered_dir).where("transaction_id = 3"),
        holdout_features_frozen(spark, base_dir),
    )
