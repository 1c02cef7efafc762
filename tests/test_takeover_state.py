"""Tests for state store usage during a takeover watch backfill."""

from __future__ import annotations

from datetime import timedelta

from riskloom.plans.streams import stream_takeover_watch
from tests.support import START_TIME, make_payment, spark_conf, write_tables


def test_backfill_packs_payments_into_few_state_entries(spark, tmp_path):
    login_time = START_TIME + timedelta(hours=12)
    risk_flags = {
        "success_flag": 1,
        "device_seen_before": 0,
        "password_reset_recent": 1,
    }
    login = {
        "login_id": 1,
        "account_id": 1,
        "event_time": login_time,
        "received_at": login_time,
        **risk_flags,
    }
    payments = [
        make_payment(i, at=login_time + timedelta(seconds=i)) for i in range(640)
    ]
    data_dir = write_tables(
        tmp_path / "tables", payments=payments * 2, login_events=[login]
    )
    with spark_conf(spark, {"spark.sql.shuffle.partitions": 2}):
        (result_row,) = stream_takeover_watch(
            spark, data_dir, output_dir=str(tmp_path), deliveries=1
        ).collect()
    assert (result_row.n_payments, result_row.amount_at_risk) == (640, 6400.0)
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/takeover_watch/checkpoint")
        .count()
        < 30
    )
