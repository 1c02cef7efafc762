"""Tests for the alert stream's state store usage."""

from __future__ import annotations

from datetime import timedelta

from riskloom.streaming.watches import AlertQueue
from tests.support import START_TIME, make_payment, spark_conf, write_rows


def test_matched_payments_leave_no_state_and_open_windows_pack_rows_into_entries(
    spark, tmp_path
):
    later_time = START_TIME + timedelta(hours=49)
    large_account_id = 2**60 + 1
    payments = [
        make_payment(
            i, large_account_id, START_TIME if i < 20 else later_time, amount=None
        )
        for i in range(660)
    ]
    high_scores = {
        "scored_at": START_TIME,
        "logit_score": 0.9,
        "hgb_score": 0.9,
        "anomaly_score": 0.5,
    }
    scores = [{"transaction_id": i, **high_scores} for i in range(20)]
    write_rows(tmp_path / "landing" / "payments" / "0.parquet", "payments", payments)
    write_rows(
        tmp_path / "landing" / "score_log" / "0.parquet", "score_log", scores * 2
    )
    queue = AlertQueue(
        spark,
        f"{tmp_path}/landing",
        str(tmp_path),
        anomaly_range=(0.0, 1.0),
        rows_per_entry=64,
    )
    with spark_conf(spark, {"spark.sql.shuffle.partitions": 2}):
        queue.catch_up()
    alerts = (
        queue.result()
        .select("transaction_id", "account_id", "investigation_priority_score")
        .collect()
    )
    assert sorted(map(tuple, alerts)) == [
        (i, large_account_id, None) for i in range(20)
    ]
    state_reader = spark.read.format("statestore")
    assert state_reader.load(f"{tmp_path}/checkpoint").count() == 0
    # Each of the 640 later payments belongs to two windows.
    assert (
        state_reader.load(f"{tmp_path}/ruled/checkpoint")
        .filter("key.payments IS NOT NULL")
        .count()
        == 2 * 640 // 64
    )
