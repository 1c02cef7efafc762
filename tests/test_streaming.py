"""Tests that streams match batch results regardless of micro-batch boundaries, duplicates and failures."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import streams
from riskloom.streaming.landing import replay
from riskloom.streaming.tallies import HourlyAlertVolume
from riskloom.streaming.watches import AlertQueue, TakeoverWatch, Velocity
from tests.support import (
    START_TIME,
    run_duckdb_query,
    make_payment,
    spark_conf,
    write_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions: even a tiny micro-batch opens and commits a state store per partition."""
    with spark_conf(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def _delete_last_commit(stream_dir):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = stream_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def _read_payment_state(spark, stream_dir):
    state_df = spark.read.format("statestore").load(f"{stream_dir}/checkpoint")
    return state_df.filter("key.payments IS NOT NULL").select(
        "key.payments.*", "partition_id"
    )


def _split_in_arrival_order(data_dir, table, n_batches):
    rows = run_duckdb_query(data_dir, f"FROM {table} ORDER BY received_at").to_pylist()
    batch_size = len(rows) // n_batches + 1
    return [
        rows[max(start - 1, 0) : start + batch_size]
        for start in range(0, len(rows), batch_size)
    ]


def test_velocity_evicts_expired_state_and_quarantines_late_rows(spark, tmp_path):
    job = Velocity(spark, f"{tmp_path}/landing", str(tmp_path))
    for batch_index, days in enumerate([[0, 10], [20], [30, 1]]):
        rows = [make_payment(day, at=START_TIME + timedelta(days=day)) for day in days]
        write_rows(
            tmp_path / "landing" / "payments" / f"{batch_index}.parquet",
            "payments",
            rows,
        )
        job.catch_up()

    def collect_ids(df):
        return sorted(row.transaction_id for row in df.collect())

    assert (
        collect_ids(job.settled()),
        collect_ids(job.flush()),
        collect_ids(job.late("payments")),
    ) == ([0, 10, 20], [30], [1])

    assert set(collect_ids(_read_payment_state(spark, tmp_path))) == {30}
    job.close()
    assert collect_ids(job.result()) == [0, 10, 20, 30]


def test_velocity_avoids_state_skew_and_keeps_pre_epoch_and_postdated_rows(
    strained, tmp_path
):
    pre_epoch_time = datetime(1960, 1, 1)
    job = Velocity(strained, f"{tmp_path}/landing", str(tmp_path))
    postdated_payment = make_payment(-1, at=START_TIME, received_at=pre_epoch_time)
    burst_payments = [
        make_payment(i, at=pre_epoch_time + timedelta(minutes=i)) for i in range(800)
    ]
    for batch_index, rows in enumerate([[postdated_payment], burst_payments]):
        write_rows(
            tmp_path / "landing" / "payments" / f"{batch_index}.parquet",
            "payments",
            rows,
        )
        job.catch_up()
    txn_counts = dict(job.result().select("transaction_id", "txn_count_24h").collect())
    assert txn_counts == {n: max(n, 0) for n in range(-1, 800)}
    partition_sizes = [
        row["count"]
        for row in _read_payment_state(strained, tmp_path)
        .groupBy("partition_id")
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def _hours_after_start(count):
    return START_TIME + timedelta(hours=count)


def _make_score_row(transaction_id, hour):
    high_scores = {"logit_score": 0.9, "hgb_score": 0.9, "anomaly_score": 0.5}
    return {
        "transaction_id": transaction_id,
        "scored_at": _hours_after_start(hour),
        **high_scores,
    }


def test_alerts_are_queued_promptly_and_exactly_once_despite_score_outage_and_crashes(
    spark, tmp_path
):
    queue = AlertQueue(
        spark, f"{tmp_path}/landing", str(tmp_path), anomaly_range=(0.0, 1.0)
    )

    def process_batch(hour, *scores):
        write_rows(
            tmp_path / "landing" / "payments" / f"{hour}.parquet",
            "payments",
            [make_payment(hour, at=_hours_after_start(hour))],
        )
        write_rows(
            tmp_path / "landing" / "score_log" / f"{hour}.parquet", "score_log", scores
        )
        queue.catch_up()
        return sorted(row.transaction_id for row in queue.result().collect())

    assert process_batch(0, _make_score_row(0, 0)) == []
    assert process_batch(25) == [0]
    _delete_last_commit(tmp_path)
    assert [process_batch(hour) for hour in (100, 200, 300)] == [[0]] * 3
    assert {
        row.transaction_id
        for row in _read_payment_state(spark, tmp_path / "ruled").collect()
    } == {300}

    assert process_batch(
        400,
        _make_score_row(0, 0),
        _make_score_row(25, 73),
        _make_score_row(100, 149),
        _make_score_row(200, 200),
    ) == [0, 25, 200]
    _delete_last_commit(tmp_path)
    _delete_last_commit(tmp_path / "ruled")
    assert process_batch(401, _make_score_row(200, 200), _make_score_row(400, 400)) == [
        0,
        25,
        200,
    ]
    queue.close()
    queue.close()
    settled_rows = spark.read.parquet(f"{tmp_path}/settled").collect()
    assert sorted(row.transaction_id for row in settled_rows) == [0, 25, 200, 400]
    with pytest.raises(StreamingQueryException, match="is closed"):
        process_batch(402)


def test_backlog_is_read_in_bounded_batches_with_no_output_while_a_source_is_idle(
    spark, tmp_path
):
    for i in range(3):
        rows = [make_payment(i, at=_hours_after_start(48 * i))]
        write_rows(tmp_path / "landing" / "payments" / f"{i}.parquet", "payments", rows)
    query = TakeoverWatch(
        spark, f"{tmp_path}/landing", str(tmp_path), max_batch_bytes=1
    ).start()
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsRemoved for progress in query.recentProgress
    ] == [0, 0, 0]
    assert not (tmp_path / "settled").exists()


def test_ordered_replay_rejects_out_of_order_arrival_time(spark, tmp_path):
    def replay_arrivals(*hours):
        df = spark.createDataFrame(
            enumerate(map(_hours_after_start, hours)), "id int, arrived timestamp_ntz"
        )
        return len(
            list(
                replay(
                    {"rows": (df, "arrived")},
                    str(tmp_path),
                    deliveries=1,
                    in_order=True,
                )
            )
        )

    assert replay_arrivals(0, 5) == replay_arrivals(0, 5, 5) == 1
    with pytest.raises(ValueError, match="arrived before"):
        replay_arrivals(0, 5, 5, 4)


def test_alert_queue_accepts_new_rows_until_closed(spark, tmp_path):
    def run_stream(hours, keep_open):
        payments = [make_payment(hour, at=_hours_after_start(hour)) for hour in hours]
        scores = [_make_score_row(hour, hour) for hour in hours]
        data_dir = write_tables(
            tmp_path / str(len(hours)), payments=payments, score_log=scores
        )
        alerts_df = streams.stream_alert_queue(
            spark, data_dir, output_dir=str(tmp_path), deliveries=1, keep_open=keep_open
        )
        return sorted(row.transaction_id for row in alerts_df.collect())

    assert run_stream([0, 50], keep_open=True) == [0]
    assert run_stream([0, 50, 51], keep_open=False) == [0, 50, 51]
    with pytest.raises(ValueError, match="is closed"):
        run_stream([0, 50, 51, 52], keep_open=False)


@pytest.mark.parametrize(
    "job", [streams.stream_device_fanout, streams.stream_alert_queue]
)
def test_empty_tables_produce_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, payments=[], score_log=[])).isEmpty()


def test_running_stream_ingests_new_landing_files(spark, tmp_path):
    job = HourlyAlertVolume(spark, f"{tmp_path}/landing", str(tmp_path))
    query = job.start(every="100 milliseconds")
    try:
        for alert_id in (1, 2):
            write_rows(
                tmp_path / "next.parquet",
                "alerts",
                [{"alert_id": alert_id, "event_time": START_TIME}],
            )
            (tmp_path / "next.parquet").rename(
                tmp_path / "landing" / "alerts" / f"{alert_id}.parquet"
            )
            query.processAllAvailable()
    finally:
        job.stop()
    assert not query.isActive
    job.catch_up()
    assert [tuple(row) for row in job.result().collect()] == [
        (START_TIME, "approve", "low", 2)
    ]
