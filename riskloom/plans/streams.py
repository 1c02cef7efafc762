"""Backfill jobs that replay stored tables through a stream and return its persisted output.

The tables are landed in several batches (`deliveries`), and the stream restarts from its checkpoint
after each. Rerunning a job with the same `output_dir` ingests only new rows. The three watermarked
jobs require new rows to have arrived after those already ingested; the rest accept any arrival
time. A job fails if previously ingested rows, the settings or the models have changed. To process
live data instead, `start` the same `riskloom.streaming` class on the real landing folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.time import DAY, HOLDOUT, before
from riskloom.models.stack import FRAUD_SCORES
from riskloom.plans.workspace import Options, Workspace
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.fingerprints import claim_folder
from riskloom.streaming.job import StreamJob
from riskloom.streaming.landing import replay
from riskloom.streaming.scoring import ModelScoring
from riskloom.streaming.tallies import CaseStatus, DeviceFanout, HourlyAlertVolume
from riskloom.streaming.watches import AlertQueue, TakeoverWatch, Velocity

DELIVERIES = 3
# Each delivery contains many rows per window, so rows can share state store entries.
ROWS_PER_ENTRY = 64

# Arrival timestamp column for each table.
ARRIVAL_COLUMNS = {
    "payments": "received_at",
    "login_events": "received_at",
    "score_log": "scored_at",
    "alerts": "event_time",
    "investigations": "updated_at",
    "features": "event_time",
}


def _backfill(
    workspace: Workspace,
    name: str,
    job_factory: Callable[..., StreamJob],
    inputs: Mapping[str, DataFrame],
    deliveries: int,
    constants: object = None,
) -> StreamJob:
    """Replay `inputs` through a stream. The settings and `constants` must match those of any earlier run."""
    folder = f"{workspace.folder}/{name}"
    claim_folder(workspace.spark, folder, repr((workspace.settings, constants)))
    # Files within a delivery are unordered, so it must run as one micro-batch; `replay` bounds its size.
    job = job_factory(
        workspace.spark,
        f"{folder}/landing",
        folder,
        workspace.settings,
        max_batch_bytes=None,
    )
    sources = {
        table: (
            inputs[table].select(*dict.fromkeys([*columns, ARRIVAL_COLUMNS[table]])),
            ARRIVAL_COLUMNS[table],
        )
        for table, columns in job.columns_read().items()
    }
    for _ in replay(
        sources,
        job.landing_dir,
        deliveries,
        may_grow=not job.is_closed(),
        in_order=job.needs_order(),
    ):
        job.catch_up()
    return job


def _read_raw_tables(workspace: Workspace, *tables: str) -> dict[str, DataFrame]:
    return {table: workspace.tables.raw(table) for table in tables}


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DELIVERIES,
    **options: Unpack[Options],
) -> DataFrame:
    """Score a stream of holdout feature rows with the saved fraud models and the rules.

    A backfill is pinned to one model version, so it cannot resume after a new version is released.
    """
    workspace = Workspace(spark, data_dir, **options)
    holdout, _ = workspace.features_and_models([HOLDOUT], FRAUD_SCORES)
    job_factory = partial(ModelScoring, model_dir=workspace.version.folder)
    scoring_job = _backfill(
        workspace,
        "model_scoring",
        job_factory,
        {"features": holdout},
        deliveries,
        workspace.version.name,
    )
    return scoring_job.result().drop("model_version")


def stream_velocity_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Compute per-account velocity features from a payment stream with duplicate, out-of-order and late rows."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_factory = partial(Velocity, slice_length=14 * DAY)
    return _backfill(
        workspace,
        "velocity",
        job_factory,
        _read_raw_tables(workspace, "payments"),
        deliveries,
    ).result()


def stream_alert_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    keep_open: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join the payment and score streams, apply rules and score fusion, and populate the alert queue.

    The anomaly score is scaled using the range logged before the holdout period. Once the input is
    exhausted, pending alerts are flushed and the queue is closed to further input. With `keep_open`,
    they stay pending for a later incremental run.
    """
    workspace = Workspace(spark, data_dir, output_dir, settings=settings)
    baseline_scores = workspace.tables.raw("score_log").filter(
        before("scored_at", settings.holdout_start)
    )
    anomaly_range = tuple(
        baseline_scores.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    )
    job_factory = partial(
        AlertQueue,
        anomaly_range=anomaly_range,
        slice_length=DAY,
        rows_per_entry=ROWS_PER_ENTRY,
    )
    queue = _backfill(
        workspace,
        "alert_queue",
        job_factory,
        _read_raw_tables(workspace, "payments", "score_log"),
        deliveries,
        anomaly_range,
    )
    if not keep_open:
        queue.close()
    return queue.result()


def stream_takeover_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Monitor the login and payment streams for outgoing payments shortly after a risky login."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_factory = partial(
        TakeoverWatch, slice_length=DAY, rows_per_entry=ROWS_PER_ENTRY
    )
    return _backfill(
        workspace,
        "takeover_watch",
        job_factory,
        _read_raw_tables(workspace, "login_events", "payments"),
        deliveries,
    ).result()


def stream_hourly_alert_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain hourly counts of incoming alerts by action and priority."""
    workspace = Workspace(spark, data_dir, output_dir, settings=settings)
    return _backfill(
        workspace,
        "hourly_alert_volume",
        HourlyAlertVolume,
        _read_raw_tables(workspace, "alerts"),
        deliveries,
    ).result()


def stream_device_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the accounts paying from each device, and list the devices that reach the fan-out limit."""
    workspace = Workspace(spark, data_dir, output_dir, settings=settings)
    return _backfill(
        workspace,
        "device_fanout",
        DeviceFanout,
        _read_raw_tables(workspace, "payments"),
        deliveries,
    ).result()


def stream_case_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain the latest state of each case, handling duplicate and out-of-order updates."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _backfill(
        workspace,
        "case_status",
        CaseStatus,
        _read_raw_tables(workspace, "investigations"),
        deliveries,
    ).result()
