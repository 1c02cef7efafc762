"""Shared test helpers."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.ordering import SLICE_ROWS_CONF
from riskloom.plans import sql
from riskloom.sources.schemas import TABLES

START_TIME = datetime(2025, 1, 1)

# Thresholds scaled down so that a few thousand rows are planned like a table too large to broadcast.
CLUSTER_LIKE_CONF = {
    SLICE_ROWS_CONF: 256,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file using the table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in TABLES[table_name].columns.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write each table to a Parquet file in `folder` and return the directory path."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_payment(
    transaction_id: int,
    account_id: int | None = 1,
    at: datetime = START_TIME,
    **columns,
) -> dict:
    """Build a payment row whose `received_at` defaults to its event time."""
    base_row = {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "event_time": at,
        "received_at": at,
    }
    return {"amount": 10.0, **base_row, **columns}


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL for a job or shared step in DuckDB."""
    return run_duckdb_query(data_dir, sql.build_query(name))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a relative `tolerance`."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance / 1000, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, wanted {expected_row}"
            )


@contextmanager
def spark_conf(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[dict[int, list[dict]]]:
    """Write a Spark event log to `folder` and yield a dict of task metrics by stage ID, populated on exit."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    stages = {}
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    folder.mkdir(exist_ok=True)
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    spark.sparkContext.addJobTag(folder.name)
    try:
        yield stages
    finally:
        spark.sparkContext.removeJobTag(folder.name)
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().split("\n")[:-1]):
        if (
            folder.name in event.get("Properties", {}).get("spark.job.tags", "")
            and "Stage Info" in event
        ):
            stages[event["Stage Info"]["Stage ID"]] = []
        elif "Task Metrics" in event and event["Stage ID"] in stages:
            stages[event["Stage ID"]].append(event["Task Metrics"])


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC-AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
