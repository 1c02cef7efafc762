"""Utilities for multi-step jobs: materializing intermediate results and running steps concurrently.

Intermediate results are stored as Parquet in the shared directory set by `spark.checkpoint.dir`.
Unlike cached blocks, they survive executor loss. Unlike RDD checkpoints, they support column pruning
and give the planner accurate size statistics, so they are broadcast only when they are small.
"""

from __future__ import annotations

import io
import logging
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from riskloom.sources import filesystem

logger = logging.getLogger(__name__)

_scope_folders: ContextVar[list[filesystem.TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: weakref.WeakKeyDictionary[
    DataFrame, filesystem.TemporaryFolder
] = weakref.WeakKeyDictionary()
_ship_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    default_dir = f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    logger.info("No output folder given; writing to %s", default_dir)
    return default_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back to truncate the lineage.

    The files are deleted on `release`, on exit from the enclosing `scratch_scope`, or at application shutdown.
    """
    spark = rows.sparkSession
    temp_dir = filesystem.TemporaryFolder(spark, get_shared_folder(spark))
    if (scope_dirs := _scope_folders.get()) is not None:
        scope_dirs.append(temp_dir)
    rows.write.parquet(f"{temp_dir.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
    _materialized_folders[materialized_df] = temp_dir
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized within the block on exit. Results must be saved elsewhere first."""
    temp_dirs: list[filesystem.TemporaryFolder] = []
    token = _scope_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def release(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result that is no longer needed. No-op for other DataFrames."""
    if temp_dir := _materialized_folders.pop(df, None):
        temp_dir.remove()


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count, skipping the write if already materialized."""
    if rows in _materialized_folders:
        return rows, rows.count()
    materialized_df, metrics = materialize_measured(rows, n=count("*"))
    return materialized_df, metrics["n"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        temp_dir = filesystem.TemporaryFolder(spark, get_shared_folder(spark))
        zip_path = f"{temp_dir.path}/{__package__}-{uuid.uuid4().hex}.zip"
        filesystem.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_to.add(sc)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
