"""Fingerprint job inputs to detect whether they have changed when a job resumes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, zeroifnull

from riskloom.sources import filesystem


def checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate over all columns. It is additive across subsets and 0 if empty."""
    return zeroifnull(F.sum(xxhash64(*df.columns).cast("decimal(28, 0)")))


def files_checksum(spark: SparkSession, path: str) -> int:
    """Checksum the paths, sizes and modification times of the files at `path` without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files_df = files_df.select("path", "length", "modificationTime")
    return int(files_df.agg(checksum(files_df)).first()[0])


def compute_digest(description: str) -> str:
    """Return a truncated SHA-256 digest of a job's input description."""
    return hashlib.sha256(description.encode()).hexdigest()[:16]


def claim_folder(spark: SparkSession, path: str, description: str) -> str:
    """Reserve the directory at `path` for runs with the same input `description`, and return its digest."""
    digest = compute_digest(description)
    if filesystem.any_match(spark, f"{path}/inputs.*") and not filesystem.exists(
        spark, f"{path}/inputs.{digest}"
    ):
        raise ValueError(
            f"{path} was begun with other data or settings, or other models; choose a new output_dir"
        )
    filesystem.touch(spark, f"{path}/inputs.{digest}")
    return digest
