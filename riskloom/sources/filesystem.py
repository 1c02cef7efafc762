"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves consistently on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching `pattern`."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches `pattern`, without fetching the path names from the JVM."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def count_numbered(spark: SparkSession, prefix: str) -> int:
    """Count files named `<prefix><index>` without listing the directory. Indexes must be contiguous from 0."""

    def is_missing(index: int) -> bool:
        return not exists(spark, f"{prefix}{index}")

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a staging path and renaming it."""
    parent_dir, file_name = path.rsplit("/", 1)
    staging_path = f"{parent_dir}/_{file_name}.{uuid.uuid4().hex}"
    write_bytes(spark, staging_path, content)
    publish(spark, staging_path, path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final `path`, which must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{staging_path} could not be published as {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so partial writes are impossible."""
    write_bytes(spark, path, b"")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A temporary directory under `parent_dir`, deleted at application shutdown unless removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._system, self._location = _resolve(
            spark, f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path: str = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
