"""A Parquet table with upsert support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskloom.operators.joins import first_per_key
from riskloom.sources import filesystem

_FINISHED = "/_FINISHED."


class KeyedTable:
    """A merge-on-read table with one row per `key`. Each generation is a snapshot followed by deltas.

    An upsert writes only its own rows to a new directory and commits by creating a marker file.
    An interrupted upsert therefore leaves the table unchanged, and named upserts are idempotent.
    After `max_changes` deltas, the next upsert compacts the table into a new generation. Only the
    latest generation is listed or read; older ones are left to the storage retention policy, which
    must preserve `_log`. Assumes a single writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 24
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_changes = max_changes

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._generations() > 0

    def has_applied(self, name: str) -> bool:
        """Return whether the upsert identified by `name` has been committed."""
        return name in self._live().values() or filesystem.exists(
            self.spark, f"{self.path}/_log/applied-{name}"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if not (commits := self._live()):
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        snapshot_path, *delta_paths = commits
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        updates_df = self.spark.read.schema(snapshot_df.schema).parquet(*delta_paths)
        updates_df = updates_df.withColumn("_file", col("_metadata.file_path"))
        return self._merged(
            snapshot_df,
            first_per_key(updates_df, self.key, desc("_file")).drop("_file"),
        )

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Upsert `df`, which must have unique keys. No-op if `name` has already been applied."""
        if name and self.has_applied(name):
            return
        n_generations = self._generations()
        commits = self._live()
        if 0 < len(commits) <= self.max_changes:
            self._write(df, n_generations - 1, len(commits), name)
            return
        for applied_name in set(commits.values()):
            filesystem.touch(self.spark, f"{self.path}/_log/applied-{applied_name}")
        self._write(
            self._merged(self.read(), df) if commits else df, n_generations, 0, name
        )
        filesystem.touch(self.spark, f"{self.path}/_log/generation-{n_generations}")

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows of `df` whose keys are not already in the table."""
        self.upsert(
            df.join(self.read().select(*self.key), self.key, "left_anti")
            if self.exists()
            else df
        )

    def _write(
        self, df: DataFrame, generation: int, commit_no: int, name: str | None
    ) -> None:
        commit_dir = f"{self.path}/{generation:08d}/{commit_no:06d}"
        df.write.mode("overwrite").parquet(commit_dir)
        filesystem.touch(self.spark, f"{commit_dir}{_FINISHED}{name or 'unnamed'}")

    def _generations(self) -> int:
        return filesystem.count_numbered(self.spark, f"{self.path}/_log/generation-")

    def _live(self) -> dict[str, str]:
        """Map the latest generation's committed directories to their upsert names, in commit order."""
        markers = filesystem.glob(
            self.spark, f"{self.path}/{self._generations() - 1:08d}/*{_FINISHED}*"
        )
        return dict(marker.rsplit(_FINISHED, 1) for marker in markers)

    def _merged(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(updates_df.select(*self.key), self.key, "left_anti")
        return unchanged_df.unionByName(updates_df).select(*base_df.columns)
