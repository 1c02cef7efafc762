"""Read input tables from a shared data directory or from per-table paths."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import filesystem
from riskloom.sources.files import conform_to_schema, read_table
from riskloom.sources.fingerprints import files_checksum
from riskloom.sources.schemas import TABLES


@dataclass(frozen=True)
class TablePaths:
    """Per-table `paths` with a fallback `folder` for the other tables. Accepted as any job's `data_dir`."""

    paths: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None

    def __post_init__(self):
        if unknown := sorted(set(self.paths) - set(TABLES)):
            raise ValueError(
                f"There are no tables named {unknown}; the tables are {list(TABLES)}"
            )


class Tables:
    """Reads the table NAME from `NAME.parquet`, `NAME.csv` or the directory `NAME` in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str | TablePaths):
        self.spark = spark
        self.data_dir = (
            data_dir
            if isinstance(data_dir, TablePaths)
            else TablePaths(folder=str(data_dir).rstrip("/"))
        )
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str | None:
        """Return the table's path, or None if the table is not found."""
        if name in self.data_dir.paths or self.data_dir.folder is None:
            return self.data_dir.paths.get(name)
        candidates = (
            f"{self.data_dir.folder}/{name}{suffix}"
            for suffix in (".parquet", ".csv", "")
        )
        return next(
            (path for path in candidates if filesystem.exists(self.spark, path)), None
        )

    def file_checksums(self, *names: str) -> list[int | None]:
        """Return a checksum of each table's file names, sizes and modification times (None for a missing table)."""
        return [
            path and files_checksum(self.spark, path) for path in map(self.path, names)
        ]

    def raw(self, name: str) -> DataFrame:
        """Read a table without deduplicating it."""
        df = self.optional(name)
        if df is None:
            raise FileNotFoundError(
                f"No table named {name} in {self.data_dir.folder or 'the given paths'}"
            )
        return df

    def optional(self, name: str) -> DataFrame | None:
        """Read a table without deduplicating it, or return None if it is not found."""
        if name not in self._opened:
            if (path := self.path(name)) is None:
                return None
            schema = TABLES[name]
            required = [
                column
                for column in schema.key + schema.required
                if column not in schema.defaults
            ]
            df = read_table(self.spark, path, schema.columns, required)
            self._opened[name] = conform_to_schema(df, schema.columns, schema.defaults)
        return self._opened[name]

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Return distinct rows with the table's key and `columns` (all columns by default).

        Only the selected columns are read and shuffled, and rows are deduplicated map-side before the shuffle.
        """
        df = self.raw(name)
        if columns:
            df = df.select(*dict.fromkeys(TABLES[name].key + columns))
        return df.distinct()

    def payments(self, *columns: str) -> DataFrame:
        """Return the ID, account, event time and `columns` of distinct payments with a non-null account."""
        df = self.distinct("payments", "account_id", "event_time", *columns)
        return df.filter("account_id IS NOT NULL")

    def logins(self, *columns: str) -> DataFrame:
        """Return the ID, account, event time and `columns` of distinct logins with a non-null account."""
        df = self.distinct("login_events", "account_id", "event_time", *columns)
        return df.filter("account_id IS NOT NULL")

    def scores(self, *columns: str) -> DataFrame:
        """Return the score log's `columns` for each scored payment, partitioned for a join on `transaction_id`.

        The log grows with the payments table, so hint a sort-merge join to keep either side from being broadcast.
        """
        df = self.raw("score_log").select("transaction_id", *columns)
        return df.dropDuplicates(["transaction_id"]).hint("merge")

    def payment_alerts(self, *columns: str) -> DataFrame:
        """Return distinct payment alerts with `alert_id`, `transaction_id` and `columns`."""
        df = self.raw("alerts").filter("entity_type = 'transaction'")
        return df.selectExpr(
            "alert_id", "entity_id AS transaction_id", *columns
        ).distinct()
