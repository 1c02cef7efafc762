"""Streaming aggregations that upsert into a table and accept out-of-order and arbitrarily late rows.

No row may be dropped, so there is no watermark and state grows with the number of distinct IDs.
State is stored on disk in RocksDB.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    inline,
    max_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from riskloom.decisions.cases import alert_priority
from riskloom.decisions.fusion import recommend_action
from riskloom.functions.time import HOUR, floor_to, from_micros, to_micros
from riskloom.operators.joins import first_per_key
from riskloom.runtime import materialize, scratch_scope
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import TABLES
from riskloom.streaming.job import StreamJob, drop_local_duplicates


class StreamingAggregation(StreamJob):
    """A streaming aggregation that upserts its updated rows into `output_dir/table`, one row per `key`."""

    key: tuple[str, ...]

    @abstractmethod
    def _aggregated(self) -> DataFrame:
        """Build the streaming aggregation."""

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/table", self.key)

    def _writer(self) -> DataStreamWriter:
        return (
            self._aggregated()
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table().has_applied(f"batch-{batch_id}"):
            # Spark commits a batch's state only if all of its rows are computed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._apply(batch_df, f"batch-{batch_id}")

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._table().upsert(batch_df, batch_name)


class HourlyAlertVolume(StreamingAggregation):
    """Counts distinct alerts per hour, action and priority."""

    key = ("hour_start", "recommended_action", "alert_priority")

    def columns_read(self) -> Mapping[str, Sequence[str]]:
        return {"alerts": ("alert_id", "event_time", "model_score")}

    def _aggregated(self) -> DataFrame:
        score = col("model_score")
        return (
            drop_local_duplicates(self._landed("alerts"))
            .dropDuplicates(["alert_id"])
            .groupBy(
                from_micros(floor_to(to_micros("event_time"), HOUR)).alias(
                    "hour_start"
                ),
                recommend_action(score, self.settings.thresholds).alias(
                    "recommended_action"
                ),
                alert_priority(score).alias("alert_priority"),
            )
            .agg(count("*").alias("n_alerts"))
        )


class CaseStatus(StreamingAggregation):
    """Tracks each case's latest state, opening time and number of distinct updates."""

    key = ("case_id",)

    def columns_read(self) -> Mapping[str, Sequence[str]]:
        return {
            "investigations": [
                name
                for name in TABLES["investigations"].columns
                if name != "account_id"
            ]
        }

    def _aggregated(self) -> DataFrame:
        state = struct(
            "transaction_id",
            "case_status",
            "review_outcome",
            "investigator_team",
            "confirmed_loss",
            "recovery_amount",
        )
        return (
            drop_local_duplicates(self._landed("investigations"))
            .dropDuplicates(["case_id", "updated_at"])
            .groupBy("case_id")
            .agg(
                max_by(state, "updated_at").alias("state"),
                F.min("updated_at").alias("opened_at"),
                F.max("updated_at").alias("updated_at"),
                count("*").alias("n_updates"),
            )
            .select("case_id", "state.*", "opened_at", "updated_at", "n_updates")
        )


class DeviceFanout(StreamingAggregation):
    """Writes devices with enough paying accounts to trigger the fan-out rule to `output_dir/devices`.

    State is keyed by device and account, so a heavily shared device such as a kiosk does not cause skew.
    The table stores only an account count and the earliest few uses per device, updated from the changed pairs.
    """

    key = ("device_id",)

    def columns_read(self) -> Mapping[str, Sequence[str]]:
        return {"payments": ("device_id", "account_id", "event_time")}

    def result(self) -> DataFrame:
        return self._devices().read()

    def _devices(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/devices", self.key)

    def _aggregated(self) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which stays the same when the batch is retried.
        payments = (
            self._landed("payments")
            .dropna()
            .withColumn("batch_time", current_timestamp())
        )
        return payments.groupBy("device_id", "account_id").agg(
            F.min("event_time").alias("first_use"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )

    @scratch_scope()
    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert the flagged devices before the counts table, so a retried batch starts from the same counts."""
        threshold = self.settings.rules.linked_accounts
        batch_df = materialize(batch_df)
        counts = batch_df.selectExpr("device_id", "bigint(is_new) AS n_accounts")
        first_uses = batch_df.drop("is_new")
        if self._table().exists():
            existing = materialize(
                self._table()
                .read()
                .join(batch_df.select("device_id").distinct(), "device_id")
            )
            counts = existing.select(*counts.columns).union(counts)
            first_uses = existing.select("device_id", inline("earliest")).unionByName(
                first_uses
            )

        first_uses = first_uses.groupBy("device_id", "account_id").agg(
            F.min("first_use").alias("first_use")
        )
        earliest = (
            first_per_key(first_uses, self.key, "first_use", "account_id", n=threshold)
            .groupBy("device_id")
            .agg(collect_list(struct("account_id", "first_use")).alias("earliest"))
        )
        updated = (
            counts.groupBy("device_id")
            .agg(F.sum("n_accounts").alias("n_accounts"))
            .join(earliest, "device_id")
        )
        updated = materialize(updated)
        time_exprs = (
            "array_min(earliest.first_use) AS first_used",
            "array_max(earliest.first_use) AS fanout_time",
        )
        flagged = updated.filter(col("n_accounts") >= threshold).selectExpr(
            "device_id", "n_accounts", *time_exprs
        )
        self._devices().upsert(flagged, batch_name)
        self._table().upsert(updated, batch_name)
