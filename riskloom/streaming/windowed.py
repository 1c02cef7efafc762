"""Streaming jobs that compute results over event-time windows and finalize them when the windows close.

Event time is divided into slices, and a sliding window covers each slice plus its look-back and look-ahead.
Spark buffers the rows of open windows in the state store, then emits and evicts a window when the watermark
passes its end. The skew-safe batch operator then runs on the emitted rows, so the streaming and batch jobs
share one implementation.

State is keyed by the window and the entire row rather than by account. This deduplicates rows and avoids
skew from hot keys such as pooled accounts. State store overhead is far higher per entry than per byte, so
jobs with large batches can pack several rows of a window into each entry.
"""

from __future__ import annotations

import logging
import uuid
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.time import DAY, floor_to, to_micros
from riskloom.operators.reshape import union_all
from riskloom.runtime import materialize_measured, scratch_scope
from riskloom.sources import filesystem
from riskloom.sources.files import write_parquet
from riskloom.sources.schemas import to_ddl
from riskloom.streaming.job import StreamJob, format_duration, to_event_time

logger = logging.getLogger(__name__)

# Maximum allowed delay between a row's event time and its arrival.
MAX_EVENT_DELAY = DAY

# Sentinel batch ID for the results appended when a stream is closed.
_FINAL_BATCH_ID = -1


@dataclass(frozen=True)
class Input:
    """A table of account events delivered in `received_at` order and filtered by the SQL predicate `needed`."""

    table: str
    columns: Sequence[str]
    needed: str = "true"


@dataclass(kw_only=True)
class WindowedStream(StreamJob):
    """Appends each result to the table `output_dir/settled` exactly once, when it is final.

    A result depends on rows from `look_back` before its timestamp to `look_ahead` after it, and waits for
    the slowest input. `slice_length` defaults to their sum; longer slices store fewer copies of each row
    but increase latency. With `rows_per_entry` above 1, duplicates are removed only when their window
    closes. Neither `slice_length` nor `rows_per_entry` may change over the lifetime of a checkpoint.

    Rows that arrive more than `MAX_EVENT_DELAY` after their event time, or that arrive out of order for an
    already finalized slice, are written to `output_dir/late`. Rows with a null account are dropped.
    """

    inputs: ClassVar[Sequence[Input]]
    result_columns: ClassVar[Mapping[str, str]]
    look_back: ClassVar[int] = 0
    look_ahead: ClassVar[int] = 0

    slice_length: int | None = None
    rows_per_entry: int = 1

    def __post_init__(self):
        self.slice_length = self.slice_length or self.look_back + self.look_ahead

    @abstractmethod
    def _compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Compute `result_columns` from deduplicated inputs, with each result's event time as `result_time`."""

    def columns_read(self) -> Mapping[str, Sequence[str]]:
        return {
            source.table: ("account_id", "event_time", "received_at", *source.columns)
            for source in self.inputs
        }

    def needs_order(self) -> bool:
        return True

    def is_closed(self) -> bool:
        return filesystem.exists(
            self.spark, f"{self.output_dir}/settled/batch={_FINAL_BATCH_ID}"
        )

    def settled(self) -> DataFrame:
        """Return the finalized results."""
        return self._read("settled", self.result_columns).drop("batch")

    def late(self, table: str) -> DataFrame:
        """Return the distinct rows of an input table that were excluded as late."""
        late_df = self._read("late", {table: f"struct<{to_ddl(self._types(table))}>"})
        return late_df.filter(isnotnull(table)).select(f"{table}.*").distinct()

    @scratch_scope()
    def flush(self, batch_id: int | None = None) -> DataFrame:
        """Write provisional results to `output_dir/pending`. They change only if more input arrives.

        Results are computed from the state after `batch_id` (the latest by default), without modifying it.
        """
        return write_parquet(self._unsettled(batch_id), f"{self.output_dir}/pending")

    @scratch_scope()
    def close(self) -> None:
        """Mark the input complete and append all remaining results. No further input is accepted."""
        if not self.is_closed():
            self.catch_up()
            self._append(self._unsettled(), "settled", _FINAL_BATCH_ID)

    def result(self) -> DataFrame:
        if self.is_closed():
            return self.settled()
        last_batch_id = self._last_batch()
        finalized_df = (
            self._read("settled", self.result_columns)
            .filter(col("batch") <= last_batch_id)
            .drop("batch")
        )
        return finalized_df.unionByName(self.flush(last_batch_id))

    def _writer(self) -> DataStreamWriter:
        """Build a writer for closed-window rows plus all new arrivals (null window), with a struct column per input."""
        events, arrivals = [], []
        for source in self.inputs:
            df = self._landed(source.table)
            event_time = to_event_time("event_time").alias("time")
            row = when(isnotnull("account_id"), struct("*"))
            is_overdue = (
                to_micros("received_at") - to_micros("event_time") > MAX_EVENT_DELAY
            )
            arrivals.append(
                df.select(
                    row.alias(source.table), event_time, is_overdue.alias("is_overdue")
                ).dropna()
            )
            # Filtered-out rows still advance the watermark. Spark uses the minimum of multiple watermarks,
            # so adding one on arrival time stops a future-dated event from closing windows early.
            masked_df = df.select(
                when(expr(source.needed) & ~is_overdue, row).alias(source.table),
                event_time,
            )
            events.append(self._bundled(masked_df, source.table))
            events.append(df.select(to_event_time("received_at").alias("time")))

        duration = format_duration(self.look_back + self.slice_length + self.look_ahead)
        window = F.window(
            "time",
            duration,
            format_duration(self.slice_length),
            format_duration(-self.look_back % self.slice_length),
        )
        watermarked_df = union_all(
            stream.withWatermark("time", format_duration(MAX_EVENT_DELAY))
            for stream in events
        )
        emitted_df = self._unbundled(
            watermarked_df.groupBy(window, *self.columns_read()).count()
        )
        return (
            union_all([emitted_df, *arrivals])
            .writeStream.outputMode("append")
            .foreachBatch(self._store)
        )

    def _bundled(self, events: DataFrame, table: str) -> DataFrame:
        """Pack rows that share the same windows into arrays of up to `rows_per_entry`, each with its latest `time`."""
        if (max_rows := self.rows_per_entry) == 1:
            return events

        def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                unsorted.sort_by("at") for unsorted in batches if len(unsorted)
            ):
                segment_ids = batch["stretch"].to_numpy()
                index_in_segment = np.arange(len(batch)) - np.searchsorted(
                    segment_ids, segment_ids
                )
                offsets = np.append(
                    np.flatnonzero(index_in_segment % max_rows == 0), len(batch)
                )
                packed_rows = pa.ListArray.from_arrays(offsets, batch[table])
                yield pa.record_batch(
                    {table: packed_rows, "at": batch["at"].take(offsets[1:] - 1)}
                )

        # A new segment begins at every window start or end.
        ts = unix_micros("time")
        segment_id = floor_to(ts + self.look_back, self.slice_length) + floor_to(
            ts - self.look_ahead, self.slice_length
        )
        return (
            events.select(table, ts.alias("at"), segment_id.alias("stretch"))
            .mapInArrow(
                pack_rows,
                f"{table} array<struct<{to_ddl(self._types(table))}>>, at bigint",
            )
            .select(
                array_compact(table).alias(table), timestamp_micros("at").alias("time")
            )
        )

    def _unbundled(self, entries: DataFrame) -> DataFrame:
        for table in self.columns_read() if self.rows_per_entry > 1 else ():
            entries = entries.withColumn(table, explode_outer(table))
        return entries

    @scratch_scope()
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_closed():
            raise ValueError(
                f"The stream in {self.output_dir} is closed, but more input has landed"
            )
        slice_window_end = (
            floor_to(unix_micros("time"), self.slice_length)
            + self.slice_length
            + self.look_ahead
        )
        is_late = col("is_overdue") | (
            slice_window_end <= self._watermark(batch_id - 1)
        )
        df, metrics = materialize_measured(
            batch_df.filter(isnotnull("window") | is_late),
            late=count_if(isnull("window")),
            **self._extent(),
        )
        logger.info("Batch %d set aside %d late rows", batch_id, metrics["late"])
        if metrics["late"]:
            self._append(
                df.filter("window IS NULL").select(*self.columns_read()),
                "late",
                batch_id,
            )
        if metrics["first"] is not None:
            self._append(
                self._results(df.filter("window IS NOT NULL"), metrics),
                "settled",
                batch_id,
            )

    def _unsettled(self, batch_id: int | None = None) -> DataFrame:
        state = self._state(self._last_batch() if batch_id is None else batch_id)
        return self._results(
            *materialize_measured(
                self._unbundled(state.select("key.*")), **self._extent()
            )
        )

    def _extent(self) -> dict[str, Column]:
        """Return aggregates for the `first` and `last` instant of the windows' slices, which are always consecutive."""
        start = unix_micros(F.min("window.start"))
        end = unix_micros(F.max("window.end")) - 1
        return {"first": start + self.look_back, "last": end - self.look_ahead}

    def _results(self, df: DataFrame, bounds: Mapping[str, int | None]) -> DataFrame:
        tables = {
            name: df.filter(isnotnull(name)).select(f"{name}.*").distinct()
            for name in self.columns_read()
        }
        in_range = unix_micros(to_event_time("result_time")).between(
            bounds["first"], bounds["last"]
        )
        return self._compute(tables).filter(in_range).select(*self.result_columns)

    def _append(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Publish a batch's partition atomically. An existing partition is left as is, so retries are idempotent."""
        batch_dir = f"{self.output_dir}/{table}/batch={batch_id}"
        staging_dir = f"{self.output_dir}/_drafts/{uuid.uuid4().hex}"
        if not filesystem.exists(self.spark, batch_dir):
            df.write.parquet(staging_dir)
            filesystem.publish(self.spark, staging_dir, batch_dir)

    def _read(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        filesystem.make_folder(self.spark, f"{self.output_dir}/{table}")
        return self.spark.read.schema(to_ddl({**columns, "batch": "bigint"})).parquet(
            f"{self.output_dir}/{table}"
        )
