"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.functions.time import DAY, to_micros
from riskloom.session import STATE_STORE_CONF
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import filesystem
from riskloom.sources.schemas import TABLES
from riskloom.streaming.landing import read_landing

# Spark's watermark starts at the Unix epoch and would drop older rows, so streams measure time from year 1.
_YEAR_ONE = -719_162 * DAY


def to_event_time(time_col: str) -> Column:
    """Convert a column to the shifted timestamp used for watermarks and windows, ignoring the session time zone."""
    return timestamp_micros(to_micros(time_col) - _YEAR_ONE)


def format_duration(micros: int) -> str:
    """Format microseconds as an interval string for watermarks and windows."""
    return f"{micros} microseconds"


def drop_local_duplicates(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Spark's streaming deduplication has no map-side step, so without this a heavily duplicated row
    would overload a single task after the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


@dataclass
class StreamJob(ABC):
    """A streaming job that reads from `landing_dir` and writes its checkpoint and outputs to `output_dir`.

    Job instances are stateless: a new one with the same directories resumes from the checkpoint,
    and reprocessing a batch is idempotent. A backlog is processed in batches of at most
    `max_batch_bytes` per input, oldest files first.
    """

    spark: SparkSession
    landing_dir: str
    output_dir: str
    settings: Settings = DEFAULTS
    _: KW_ONLY
    max_batch_bytes: int | None = 8 * 2**30

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'); if omitted, stop once caught up.

        State is stored in RocksDB rather than on the heap, unless the session already configures a state store.
        """
        for key, value in STATE_STORE_CONF.items():
            self.spark.conf.set(key, self.spark.conf.get(key, value))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer()
            .queryName(self.output_dir)
            .option("checkpointLocation", self._checkpoint)
        )
        return writer.trigger(**trigger).start()

    def stop(self) -> None:
        """Stop this job's active query, if any."""
        for query in self.spark.streams.active:
            if query.name == self.output_dir:
                query.stop()

    def catch_up(self) -> None:
        """Process all available input and wait for completion."""
        self.start().awaitTermination()

    def needs_order(self) -> bool:
        """Return whether input must be delivered in arrival-time order."""
        return False

    def is_closed(self) -> bool:
        """Return whether the input has been marked complete."""
        return False

    @abstractmethod
    def columns_read(self) -> Mapping[str, Sequence[str]]:
        """Return the columns to read from each input table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream and configure its sink."""

    def _types(self, table: str) -> dict[str, str]:
        return {
            name: TABLES[table].columns[name] for name in self.columns_read()[table]
        }

    def _landed(self, table: str) -> DataFrame:
        return read_landing(
            self.spark,
            f"{self.landing_dir}/{table}",
            self._types(table),
            self.max_batch_bytes,
        )

    @property
    def _checkpoint(self) -> str:
        return f"{self.output_dir}/checkpoint"

    def _last_batch(self) -> int:
        """Return the ID of the latest committed batch."""
        if not (
            commits := filesystem.glob(self.spark, f"{self._checkpoint}/commits/[0-9]*")
        ):
            raise FileNotFoundError(f"No batch has finished in {self.output_dir}")
        return max(int(path.rsplit("/", 1)[1]) for path in commits)

    def _watermark(self, batch_id: int) -> int:
        """Read a batch's watermark from the offset log, in `to_event_time` microseconds; 0 before the first batch."""
        if batch_id < 0:
            return 0
        _, metadata, *_ = filesystem.read_bytes(
            self.spark, f"{self._checkpoint}/offsets/{batch_id}"
        ).splitlines()
        return 1000 * json.loads(metadata)["batchWatermarkMs"]

    def _state(self, batch_id: int) -> DataFrame:
        """Read the `key` and `value` of every state store entry as of the end of a batch."""
        return (
            self.spark.read.format("statestore")
            .option("batchId", batch_id)
            .load(self._checkpoint)
        )
