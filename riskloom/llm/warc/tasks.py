"""Run file I/O inside Spark tasks, streaming rows through Arrow in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.runtime import ship_library, get_shuffle_partitions

_BATCH_ROWS = 10_000
_BATCH_PAYLOAD_BYTES = 2**23


def spread(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition read requests by `keys` into a fixed number of partitions.

    Requests are far smaller than the data they fetch, so AQE must not coalesce these partitions.
    """
    return requests.repartition(get_shuffle_partitions(requests.sparkSession), *keys)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterable[tuple]], Iterable[tuple]],
    **columns: pa.DataType,
) -> DataFrame:
    """Apply the generator `func` to each partition's rows as tuples. `columns` defines the output schema."""
    ship_library(rows.sparkSession)
    schema = pa.schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in _batch_rows(func(input_rows)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    return rows.mapInArrow(process_partition, from_arrow_schema(schema))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, payload_bytes = [], 0
    for row in rows:
        chunk.append(row)
        payload_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(chunk) == _BATCH_ROWS or payload_bytes >= _BATCH_PAYLOAD_BYTES:
            yield chunk
            chunk, payload_bytes = [], 0
    if chunk:
        yield chunk
