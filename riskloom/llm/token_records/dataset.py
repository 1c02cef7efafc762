"""Writing documents as indexed token records, and reading them back in order, by id or shuffled."""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.rows import hash_range
from riskloom.llm.text import null_to_empty
from riskloom.llm.token_records.encoding import Encoder
from riskloom.llm.token_records.framing import (
    FRAME_BYTES,
    frame_records,
    unframe_records,
)
from riskloom.llm.tokens import DEFAULT_TOKENIZER
from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.runtime import (
    materialize,
    materialize_measured,
    scratch_scope,
    ship_library,
    get_shuffle_partitions,
)
from riskloom.sources import filesystem

# Approximate number of bytes a task encodes or reads at a time.
_SLICE_BYTES = 2**22
_INDEX_BATCH_ROWS = 10_000
_ID_SKEW_THRESHOLD = 1_000

_WRITTEN_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "number": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_token_records(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    file_bytes: int = 2**30,
) -> TokenRecords:
    """Tokenize each row of `docs`, append `end_id`, and write the records to a new dataset sorted by `doc_id`.

    Token ids match the `tokenizers` library's output for `tokenizer_file`, which defaults to `DEFAULT_TOKENIZER`
    in `$TOKENIZER_DIR` and is read only on the driver. Output rolls over to a new file once the current one
    reaches `file_bytes`. Texts are shuffled once for the sort; token ids are never shuffled.

    Writing the manifest commits the dataset. The index references only files from task attempts
    that Spark committed, so orphaned files from a lost executor are never read.

    A null or empty text produces a record containing only `end_id`, and texts are never truncated. Null ids
    sort last, and ties on id are broken by a hash of the text. Duplicate rows each get a record,
    empty input produces an empty dataset, and other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{path}/manifest.json"):
        raise FileExistsError(f"There are already token records in {path}")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()
    encoder = Encoder(tokenizer_json.decode())
    if not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(f"The end id {end_id} does not fit the ids of this tokenizer")
    ship_library(spark)
    filesystem.make_folder(spark, f"{path}/records")
    write_partition = partial(
        _write_partition,
        uri=filesystem.uri(spark, path),
        encoder=spark.sparkContext.broadcast(encoder),
        ending=np.array(end_id, encoder.id_type).tobytes(),
        file_bytes=file_bytes,
    )
    n_tokens = expr(f"(length - {FRAME_BYTES}) DIV {encoder.id_type.itemsize}")
    with scratch_scope():
        entries = (
            _sort_documents(docs)
            .mapInArrow(write_partition, from_arrow_schema(_WRITTEN_RECORD_SCHEMA))
            .withColumn("n_tokens", n_tokens)
        )
        entries, totals = materialize_measured(
            entries, n_records=count("*"), n_tokens=zeroifnull(F.sum(n_tokens))
        )
        _build_index(entries, encoder.id_type.itemsize).write.mode("overwrite").parquet(
            f"{path}/index"
        )
    metadata = {
        "id_type": encoder.id_type.str,
        "end_id": end_id,
        "tokenizer": hashlib.sha256(tokenizer_json).hexdigest(),
    }
    filesystem.write_bytes(
        spark, f"{path}/manifest.json", json.dumps(metadata | totals).encode()
    )
    return TokenRecords(spark, path)


class TokenRecords:
    """Reader for a committed token record dataset in the directory `path`.

    `index` has one row per record: the zero-based `record_no`, `doc_id`, `start` (the total token count of all
    preceding records), `n_tokens`, and the record's `file`, byte `offset` and `length`. All read methods return the
    first three columns plus `ids`, and fail with the file and offset if a record's length or checksums are invalid.
    With `packed`, token ids are returned as a single binary value of little-endian unsigned 32-bit integers,
    which is much cheaper to transfer than an array.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not filesystem.exists(spark, f"{path}/manifest.json"):
            raise FileNotFoundError(f"No token records have been finished in {path}")
        self.manifest = json.loads(
            filesystem.read_bytes(spark, f"{path}/manifest.json")
        )
        self.index = spark.read.parquet(f"{path}/index")
        self._uri = filesystem.uri(spark, path)
        self._partitions = get_shuffle_partitions(spark)

    def read(self, packed: bool = False) -> DataFrame:
        """Read all records using large contiguous range reads."""
        return self._fetch(self._by_stretch(self.index), packed)

    def find(self, doc_ids: DataFrame, packed: bool = False) -> DataFrame:
        """Read only the records whose `doc_id` is in `doc_ids` (null-safe), returning each record once."""
        distinct_ids = doc_ids.select(col("doc_id").alias("wanted")).distinct()
        entries = self.index.join(
            distinct_ids, col("doc_id").eqNullSafe(col("wanted")), "left_semi"
        )
        return self._fetch(self._by_stretch(entries), packed)

    def shuffled(self, seed: int, packed: bool = False) -> DataFrame:
        """Read all records in a random order that is global across partitions and depends only on `seed`.

        Only the index is shuffled; each record is then read directly from its file offset.
        """
        shuffle_key = xxhash64(lit(seed), "record_no")
        partitioned = self.index.repartitionById(
            self._partitions, hash_range(shuffle_key, self._partitions)
        )
        return self._fetch(partitioned.sortWithinPartitions(shuffle_key), packed)

    def _by_stretch(self, entries: DataFrame) -> DataFrame:
        """Partition index entries by file and byte range, sorting each partition by `record_no`.

        An entry is far smaller than its record, so AQE must not coalesce these partitions.
        """
        partitioned = entries.repartition(
            self._partitions, "file", floor(col("offset") / _SLICE_BYTES)
        )
        return partitioned.sortWithinPartitions("record_no")

    def _fetch(self, entries: DataFrame, packed: bool) -> DataFrame:
        ship_library(entries.sparkSession)
        read_partition = partial(
            _read_partition,
            uri=self._uri,
            id_type=np.dtype(self.manifest["id_type"]),
            packed=packed,
        )
        ids_sql_type = "binary" if packed else "array<int>"
        return entries.mapInArrow(
            read_partition,
            f"record_no bigint, doc_id bigint, start bigint, ids {ids_sql_type}",
        )


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, globally sorted by id and text hash.

    Range partitioning sends all rows with the same sort key to one task. If the ids are skewed,
    the rows are first materialized with a unique serial number as a tiebreaker.
    """
    df = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    if (
        not df.groupBy("doc_id")
        .count()
        .where(col("count") > _ID_SKEW_THRESHOLD)
        .isEmpty()
    ):
        df = materialize(df.withColumn("serial", monotonically_increasing_id()))
        sort_keys = [*sort_keys, "serial"]
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _build_index(entries: DataFrame, bytes_per_id: int) -> DataFrame:
    """Convert per-file positions to global record numbers and token offsets, using running totals over the files."""
    file_totals = entries.groupBy("file").agg(
        count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )
    running_sums = {"all_records": col("records"), "all_tokens": col("tokens")}
    return lookup(
        entries,
        DistributedOrdering(materialize(file_totals), [], ["file"]).running(
            sums=running_sums
        ),
        ["file"],
    ).selectExpr(
        "all_records - records + number AS record_no",
        "doc_id",
        f"all_tokens - tokens + (offset - number * {FRAME_BYTES}) DIV {bytes_per_id} AS start",
        "n_tokens",
        "file",
        "offset",
        "length",
    )


def _open_filesystem(uri: str) -> fs.FileSystem:
    base_fs, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(root, base_fs)


def _slice_by_size(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Split the batch into slices of approximately `_SLICE_BYTES` bytes."""
    return _split_at_breaks(
        batch, np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // _SLICE_BYTES) > 0
    )


def _split_at_breaks(
    batch: pa.RecordBatch, breaks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split the batch after each row where the `breaks` mask is true."""
    bounds = [0, *np.flatnonzero(breaks) + 1, len(batch)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(bounds)
        if start < end
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Broadcast[Encoder],
    ending: bytes,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def encode_records() -> Iterator[tuple[int, int, int | None, bytes]]:
        file_no = offset = 0
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in _slice_by_size(batch, pc.binary_length(batch["text"]))
        ):
            records = frame_records(
                [ids + ending for ids in encoder.value.encode(batch_slice["text"])]
            )
            for doc_id, record in zip(batch_slice["doc_id"].to_pylist(), records):
                yield file_no, offset, doc_id, record
                offset += len(record)
                if offset >= file_bytes:
                    file_no, offset = file_no + 1, 0

    def write_records() -> Iterator[tuple]:
        for file_no, records in groupby(encode_records(), itemgetter(0)):
            # The random suffix prevents two attempts of the same task from writing to the same file.
            file = f"records/{TaskContext.get().partitionId():07d}-{file_no:06d}-{uuid.uuid4().hex[:16]}.tfrecord"
            with _open_filesystem(uri).open_output_stream(
                file, compression=None, buffer_size=_SLICE_BYTES
            ) as stream:
                for record_idx, (_, offset, doc_id, record) in enumerate(records):
                    yield doc_id, file, record_idx, offset, stream.write(record)

    for entries in batched(write_records(), _INDEX_BATCH_ROWS):
        yield pa.record_batch(
            list(map(list, zip(*entries))), schema=_WRITTEN_RECORD_SCHEMA
        )


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str, id_type: np.dtype, packed: bool
) -> Iterator[pa.RecordBatch]:
    open_cached = lru_cache(maxsize=64)(_open_filesystem(uri).open_input_file)

    def read_records(entries: pa.RecordBatch) -> Iterator[bytes]:
        """Yield each entry's record, fetching contiguous records in a file with a single range read."""
        offsets = entries["offset"].to_numpy()
        record_numbers = entries["record_no"].to_numpy()
        for run in _split_at_breaks(
            entries, (np.diff(record_numbers) != 1) | (offsets[1:] == 0)
        ):
            bounds = np.cumulative_sum(
                run["length"].to_numpy(), include_initial=True
            ).tolist()
            content = open_cached(run["file"][0].as_py()).read_at(
                bounds[-1], run["offset"][0].as_py()
            )
            yield from (content[start:end] for start, end in pairwise(bounds))

    for entries in (
        batch_slice
        for batch in batches
        for batch_slice in _slice_by_size(batch, batch["length"])
    ):
        payloads = unframe_records(list(read_records(entries)))
        if None in payloads:
            (entry,) = entries.slice(payloads.index(None), 1).to_pylist()
            raise OSError(
                f"The record at byte {entry['offset']} of {uri}/{entry['file']} is damaged"
            )
        ids = np.frombuffer(b"".join(payloads), id_type).astype("<i4")
        token_offsets = np.cumulative_sum(
            [len(payload) // id_type.itemsize for payload in payloads],
            dtype="<i4",
            include_initial=True,
        )
        if packed:
            ids_column = pa.Array.from_buffers(
                pa.binary(),
                len(payloads),
                [None, *map(pa.py_buffer, (4 * token_offsets, ids))],
            )
        else:
            ids_column = pa.ListArray.from_arrays(token_offsets, ids)
        yield entries.select(["record_no", "doc_id", "start"]).append_column(
            "ids", ids_column
        )
