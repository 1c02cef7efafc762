"""Write pages to an indexed archive and fetch them by URL or domain."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from riskloom.llm.arrays import inline_struct
from riskloom.llm.text import null_to_empty
from riskloom.llm.warc import index, records
from riskloom.llm.warc.members import ArchiveFolder, Location, MemberWriter
from riskloom.llm.warc.tasks import map_partitions, spread
from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, scratch_scope
from riskloom.sources import filesystem

# Records that start in the same file chunk of this size are read sequentially by one task.
_READ_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits for files and index blocks, and the minimum payload size for deduplication."""

    max_file_bytes: int = 10**9
    block_lines: int = index.BLOCK_LINES
    min_revisit_bytes: int = 0


class Archive:
    """Reader for a committed archive at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = filesystem.uri(spark, path)
        self.index_files = spark.read.schema(
            "low string, high string, file string"
        ).parquet(f"{path}/manifest")

    def fetch_urls(self, urls: DataFrame) -> DataFrame:
        """Fetch each record matching any `url` once, ignoring scheme, fragment and host case.

        Returns `page_id`, `url`, `record_type`, `refers_to` and `payload`, all read from the records.
        For a revisit, `refers_to` and `payload` come from the original response. Null and empty URLs
        match pages written with such URLs, unknown URLs match nothing, and other columns are ignored.
        """
        keys = urls.select(
            inline_struct(struct(records.target_uri(null_to_empty("url")).alias("uri")))
        )
        keys = keys.select(index.url_key(col("uri")).alias("low"))
        return self._fetch(keys.withColumn("high", col("low")))

    def fetch_domains(self, domains: DataFrame) -> DataFrame:
        """Fetch all records for each non-null `domain` and its subdomains. See `fetch_urls` for the output."""
        return self._fetch(domains.select(*index.domain_range(col("domain"))).dropna())

    def _fetch(self, ranges: DataFrame) -> DataFrame:
        captures = index.find_captures(ranges, self.uri, self.index_files).select(
            "record.*", "original"
        )
        partitioned_captures = spread(
            captures, "file", floor(col("offset") / _READ_CHUNK_BYTES)
        )
        records_df = map_partitions(
            partitioned_captures.sortWithinPartitions("file", "offset"),
            partial(_read_records, archive=self.uri),
            fields=pa.string(),
            original_fields=pa.string(),
            payload=pa.binary(),
        )
        return records_df.select(
            records.extract_field(col("fields"), records.PAGE_ID)
            .cast("long")
            .alias("page_id"),
            records.extract_field(col("fields"), "WARC-Target-URI").alias("url"),
            records.extract_field(col("fields"), "WARC-Type").alias("record_type"),
            records.extract_field(col("original_fields"), records.PAGE_ID)
            .cast("long")
            .alias("refers_to"),
            "payload",
        )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> Archive:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to a new archive, and index it.

    Identical payloads are deduplicated: the page with the largest `page_id` is stored as a response,
    and the others as revisits that refer to it. Records are dated `captured_at`, which defaults to now.

    Writing the manifest commits the archive. It references only files from task attempts that Spark
    committed, so orphaned files from a lost executor are never read.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL is
    stored as `about:blank`. A null `page_id` sorts first. Duplicate rows each get a record, and
    all rows tied for the largest id are responses. Empty input produces an empty archive, and
    other columns are ignored.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"There is already an archive in {path}")
    for subfolder in ("records", "index"):
        filesystem.make_folder(spark, f"{path}/{subfolder}")
    uri = filesystem.uri(spark, path)
    capture_time = (captured_at or datetime.now()).astimezone(UTC)

    with scratch_scope():
        written_records = map_partitions(
            _build_records(
                pages, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}", layout.min_revisit_bytes
            ),
            partial(_write_records, archive=uri, max_file_bytes=layout.max_file_bytes),
            url=pa.string(),
            digest=pa.string(),
            is_revisit=pa.bool_(),
            record=pa.struct(
                {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
            ),
        )
        captures = _with_original_locations(materialize(written_records))
        index.write_index(
            captures, uri, f"{capture_time:%Y%m%d%H%M%S}", layout.block_lines
        ).write.parquet(f"{path}/manifest")
    return Archive(spark, path)


def _build_records(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Return the URI, payload digest, revisit flag and serialized WARC record for each page."""
    payload = null_to_empty("html").cast("binary")
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        records.target_uri(null_to_empty("url")).alias("uri"),
    )
    metadata = struct(
        page.alias("page"), records.payload_digest(payload).alias("digest")
    )
    pages = pages.select(payload.alias("payload"), inline_struct(metadata))
    duplicate_digests = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("last"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = isnotnull("copies") & ~col("page.page_id").eqNullSafe(
        col("last.page_id")
    )
    original_page = when(is_revisit, col("last"))
    header = records.build_record_header(
        col("page"), original_page, col("digest"), length("payload"), date
    )
    content = records.assemble_record(
        header, when(is_revisit, lit(b"")).otherwise(col("payload"))
    )
    return lookup(pages, materialize(duplicate_digests), ["digest"]).select(
        "page.uri", "digest", is_revisit.alias("is_revisit"), content.alias("content")
    )


def _with_original_locations(captures: DataFrame) -> DataFrame:
    """Add the original response's location to each revisit, avoiding a second lookup at fetch time."""
    responses = captures.filter("NOT is_revisit")
    revisits = captures.filter("is_revisit")
    original_locations = responses.groupBy("digest").agg(
        F.min("record").alias("original")
    )
    return responses.unionByName(
        lookup(revisits, original_locations, ["digest"]), allowMissingColumns=True
    )


def _write_records(
    rows: Iterable[tuple], archive: str, max_file_bytes: int
) -> Iterator[tuple]:
    with MemberWriter(
        ArchiveFolder(archive), "records/{}.warc.gz", max_file_bytes
    ) as writer:
        for *metadata, content in rows:
            yield *metadata, writer.append(content)


def _read_records(captures: Iterable[tuple], archive: str) -> Iterator[tuple]:
    with ArchiveFolder(archive) as sequential_reader, ArchiveFolder(
        archive
    ) as random_access_reader:
        read_original = lru_cache(maxsize=4)(random_access_reader.read_member)
        for *location, original_location in captures:
            fields, payload = records.split_record(
                sequential_reader.read_member(Location(*location))
            )
            if original_location is None:
                yield fields, None, payload
            else:
                yield fields, *records.split_record(
                    read_original(Location(**original_location))
                )
