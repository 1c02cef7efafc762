"""Test WARC archives for lossless round trips, sequential readability and index block pruning."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import shutil
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from riskloom.llm import jobs
from riskloom.llm.warc import index
from riskloom.llm.warc.archive import Archive, ArchiveLayout, write_archive
from tests.llm.corpus import (
    PAGES_SCHEMA,
    create_test_df,
    generate_text,
    load_sample_rows,
    count_rows_by,
)
from tests.support import get_sample_data_dir, spark_conf

# One URL and one payload are crafted to mimic WARC record syntax.
ROWS = [
    *(
        (
            n,
            f"https://s{n % 5}.example.{'org' if n % 2 else 'com'}/{n}",
            generate_text(n % 3 and n, 20),
        )
        for n in range(120)
    ),
    *((n, "http://hot.test/", f"version {n}") for n in range(200, 260)),
    (300, None, None),
    (301, "", ""),
    (302, "http://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (303, "no scheme", "é\U0001f600\x00"),
    (
        304,
        "http://example.org/é\N{LINE SEPARATOR}\U0001f600",
        generate_text(-1, 200_000),
    ),
    (305, "http://example-shop.org/", "twice"),
    (305, "http://example-shop.org/", "twice"),
    (None, "http://example.com", "twice"),
    (None, "http://example.com/alone", "alone"),
]


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _expected_records(rows: list[tuple]) -> list[tuple]:
    """Return the expected (page_id, payload, record_type, refers_to) for each page."""
    pages = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(page for page in pages if page[0] is not None)
    }
    return [
        (
            (page_id, payload, "response", None)
            if page_id == max_id_by_payload.get(payload)
            else (page_id, payload, "revisit", max_id_by_payload[payload])
        )
        for page_id, payload in pages
    ]


def _read_warc_records(path: Path) -> Iterator[tuple[dict, bytes]]:
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode().removesuffix("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Write an archive with multiple record files, index files and blocks, and return its directory."""
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        layout = ArchiveLayout(max_file_bytes=8000, block_lines=5)
        write_archive(
            create_test_df(spark, ROWS, PAGES_SCHEMA),
            str(archive_dir),
            datetime(2025, 3, 1, tzinfo=UTC),
            layout,
        )
    return archive_dir


def test_edge_case_rows_round_trip_exactly(spark, folder):
    fetched_df = Archive(spark, str(folder)).fetch_urls(
        create_test_df(spark, ROWS, PAGES_SCHEMA)
    )
    assert count_rows_by(
        fetched_df, "page_id", "payload", "record_type", "refers_to"
    ) == Counter(_expected_records(ROWS))


def test_warc_files_are_valid_without_index(folder):
    files = list(folder.glob("records/*.warc.gz"))
    records = [record for file in files for record in _read_warc_records(file)]
    responses = {
        headers["WARC-Record-ID"]: block
        for headers, block in records
        if headers["WARC-Type"] == "response"
    }
    assert len(files) > 3
    assert len(records) == len(ROWS)
    for headers, block in records:
        http_headers, payload = responses[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ].split(b"\r\n\r\n", 1)
        assert block == http_headers + b"\r\n\r\n" + payload * (
            headers["WARC-Type"] == "response"
        )
        assert (
            headers["WARC-Payload-Digest"] == f"sha1:{_compute_payload_digest(payload)}"
        )
        assert headers["WARC-Date"] == "2025-03-01T00:00:00Z"


def test_index_is_sorted_by_reversed_host_and_respects_block_size(folder):
    keys = []
    for block_index in sorted(
        json.loads(file.read_bytes()) for file in folder.glob("index/*.json")
    ):
        for min_key, max_key, (file, offset, length) in block_index:
            lines = gzip.decompress(
                (folder / file).read_bytes()[offset : offset + length]
            ).splitlines()
            block_keys = [line.split(b" ")[0].decode() for line in lines]
            assert (block_keys[0], block_keys[-1], len(block_keys) <= 5) == (
                min_key,
                max_key,
                True,
            )
            keys += block_keys
    assert keys == sorted(keys)
    assert len(keys) == len(ROWS)
    assert "org,example,s1)/1" in keys


def test_lookup_reads_only_matching_index_blocks(spark, folder):
    archive = Archive(spark, str(folder))
    urls_df = spark.createDataFrame(
        zip(["http://S1.example.org/1#top", "http://zz.unknown/"]), "url string"
    )
    key_ranges_df = urls_df.select(
        *(index.url_key(col("url")).alias(bound) for bound in ("low", "high"))
    )
    assert (
        index.find_blocks(key_ranges_df, archive.uri, archive.index_files).count() == 1
    )
    assert count_rows_by(archive.fetch_urls(urls_df), "page_id", "url") == {
        (1, "https://s1.example.org/1"): 1
    }


def test_relocated_archive_supports_domain_lookup_and_ignores_orphan_files(
    spark, folder, tmp_path
):
    relocated_dir = shutil.copytree(folder, tmp_path / "moved")
    # Simulate truncated files left by a lost executor.
    for orphan_file in (
        "records/lost.warc.gz",
        "index/lost.cdxj.gz",
        "index/lost.json",
    ):
        (relocated_dir / orphan_file).write_bytes(b"\x1f\x8b")
    domains_df = spark.createDataFrame(
        zip(["Example.org", "s1.example.org", None]), "domain string"
    )
    fetched_df = Archive(spark, str(relocated_dir)).fetch_domains(domains_df)
    assert sorted(row.page_id for row in fetched_df.collect()) == [
        *range(1, 120, 2),
        302,
        304,
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_test_df(
        spark,
        [(n, "http://a.test/", "x" * (n // 2)) for n in range(2, 6)],
        PAGES_SCHEMA,
    )
    fetched_df = write_archive(
        pages_df, str(tmp_path), layout=ArchiveLayout(min_revisit_bytes=2)
    ).fetch_urls(pages_df)
    assert dict(fetched_df.select("page_id", "refers_to").collect()) == {
        2: None,
        3: None,
        4: 5,
        5: None,
    }


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_archive(create_test_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        .fetch_urls(create_test_df(spark, ROWS[:3], PAGES_SCHEMA))
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_archive(create_test_df(spark, ROWS[:3], PAGES_SCHEMA), str(tmp_path))


def test_job_round_trips_every_page(spark):
    expected = _expected_records(
        [tuple(page.values()) for page in load_sample_rows("pages")]
    )
    actual = count_rows_by(
        jobs.warc_round_trip(spark, get_sample_data_dir("sf0.01")), "*"
    )
    assert actual == Counter(
        (page_id, len(payload), _compute_payload_digest(payload), *metadata)
        for page_id, payload, *metadata in expected
    )
