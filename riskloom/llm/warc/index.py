"""Two-level capture index: sorted lines in compressed blocks, plus a sparse block directory.

Keys start with the reversed host, so captures for a domain and its subdomains are contiguous. A
lookup binary-searches the directory, reads only the blocks that may contain its keys, and then
binary-searches their lines.

Each sort task writes one index file and its block directory. Only the key range of each file is
collected to the driver, and a task loads directories only for the files it searches.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    nullif,
    reverse,
    split,
    struct,
    to_json,
    when,
)

from riskloom.llm.text import ascii_lower
from riskloom.llm.urls import extract_host, extract_path, extract_query
from riskloom.llm.warc.members import ArchiveFolder, Location, MemberWriter
from riskloom.llm.warc.tasks import map_partitions, spread

BLOCK_LINES = 1_000
LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"

_CAPTURE_SCHEMA = (
    f"url string, digest string, record {LOCATION_TYPE}, original {LOCATION_TYPE}"
)
_KEY_RANGE_COLUMNS = {"low": pa.string(), "high": pa.string()}
_BLOCK_COLUMNS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}


def url_key(uri: Column) -> Column:
    """Build a SURT-style index key: `https://a.example.org/p?q#f` becomes `org,example,a)/p?q`.

    A URI without a host is returned unchanged.
    """
    path = coalesce(nullif(extract_path(uri), lit("")), lit("/"))
    return when(extract_host(uri) == "", uri).otherwise(
        concat(_reverse_host(extract_host(uri)), lit(")"), path, extract_query(uri))
    )


def domain_range(domain: Column) -> list[Column]:
    """Return the `low` and `high` key bounds covering a domain and all its subdomains."""
    prefix = _reverse_host(ascii_lower(domain))
    return [
        concat(prefix, lit(")")).alias("low"),
        concat(prefix, lit("-")).alias("high"),
    ]


def write_index(
    captures: DataFrame, archive: str, timestamp: str, block_lines: int
) -> DataFrame:
    """Index `captures` (`url`, `digest`, `record`, `original`) and return each `file` with its key range.

    Sorting on the whole line avoids skew, since captures of a single URL can span partitions.
    """
    capture_json = to_json(struct("url", "digest", "record", "original"))
    lines = captures.select(
        concat_ws(" ", url_key(col("url")), lit(timestamp), capture_json).alias("line")
    )
    write_partition = partial(_write_blocks, archive=archive, block_lines=block_lines)
    return map_partitions(
        lines.orderBy("line"), write_partition, **_KEY_RANGE_COLUMNS, file=pa.string()
    )


def find_blocks(ranges: DataFrame, archive: str, files: DataFrame) -> DataFrame:
    """Pair each key range (`low`, `high`) with the `file`, `offset` and `length` of every overlapping block."""
    # Safe to collect: `files` has one row per task that wrote the index.
    search_partition = partial(
        _search_directory, archive=archive, files=sorted(map(tuple, files.collect()))
    )
    return map_partitions(
        ranges.select("low", "high").distinct().orderBy("low"),
        search_partition,
        **_BLOCK_COLUMNS,
        **_KEY_RANGE_COLUMNS,
    )


def find_captures(ranges: DataFrame, archive: str, files: DataFrame) -> DataFrame:
    """Return each capture whose key falls in any of the `ranges` exactly once. No block is read twice."""
    blocks = spread(
        find_blocks(ranges, archive, files), *_BLOCK_COLUMNS
    ).sortWithinPartitions(*_BLOCK_COLUMNS)
    matches = map_partitions(
        blocks, partial(_search_blocks, archive=archive), details=pa.string()
    )
    return matches.select(
        from_json("details", _CAPTURE_SCHEMA).alias("capture")
    ).select("capture.*")


def _reverse_host(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ",")


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]


def _block_directory_path(index_file: str) -> str:
    return index_file.removesuffix(".cdxj.gz") + ".json"


def _write_blocks(
    rows: Iterable[tuple], archive: str, block_lines: int
) -> Iterator[tuple]:
    folder = ArchiveFolder(archive)
    with MemberWriter(folder, "index/{}.cdxj.gz") as writer:
        directory = [
            (
                _parse_key(block[0]),
                _parse_key(block[-1]),
                writer.append("".join(block).encode()),
            )
            for block in batched((f"{line}\n" for (line,) in rows), block_lines)
        ]
    if directory:
        (low, _, location), (_, high, _) = directory[0], directory[-1]
        with folder.create(_block_directory_path(location.file)) as stream:
            stream.write(json.dumps(directory).encode())
        yield low, high, location.file


def _find_overlapping(entries: Sequence[Sequence], low: str, high: str) -> list:
    """Return the targets of the sorted `(first key, last key, target)` entries that overlap `[low, high]`."""
    start = bisect_left(entries, low, key=itemgetter(1))
    end = bisect_right(entries, high, key=itemgetter(0))
    return [target for _, _, target in entries[start:end]]


def _search_directory(
    ranges: Iterable[tuple], archive: str, files: Sequence[tuple]
) -> Iterator[tuple]:
    folder = ArchiveFolder(archive)

    @lru_cache(maxsize=4)
    def load_directory(file: str) -> list:
        return json.loads(folder.read(_block_directory_path(file)))

    for low, high in ranges:
        for file in _find_overlapping(files, low, high):
            for block in _find_overlapping(load_directory(file), low, high):
                yield *block, low, high


def _search_blocks(requests: Iterable[tuple], archive: str) -> Iterator[tuple]:
    with ArchiveFolder(archive) as folder:
        for block, ranges in groupby(requests, key=itemgetter(0, 1, 2)):
            lines = folder.read_member(Location(*block)).decode().split("\n")[:-1]
            keys, matched_indices = list(map(_parse_key, lines)), set()
            for *_, low, high in ranges:
                matched_indices.update(
                    range(bisect_left(keys, low), bisect_right(keys, high))
                )
            yield from ((lines[i].split(" ", 2)[2],) for i in sorted(matched_indices))
