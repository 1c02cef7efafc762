"""Write multi-member gzip files and read individual members, on any file system that PyArrow supports."""

from __future__ import annotations

import re
import uuid
import zlib
from typing import NamedTuple, Self

from pyarrow import fs

_GZIP = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_WRITE_BUFFER = 2**20


class Location(NamedTuple):
    """Byte range of a gzip member. `file` is relative to the archive root so the archive can be moved."""

    file: str
    offset: int
    length: int


class ArchiveFolder:
    """Per-task access to an archive's files. Keeps the most recent file open between member reads."""

    def __init__(self, uri: str):
        self._system, self._root = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )
        self._open_name = self._open_file = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def read_member(self, location: Location) -> bytes:
        """Fetch one gzip member with a range read, decompress it and verify its CRC."""
        if location.file != self._open_name:
            self._close()
            self._open_file = self._system.open_input_file(
                f"{self._root}/{location.file}"
            )
            self._open_name = location.file
        return zlib.decompress(
            self._open_file.read_at(location.length, location.offset), _GZIP
        )

    def read(self, relative_path: str) -> bytes:
        """Read an entire file into memory. Intended for small files."""
        with self._system.open_input_stream(
            f"{self._root}/{relative_path}", compression=None
        ) as stream:
            return stream.read()

    def create(self, relative_path: str):
        """Open an output stream to a new file."""
        return self._system.open_output_stream(
            f"{self._root}/{relative_path}", compression=None, buffer_size=_WRITE_BUFFER
        )

    def _close(self) -> None:
        if self._open_file is not None:
            self._open_file.close()


class MemberWriter:
    """Appends gzip members to files named by `path_template`, rolling over once a file reaches `max_bytes`.

    Every file gets a new random name, so two attempts of one task never write to the same file.
    """

    def __init__(
        self, folder: ArchiveFolder, path_template: str, max_bytes: float = float("inf")
    ):
        self._folder = folder
        self._pattern = path_template
        self._max_bytes = max_bytes
        self._stream = None
        self._name = ""
        self._written = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def append(self, content: bytes) -> Location:
        """Write `content` as one gzip member and return its location."""
        if self._stream is None or self._written >= self._max_bytes:
            self._close()
            self._name, self._written = self._pattern.format(uuid.uuid4().hex), 0
            self._stream = self._folder.create(self._name)
        length = self._stream.write(zlib.compress(content, _COMPRESSION_LEVEL, _GZIP))
        self._written += length
        return Location(self._name, self._written - length, length)

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()
