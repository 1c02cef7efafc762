"""TFRecord framing: each record holds the payload length, length checksum, payload and payload checksum.

The length has its own checksum so that readers can detect a corrupt length. Checksums are
masked with a rotation and an offset, because a CRC over data that embeds its own CRCs is weak.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from riskloom.llm.token_records.crc32c import crc32c

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_MASK_OFFSET = np.uint32(0xA282EAD8)

FRAME_BYTES = _LENGTH.size + 2 * _CHECKSUM.size


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload as a record with its length and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def unframe_records(records: Sequence[bytes]) -> list[bytes | None]:
    """Return each record's payload, or None if its length or either checksum is invalid."""
    payloads = [
        record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size] for record in records
    ]
    return [
        payload if expected == record else None
        for payload, expected, record in zip(payloads, frame_records(payloads), records)
    ]


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    return list(
        map(
            _CHECKSUM.pack,
            ((checksums >> 15 | checksums << 17) + _MASK_OFFSET).tolist(),
        )
    )
