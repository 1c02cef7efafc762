"""Vectorized CRC-32C checksums (Castagnoli; RFC 3720). The standard library does not provide CRC-32C.

CRCs are linear: the CRC of two concatenated blocks is the first block's CRC, advanced by the length of
the second, XORed with the second block's CRC. Adjacent words are combined this way in a pairwise tree
reduction, with two vectorized table lookups per level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np

# The generator polynomial in reflected bit order.
_POLYNOMIAL = np.uint32(0x82F63B78)
# This prefix takes a zeroed register to the all-ones initial value, so left-padding it with zeros is safe.
_PREAMBLE = bytes.fromhex("54641f64")
_WORD_POWER = 2


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each message."""
    indices_by_power = defaultdict(list)
    for index, message in enumerate(messages):
        indices_by_power[(len(_PREAMBLE) + len(message) - 1).bit_length()].append(index)

    checksums = np.empty(len(messages), np.uint32)
    for power, indices in indices_by_power.items():
        padded = b"".join(
            (_PREAMBLE + messages[index]).rjust(2**power, b"\0") for index in indices
        )
        registers = np.frombuffer(padded, "<u4")
        for block_power in range(_WORD_POWER, power):
            registers = _advanced(registers[::2], block_power) ^ registers[1::2]
        checksums[indices] = ~_advanced(registers, _WORD_POWER)
    return checksums


def _advanced(registers: np.ndarray, power: int) -> np.ndarray:
    """Return the CRC registers advanced by 2 ** `power` zero bytes."""
    low_table, high_table = _build_lookup_tables(power)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _build_lookup_tables(power: int) -> np.ndarray:
    """Build the tables that advance a register's low and high 16 bits by 2 ** `power` zero bytes."""
    registers = np.arange(2**16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    if power:
        return _advanced(_advanced(registers, power - 1), power - 1)
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
    return registers
