"""Vectorized CRC32C in NumPy. Spark's ``crc32`` uses a different polynomial from object stores.

CRCs are linear, so a block's CRC is the XOR of lookup table entries indexed by byte value and position.
Lookups are vectorized across blocks, and the resulting CRCs are reinterpreted as bytes and reduced
repeatedly until a single value remains.
"""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np

# The reflected Castagnoli polynomial, and the mask used as both the initial value and the final XOR.
POLYNOMIAL = 0x82F63B78
ALL_ONES = 0xFFFFFFFF

_BLOCK_SIZE = 256
_BLOCKS_PER_LOOKUP = 256
_ROW_OFFSETS = np.arange(_BLOCK_SIZE, dtype=np.uint16) * 256
# Short inputs are processed as a single block because NumPy call overhead dominates at this size.
_SHORT_INPUT_BYTES = 2048
_SHORT_OFFSETS = np.arange(_SHORT_INPUT_BYTES) * 256
# All 256 byte values, shifted to each of the register's four byte positions.
_REGISTER_BYTES = np.arange(256, dtype=np.uint32) << np.array(
    [[0], [8], [16], [24]], np.uint32
)


def crc32c(data: bytes | memoryview, previous_crc: int = 0) -> int:
    """Compute the CRC32C of ``data``, optionally continuing from the running checksum ``previous_crc``."""
    if len(data) + 4 <= _SHORT_INPUT_BYTES:
        message = np.frombuffer(
            _register_to_preamble(previous_crc ^ ALL_ONES).tobytes() + bytes(data),
            np.uint8,
        )
        return (
            int(
                np.bitwise_xor.reduce(
                    _short_table().take(message + _SHORT_OFFSETS[-len(message) :])
                )
            )
            ^ ALL_ONES
        )
    return int(_row_crcs(np.frombuffer(data, np.uint8).reshape(1, -1), previous_crc)[0])


def part_crcs(data: bytes | memoryview, part_size: int) -> np.ndarray:
    """Return the big-endian CRC of each consecutive part. The last part may be shorter than ``part_size``."""
    values = np.frombuffer(data, np.uint8)
    aligned_size = len(values) - len(values) % part_size
    crcs = (
        _row_crcs(values[:aligned_size].reshape(-1, part_size), 0)
        if aligned_size
        else np.empty(0, np.uint32)
    )
    if aligned_size < len(values):
        crcs = np.append(crcs, crc32c(data[aligned_size:]))
    return crcs.astype(">u4")


def _row_crcs(rows: np.ndarray, previous_crc: int) -> np.ndarray:
    num_rows = len(rows)
    preamble = _register_to_preamble(previous_crc ^ ALL_ONES)
    level = 0
    while True:
        # Left-pad the rows, since leading zeros leave a zero register unchanged.
        length = len(preamble) + rows.shape[1]
        padding = -length % _BLOCK_SIZE if length > _BLOCK_SIZE else 0
        padded = np.zeros((num_rows, padding + length), np.uint8)
        padded[:, padding : padding + len(preamble)] = preamble
        padded[:, padding + len(preamble) :] = rows
        crcs = _block_crcs(padded.reshape(-1, min(length, _BLOCK_SIZE)), level)
        if len(crcs) == num_rows:
            return crcs ^ np.uint32(ALL_ONES)
        rows = crcs.view(np.uint8).reshape(num_rows, -1)
        preamble = preamble[:0]
        level = level + 1


def _block_crcs(blocks: np.ndarray, level: int) -> np.ndarray:
    table = _table(level).ravel()
    offsets = _ROW_OFFSETS[-blocks.shape[1] :]
    crcs = np.empty(len(blocks), "<u4")
    for start in range(0, len(blocks), _BLOCKS_PER_LOOKUP):
        batch = slice(start, start + _BLOCKS_PER_LOOKUP)
        np.bitwise_xor.reduce(
            table.take(blocks[batch] + offsets, mode="wrap"), axis=1, out=crcs[batch]
        )
    return crcs


@lru_cache(maxsize=16)
def _register_to_preamble(register: int) -> np.ndarray:
    """Run the CRC in reverse to find the four bytes that advance a zero register to ``register``."""
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return np.frombuffer(register.to_bytes(4, "little"), np.uint8)


@cache
def _table(level: int) -> np.ndarray:
    """Build the lookup table of CRC contributions for each position and byte value in a block.

    Level 0 blocks contain message bytes. Higher-level blocks contain 64 block CRCs from the previous level.
    """
    if level == 0:
        rows = [_advance_registers(_REGISTER_BYTES[:1], 8)]
        step_bits = 8
    else:
        rows = [_REGISTER_BYTES]
        step_bits = 8 * _BLOCK_SIZE * (_BLOCK_SIZE // 4) ** (level - 1)
    while len(rows) * len(rows[0]) < _BLOCK_SIZE:
        rows.append(_advance_registers(rows[-1], step_bits))
    return np.concatenate(rows[::-1])


@cache
def _short_table() -> np.ndarray:
    table = _table(0)
    while len(table) < _SHORT_INPUT_BYTES:
        table = np.concatenate([_advance_registers(table, 8 * len(table)), table])
    return table.ravel()


def _advance_registers(registers: np.ndarray, num_bits: int) -> np.ndarray:
    """Advance the registers by ``num_bits`` zero bits. ``num_bits`` must be a power of two."""
    table = _build_advance_table(num_bits)
    return np.bitwise_xor.reduce(
        [
            table[byte_index][registers >> 8 * byte_index & 0xFF]
            for byte_index in range(4)
        ]
    )


@cache
def _build_advance_table(num_bits: int) -> np.ndarray:
    if num_bits == 1:
        return _REGISTER_BYTES >> 1 ^ (_REGISTER_BYTES & 1) * np.uint32(POLYNOMIAL)
    return _advance_registers(_build_advance_table(num_bits // 2), num_bits // 2)
