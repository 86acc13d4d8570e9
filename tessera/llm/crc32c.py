"""CRC-32C of many byte strings at once, in the masked form that record files store."""

from __future__ import annotations

import numpy as np

_BLOCK = 64
_MASK_DELTA = np.uint32(0xA282EAD8)
_POLYNOMIAL = 0x82F63B78


def _byte_table() -> np.ndarray:
    t = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        t = np.where(t & 1, (t >> 1) ^ np.uint32(_POLYNOMIAL), t >> 1)
    return t


_TABLE = _byte_table()


def _tables_of(step: np.ndarray) -> np.ndarray:
    """Lookup tables, one per byte of the state, of the linear map that sends bit ``i`` to ``step[i]``."""
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return np.stack([np.bitwise_xor.reduce(np.where(bits, step[8 * b : 8 * b + 8], 0).astype(np.uint32), axis=1) for b in range(4)])


def _apply(tables: np.ndarray, x: np.ndarray) -> np.ndarray:
    return tables[0][x & 255] ^ tables[1][(x >> 8) & 255] ^ tables[2][(x >> 16) & 255] ^ tables[3][x >> 24]


def _zero_blocks() -> list[np.ndarray]:
    """Maps that carry a state over 1, 2, 4, .. blocks of zero bytes."""
    step = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(_BLOCK):
        step = _TABLE[step & 255] ^ (step >> 8)
    maps = []
    for _ in range(32):
        maps.append(_tables_of(step))
        step = _apply(maps[-1], step)
    return maps


_ZERO_BLOCKS = _zero_blocks()


def masked_crc32c(records: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of every record; records have at least four bytes.

    Records are cut into blocks counted from their end.  All blocks are hashed
    side by side from a zero state, which leading zero bytes leave unchanged,
    then carried to the end of their record and combined.
    """
    if not records:
        return np.zeros(0, dtype=np.uint32)
    sizes = np.array([len(r) for r in records])
    blocks = -(-sizes // _BLOCK)
    data = np.frombuffer(b"".join(r.rjust(b * _BLOCK, b"\0") for r, b in zip(records, blocks.tolist())), dtype=np.uint8).copy()
    ends = np.cumsum(blocks)
    for i in range(4):  # the usual all-ones start, folded into the first bytes
        data[ends * _BLOCK - sizes + i] ^= 255
    state = np.zeros(len(data) // _BLOCK, dtype=np.uint32)
    for column in np.ascontiguousarray(data.reshape(-1, _BLOCK).T):
        state = _TABLE[(state ^ column) & 255] ^ (state >> np.uint32(8))
    to_end = np.repeat(ends, blocks) - np.arange(len(state)) - 1
    for power in range(int(to_end.max()).bit_length()):
        far = np.flatnonzero((to_end >> power) & 1)
        state[far] = _apply(_ZERO_BLOCKS[power], state[far])
    crc = ~np.bitwise_xor.reduceat(state, ends - blocks)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + _MASK_DELTA
