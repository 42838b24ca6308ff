"""A minimal perfect hash over 128-bit keys, built and probed with NumPy.

Every level is a bit array about twice as long as the keys that are left: a key
that is alone in its cell keeps it, the others go on to the next level.  The
number of set bits before a key's cell is its slot, so ``n`` keys fill the
slots 0 to n-1 and side arrays need no gaps.  The hash stores no keys: one that
it was not built from also gets a slot, or -1, and the caller tells it by a
fingerprint.
"""

from __future__ import annotations

import numpy as np

_LEVEL = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _cells(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return _mix(high ^ _mix(low + _LEVEL * np.uint64(level + 1))) % np.uint64(size)


def build(high: np.ndarray, low: np.ndarray) -> tuple[list[int], bytes]:
    """Level lengths and packed bits for distinct keys ``(high, low)`` of type uint64."""
    sizes, levels = [], []
    while len(high):
        size = max(64, -(-2 * len(high) // 64) * 64)
        cells = _cells(high, low, len(sizes), size)
        alone = np.bincount(cells.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        levels.append(np.packbits(alone))
        left = ~alone[cells]
        high, low = high[left], low[left]
    return sizes, b"".join(x.tobytes() for x in levels)


def slots(sizes: list[int], bits: bytes, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The slot of every key, -1 where no level has its cell set."""
    found = np.full(len(high), -1, np.int64)
    left, start, before = np.arange(len(high)), 0, 0
    packed = np.frombuffer(bits, np.uint8)
    for level, size in enumerate(sizes):
        taken = np.unpackbits(packed[start // 8:(start + size) // 8])
        rank = np.cumsum(taken, dtype=np.int64)
        cells = _cells(high[left], low[left], level, size)
        hit = taken[cells] == 1
        found[left[hit]] = before + rank[cells[hit]] - 1
        left, start, before = left[~hit], start + size, before + int(rank[-1])
    return found
