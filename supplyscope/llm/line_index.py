"""A minimal perfect hash over 128-bit digests, in numpy.

Each level hashes the digests that earlier levels left over into a bit array of
twice their number; those that meet no other digest claim their bit, the rest go
on. A digest's slot is the rank of its bit among all set bits, so ``n`` digests
get the slots 0 to n-1 at about three bits each. Strangers also get some slot:
a fingerprint beside it tells them apart.
"""

from __future__ import annotations

import numpy as np

LEVELS = 48
_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (high + np.uint64((level + 1) * _STEP % (1 << 64))) ^ low
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build(high: np.ndarray, low: np.ndarray) -> tuple[list[int], bytes]:
    """Sizes of the levels and their bits; the digests must be distinct."""
    sizes, bits, level = [], [], 0
    while len(high):
        if level == LEVELS:
            raise ValueError("the digests to index are not distinct")
        size = (2 * len(high) + 63) // 64 * 64
        at = _place(high, low, level, size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(np.packbits(alone))
        left = ~alone[at]
        high, low, level = high[left], low[left], level + 1
    return sizes, b"".join(b.tobytes() for b in bits)


def slots(sizes: list[int], bits: bytes, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 for some digests that were not indexed."""
    flags = np.unpackbits(np.frombuffer(bits, dtype=np.uint8))
    rank = np.cumsum(flags, dtype=np.int64) - 1
    out = np.full(len(high), -1, dtype=np.int64)
    left, start = np.arange(len(high)), 0
    for level, size in enumerate(sizes):
        at = start + _place(high[left], low[left], level, size)
        found = flags[at] == 1
        out[left[found]] = rank[at[found]]
        left, start = left[~found], start + size
    return out
