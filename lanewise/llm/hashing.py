"""Hashes of any stretch of a sequence, computed for many stretches at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Odd factors: two for mixing names, then one for each of the two hashes of a stretch of words.
MIX, MIX_2, STRETCH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * MIX + np.asarray(b).astype(np.uint64) * MIX_2
    x = (x ^ (x >> np.uint64(29))) * MIX_2
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=8)
def powers_of(factor: int, room: int) -> np.ndarray:
    """1, factor, factor**2 and so on, modulo 2**64."""
    powers = np.full(room, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Stretches:
    """Hashes of any stretches of a sequence of 64-bit values, equal wherever equal values stand."""

    def __init__(self, values: np.ndarray, lane: int = 0):
        factor, room = STRETCH[lane], 1 << max(16, len(values).bit_length())
        self.back = powers_of(pow(factor, -1, 1 << 64), room)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((mixed(values, lane + 1) if lane else values) * powers_of(factor, room)[:len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start], end - start)
