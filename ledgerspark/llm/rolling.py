"""Hashes of byte ranges from one running sum.

With an odd factor B, the sum of value(byte) * B^i up to each position, taken modulo 2^64, gives the
hash of any range as a difference, divided by B^start. Equal byte strings have equal hashes
wherever they stand; all of it is whole-array arithmetic.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = []
    for factor in (_FACTOR, _INVERSE):
        p = np.full(size, factor, np.uint64)
        p[0] = 1
        powers.append(np.multiply.accumulate(p))
    return powers[0], powers[1]


class RangeHashes:
    """Hashes of ranges of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(12, len(data).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_values()[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for each pair."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def of_all(self, length: int) -> np.ndarray:
        """Hash of every range of one length."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])
