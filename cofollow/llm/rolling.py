"""Hashes of many byte ranges at once.

A text's bytes are the digits of a number in an odd base, modulo 2**64. With the
running sums of those digits kept, the hash of any range costs two look-ups, so
all windows, words or shingles of a text are hashed by whole-array arithmetic.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, ``size`` of each."""
    inverse = pow(base, -1, 1 << 64)
    tables = []
    for factor in (base, inverse):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHash:
    """Hashes of ranges of one byte array."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        size = 1 << max(10, int(len(data)).bit_length())
        powers, self._inverse = _powers(base, size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each range; equal bytes have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])
