"""Polynomial hashes of all substrings of a sequence, modulo two to the 64th, in numpy."""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse; kept for later calls."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(4096, 1 << n.bit_length())
        both = []
        for x in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, x, np.uint64)
            row[0] = 1
            both.append(np.cumprod(row, dtype=np.uint64))
        _powers[base] = both[0], both[1]
    up, down = _powers[base]
    return up[:n], down[:n]


class Prefixes:
    """Prefix hashes of ``values``, from which any substring's hash follows."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]) -> None:
        up, self.down = powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def grams(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length``, by its start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE7037ED1A0B428DB)
    return x ^ (x >> np.uint64(29))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x
