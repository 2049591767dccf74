"""Prefix-free parsing of byte strings: phrase borders and substring hashes in numpy."""

from __future__ import annotations

import numpy as np

GRAM = 16      # bytes hashed at each position to find phrase borders
REACH = 48     # a border's hash is the lowest this far to either side
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        _powers = tuple(np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(size - 1, b))])
                        for b in (_BASE, inverse))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substring of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def borders(hashes: Hashes) -> np.ndarray:
    """Positions whose gram hash no other undercuts within REACH on both sides.

    Whether a position is a border depends on the bytes from REACH before it to REACH +
    GRAM after it alone, so equal stretches of text are cut alike.  Text with a short
    period has a border in every period.
    """
    size = len(hashes.sums) - GRAM
    if size < 2 * REACH + 1:
        return np.empty(0, np.int64)
    at = np.arange(size)
    grams = hashes.of(at, at + GRAM)
    low, width = grams, 1
    while 2 * width <= REACH:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    side = np.minimum(low[:size - REACH + 1], low[REACH - width:REACH - width + size - REACH + 1])
    middle = grams[REACH:size - REACH]
    return np.flatnonzero((middle <= side[:len(middle)]) & (middle <= side[REACH + 1:REACH + 1 + len(middle)])) + REACH
