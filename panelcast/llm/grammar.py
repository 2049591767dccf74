"""Recompression of a sequence into a run-length grammar that answers common extensions.

Blocks of one repeated symbol and pairs of unlike symbols are replaced in turn until a single
symbol is left.  Where a replacement begins or ends depends on neighbouring symbols alone, so
equal stretches are replaced alike but for at most one symbol at each side.  Two positions
are compared by climbing the grammar over what agrees and descending to the first difference,
for many pairs of positions at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """Symbols of one level, and how the next one groups them."""

    symbols: np.ndarray
    first: np.ndarray    # of each symbol of the next level, its first symbol here; then the length
    parent: np.ndarray   # of each symbol here, the one of the next level that holds it
    blocks: bool         # groups repeat one symbol; else they are pairs

    def cuts(self, at: np.ndarray) -> np.ndarray:
        """Whether the border before a position lies inside a group."""
        return self.first[self.parent[at]] != at


def _name(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for each distinct key."""
    distinct, names = np.unique(keys, return_inverse=True)
    return names, len(distinct)


def _group(symbols: np.ndarray, n_symbols: int, blocks: bool, rng: np.random.Generator):
    """Starts of the groups, symbols of the next level and how many distinct ones there may be."""
    if blocks:
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        extra = np.diff(first, append=len(symbols)) - 1
    else:
        left = rng.random(n_symbols) < 0.5
        side = left[symbols]
        second = np.concatenate([[False], side[:-1] & ~side[1:]])
        first = np.flatnonzero(~second)
        extra = np.where(np.append(second, False)[first + 1], symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
    grouped, upper = symbols[first].astype(np.int64), np.flatnonzero(extra)
    names, n_new = _name(grouped[upper] * (int(extra.max(initial=0)) + 1) + extra[upper])
    grouped[upper] = n_symbols + names
    return first.astype(np.int32), grouped.astype(np.int32), n_symbols + n_new


class Grammar:
    """Grammar of ``symbols``, whose first and last occur nowhere else."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[Level] = []
        symbols, n_symbols, rng = symbols.astype(np.int32), int(symbols.max()) + 1, np.random.default_rng(1)
        blocks = True
        while len(symbols) > 1:
            first, grouped, n_symbols = _group(symbols, n_symbols, blocks, rng)
            if len(grouped) < len(symbols):
                starts = np.zeros(len(symbols), np.int32)
                starts[first] = 1
                self.levels.append(Level(symbols, np.append(first, np.int32(len(symbols))),
                                         np.cumsum(starts, dtype=np.int32) - 1, blocks))
                symbols = grouped
            if n_symbols > 4 * len(symbols) + 1024:   # keep the numbers small
                symbols, n_symbols = _name(symbols)
            blocks = not blocks

    def extend(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from positions ``a`` and ``b`` on, or before them.

        The positions of a pair differ.  They are borders before a symbol at every level.
        """
        start, a, b = a, a.astype(np.int64), b.astype(np.int64)
        stopped = np.full(len(a), len(self.levels))
        for height, level in enumerate(self.levels):
            going = np.flatnonzero(stopped == len(self.levels))
            if not len(going):
                break
            inside = going[level.cuts(a[going]) | level.cuts(b[going])]
            differs = self._step(level, a, b, inside, back)
            # After rests of blocks that differ in length, the next symbols differ.
            stopped[inside[differs | level.cuts(a[inside]) | level.cuts(b[inside])]] = height
            going = going[stopped[going] == len(self.levels)]
            a[going], b[going] = level.parent[a[going]], level.parent[b[going]]
        for height in range(len(self.levels) - 2, -1, -1):
            below, level = np.flatnonzero(stopped > height), self.levels[height]
            a[below], b[below] = level.first[a[below]], level.first[b[below]]
            self._step(level, a, b, below, back)
        return start - a if back else a - start

    @staticmethod
    def _step(level: Level, a: np.ndarray, b: np.ndarray, which: np.ndarray, back: bool) -> np.ndarray:
        """Move chosen pairs over one symbol, or the rest of a block, that agrees; true where none does."""
        x, y = a[which], b[which]
        differs = level.symbols[x - back] != level.symbols[y - back]
        if not level.blocks:
            size = np.ones(len(x), np.int64)
        elif back:
            size = np.minimum(x - level.first[level.parent[x - 1]], y - level.first[level.parent[y - 1]])
        else:
            size = np.minimum(level.first[level.parent[x] + 1] - x, level.first[level.parent[y] + 1] - y)
        size = np.where(differs, 0, -size if back else size)
        a[which], b[which] = x + size, y + size
        return differs
