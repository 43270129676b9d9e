"""Recompression of a sequence into a run-length grammar, and how far two places in it agree.

A round names each block of equal symbols by the symbol and its count, and then each pair
of a left and a right symbol, where a symbol's side follows from a hash of its name. Names are
hashes of what they stand for, and where symbols begin and end depends on nothing but the
symbols around them, so equal stretches get equal names but for a few at their ends.

To tell how far two places agree, whole symbols are compared: larger and larger ones
while both places begin one, then smaller ones down to the first difference. This takes
about as many comparisons as there are rounds, however long the agreement. Thousands
of pairs of places are compared at once.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.arrays import mixed

_COUNT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Level:
    """The symbols of one round: names, the place where each starts, and for each the
    number of equal ones from it on and up to it."""

    def __init__(self, names: np.ndarray, starts: np.ndarray) -> None:
        self.names, self.starts = names, starts
        heads = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        counts = np.diff(np.append(heads, len(names)))
        index = np.arange(len(names))
        self.upto = index - np.repeat(heads, counts) + 1
        self.onwards = np.repeat(counts, counts) - self.upto + 1
        self.heads, self.counts = heads, counts

    def index(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places)

    def begins(self, places: np.ndarray) -> np.ndarray:
        """Whether a symbol starts at each place."""
        return self.starts[np.minimum(self.index(places), len(self.starts) - 1)] == places

    def compressed(self, turn: int) -> _Level:
        names, starts = self.names[self.heads], self.starts[self.heads]
        blocks = self.counts > 1
        names[blocks] = mixed(names[blocks] + _COUNT * self.counts[blocks].astype(np.uint64))
        left = (mixed(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        first = np.flatnonzero(left[:-1] & ~left[1:])
        names[first] = mixed(names[first] + mixed(names[first + 1] ^ _RIGHT))
        keep = np.ones(len(names), dtype=bool)
        keep[first + 1] = False
        return _Level(names[keep], starts[keep])


class Grammar:
    """A compressed sequence of 64-bit values.

    Its first and last value must occur nowhere else in it, so that every agreement ends.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [_Level(values, np.arange(len(values)))]
        # a round leaves about three of four symbols, so few are left after these rounds
        for turn in range(1, 4 * len(values).bit_length()):
            if len(self._levels[-1].names) <= 8:
                break
            self._levels.append(self._levels[-1].compressed(turn))

    def _agreement(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """The first place from `a` on (or back) at which the sequence differs from that at `b`."""
        a, b = a.copy(), b.copy()
        top = np.zeros(len(a), dtype=np.int64)

        def agreeing(level: _Level, which: np.ndarray) -> np.ndarray:
            """Move past equal symbols, block by block at most; those that could move."""
            i, j = level.index(a[which]), level.index(b[which])
            if back:
                equal = level.names[i - 1] == level.names[j - 1]
                which, i, j = which[equal], i[equal], j[equal]
                steps = -np.minimum(level.upto[i - 1], level.upto[j - 1])
            else:
                equal = level.names[i] == level.names[j]
                which, i, j = which[equal], i[equal], j[equal]
                steps = np.minimum(level.onwards[i], level.onwards[j])
            a[which], b[which] = level.starts[i + steps], level.starts[j + steps]
            return which

        rising = np.arange(len(a))
        for k, level in enumerate(self._levels):
            if not len(rising):
                break
            top[rising] = k
            above = self._levels[k + 1] if k + 1 < len(self._levels) else None
            ready = []
            while len(rising):
                if above is not None:
                    both = above.begins(a[rising]) & above.begins(b[rising])
                    ready.append(rising[both])
                    rising = rising[~both]
                rising = agreeing(level, rising)
            rising = np.concatenate(ready) if ready else rising
        for k in range(len(self._levels) - 2, -1, -1):
            falling = np.flatnonzero(top > k)
            while len(falling):
                falling = agreeing(self._levels[k], falling)
        return a

    def agree_until(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of places, the end of the longest stretch from `a` that also starts at `b`."""
        return self._agreement(a, b, back=False)

    def agree_since(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of places, the start of the longest stretch up to `a` that also ends at `b`."""
        return self._agreement(a, b, back=True)
