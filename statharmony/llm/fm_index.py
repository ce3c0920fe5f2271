"""A full-text index of word numbers: finds every place of a phrase by backward search."""

from __future__ import annotations

import numpy as np

#: Words are numbered from here on; smaller numbers end the text (0) and part it (1).
END, GAP, FIRST_WORD = 0, 1, 2
#: Every so many positions of the text are stored; others are reached from there.
SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes of ``text``, which ends in END.
    Only suffixes that are still alike after a round are sorted again."""
    n = len(text)
    bits = max(1, int(text.max()).bit_length())
    depth = 62 // bits
    padded = np.concatenate((text.astype(np.int64), np.zeros(depth, np.int64)))
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key = key << bits | padded[k:k + n]
    rank = np.empty(n, np.int64)
    alike = np.argsort(key, kind="stable")
    key = key[alike]
    base = np.arange(n)
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1]))
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        rank[alike] = base[first][group]
        open_ = np.diff(np.concatenate((first, [len(alike)])))[group] > 1
        if not open_.any():
            order = np.empty(n, np.int64)
            order[rank] = np.arange(n)
            return order
        alike, base = alike[open_], base[open_]
        key = rank[alike] << 32 | rank[alike + depth]
        sort = np.argsort(key, kind="stable")
        alike, key = alike[sort], key[sort]
        depth *= 2


class WaveletRanks:
    """How often a number occurs before a position, one bit of it at a time."""

    def __init__(self, values: np.ndarray, n_values: int):
        self.levels = []
        for bit in range(max(1, (n_values - 1).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32))), len(values) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))
        self.first = self._descend(np.arange(n_values), np.zeros(n_values, np.int64))

    def _descend(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones[place]
            place = np.where(value >> bit & 1, zeros + before, place - before)
        return place

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before ``place``."""
        return self._descend(value, place) - self.first[value]

    def at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number at ``place`` and how often it occurs before."""
        value = np.zeros(len(place), np.int64)
        for bit, ones, zeros in self.levels:
            before = ones[place]
            one = ones[place + 1] > before
            value |= one.astype(np.int64) << bit
            place = np.where(one, zeros + before, place - before)
        return value, place - self.first[value]


class PhraseIndex:
    """Index of ``text``: word numbers from FIRST_WORD up to below ``n_values``,
    with GAP between passages."""

    def __init__(self, text: np.ndarray, n_values: int):
        text = np.concatenate((text, [END])).astype(np.int64)
        order = suffix_order(text)
        self.ranks = WaveletRanks(text[order - 1], n_values)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_values))))
        self.stored = order % SAMPLE == 0
        self.stored_before = np.cumsum(self.stored) - 1
        self.positions = order[self.stored]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the sorted suffixes that begin with each phrase."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.stored))
        open_ = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            open_ = open_[(lengths[open_] >= back) & (low[open_] < high[open_])]
            word = phrases[open_, lengths[open_] - back]
            low[open_] = self.smaller[word] + self.ranks.rank(word, low[open_])
            high[open_] = self.smaller[word] + self.ranks.rank(word, high[open_])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, stepping back to a stored one."""
        found, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.stored[rows]
            found[open_[known]] = self.positions[self.stored_before[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            word, before = self.ranks.at(rows)
            rows, steps = self.smaller[word] + before, steps + 1
        return found
