"""Suffix sorting and an FM-index over integer sequences, in numpy."""

from __future__ import annotations

import numpy as np

from quarry.llm.batches import ranges


def suffix_array(keys: np.ndarray, covered: int = 1, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and each suffix's group number (Larsson-Sadakane).

    ``keys[i]`` orders the first ``covered`` symbols of suffix ``i``. Each pass doubles the
    compared length and sorts only the groups that are still tied. With ``depth``, suffixes
    equal in at least that many symbols may stay tied and then share a group number.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    group = np.empty(n, dtype=np.int64)
    tied = np.arange(n)
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1])) if n else np.zeros(0, dtype=bool)
    while tied.size:
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, tied.size))
        members = order[tied]
        group[members] = np.repeat(tied[heads], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not tied.size or (depth is not None and covered >= depth):
            break
        members = order[tied]
        after = members + covered
        second = np.where(after < n, group[np.minimum(after, n - 1)] + 1, 0)
        key = group[members] * (n + 1) + second
        by = np.argsort(key)
        order[tied] = members[by]
        key = key[by]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        covered *= 2
    return order, group


class WaveletTree:
    """Rank queries over an integer sequence, one bit plane per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            counts = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, counts, len(values) - int(counts[-1])))
            values = np.concatenate((values[~ones], values[ones]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end position."""
        low, high = np.zeros_like(ends), ends
        for bit, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            low_ones, high_ones = counts[low], counts[high]
            low = np.where(one, zeros + low_ones, low - low_ones)
            high = np.where(one, zeros + high_ones, high - high_ones)
        return high - low


class FMIndex:
    """Finds patterns in ``text``, whose last symbol 0 occurs nowhere else in it."""

    SAMPLE_STEP = 8

    def __init__(self, text: np.ndarray, n_symbols: int):
        order, _ = suffix_array(text)
        self.last = text[order - 1]
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.tree = WaveletTree(self.last, max(1, int(n_symbols - 1).bit_length()))
        self.sampled = order % self.SAMPLE_STEP == 0
        self.sample_number = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.first_row[symbols] + self.tree.rank(symbols, rows)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all occurrences, and the pattern found at each.

        ``patterns`` has one row per pattern, aligned right and filled with -1 on the left.
        """
        alive = np.arange(len(patterns))
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.last), dtype=np.int64)
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[alive, column]
            longer = symbols >= 0
            moving, symbols = alive[longer], symbols[longer]
            low[moving] = self._step(symbols, low[moving])
            high[moving] = self._step(symbols, high[moving])
            alive = alive[high[alive] > low[alive]]
        counts = (high - low)[alive]
        return self._locate(ranges(low[alive], counts)), np.repeat(alive, counts)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Walk back from each row to a sampled suffix, whose position is known."""
        positions = np.zeros(len(rows), dtype=np.int64)
        walking, steps = np.arange(len(rows)), 0
        while walking.size:
            known = self.sampled[rows]
            positions[walking[known]] = self.samples[self.sample_number[rows[known]]] + steps
            walking, rows = walking[~known], rows[~known]
            rows = self._step(self.last[rows], rows)
            steps += 1
        return positions
