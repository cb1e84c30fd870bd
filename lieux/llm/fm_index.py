"""FM-index of a sequence of small integers: count and locate many phrases at once with numpy."""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every eighth position keeps its place in the text


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in range(self.bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            ones = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before position ``at``."""
        begin = np.zeros_like(at)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            up = (symbol >> (self.bits - 1 - level)) & 1 == 1
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
            at = np.where(up, zeros + ones[at], at - ones[at])
        return at - begin


class FMIndex:
    """Index of a text of symbols from 1 up; 0 ends a stretch, which no phrase crosses."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        places = self._suffixes(text)
        before = text[places - 1]
        self.tree = WaveletMatrix(before)
        self.before = before
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # A stretch's first symbol is kept as well, so that no walk has to leave its stretch.
        self.known = (places % SAMPLE == 0) | (before == 0)
        self.place = places[self.known]
        self.known_before = np.concatenate([[0], np.cumsum(self.known)])

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Start of each suffix in order, by doubling; each stretch end is a symbol of its own."""
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()))
        width = 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-width or None] = rank[width:] + 1
            key = rank * (int(rank.max()) + 2) + ahead
            order = np.argsort(key, kind="stable")
            new = np.empty_like(rank)
            new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = new
            if rank[order[-1]] == len(text) - 1:
                return order
            width *= 2

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase (row of symbols, padded on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            alive = alive[(lengths[alive] >= back) & (low[alive] < high[alive])] if back > 1 else alive
            symbol = phrases[alive, lengths[alive] - back]
            there = symbol < len(self.first) - 1
            low[alive[~there]] = high[alive[~there]] = 0
            rows, symbol = alive[there], symbol[there]
            low[rows] = self.first[symbol] + self.tree.rank(symbol, low[rows])
            high[rows] = self.first[symbol] + self.tree.rank(symbol, high[rows])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.known[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.first[symbol] + self.tree.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.known[rows[walking]]]
        return self.place[self.known_before[rows]] + steps
