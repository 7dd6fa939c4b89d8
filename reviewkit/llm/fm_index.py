"""FM-index over a sequence of word numbers, for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Zeros are separators, each smaller than the next one."""
    n = len(symbols)
    gaps = symbols == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + n)
    order = np.argsort(rank)
    step = 1
    while True:
        key = rank[order]
        new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        rank = rank * (n + 1) + after
        order = np.argsort(rank)
        step *= 2


class PhraseIndex:
    """Backward search over the Burrows-Wheeler transform, ranks from a wavelet matrix."""

    def __init__(self, symbols: np.ndarray):
        """``symbols`` must end with a separator (0)."""
        order = sort_suffixes(symbols)
        column = symbols[order - 1]
        self.bwt = column
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~ones, dtype=np.int32)))
            self.levels.append((bit, zeros))
            column = np.concatenate([column[~ones], column[ones]])
        run_start = np.concatenate(([True], symbols[:-1] == 0))
        kept = (order % SAMPLE == 0) | run_start[order]
        self.sampled, self.slot, self.positions = kept, np.cumsum(kept) - 1, order[kept]

    def _rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each word before each row of the transform."""
        start = np.zeros_like(row)
        for bit, zeros in self.levels:
            one = word >> bit & 1 == 1
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
        return row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases occur: (phrase row, position) of every occurrence.

        Each row of ``phrases`` ends in its words; ``lengths`` counts them.
        """
        which = np.flatnonzero((phrases.max(1) < len(self.first) - 1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.bwt), np.int64)
        for step in range(phrases.shape[1]):
            more = lengths[which] > step
            word = phrases[which, phrases.shape[1] - 1 - step]
            low = np.where(more, self.first[word] + self._rank(word, low), low)
            high = np.where(more, self.first[word] + self._rank(word, high), high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Walk back to a sampled suffix; no walk crosses a separator, as run starts are sampled."""
        at, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            at[left[done]] = self.positions[self.slot[rows[done]]] + steps
            left, rows, steps = left[~done], rows[~done], steps + 1
            word = self.bwt[rows]
            rows = self.first[word] + self._rank(word, rows)
        return at
