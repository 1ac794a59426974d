"""An FM-index over integer symbols: wavelet-tree ranks and sampled positions."""

from __future__ import annotations

import numpy as np

from hmis_analytics.llm.suffixes import suffix_array


class FMIndex:
    """Finds occurrences of many phrases in one text of symbols from 0 on."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols.astype("i8") + 1, 0)  # 0 marks the end only
        order, _ = suffix_array(text, 1)
        last = text[order - 1]
        self.size = len(text)
        self.levels = max(1, int(last.max()).bit_length())
        self.before = np.searchsorted(np.sort(text), np.arange((1 << self.levels) + 1))
        self._ones, self._zeros = [], []
        row = last
        for level in range(self.levels - 1, -1, -1):
            bit = (row >> level) & 1
            self._ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self._zeros.append(self.size - int(self._ones[-1][-1]))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        self._last = last
        self.sampled = order % sample == 0
        self._samples = order[self.sampled]
        self._nth = np.cumsum(self.sampled) - 1

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the first ``at`` rows of the transformed text."""
        low, high = np.zeros_like(at), at
        for k, level in enumerate(range(self.levels - 1, -1, -1)):
            bit = (symbol >> level) & 1
            ones_low, ones_high = self._ones[k][low], self._ones[k][high]
            low = np.where(bit == 1, self._zeros[k] + ones_low, low - ones_low)
            high = np.where(bit == 1, self._zeros[k] + ones_high, high - ones_high)
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each phrase (a row of symbols)."""
        # Symbols greater than any in the text occur nowhere and have no bits in the tree.
        known = (phrases + 1 < len(self.before) - 1).all(axis=1)
        low, high = np.zeros(len(phrases), "i8"), np.where(known, self.size, 0)
        live = np.flatnonzero(known)
        for symbol in phrases.T[::-1]:
            s = symbol[live] + 1
            low[live] = self.before[s] + self.rank(s, low[live])
            high[live] = self.before[s] + self.rank(s, high[live])
            found = low[live] < high[live]
            high[live[~found]] = low[live[~found]]
            live = live[found]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), "i8")
        going = np.flatnonzero(~self.sampled[rows])
        while len(going):
            symbol = self._last[rows[going]]
            rows[going] = self.before[symbol] + self.rank(symbol, rows[going])
            steps[going] += 1
            going = going[~self.sampled[rows[going]]]
        return self._samples[self._nth[rows]] + steps
