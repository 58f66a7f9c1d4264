"""A wavelet matrix: how often a small number occurs before any place of a long sequence.

The sequence is stored as one row of bits per binary digit, highest digit first. Each row is
ordered by the digits above it, so a rank needs one bit count per row.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, values: np.ndarray, digits: int):
        self.digits = digits
        self._rows: list[tuple[np.ndarray, np.ndarray, int]] = []  # bits in words, ones before each word, zeros
        words = len(values) // 64 + 1
        for digit in reversed(range(digits)):
            ones = (values >> digit & 1).astype(bool)
            packed = np.zeros(words * 8, np.uint8)
            row = np.packbits(ones, bitorder="little")
            packed[:len(row)] = row
            bits = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self._rows.append((bits, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of ``places`` (0 to the length of the sequence)."""
        ends = np.stack([np.zeros_like(places), places])
        for digit, (bits, before, zeros) in zip(reversed(range(self.digits)), self._rows, strict=True):
            word, rest = ends >> 6, (ends & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            ends = zeros + ones if value >> digit & 1 else ends - ones
        return ends[1] - ends[0]

    def count(self, values: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        """How often any of ``values`` occurs before each of ``places``."""
        return sum(self.rank(value, places) for value in values)

    def last_place(self, values: tuple[int, ...], counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The last place from ``low`` to ``high`` before which ``values`` occur at most ``counts`` times."""
        low, high = low.copy(), high.copy()
        while np.any(low < high):
            middle = (low + high + 1) // 2
            fits = self.count(values, middle) <= counts
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low
