"""A compressed full-text index over integer symbols: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence of integers from 0 to ``symbols - 1``, a bit of each symbol per level."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for level in range(self.levels):
            bits = (sequence >> (self.levels - 1 - level)) & 1
            padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
            padded[:len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.words.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]]))
            self.zeros.append(int(len(bits) - bits.sum()))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before the ``position`` beside it."""
        start, end = np.zeros_like(position), position
        for level in range(self.levels):
            bit = (symbol >> (self.levels - 1 - level)) & 1
            ones_start, ones_end = self._ones(level, start), self._ones(level, end)
            start = np.where(bit, self.zeros[level] + ones_start, start - ones_start)
            end = np.where(bit, self.zeros[level] + ones_end, end - ones_end)
        return end - start

    def _ones(self, level: int, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        below = self.words[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[level][word] + np.bitwise_count(below)


class FmIndex:
    """Finds patterns of up to ``depth`` symbols in texts laid end to end, and the smallest owner of a match.

    ``text`` holds non-negative symbols, with 0 between texts; ``owner`` names the owner of
    each position. Only the wavelet matrix, the symbol counts and the owners are kept.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, depth: int):
        self.alphabet, text = np.unique(np.concatenate([[0], text]), return_inverse=True)
        owner = np.concatenate([[np.iinfo(np.int64).max], owner])
        # Suffixes in order of their first ``depth`` symbols, which is all that patterns tell apart.
        following = [np.concatenate([text[k:], np.zeros(k, text.dtype)]) for k in range(depth)]
        order = np.lexsort(following[::-1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.alphabet)))])
        self.preceding = WaveletMatrix(text[order - 1], len(self.alphabet))
        group = np.zeros(len(order), bool)
        group[0] = True
        for symbols in following:
            group[1:] |= np.diff(symbols[order]) != 0
        starts = np.flatnonzero(group)
        self.smallest_owner = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff([*starts, len(order)]))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix interval of each row of ``patterns``, read from its last symbol to its first."""
        place = np.searchsorted(self.alphabet, patterns)
        known = self.alphabet[np.minimum(place, len(self.alphabet) - 1)] == patterns
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.first[-1])
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = np.where(known[:, column], place[:, column], 0)
            low = self.first[symbol] + self.preceding.rank(symbol, low)
            high = self.first[symbol] + self.preceding.rank(symbol, high)
            high = np.where(known[:, column], high, low)
        return low, high
