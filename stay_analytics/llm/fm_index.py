"""FM-index over sequences of integers: backward search on a wavelet matrix.

Searches run for many patterns at once; numpy takes one step of all of them
together.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, longest: int) -> np.ndarray:
    """Order of the suffixes, which must all differ within ``longest`` symbols."""
    rank, n, size = text.astype(np.int64), len(text), 1
    order = np.argsort(rank, kind="stable")
    while size < longest:
        following = np.zeros(n, np.int64)
        following[:-size] = rank[size:] + 1
        key = rank * (int(rank.max(initial=0)) + 2 + n) + following
        order = np.argsort(key, kind="stable")
        sorted_keys = key[order]
        rank[order] = np.cumsum(np.r_[0, sorted_keys[1:] != sorted_keys[:-1]])
        size *= 2
    return order


class WaveletMatrix:
    """Ranks of symbols in a sequence, from one packed bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.levels = []
        n, begin = len(symbols), np.zeros(alphabet, np.int64)
        codes = np.arange(alphabet)
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((n // 64 + 1) * 64, np.uint8)
            padded[:n] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]].astype(np.int32)
            zeros = n - int(ones.sum())
            self.levels.append((bit, packed, before, zeros))
            begin = self._down(begin, (codes >> bit & 1).astype(bool), packed, before, zeros)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.begin = begin

    @staticmethod
    def _down(at: np.ndarray, one: np.ndarray, packed: np.ndarray, before: np.ndarray, zeros: int) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word] + np.bitwise_count(packed[word] & low)
        return np.where(one, zeros + ones, at - ones)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        for bit, *level in self.levels:
            at = self._down(at, (symbol >> bit & 1).astype(bool), *level)
        return at - self.begin[symbol]


class FMIndex:
    """Index of sequences that each belong to an owner.

    ``text`` holds the sequences, each closed by a symbol that occurs once.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, longest: int) -> None:
        self.text, self.owner = text, owner
        order = suffix_array(text, longest)
        alphabet = int(text.max(initial=0)) + 1
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=alphabet))]
        self.matrix = WaveletMatrix(text[order - 1], alphabet)
        # Smallest owner of 1, 2, 4, ... suffixes from each on.
        self.least = [owner[order]]
        while 2 ** len(self.least) <= len(text):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        power = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), self.owner.dtype)
        for k in np.unique(power):
            at = power == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2**k])
        return out

    def match_back(self, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """How far back from each end the text also occurs for a smaller owner.

        ``ends`` are exclusive. Returns the first position of each match, not
        before its limit; the end itself if nothing matches.
        """
        starts = ends.copy()
        alive = np.flatnonzero(ends > limits)
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.text))
        while len(alive):
            symbol = self.text[starts[alive] - 1]
            bounds = self.matrix.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = self.smaller[symbol] + bounds[: len(alive)], self.smaller[symbol] + bounds[len(alive) :]
            good = self._least_owner(low, high) < self.owner[starts[alive] - 1]
            alive, low, high = alive[good], low[good], high[good]
            starts[alive] -= 1
            more = starts[alive] > limits[alive]
            alive, low, high = alive[more], low[more], high[more]
        return starts
