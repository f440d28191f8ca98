"""A compressed full-text index (FM-index) over sequences of word codes.

The Burrows-Wheeler transform of the sequences lies in a wavelet tree: one bit vector for each bit
of a symbol, with counts for every 64 bits. Patterns are found by backward search, one word after
the other from the right, for many patterns at a time.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, end: np.ndarray) -> np.ndarray:
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """Symbols below ``2 ** depth``; ``rank`` counts one among the first symbols."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.levels = []
        for bit in range(depth - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), int(len(symbols) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for bit, vector, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            before, upto = vector.ones(start), vector.ones(end)
            start = np.where(one, zeros + before, start - before)
            end = np.where(one, zeros + upto, end - upto)
        return end - start


class WindowIndex:
    """An index of ``sequences`` of word codes (unsigned integers) that knows for every run of
    ``window`` words the smallest of the ``owners`` of sequences that hold it."""

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray, window: int) -> None:
        self.window = window
        lengths = np.array([len(s) for s in sequences])
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, np.int64)  # 0 ends every sequence
        inside = np.ones(len(text), bool)
        inside[ends] = False
        self.codes, text[inside] = np.unique(np.concatenate(sequences), return_inverse=True)
        text[inside] += 1
        # suffixes in order, by doubling the length that is compared; each end differs from the others
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))
        ranks = {1: rank}
        depth = 1
        while True:
            after = np.append(rank[depth:], np.full(min(depth, len(rank)), -1))[: len(rank)] + 1
            key = rank * (int(rank.max()) + len(ends) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.append(True, np.diff(key[order]) != 0)
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new) - 1
            depth *= 2
            ranks[depth] = rank
            if new.all():
                break
        shared = self._shared(ranks, order, window)
        groups = np.cumsum(~shared) - 1
        owner = np.asarray(owners)[np.searchsorted(ends, order)]
        self.first_owner = np.minimum.reduceat(owner, np.flatnonzero(~shared))[groups]
        # the rows that agree in one word less than a window: where to go on once a window is full
        edges = np.flatnonzero(~self._shared(ranks, order, window - 1))
        groups = np.searchsorted(edges, np.arange(len(order)), "right") - 1
        self.low, self.high = edges[groups], np.append(edges, len(order))[groups + 1]
        self.tree = WaveletTree(text[order - 1], max(1, int(text.max()).bit_length()))
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))

    @staticmethod
    def _shared(ranks: dict[int, np.ndarray], order: np.ndarray, length: int) -> np.ndarray:
        """Which suffixes have their first ``length`` symbols in common with the one before."""
        depth = max(d for d in ranks if d <= length)
        out = np.append(False, np.ones(len(order) - 1, bool))
        for shift in {*range(0, length - depth + 1, depth), length - depth}:
            at = np.minimum(order + shift, len(order) - 1)
            out[1:] &= ranks[depth][at[1:]] == ranks[depth][at[:-1]]
        return out

    def first_owners(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """For every window of each of ``sequences``, all of them indexed, its smallest owner.

        All sequences are read at once from right to left. The interval of suffixes that begin with the
        words read so far is the matching statistic; when it has reached a window's length, the last
        word is let go before the next one is taken in.
        """
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        codes = np.zeros((len(order), int(lengths[0])), np.int64)
        for row, k in enumerate(order):
            codes[row, : lengths[row]] = np.searchsorted(self.codes, sequences[k][::-1]) + 1
        low, high = np.zeros(len(order), np.int64), np.full(len(order), len(self.first_owner))
        found = np.zeros((len(order), max(0, int(lengths[0]) - self.window + 1)), np.int64)
        for step in range(int(lengths[0])):
            n = int(np.searchsorted(-lengths, -step, "left"))  # sequences with a word left
            word, low, high = codes[:n, step], low[:n], high[:n]
            if step >= self.window:
                low, high = self.low[low], self.high[low]
            low = self.smaller[word] + self.tree.rank(word, low)
            high = self.smaller[word] + self.tree.rank(word, high)
            if step >= self.window - 1:
                found[:n, step - self.window + 1] = self.first_owner[low]
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(order)
        for row, k in enumerate(order):
            out[k] = found[row, : max(0, lengths[row] - self.window + 1)][::-1]
        return out
