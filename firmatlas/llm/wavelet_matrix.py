"""A wavelet matrix for rank and select queries, using a few bits per symbol (Claude and Navarro, 2012).

Each level stores one bit of every symbol, most significant first, and stably partitions the symbols by that bit for
the next level, zeros first. All queries are vectorized over arrays of positions.
"""

from collections.abc import Sequence

import numpy as np


class _RankBitVector:
    """A bit vector packed into 64-bit words, with the cumulative count of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self.ones_before = popcounts.cumsum() - popcounts
        self.n_zeros = len(bits) - popcounts.sum()

    def descend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map each position to the next level, following the symbols that have ``bit`` at this level."""
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        n_ones = self.ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & low_mask
        )
        return self.n_zeros + n_ones if bit else positions - n_ones


class WaveletMatrix:
    """A rank/select index over a sequence of ``n_bits``-bit symbols."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.levels = {}
        for bit_index in reversed(range(n_bits)):
            bits = (symbols >> bit_index & 1).astype(bool)
            self.levels[bit_index] = _RankBitVector(bits)
            if bit_index:
                symbols = np.concatenate(
                    [symbols.compress(~bits), symbols.compress(bits)]
                )
        self.origins = [
            self._descend(symbol, np.zeros(1, np.int64))
            for symbol in range(1 << n_bits)
        ]

    def rank(self, symbols: Sequence[int], positions: np.ndarray) -> np.ndarray:
        """Count the total occurrences of ``symbols``, which must be distinct, before each position."""
        return sum(
            self._descend(symbol, positions) - self.origins[symbol]
            for symbol in symbols
        )

    def select(
        self,
        symbols: Sequence[int],
        ranks: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> np.ndarray:
        """Binary-search each ``[low, high]`` for the last position with at most ``rank`` of ``symbols`` before it.

        This is the position of the next occurrence, or ``high`` if there is none before it.
        """
        while (lows < highs).any():
            mids = (lows + highs + 1) >> 1
            is_within_rank = self.rank(symbols, mids) <= ranks
            lows = np.where(is_within_rank, mids, lows)
            highs = np.where(is_within_rank, highs, mids - 1)
        return lows

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for bit_index, level in self.levels.items():
            positions = level.descend(positions, symbol >> bit_index & 1)
        return positions
