"""Vectorized hashing of many substrings of a byte array. All arithmetic is modulo 2**64."""

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
_WORDS_PER_BATCH = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_powers(base: int, n: int) -> np.ndarray:
    """Return ``base`` raised to each power from 0 to ``n``, inclusive."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


class PrefixHashes:
    """Polynomial prefix hashes of an array, used to hash any subarray in constant time."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(compute_powers(base, len(data))[1:] * data, out=self.sums[1:])
        self.scales = compute_powers(pow(base, -1, 1 << 64), len(data))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.scales[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of ``window_size`` elements, indexed by start position."""
        return self.between(slice(None, -window_size), slice(window_size, None))


class Words:
    """Word boundaries and hashes for concatenated texts, split on ASCII whitespace.

    ``firsts`` holds the index of each text's first word, followed by the total word count. ``hashes`` are
    case-insensitive for ASCII letters.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(self.starts), _WORDS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            starts = self.starts[batch_slice]
            ends = self.ends[batch_slice]
            lowercased = np.frombuffer(
                data[starts[0] : ends[-1]].tobytes().lower(), np.uint8
            )
            self.hashes[batch_slice] = mix64(
                PrefixHashes(lowercased).between(starts - starts[0], ends - starts[0])
            )

    def shingles(self, n_words: int) -> np.ndarray:
        """Return the hash of every ``n_words``-word shingle. Shingles near the end of a text extend into the next."""
        return mix64(PrefixHashes(self.hashes).sliding(n_words))
