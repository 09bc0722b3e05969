"""Compact windows: MinHash values for every passage of a text, derived from the Cartesian tree of its shingle hashes.

The root of the tree is the shingle with the smallest hash, and its subtrees cover the shingles to its left and
right. Every passage that contains a node and stays within its subtree has that node's hash as its MinHash, so a
single window represents all of them. Subtrees shorter than a passage are pruned, which leaves about two windows per
passage length (Peng, Wang and Deng, 2023).
"""

import numpy as np

from firmatlas.llm.batches import concat_ranges, find_run_starts
from firmatlas.llm.hashing import HASH_BASE, Words, mix64

# Long texts are split into one tree per this many passages, which bounds the height of the sparse table.
_PASSAGES_PER_TREE = 960
# Hash ties are broken by position times this odd multiplier, which keeps the tree balanced for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_32_BITS_MASK = 0xFFFFFFFF
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(_HASH_MULTIPLIER, -1, _LOW_32_BITS_MASK + 1))


def compute_compact_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    passage_words: int,
    shingle_words: int,
    n_hashes: int,
    seed: int = 0,
) -> dict[str, np.ndarray]:
    """Compute the compact windows of concatenated texts for ``n_hashes`` hash functions, numbered from ``seed``.

    A window's ``key`` identifies the hash ``function`` and its minimum shingle, which begins at word ``start`` of
    text ``row``. The window covers ``n_passages`` passages, the first of which begins ``lead`` words earlier.
    ``tied`` is true if the shingle occurs more than once in those passages.
    """
    words = Words(data, offsets)
    shingles = words.shingles(shingle_words)
    passage_shingles = passage_words - shingle_words + 1
    n_words = np.diff(words.firsts)
    n_trees = np.maximum(-((passage_words - 1 - n_words) // _PASSAGES_PER_TREE), 0)
    tree_rows = np.repeat(np.arange(len(n_words)), n_trees)
    lows = (
        words.firsts[tree_rows]
        + concat_ranges(np.zeros_like(n_trees), n_trees) * _PASSAGES_PER_TREE
    )
    highs = np.minimum(
        lows + _PASSAGES_PER_TREE + passage_shingles - 1,
        words.firsts[tree_rows + 1] - shingle_words + 1,
    )
    positions = concat_ranges(np.zeros_like(n_words), n_words)[: len(shingles)]
    tie_breakers = (positions * _HASH_MULTIPLIER & _LOW_32_BITS_MASK).astype(np.uint64)

    windows_per_hash = []
    for multiplier in (
        mix64(
            np.arange(seed + 1, seed + n_hashes + 1, dtype=np.uint64)
            * np.uint64(HASH_BASE)
        )
        | 1
    ):
        hashes = shingles * multiplier
        range_min = _RangeMinSparseTable(
            (hashes >> 32 << 32) | tie_breakers, (highs - lows).max(initial=1)
        )
        low, node, high, text_start = _build_cartesian_trees(
            range_min, lows, highs, words.firsts[tree_rows], passage_shingles
        )
        low = np.maximum(low, node - passage_shingles + 1)
        high = np.minimum(high, node + passage_shingles)
        tied = np.zeros(len(node), bool)
        for side_low, side_high in ((low, node), (node + 1, high)):
            non_empty = np.flatnonzero(side_low < side_high)
            tied[non_empty] |= (
                range_min.between(side_low[non_empty], side_high[non_empty]) >> 32
                == hashes[node[non_empty]] >> 32
            )
        windows_per_hash.append(
            (
                mix64(hashes[node]),
                node,
                node - text_start,
                node - low,
                high - low - passage_shingles + 1,
                tied,
            )
        )
    key, node, start, lead, n_passages, tied = map(
        np.concatenate, zip(*windows_per_hash)
    )
    row = np.searchsorted(words.firsts, node, "right") - 1
    hash_idx = np.repeat(
        np.arange(n_hashes), [len(keys) for keys, *_ in windows_per_hash]
    )
    return dict(
        key=key,
        row=row,
        start=start,
        function=hash_idx,
        lead=lead,
        n_passages=n_passages,
        tied=tied,
    )


def joined_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    passage_words: int,
    shingle_words: int,
    bands: range,
    band_hashes: int,
) -> dict[str, np.ndarray]:
    """Interval-join the windows of each LSH band into ranges of passages that share all of the band's MinHashes.

    Each band has ``band_hashes`` hash functions, and ``key`` is the band signature. ``word`` is the position of the
    minimum shingle under the band's first hash function, which is used to align two texts; ``lead`` and ``tied``
    refer to that shingle.
    """
    n_hashes = len(bands) * band_hashes
    windows = compute_compact_windows(
        data, offsets, passage_words, shingle_words, n_hashes, bands.start * band_hashes
    )
    band, idx_in_band = np.divmod(windows["function"], band_hashes)
    # Map the passages of all texts and bands onto one axis. Each hash function's windows tile its band's passages.
    lows = (
        ((windows["row"] * n_hashes + band) << 32) + windows["start"] - windows["lead"]
    )
    order = np.argsort(lows)
    starts = lows[order[find_run_starts(lows[order])]]
    tilings = (order[idx_in_band[order] == i] for i in range(band_hashes))
    joined_idx = np.stack(
        [
            tiling[np.searchsorted(lows[tiling], starts, "right") - 1]
            for tiling in tilings
        ]
    )
    anchor_word = windows["start"][joined_idx[0]]
    return dict(
        key=windows["key"][joined_idx].sum(axis=0),
        row=windows["row"][joined_idx[0]],
        word=anchor_word,
        lead=anchor_word - (starts & _LOW_32_BITS_MASK),
        n_passages=(lows + windows["n_passages"])[joined_idx].min(axis=0) - starts,
        tied=windows["tied"][joined_idx[0]],
    )


class _RangeMinSparseTable:
    """Sparse table for constant-time range minimum queries over ranges of up to ``max_length`` values."""

    def __init__(self, values: np.ndarray, max_length: int):
        self.table = np.empty((int(max_length).bit_length(), len(values)), values.dtype)
        self.table[0] = values
        for level in range(1, len(self.table)):
            half = 1 << level - 1
            prev_level = self.table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self.table[level, :-half]
            )

    def between(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        levels = np.frexp(highs - lows)[1] - 1
        level_offsets = levels * np.int64(self.table.shape[1])
        return np.minimum(
            self.table.take(level_offsets + lows),
            self.table.take(level_offsets + highs - (1 << levels)),
        )


def _build_cartesian_trees(
    range_min: _RangeMinSparseTable,
    lows: np.ndarray,
    highs: np.ndarray,
    text_starts: np.ndarray,
    min_shingles: int,
) -> list[np.ndarray]:
    """Build all Cartesian trees breadth-first, pruning subtrees with fewer than ``min_shingles`` shingles.

    Returns each node's subtree start, position, subtree end and text start.
    """
    levels = [(lows[:0],) * 4]
    while len(lows):
        positions = (
            range_min.between(lows, highs) * _HASH_MULTIPLIER_INVERSE
            & _LOW_32_BITS_MASK
        )
        nodes = text_starts + positions.astype(np.int64)
        levels.append((lows, nodes, highs, text_starts))
        lows = np.concatenate([lows, nodes + 1])
        highs = np.concatenate([nodes, highs])
        keep_mask = highs - lows >= min_shingles
        lows = lows[keep_mask]
        highs = highs[keep_mask]
        text_starts = np.concatenate([text_starts, text_starts])[keep_mask]
    return [np.concatenate(column) for column in zip(*levels)]
