"""Suffix sorting with hash-based comparisons, which take logarithmic rather than linear time."""

import itertools

import numpy as np

from firmatlas.llm.batches import find_run_starts
from firmatlas.llm.hashing import HASH_BASE, PrefixHashes

_PREFIX_BYTES = 8
_SUFFIXES_PER_BATCH = 1 << 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, base: int = HASH_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. Each suffix must be at least that long.

    Returns the suffix array and the start index of each run of equal suffixes. Suffixes are bucketed by their leading
    bytes and each bucket is merge-sorted with hash comparisons. Adjacent suffixes are then verified on their actual
    bytes, and re-sorted by those bytes if a hash collision broke the order. Retrying with another base would not
    always work, since some texts collide under every base.
    """
    data = np.concatenate([data, np.zeros(_PREFIX_BYTES, np.uint8)])
    bucket_keys = _sliding_view(data, ">u8")[starts].astype(np.uint64) >> 8 * max(
        _PREFIX_BYTES - depth, 0
    )
    order = np.argsort(bucket_keys)
    suffixes = starts[order]
    buckets = find_run_starts(bucket_keys[order])
    del bucket_keys, order
    is_run_start = np.ones(len(suffixes), bool)
    hashes = PrefixHashes(data, base)
    for start, end in itertools.pairwise(
        [*buckets[find_run_starts(buckets // _SUFFIXES_PER_BATCH)], len(suffixes)]
    ):
        batch_buckets = buckets[slice(*np.searchsorted(buckets, [start, end]))] - start
        _merge_sort(suffixes[start:end], batch_buckets, data, hashes, depth)
        prefixes = _sliding_view(data, f"S{depth}")[suffixes[start:end]]
        if (prefixes[:-1] > prefixes[1:]).any():
            order = np.argsort(prefixes, kind="stable")
            suffixes[start:end], prefixes = suffixes[start:end][order], prefixes[order]
        is_run_start[start + 1 : end] = prefixes[:-1] != prefixes[1:]
    return suffixes, np.flatnonzero(is_run_start)


def longest_common_extensions(
    hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix length of each suffix pair, up to ``limit``, by binary search on hashes."""
    left_scale = hashes.scales[left]
    right_scale = hashes.scales[right]
    expected_diff = hashes.sums[left] * left_scale - hashes.sums[right] * right_scale
    lcp = np.zeros(len(left), np.int64)
    while limit:
        step = (limit + 1) // 2
        candidate_lcp = lcp + step
        diff = (
            hashes.sums[left + candidate_lcp] * left_scale
            - hashes.sums[right + candidate_lcp] * right_scale
        )
        lcp += step * (diff == expected_diff)
        limit -= step
    return lcp


def _merge_sort(
    suffixes: np.ndarray,
    buckets: np.ndarray,
    data: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
) -> None:
    """Sort many buckets at once, in place, with a bottom-up merge sort.

    Each merge binary-searches the left run for the rank of every suffix in the right run. The left run's suffixes
    then fill the remaining slots.
    """

    def is_ordered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        lcp = longest_common_extensions(hashes, first, second, depth - 1)
        return data[first + lcp] <= data[second + lcp]

    sizes = np.diff(buckets, append=len(suffixes))
    slots = np.arange(len(suffixes))
    index_in_bucket = slots - np.repeat(buckets, sizes)
    bucket_size = np.repeat(sizes, sizes)
    width = 1
    while (is_unsorted := bucket_size > width).any():
        slots = slots[is_unsorted]
        index_in_bucket = index_in_bucket[is_unsorted]
        bucket_size = bucket_size[is_unsorted]
        runs = suffixes[slots]
        is_right = (index_in_bucket & width) != 0
        right_indices = np.flatnonzero(is_right)
        right_suffixes = runs[right_indices]
        index_in_run = index_in_bucket[right_indices] & (width - 1)
        insert_at = right_indices - index_in_run
        # Duplicates make most suffixes in a bucket equal, so most sort after the whole left run and need no search.
        search_indices = np.flatnonzero(
            ~is_ordered(runs[insert_at - 1], right_suffixes)
        )
        queries = right_suffixes[search_indices]
        lows = insert_at[search_indices] - width
        step = width // 2
        while step:
            lows += step * is_ordered(runs[lows + (step - 1)], queries)
            step //= 2
        insert_at[search_indices] = lows
        # Ranks within a run are monotonic unless hashes collide. Enforce this so no suffix is lost before verification.
        targets = np.maximum.accumulate(insert_at) + index_in_run
        is_free = np.ones(len(runs), bool)
        is_free[targets] = False
        suffixes[slots[targets]] = right_suffixes
        suffixes[slots[is_free]] = runs[~is_right]
        width *= 2


def _sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view of ``data`` with a ``dtype`` value starting at every byte offset."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )
