"""Bounded-size sketches of a table's keys: hot key detection and a Bloom filter.

Both have one-sided error, and the joins that use them remain exact. They operate on 64-bit key hashes, so tables
that share a sketch must have the same key types.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.columns import with_computed_once
from firmatlas.scratch import materialize

# Number of keys a sketch tracks at once. This keeps the count error below 0.1% of the total row count.
MAX_TRACKED_KEYS = 3000
# Per-task sketches are merged into MERGERS groups, each of which reports its top REPORTED_KEYS keys.
MERGERS, REPORTED_KEYS = 64, 512
# Splits are hash-partitioned across tasks, so each task needs several for the load to be balanced.
SPLITS_PER_TASK = 8
MIN_SPLIT_ROWS = 32

BLOOM_BITS_PER_KEY = 16
MAX_FILTER_BYTES = 128 << 20
_BLOOM_NUM_HASHES = 5
_WORDS_PER_PAGE = 1024


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task. ``hashes`` maps a split count to the key hashes that need it."""

    keys: Sequence[str]
    hashes: dict[int, list[int]]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], n_tasks: int) -> "HotKeys":
        """Use a frequent-items sketch to find keys with more than half the average number of rows per task.

        This scans the key columns once and shuffles one sketch per task. Keys with less than 0.5% of the rows may be
        missed. That only matters with hundreds of tasks, and adaptive query execution can still split those keys.
        """
        hashed = df.select(
            F.xxhash64(*keys).alias("hash"),
            (F.spark_partition_id() % MERGERS).alias("merger"),
        )
        top_k_sql = f"filter(approx_top_k(hash, {REPORTED_KEYS}, {MAX_TRACKED_KEYS}), entry -> entry.count > 1) AS top"
        sketches = hashed.groupBy("merger").agg(
            F.expr("count(*) AS n_rows"), F.expr(top_k_sql)
        )
        total_rows, counts = 0, Counter()
        for n_rows, items, estimates in sketches.select(
            "n_rows", "top.item", "top.count"
        ).collect():
            total_rows += n_rows
            counts.update(dict(zip(items, estimates)))
        rows_per_split = max(total_rows / n_tasks / SPLITS_PER_TASK, MIN_SPLIT_ROWS)
        hashes = defaultdict(list)
        for key_hash, count in sorted(counts.items()):
            if count > rows_per_split * SPLITS_PER_TASK / 2:
                hashes[2 ** math.ceil(math.log2(count / rows_per_split))].append(
                    key_hash
                )
        return cls(keys, dict(hashes))

    def n_pieces(self) -> Column:
        """Return the number of splits for each row's key, which is 1 unless the key is hot."""
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        cases = [
            f"WHEN {key_hash} IN ({'L, '.join(map(str, hashes))}L) THEN {n}"
            for n, hashes in self.hashes.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives and a false positive rate of about 0.5%.

    Each key sets a few bits in one 64-bit word, so a lookup is a single array access. The words are stored in the
    materialized ``pages`` table, which is built on the cluster and capped at ``MAX_FILTER_BYTES`` so that it can be
    broadcast. Above 64 million keys the filter stops growing and the false positive rate increases.
    """

    keys: Sequence[str]
    n_pages: int
    pages: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], n_keys: int) -> "BloomFilter":
        """Build a filter from the keys in ``df``. ``n_keys`` is only used for sizing and may be an estimate."""
        page_bytes = 8 * _WORDS_PER_PAGE
        n_pages = min(
            n_keys * BLOOM_BITS_PER_KEY // 8 // page_bytes + 1,
            MAX_FILTER_BYTES // page_bytes,
        )
        zero_words = df.sparkSession.range(n_pages * _WORDS_PER_PAGE).selectExpr(
            "id AS word", "0L AS bits"
        )
        key_masks = _with_bloom_bits(df, keys, n_pages).select("_word", "_bits")
        words = (
            zero_words.union(key_masks)
            .groupBy("word")
            .agg(F.expr("bit_or(bits) AS bits"))
        )
        pages = words.groupBy(F.expr(f"word DIV {_WORDS_PER_PAGE} AS _page")).agg(
            F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
        )
        return cls(keys, n_pages, materialize(pages))

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus a few false positives, without shuffling ``df``."""
        return self._tested(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passed``: rows whose key is definitely not in the set."""
        return self._tested(df, "left_anti")

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        all_set = f"_word DIV {_WORDS_PER_PAGE} = _page AND get(_words, int(_word % {_WORDS_PER_PAGE})) & _bits = _bits"
        filtered = _with_bloom_bits(df, self.keys, self.n_pages).join(
            F.broadcast(self.pages), F.expr(all_set), how
        )
        return filtered.drop("_word", "_bits")


def _with_bloom_bits(df: DataFrame, keys: Sequence[str], n_pages: int) -> DataFrame:
    """Add the ``_word`` index from the key hash's high half and the ``_bits`` mask from 6-bit slices of its low half."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BLOOM_NUM_HASHES)
    )
    word_index = f"shiftrightunsigned(_hash, 32) % {n_pages * _WORDS_PER_PAGE}"
    hashed = with_computed_once(df, "_hash", F.xxhash64(*keys))
    return hashed.selectExpr("*", f"{word_index} AS _word", f"{mask} AS _bits").drop(
        "_hash"
    )
