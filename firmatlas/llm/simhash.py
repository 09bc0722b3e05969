"""Cluster near-duplicate documents by their 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. An inverted index maps each
(position, byte) to a posting list of distinct fingerprints. Within a list, matching bytes are counted for each
pair, and the Hamming distance is verified only for pairs that reach that minimum.

A byte has only 256 values, so posting lists grow with the corpus. Instead of being compared pairwise, a long list is
repeatedly intersected with the lists of later positions, each round adding one guaranteed matching byte to its pairs.
Positions from which the minimum cannot be reached are not indexed. No pair within the distance is missed.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    lengths_to_offsets,
    iter_batch_slices,
    to_utf8_bytes,
    with_computed_columns,
)
from firmatlas.llm.corpus import Corpus
from firmatlas.operators.columns import union_all
from firmatlas.operators.graphs import connected_components, union_find_roots
from firmatlas.operators.joins import join_many_to_one_salted, with_group_aggregates
from firmatlas.scratch import (
    materialize,
    materialize_and_check_any,
    materialize_and_cleanup,
)

SHINGLE_SEED = 42
_FINGERPRINT_BYTES = 8
_POSTING_KEY_COLUMNS = ["positions", "bytes"]


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint``: a long whose bits are those set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Null and empty texts have fingerprint 0.
    """

    def compute_fingerprint(body: bytes) -> int:
        words = body.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_batch(bodies: pa.Array) -> list[list[int]]:
        return [[compute_fingerprint(body) for body in bodies.to_pylist()]]

    return with_computed_columns(
        docs,
        to_utf8_bytes(text),
        lambda: hash_batch,
        pa.schema({"fingerprint": pa.int64()}),
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts get no
    special treatment. Every input row is returned, including duplicates, and is fingerprinted from its own text. A row
    with a null id can still connect other rows; its ``component_id`` is null if all ids in its component are null.
    """
    input_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    hashed = materialize(with_fingerprints(input_df, shingle_words).drop("text"))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize_and_cleanup(
        lambda: find_near_duplicate_edges(distinct, max_distance)
    )
    labels = connected_components(edges).toDF("fingerprint", "label")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn(
        "label", F.ifnull("label", "fingerprint")
    )
    groups = with_group_aggregates(
        labelled, ["label"], ["fingerprint"], F.min("first_id").alias("component_id")
    )
    groups = groups.select("fingerprint", "component_id")
    return join_many_to_one_salted(hashed, groups, ["fingerprint"], ["doc_id"]).select(
        "doc_id", *groups.columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates, preserving all columns.

    Null and empty texts form one group. Rows with a null id pass through without being compared. Rows that share an
    id are deduplicated to the one with the greatest text.
    """
    corpus = Corpus.of(docs, doc_id, text)
    build_groups = functools.partial(
        simhash_groups, corpus.rows, shingle_words, max_distance, text="body"
    )
    duplicate_ids = materialize_and_cleanup(
        lambda: build_groups().filter("doc_id != component_id").select("doc_id")
    )
    return corpus.restored(
        corpus.rows.join(duplicate_ids, "doc_id", "left_anti").unionByName(
            corpus.unnamed
        ),
        [],
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_list_size: int = 64,
    block_size: int = 2048,
) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connected components as all pairs within the distance.

    Posting lists longer than ``max_list_size`` are intersected further, until their pairs share the minimum number of
    bytes. At that point a list has at most ``256 ** max_distance`` members, regardless of corpus size. Each list is
    hashed into blocks of about ``block_size``, and each pair of blocks is compared as a separate unit of work.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "The distance must be from 0 to 7 bits, or close fingerprints need share no byte."
        )
    min_shared = _FINGERPRINT_BYTES - max_distance
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS positions", "-1 AS position"
    )
    finished = []
    for n_shared in range(1, min_shared + 1):
        postings = (
            pending.withColumn(
                "position",
                F.expr(
                    f"explode(sequence(position + 1, {max_distance + n_shared - 1}))"
                ),
            )
            .withColumn(
                "positions", F.expr("positions | shiftleft(255L, 8 * position)")
            )
            .withColumn("bytes", F.expr("fingerprint & positions"))
        )
        with_sizes = with_group_aggregates(
            postings, _POSTING_KEY_COLUMNS, ["fingerprint"], F.count("*").alias("size")
        )
        is_oversized = (F.col("size") > max_list_size) & F.lit(n_shared < min_shared)
        with_sizes, has_oversized = materialize_and_check_any(
            with_sizes.filter("size > 1"), is_oversized
        )
        finished.append(with_sizes.filter(~is_oversized))
        pending = with_sizes.filter(is_oversized).select(
            "fingerprint", "positions", "position"
        )
        if not has_oversized:
            break
    find_edges = functools.partial(
        _find_edges_in_posting_lists, max_distance=max_distance
    )
    return _build_block_pairs(union_all(finished), block_size).mapInArrow(
        find_edges, "one long, other long"
    )


def _build_block_pairs(postings: DataFrame, block_size: int) -> DataFrame:
    """Collect the fingerprints of each block, and of each pair of blocks, within a posting list.

    The partition count is explicit because Spark would underestimate the cost of processing these rows.
    """
    n_blocks = f"ceil(size / {block_size})"
    pairs = f"transform(sequence(0, {n_blocks} - 1), other -> shiftleft(least(own, other), 32) + greatest(own, other))"
    return (
        postings.withColumn("own", F.expr(f"pmod(xxhash64(fingerprint), {n_blocks})"))
        .select(
            *_POSTING_KEY_COLUMNS, "fingerprint", F.explode(F.expr(pairs)).alias("cell")
        )
        .repartition(
            int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_POSTING_KEY_COLUMNS,
            "cell",
        )
        .groupBy(*_POSTING_KEY_COLUMNS, "cell")
        .agg(F.collect_list("fingerprint"))
        .drop(*_POSTING_KEY_COLUMNS, "cell")
    )


def _find_edges_in_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter and verify each list's candidate pairs, yielding at most one edge per member instead of one per match."""
    for (lists,) in (batch.columns for batch in batches):
        for chunk in iter_batch_slices(lists):
            fingerprints = lists[chunk].flatten().to_numpy()
            sizes = lists[chunk].value_lengths().to_numpy()
            indices = np.arange(len(fingerprints))
            list_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
            roots, left = indices, indices
            for offset in range(1, sizes.max()):
                left = left[left + offset < list_ends[left]]
                diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                    np.uint64
                )
                n_shared = np.bitwise_count(
                    (diff_bits.view(np.uint8) == 0).view(np.uint64)
                )
                candidates = np.flatnonzero(
                    n_shared >= _FINGERPRINT_BYTES - max_distance
                )
                matches = left[
                    candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
                ]
                if (roots[matches] != roots[matches + offset]).any():
                    roots = union_find_roots(
                        roots[matches], roots[matches + offset], len(fingerprints)
                    )[roots]
            is_non_root = roots != indices
            yield pa.record_batch(
                {
                    "one": fingerprints[is_non_root],
                    "other": fingerprints[roots[is_non_root]],
                }
            )
