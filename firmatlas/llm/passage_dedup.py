"""Passage-level deduplication: remove near-duplicates of passages from earlier documents.

1. Compact windows provide the MinHash values of every passage. An interval join over the windows of a few hash
   functions (an LSH band) yields the ranges of passages that match on all of them.
2. Joined windows with the same signature form a class, and each is linked to the class's two representatives. A passage
   found in a million documents therefore produces millions of links rather than all pairs. Signatures sample the whole
   passage, so a common phrase or line alone rarely puts texts in the same class.
3. Linked passages and their neighbors are verified against the source by Jaccard similarity over all shingles.
4. A passage that is not the earliest in any of its classes and matches no representative could go undetected along with
   its copies. These rare cases are compared by exact match, so no two documents keep the same passage.
"""

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    sweep_intervals,
)
from firmatlas.llm.compact_windows import joined_windows
from firmatlas.llm.corpus import Corpus
from firmatlas.llm.hashing import Words
from firmatlas.llm.spans import REMOVAL_COLUMNS, remove_spans, find_duplicate_spans
from firmatlas.llm.window_classes import find_candidate_runs
from firmatlas.operators.joins import join_many_to_one_salted
from firmatlas.scratch import materialize, materialize_and_cleanup

# Number of passages per source block. Each block is extracted once, however many documents reference it.
_BLOCK_SIZE = 256
_BLOCKS_SCHEMA = pa.schema(
    {"source_id": pa.int64(), "block": pa.int64(), "source": pa.binary()}
)
_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "content": pa.binary(),
    }
)
# Wide enough to make collisions negligible among the roughly 100 shingles of two passages.
_HASH_BYTES = 4
_COMPARISON_BATCH_BYTES = 1 << 18
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity threshold and MinHash LSH settings for passages of ``passage_words`` words.

    Two passages are duplicates if their shingle sets have a Jaccard similarity of at least ``min_similarity``. The
    ``n_hashes`` MinHash values are grouped into bands of ``min_agreeing``, and passages that match on a whole band
    share a class. With the defaults, a pair at the threshold shares a class 99.9% of the time. Words are split on ASCII
    whitespace, and ASCII letters are compared case-insensitively.
    """

    passage_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 30
    min_agreeing: int = 3

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.passage_words < 1 << 15:
            raise ValueError(
                "A passage must hold at least one shingle, and fewer than 32,768 words."
            )
        if (
            not 1 <= self.min_agreeing <= self.n_hashes
            or self.n_hashes % self.min_agreeing
        ):
            raise ValueError("n_hashes must be a positive multiple of min_agreeing.")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1.")

    @property
    def n_shingles(self) -> int:
        return self.passage_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageDedupConfig = PassageDedupConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages that are near-duplicates of a passage in a document with a smaller id.

    Adds ``removed_spans`` (byte offsets into the input) and ``n_removed`` (bytes removed). A removed span extends from
    the first to the last word the two documents share in the match. Duplicates within a document are kept. Every
    removal is verified, and no exact duplicate passage remains in two documents. A near-duplicate is missed if it is
    not similar to any representative of its classes, which mostly happens among many heavily edited copies.

    Null texts, empty texts and texts shorter than a passage are unchanged; long texts are searched in full. Rows with a
    null id pass through without being compared. Rows with the same id are deduplicated, keeping the maximum text.
    Empty input returns no rows. Existing columns with an output column's name are replaced.
    """
    corpus = Corpus.of(docs, doc_id, text)
    window_params = dict(
        passage_words=rules.passage_words,
        shingle_words=rules.shingle_words,
        band_hashes=rules.min_agreeing,
    )
    extract_windows = functools.partial(joined_windows, **window_params)
    n_bands = rules.n_hashes // rules.min_agreeing
    bytes_per_window = _BYTES_PER_WORD * (rules.n_shingles + 1) / 2 / rules.min_agreeing

    def find_verified_spans() -> DataFrame:
        runs_df = materialize_and_cleanup(
            lambda: find_candidate_runs(
                corpus, extract_windows, n_bands, bytes_per_window, rules.n_shingles
            )
        )
        return corpus.map_noted(
            _with_source_hashes(corpus, runs_df, rules),
            functools.partial(_verify_candidates, rules=rules),
            _SPANS_SCHEMA,
        )

    return corpus.restored(
        remove_spans(
            corpus,
            find_duplicate_spans(
                materialize_and_cleanup(find_verified_spans), ["doc_id"]
            ),
        ),
        REMOVAL_COLUMNS,
    )


def _with_source_hashes(
    corpus: Corpus, runs_df: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Split candidate runs at source block boundaries and add the aligned source shingle hashes as ``source``."""
    linked_df = (
        runs_df.filter("source_id IS NOT NULL")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence((start + shift) DIV {_BLOCK_SIZE}, (end + shift - 1) DIV {_BLOCK_SIZE}))"
            ),
        )
        .selectExpr(
            "doc_id",
            "source_id",
            "block",
            f"greatest(start + shift - block * {_BLOCK_SIZE}, 0) AS skip",
            f"greatest(start, block * {_BLOCK_SIZE} - shift) AS start",
            f"least(end, (block + 1) * {_BLOCK_SIZE} - shift) AS end",
        )
    )
    block_keys_df = linked_df.select(
        F.col("source_id").alias("doc_id"), "block"
    ).distinct()
    blocks_df = corpus.map_noted(
        block_keys_df,
        functools.partial(_extract_source_blocks, rules=rules),
        _BLOCKS_SCHEMA,
    )
    aligned_source_expr = f"substr(source, {_HASH_BYTES} * skip + 1, {_HASH_BYTES} * (end - start + {rules.n_shingles - 1}))"
    return (
        join_many_to_one_salted(
            linked_df, blocks_df, ["source_id", "block"], ["doc_id"], "inner"
        )
        .selectExpr("doc_id", "start", "end", f"{aligned_source_expr} AS source")
        .unionByName(
            runs_df.filter("source_id IS NULL").selectExpr(
                "doc_id", "start", "end", "binary(NULL) AS source"
            )
        )
    )


class _AnnotatedTexts:
    """A batch's concatenated ``words`` and ``shingles``, with its flattened annotations (``notes``) and their rows."""

    def __init__(self, docs: pa.RecordBatch, rules: PassageDedupConfig):
        self.doc_ids = docs["doc_id"].to_numpy()
        self.data, self.offsets = flatten_bytes(docs["body"])
        self.words = Words(self.data, self.offsets)
        self.shingles = self.words.shingles(rules.shingle_words).astype(np.uint32)
        self.shingle_ends = self.words.firsts[1:] - rules.shingle_words + 1
        self.notes = docs["notes"].flatten()
        self.rows = np.repeat(
            np.arange(len(docs)), docs["notes"].value_lengths().to_numpy()
        )

    def noted(self, field_name: str, scale: int = 1) -> np.ndarray:
        """Convert an annotation field from per-document positions to batch-wide word indices."""
        return (
            self.words.firsts[self.rows]
            + self.notes.field(field_name).to_numpy() * scale
        )

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.firsts, word_indices, "right") - 1

    def spans(
        self,
        rows: np.ndarray,
        word_starts: np.ndarray,
        word_ends: np.ndarray,
        contents: list,
    ) -> pa.RecordBatch:
        byte_bounds = (
            self.words.starts[word_starts] - self.offsets[rows],
            self.words.ends[word_ends - 1] - self.offsets[rows],
        )
        return pa.record_batch(
            [self.doc_ids[rows], *byte_bounds, contents], _SPANS_SCHEMA
        )

    def digest(self, word_start: int, n_words: int) -> bytes:
        passage = self.data[
            self.words.starts[word_start] : self.words.ends[word_start + n_words - 1]
        ].tobytes()
        return hashlib.blake2b(
            b" ".join(passage.lower().split()), digest_size=16
        ).digest()


def _extract_source_blocks(
    docs: pa.RecordBatch, rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    texts = _AnnotatedTexts(docs, rules)
    starts = texts.noted("block", _BLOCK_SIZE)
    lengths = np.clip(
        texts.shingle_ends[texts.rows] - starts, 0, _BLOCK_SIZE + rules.n_shingles - 1
    )
    sources = to_binary_array(
        texts.shingles[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    blocks = pa.record_batch(
        [texts.doc_ids[texts.rows], texts.notes.field("block"), sources], _BLOCKS_SCHEMA
    )
    yield blocks.filter(lengths >= rules.n_shingles)


def _verify_candidates(
    docs: pa.RecordBatch, rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield byte spans: verified matches with null content, then unmatched passages of unlinked runs with a digest."""
    texts = _AnnotatedTexts(docs, rules)
    starts = texts.noted("start")
    ends = texts.noted("end")
    sources = texts.notes.field("source")
    needs_exact_check = np.zeros(len(texts.words.starts), bool)
    is_unlinked = sources.is_null().to_numpy(zero_copy_only=False)
    needs_exact_check[
        concat_ranges(starts[is_unlinked], (ends - starts)[is_unlinked])
    ] = True

    verified_spans = []
    for batch_slice in iter_batch_slices(sources, _COMPARISON_BATCH_BYTES):
        data, offsets = flatten_bytes(sources[batch_slice])
        lengths = np.clip(
            texts.shingle_ends[texts.rows[batch_slice]] - starts[batch_slice],
            0,
            np.diff(offsets) // _HASH_BYTES,
        )
        positions = concat_ranges(starts[batch_slice], lengths)
        source_hashes = data.view(np.uint32)[
            concat_ranges(offsets[:-1] // _HASH_BYTES, lengths)
        ]
        matches = positions[
            find_similar_passages(
                texts.shingles[positions],
                source_hashes,
                lengths,
                rules.n_shingles,
                rules.min_similarity,
            )
        ]
        needs_exact_check[matches[0]] = False
        verified_spans.append(
            sweep_intervals(
                [texts.rows_of(matches[0])],
                matches[1],
                matches[2] + rules.shingle_words,
            )
        )
    rows, word_starts, ends = map(np.concatenate, zip(*verified_spans))
    rows, word_starts, ends = sweep_intervals([rows], word_starts, ends)
    yield texts.spans(rows, word_starts, ends, [None] * len(rows))

    if len(word_starts := np.flatnonzero(needs_exact_check)):
        # Merge overlapping identical passages, such as a single repeated word, into one span.
        passage_hashes = texts.words.shingles(rules.passage_words)[word_starts]
        rows, _, word_starts, ends = sweep_intervals(
            [texts.rows_of(word_starts), passage_hashes],
            word_starts,
            word_starts + rules.passage_words,
        )
        yield texts.spans(
            rows,
            word_starts,
            ends,
            [
                texts.digest(word_start, rules.passage_words)
                for word_start in word_starts
            ],
        )


def find_similar_passages(
    candidate_hashes: np.ndarray,
    source_hashes: np.ndarray,
    lengths: np.ndarray,
    window_size: int,
    min_similarity: float,
) -> np.ndarray:
    """Find similar passages by sliding-window Jaccard similarity over concatenated excerpt pairs of given ``lengths``.

    Returns three rows of positions: the start of each similar passage, and its first and last shingle that also occur
    nearby in the source excerpt.
    """
    total_length = len(candidate_hashes)
    if total_length < window_size:
        return np.zeros((3, 0), np.int64)
    pair_keys = np.repeat(np.arange(len(lengths), dtype=np.uint64) << 32, lengths)
    shingle_ids = np.unique(
        np.concatenate([candidate_hashes + pair_keys, source_hashes + pair_keys]),
        return_inverse=True,
    )[1]
    stride = total_length + window_size
    # Encode each occurrence as one integer key combining its shingle id and position.
    candidate_keys, source_keys = shingle_ids.reshape(2, -1) * stride + np.arange(
        total_length
    )
    source_keys = np.sort(source_keys)

    def count_distinct(occurrences: np.ndarray) -> np.ndarray:
        """Count distinct shingles per passage. An occurrence counts until it leaves the window or its shingle recurs."""
        positions = occurrences % stride
        ends = positions + np.minimum(
            np.diff(occurrences, append=occurrences[-1] + window_size), window_size
        )
        return (
            np.bincount(positions, minlength=stride)
            - np.bincount(ends, minlength=stride)
        ).cumsum()[window_size - 1 : total_length]

    n_union = count_distinct(np.sort(np.concatenate([candidate_keys, source_keys])))
    n_intersection = (
        count_distinct(np.sort(candidate_keys)) + count_distinct(source_keys) - n_union
    )
    passage_starts = np.flatnonzero(
        (n_intersection / n_union >= min_similarity)
        & (pair_keys[: len(n_intersection)] == pair_keys[window_size - 1 :])
    )
    is_shared = candidate_hashes == source_hashes
    unaligned_keys = candidate_keys[~is_shared]
    is_shared[~is_shared] = np.searchsorted(
        source_keys, unaligned_keys + window_size
    ) > np.searchsorted(source_keys, unaligned_keys - window_size, "right")
    positions = np.flatnonzero(is_shared)
    n_shared_before = lengths_to_offsets(is_shared)
    return np.stack(
        [
            passage_starts,
            positions[n_shared_before[passage_starts]],
            positions[n_shared_before[passage_starts + window_size] - 1],
        ]
    )
