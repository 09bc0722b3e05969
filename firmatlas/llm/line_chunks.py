"""Corpus-wide deduplication of blocks of lines, such as footers, menus and copied paragraphs.

Uses content-defined chunking: one bit of a rolling hash over the line hashes decides whether there is a boundary
between two lines. A chunk extends from a boundary to the nearest one that satisfies the minimum chunk size. A block is
therefore chunked the same way wherever it appears, and inserting a line only affects adjacent boundaries. A single
boundary set aligns with both ends of a block only by chance, so the chunks from several seeded sets are combined.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import lengths_to_offsets, with_computed_columns
from firmatlas.llm.corpus import Corpus
from firmatlas.llm.hashing import PrefixHashes, mix64
from firmatlas.llm.spans import REMOVAL_COLUMNS, remove_spans, find_duplicate_spans
from firmatlas.operators.joins import join_many_to_one_salted
from firmatlas.scratch import materialize

_CHUNKS_SCHEMA = pa.schema(
    {
        "chunks": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32(), "digest": pa.int64()})
        )
    }
)
_CONTENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class ChunkConfig:
    """Chunking settings. A chunk has at least ``min_lines`` lines and ``min_bytes`` bytes after stripping each line.

    These minimums preserve closing braces and short answers, however often they repeat. Each of the ``n_boundary_sets``
    aligns with both ends of a minimum-size block with probability 1/4, so twelve sets miss about 1 in 30 such blocks.
    Longer blocks are detected more reliably.
    """

    min_lines: int = 2
    min_bytes: int = 40
    n_boundary_sets: int = 12

    def __post_init__(self):
        if min(self.min_lines, self.min_bytes, self.n_boundary_sets) < 1:
            raise ValueError(
                "The least size of a chunk and the number of boundary sets must be positive."
            )


def remove_repeated_chunks(
    docs: DataFrame,
    rules: ChunkConfig = ChunkConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate chunks of lines, keeping the first occurrence by document id and then position.

    Only digests are shuffled for the full set of chunks; chunks with a duplicate digest are then compared byte for
    byte. A chunk is removed along with its trailing newline and blank lines. Adds ``removed_spans`` (byte offsets into
    the input) and ``n_removed`` (bytes removed). A first occurrence still loses any lines that overlap a removed chunk,
    but those lines also appear earlier.

    Null texts, empty texts and texts shorter than a chunk are unchanged; long texts are processed in full. Rows with a
    null id pass through without being compared. Rows with the same id are deduplicated, keeping the maximum text.
    Empty input returns no rows. Existing columns with an output column's name are replaced.
    """
    corpus = Corpus.of(docs, doc_id, text)
    chunked_df = with_computed_columns(
        corpus.rows,
        F.col("body"),
        lambda: functools.partial(_compute_chunk_digests, rules=rules),
        _CHUNKS_SCHEMA,
    )
    chunks_df = materialize(chunked_df.select("doc_id", F.inline("chunks")))
    duplicate_digests_df = (
        chunks_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = join_many_to_one_salted(
        chunks_df, duplicate_digests_df, ["digest"], ["doc_id", "start"], "left_semi"
    ).drop("digest")
    spans_df = find_duplicate_spans(
        corpus.map_noted(candidates_df, _extract_chunk_contents, _CONTENTS_SCHEMA),
        ["doc_id", "start"],
    )
    return corpus.restored(remove_spans(corpus, spans_df), REMOVAL_COLUMNS)


def find_chunk_bounds(
    bodies: list[bytes], rules: ChunkConfig = ChunkConfig()
) -> list[list[tuple[int, int]]]:
    """Return the sorted byte spans of each text's chunks. Blank lines are not counted and attach to the previous line.

    Across all boundary sets, only the shortest chunk starting and the shortest chunk ending at each boundary are kept.
    These chunks overlap, and together cover both the longer chunks and the whole text.
    """
    row_indices, byte_offsets, sizes, hashes = _index_lines(bodies)
    line_indices = np.arange(len(row_indices))
    cumulative_bytes = lengths_to_offsets(sizes)
    # A boundary is indexed by the line that follows it. Find the earliest valid end for a chunk starting at each one.
    min_ends = np.maximum(
        line_indices + rules.min_lines,
        np.searchsorted(cumulative_bytes, cumulative_bytes[:-1] + rules.min_bytes),
    )
    is_text_boundary = (sizes == 0) | (np.roll(sizes, 1) == 0)
    rolling_hashes = PrefixHashes(np.insert(hashes.view(np.uint64), 0, 0)).sliding(2)

    nearest_end = np.full(len(line_indices), len(line_indices))
    nearest_start = np.full(len(line_indices), -1)
    for seed in range(rules.n_boundary_sets):
        boundaries = np.flatnonzero(
            (mix64(rolling_hashes + np.uint64(seed)) & 1 == 0) | is_text_boundary
        )
        ends = np.append(boundaries, len(line_indices))[
            np.searchsorted(boundaries, min_ends[boundaries])
        ]
        starts = np.append(-1, boundaries)[
            np.searchsorted(min_ends[boundaries], boundaries, "right")
        ]
        np.minimum.at(nearest_end, boundaries, ends)
        np.maximum.at(nearest_start, boundaries, starts)

    starts, ends = np.unique(
        np.hstack([[line_indices, nearest_end], [nearest_start, line_indices]]), axis=1
    )
    starts, ends = np.compress(
        (starts >= 0) & (ends < len(line_indices)), [starts, ends], axis=1
    )
    starts, ends = np.compress(
        row_indices[starts] == row_indices[ends], [starts, ends], axis=1
    )
    chunks = [[] for _ in bodies]
    for row_index, start, end in zip(
        row_indices[starts].tolist(),
        byte_offsets[starts].tolist(),
        byte_offsets[ends].tolist(),
    ):
        chunks[row_index].append((start, end))
    return chunks


def _index_lines(bodies: list[bytes]) -> np.ndarray:
    """Return the row index, byte offset, size and hash of each non-blank line. A zero-size sentinel ends each text."""
    records = []
    for row_index, body in enumerate(bodies):
        offset = 0
        for line in body.split(b"\n"):
            if size := len(line.strip()):
                records.append(
                    (row_index, offset, size, xxhash.xxh3_64_intdigest(line) >> 1)
                )
            offset += len(line) + 1
        records.append((row_index, len(body), 0, 0))
    return np.array(records, np.int64).T.copy()


def _chunk_content(body: bytes, start: int, end: int) -> bytes:
    """Return a chunk without its trailing newline and blank lines, which may be absent at the end of a text."""
    newline_index = body.find(b"\n", start + len(body[start:end].rstrip()), end)
    return body[start : end if newline_index < 0 else newline_index]


def _digest(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1


def _compute_chunk_digests(texts: pa.Array, rules: ChunkConfig) -> list[list]:
    def hash_chunks(
        body: bytes, bounds: list[tuple[int, int]]
    ) -> list[tuple[int, int, int]]:
        return [
            (start, end, _digest(_chunk_content(body, start, end)))
            for start, end in bounds
        ]

    bodies = [body or b"" for body in texts.to_pylist()]
    return [list(map(hash_chunks, bodies, find_chunk_bounds(bodies, rules)))]


def _extract_chunk_contents(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = [
        {
            "doc_id": doc["doc_id"],
            "content": _chunk_content(doc["body"], **span),
            **span,
        }
        for doc in docs.select(["doc_id", "body", "notes"]).to_pylist()
        for span in doc["notes"]
    ]
    yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)
