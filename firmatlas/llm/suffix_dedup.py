"""Exact substring deduplication with suffix arrays: remove long byte strings that occur in an earlier document.

The suffix array of a whole corpus does not fit on one machine, so it is built in independent partitions:

1. A suffix's anchor (minimizer) is the smallest hash of the shorter substrings within its first ``min_bytes`` bytes.
   Suffixes with the same prefix share an anchor, so one whose anchor is in no other document cannot be a duplicate.
2. The remaining suffixes are shuffled as excerpts, partitioned by their anchor's first occurrence. This keeps a
   copied passage contiguous and co-locates it with its original.
3. Each partition's suffixes are sorted. In a run of equal suffixes, all but the earliest document's are duplicates.

A hot anchor, too frequent for one partition, is salted across several. Its suffixes that are not marked as duplicates
there go through a second sort, partitioned by a hash of all their ``min_bytes`` bytes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    flatten_bytes,
    iter_batch_slices,
    concat_ranges,
    find_run_starts,
    find_true_runs,
)
from firmatlas.llm.corpus import Corpus
from firmatlas.llm.hashing import HASH_BASE, PrefixHashes, mix64
from firmatlas.llm.shared_keys import find_shared_keys
from firmatlas.llm.spans import REMOVAL_COLUMNS, merge_spans, remove_spans
from firmatlas.llm.suffix_sort import sort_suffixes

_SUFFIXES_PER_ANCHOR = 127
_BYTES_PER_PARTITION = 1024
_CHUNK_BYTES = 1 << 17
_HELD_BYTES = 2 << 20
# A null excerpt marks a known duplicate span. "crowded" marks a row whose anchors are salted across partitions.
_SPAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_EXCERPTS_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("part", pa.int64()),
        ("crowded", pa.bool_()),
        ("excerpt", pa.binary()),
    ]
)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    skew_threshold: int = 1000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Adds ``kept_bytes`` (binary, since a removal may split a character), the merged ``removed_spans`` and their byte
    count as ``n_removed``. Matching uses the original input, and repeats within one document are kept. Anchors with
    more than ``skew_threshold`` occurrences are salted; the threshold does not affect the result.

    Nothing is removed from null, empty or short texts. Rows with a null id pass through without being compared. Rows
    that share an id are deduplicated to the one with the greatest text.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    corpus = Corpus.of(docs, doc_id, text)
    # Longer anchors match by chance less often, but there are more of them.
    anchor_bytes = min_bytes * 9 // 16
    extract_anchors = functools.partial(
        _find_anchors, depth=min_bytes, anchor_bytes=anchor_bytes
    )
    anchors = find_shared_keys(
        corpus,
        extract_anchors,
        [("n_suffixes", "i1")],
        2 / (min_bytes - anchor_bytes + 2),
    )
    n_salts = (
        f"shiftleft(1L, int(ceil(log2(greatest(n_occurrences / {skew_threshold}, 1)))))"
    )
    suffixes = anchors.selectExpr(
        "doc_id",
        f"xxhash64(first_id, first_start DIV {_BYTES_PER_PARTITION}, pmod(xxhash64(doc_id), {n_salts})) AS part",
        f"n_occurrences > {skew_threshold} AS crowded",
        f"start DIV {_CHUNK_BYTES} AS piece",
        "start",
        "start + n_suffixes AS end",
    )
    runs = merge_spans(suffixes, ["part", "crowded", "piece"]).drop("piece")
    spans = corpus.map_noted(
        runs, functools.partial(_extract_excerpts, depth=min_bytes), _EXCERPTS_SCHEMA
    )
    for _ in range(2):
        # Use a total order so that a retried task resolves and forwards exactly the same suffixes.
        partitioned = spans.repartition("part").sortWithinPartitions(
            "part", *_SPAN_SCHEMA.names
        )
        spans = partitioned.mapInArrow(
            functools.partial(_sort_partitions, depth=min_bytes), spans.schema
        )
    cleaned = remove_spans(corpus, spans, into="kept_bytes").withColumn(
        "kept_bytes", F.expr("ifnull(kept_bytes, X'')")
    )
    return corpus.restored(cleaned, ["kept_bytes", *REMOVAL_COLUMNS])


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, depth: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Find the runs of consecutive suffixes that share an anchor. Very long texts are hashed in chunks."""
    results = []
    for chunk_start in range(0, len(data) + 1, _CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + depth - 1]
        results.append(
            _find_chunk_anchors(
                chunk,
                np.clip(offsets - chunk_start, 0, len(chunk)),
                depth,
                anchor_bytes,
            )
        )
        results[-1]["start"] += np.maximum(chunk_start - offsets[results[-1]["row"]], 0)
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }


def _find_chunk_anchors(
    data: np.ndarray, offsets: np.ndarray, depth: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    hashes = PrefixHashes(data).sliding(anchor_bytes)
    min_hashes = (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)
    window_size = 1
    target_size = depth - anchor_bytes + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size += step
    is_run_start = np.ones(len(min_hashes), bool)
    is_run_start[1:] = min_hashes[1:] != min_hashes[:-1]
    is_run_start[offsets[offsets < len(min_hashes)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        starts + np.diff(starts, append=len(min_hashes)), offsets[rows + 1] - depth + 1
    )

    n_splits = np.maximum(-((starts - ends) // _SUFFIXES_PER_ANCHOR), 0)
    starts = (
        np.repeat(starts, n_splits)
        + concat_ranges(np.zeros_like(starts), n_splits) * _SUFFIXES_PER_ANCHOR
    )
    rows = np.repeat(rows, n_splits)
    ends = np.repeat(ends, n_splits)
    n_suffixes = np.minimum(ends - starts, _SUFFIXES_PER_ANCHOR)
    return {
        "key": mix64(min_hashes[starts]),
        "row": rows,
        "start": starts - offsets[rows],
        "n_suffixes": n_suffixes,
    }


def _extract_excerpts(docs: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Extract the text of each run of suffixes listed in ``notes``."""
    data, offsets = flatten_bytes(docs["body"])
    rows = np.repeat(np.arange(len(docs)), docs["notes"].value_lengths())
    runs = docs["notes"].flatten()
    starts = runs.field("start").to_numpy()
    ends = runs.field("end").to_numpy() + (depth - 1)
    # Copy to bytes: Arrow never releases a memoryview it has converted, which would leak the underlying batch.
    bounds = zip((offsets[rows] + starts).tolist(), (offsets[rows] + ends).tolist())
    texts = [data[start:end].tobytes() for start, end in bounds]
    columns = [
        docs["doc_id"].take(rows),
        starts,
        ends,
        runs.field("part"),
        runs.field("crowded"),
        texts,
    ]
    yield pa.record_batch(columns, _EXCERPTS_SCHEMA)


def _sort_partitions(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes and emit duplicate spans, a few complete partitions (``part`` values) at a time.

    If a partition outgrows the buffer, the rows received so far are sorted and only distinct excerpts stay buffered.
    Rows arrive in document order, so later rows cannot change results that were already emitted.
    """
    buffer = pa.RecordBatch.from_pylist([], _EXCERPTS_SCHEMA)
    for batch in (batch.cast(_EXCERPTS_SCHEMA) for batch in batches):
        yield batch.filter(batch["excerpt"].is_null())
        batch = batch.filter(batch["excerpt"].is_valid())
        for chunk in iter_batch_slices(batch["excerpt"]):
            excerpts = pa.concat_batches([buffer, batch[chunk]])
            last_partition_start = find_run_starts(excerpts["part"].to_numpy())[-1]
            yield from _resolve_excerpts(excerpts[:last_partition_start], depth)
            buffer = excerpts[last_partition_start:]
            if buffer["excerpt"].nbytes > _HELD_BYTES:
                yield from _resolve_excerpts(buffer, depth)
                buffer = buffer.take(
                    np.unique(
                        buffer["excerpt"].dictionary_encode().indices, return_index=True
                    )[1]
                )
    yield from _resolve_excerpts(buffer, depth)


def _resolve_excerpts(excerpts: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans, then each remaining suffix of a salted excerpt as its own row for the second sort."""
    if not len(excerpts):
        return
    is_duplicate = _mark_duplicate_suffixes(excerpts, depth)
    spans = _suffix_runs_to_spans(excerpts, *find_true_runs(is_duplicate), depth)
    null_columns = [
        pa.nulls(len(spans), _EXCERPTS_SCHEMA.field(name).type)
        for name in ("crowded", "excerpt")
    ]
    yield pa.record_batch(
        [*spans.columns, spans["doc_id"], *null_columns], _EXCERPTS_SCHEMA
    )

    data, offsets = flatten_bytes(excerpts["excerpt"])
    is_salted = excerpts["crowded"].to_numpy(zero_copy_only=False)
    suffixes = concat_ranges(
        offsets[:-1][is_salted], np.diff(offsets)[is_salted] - depth + 1
    )
    if len(suffixes := suffixes[~is_duplicate[suffixes]]):
        texts = [data[start : start + depth].tobytes() for start in suffixes.tolist()]
        partition_keys = [xxhash.xxh3_64_intdigest(text) >> 1 for text in texts]
        spans = _suffix_runs_to_spans(excerpts, suffixes, suffixes + 1, depth)
        yield pa.record_batch(
            [
                *spans.columns,
                partition_keys,
                np.zeros(len(partition_keys), bool),
                texts,
            ],
            _EXCERPTS_SCHEMA,
        )


def _mark_duplicate_suffixes(excerpts: pa.RecordBatch, depth: int) -> np.ndarray:
    """Return a per-byte mask of the suffixes whose first ``depth`` bytes match a suffix of an earlier document."""
    data, offsets = flatten_bytes(excerpts["excerpt"])
    doc_ids = excerpts["doc_id"].to_numpy()
    n_suffixes = np.diff(offsets) - depth + 1
    # Identical excerpts would sort next to each other, so only the earliest needs to be sorted.
    excerpt_codes = excerpts["excerpt"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(doc_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, excerpt_codes, doc_ids)
    is_copy = doc_ids > min_doc_ids[excerpt_codes]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[concat_ranges(offsets[:-1][is_copy], n_suffixes[is_copy])] = True

    suffixes, runs = sort_suffixes(
        data, concat_ranges(offsets[:-1][~is_copy], n_suffixes[~is_copy]), depth
    )
    suffix_doc_ids = np.repeat(doc_ids, np.diff(offsets))[suffixes]
    is_duplicate[suffixes] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, runs),
        np.diff(runs, append=len(suffix_doc_ids)),
    )
    return is_duplicate


def _suffix_runs_to_spans(
    excerpts: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray, depth: int
) -> pa.RecordBatch:
    """Convert runs of suffixes within the excerpts to the document byte spans they cover."""
    _, offsets = flatten_bytes(excerpts["excerpt"])
    rows = np.searchsorted(offsets, starts, "right") - 1
    shifts = excerpts["start"].to_numpy()[rows] - offsets[rows]
    bounds = [
        (starts + shifts).astype(np.int32),
        (ends + shifts + depth - 1).astype(np.int32),
    ]
    return pa.record_batch([excerpts["doc_id"].take(rows), *bounds], _SPAN_SCHEMA)
