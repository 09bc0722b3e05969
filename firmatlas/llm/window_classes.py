"""Group windows with equal signatures into classes and link each window to its class's two representatives.

The first representative is the earliest window. Among many edited copies it has edits of its own, which makes it a poor
source for the others. The second is therefore the earliest typical window of another document, i.e. one with a passage
whose other classes are all of similar size. Each window produces at most two links, so the cost scales with the amount
of text regardless of class size.

A text has about one window per word, and most classes are singletons. Windows are shuffled as packed records, one row
per bucket and document batch. In each of the two selection rounds they are shuffled to their signature's bucket and, if
another document shares the signature, back to their batch. To avoid skew, the windows of one class in one batch (a
``team``) are pre-aggregated: only their leader goes to that bucket, while the followers are spread across buckets and
copy the leader's result when they return. Even a passage found in a third of all texts therefore creates no hot bucket.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    duplicate_mask,
    find_run_starts,
    sweep_intervals,
)
from firmatlas.llm.corpus import Corpus
from firmatlas.llm.hashing import mix64
from firmatlas.operators.columns import union_all
from firmatlas.scratch import materialize
from firmatlas.sources.read_order import with_fixed_splits

# Approximate number of windows per batch or bucket.
WINDOWS_IN_MEMORY = 300_000
# Bands per pass of the first selection round. Each pass's shuffle is about as large as the texts and is freed immediately.
BANDS_PER_PASS = 5

# Takes the bytes and offsets of some texts and a range of ``bands``, and returns their ``joined_windows``.
WindowExtractor = Callable[..., dict[str, np.ndarray]]

_POSITION_FIELDS = [
    ("doc_id", "i8"),
    ("word", "i4"),
    ("lead", "i2"),
    ("n_passages", "i2"),
    ("tied", "?"),
    ("untypical", "?"),
]
# ``size`` is the team size when a window is sent to a bucket and the class size when it returns. It is 0 for followers.
_WINDOW_DTYPE = np.dtype(
    [("key", "i8"), *_POSITION_FIELDS, ("team", "i8"), ("size", "u4"), ("shared", "?")]
)
_LINKED_WINDOW_DTYPE = np.dtype(
    [*_WINDOW_DTYPE.descr, ("source_id", "i8"), ("source_word", "i4")]
)
_SERIALIZED_SCHEMA = pa.schema(
    {"target": pa.int64(), "batch": pa.int64(), "records": pa.binary()}
)
_RUNS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "source_id", "shift", "start", "end")}
)
# Larger than any partition ID, and prime so that the batches of one partition are shuffled back to different tasks.
_BATCH_STRIDE = 2**31 - 1


def find_candidate_runs(
    corpus: Corpus,
    extract: WindowExtractor,
    n_bands: int,
    bytes_per_window: float,
    margin: int,
) -> DataFrame:
    """Find runs of passages that resemble passages elsewhere, as first-word offsets from ``start`` to ``end``.

    A run with a ``source_id`` has windows whose representatives are in that earlier document, offset by ``shift`` words.
    It is padded by ``margin`` passages on both sides and may then extend past the end of either text. In a run without a
    source, no band links later copies to the passages: each has a shared class that first occurs elsewhere, or a tie.
    ``bytes_per_window`` is measured per band and is only used to size the batches and buckets.
    """
    n_tasks = int(corpus.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_bytes = WINDOWS_IN_MEMORY * bytes_per_window / BANDS_PER_PASS
    n_buckets = n_tasks * max(math.ceil(corpus.n_bytes / batch_bytes / n_tasks), 1)
    # Batches must be deterministic across passes and task retries.
    texts = with_fixed_splits(
        corpus.rows.select("doc_id", "body")
    ).sortWithinPartitions("doc_id")

    def apply_per_target(
        packed: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: pa.Schema = _SERIALIZED_SCHEMA,
    ) -> DataFrame:
        partitioned = packed.withColumn(
            "task", F.expr(f"int(target % {n_tasks})")
        ).repartitionById(n_tasks, "task")
        return partitioned.groupBy("task", "target").applyInArrow(
            lambda table: func(table), from_arrow_schema(schema)
        )

    def link_to_earliest(bands: range) -> DataFrame:
        def bucket_windows(docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch_index, windows in enumerate(
                _iter_window_batches(
                    docs, functools.partial(extract, bands=bands), batch_bytes
                )
            ):
                batch = batch_index * _BATCH_STRIDE + TaskContext.get().partitionId()
                yield from _partition_into_buckets(
                    windows, batch, n_buckets, first_team=(bands.start << 32) + 1
                ).to_batches()

        return materialize(
            apply_per_target(
                texts.mapInArrow(bucket_windows, from_arrow_schema(_SERIALIZED_SCHEMA)),
                _resolve_bucket,
            )
        )

    def rebucket_windows(packed: pa.Table) -> pa.Table:
        windows = _merge_bucket_results(packed)
        windows["untypical"], windows["shared"] = _is_atypical(windows, n_bands), False
        candidates = windows.take(
            np.flatnonzero(
                (windows["doc_id"] != windows["source_id"]) & (windows["size"] > 2)
            )
        )
        for name in ("source_id", "source_word"):
            candidates["key"] = mix64(
                mix64(candidates["key"].view(np.uint64))
                + candidates[name].astype(np.uint64)
            )
        return _partition_into_buckets(
            _resize_records(candidates, _WINDOW_DTYPE),
            packed["target"][0].as_py(),
            n_buckets,
        )

    def build_runs(packed: pa.Table, include_unlinked: bool) -> pa.Table:
        windows = _merge_bucket_results(packed)
        return pa.concat_tables(
            [
                _runs(windows, margin),
                *([_build_unlinked_runs(windows, n_bands)] if include_unlinked else []),
            ]
        )

    band_ranges = (
        range(n_bands)[start : start + BANDS_PER_PASS]
        for start in range(0, n_bands, BANDS_PER_PASS)
    )
    earliest_links = union_all(map(link_to_earliest, band_ranges))
    typical_links = apply_per_target(
        apply_per_target(earliest_links, rebucket_windows), _resolve_bucket
    )
    return union_all(
        apply_per_target(
            links,
            functools.partial(build_runs, include_unlinked=links is earliest_links),
            _RUNS_SCHEMA,
        )
        for links in (earliest_links, typical_links)
    )


def _iter_window_batches(
    docs: Iterator[pa.RecordBatch], extract: WindowExtractor, batch_bytes: float
) -> Iterator[np.ndarray]:
    """Yield batches of windows, never splitting a document across batches."""
    buffered, n_bytes = [], 0
    for chunk in (
        doc_batch[row_slice]
        for doc_batch in docs
        for row_slice in iter_batch_slices(doc_batch["body"])
    ):
        data, offsets = flatten_bytes(chunk["body"])
        extracted = extract(data, offsets)
        windows = np.zeros(len(extracted["key"]), _WINDOW_DTYPE)
        windows["doc_id"] = chunk["doc_id"].to_numpy()[extracted.pop("row")]
        for name, values in extracted.items():
            windows[name] = values
        buffered.append(windows.view(np.uint8))
        n_bytes += len(data)
        if n_bytes >= batch_bytes:
            yield np.concatenate(buffered).view(_WINDOW_DTYPE)
            buffered, n_bytes = [], 0
    if buffered:
        yield np.concatenate(buffered).view(_WINDOW_DTYPE)


def _select_representatives(
    windows: np.ndarray, candidate_indices: np.ndarray
) -> np.ndarray:
    """Return each window's representative index: the earliest typical candidate with its key, or else the earliest.

    Candidates are updated in place with their key's total ``size``, and marked ``shared`` if it spans several documents.
    """
    members = candidate_indices[duplicate_mask(windows["key"][candidate_indices])]
    members = members[
        np.lexsort(
            [windows[name][members] for name in ("word", "doc_id", "untypical", "key")]
        )
    ]
    starts = find_run_starts(windows["key"][members])
    counts = np.diff(starts, append=len(members))
    representatives = np.arange(len(windows))
    representatives[members] = np.repeat(members[starts], counts)
    is_shared = windows["shared"][members] | (
        windows["doc_id"][members] != windows["doc_id"][representatives[members]]
    )
    sizes = np.add.reduceat(windows["size"][members], starts, dtype=np.int64).clip(
        max=np.iinfo(np.uint32).max
    )
    windows["shared"][members] = np.repeat(
        np.logical_or.reduceat(is_shared, starts), counts
    )
    windows["size"][members] = np.repeat(sizes, counts)
    return representatives


def _partition_into_buckets(
    windows: np.ndarray, batch: int, n_buckets: int, first_team: int = 1
) -> pa.Table:
    """Pre-aggregate a batch's windows and serialize them by bucket. A window whose key is unique in the batch gets team 0."""
    windows["team"], windows["size"] = 0, 1
    indices = np.arange(len(windows))
    leaders = _select_representatives(windows, indices)
    is_follower = leaders != indices
    windows["team"][is_follower] = windows["team"][leaders[is_follower]] = (
        leaders[is_follower] + first_team
    )
    windows["key"][is_follower] = windows["size"][is_follower] = 0
    buckets = np.where(is_follower, indices + batch, windows["key"]) % n_buckets
    return _serialize_records(
        windows, buckets.astype(np.min_scalar_type(n_buckets)), batch
    )


def _resolve_bucket(packed: pa.Table) -> pa.Table:
    """Link a bucket's windows to their representatives and serialize them by batch, dropping those known to be unshared."""
    windows, batches = _deserialize_records(packed, _WINDOW_DTYPE)
    representatives = _select_representatives(windows, np.flatnonzero(windows["size"]))
    output_indices = np.flatnonzero(windows["shared"] | (windows["size"] == 0))
    linked = _resize_records(windows.take(output_indices), _LINKED_WINDOW_DTYPE)
    linked["source_id"], linked["source_word"] = (
        windows["doc_id"][representatives[output_indices]],
        windows["word"][representatives[output_indices]],
    )
    # Two bytes are enough to distinguish the few classes whose representatives are at the same word.
    linked["key"] &= 0xFFFF
    return _serialize_records(linked, batches[output_indices])


def _merge_bucket_results(packed: pa.Table) -> np.ndarray:
    """Return a batch's shared windows, copying each leader's class result to its followers."""
    windows, _ = _deserialize_records(packed, _LINKED_WINDOW_DTYPE)
    leader_indices = np.flatnonzero(windows["size"])
    team_ids, team_indices = np.unique(windows["team"], return_inverse=True)
    leader_by_team = np.full(len(team_ids), -1)
    leader_by_team[team_indices[leader_indices]] = leader_indices
    result_indices = np.where(
        windows["size"] > 0, np.arange(len(windows)), leader_by_team[team_indices]
    )
    shared = windows.take(np.flatnonzero(result_indices >= 0))
    for name in ("key", "size", "source_id", "source_word"):
        shared[name] = windows[name][result_indices[result_indices >= 0]]
    return shared


def _is_atypical(windows: np.ndarray, n_bands: int) -> np.ndarray:
    """Flag windows whose every passage is, in some band, unshared or in a class at most half the window's ``size``."""
    doc_ids, doc_indices = np.unique(windows["doc_id"], return_inverse=True)
    doc_extents = np.zeros(len(doc_ids), np.int32)
    np.maximum.at(doc_extents, doc_indices, windows["word"] + 1)
    passages = concat_ranges(
        lengths_to_offsets(doc_extents)[doc_indices]
        + windows["word"]
        - windows["lead"],
        windows["n_passages"],
    )
    min_class_sizes = np.where(
        np.bincount(passages) == n_bands, np.iinfo(np.uint32).max, 0
    ).astype(np.uint32)
    np.minimum.at(
        min_class_sizes, passages, np.repeat(windows["size"], windows["n_passages"])
    )
    return (
        np.maximum.reduceat(
            min_class_sizes[passages], lengths_to_offsets(windows["n_passages"])[:-1]
        )
        <= windows["size"] // 2
    )


def _runs(windows: np.ndarray, margin: int) -> pa.Table:
    linked = windows.take(np.flatnonzero(windows["source_id"] < windows["doc_id"]))
    shift = (linked["source_word"] - linked["word"]).astype(np.int64)
    start = linked["word"] - linked["lead"]
    low = np.maximum(start - margin, np.maximum(-shift, 0))
    high = start + linked["n_passages"] + margin
    return pa.table(
        sweep_intervals([linked["doc_id"], linked["source_id"], shift], low, high),
        _RUNS_SCHEMA,
    )


def _build_unlinked_runs(windows: np.ndarray, n_bands: int) -> pa.Table:
    is_representative = (windows["source_id"] == windows["doc_id"]) & (
        windows["source_word"] == windows["word"]
    )
    unlinked = windows.take(np.flatnonzero(~is_representative | windows["tied"]))
    start = unlinked["word"] - unlinked["lead"]
    doc_id, *bounds = sweep_intervals(
        [unlinked["doc_id"]], start, start + unlinked["n_passages"], depth=n_bands
    )
    return pa.table(
        [doc_id, *[pa.nulls(len(doc_id), pa.int64())] * 2, *bounds], _RUNS_SCHEMA
    )


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _resize_records(records: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Convert records to ``dtype`` by adding zeroed trailing fields or dropping trailing fields."""
    resized = np.zeros(len(records), dtype)
    n_bytes = min(records.itemsize, dtype.itemsize)
    _as_byte_matrix(resized)[:, :n_bytes] = _as_byte_matrix(records)[:, :n_bytes]
    return resized


def _serialize_records(
    records: np.ndarray, targets: np.ndarray, batch: int = 0
) -> pa.Table:
    """Serialize records into one row per target. The bytes are transposed because that compresses far better."""
    order = np.argsort(targets, kind="stable")
    starts = find_run_starts(targets[order])
    parts = [
        part.T.copy().tobytes()
        for part in np.split(_as_byte_matrix(records.take(order)), starts)[1:]
    ]
    return pa.table(
        [targets[order[starts]].astype(np.int64), [batch] * len(parts), parts],
        _SERIALIZED_SCHEMA,
    )


def _deserialize_records(
    packed: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all rows, along with each record's batch ID."""
    parts = [
        np.frombuffer(part, np.uint8).reshape(dtype.itemsize, -1)
        for part in packed["records"].to_pylist()
    ]
    records = np.hstack(parts).T.copy().reshape(-1).view(dtype)
    return records, np.repeat(
        packed["batch"].to_numpy(), [part.shape[1] for part in parts]
    )
