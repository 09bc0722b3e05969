"""Find the small fraction of keys that occur in more than one document.

Each document has hundreds of anchor keys, and most occur only once. They are shuffled as packed
records, one row per key bucket and document batch, which is much cheaper than one row per key.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.llm.batches import (
    to_binary_array,
    flatten_bytes,
    iter_batch_slices,
    duplicate_mask,
    find_run_starts,
)
from firmatlas.llm.corpus import Corpus
from firmatlas.llm.hashing import mix64
from firmatlas.scratch import materialize

RECORDS_IN_MEMORY = 250_000

# Takes the bytes and offsets of a batch of texts. Returns the arrays "key" (a well-mixed 64-bit hash), "row" (the
# index of the text), "start" (the key's position) and one array per extra field.
KeyExtractor = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]

_POSITION_FIELDS = [("start", "i4"), ("doc_id", "i8")]
# Records with the same key in one batch form a local group, identified by "team". Only the first record (the leader)
# is routed to the key's bucket, weighted by the group size. The others (followers) have weight 0, are spread across
# buckets, and get their key stats from the leader afterwards. This keeps hot keys from skewing a bucket.
_LOCAL_GROUP_FIELDS = [("team", "i8"), ("weight", "i4"), ("several_documents", "?")]
_KEY_STATS_FIELDS = [("n_occurrences", "i8"), ("first_id", "i8"), ("first_start", "i4")]


def find_shared_keys(
    corpus: Corpus,
    extract_keys: KeyExtractor,
    extra_fields: list[tuple[str, str]],
    keys_per_byte: float,
) -> DataFrame:
    """Return every occurrence of each key that appears in two or more documents.

    Each row has ``doc_id``, ``start``, the ``extra_fields`` (given as names and NumPy dtypes), the key's
    ``n_occurrences``, and its earliest occurrence as ``first_id`` and ``first_start``. Keys within a bucket are
    compared on 32 bits, so about one in 20,000 collides with another and callers must verify matches. There are no
    false negatives.
    """
    record_dtype = np.dtype(
        [("key", "u4"), *extra_fields, *_POSITION_FIELDS, *_LOCAL_GROUP_FIELDS]
    )
    passthrough_fields = [*extra_fields, *_POSITION_FIELDS, ("team", "i8")]
    schema = pa.schema(
        [
            (name, pa.from_numpy_dtype(np.dtype(dtype)))
            for name, dtype in passthrough_fields + _KEY_STATS_FIELDS
        ]
    )
    n_records = corpus.n_bytes * keys_per_byte
    n_partitions = int(
        corpus.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = max(4 * n_partitions, int(n_records / RECORDS_IN_MEMORY))

    def bucket_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_group_id = (TaskContext.get().partitionId() << 36) + 1
        for keys, records in _coalesce_batches(
            _extract_records(batches, extract_keys, record_dtype)
        ):
            _assign_local_groups(keys, records, next_group_id)
            next_group_id += len(records)
            yield _serialize_buckets(keys, records, n_buckets)

    def compute_bucket_stats(bucket: pa.Table) -> pa.Table:
        data, _ = flatten_bytes(bucket["records"].combine_chunks())
        records, key_stats = _compute_key_stats(data.view(record_dtype))
        return pa.table(
            [
                *(
                    np.ascontiguousarray(records[name])
                    for name, _ in passthrough_fields
                ),
                *key_stats,
            ],
            schema,
        )

    # Sort so that a retried task produces the same local groups.
    texts = corpus.rows.select("doc_id", "body").sortWithinPartitions("doc_id")
    buckets = texts.mapInArrow(bucket_records, "bucket long, records binary").groupBy(
        "bucket"
    )
    occurrences = materialize(
        buckets.applyInArrow(compute_bucket_stats, from_arrow_schema(schema))
    )
    leader_stats = {
        name: F.max(name).over(Window.partitionBy("team"))
        for name, _ in _KEY_STATS_FIELDS
    }
    grouped_occurrences = (
        occurrences.where("team != 0")
        .withColumns(leader_stats)
        .where("first_id IS NOT NULL")
    )
    return occurrences.where("team = 0").unionByName(grouped_occurrences).drop("team")


def _extract_records(
    batches: Iterable[pa.RecordBatch],
    extract_keys: KeyExtractor,
    record_dtype: np.dtype,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the full 64-bit keys and the records of each batch slice, ordered by document and position."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["body"]):
            extracted = extract_keys(*flatten_bytes(batch["body"][batch_slice]))
            order = np.argsort(
                (extracted["row"] << 32) | extracted["start"], kind="stable"
            )
            records = np.zeros(len(order), record_dtype)
            records["doc_id"] = batch["doc_id"][batch_slice].to_numpy()[
                extracted.pop("row")[order]
            ]
            records["weight"] = 1
            for name, values in extracted.items():
                records[name] = values[order]
            yield extracted["key"][order], records


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= RECORDS_IN_MEMORY:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _assign_local_groups(
    keys: np.ndarray, records: np.ndarray, first_team: int
) -> None:
    member_idx = np.flatnonzero(duplicate_mask(keys))
    member_idx = member_idx[np.argsort(keys[member_idx], kind="stable")]
    starts = find_run_starts(keys[member_idx])
    sizes = np.diff(starts, append=len(member_idx))
    leader_idx = member_idx[starts]
    last_idx = member_idx[starts + sizes - 1]
    records["team"][member_idx] = np.repeat(first_team + leader_idx, sizes)
    records["weight"][member_idx] = 0
    records["weight"][leader_idx] = sizes
    records["several_documents"][leader_idx] = (
        records["doc_id"][leader_idx] != records["doc_id"][last_idx]
    )


def _serialize_buckets(
    keys: np.ndarray, records: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    routing_keys = np.where(
        records["weight"] > 0, keys, mix64(keys + np.arange(len(keys), dtype=np.uint64))
    )
    buckets = ((routing_keys >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    packed = to_binary_array(records.take(order), np.append(starts, len(order)))
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "records": packed}
    )


def _compute_key_stats(records: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Return a bucket's shared or locally grouped records and their key stats, null where not known to be shared."""
    follower_idx = np.flatnonzero(records["weight"] == 0)
    candidates = records.take(
        np.flatnonzero(
            (records["weight"] > 0)
            & (duplicate_mask(records["key"]) | (records["team"] != 0))
        )
    )
    candidates = candidates.take(
        np.lexsort((candidates["start"], candidates["doc_id"], candidates["key"]))
    )
    starts = find_run_starts(candidates["key"])
    sizes = np.diff(starts, append=len(candidates))
    first_occurrence = candidates.take(np.repeat(starts, sizes))
    in_other_doc = candidates["several_documents"] | (
        candidates["doc_id"] != first_occurrence["doc_id"]
    )
    is_shared = np.repeat(np.logical_or.reduceat(in_other_doc, starts), sizes)
    n_occurrences = np.repeat(
        np.add.reduceat(candidates["weight"], starts, dtype=np.int64), sizes
    )

    records = np.concatenate([candidates, records.take(follower_idx)])
    candidate_stats = (
        is_shared,
        n_occurrences,
        first_occurrence["doc_id"],
        first_occurrence["start"],
    )
    is_shared, *key_stats = (
        np.pad(values, (0, len(follower_idx))) for values in candidate_stats
    )
    output_idx = np.flatnonzero(is_shared | (records["team"] != 0))
    output_idx = output_idx[np.argsort(records["doc_id"][output_idx])]
    return records.take(output_idx), [
        pa.array(values[output_idx], mask=~is_shared[output_idx])
        for values in key_stats
    ]
