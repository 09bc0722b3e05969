"""Sequence packing: pack documents, in id order, into training sequences of bounded length.

Documents are range-partitioned into shards by id. Within a shard, dynamic programming chooses the split points that
minimize padding plus the penalties for splitting documents. It looks ahead one segment of text at a time and carries
the incomplete sequence over to the next segment. Shards and segments depend only on the data, so the output is the same
on any cluster. Texts are shuffled once and tokenized once.
"""

import functools
import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.llm.batches import to_binary_array, iter_batch_slices, concat_ranges
from firmatlas.llm.byte_pairs import BytePairEncoder, validate_byte_level_tokenizer
from firmatlas.llm.corpus import Corpus
from firmatlas.llm.vocabularies import read_vocabulary

_BYTES_PER_TASK = 64 << 20
_DOCUMENT_OVERHEAD_BYTES = 32
_PIECES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("token_ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence length, the separator appended to each document, and split penalties.

    Penalties are measured in padding tokens, and splits between documents are free. A sentence longer than
    ``mid_sentence_penalty`` tokens may be split anywhere at that cost. ``shard_bytes`` is the average text size of a
    shard; each shard ends in a partial sequence. Shards grow to keep their count within roughly ``most_shards``, which
    bounds the collected list of shard boundaries. A task buffers and packs ``stretch_bytes`` of text at a time.
    """

    max_tokens: int = 2048
    separator_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 256
    shard_bytes: int = 4 << 20
    most_shards: int = 1 << 20
    stretch_bytes: int = 2 << 20

    def __post_init__(self):
        sizes = self.max_tokens, self.shard_bytes, self.most_shards, self.stretch_bytes
        if min(*sizes, self.mid_sentence_penalty) < 1 or self.sentence_penalty < 0:
            raise ValueError(
                "Lengths and the mid-sentence penalty must be positive, and no penalty negative."
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    rules: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents with a byte-level BPE file and pack them into sequences, returning one row per document piece.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``token_ids`` as little-endian uint32 values. Sequence ids
    increase with document ids but are not consecutive.

    A null or empty text produces only the separator. Rows with a null id cannot be ordered and are dropped. Rows with
    the same id are deduplicated, keeping the maximum text. Other columns are ignored. Empty input returns no rows.
    """
    definition = read_vocabulary(tokenizer).decode()
    validate_byte_level_tokenizer(definition)
    sc = docs.sparkSession.sparkContext
    corpus = Corpus.of(docs, doc_id, text)
    shard_bytes = max(rules.shard_bytes, corpus.n_bytes // rules.most_shards)
    is_shard_start = F.pmod(F.xxhash64("doc_id"), F.lit(shard_bytes)) <= F.expr(
        "ifnull(length(body), 0)"
    )
    texts_df = corpus.rows.select(
        "doc_id", "body", F.col("doc_id").cast("double").alias("place")
    )
    shard_starts = sorted(
        {
            sort_key
            for (sort_key,) in texts_df.where(is_shard_start).select("place").collect()
        }
    ) or [-1e300]
    sharded_df = Bucketizer(
        splits=[-math.inf, *shard_starts, math.inf], inputCol="place", outputCol="shard"
    ).transform(texts_df)
    n_partitions = max(sc.defaultParallelism, corpus.n_bytes // _BYTES_PER_TASK)
    return (
        sharded_df.selectExpr("doc_id", "body", "bigint(shard) AS shard")
        .repartitionById(
            n_partitions,
            F.expr(f"int(shard * {n_partitions} DIV {len(shard_starts) + 1})"),
        )
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            functools.partial(_pack_partition, sc.broadcast(definition), rules),
            from_arrow_schema(_PIECES_SCHEMA),
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with padded ``token_ids``, ``n_tokens`` and ``pieces``.

    Empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            f"rpad(reduce(pieces.token_ids, X'', (a, b) -> a || b), {4 * max_tokens}, X'{pad_hex}') AS token_ids",
            "n_tokens",
            "transform(pieces, p -> struct(p.offset, p.doc_id, p.start, p.length)) AS pieces",
        )
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_tokens: int, has_more: bool = False
) -> list[int]:
    """Return the split positions, including both endpoints, that minimize padding plus penalties.

    A sequence from position i to position j needs ``max_tokens - j + i`` padding tokens. The best predecessor of j is
    therefore the in-range position with the lowest cost plus position, which is kept at the front of a monotonic queue.
    If ``has_more`` is set, more text follows, and the final split is the cheapest one within ``max_tokens`` of the last
    position.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        window_start = positions[index] - max_tokens
        while positions[queue[0][1]] < window_start:
            queue.popleft()
        window_min, predecessors[index] = queue[0]
        cost_plus_position = window_min + max_tokens + penalties[index]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, index))
    split_indices = [
        (
            min(queue, key=lambda entry: entry[0] - positions[entry[1]])[1]
            if has_more
            else len(positions) - 1
        )
    ]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _pack_partition(
    definition: Broadcast, rules: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BytePairEncoder(definition.value)
    next_sequence_id = 0
    # Buffer of tokens not yet assigned to a sequence. Its first document may have started before the buffer.
    token_ids, doc_starts, doc_ids = np.zeros(0, np.uint32), np.zeros(1, np.int64), []
    for shard, new_doc_ids, bodies, has_more in _iter_shard_segments(
        batches, rules.stretch_bytes
    ):
        encoded, offsets = encoder.encode(pa.array(bodies, pa.large_binary()))
        doc_starts = np.concatenate(
            [doc_starts[:-1], len(token_ids) + offsets + np.arange(len(offsets))]
        )
        token_ids = np.concatenate(
            [token_ids, np.insert(encoded, offsets[1:], rules.separator_id)]
        )
        doc_ids = doc_ids + new_doc_ids
        doc_boundaries = doc_starts.clip(min=0)
        sentence_ends = np.setdiff1d(
            encoder.sentence_ends(token_ids), doc_boundaries, assume_unique=True
        )
        splits = np.array(
            find_optimal_splits(
                *_find_candidate_splits(doc_boundaries, sentence_ends, rules),
                rules.max_tokens,
                has_more,
            )
        )

        piece_bounds = np.union1d(splits, doc_boundaries[doc_boundaries < splits[-1]])
        starts = piece_bounds[:-1]
        doc_indices, sequence_indices = (
            np.searchsorted(boundaries, starts, "right") - 1
            for boundaries in (doc_starts, splits)
        )
        next_sequence_id = max(next_sequence_id, shard << 32)
        pieces = {
            "doc_id": np.array(doc_ids)[doc_indices],
            "start": starts - doc_starts[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_starts)[doc_indices],
            "sequence_id": next_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "token_ids": to_binary_array(token_ids, piece_bounds),
        }
        next_sequence_id += len(splits) - 1
        yield pa.record_batch(pieces, schema=_PIECES_SCHEMA)
        first_pending_doc = np.searchsorted(doc_starts, splits[-1], "right") - 1
        token_ids, doc_starts, doc_ids = (
            token_ids[splits[-1] :],
            doc_starts[first_pending_doc:] - splits[-1],
            doc_ids[first_pending_doc:],
        )


def _iter_shard_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[tuple[int, list[int], list[bytes], bool]]:
    """Yield each segment's shard, document ids and texts, and whether the shard has more segments."""
    current_shard = None
    doc_ids = []
    bodies = []
    n_bytes = 0
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["body"]):
            for doc in batch[batch_slice].to_pylist():
                if doc_ids and (
                    doc["shard"] != current_shard or n_bytes >= segment_bytes
                ):
                    yield current_shard, doc_ids, bodies, doc["shard"] == current_shard
                    doc_ids, bodies, n_bytes = [], [], 0
                current_shard = doc["shard"]
                doc_ids.append(doc["doc_id"])
                bodies.append(doc["body"] or b"")
                n_bytes += len(bodies[-1]) + _DOCUMENT_OVERHEAD_BYTES
    if doc_ids:
        yield current_shard, doc_ids, bodies, False


def _find_candidate_splits(
    doc_starts: np.ndarray, sentence_ends: np.ndarray, rules: PackingConfig
) -> tuple[list, list]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    boundaries = np.union1d(doc_starts, sentence_ends)
    lengths = np.diff(boundaries)
    is_long_sentence = lengths > min(rules.mid_sentence_penalty, rules.max_tokens)
    candidate_groups = [
        doc_starts,
        sentence_ends,
        concat_ranges(
            boundaries[:-1][is_long_sentence] + 1, lengths[is_long_sentence] - 1
        ),
    ]
    positions = np.concatenate(candidate_groups)
    penalties = np.repeat(
        [0, rules.sentence_penalty, rules.mid_sentence_penalty],
        [len(group) for group in candidate_groups],
    )
    order = np.argsort(positions, kind="stable")
    return positions[order].tolist(), penalties[order].tolist()
