import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmatlas.llm.byte_pairs import BytePairEncoder
from firmatlas.llm.jobs import PACKING_TOKENIZER, packed_pieces
from firmatlas.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from firmatlas.llm.vocabularies import read_vocabulary
from tests.llm.support import make_documents_df, generate_prose, with_colliding_columns
from tests.support import rows_of

FRAGMENTS = [
    *"  \n\n\t\xa0\x1c\x85\u2003\u3000.,'É²",
    "it",
    "'s",
    "!)",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(read_vocabulary(PACKING_TOKENIZER).decode())


def assert_packing_layout(
    segments: list, ids_by_doc: dict[int, list[int]], max_tokens: int
) -> None:
    """Assert that the segments, read in sequence order, cover every token exactly once in document order."""
    segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    for _, group in itertools.groupby(segments, lambda segment: segment.sequence_id):
        n_tokens = 0
        for segment in group:
            assert (
                segment.offset == n_tokens
                and segment.length > 0
                and segment.doc_tokens == len(ids_by_doc[segment.doc_id])
            )
            n_tokens += segment.length
        assert n_tokens <= max_tokens
    token_positions = [
        (segment.doc_id, segment.start + i)
        for segment in segments
        for i in range(segment.length)
    ]
    assert token_positions == [
        (doc_id, i)
        for doc_id in sorted(ids_by_doc)
        for i in range(len(ids_by_doc[doc_id]))
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_encoder_matches_reference_tokenizer(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == list(map(library_ids, texts))


def test_splits_minimize_cost():
    rng = random.Random(0)
    for _ in range(300):
        positions = list(
            itertools.accumulate([0] + [rng.randint(1, 10) for _ in range(9)])
        )
        penalties = dict(zip(positions, [0, *rng.choices([0, 3, 25], k=8), 0]))

        def cost(splits) -> int:
            return sum(
                10 - (b - a) + penalties[b] if b - a <= 10 else 10**6
                for a, b in itertools.pairwise(splits)
            )

        candidates = (
            inner_splits
            for count in range(9)
            for inner_splits in itertools.combinations(positions[1:-1], count)
        )
        splits = find_optimal_splits(positions, list(penalties.values()), 10)
        assert (splits[0], splits[-1]) == (0, positions[-1])
        assert cost(splits) == min(
            cost([0, *inner_splits, positions[-1]]) for inner_splits in candidates
        )


def test_splits_prefer_document_then_sentence_boundaries(spark):
    texts = {1: "a b. c", 2: "a b. c d e", 3: "a b c d. e f g h i."}
    segments_df = pack_documents(
        make_documents_df(spark, texts), PACKING_TOKENIZER, PackingConfig(max_tokens=8)
    )
    layout = rows_of(segments_df, "sequence_id", "doc_id", "start", "length")
    assert [row[1:] for row in layout] == [(1, 0, 5), (2, 0, 7), (3, 0, 5), (3, 5, 7)]
    assert len({row[0] for row in layout}) == 4


def test_packing_edge_case_rows_is_independent_of_partitioning(spark, library_ids):
    texts = {
        n * 10**15: generate_prose(n, n * 37 % 300, words_per_line=40)
        for n in range(-40, 60)
    }
    texts |= {
        1: None,
        2: "",
        3: "word " * 3000,
        4: generate_prose(1, 40_000),
        5: "twice",
    }
    rows = [*texts.items(), (5, "twice"), (5, "less"), (None, "no id")]
    config = PackingConfig(max_tokens=128, shard_bytes=8000, stretch_bytes=3000)
    input_dfs = [
        with_colliding_columns(make_documents_df(spark, rows, n_partitions))
        for n_partitions in (1, 7)
    ]
    single_partition_df, multi_partition_df = (
        pack_documents(docs_df, PACKING_TOKENIZER, config) for docs_df in input_dfs
    )
    expected = {doc_id: library_ids(text) + [1] for doc_id, text in texts.items()}
    assert_packing_layout(single_partition_df.collect(), expected, 128)
    assert rows_of(single_partition_df) == rows_of(multi_partition_df)

    token_stream = []
    for sequence in (
        assemble_sequences(single_partition_df, 128, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    ):
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (128 - sequence.n_tokens)
        token_stream += ids[: sequence.n_tokens]
    assert token_stream == [
        token for doc_id in sorted(expected) for token in expected[doc_id]
    ]


def test_small_stretch_bytes_does_not_underfill_sequences(spark, library_ids):
    texts = {doc_id: generate_prose(doc_id, 5 + doc_id % 40) for doc_id in range(300)}
    sequence_counts = []
    for stretch_bytes in (1, 1 << 20):
        config = PackingConfig(max_tokens=512, stretch_bytes=stretch_bytes)
        segments = pack_documents(
            make_documents_df(spark, texts), PACKING_TOKENIZER, config
        ).collect()
        assert_packing_layout(
            segments,
            {doc_id: library_ids(text) + [1] for doc_id, text in texts.items()},
            512,
        )
        sequence_counts.append(len({segment.sequence_id for segment in segments}))
    assert sequence_counts[0] <= sequence_counts[1] + 1


def test_handles_empty_input(spark):
    segments_df = pack_documents(make_documents_df(spark, []), PACKING_TOKENIZER)
    assert segments_df.collect() == assemble_sequences(segments_df).collect() == []


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(make_documents_df(spark, []), "word_bpe_49k.json")


def test_packs_sample_documents_with_low_padding_overhead(
    spark, library_ids, sample_tables
):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    expected = {
        doc_id: library_ids(text) + [1]
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    segments = packed_pieces(spark, sample_tables).collect()
    assert_packing_layout(segments, expected, 2048)
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(expected[segment.doc_id][segment.start :][: segment.length], "<u4")
        )
    assert sum(segment.length for segment in segments) > 0.97 * 2048 * len(
        {segment.sequence_id for segment in segments}
    )
