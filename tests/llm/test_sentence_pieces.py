import random
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm import vocabularies
from firmatlas.llm.jobs import SENTENCEPIECE_MODEL, sentence_piece_digests
from firmatlas.llm.sentence_pieces import (
    SentencePieceEncoder,
    PieceModel,
    decode_ids,
    encode_texts,
)
from firmatlas.llm.vocabularies import WordCache, read_vocabulary
from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(SENTENCEPIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def encode(model):
    encoder = SentencePieceEncoder(model)
    return lambda text: encoder.encode([text])[0].tolist()


@settings(max_examples=500, deadline=None, database=None)
@given(text=st.text() | st.text(" ▁\n\x00ae.=-t", max_size=60))
def test_encode_matches_sentencepiece_on_arbitrary_text(library, encode, text):
    assert encode(text) == library.encode(text)


def test_encode_matches_sentencepiece_on_ties_and_concatenated_pieces(
    library, model, encode
):
    rng = random.Random(0)
    texts = [
        f"{affix}{char * count}{affix}"
        for char in " a-=*."
        for count in range(70)
        for affix in ("", "x")
    ]
    texts += [
        "".join(rng.choices(model.pieces, k=6)).replace("▁", rng.choice(["", " "]))
        for _ in range(20_000)
    ]
    assert list(map(encode, texts)) == library.encode(texts)


def test_edge_case_rows_round_trip(spark, library, model):
    texts = [
        None,
        "",
        " ",
        "<s></s><unk><0x41>",
        "\U0001f9ec x",
        "a▁b",
        "twice",
        "twice",
    ]
    texts += ["ab" * 50_000, generate_prose(1, 99_999)]
    docs = with_colliding_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    result = decode_ids(encode_texts(docs, model), model)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode(
            row.text or "", add_bos=True, add_eos=True
        )
        assert (
            row.decoded
            == library.decode(row.token_ids)
            == (row.text or "").replace("▁", " ")
        )
    assert_input_columns_preserved(result, [])


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, library, model):
    rng = random.Random(1)
    id_pool = [
        0,
        1,
        2,
        library.piece_to_id("▁"),
        library.piece_to_id("<0x20>"),
    ] * 40 + list(range(3, 400))
    sequences = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(5000)] + [
        None
    ]
    rows = decode_ids(
        spark.createDataFrame([(ids,) for ids in sequences], "token_ids array<int>"),
        model,
    ).collect()
    assert [row.decoded for row in rows] == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_empty_input(spark, model):
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), model, packed=True), model
        ).collect()
        == []
    )


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(vocabularies, "_CACHED_BYTES", 2000)
    cache = WordCache(str.encode)
    assert all(cache[str(i)] == str(i).encode() and len(cache) < 20 for i in range(200))


def test_digests_match_sentencepiece_on_sample_documents(spark, library, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in zip(
            docs["doc_id"], library.encode(docs["text"], add_bos=True, add_eos=True)
        )
    ]
    assert rows_of(sentence_piece_digests(spark, sample_tables)) == sorted(expected)
