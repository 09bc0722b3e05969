import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from firmatlas.llm.infilling import InfillConfig, restore_text, with_infilling
from firmatlas.llm.jobs import infilling_digests, infilling_examples
from firmatlas.llm.wavelet_matrix import WaveletMatrix
from firmatlas.statements import render_statement
from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, rows_of

COLUMNS = "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"


def reference_infill(
    doc_id: int | None, text: str, rules: InfillConfig = InfillConfig()
) -> tuple:
    units = (
        re.findall("[A-Za-z]+|[^A-Za-z]", text) if rules.unit == "token" else list(text)
    )
    digest = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in rules.marks)
        or draws[2] % 100 >= rules.infill_percent
    ):
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    parts = {
        "p": rules.prefix_mark + prefix,
        "s": rules.suffix_mark + suffix,
        "m": rules.middle_mark + middle,
    }
    form = "spm" if draws[3] % 100 < rules.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(parts.get, form)),
    )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 1000])
def test_wavelet_matrix_rank_and_select_match_brute_force(length):
    symbols = np.random.default_rng(length).integers(0, 8, length).astype(np.uint8)
    matrix = WaveletMatrix(symbols, n_bits=3)
    for query_symbols in [*([symbol] for symbol in range(8)), [1, 4, 6]]:
        mask = np.isin(symbols, query_symbols)
        assert matrix.rank(query_symbols, np.arange(length + 1)).tolist() == [
            0,
            *mask.cumsum(),
        ]
        ranks = np.arange(mask.sum() + 1)
        positions = matrix.select(
            query_symbols, ranks, np.zeros_like(ranks), np.full_like(ranks, length)
        )
        assert positions.tolist() == [*np.flatnonzero(mask), length]


@pytest.mark.parametrize(
    "rules",
    [InfillConfig(), InfillConfig(7, 50, 50, "character", "[pré]", "[suf]", "[mid]")],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, rules):
    rng = random.Random(1)
    fragments = [
        "word",
        "Z",
        "a",
        "é",
        "😀",
        "漢",
        "\n",
        "\r\n",
        " ",
        "\0",
        "@",
        "[",
        "`",
        "{",
        "<",
        ">",
        "<S",
        "M>",
        "P",
    ]
    texts = {
        i - 50: "".join(rng.choices(fragments, k=rng.randrange(30)))
        for i in range(1500)
    }
    texts |= {
        2000: None,
        2001: "a <M> b",
        2002: "é long text. " * 200_000,
        2003: "x" * 100_000,
        2**63 - 1: "last id",
    }
    examples_df = with_infilling(make_documents_df(spark, texts), rules).withColumn(
        "restored", restore_text(rules)
    )
    expected = [
        (*reference_infill(doc_id, text or "", rules), text or "")
        for doc_id, text in texts.items()
    ]
    assert rows_of(examples_df, *COLUMNS, "restored") == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_handles_duplicate_and_null_ids_colliding_columns_and_empty_input(spark):
    rows = [(1, "one two three"), (1, "one two three"), (None, "four five")]
    result_df = with_infilling(
        with_colliding_columns(make_documents_df(spark, rows)).selectExpr(
            "*", "1 AS Form", "2 AS doc"
        )
    )
    assert rows_of(result_df, *COLUMNS, "doc") == [
        (*reference_infill(*row), 2) for row in rows
    ]
    assert_input_columns_preserved(result_df, [])
    assert rows_of(with_infilling(make_documents_df(spark, {1: ""})), *COLUMNS) == [
        (1, 0, "plain", None, None, "")
    ]
    assert with_infilling(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "page"},
        {"prefix_mark": "<S>"},
        {"prefix_mark": ""},
        {"middle_mark": "##"},
        {"infill_percent": 101},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        InfillConfig(**wrong)


def test_job_supports_custom_sentinel_tokens(spark, out):
    texts = {doc_id: generate_prose(doc_id, 20) for doc_id in range(40)}
    make_documents_df(spark, texts).write.parquet(f"{out}/documents.parquet")
    rules = InfillConfig(
        2, 50, 50, "token", "<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>"
    )
    examples_df = infilling_examples(
        spark,
        out,
        seed=2,
        infill_percent=50,
        suffix_first_percent=50,
        marks=rules.marks,
    )
    expected = [reference_infill(doc_id, text, rules) for doc_id, text in texts.items()]
    assert rows_of(examples_df) == [
        (doc_id, output, form) for doc_id, _, form, *_, output in expected
    ]
    with pytest.raises(ValueError, match="three marks"):
        infilling_examples(spark, out, marks=["<A>"])


def test_sample_documents_match_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    assert_same_rows(
        infilling_digests(spark, sample_tables),
        pa.table(connection.sql(render_statement("infilling_digests"))),
    )
