import random
import re

import pyarrow.parquet as pq
import pytest

from firmatlas.llm import line_chunks
from firmatlas.llm.jobs import without_repeated_chunks
from firmatlas.llm.line_chunks import (
    ChunkConfig,
    find_chunk_bounds,
    remove_repeated_chunks,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import rows_of

# Use enough boundary sets that the probabilistic chunking finds every duplicate block.
EXHAUSTIVE_RULES = ChunkConfig(min_bytes=1, n_boundary_sets=80)


def chunks(
    text: str, rules: ChunkConfig = ChunkConfig(n_boundary_sets=1)
) -> list[bytes]:
    return [
        text.encode()[start:end]
        for start, end in find_chunk_bounds([text.encode()], rules)[0]
    ]


def find_repeated_runs(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, list[tuple[int, int]]]:
    """Return the merged byte spans of previously seen runs of 2-8 lines. Longer repeats are covered by these runs."""
    seen = set()
    spans = {doc_id: [] for doc_id in texts}
    for doc_id in sorted(doc_id for doc_id, text in texts.items() if text):
        encoded, doc_spans = texts[doc_id].encode(), spans[doc_id]
        lines = [line for line in re.finditer(rb".+", encoded) if line[0].strip()]
        line_starts = [*(line.start() for line in lines), len(encoded)]
        for first_line, start in enumerate(line_starts):
            for end_line in range(first_line + 2, min(first_line + 8, len(lines)) + 1):
                run = encoded[start : lines[end_line - 1].end()]
                if (
                    run in seen
                    and sum(len(line[0].strip()) for line in lines[first_line:end_line])
                    >= min_bytes
                ):
                    span_start, span_end = (
                        doc_spans.pop()
                        if doc_spans and doc_spans[-1][1] >= start
                        else (start, start)
                    )
                    doc_spans.append((span_start, max(span_end, line_starts[end_line])))
                seen.add(run)
    return spans


def reference_dedup(
    texts: dict[int, str | None], min_bytes: int = 1
) -> dict[int, str | None]:
    results = dict(texts)
    for doc_id, spans in find_repeated_runs(texts, min_bytes).items():
        for start, end in reversed(spans):
            encoded = results[doc_id].encode()
            results[doc_id] = (encoded[:start] + encoded[end:]).decode()
    return results


def test_single_boundary_set_covers_text_and_respects_min_chunk_size():
    text = generate_prose(1, 3000, words_per_line=3).replace(".\n", ".\n \n\n")
    (bounds,) = find_chunk_bounds([text.encode()], ChunkConfig(n_boundary_sets=1))
    assert {offset for span in bounds for offset in range(*span)} == set(
        range(len(text))
    )
    chunk_line_lengths = [
        [len(line.strip()) for line in chunk.split(b"\n") if line.strip()]
        for chunk in chunks(text)
    ]
    assert len(chunk_line_lengths) > 150 and all(
        len(lengths) >= 2 and sum(lengths) >= 40 for lengths in chunk_line_lengths
    )
    assert len(set(map(len, chunk_line_lengths))) > 4
    assert chunks("one line\n\n") == chunks("") == chunks("two\nshort lines") == []


def test_chunk_bounds_are_independent_of_other_texts_in_batch():
    encoded_texts = [
        generate_prose(seed, 7 * seed, words_per_line=1 + seed % 4).encode()
        for seed in range(30)
    ]
    assert find_chunk_bounds(encoded_texts) == [
        find_chunk_bounds([encoded])[0] for encoded in encoded_texts
    ]


def test_inserting_line_changes_only_nearby_boundaries():
    lines = generate_prose(1, 1000, words_per_line=5).split("\n")
    original_chunks = set(chunks("\n".join(lines)))
    for i in range(0, len(lines), 7):
        assert (
            len(
                original_chunks
                - set(chunks("\n".join([*lines[:i], "new", *lines[i:]])))
            )
            <= 3
        )


def test_removes_duplicate_blocks_but_keeps_single_lines(spark):
    block = generate_prose(1, 200, words_per_line=5)
    texts = {
        1: "a\nb\n",
        2: "a\nb",
        3: "a\nB",
        4: "a",
        5: "a",
        6: block,
        7: f"é\n{block}\nown",
        8: None,
        9: "",
    }
    result = collect_by_id(
        remove_repeated_chunks(
            make_documents_df(spark, texts), ChunkConfig(min_bytes=1)
        ),
        "text",
    )
    shifted = result.pop(7)
    assert (
        shifted.startswith("é\n")
        and shifted.endswith("\nown")
        and len(shifted) < len(block) / 3
    )
    assert result == {
        1: "a\nb\n",
        2: "",
        3: "a\nB",
        4: "a",
        5: "a",
        6: block,
        8: None,
        9: "",
    }


def test_keeps_duplicate_lines_below_min_bytes(spark):
    texts = {
        1: "int sum(int *values, int n) {\n  while (n--) {\n    total += values[n];\n  }\n}",
        2: "void greet(const char *name) {\n  if (name) {\n    puts(name);\n  }\n}",
        3: "Do you travel to work by train?\nYes\nNo\nWould you rather stay at home?\nYes\nNo",
    }
    assert (
        collect_by_id(remove_repeated_chunks(make_documents_df(spark, texts)), "text")
        == texts
    )


def test_fully_removes_short_duplicate_blocks_regardless_of_context(spark):
    blocks = [
        generate_prose(n_lines, 4 * n_lines, words_per_line=4)
        for n_lines in range(2, 6)
    ]
    texts = {
        n: f"a{n}\nb{n}\n{blocks[n % 4]}\n{' ' * n}\ny{n}\nz{n}" for n in range(80)
    }
    expected = texts | {n: f"a{n}\nb{n}\ny{n}\nz{n}" for n in range(4, 80)}
    assert (
        collect_by_id(
            remove_repeated_chunks(make_documents_df(spark, texts), EXHAUSTIVE_RULES),
            "text",
        )
        == expected
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_matches_brute_force_even_if_all_digests_collide(
    spark, many_tasks, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(line_chunks, "_digest", lambda content: 7)
    rng = random.Random(2)
    blocks = [generate_prose(seed, 60, words_per_line=4) for seed in range(12)]
    texts = {
        n: (
            blocks[0]
            if n % 3 == 0
            else "\n".join(["", *rng.choices(blocks, k=3), f"ü{n}"])
        )
        for n in range(200)
    }
    texts[500] = "\n".join([generate_prose(77, 50_000, words_per_line=3)] * 2)
    assert collect_by_id(
        remove_repeated_chunks(make_documents_df(spark, texts), EXHAUSTIVE_RULES),
        "text",
    ) == reference_dedup(texts)


def test_handles_duplicate_and_null_ids_and_colliding_columns(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a\nb"), (1, "a\nb"), (2, "A"), (2, "a\nb"), (None, "a\nb"), (3, None)],
    )
    result_df = remove_repeated_chunks(
        with_colliding_columns(docs_df), EXHAUSTIVE_RULES
    )
    expected = [(1, "a\nb", 0), (2, "", 3), (3, None, 0), (None, "a\nb", 0)]
    assert rows_of(result_df, "doc_id", "text", "n_removed") == expected
    assert_input_columns_preserved(result_df, ["n_removed", "removed_spans"])


def test_handles_custom_column_names_and_empty_input(spark):
    result_df = remove_repeated_chunks(
        make_documents_df(spark, []).toDF("id", "body"), doc_id="id", text="body"
    )
    assert (result_df.columns, result_df.collect()) == (
        ["id", "body", "removed_spans", "n_removed"],
        [],
    )


def test_precision_and_recall_on_sample_documents(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    exhaustive_df = remove_repeated_chunks(
        spark.read.parquet(f"{sample_tables}/documents.parquet"), EXHAUSTIVE_RULES
    )
    assert collect_by_id(exhaustive_df, "text") == reference_dedup(texts)

    def to_byte_offsets(spans: dict) -> set[tuple[int, int]]:
        return {
            (doc_id, offset)
            for doc_id, doc_spans in spans.items()
            for span in doc_spans
            for offset in range(*span)
        }

    expected = find_repeated_runs(texts, ChunkConfig().min_bytes)
    actual = collect_by_id(
        without_repeated_chunks(spark, sample_tables), "removed_spans"
    )
    assert to_byte_offsets(actual) <= to_byte_offsets(expected) and len(
        to_byte_offsets(actual)
    ) >= 0.98 * len(to_byte_offsets(expected))
    exact_matches = [
        span in map(tuple, actual[doc_id])
        for doc_id, spans in expected.items()
        for span in spans
    ]
    assert sum(exact_matches) >= 0.9 * len(exact_matches) > 0
