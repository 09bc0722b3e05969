import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from firmatlas.llm import shared_keys, suffix_dedup
from firmatlas.llm.batches import find_true_runs
from firmatlas.llm.hashing import PrefixHashes
from firmatlas.llm.jobs import repeated_string_report
from firmatlas.llm.suffix_dedup import remove_repeated_strings
from firmatlas.llm.suffix_sort import longest_common_extensions, sort_suffixes
from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import rows_of


def reference_dedup(
    texts: dict[int, str | None], depth: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        text_bytes = (texts[doc_id] or "").encode()
        substrings = [
            text_bytes[start : start + depth]
            for start in range(len(text_bytes) - depth + 1)
        ]
        removed_mask = np.zeros(len(text_bytes), bool)
        for start, substring in enumerate(substrings):
            if substring in seen:
                removed_mask[start : start + depth] = True
        seen.update(substrings)
        results[doc_id] = np.frombuffer(text_bytes, np.uint8)[
            ~removed_mask
        ].tobytes(), list(zip(*find_true_runs(removed_mask)))
    return results


def collect_results(df) -> dict:
    return {
        row.doc_id: (bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in df.collect()
    }


@pytest.mark.parametrize("depth", [2, 7, 8, 23, 50])
@pytest.mark.parametrize("base", [0x1234567, 1])
def test_sort_suffixes_handles_hash_collisions(depth, base):
    """With base 1 the hash is the sum of the bytes, so all anagrams collide."""
    data = np.random.default_rng(depth).choice(
        np.array([0, 0, 0, 0, 0, 97, 255], np.uint8), 3000
    )
    suffixes, run_starts = sort_suffixes(
        data, np.arange(len(data) - depth + 1), depth, base
    )
    prefixes = [data[start : start + depth].tobytes() for start in suffixes]
    assert sorted(suffixes) == list(range(len(data) - depth + 1))
    assert prefixes == sorted(prefixes)
    assert [prefixes[start] for start in run_starts] == sorted(set(prefixes))


def test_sort_suffixes_handles_input_that_collides_for_every_base():
    """The two halves of a long Thue-Morse word have the same polynomial hash modulo 2**64."""
    thue_morse = (np.bitwise_count(np.arange(2048)) % 2).astype(np.uint8)
    prefix = np.full(2048, 7, np.uint8)
    data = np.concatenate(
        [prefix, thue_morse, [9], prefix, 1 - thue_morse, [8]]
    ).astype(np.uint8)
    suffixes, run_starts = sort_suffixes(data, np.array([4097, 0]), depth=4097)
    assert (suffixes.tolist(), run_starts.tolist()) == ([0, 4097], [0, 1])


def test_longest_common_extensions_are_exact_up_to_limit():
    hashes = PrefixHashes(np.frombuffer(b"abcabcabxabcabcabyy", np.uint8))
    assert longest_common_extensions(
        hashes, np.array([0, 0, 0, 1]), np.array([9, 3, 1, 1]), 9
    ).tolist() == [8, 5, 0, 9]


def test_removes_only_substrings_meeting_min_length_seen_in_earlier_documents(spark):
    shared_text = "é" * 10 + generate_prose(1, 20)[:30]
    short_text = generate_prose(2, 20)[:49]
    texts = {
        5: f"<{shared_text}>[{short_text}]",
        2: f"({shared_text}){short_text}",
        9: generate_prose(3, 30) * 2,
        -4: None,
        7: "",
        8: shared_text[:30],
    }
    result = collect_results(remove_repeated_strings(make_documents_df(spark, texts)))
    assert result[5] == (f"<>[{short_text}]".encode(), [(1, 51)])
    assert result == reference_dedup(texts, 50)


@pytest.mark.parametrize("depth, crowded_above", [(50, 1000), (50, 3), (9, 20)])
def test_matches_brute_force_with_hot_passages(
    spark, many_tasks, monkeypatch, depth, crowded_above
):
    monkeypatch.setattr(shared_keys, "RECORDS_IN_MEMORY", 3000)
    monkeypatch.setattr(suffix_dedup, "_HELD_BYTES", 100)
    rng = random.Random(4)
    hot_passage = generate_prose(0, 40)
    texts = {}
    for i in range(240):
        fragments = [
            generate_prose(i + 1, rng.randint(0, 30)),
            hot_passage[rng.randint(0, 60) :],
            "ab" * rng.randint(0, 200),
        ]
        texts[rng.getrandbits(63) - (1 << 62)] = (
            hot_passage if i % 3 == 0 else "".join(rng.sample(fragments, 2))
        )
    texts |= {
        1: generate_prose(999, 60_000),
        2: generate_prose(999, 60_000)[1000:] + "x" * 5000,
        3: "x" * 70,
    }
    assert collect_results(
        remove_repeated_strings(make_documents_df(spark, texts), depth, crowded_above)
    ) == reference_dedup(texts, depth)


def test_handles_null_and_duplicate_ids_and_colliding_columns(spark):
    text = generate_prose(1, 30)
    docs = make_documents_df(
        spark, [(1, text), (1, text), (2, "A"), (2, text), (None, text), (3, None)]
    )
    result = remove_repeated_strings(with_colliding_columns(docs))
    expected = [(1, 0, text), (2, len(text), text), (3, 0, None), (None, 0, text)]
    assert rows_of(result, "doc_id", "n_removed", "text") == expected
    assert_input_columns_preserved(result, ["n_removed", "removed_spans"])


def test_empty_input(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_documents(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in reference_dedup(texts, 50).items()
    ]
    assert rows_of(repeated_string_report(spark, sample_tables)) == expected
