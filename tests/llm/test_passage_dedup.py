import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmatlas.llm import window_classes
from firmatlas.llm.batches import flatten_bytes, sweep_intervals
from firmatlas.llm.compact_windows import compute_compact_windows, joined_windows
from firmatlas.llm.jobs import without_repeated_passages
from firmatlas.llm.passage_dedup import (
    PassageDedupConfig,
    remove_repeated_passages,
    find_similar_passages,
)
from firmatlas.llm.spans import merge_spans
from firmatlas.scratch import materialize
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import rows_of


def passage_shingle_sets(text: str) -> list[frozenset]:
    words = text.encode().lower().split()
    shingles = list(zip(*(words[offset:] for offset in range(5))))
    return [frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)]


def has_similar_passage(text: str, earlier_text: str) -> bool:
    return any(
        len(a & b) >= 0.8 * len(a | b)
        for b in passage_shingle_sets(earlier_text)
        for a in passage_shingle_sets(text)
        if a & b
    )


def reference_removed_words(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return the (doc_id, word index) pairs that brute-force passage deduplication removes.

    Removal spans the first to the last shingle that a passage shares with any similar passage in an earlier document.
    All pairs are compared, except passages with too few shingles in other documents to reach the Jaccard threshold.
    """
    shingle_ids, shingles_by_doc = {}, {}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        shingles_by_doc[doc_id] = [
            shingle_ids.setdefault(ngram, len(shingle_ids))
            for ngram in zip(*(words[offset:] for offset in range(5)))
        ]
    doc_freq = Counter(
        shingle for shingles in shingles_by_doc.values() for shingle in set(shingles)
    )
    shared_shingles = {shingle for shingle, count in doc_freq.items() if count > 1}
    # Each row of ``earlier_passages`` holds one passage's shingle IDs, padded with -1.
    earlier_passages = np.zeros((0, 46), int)
    seen = set()
    removed_words = set()
    for doc_id, shingles in shingles_by_doc.items():
        passages = {
            start: frozenset(shingles[start : start + 46])
            for start in range(len(shingles) - 45)
        }
        passages = {
            start: passage
            for start, passage in passages.items()
            if 5 * len(passage & shared_shingles) >= 4 * len(passage)
        }
        for batch_starts in (
            np.array_split(list(passages), len(passages) // 64 + 1) if passages else ()
        ):
            membership = np.zeros((len(shingle_ids) + 1, len(batch_starts)), np.uint8)
            in_batch = np.zeros(len(shingle_ids) + 1, bool)
            for column, start in enumerate(batch_starts):
                membership[list(passages[start]), column] = in_batch[
                    [*passages[start], -1]
                ] = True
            candidates = earlier_passages[in_batch[earlier_passages].sum(axis=1) >= 37]
            n_common = membership[candidates].sum(axis=1, dtype=np.uint8).astype(int)
            size_sums = (candidates >= 0).sum(axis=1)[:, None] + [
                len(passages[start]) for start in batch_starts
            ]
            for start, is_similar in zip(
                batch_starts, (9 * n_common >= 4 * size_sums).T
            ):
                if is_similar.any():
                    common_positions = start + np.flatnonzero(
                        np.isin(shingles[start : start + 46], candidates[is_similar])
                    )
                    removed_words.update(
                        (doc_id, word_idx)
                        for word_idx in range(
                            common_positions[0], common_positions[-1] + 5
                        )
                    )
        if new_passages := set(passages.values()) - seen:
            earlier_passages = np.vstack(
                [
                    earlier_passages,
                    [
                        [*passage, *[-1] * (46 - len(passage))]
                        for passage in new_passages
                    ],
                ]
            )
            seen |= new_passages
    return removed_words


def collect_removed_words(result, texts: dict[int, str]) -> set[tuple[int, int]]:
    return {
        (doc_id, word_idx)
        for doc_id, spans in collect_by_id(result, "removed_spans").items()
        for word_idx, word in enumerate(
            re.finditer(rb"\S+", texts[doc_id].encode()) if spans else ()
        )
        if any(start <= word.start() < end for start, end in spans)
    }


def generate_near_duplicates(
    seed: int, n_copies: int, n_edits: int, n_words: int = 120
) -> list[str]:
    """Generate copies of one text, each with independent random insertions, deletions and substitutions."""
    rng = random.Random(seed)
    original = generate_prose(seed, n_words).split()
    copies = []
    for _ in range(n_copies):
        words = original.copy()
        for _ in range(n_edits):
            position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
                [(1, 1), (1, 1), (1, 0), (0, 1)]
            )
            words[position : position + n_deleted] = [
                f"edit{rng.randrange(1000)}"
            ] * n_inserted
        copies.append(" ".join(words))
    return copies


def test_compact_windows_give_each_passage_one_minhash_per_hash_function():
    long_text = generate_prose(1, 2100)
    texts = [
        long_text,
        "too short",
        "",
        " ".join(long_text.upper().split()[940:1100]),
        "same " * 3000,
        "same " * 50,
    ]
    windows = compute_compact_windows(
        *flatten_bytes(pa.array(texts)), passage_words=50, shingle_words=5, n_hashes=4
    )
    signatures = defaultdict(list)
    for key, row, start, lead, count in zip(
        *(windows[n] for n in ("key", "row", "start", "lead", "n_passages"))
    ):
        for passage_start in range(start - lead, start - lead + count):
            assert passage_start <= start < passage_start + 46
            signatures[row, passage_start].append(key)
    signature_by_passage = {}
    for row, text in enumerate(texts):
        for passage_start, passage in enumerate(passage_shingle_sets(text)):
            assert len(signature := signatures.pop((row, passage_start))) == 4
            assert signature_by_passage.setdefault(passage, signature) == signature
    assert not signatures
    assert np.array_equal(windows["tied"], windows["row"] >= 4)
    assert len(windows["key"]) < 4 * 5300 / 15


def test_joined_windows_give_each_passage_one_signature_per_band():
    data, offsets = flatten_bytes(
        pa.array([generate_prose(1, 1200), "", "same " * 90, generate_prose(2, 50)])
    )
    per_hash = compute_compact_windows(data, offsets, 50, 5, n_hashes=6, seed=3)
    joined = joined_windows(data, offsets, 50, 5, bands=range(1, 3), band_hashes=3)
    expected = Counter()
    for *location, lead, count, hash_idx, key in zip(
        *(per_hash[n] for n in "row start lead n_passages function key".split())
    ):
        for passage_start in range(location[1] - lead, location[1] - lead + count):
            expected[location[0], passage_start, hash_idx // 3] += int(key)
    actual = [
        (row, passage_start, key)
        for row, word, lead, count, key in zip(
            *(joined[n].tolist() for n in "row word lead n_passages key".split())
        )
        for passage_start in range(word - lead, word - lead + count)
    ]
    assert sorted(actual) == sorted(
        (row, passage_start, key % 2**64)
        for (row, passage_start, _), key in expected.items()
    )


@pytest.mark.parametrize("depth", [1, 3])
def test_sweep_intervals_matches_merge_spans(spark, depth):
    rows = np.random.default_rng(depth).integers(
        [-20, -1, 0, 1], [20, 1, 40, 15], (600, 4)
    )
    rows[:, 3] += rows[:, 2]
    expected = merge_spans(
        spark.createDataFrame(
            rows.tolist(), "doc_id long, shift int, start int, end int"
        ),
        ["shift"],
        depth,
    )
    *keys, starts, ends = rows.T
    assert (
        list(zip(*sweep_intervals(keys, starts, ends, depth)))
        == rows_of(expected)
        != []
    )


def test_sliding_window_similarity_matches_set_jaccard():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 30, 200)
    left, right = rng.integers(0, 8, (2, lengths.sum())).astype(np.uint32)
    expected = []
    for end, length in zip(lengths.cumsum(), lengths):
        for start in range(end - length, end - 9):
            left_set = set(left[start : start + 10])
            right_set = set(right[start : start + 10])
            if 5 * len(left_set & right_set) >= 4 * len(left_set | right_set):
                expected.append(start)
    assert (
        find_similar_passages(left, right, lengths, 10, 0.8)[0].tolist()
        == expected
        != []
    )


def test_removes_only_duplicate_passages_from_later_documents(spark):
    passage = generate_prose(1, 60)
    short_passage = generate_prose(2, 40)
    near_duplicate = passage.upper().split()
    near_duplicate[30] = "changed"
    texts = {
        3: f"{generate_prose(3, 70)} {passage} {generate_prose(4, 20)} {short_passage}",
        8: f"É {generate_prose(15, 30)}\n{passage}\n{generate_prose(6, 30)}",
        9: "  ".join(near_duplicate),
        10: f"{generate_prose(7, 30)} {short_passage} {generate_prose(8, 30)}",
        11: f"{generate_prose(9, 80)} {generate_prose(9, 80)}",
        12: None,
        13: "",
    }
    expected = texts | {
        8: f"É {generate_prose(15, 30)}\n\n{generate_prose(6, 30)}",
        9: "",
    }
    assert (
        collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)), "text")
        == expected
    )


def test_matches_brute_force_on_edited_copies(spark):
    rng, texts = random.Random(1), {}
    for i in range(60):
        words = generate_prose(i, 70).split()
        for _ in range(i % 5):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        texts |= {
            i: generate_prose(i, 70),
            100 + i: " ".join([generate_prose(500 + i, 5), *words]),
        }
    expected_ids = {
        100 + i for i in range(60) if has_similar_passage(texts[100 + i], texts[i])
    }
    removed_bytes = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "n_removed"
    )
    actual_ids = {doc_id for doc_id, n_bytes in removed_bytes.items() if n_bytes}
    assert 20 < len(expected_ids) < 60
    assert actual_ids <= expected_ids and len(actual_ids) >= 0.95 * len(expected_ids)


@pytest.mark.parametrize(
    "n_families, n_copies, n_edits", [(40, 5, 2), (2, 100, 3), (1, 250, 6)]
)
def test_removed_words_match_brute_force_on_near_duplicate_clusters(
    spark, monkeypatch, n_families, n_copies, n_edits
):
    monkeypatch.setattr(window_classes, "WINDOWS_IN_MEMORY", 500)
    texts = dict(
        enumerate(
            text
            for seed in range(n_families)
            for text in generate_near_duplicates(seed, n_copies, n_edits)
        )
    )
    expected = reference_removed_words(texts)
    actual = collect_removed_words(
        remove_repeated_passages(make_documents_df(spark, texts)), texts
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 0


def test_cost_scales_linearly_with_duplicate_cluster_size(spark, many_tasks, event_log):
    cost_per_doc = []
    for n_copies in (1000, 2000):
        docs = make_documents_df(
            spark, dict(enumerate(generate_near_duplicates(1, n_copies, n_edits=6)))
        )
        with event_log() as events:
            remove_repeated_passages(docs).write.format("noop").mode("append").save()
        cost_per_doc.append(
            np.array([events.rows_shuffled, events.bytes_shuffled, events.rows_written])
            / n_copies
        )
    assert (cost_per_doc[1] < 1.2 * cost_per_doc[0]).all()


def test_result_is_independent_of_partitioning(spark):
    texts = dict(enumerate(generate_near_duplicates(3, 200, n_edits=4)))
    single_partition, multi_partition = (
        collect_by_id(
            remove_repeated_passages(make_documents_df(spark, texts, n)), "text"
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition != texts


def test_detects_chained_edits_beyond_first_occurrence(spark):
    rng, texts = random.Random(2), {}
    for cluster in range(20):
        words = generate_prose(cluster, 70).split()
        for generation in range(5):
            texts[100 * generation + cluster] = " ".join(words)
            for position in rng.sample(range(70), 2):
                words[position] = f"edit{generation}"
    expected_ids = {
        b
        for b in texts
        if any(has_similar_passage(texts[b], texts[a]) for a in range(b % 100, b, 100))
    }
    removed_bytes = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "n_removed"
    )
    assert {
        doc_id for doc_id, n_bytes in removed_bytes.items() if n_bytes
    } == expected_ids


def test_removes_near_duplicate_mostly_overlapping_another_removed_span(spark):
    texts = {}
    for cluster in range(20):
        words = generate_prose(cluster, 70).split()
        texts[cluster] = " ".join(words[:60])
        texts[100 + cluster] = " ".join(words[20:])
        texts[200 + cluster] = " ".join([*words[:60], "edit", *words[61:]])
    expected = texts | dict.fromkeys(range(200, 220), "")
    assert (
        collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)), "text")
        == expected
    )


def test_detects_near_duplicate_whose_phrases_occur_in_earlier_documents(spark):
    words = generate_prose(1, 50).split()
    texts = {
        start: f"{generate_prose(100 + start, 44)} {' '.join(words[start : start + 12])}"
        for start in range(39)
    }
    texts |= {50: " ".join(words), 51: " ".join([*words[:25], "edit", *words[26:]])}
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "text"
    ) == texts | {51: ""}


def test_detects_exact_duplicate_made_of_frequent_phrases(spark):
    words = generate_prose(1, 50).split()
    phrases = {
        start: f"{generate_prose(100 + start, 50)} {' '.join(words[start : start + 20])} "
        * 2
        for start in range(31)
    }
    texts = phrases | {
        50: " ".join(words),
        51: " ".join(words),
        60: "la " * 70,
        61: "start " + "la " * 55,
    }
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "text"
    ) == texts | {51: "", 61: "start  "}


def test_detects_near_duplicates_made_of_frequent_phrases(spark):
    words = generate_prose(1, 50).split()
    phrases = {
        n: f"{generate_prose(100 + n, 34)} {' '.join(words[n % 8 * 5 :][:16])} {generate_prose(900 + n, 4)}"
        for n in range(480)
    }
    templated = {
        doc_id: " ".join([*words[:25], f"name{doc_id}", *words[26:]])
        for doc_id in range(500, 800)
    }
    result = remove_repeated_passages(make_documents_df(spark, phrases | templated))
    assert collect_by_id(result, "text") == phrases | dict.fromkeys(templated, "") | {
        500: templated[500]
    }


def test_handles_hot_passage_and_very_long_duplicate(spark, many_tasks):
    hot_passage = generate_prose(0, 55)
    long_text = generate_prose(1000, 60_000)
    texts = {doc_id: f"a{doc_id} {hot_passage} z{doc_id}" for doc_id in range(300)} | {
        400: long_text,
        401: f"new {long_text}",
    }
    expected = {doc_id: f"a{doc_id}  z{doc_id}" for doc_id in range(1, 300)} | {
        0: texts[0],
        400: long_text,
        401: "new ",
    }
    assert (
        collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)), "text")
        == expected
    )


def test_handles_null_and_duplicate_ids_and_colliding_columns(spark):
    text = generate_prose(1, 60)
    docs = make_documents_df(
        spark, [(1, text), (1, text), (2, "A"), (2, text), (None, text), (3, None)]
    )
    result = remove_repeated_passages(with_colliding_columns(docs))
    assert rows_of(result, "doc_id", "text") == [
        (1, text),
        (2, ""),
        (3, None),
        (None, text),
    ]
    assert_input_columns_preserved(result, ["n_removed", "removed_spans"])


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="min_agreeing"):
        PassageDedupConfig(n_hashes=2, min_agreeing=3)


def test_no_exact_duplicate_passages_remain_across_sample_documents(
    spark, sample_tables
):
    def count_shared_passages(texts) -> int:
        docs_by_passage = defaultdict(set)
        for doc_idx, words in enumerate(text.split() for text in texts):
            for start in range(len(words) - 49):
                docs_by_passage[hash(tuple(words[start : start + 50]))].add(doc_idx)
        return sum(len(doc_indices) > 1 for doc_indices in docs_by_passage.values())

    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    result = materialize(without_repeated_passages(spark, sample_tables))
    before = docs["text"]
    after = collect_by_id(result, "text").values()
    assert count_shared_passages(before) > 0 == count_shared_passages(after)
    assert len(after) == len(before) and len(set(before) & set(after)) > 0.7 * len(
        before
    )

    texts = dict(zip(docs["doc_id"], before))
    expected = reference_removed_words(texts)
    actual = collect_removed_words(result, texts)
    assert actual <= expected and len(actual) >= 0.99 * len(expected)
