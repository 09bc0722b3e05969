import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from firmatlas.llm.gated_attention import GatedAttention
from firmatlas.llm.hashing import HASH_BASE, mix64
from firmatlas.llm.jobs import quality_scores
from firmatlas.llm.quality_classifier import QualityClassifier
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def generate_corrupted_prose(seed: int) -> tuple[str, int]:
    """Return prose with one synthetic noise span inserted, and the offset of that span's midpoint."""
    text = generate_prose(seed, 1200)
    noise = generate_prose(-seed, 70).replace(" ", "$$$ ")
    offset = random.Random(seed).randrange(len(text))
    return text[:offset] + noise + text[offset:], offset + len(noise) // 2


def reference_features(text_bytes: bytes) -> list[list[float]]:
    patterns = [
        b"[a-z]",
        b"[A-Z]",
        b"[0-9]",
        b"[ \t]",
        b"[\n\r]",
        b"[.!?]",
        b"[,;:'\"()-]",
        b"[\0-\x7f]",
        b".",
    ]
    byte_classes = [
        [bool(re.match(pattern, bytes([value]))) for pattern in patterns].index(True)
        for value in text_bytes
    ]
    word_offsets = [match.start() for match in re.finditer(rb"\S+", text_bytes)]
    words = text_bytes.lower().split()
    shingles = [words[i : i + 5] for i in range(len(words) - 4)]

    def hash_word(word: bytes) -> int:
        total = sum(
            value * HASH_BASE**power for power, value in enumerate(word, start=1)
        )
        return int(mix64(np.array([total % 2**64], np.uint64))[0])

    def normalized_histogram(values: list[int], n_bins: int) -> list[float]:
        return [values.count(value) / max(len(values), 1) for value in range(n_bins)]

    n_passages = max(math.ceil(len(text_bytes) / 512), 1)
    passage_features = []
    for start, end in itertools.pairwise(
        i * len(text_bytes) // n_passages for i in range(n_passages + 1)
    ):
        word_indices = [
            i for i, offset in enumerate(word_offsets) if start <= offset < end
        ]
        proportions = [
            *normalized_histogram(
                [min(value, 128) for value in text_bytes[start:end]], 129
            ),
            *normalized_histogram(
                [
                    9 * previous + current
                    for previous, current in itertools.pairwise(
                        [3, *byte_classes[start:end]]
                    )
                ],
                81,
            ),
            *normalized_histogram(
                [min(len(words[i]), 16) - 1 for i in word_indices], 16
            ),
            *normalized_histogram([hash_word(words[i]) % 64 for i in word_indices], 64),
            normalized_histogram(
                [words[i] in words[word_indices[0] : i] for i in word_indices], 2
            )[1],
            normalized_histogram(
                [
                    shingles[i] in shingles[:i]
                    for i in word_indices
                    if i < len(shingles)
                ],
                2,
            )[1],
            min(len(text_bytes) / 512, 1),
        ]
        passage_features.append(list(map(math.sqrt, proportions)))
    return passage_features


def reference_score(network: GatedAttention, text: str) -> float:
    weights = network.weights
    pooled = 0
    total_attention = 0
    for features in reference_features(text.encode()):
        standardized = (np.array(features) - network.center) / network.scale
        hidden = np.maximum(
            standardized @ weights["encoder"] + weights["encoder_bias"], 0
        )
        gated = np.tanh(hidden @ weights["content"]) / (
            1 + np.exp(-hidden @ weights["gate"])
        )
        attention = math.exp(gated @ weights["attention"])
        pooled = pooled + attention * hidden
        total_attention = total_attention + attention
    return 1 / (
        1
        + math.exp(
            -(pooled / total_attention) @ weights["output"] - weights["output_bias"][0]
        )
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts = {
        doc_id: (
            generate_prose(doc_id, 1300)
            if doc_id % 2
            else generate_corrupted_prose(doc_id)[0]
        )
        for doc_id in range(200)
    }
    return QualityClassifier.fit(
        make_documents_df(spark, texts),
        make_labels_df(spark, [(n, n % 2) for n in texts]),
        n_steps=300,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    model = GatedAttention.fit(instances, offsets, labels, n_steps=20)

    def loss() -> float:
        return -np.log(np.abs(1 - labels - model.predict(instances, offsets)[0])).mean()

    for name, gradient in model.gradients(instances, offsets, labels).items():
        base_loss = loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += perturbation
        assert loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2, abs=1e-15
        ), name
        model.weights[name] -= perturbation


def test_attention_locates_corrupted_passage_in_unseen_documents(spark, classifier):
    texts = {
        doc_id: (
            generate_prose(doc_id, 1300)
            if doc_id % 2
            else generate_corrupted_prose(doc_id)[0]
        )
        for doc_id in range(1000, 1060)
    }
    for row in classifier.with_scores(make_documents_df(spark, texts)).collect():
        assert (row.score > 0.5) == row.doc_id % 2
        assert sum(row.passage_weights) == pytest.approx(1)
        if row.doc_id % 2 == 0:
            corrupted_idx = (
                generate_corrupted_prose(row.doc_id)[1]
                * len(row.passage_weights)
                // len(row.text)
            )
            assert abs(np.argmax(row.passage_weights) - corrupted_idx) <= 1


def test_scores_match_reference_implementation(spark, classifier):
    texts = [
        "",
        "One",
        "É 12,\t(Two)\r\ntwo! " * 40,
        generate_prose(1, 300, words_per_line=9),
        generate_prose(2, 70) * 3,
        generate_corrupted_prose(4)[0],
    ]
    scores = collect_by_id(
        classifier.with_scores(
            make_documents_df(spark, list(enumerate(texts)), n_partitions=1)
        ),
        "score",
    )
    expected = {
        doc_id: reference_score(classifier.network, text)
        for doc_id, text in enumerate(texts)
    }
    assert scores == pytest.approx(expected, rel=1e-4, abs=1e-9)


def test_edge_case_rows_are_scored_by_text_only(spark, classifier):
    rows = [
        (1, None),
        (2, ""),
        *((doc_id, generate_prose(5, 1300)) for doc_id in (None, 3, 3)),
        (4, generate_prose(6, 300_000)),
    ]
    docs = with_colliding_columns(make_documents_df(spark, rows))
    scored_rows = classifier.with_scores(docs).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == 3
    assert_input_columns_preserved(classifier.keep_good(docs, 0.3), [])
    assert classifier.keep_good(make_documents_df(spark, []), 0.3).collect() == []


def test_save_and_load_preserves_scores(spark, classifier, out):
    classifier.save(spark, out)
    docs = make_documents_df(
        spark, {1: generate_prose(1, 90), 2: generate_corrupted_prose(2)[0]}
    )
    loaded = QualityClassifier.load(spark, out)
    assert collect_by_id(loaded.with_scores(docs), "score") == pytest.approx(
        collect_by_id(classifier.with_scores(docs), "score")
    )


@pytest.mark.parametrize(
    "marks, limits, score",
    [
        ([], {}, 1 / 2),
        ([(1, None), (None, 1), (2, 7), (9, 1)], {}, 1 / 2),
        ([(1, 0), (1, 1), (2, 1), (3, 1)], {}, 4 / 5),
        ([(1, 1), (2, 1), (3, 1)], {"max_documents": 1}, 2 / 3),
        ([(doc_id, 1) for doc_id in range(500)], {"max_documents": 3}, 4 / 5),
        ([(1, 0), (2, 0), (3, 0)], {"max_passages": 2}, 1 / 4),
    ],
)
def test_single_class_falls_back_to_smoothed_prior_of_capped_sample(
    spark, marks, limits, score
):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    scored_df = QualityClassifier.fit(
        docs, make_labels_df(spark, marks), **limits
    ).with_scores(docs)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 5)


def test_held_out_accuracy_on_sample_documents(spark, sample_tables):
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pydict()
    labels = dict(zip(labels["doc_id"], labels["quality"]))
    rows = quality_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.95
    )
