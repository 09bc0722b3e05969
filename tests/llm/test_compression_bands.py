import base64
import math
import random
import re
import statistics

import pyarrow.parquet as pq
import pytest
import zstandard

from firmatlas.llm.compression_bands import QualityRules, with_quality_verdicts
from firmatlas.llm.jobs import quality_verdicts
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import rows_of

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")


def random_base64(n_bytes: int) -> str:
    """Generate synthetic, line-wrapped Base64 text from random bytes."""
    return base64.encodebytes(random.Random(0).randbytes(n_bytes)).decode()[:n_bytes]


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated = {
        start + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(3)
    }
    n_dup_lines = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated),
        base_failed,
    )


def reference_compression_ratio(data: bytes) -> float:
    return (
        len(zstandard.ZstdCompressor(level=3, write_content_size=False).compress(data))
        - 9
    ) / len(data)


def reference_verdict(text: str, rules: QualityRules) -> tuple[float, float, bool]:
    encoded = text.encode()
    char_width_bin = round(4 * len(encoded) / len(text))
    floor_offsets = (
        rules.lifts[char_width_bin - 4]
        if char_width_bin - 4 < len(rules.lifts)
        else [0] * 64
    )

    def is_within_band(data: bytes, floor_offset: float) -> bool:
        low, high = rules.band(len(data), char_width_bin / 4)
        return low + floor_offset <= reference_compression_ratio(data) <= high

    chunks = [
        encoded[: start + 1024][-1024:]
        for start in range(0, len(encoded), 1024)
        if len(encoded) > 1024
    ]
    outlier_fraction = sum(
        not is_within_band(chunk, floor_offsets[-1]) for chunk in chunks
    ) / max(len(chunks), 1)
    in_band = is_within_band(encoded, floor_offsets[round(2 * math.log2(len(encoded)))])
    return (
        reference_compression_ratio(encoded),
        outlier_fraction,
        in_band and outlier_fraction <= 0.4 and not reference_counts(text)[-1],
    )


def test_counts_match_hand_computed_values(spark):
    rows = [(1, "é\xa0b #c\n \n \né\xa0b #c\n<d>"), (2, "a b c x a b c a a a a")]
    rows += [(3, None), (4, ""), (4, ""), (None, "x")]
    result_df = with_quality_verdicts(
        with_colliding_columns(make_documents_df(spark, rows))
    )
    assert rows_of(result_df, *COUNT_COLUMNS, "kept") == [
        (1, 5, 13, 4, 1, 0, True, False),
        (2, 11, 11, 0, 0, 10, True, False),
        (3, 0, 0, 0, 0, 0, True, False),
        (4, 0, 0, 0, 0, 0, True, False),
        (4, 0, 0, 0, 0, 0, True, False),
        (None, 1, 1, 0, 0, 0, True, False),
    ]
    assert_input_columns_preserved(result_df, ["kept"])


def test_bands_reject_junk_that_passes_word_count_checks(spark):
    template = " ".join(
        f"item-{i}-of-the-very-long-catalogue-of-things" for i in range(150)
    )
    texts = [
        generate_prose(1, 60),
        generate_prose(2, 900),
        generate_prose(3, 400_000),
        template,
        random_base64(8000),
        f"{template} {random_base64(7000)}",
    ]
    result_df = with_quality_verdicts(make_documents_df(spark, list(enumerate(texts))))
    verdicts = ["ok", "ok", "ok", "repetitive", "incompressible", "patchy"]
    expected = [
        (doc_id, False, verdict, verdict == "ok")
        for doc_id, verdict in enumerate(verdicts)
    ]
    assert (
        rows_of(result_df, "doc_id", "base_failed", "band_verdict", "kept") == expected
    )


def test_band_thresholds_depend_on_text_length():
    rules = QualityRules(bands=((100, 0.5, 1.0), (10_000, 0.25, 0.5)))
    assert [rules.band(n_bytes) for n_bytes in (0, 100, 10**9)] == [
        (0.5, 1.0),
        (0.5, 1.0),
        (0.25, 0.5),
    ]
    assert [round(threshold, 6) for threshold in rules.band(1000)] == [0.375, 0.75]


def test_fitted_bands_are_not_skewed_by_near_duplicates(spark):
    clean = {doc_id: generate_prose(doc_id, 700 + doc_id) for doc_id in range(200)} | {
        200: generate_prose(200, 60)
    }
    clean[201] = generate_prose(201, 400_000)
    # Synthetic near-duplicates of one text with symbols after every word. They outnumber the clean texts.
    noisy_text = generate_prose(300, 520).replace(" ", "### ")
    junk = {doc_id: f"{noisy_text} {doc_id}" for doc_id in range(300, 700)}
    kept_by_id = collect_by_id(
        with_quality_verdicts(make_documents_df(spark, clean | junk)), "kept"
    )
    assert kept_by_id == dict.fromkeys(clean, True) | dict.fromkeys(junk, False)


def test_lower_bound_is_four_robust_stddevs_below_median(spark):
    texts = {doc_id: generate_prose(doc_id, 500)[:2048] for doc_id in range(301)}
    ratios = [reference_compression_ratio(text.encode()) for text in texts.values()]
    median = statistics.median(ratios)
    robust_stddev = statistics.median(abs(ratio - median) for ratio in ratios) / 0.6745
    rules = QualityRules().fitted_to(make_documents_df(spark, texts))
    assert rules.band(2048)[0] + rules.lifts[0][22] == pytest.approx(
        median - 4 * robust_stddev, abs=0.005
    )


@pytest.mark.parametrize("n_clean", [30, 60, 400])
def test_verdicts_are_independent_of_corpus_size(spark, n_clean):
    clean = {
        doc_id: generate_prose(doc_id, 600 + 37 * doc_id % 600)
        for doc_id in range(n_clean)
    }
    # Synthetic junk with symbols after every word.
    junk = {
        doc_id: generate_prose(doc_id, 520).replace(" ", "### ")
        for doc_id in range(1000, 1003)
    }
    kept_by_id = collect_by_id(
        with_quality_verdicts(make_documents_df(spark, clean | junk)), "kept"
    )
    assert kept_by_id == dict.fromkeys(clean, True) | dict.fromkeys(junk, False)


def test_accepts_clean_non_latin_texts_in_latin_corpus(spark):
    def to_cyrillic(text: str) -> str:
        return text.translate(
            {
                code_point: code_point - ord("a") + ord("а")
                for code_point in range(ord("a"), ord("z"))
            }
        )

    def to_cjk(text: str) -> str:
        return re.sub(
            "[a-z]{1,3}", lambda match: chr(0x4E00 + int(match[0], 36) % 20_000), text
        )

    texts = [generate_prose(seed, 80 + 37 * seed % 1200) for seed in range(345)]
    texts[300:] = [*map(to_cyrillic, texts[300:340]), *map(to_cjk, texts[340:])]
    template = to_cyrillic(
        " ".join(f"item-{i}-of-the-very-long-catalogue-of-things" for i in range(150))
    )
    verdicts = collect_by_id(
        with_quality_verdicts(
            make_documents_df(spark, [*enumerate(texts), (-1, template)])
        ),
        "band_verdict",
    )
    assert verdicts == dict.fromkeys(range(345), "ok") | {-1: "repetitive"}


def test_band_thresholds_are_inclusive(spark):
    docs_df = make_documents_df(spark, {1: generate_prose(1, 100)})
    ratio = reference_compression_ratio(generate_prose(1, 100).encode())
    thresholds = {
        "ok": ratio,
        "repetitive": math.nextafter(ratio, 1),
        "incompressible": math.nextafter(ratio, 0),
    }
    for verdict, threshold in thresholds.items():
        assert (
            with_quality_verdicts(
                docs_df, QualityRules(bands=[(1, threshold, threshold)])
            )
            .first()
            .band_verdict
            == verdict
        )


def test_fitted_and_saved_rules_match_reference_verdicts(
    spark, sample_tables, out, event_log
):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    QualityRules().fitted_to(docs_df).save(spark, out)
    rules = QualityRules.load(spark, out)
    expected = sorted(
        (doc_id, *reference_verdict(text, rules))
        for doc_id, text in collect_by_id(docs_df, "text").items()
    )
    for rules_file in (out, None):
        with event_log() as events:
            verdicts_df = quality_verdicts(spark, sample_tables, rules_file)
            assert (
                rows_of(
                    verdicts_df,
                    "doc_id",
                    "compression_ratio",
                    "odd_chunk_share",
                    "kept",
                )
                == expected
            )
        assert events.n_stages_with("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert with_quality_verdicts(make_documents_df(spark, [])).collect() == []


def test_sample_counts_match_reference_and_bands_keep_clean_documents(
    spark, sample_tables
):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    verdicts_df = quality_verdicts(spark, sample_tables)
    assert rows_of(verdicts_df, *COUNT_COLUMNS) == sorted(
        (doc_id, *reference_counts(text))
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    )
    clean_df = verdicts_df.join(
        spark.read.parquet(f"{sample_tables}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    assert clean_df.filter("NOT base_failed AND NOT kept").count() == 0


def test_rejects_long_low_quality_sample_documents(spark, sample_tables):
    long_docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet").filter(
        "octet_length(text) >= 4096"
    )
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    labeled_df = (
        quality_verdicts(spark, sample_tables)
        .filter("NOT base_failed")
        .join(long_docs_df, "doc_id")
        .join(labels_df, "doc_id")
    )
    assert set(rows_of(labeled_df, "quality", "kept")) == {(0, False), (1, True)}
