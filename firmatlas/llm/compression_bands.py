"""Quality filter that rejects repetitive and incompressible texts by their Zstandard compression ratio.

The compression ratio of prose depends mostly on its length. Repeated words and templates score far lower; encoded
blobs, keys and random characters score far higher. Chunks are checked as well as the whole text, because an even mix
of both kinds of junk has the same overall ratio as prose.

Bounds that accept any prose are too loose to catch symbol-heavy text. The lower bounds are therefore fitted to the
corpus: for each length class, and for chunks, they are raised to a few robust standard deviations below the median
ratio. Multi-byte characters compress better per byte, so texts are only compared with those of a similar character
width (bytes per character). The upper bounds are not fitted, because a text that compresses slightly worse than most
is prose in a less common language.

Metrics are computed once per text in Python. The bounds are fitted to those metrics and applied as Spark expressions.
"""

import functools
import itertools
import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.llm.batches import flatten_bytes, to_utf8_bytes, with_computed_columns
from firmatlas.llm.hashing import Words
from firmatlas.scratch import materialize

SYMBOLS = b"#*$%&|<>"
_COMPRESSION_LEVEL = 3
_FRAME_OVERHEAD_BYTES = 9
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_WORD_BYTES = b" \t\n\x0b\x0c\r" + _UTF8_CONTINUATION_BYTES
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in [
            *_COUNT_COLUMNS,
            "n_bytes",
            "width_class",
            "length_class",
            "min_hash",
            "digest",
        ]
    ]
    + [("compression_ratio", pa.float64()), ("chunks", pa.list_(pa.float64()))]
)
_OUTPUT_COLUMNS = [
    *_COUNT_COLUMNS,
    "compression_ratio",
    "odd_chunk_share",
    "band_verdict",
    "base_failed",
    "kept",
]
# Long enough that unrelated texts do not share a shingle by chance.
_WORDS_PER_SHINGLE = 13
_CLASSES_PER_DOUBLING, _CLASSES_PER_BYTE = 2, 4
# Reserved for chunks: one past the length class of the longest possible text.
_CHUNK_LENGTH_CLASS = 63
# Relaxes the upper bound for scripts with thousands of characters: they compress poorly in short texts, and encoded
# blobs never use them.
_CEILING_PER_BYTE = 0.08
_RATIO_STEPS = 1000
# A text's weight is divided among its chunks. Integer weights keep sums independent of the aggregation order.
_MAX_TEXT_WEIGHT = 1 << 24
# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_STDDEV = 0.6745
# A class with _FEW_TEXTS gets half of its lower-bound adjustment; one with _MANY_TEXTS gets full smoothing weight.
_FEW_TEXTS, _MANY_TEXTS = 3, 50


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. Bounds on ratios and shares are inclusive.

    Each entry in ``bands`` is a length in bytes with the minimum and maximum compression ratio (compressed size over
    raw size) allowed at that length for single-byte characters. Bounds are interpolated linearly in log length. At
    most ``max_odd_chunk_share`` of a text's chunks may fall outside the band for their length.

    The defaults reject only extreme outliers. ``fitted_to`` sets ``lifts``, the offsets added to the lower bounds:
    one row per quarter byte of character width, with one entry per half doubling of length and a last one for chunks.
    """

    bands: Sequence[tuple[int, float, float]] = (
        (64, 0.40, 1.05),
        (256, 0.36, 0.89),
        (512, 0.32, 0.81),
        (1024, 0.28, 0.76),
        (4096, 0.24, 0.70),
        (65536, 0.18, 0.64),
        (1048576, 0.14, 0.62),
    )
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50
    lifts: Sequence[Sequence[float]] = ()

    def band(self, n_bytes: float, char_width: float = 1.0) -> tuple[float, float]:
        """Return the lower and upper ratio bounds before ``lifts`` are applied."""
        lengths, lows, highs = zip(*self.bands)
        x, xs = math.log(max(n_bytes, 1)), np.log(lengths)
        return _scale_limits_for_width(
            float(np.interp(x, xs, lows)), float(np.interp(x, xs, highs)), char_width
        )

    def fitted_to(
        self, docs_df: DataFrame, text: str = "text", max_deviations: float = 4.0
    ) -> "QualityRules":
        """Return a copy of these rules with the lower bounds raised to fit the texts that pass the base rules.

        Each lower bound is ``max_deviations`` robust standard deviations below the median ratio. Texts that share a
        MinHash, as duplicates and most near-duplicates do, are counted once. The fewer texts a length class has, the
        more its bound shrinks towards those of neighbouring classes and the unfitted bound; there is no hard minimum
        count. Assumes that most texts in each class are prose.
        """
        return _fit_rules(
            self,
            _with_metrics(docs_df.select(to_utf8_bytes(text).alias("body")), self),
            max_deviations,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a new JSON file, so that later batches of any size can use the same thresholds."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityRules":
        return cls(**json.loads(files.read_text(spark, path)))


def with_quality_verdicts(
    docs_df: DataFrame,
    rules: QualityRules | None = None,
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. Rows are evaluated one by one; no text is shuffled.

    If ``rules`` is given, it is applied as is. Otherwise the rows are materialized with their metrics and the default
    rules are fitted to them; this needs little storage when ``keep_text`` is false. The added columns are:

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
      an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    * ``base_failed``: the text has too few words, or too many repeated words.
    * ``compression_ratio``, ``odd_chunk_share`` and ``band_verdict``: ok, repetitive, incompressible or patchy.

    A text is kept if it passes the base rules and its verdict is ok. Null and empty texts have counts of 0 and a
    ratio of 1, and fail the minimum word count. Long texts are not truncated. Duplicate rows are preserved, an empty
    input returns no rows, and existing columns with the same name as an added one are overwritten.
    """
    excluded_cols = _OUTPUT_COLUMNS if keep_text else [*_OUTPUT_COLUMNS, text.lower()]
    alias_to_name = {f"c{i}": name for i, name in enumerate(docs_df.columns)}
    passthrough_cols = {
        alias: name
        for alias, name in alias_to_name.items()
        if name.lower() not in excluded_cols
    }
    aliased_df = (
        docs_df.select("*", to_utf8_bytes(text))
        .toDF(*alias_to_name, "body")
        .select(*passthrough_cols, "body")
    )
    metrics_df = _with_metrics(aliased_df, rules or QualityRules())
    if rules is None:
        metrics_df = materialize(metrics_df)
        rules = _fit_rules(QualityRules(), metrics_df)
    return (
        _apply_quality_rules(metrics_df, rules)
        .select(*passthrough_cols, *_OUTPUT_COLUMNS)
        .toDF(*passthrough_cols.values(), *_OUTPUT_COLUMNS)
    )


def _with_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    def init_task():
        compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, write_content_size=False
        )
        return functools.partial(
            _compute_metrics, compressor=compressor, chunk_bytes=rules.chunk_bytes
        )

    return with_computed_columns(df, F.col("body"), init_task, _METRICS_SCHEMA).drop(
        "body"
    )


def _apply_quality_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    lengths, lows, highs = zip(*rules.bands)
    lifts_sql = ", ".join(f"{lift}D" for row in rules.lifts for lift in row)

    def build_bounds(n_bytes: str | int, length_class: str | int) -> Column:
        bounds = (
            _interpolate(f"ln(greatest({n_bytes}, 1))", np.log(lengths), values)
            for values in (lows, highs)
        )
        low, high = _scale_limits_for_width(
            *bounds, 1 + F.col("width_class") / _CLASSES_PER_BYTE
        )
        lift = F.expr(
            f"ifnull(get(array({lifts_sql}), int(width_class * {_CHUNK_LENGTH_CLASS + 1} + {length_class})), 0D)"
        )
        return F.struct((low + lift).alias("low"), high.alias("high"))

    outlier_chunks_sql = (
        "filter(chunks, ratio -> ratio < chunk_band.low OR ratio > chunk_band.high)"
    )
    verdict_sql = f"""CASE
        WHEN compression_ratio < band.low THEN 'repetitive'
        WHEN compression_ratio > band.high THEN 'incompressible'
        WHEN odd_chunk_share > {rules.max_odd_chunk_share}D THEN 'patchy'
        ELSE 'ok' END"""
    return (
        metrics_df.withColumn("band", build_bounds("n_bytes", "length_class"))
        .withColumn("chunk_band", build_bounds(rules.chunk_bytes, _CHUNK_LENGTH_CLASS))
        .withColumn(
            "odd_chunk_share",
            F.expr(f"size({outlier_chunks_sql}) / greatest(size(chunks), 1)"),
        )
        .withColumns(
            {
                "band_verdict": F.expr(verdict_sql),
                "base_failed": _fails_base_rules(rules),
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND band_verdict = 'ok'"))
    )


def _scale_limits_for_width(low, high, char_width):
    """Scale bounds for single-byte characters to the given character width. Accepts numbers or columns."""
    return low / char_width, high + _CEILING_PER_BYTE * (char_width - 1)


def _interpolate(x_sql: str, xs: Sequence[float], ys: Sequence[float]) -> Column:
    """Build a piecewise linear interpolation of the given points, clamped to the end values outside their range."""
    segment_terms = [
        f"{y1 - y0}D * least(greatest(({x_sql} - {x0}D) / {x1 - x0}D, 0D), 1D)"
        for (x0, y0), (x1, y1) in itertools.pairwise(zip(xs, ys))
    ]
    return F.expr(" + ".join([f"{ys[0]}D", *segment_terms]))


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.min_words) | is_repetitive


def _fit_rules(
    rules: QualityRules, metrics_df: DataFrame, max_deviations: float = 4.0
) -> QualityRules:
    histograms = _collect_ratio_histograms(metrics_df, rules)
    n_widths = max((width_class + 1 for width_class, _ in histograms), default=0)
    lifts, weights = np.zeros((2, n_widths, _CHUNK_LENGTH_CLASS + 1))
    for (width_class, length_class), (ratios, counts) in histograms.items():
        n_bytes = (
            rules.chunk_bytes
            if length_class == _CHUNK_LENGTH_CLASS
            else 2 ** (length_class / _CLASSES_PER_DOUBLING)
        )
        low, high = rules.band(n_bytes, 1 + width_class / _CLASSES_PER_BYTE)
        if (fitted_low := _robust_lower_bound(ratios, counts, max_deviations)) < high:
            lifts[width_class, length_class] = max(fitted_low - low, 0) / (
                1 + (_FEW_TEXTS / counts.sum()) ** 2
            )
            weights[width_class, length_class] = min(counts.sum(), _MANY_TEXTS) ** 4
    smoothing_kernel = 0.25 ** abs(
        np.subtract.outer(range(_CHUNK_LENGTH_CLASS), range(_CHUNK_LENGTH_CLASS))
    )
    for row_lifts, row_weights in zip(
        lifts[:, :_CHUNK_LENGTH_CLASS], weights[:, :_CHUNK_LENGTH_CLASS]
    ):
        if row_weights.any():
            row_lifts[:] = (
                smoothing_kernel
                @ (row_weights * row_lifts)
                / (smoothing_kernel @ row_weights)
            )
    return replace(rules, lifts=lifts.round(6).tolist())


def _collect_ratio_histograms(
    metrics_df: DataFrame, rules: QualityRules
) -> dict[tuple[int, int], np.ndarray]:
    """Collect a bounded-size histogram of rounded ratios and their text counts for each width and length class."""
    weighted_ratios_sql = f"""inline(array_append(
        transform(chunks, ratio -> struct({_CHUNK_LENGTH_CLASS}L AS class, ratio, {_MAX_TEXT_WEIGHT} DIV size(chunks) AS weight)),
        struct(length_class AS class, compression_ratio AS ratio, {_MAX_TEXT_WEIGHT}L AS weight)))"""
    bins_df = (
        metrics_df.filter(~_fails_base_rules(rules) & (F.col("n_bytes") > 0))
        .groupBy("width_class", "length_class", "min_hash")
        .agg(F.min(F.struct("digest", "compression_ratio", "chunks")).alias("one"))
        .select("width_class", "length_class", "one.*")
        .selectExpr("width_class", weighted_ratios_sql)
        .groupBy(
            "width_class",
            "class",
            F.expr(f"int(round(ratio * {_RATIO_STEPS})) AS step"),
        )
        .sum("weight")
    )
    histograms = defaultdict(list)
    for width_class, length_class, ratio_bin, weight in sorted(bins_df.collect()):
        histograms[width_class, length_class].append(
            (ratio_bin / _RATIO_STEPS, weight / _MAX_TEXT_WEIGHT)
        )
    return {
        class_key: np.transpose(histogram)
        for class_key, histogram in histograms.items()
    }


def _robust_lower_bound(
    ratios: np.ndarray, counts: np.ndarray, max_deviations: float
) -> float:
    """Return the median minus ``max_deviations`` standard deviations, estimated from the MAD to resist outliers."""
    weighted_median = functools.partial(
        np.quantile, q=0.5, weights=counts, method="inverted_cdf"
    )
    median = weighted_median(ratios)
    mad = max(weighted_median(abs(ratios - median)), 1 / _RATIO_STEPS)
    return float(median - max_deviations * mad / _MAD_PER_STDDEV)


def _compute_metrics(
    bodies: pa.Array, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> list[tuple]:
    words = Words(*flatten_bytes(bodies))
    shingles = words.shingles(_WORDS_PER_SHINGLE).view(np.int64)
    rows = []
    for body, start, end in zip(
        bodies.to_pylist(), words.firsts.tolist(), words.firsts[1:].tolist()
    ):
        digest = xxhash.xxh3_64_intdigest(body) >> 1
        min_hash = int(
            shingles[start : max(start, end - _WORDS_PER_SHINGLE + 1)].min(
                initial=digest
            )
        )
        ratios = _compression_ratios(body, compressor, chunk_bytes)
        rows.append(
            (
                *_compute_text_counts(body),
                len(body),
                *_classify_width_and_length(body),
                min_hash,
                digest,
                *ratios,
            )
        )
    return list(zip(*rows))


def _classify_width_and_length(body: bytes) -> tuple[int, int]:
    """Return a text's width class (for one to four bytes per character) and its length class."""
    char_width = (
        1
        if body.isascii()
        else len(body)
        / max(len(body.translate(None, _UTF8_CONTINUATION_BYTES)), len(body) / 4)
    )
    return round((char_width - 1) * _CLASSES_PER_BYTE), round(
        math.log2(max(len(body), 1)) * _CLASSES_PER_DOUBLING
    )


def _compression_ratios(
    body: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> tuple[float, list[float]]:
    """Return the compression ratio of the whole text, and per-chunk ratios if it is longer than one chunk."""

    def compute_ratio(data: bytes) -> float:
        return (
            (len(compressor.compress(data)) - _FRAME_OVERHEAD_BYTES) / len(data)
            if data
            else 1.0
        )

    # Align the last chunk with the end of the text so that all chunks have the same length.
    starts = (
        [*range(0, len(body) - chunk_bytes, chunk_bytes), len(body) - chunk_bytes]
        if len(body) > chunk_bytes
        else []
    )
    return compute_ratio(body), [
        compute_ratio(body[start : start + chunk_bytes]) for start in starts
    ]


def _compute_text_counts(body: bytes) -> tuple[int, int, int, int, int]:
    words = body.split()
    lines = [line for line in body.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = covered_end = 0
    if len(trigram_counts) < len(trigrams):
        for i, trigram in enumerate(trigrams):
            if trigram_counts[trigram] > 1:
                n_repeat_words += i + 3 - max(i, covered_end)
                covered_end = i + 3
    word_chars = len(body.translate(None, _NON_WORD_BYTES))
    n_symbols = len(body) - len(body.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
