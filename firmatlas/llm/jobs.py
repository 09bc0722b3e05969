"""Jobs that run the operators with production settings on a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.compression_bands import QualityRules, with_quality_verdicts
from firmatlas.llm.corpus import read_documents
from firmatlas.llm.digest_index import DigestIndex
from firmatlas.llm.infilling import InfillConfig, restore_text, with_infilling
from firmatlas.llm.line_chunks import remove_repeated_chunks
from firmatlas.llm.packing import pack_documents
from firmatlas.llm.passage_dedup import remove_repeated_passages
from firmatlas.llm.preferences import format_preferences
from firmatlas.llm.prefix_trie import PrefixTrie
from firmatlas.llm.quality_classifier import QualityClassifier
from firmatlas.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from firmatlas.llm.simhash import simhash_groups
from firmatlas.llm.suffix_dedup import remove_repeated_strings
from firmatlas.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    Vocabulary,
    with_url_verdicts,
)
from firmatlas.scratch import create_scratch_folder
from firmatlas.sources.tables import Tables

__all__ = [
    "conversation_trie",
    "exact_duplicates",
    "infilling_digests",
    "infilling_examples",
    "near_duplicate_groups",
    "packed_pieces",
    "preference_pairs",
    "quality_scores",
    "quality_verdicts",
    "repeated_string_report",
    "sentence_piece_digests",
    "url_verdicts",
    "without_repeated_chunks",
    "without_repeated_passages",
]

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def sentence_piece_digests(
    spark: SparkSession, tables: str, model_file: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    model = PieceModel.load(model_file)
    return decode_ids(
        encode_texts(_read_texts(spark, tables), model, packed=True), model
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, tables: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its token ids."""
    return pack_documents(_read_texts(spark, tables), tokenizer).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "`offset`",
    )


def repeated_string_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier documents, with a digest of the rest."""
    return remove_repeated_strings(_read_texts(spark, tables)).selectExpr(
        "doc_id",
        "length(kept_bytes) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for quality. Labels of ``held_out`` documents are excluded from training."""
    docs = _read_texts(spark, tables)
    scored_df = fit_quality_classifier(spark, docs, tables).with_scores(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, tables: str
) -> QualityClassifier:
    """Train the classifier on the ``labels`` table, holding out 20% of the ids for evaluation."""
    return QualityClassifier.fit(
        docs, Tables(spark, tables)["labels"].filter(~_is_holdout())
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash_groups(_read_texts(spark, tables))
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def exact_duplicates(
    spark: SparkSession, tables: str, index: str | None = None, n_deliveries: int = 3
) -> DataFrame:
    """Add the documents to the digest index at ``index``, or to a new one, and report which survive deduplication."""
    return DigestIndex(spark, index or create_scratch_folder(spark)).add(
        _read_texts(spark, tables), n_deliveries=n_deliveries
    )


def preference_pairs(
    spark: SparkSession, tables: str, rejected: str = "rejected_conversations"
) -> DataFrame:
    """Build preference examples by joining ``conversations`` to the ``rejected`` table on conversation id."""
    source = Tables(spark, tables)
    return format_preferences(source["conversations"], source[rejected])


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-word passages that are near-duplicates of an earlier document's, and report the removed spans."""
    return remove_repeated_passages(_read_texts(spark, tables))


def quality_verdicts(
    spark: SparkSession, tables: str, rules_file: str | None = None
) -> DataFrame:
    """Return each document's word counts, compression ratios and verdict under saved or corpus-fitted rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rules = QualityRules.load(spark, rules_file) if rules_file else None
    return with_quality_verdicts(
        _read_texts(spark, tables), rules, keep_text=False
    ).select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "compression_ratio",
        "odd_chunk_share",
        "band_verdict"
    )


def without_repeated_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate blocks of lines from each document, and report the removed spans."""
    return remove_repeated_chunks(_read_texts(spark, tables))


def url_verdicts(
    spark: SparkSession,
    tables: str,
    sites: str | None = None,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Allow or block each page by URL, using the longest matching site rule and falling back to keywords in the URL.

    ``sites`` names a table of custom rules, of any size, with columns ``verdict``, ``host`` and optionally ``path``.
    ``vocabulary_file`` is a JSON object with a custom list of ``strict`` terms and weights for ``soft`` terms.
    """
    source = Tables(spark, tables)
    rules = source[sites] if sites else SITE_RULES
    vocabulary = (
        Vocabulary.load(spark, vocabulary_file) if vocabulary_file else Vocabulary()
    )
    return with_url_verdicts(
        source["pages"].select("page_id", "url"), rules, vocabulary
    ).drop("url")


def infilling_examples(
    spark: SparkSession,
    tables: str,
    seed: int = InfillConfig.seed,
    infill_percent: int = InfillConfig.infill_percent,
    suffix_first_percent: int = InfillConfig.suffix_first_percent,
    unit: str = InfillConfig.unit,
    marks: Sequence[str] = InfillConfig().marks,
) -> DataFrame:
    """Return each document's fill-in-the-middle example as ``text``, ready to tokenize or pack, with its format.

    ``marks`` are the tokenizer's prefix, suffix and middle sentinel tokens. Use a different ``seed`` for each epoch.
    """
    if len(marks) != 3:
        raise ValueError("Give three marks: for the prefix, the suffix and the middle.")
    config = InfillConfig(seed, infill_percent, suffix_first_percent, unit, *marks)
    return with_infilling(_read_texts(spark, tables), config).selectExpr(
        "doc_id", "output AS text", "form"
    )


def infilling_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the example and the restored text."""
    return with_infilling(_read_texts(spark, tables)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def conversation_trie(spark: SparkSession, tables: str) -> DataFrame:
    """Build a trie of turns from the ``conversations`` table, storing each shared prefix once."""
    return PrefixTrie.of(Tables(spark, tables)["conversations"]).with_texts()


def _read_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_documents(spark, tables).select("doc_id", "text")


def _is_holdout() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 5 = 0")
