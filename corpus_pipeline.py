"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so that deduplication never retains a low-quality copy. Repeated line blocks,
near-duplicate documents and repeated passages are then removed, and the remaining text is packed. Each stage's output
is materialized before the next stage reads it, and deleted once that stage has finished.

Every stage processes texts of any length without truncation and returns no rows for empty input. All stages except the
last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.corpus import read_documents
from firmatlas.llm.jobs import MIN_QUALITY, PACKING_TOKENIZER, fit_quality_classifier
from firmatlas.llm.line_chunks import remove_repeated_chunks
from firmatlas.llm.packing import pack_documents
from firmatlas.llm.passage_dedup import remove_repeated_passages
from firmatlas.llm.simhash import drop_near_duplicates
from firmatlas.llm.spans import apply_span_removal
from firmatlas.scratch import materialize_and_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null texts are scored as empty. Each row is scored on its own text, even if it is a duplicate or has a null id.
    """
    return fit_quality_classifier(spark, docs, sf_dir).keep_good(docs, MIN_QUALITY)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line blocks and drop documents with too little text remaining.

    Null or empty texts and rows with a null id pass through. For duplicate ids, the row with the maximum text is kept.
    """
    return apply_span_removal(docs, remove_repeated_chunks)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Null and empty texts form one group. Rows with a null id pass through. For duplicate ids, the row with the maximum
    text is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier passages and drop documents with too little text remaining.

    Null or empty texts and rows with a null id pass through. For duplicate ids, the row with the maximum text is kept.
    """
    return apply_span_removal(docs, remove_repeated_passages)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token ids and their checksum.

    A null or empty text yields only the separator. Rows with a null id are dropped, and each id is packed once.
    """
    return pack_documents(docs, PACKING_TOKENIZER).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Null texts are treated as empty, and only one of the empty texts that pass the classifier is kept. Rows are
    deduplicated by id, keeping the maximum text. Rows with a null id pass through every stage except packing, which
    drops them. Extra columns pass through unchanged, regardless of their names. Empty input produces no segments.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, stage_fn) = stages
        return materialize_and_cleanup(
            lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
