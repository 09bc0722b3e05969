"""Operations on span tables, which have a ``doc_id``, a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.llm.corpus import Corpus
from firmatlas.operators.joins import salt_column

REMOVAL_COLUMNS = ["removed_spans", "n_removed"]


def merge_spans(
    spans: DataFrame, keys: Sequence[str] = (), depth: int = 1
) -> DataFrame:
    """Return the maximal intervals covered by at least ``depth`` spans, per document and key.

    Uses a sweep line over the span endpoints to avoid a self-join. Adjacent intervals are merged.
    """
    group_cols = ["doc_id", *keys]
    endpoints = "inline(array(named_struct('at', start, 'step', 1), named_struct('at', end, 'step', -1)))"
    sweep_window = Window.partitionBy(*group_cols).orderBy("at", F.desc("step"))
    return (
        spans.select(*group_cols, "start", "end")
        .repartition("doc_id")
        .selectExpr(*group_cols, endpoints)
        .withColumn(
            "n_open",
            F.sum("step").over(sweep_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(f"n_open = if(step = 1, {depth}, {depth - 1})")
        .select(
            *group_cols,
            "step",
            F.col("at").alias("start"),
            F.lead("at").over(sweep_window).alias("end"),
        )
        .filter("step = 1 AND start < end")
        .drop("step")
    )


def find_duplicate_spans(spans: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the spans whose ``content`` is byte-identical to that of an earlier span, ordered by ``order_by``.

    Spans with null content are treated as known duplicates. The rest are ranked within salted groups, and only each
    group's first is ranked globally, so content shared by a third of all documents does not cause skew.
    """
    for salt in (salt_column(spans.sparkSession, "doc_id"), F.lit(0)):
        partition_key = F.when(F.isnull("content"), F.col("doc_id")).otherwise(
            F.xxhash64("content", salt)
        )
        is_first = (
            F.rank().over(
                Window.partitionBy(partition_key, "content").orderBy(*order_by)
            )
            == 1
        )
        spans = spans.withColumn("content", F.when(is_first, F.col("content")))
    return spans.filter("content IS NULL").drop("content")


def remove_spans(corpus: Corpus, spans: DataFrame, into: str = "body") -> DataFrame:
    """Remove the spans from each document and return all rows, with the remaining bytes in the column ``into``.

    Adds the merged, sorted ``removed_spans`` and their total byte count as ``n_removed``. A null text stays null.
    """
    annotated = corpus.with_notes(merge_spans(spans), "left").unionByName(
        corpus.unnamed, allowMissingColumns=True
    )
    kept_segments = """zip_with(
        array_prepend(removed_spans.end, 0), array_append(removed_spans.start, length(body)),
        (gap_start, gap_end) -> string(substring(body, gap_start + 1, gap_end - gap_start)))"""
    return annotated.withColumn(
        "removed_spans", F.expr("sort_array(ifnull(notes, array()))")
    ).withColumns(
        {
            into: F.expr(
                f"if(notes IS NULL, body, binary(array_join({kept_segments}, '')))"
            ),
            "n_removed": F.expr(
                "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        }
    )


def apply_span_removal(
    docs: DataFrame, remove: Callable[[DataFrame], DataFrame], min_words: int = 50
) -> DataFrame:
    """Apply an operator that removes spans from ``text``, and return only the input columns.

    A document that loses more than half of its bytes is dropped unless a contiguous segment of at least ``min_words``
    words remains. A document reduced to whitespace is also dropped. The ``n_chars`` column is updated if present.
    """
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    segment_lengths = """zip_with(
        array_prepend(removed_spans.end, 0), array_append(removed_spans.start, int(octet_length(text) + n_removed)),
        (gap_start, gap_end) -> gap_end - gap_start)"""
    max_words = rf"""aggregate(
        {segment_lengths},
        named_struct('place', 1, 'most', 0),
        (so_far, n_bytes) -> named_struct(
            'place', so_far.place + n_bytes,
            'most', greatest(so_far.most, regexp_count(string(substr(binary(text), so_far.place, n_bytes)), r'\S+'))),
        so_far -> so_far.most)"""
    should_keep = rf"if(n_removed > octet_length(text), {max_words} >= {min_words}, n_removed = 0 OR text RLIKE r'\S')"
    cleaned = remove(docs.toDF(*aliases)).filter(should_keep)
    if "n_chars" in aliases:
        cleaned = cleaned.withColumn(
            "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
        )
    return cleaned.select(aliases).toDF(*docs.columns)
