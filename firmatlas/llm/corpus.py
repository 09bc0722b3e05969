"""Normalized document representation shared by the operators that compare documents."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.llm.batches import BATCH_BYTES, iter_batch_slices
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)

DOCUMENT_PARTITIONS_KEY = "spark.firmatlas.documentPartitions"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a folder without transforming it.

    If it has fewer row groups than there are cores, set ``DOCUMENT_PARTITIONS_KEY`` in the session to repartition it.
    """
    docs_df = Tables(spark, folder)["documents"]
    n_partitions = spark.conf.get(DOCUMENT_PARTITIONS_KEY, None)
    return docs_df.repartition(int(n_partitions)) if n_partitions else docs_df


@dataclass(frozen=True)
class Corpus:
    """Documents with a fixed schema: ``doc_id``, the text bytes as ``body``, and all other columns in ``others``.

    ``rows`` is deduplicated by id, keeping the row whose text sorts last. Rows with a null id cannot be referenced,
    and are held separately in ``unnamed``.
    """

    rows: DataFrame
    unnamed: DataFrame
    n_bytes: int
    columns: list[str]
    text: str

    @classmethod
    def of(
        cls, docs_df: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> "Corpus":
        """Build a corpus, computing its statistics in one pass. Texts are shuffled only if there are duplicate ids."""
        aliases = [f"c{i}" for i in range(len(docs_df.columns))]
        other_cols = [
            alias
            for alias, name in zip(aliases, docs_df.columns)
            if name.lower() != text.lower()
        ]
        normalized_df = (
            docs_df.select(
                F.col(doc_id).cast("long"),
                F.col(text).cast("string").cast("binary"),
                "*",
            )
            .toDF("doc_id", "body", *aliases)
            .select("doc_id", "body", F.struct(*other_cols).alias("others"))
        )
        valid_df = normalized_df.where("doc_id IS NOT NULL")
        stats_df = normalized_df.groupBy("doc_id").agg(
            F.expr("count(*) AS n_rows"), F.expr("max(length(body)) AS n_bytes")
        )
        n_null_ids, n_duplicates, n_bytes = stats_df.selectExpr(
            "sum(n_rows) FILTER (WHERE doc_id IS NULL)",
            "sum(n_rows - 1) FILTER (WHERE doc_id IS NOT NULL)",
            "sum(n_bytes) FILTER (WHERE doc_id IS NOT NULL)",
        ).first()
        if n_null_ids:
            log.warning(
                "%d rows have no id, and are neither compared nor packed", n_null_ids
            )
        if n_duplicates:
            log.warning(
                "%d rows repeat the id of another, and are left out", n_duplicates
            )
            valid_df = keep_first_per_key(
                valid_df, ["doc_id"], [F.desc("body"), F.to_json("others")]
            )
        return cls(
            valid_df,
            normalized_df.where("doc_id IS NULL"),
            n_bytes or 0,
            docs_df.columns,
            text,
        )

    def with_notes(self, annotations_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each document to its rows in ``annotations_df``, collected into the array column ``notes``.

        A document must have few annotations relative to its length. Spark shuffles the texts only once, however often
        a query calls this, provided that the query retains all document columns.
        """
        annotation = F.struct(
            *[name for name in annotations_df.columns if name != "doc_id"]
        )
        return self.rows.join(
            annotations_df.groupBy("doc_id").agg(
                F.collect_list(annotation).alias("notes")
            ),
            "doc_id",
            how,
        )

    def map_noted(
        self,
        annotations_df: DataFrame,
        compute: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
        schema: pa.Schema,
        slice_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Apply ``compute`` to slices of the annotated documents, in an order that is stable across task retries."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_batch_slices(batch["body"], slice_bytes):
                    yield from compute(batch[row_slice])

        return (
            self.with_notes(annotations_df)
            .sortWithinPartitions("doc_id")
            .mapInArrow(process_partition, from_arrow_schema(schema))
        )

    def restored(self, df: DataFrame, added_cols: list[str]) -> DataFrame:
        """Restore the original document columns, using ``body`` as the text, and append ``added_cols``."""
        overwritten_cols = {name.lower() for name in added_cols}
        original_cols = [
            F.expr(
                "string(body)" if name.lower() == self.text.lower() else f"others.c{i}"
            ).alias(name)
            for i, name in enumerate(self.columns)
            if name.lower() not in overwritten_cols
        ]
        return df.select(*original_cols, *added_cols)
