"""Incremental exact deduplication of new documents against a persistent index of text digests."""

import functools
import itertools
import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.operators.columns import union_all
from firmatlas.operators.joins import join_many_to_one_salted
from firmatlas.scratch import materialize, materialize_and_aggregate
from firmatlas.session import with_settings
from firmatlas.sinks.buckets import BucketedTable
from firmatlas.sinks.tables import new_staging_path
from firmatlas.sources.tables import empty_table

# Required for Spark to always use a bucketed scan, and to trust the order of single-file buckets instead of re-sorting.
SORTED_BUCKET_SCAN_CONF = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}
_ENTRY_SCHEMA = "digest binary, keep_id bigint"


def text_digest(text: str) -> Column:
    """Return the 32-byte SHA-256 of a text column after lowercasing ASCII letters. Null is treated as empty."""
    non_null_text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.unhex(
        F.sha2(
            F.translate(non_null_text, string.ascii_uppercase, string.ascii_lowercase),
            256,
        )
    )


class DigestIndex:
    """Persistent index that maps the ``digest`` of every text seen so far to the ``keep_id`` of the retained row.

    Entries are stored in a few sorted runs, as in an LSM tree: Parquet tables bucketed by digest, with one sorted file
    per bucket. A sort-merge join reads them directly, so only the digests of new documents are shuffled and sorted.
    Each batch appends a run under its sequence number. Every second batch compacts the previous run into its own,
    every fourth the previous two, and so on, so n batches leave one active run per set bit of n.

    All state is stored in the folder, so any later session can open it. ``n_buckets`` applies only when the index is
    created, and defaults to the session's shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        layout_path = f"{folder}/layout.json"
        if not files.exists(spark, layout_path):
            bucket_count = n_buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            files.write_text(
                spark, layout_path, json.dumps({"n_buckets": bucket_count})
            )
        self.spark = spark
        self.location = f"{folder}/digests"
        self.n_buckets = json.loads(files.read_text(spark, layout_path))["n_buckets"]

    def entries(self) -> DataFrame:
        return union_all(self._runs() or [empty_table(self.spark, _ENTRY_SCHEMA)])

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows not in the index, partitioned to match its buckets. Expects one row per ``digest``."""
        return functools.reduce(
            lambda df, run_df: df.join(run_df.hint("merge"), "digest", "left_anti"),
            self._runs(),
            digests_df.repartition(self.n_buckets, "digest"),
        )

    def add(
        self,
        docs_df: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        n_deliveries: int = 1,
    ) -> DataFrame:
        """Add the digests of new texts to the index, and return the deduplication result for each row.

        A text that is already indexed retains its ``keep_id``; for a new text, the row with the largest id is kept. The
        result has ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs_df`` with that text), ``kept``
        and ``text_sha256``. The call is idempotent: a retry with the same documents adds nothing and returns the same
        rows.

        A large table can be ingested as ``n_deliveries`` batches of id ranges, highest first. The result is the same,
        but each merge is smaller and is committed before the next begins.

        Null and empty texts are treated as equal, and long texts are hashed in full. Every row is returned and counted;
        rows with the same id and text get the same result. A row with a null id is never kept, and its ``keep_id`` is
        null if no other row has its text. Extra columns are ignored, and an empty input adds nothing.
        """
        if n_deliveries < 1:
            raise ValueError("There must be at least one delivery.")
        hashed_df = docs_df.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            text_digest(text).alias("digest"),
        )
        digests_df, (min_id, max_id) = materialize_and_aggregate(
            hashed_df, F.expr("struct(min(doc_id), max(doc_id))")
        )
        if min_id is not None:
            bounds = {
                max_id - (max_id - min_id + 1) * i // n_deliveries
                for i in range(n_deliveries + 1)
            }
            for upper, lower_exclusive in itertools.pairwise(
                sorted(bounds, reverse=True)
            ):
                self._append(
                    digests_df.filter(
                        F.col("doc_id").between(lower_exclusive + 1, upper)
                    )
                )
        groups_df = self._with_keep_ids(
            digests_df.groupBy("digest").agg(F.count("*").alias("group_size"))
        )
        return join_many_to_one_salted(
            digests_df, groups_df, ["digest"], ["doc_id"]
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "ifnull(doc_id = keep_id, false) AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of runs superseded by compaction. They are safe to delete while no job is running."""
        return [
            f"{self.location}/{run_id}"
            for run_id in sorted({*self._stored()} - {*self._in_use()})
        ]

    def _append(self, batch_df: DataFrame) -> None:
        run_id = max(self._stored(), default=0) + 1
        runs_to_compact = [
            self._run(prev_id).read()
            for prev_id in self._in_use()
            if prev_id > run_id & (run_id - 1)
        ]
        new_entries_df = self.unseen(
            batch_df.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        staging_table = BucketedTable(
            self.spark,
            new_staging_path(self.location),
            _ENTRY_SCHEMA,
            "digest",
            self.n_buckets,
        )
        with with_settings(self.spark, SORTED_BUCKET_SCAN_CONF):
            staging_table.append(union_all([new_entries_df, *runs_to_compact]))
        files.rename(self.spark, staging_table.path, self._run(run_id).path)

    def _with_keep_ids(self, digests_df: DataFrame) -> DataFrame:
        result_df = digests_df.repartition(self.n_buckets, "digest").withColumn(
            "keep_id", F.expr("bigint(NULL)")
        )
        for run_df in self._runs():
            joined_df = result_df.join(
                run_df.toDF("digest", "stored_id").hint("merge"), "digest", "left"
            )
            result_df = joined_df.withColumn(
                "keep_id", F.ifnull("keep_id", "stored_id")
            ).drop("stored_id")
        with with_settings(self.spark, SORTED_BUCKET_SCAN_CONF):
            return materialize(result_df)

    def _stored(self) -> list[int]:
        return [
            int(name)
            for name in files.list_file_sizes(self.spark, self.location)
            if not name.startswith(("_", "."))
        ]

    def _in_use(self) -> list[int]:
        latest_id = max(self._stored(), default=0)
        return [
            latest_id >> bit << bit
            for bit in range(latest_id.bit_length())
            if latest_id >> bit & 1
        ]

    def _run(self, run_id: int) -> BucketedTable:
        return BucketedTable(
            self.spark,
            f"{self.location}/{run_id}",
            _ENTRY_SCHEMA,
            "digest",
            self.n_buckets,
        )

    def _runs(self) -> list[DataFrame]:
        return [self._run(run_id).read() for run_id in self._in_use()]
