"""Bucketed Parquet tables that Spark can join or group on the bucket key without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmatlas import files


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed Parquet folder. It doesn't store its bucket spec, so callers must track ``key`` and ``n_buckets``."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    n_buckets: int

    def read(self) -> DataFrame:
        with self._in_catalog() as table:
            return self.spark.table(table)

    def append(self, df: DataFrame) -> None:
        """Append one sorted file to each bucket that receives rows. Column order must match the schema."""
        files.make_directory(self.spark, self.path)
        with self._in_catalog() as table:
            df.repartition(self.n_buckets, self.key).write.insertInto(table)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the folder as a table, since Spark reads bucketing metadata only from its catalog.

        The table is external, so dropping it doesn't delete the files.
        """
        table = f"buckets_{uuid.uuid4().hex}"
        escaped_path = (
            files.absolute_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
