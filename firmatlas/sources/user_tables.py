"""User-supplied tables: stage outputs, manually maintained lists and geocaches, as Parquet or CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.layouts import GEOCACHE_FIELDS
from firmatlas.operators.columns import with_missing_as_empty
from firmatlas.sinks.stored_table import IncrementalTable
from firmatlas.sources.csv_files import read_csv
from firmatlas.sources.read_order import list_files, with_read_order


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder of files. CSV columns are read as strings, so codes keep their leading zeros."""
    return _read_table(spark, str(path), numbered=False)


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose row order matters, adding a ``row_id`` if it has none."""
    return _read_table(spark, str(path), numbered=True)


def read_geocache(spark: SparkSession, path: str) -> DataFrame:
    """Read a geocache saved by a job, or a plain table. Missing columns are filled with empty values."""
    cache_table = IncrementalTable(spark, path)
    df = cache_table.read() if cache_table.exists() else read_list(spark, path)
    if "row_id" not in df.columns:
        # A saved cache has one row per query, so its row IDs must be unique but need not be ordered.
        df = df.withColumn("row_id", F.xxhash64("query"))
    return with_missing_as_empty(df, GEOCACHE_FIELDS).select(
        "row_id", *[F.col(name).cast("string") for name in GEOCACHE_FIELDS]
    )


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file as one row with the ``map_documents`` schema; ``map_id`` is a hash of the file path."""
    return spark.read.text(str(path), wholetext=True, pathGlobFilter="*.json").select(
        F.xxhash64("_metadata.file_path").alias("map_id"),
        "_metadata.file_name",
        F.col("value").alias("body"),
    )


def _read_table(spark: SparkSession, path: str, numbered: bool) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The table is missing: {path}")
    if path.endswith(".parquet") or any(
        name.endswith(".parquet") for name in files.list_file_sizes(spark, path)
    ):
        df = spark.read.parquet(path)
        return (
            with_read_order(df, list_files(spark, path))
            if numbered and "row_id" not in df.columns
            else df
        )
    df = read_csv(spark, path, numbered)
    return (
        df.withColumn("row_id", F.col("row_id").cast("bigint"))
        if "row_id" in df.columns
        else df
    )
