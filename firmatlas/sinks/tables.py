"""Write result tables so that a failed rerun never destroys the previous output.

Spark's overwrite mode deletes the old table before it writes the new one. Here the new table is written
to a staging folder and then swapped in. The old one moves to ``_replaced``, which readers ignore; retention
of that folder is up to whoever runs the jobs.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.functions import ColumnOrName

log = logging.getLogger(__name__)

# The folder name that Spark uses for an empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"encoding": "UTF-8", "ignoreNullFields": True},
    "csv": {
        "encoding": "UTF-8",
        "header": True,
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def save(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> int:
    """Write to a folder that doesn't exist yet, and return the number of rows written."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("n")).write
    writer.save(
        path,
        file_format,
        partitionBy=list(partition_by),
        **FORMAT_OPTIONS[file_format],
        **options,
    )
    return observation.get["n"]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a path to write to: ``path`` if it doesn't exist, otherwise a staging path that replaces it on success."""
    if not files.exists(spark, path):
        yield path
        return
    staging_path = _unique_sibling_path(path, "_staged")
    yield staging_path
    promote_staged_folder(spark, staging_path, path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table and return the written rows."""
    with replacing(df.sparkSession, path) as target:
        n_rows = save(
            rebalance_for_write(df, partition_by), target, partition_by=partition_by
        )
    log.info("Wrote %d rows to %s", n_rows, path)
    return _stored(df, path, [path], partition_by)


def overwrite_month_partitions(
    df: DataFrame, path: str, months: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the given months of a table partitioned by ``month`` and return the written rows."""
    spark = df.sparkSession
    staging_path = new_staging_path(path)
    n_rows = save(
        rebalance_for_write(df, partition_by),
        staging_path,
        partition_by=["month", *partition_by],
    )
    partitions = list(map(month_folder, months))
    for partition in partitions:
        # Ensure the partition exists, so that a month that no longer has rows is overwritten too.
        files.make_directory(spark, f"{staging_path}/{partition}")
        promote_staged_folder(
            spark, f"{staging_path}/{partition}", f"{path}/{partition}"
        )
    log.info("Wrote %d rows to %s (%s)", n_rows, path, ", ".join(partitions))
    return _stored(
        df,
        path,
        [f"{path}/{partition}" for partition in partitions],
        ["month", *partition_by],
    )


def write_csv(df: DataFrame, path: str, order: Sequence[ColumnOrName] = ()) -> int:
    """Overwrite a UTF-8 CSV table and return its row count.

    Every part file has a header, even when there are no rows. Reading the part files in file name order
    yields rows sorted by ``order``.
    """
    with replacing(df.sparkSession, path) as target:
        n_rows = save(df.orderBy(*order) if order else df, target, "csv")
    log.info("Wrote %d rows to %s", n_rows, path)
    return n_rows


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, while still splitting large partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def month_folder(month: str) -> str:
    return f"month={month or EMPTY_PARTITION}"


def new_staging_path(table_path: str) -> str:
    """Return a unique staging path inside the table's folder. Readers of the table ignore it."""
    return _unique_sibling_path(f"{table_path}/parts", "_staged")


def promote_staged_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a staged folder to ``path``, first moving any existing folder to ``_replaced``."""
    if files.exists(spark, path):
        files.rename(spark, path, _unique_sibling_path(path, "_replaced"))
    files.rename(spark, staging_path, path)


def _unique_sibling_path(path: str, subfolder: str) -> str:
    parent, name = posixpath.split(path)
    return posixpath.join(
        parent,
        subfolder,
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}-{name}",
    )


def _stored(
    df: DataFrame, base_path: str, folders: list[str], partition_by: Sequence[str]
) -> DataFrame:
    if not folders:
        return df.limit(0)
    stored = (
        df.sparkSession.read.schema(df.schema)
        .option("basePath", base_path)
        .parquet(*folders)
    )
    # Partition paths don't distinguish '' from null.
    return (
        stored.fillna("", list(partition_by)).select(df.columns)
        if partition_by
        else stored
    )
