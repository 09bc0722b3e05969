"""Parquet tables partitioned by month and then by source dump file."""

import hashlib
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.functions.dump_names import file_month, month_in_name
from firmatlas.layouts import FILE_PARTITION_COLUMN
from firmatlas.sinks.tables import (
    month_folder,
    save,
    new_staging_path,
    promote_staged_folder,
)

log = logging.getLogger(__name__)

_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9.]"
# Parquet stores min/max statistics per row group and page. Keeping both small makes data skipping more effective.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 2000,
}


@dataclass(frozen=True)
class DumpTable:
    """A table with one partition per dump file.

    Writing one file leaves the other partitions untouched, so streaming readers see each file's rows once.
    """

    spark: SparkSession
    path: str

    def holds(self, name: str, version: str | None) -> bool:
        """Return whether this exact version of the file is stored."""
        return version is not None and files.exists(
            self.spark, f"{self.path}/{_get_partition_path(name)}/_version-{version}"
        )

    def write(
        self,
        df: DataFrame,
        versions: Mapping[str, str | None],
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Add or overwrite each listed file's partition, swapping in its rows and version marker together.

        Rows are sorted by ``cluster_by`` within each task, so a filter on those columns reads only a few pages per
        part file. This needs no shuffle, and a hot key covering a third of the rows stays spread over all part files.
        """
        staging_path = new_staging_path(self.path)
        file_key = F.expr(
            f"regexp_replace(source_file, '{_UNSAFE_CHARS_PATTERN}', '_') || '-' || left(md5(source_file), 8)"
        )
        keyed_df = df.withColumns(
            {"month": file_month(), FILE_PARTITION_COLUMN: file_key}
        )
        partition_columns = ["month", FILE_PARTITION_COLUMN]
        sorted_df = keyed_df.sortWithinPartitions(*partition_columns, *cluster_by)
        n_rows = save(
            sorted_df,
            staging_path,
            partition_by=partition_columns,
            **(_SMALL_ROW_GROUP_OPTIONS if cluster_by else {}),
        )
        for name, version in versions.items():
            # Writing the marker also creates the partition for a file with no rows, so its old rows are replaced.
            files.write_text(
                self.spark,
                f"{staging_path}/{_get_partition_path(name)}/_version-{version or 'unknown'}",
                "",
            )
            promote_staged_folder(
                self.spark,
                f"{staging_path}/{_get_partition_path(name)}",
                f"{self.path}/{_get_partition_path(name)}",
            )
        log.info("Wrote %d rows of %d files to %s", n_rows, len(versions), self.path)

    def read(self, names: Iterable[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{_get_partition_path(name)}" for name in names]
        )


def _get_partition_path(name: str) -> str:
    file_key = f"{re.sub(_UNSAFE_CHARS_PATTERN, '_', name)}-{hashlib.md5(name.encode()).hexdigest()[:8]}"
    return f"{month_folder(month_in_name(name))}/{FILE_PARTITION_COLUMN}={file_key}"
