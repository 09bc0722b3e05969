"""Read raw dump files as a table of lines."""

import functools
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.layouts import CATEGORIES
from firmatlas.operators.columns import union_all
from firmatlas.sources.read_order import (
    ListedFile,
    file_numbers,
    compute_row_id_offsets,
    list_files,
    row_index_in_task,
    with_fixed_splits,
)
from firmatlas.sources.tables import Tables


@dataclass(frozen=True)
class DumpScan:
    """The ``lines`` of dump files, rescanned by every job that uses them. The files must not change while in use.

    The read order of a ``raw_line`` is given by ``source_file``, then ``split``, then ``place``. Filtering on what
    ``categories`` contains prunes the other files from the scan.
    """

    lines: DataFrame
    file_numbers: dict[str, int] | None = None

    def numbering(self, line_counts: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a transform from ``split`` and ``place`` to ``row_id``. See ``compute_row_id_offsets`` for ``line_counts``."""
        if self.file_numbers is None:
            return lambda df: df.withColumnRenamed("place", "row_id").drop("split")
        # Safe to broadcast: one short row per split is less than Spark already holds to schedule the scan.
        offsets = F.broadcast(compute_row_id_offsets(line_counts, self.file_numbers))
        return lambda df: (
            df.join(offsets, ["source_file", "split"])
            .withColumn("row_id", F.expr("place + shift"))
            .drop("split", "place", "shift")
        )


class DumpFiles:
    """A folder's dump files of the given categories, read from its ``table`` of lines or else from the raw files.

    ``pattern`` selects raw files by name. It may match files whose name contains no category, but never selects files
    of a different category. Without ``categories``, all are included. Raises ``FileNotFoundError`` if raw files are
    needed and none match.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        categories: Sequence[str] = (),
        pattern: str | None = None,
        table: str = "dump_lines",
    ):
        self.spark, self.folder = spark, folder
        self._raw: dict[str, ListedFile] = {}
        tables = Tables(spark, folder)
        if pattern is None and table in tables:
            category_filter = " OR ".join(
                f"contains(source_file, '{name}')" for name in categories
            )
            self._table = tables[table].filter(category_filter or "true")
            return
        categories = categories or CATEGORIES
        pattern = pattern or "*{" + ",".join(categories) + "}*.csv"
        for file in (
            list_files(spark, folder, pattern) if files.exists(spark, folder) else []
        ):
            file_categories = {
                category for category in CATEGORIES if category in file.name
            }
            if file_categories & set(categories) or not file_categories:
                self._raw[file.name] = file
        if not self._raw:
            raise FileNotFoundError(
                f"No {' or '.join(categories)} file matches {pattern} in {folder}."
            )

    @functools.cached_property
    def versions(self) -> dict[str, str | None]:
        """Map each file name to a version string that changes with its lines or row IDs, or to None if unknown."""
        if not self._raw:
            return {
                name: None
                for (name,) in self._table.select("source_file").distinct().collect()
            }
        numbers_by_file = file_numbers(self._raw)
        return {
            name: f"{numbers_by_file[name]}-{file.size}-{file.modified}"
            for name, file in self._raw.items()
        }

    def require(self, categories: Sequence[str]) -> None:
        """Raise ``FileNotFoundError`` unless every category has a file."""
        if missing := [
            category
            for category in categories
            if not any(category in name for name in self.versions)
        ]:
            raise FileNotFoundError(
                f"There is no {' and no '.join(missing)} file in {self.folder}."
            )

    def lines(self) -> DataFrame:
        """Return ``row_id``, ``source_file`` and ``raw_line`` for each line. Raw files need an extra pass to count lines."""
        scan = self.scan()
        add_row_ids = scan.numbering(
            scan.lines.selectExpr(
                "source_file", "split", "place AS first", "1 AS n_lines"
            )
        )
        return add_row_ids(scan.lines).select("row_id", "source_file", "raw_line")

    def scan(self, file_names: Collection[str] | None = None) -> DumpScan:
        """Scan all files, or only those in ``file_names``."""
        if not self._raw:
            selected_df = (
                self._table
                if file_names is None
                else self._table.filter(F.col("source_file").isin(list(file_names)))
            )
            columns = (
                "source_file",
                "0L AS split",
                "row_id AS place",
                "raw_line",
                "source_file AS categories",
            )
            return DumpScan(selected_df.selectExpr(*columns))
        files_by_categories = defaultdict(list)
        for name in file_names or self._raw:
            files_by_categories[
                " ".join(category for category in CATEGORIES if category in name)
            ].append(self._raw[name])
        scans = [
            self._text_lines(input_files).withColumn("categories", F.lit(categories))
            for categories, input_files in files_by_categories.items()
        ]
        return DumpScan(union_all(scans), file_numbers(self._raw))

    def _text_lines(self, input_files: list[ListedFile]) -> DataFrame:
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in input_files]
        lines = self.spark.read.text(paths, lineSep="\n").select(
            F.expr(
                "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file"
            ),
            F.col("_metadata.file_block_start").alias("split"),
            row_index_in_task().alias("place"),
            # The text reader does not decode, so casting recovers the original Latin-1 bytes.
            F.col("value").cast("binary").alias("raw_line"),
        )
        return with_fixed_splits(lines)
