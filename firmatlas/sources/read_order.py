"""Assign row IDs in read order: by file name, then line.

Rules such as "keep the first row" depend on this order, which Spark does not preserve: it divides files into splits and
packs them into tasks by size. IDs have gaps between files, and no text is shuffled to compute them.
"""

import itertools
import re
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.functions.dump_names import month_in_name
from firmatlas.layouts import CATEGORIES, LOOKUP_CATEGORIES
from firmatlas.scratch import materialize

# A dump line's row ID packs its file's month, the file's slot within that month, and its line number in the file.
MONTH_BITS, SLOT_BITS, LINE_BITS = 10, 21, 32
FIRST_YEAR = 2000
_LIST_ROW_BITS = 40

_INDEX_DIGITS = 5
_SORTED_CATEGORIES = sorted(
    CATEGORIES, key=lambda category: (category not in LOOKUP_CATEGORIES, category)
)
_CANONICAL_NAME_PATTERN = re.compile(
    rf"(?:K|F\.K03200\$Z\.D)[0-9]{{6}}\.({'|'.join(CATEGORIES)})([0-9]{{0,{_INDEX_DIGITS}}})\.csv"
)


class ListedFile(NamedTuple):
    uri: str
    size: int
    modified: int

    @property
    def path(self) -> str:
        return unquote(self.uri)

    @property
    def name(self) -> str:
        return unquote(self.uri.rpartition("/")[2])


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> list[ListedFile]:
    """List the non-empty files that Spark would read, sorted by path, without reading their contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(path))
    )
    file_rows = listing.select(
        "_metadata.file_path", "length", F.unix_millis("modificationTime")
    ).collect()
    return sorted(itertools.starmap(ListedFile, file_rows), key=lambda file: file.path)


def row_index_in_task() -> Column:
    """Return the row's zero-based index within its task. Unlike a bit mask, the subtraction never wraps around."""
    return F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )


def with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin the scan's partitioning so every job reads the same splits. Nothing is persisted, and no row leaves the JVM.

    Spark sizes splits by the available cores, so a line's index in its task would otherwise change on executor loss.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def with_read_order(scan: DataFrame, listed: list[ListedFile]) -> DataFrame:
    """Add ``row_id`` to a plain scan of the ``listed`` Parquet files."""
    file_ranks = pa.table(
        {"_uri": [file.uri for file in listed], "_rank": range(len(listed))}
    )
    return (
        scan.selectExpr(
            "*", "_metadata.file_path AS _uri", "_metadata.row_index AS _place"
        )
        .join(scan.sparkSession.createDataFrame(file_ranks), "_uri")
        .withColumn(
            "row_id", _encode_row_id(F.col("_rank"), F.col("_place"), _LIST_ROW_BITS)
        )
        .drop("_uri", "_rank", "_place")
    )


def has_canonical_name(name: str) -> bool:
    match = _CANONICAL_NAME_PATTERN.fullmatch(name)
    return bool(match) and name.startswith("F") == (match[1] in LOOKUP_CATEGORIES)


def file_numbers(file_names: Iterable[str]) -> dict[str, int]:
    """Assign each dump file a number that sorts by month and then by name.

    A canonical name determines its number by itself, so a late-arriving file does not renumber the others. Files in a
    month with any non-canonical name are numbered by rank.
    """
    numbers_by_file = {}
    for month, group in itertools.groupby(
        sorted(file_names, key=lambda name: (_get_month_index(name), name)),
        _get_month_index,
    ):
        month_files = list(group)
        slots = (
            map(_get_file_slot, month_files)
            if all(map(has_canonical_name, month_files))
            else itertools.count()
        )
        numbers_by_file |= {
            name: month << SLOT_BITS | slot for name, slot in zip(month_files, slots)
        }
    return numbers_by_file


def compute_row_id_offsets(
    line_counts: DataFrame, numbers_by_file: dict[str, int]
) -> DataFrame:
    """Compute, per ``source_file`` and ``split``, the offset (``shift``) from a line's index in its task to its ``row_id``.

    ``line_counts`` must cover all lines: each row represents ``n_lines`` of one split, starting at index ``first``. The
    low ``LINE_BITS`` bits of a ``row_id`` are the 1-based line number in the file, regardless of how it was split.
    """
    files_df = line_counts.sparkSession.createDataFrame(
        pa.table(
            {"source_file": [*numbers_by_file], "file": [*numbers_by_file.values()]}
        )
    )
    splits = line_counts.groupBy("source_file", "split").agg(
        F.expr("min(first) + sum(n_lines) - 1 AS last"), F.sum("n_lines")
    )
    last_line = F.sum("sum(n_lines)").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    offset = _encode_row_id(F.col("file"), F.col("last_line"), LINE_BITS) - F.col(
        "last"
    )
    numbered_splits = splits.withColumn("last_line", last_line).join(
        files_df, "source_file"
    )
    return materialize(
        numbered_splits.select("source_file", "split", offset.alias("shift"))
    )


def _encode_row_id(file: Column, place: Column, row_bits: int) -> Column:
    overflow_error = F.raise_error(
        f"A file has more than {2**row_bits - 1} rows. Divide it into several."
    )
    return F.when(place < 2**row_bits, F.shiftleft(file, row_bits) + place).otherwise(
        overflow_error
    )


def _get_file_slot(name: str) -> int:
    category, index = _CANONICAL_NAME_PATTERN.fullmatch(name).groups()
    slot = _SORTED_CATEGORIES.index(category)
    for position in range(_INDEX_DIGITS):
        slot = 11 * slot + (int(index[position]) + 1 if position < len(index) else 0)
    return slot


def _get_month_index(name: str) -> int:
    if not month_in_name(name):
        return 0
    year, month = divmod(int(month_in_name(name)), 100)
    last_year = FIRST_YEAR + 2**MONTH_BITS // 12 - 1
    if not (FIRST_YEAR <= year <= last_year and 1 <= month <= 12):
        raise ValueError(f"{name} names no month from {FIRST_YEAR} to {last_year}.")
    return (year - FIRST_YEAR) * 12 + month
