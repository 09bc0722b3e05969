"""Profile raw dump files to verify their layout."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.layouts import ESTABLISHMENTS
from firmatlas.operators.columns import union_all
from firmatlas.operators.dump_parsing import ParsedDump
from firmatlas.operators.field_profiles import (
    choose_best_layout,
    profile_fields,
    find_layout_mismatches,
)
from firmatlas.scratch import materialize
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)

LINE_TABLES = ("dump_lines", "wrapped_lines")


def dump_field_profile(
    spark: SparkSession, folder: str, *, pattern: str | None = None
) -> DataFrame:
    """Profile every field of every raw file to detect shifted columns or schema drift that field counts would miss.

    For each file and field position, reports the total, blank, numeric, date-like, email-like and distinct value
    counts, and the typical and maximum length. No file is rejected, and no record is padded or truncated.

    ``origin`` is the table in ``folder`` that the file was read from: ``dump_lines`` or ``wrapped_lines``. If neither
    exists, or ``pattern`` is given, the raw files are read directly and ``origin`` is "files". Establishment files
    whose values don't match the layout implied by their field count are logged, with the mismatched positions and a
    better-matching layout if there is one.
    """
    line_tables = [
        table
        for table in LINE_TABLES
        if pattern is None and table in Tables(spark, folder)
    ]
    dumps_by_origin = {
        table: DumpFiles(spark, folder, table=table) for table in line_tables
    }
    profiles = []
    for origin, dump in (
        dumps_by_origin or {"files": DumpFiles(spark, folder, pattern=pattern)}
    ).items():
        parsed = ParsedDump(dump, rejoin=True)
        profile = materialize(profile_fields(parsed.records))
        _report_layout_mismatches(profile, parsed.of_category(ESTABLISHMENTS).widths)
        profiles.append(profile.select(F.lit(origin).alias("origin"), "*"))
    return union_all(profiles)


def _report_layout_mismatches(profile: DataFrame, field_counts: dict[str, int]) -> None:
    for name, mismatches in sorted(
        find_layout_mismatches(profile, field_counts).items()
    ):
        implied = next(iter(mismatches))
        best = choose_best_layout(mismatches)
        if mismatches[implied]:
            hint = "" if best == implied else f"; load it with the layout {best}"
            log.warning(
                "%s doesn't suit the layout %s at positions %s%s",
                name,
                implied,
                mismatches[implied],
                hint,
            )
