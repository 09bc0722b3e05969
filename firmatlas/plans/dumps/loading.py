"""Load raw dump files into the tables used by downstream jobs.

``folder`` contains either the raw files or a ``dump_lines`` table of their lines. ``pattern`` selects raw files by
name and defaults to the ``.csv`` files whose name contains the category. Files of other categories are always
excluded, and a job fails if no file matches. No intermediate copy of the raw text is stored.

Tables are partitioned by month and then by dump file. Loads are incremental: only new or changed files are written,
so a late-arriving file is simply added. Establishments are clustered by state and city, so a job that filters on a
few cities can skip most other rows.

Malformed lines are quarantined in ``broken_lines``, with their source file and position in read order. Records with
too few fields are padded and those with too many are truncated, unless ``strict`` is set, which quarantines them too.
With ``rejoin``, a quoted field may contain any number of line breaks; otherwise each line must be a complete record.
"""

import functools
import logging
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import layouts
from firmatlas.functions.delimited import split_fields
from firmatlas.functions.dump_names import month_in_name
from firmatlas.operators import dump_parsing
from firmatlas.operators.dump_parsing import ParsedDump
from firmatlas.operators.snapshots import filter_by_months
from firmatlas.plans.dumps.inventory import dump_file_inventory
from firmatlas.sinks.dump_tables import DumpTable
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.sources.read_order import has_canonical_name
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)

_CLUSTER_COLUMNS = {"estabelecimentos": ("uf", "codigo_municipio")}


def dump_layout_check(
    spark: SparkSession, folder: str, *, pattern: str | None = None
) -> DataFrame:
    """Check each raw file's layout before loading, counting empty, malformed and wrong-field-count lines."""
    return dump_parsing.build_layout_report(
        DumpFiles(spark, folder, pattern=pattern).lines()
    )


def rejoin_cut_records(
    spark: SparkSession, folder: str, *, pattern: str | None = None
) -> DataFrame:
    """Reassemble multiline records that were split by line breaks inside quoted fields."""
    records = ParsedDump(DumpFiles(spark, folder, pattern=pattern), rejoin=True).cut
    return records.withColumn("fields", split_fields(F.col("line"))).drop("line")


def load_establishment_files(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    *,
    pattern: str | None = None,
    strict: bool = False,
    rejoin: bool = True,
    layout: str | None = None,
) -> DataFrame:
    """Load establishment files with 30 or 31 fields into ``estabelecimentos``; other files are reported.

    Files with 30 fields are assumed to omit ``ddd_fax``. If they omit the city name instead, set ``layout`` to
    "without_city_name", or to "detect" to infer the layout from each file's values. For any other field count, pass
    a comma-separated list of field names; an empty name skips that field.
    """
    if layout not in (None, dump_parsing.DETECT_LAYOUT):
        dump_parsing.resolve_layout_fields(layout)
    dump = DumpFiles(spark, folder, [layouts.ESTABLISHMENTS], pattern)
    extract_records = functools.partial(
        dump_parsing.establishment_records, layout=layout
    )
    return _load_tables(
        dump, out, {"estabelecimentos": extract_records}, strict, rejoin, layout
    )


def load_company_files(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    *,
    pattern: str | None = None,
    strict: bool = False,
    rejoin: bool = True,
) -> DataFrame:
    """Load company files into ``empresas``, a table with seven string columns."""
    dump = DumpFiles(spark, folder, [layouts.COMPANIES], pattern)
    return _load_tables(
        dump, out, {"empresas": dump_parsing.company_records}, strict, rejoin
    )


def load_partner_files(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    *,
    pattern: str | None = None,
    strict: bool = False,
    rejoin: bool = False,
) -> DataFrame:
    """Load partner files into ``socios``, a table with eleven string columns."""
    dump = DumpFiles(spark, folder, [layouts.PARTNERS], pattern)
    return _load_tables(
        dump, out, {"socios": dump_parsing.partner_records}, strict, rejoin
    )


def load_lookup_files(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    *,
    pattern: str | None = None,
) -> DataFrame:
    """Load city, activity, role and country files into ``lookups``, with one trimmed description per code.

    Files with only one field are reported. The unmodified records are also written to ``municipios`` and
    ``code_lists`` for downstream jobs.
    """
    extractors = {
        "lookups": dump_parsing.lookup_entries,
        "municipios": dump_parsing.city_records,
        "code_lists": dump_parsing.code_records,
    }
    return _load_tables(
        DumpFiles(spark, folder, layouts.LOOKUP_CATEGORIES, pattern), out, extractors
    )


def load_dumps(
    spark: SparkSession,
    folder: str,
    out: str,
    *,
    strict: bool = False,
    rejoin: bool = True,
    layout: str | None = None,
) -> DataFrame:
    """Load all dump categories, so that ``out`` can be used as the input directory for downstream jobs."""
    load_establishment_files(
        spark, folder, out, strict=strict, rejoin=rejoin, layout=layout
    )
    for load in (load_company_files, load_partner_files):
        load(spark, folder, out, strict=strict, rejoin=rejoin)
    load_lookup_files(spark, folder, out)
    return dump_file_inventory(spark, out)


def _load_tables(
    dump: DumpFiles,
    out: str | None,
    extractors: dict[str, Callable[[ParsedDump], DataFrame]],
    strict: bool = False,
    rejoin: bool = False,
    layout: str | None = None,
) -> DataFrame:
    """Return the dump's rows for the first table in ``extractors``. With ``out``, update all the tables first."""
    main_table = next(iter(extractors))
    if not out:
        return extractors[main_table](ParsedDump(dump, strict, rejoin))
    if not dump.versions:
        raise FileNotFoundError(
            f"The dump lines have no file for the table {main_table}."
        )
    target = Tables(dump.spark, out)
    _require_stable_file_numbers(target.or_empty(main_table), list(dump.versions))
    stored = DumpTable(dump.spark, target.path(main_table))
    options_suffix = f"{strict:d}{rejoin:d}" + (
        f"-{zlib.crc32(layout.encode()):x}" if layout else ""
    )
    versions = {
        name: version and f"{version}-{options_suffix}"
        for name, version in dump.versions.items()
    }
    pending = {
        name: version
        for name, version in versions.items()
        if not stored.holds(name, version)
    }
    log.info("Loading %d of %d files into %s", len(pending), len(versions), main_table)
    if pending:
        parsed = ParsedDump(dump, strict, rejoin, pending)
        DumpTable(dump.spark, f"{out}/broken_lines/{main_table}").write(
            parsed.aside, pending
        )
        # Write the main table last, because reruns use it to determine which files are already loaded.
        for name, extract in reversed(extractors.items()):
            DumpTable(dump.spark, target.path(name)).write(
                extract(parsed), pending, _CLUSTER_COLUMNS.get(name, ())
            )
    return stored.read(versions, layouts.SCHEMAS[main_table])


def _require_stable_file_numbers(stored: DataFrame, file_names: Sequence[str]) -> None:
    """Reject a partial load of a month whose files are numbered by rank, as row IDs could collide with stored ones."""
    month_rows = filter_by_months(stored, sorted(set(map(month_in_name, file_names))))
    omitted = {
        name for (name,) in month_rows.select("source_file").distinct().collect()
    } - set(file_names)
    ranked_months = {
        month_in_name(name)
        for name in [*file_names, *omitted]
        if not has_canonical_name(name)
    }
    if missing := sorted(
        name for name in omitted if month_in_name(name) in ranked_months
    ):
        raise ValueError(
            f"A month with unusual file names is loaded whole, but this load lacks {', '.join(missing)}."
        )
