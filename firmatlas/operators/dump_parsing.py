"""Parse the lines of dump files into records."""

import copy
import functools
import logging
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas import layouts
from firmatlas.functions.delimited import (
    decode_line,
    split_fields,
    line_width,
    may_contain,
)
from firmatlas.functions.dump_names import file_category
from firmatlas.functions.text import folded, trimmed
from firmatlas.layouts import (
    ESTABLISHMENT_FIELDS,
    ESTABLISHMENT_LAYOUTS,
    ESTABLISHMENT_WIDTHS,
)
from firmatlas.operators.columns import with_computed_once
from firmatlas.operators.cut_records import summarise_blocks, find_irregular_lines
from firmatlas.operators.field_profiles import (
    choose_best_layout,
    profile_fields,
    find_layout_mismatches,
)
from firmatlas.operators.grouping import collect_ordered_list
from firmatlas.operators.joins import split_by_marked_keys
from firmatlas.operators.ranking import keep_last_per_key
from firmatlas.scratch import materialize, materialize_and_check_any
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.sources.tables import empty_table

log = logging.getLogger(__name__)

DETECT_LAYOUT = "detect"
_LINEAGE_COLUMNS = ["row_id", "source_file"]
_IRREGULAR_LINES_SCHEMA = (
    "row_id bigint, source_file string, whole boolean, n_lines bigint, raw_line binary"
)


class ParsedDump:
    """Dump files split into well-formed ``records`` and rejected lines (``aside``), both with their text in ``line``.

    A first pass over the files (all of them, or only ``file_names``) materializes a summary of each block of lines. If
    it finds malformed lines or record fragments, a second pass materializes only those. All other records are read
    lazily from the files, so the consuming job's filters and projections apply before anything is stored.

    ``rejoin`` allows multiline records. ``strict`` rejects records whose width (field count) differs from that of the
    first record in their file.
    """

    def __init__(
        self,
        dump: DumpFiles,
        strict: bool = False,
        rejoin: bool = False,
        file_names: Collection[str] | None = None,
    ):
        scan = dump.scan(file_names)
        summaries, has_malformed = materialize_and_check_any(
            summarise_blocks(scan.lines, rejoin), F.size("broken") > 0
        )
        add_row_ids = scan.numbering(
            summaries.withColumn("first", F.expr("place + first"))
        )
        self._strict = strict
        self._blocks = add_row_ids(summaries)
        self._regular = add_row_ids(scan.lines)
        self._irregular = empty_table(dump.spark, _IRREGULAR_LINES_SCHEMA)
        if has_malformed:
            self._regular, irregular_lines = split_by_marked_keys(
                self._regular,
                materialize(find_irregular_lines(self._blocks)),
                _LINEAGE_COLUMNS,
            )
            self._irregular = materialize(_reassemble_records(irregular_lines))

    @property
    def records(self) -> DataFrame:
        return self.records_holding([])

    def records_holding(self, value_sets: Sequence[Collection[str]]) -> DataFrame:
        """Prefilter to records with a field value from each of ``value_sets``. May return false positives."""
        records = self._whole(
            [may_contain("raw_line", values) for values in value_sets]
        )
        return self._of_file_width(records, True) if self._strict else records

    @property
    def cut(self) -> DataFrame:
        """The records that span multiple lines."""
        return _decode_lines(self._irregular.filter("n_lines > 1"))

    @property
    def aside(self) -> DataFrame:
        malformed = _decode_lines(self._irregular.filter("NOT whole"))
        return (
            malformed.unionByName(self._of_file_width(self._whole([]), False))
            if self._strict
            else malformed
        )

    @functools.cached_property
    def widths(self) -> dict[str, int]:
        """The field count of the first record of each file that has one, computed without rescanning the files."""
        block_heads = self._blocks.selectExpr(
            "row_id + head_at AS row_id", "source_file", "head AS line"
        )
        file_widths = (
            block_heads.unionByName(self.cut)
            .groupBy("source_file")
            .agg(line_width(F.min_by("line", "row_id")))
        )
        return {name: width for name, width in sorted(file_widths.collect()) if width}

    def of_category(self, category: str) -> "ParsedDump":
        subset = copy.copy(self)
        subset._regular = self._regular.filter(F.col("categories").contains(category))
        subset._irregular = self._irregular.filter(
            F.col("source_file").contains(category)
        )
        subset.widths = {
            name: width for name, width in self.widths.items() if category in name
        }
        return subset

    def _whole(self, conditions: list[Column]) -> DataFrame:
        raw_records = self._regular.unionByName(
            self._irregular.filter("whole"), allowMissingColumns=True
        )
        return _decode_lines(
            functools.reduce(
                DataFrame.where,
                conditions,
                raw_records.filter("raw_line NOT IN (X'', X'0D')"),
            )
        )

    def _of_file_width(self, records: DataFrame, keep_matching: bool) -> DataFrame:
        width_matches = line_width(F.col("line")) == F.col("width")
        return (
            _with_file_numbers_joined(records, "width", self.widths)
            .filter(width_matches == keep_matching)
            .drop("width")
        )


def build_layout_report(raw_lines: DataFrame) -> DataFrame:
    """Report each file's width, whether its category accepts that width, and counts of invalid lines by type."""
    lines = raw_lines.withColumn("line", decode_line("raw_line"))
    # Width is 0 for empty lines and null for malformed ones. Even a large file has few distinct widths.
    width = F.when(F.col("line") == "", 0).otherwise(line_width(F.col("line")))
    histogram = (
        lines.groupBy("source_file", width.alias("fields"))
        .agg(F.count("*").alias("n"), F.min("row_id").alias("first_row"))
        .selectExpr(
            "*",
            "min_by(fields, if(fields > 0, first_row, NULL)) OVER (PARTITION BY source_file) AS expected",
        )
    )
    report = histogram.groupBy("source_file").agg(
        F.expr("sum(n) AS n_lines"),
        F.expr("sum(if(fields = 0, n, 0)) AS n_empty"),
        F.expr("sum(if(fields IS NULL, n, 0)) AS n_broken"),
        F.expr("ifnull(max(expected), 0) AS width"),
        F.expr("sum(if(fields > 0 AND fields < expected, n, 0)) AS n_short"),
        F.expr("sum(if(fields > expected, n, 0)) AS n_wide"),
    )
    category, width = file_category(), F.col("width")
    accepted = (
        F.when(category == layouts.ESTABLISHMENTS, width.isin(*ESTABLISHMENT_WIDTHS))
        .when(category == layouts.COMPANIES, width == len(layouts.COMPANY_FIELDS))
        .when(category == layouts.PARTNERS, width == len(layouts.PARTNER_FIELDS))
        .otherwise((category != "") & (width >= 2))
    )
    return report.withColumn("accepted", accepted)


def company_records(dump: ParsedDump) -> DataFrame:
    return select_named_fields(dump.records, layouts.COMPANY_FIELDS)


def partner_records(dump: ParsedDump) -> DataFrame:
    return select_named_fields(dump.records, layouts.PARTNER_FIELDS)


def select_named_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the leading fields as named columns. Extra fields are dropped and missing ones default to ''."""
    return _select_named_fields(
        records, {name: str(position) for position, name in enumerate(fields)}
    )


def establishment_records(
    dump: ParsedDump, layout: str | None = None, holding: Sequence[Collection[str]] = ()
) -> DataFrame:
    """Parse the files that ``resolve_file_layouts`` accepts. ``holding`` prefilters as in ``records_holding``."""
    layout_by_file = resolve_file_layouts(dump, layout)
    distinct_layouts = sorted(set(layout_by_file.values())) or [()]

    def build_position_sql(name: str) -> str:
        positions = [
            fields.index(name) if name in fields else -1 for fields in distinct_layouts
        ]
        cases = "".join(
            f"WHEN {layout_id} THEN {position} "
            for layout_id, position in enumerate(positions)
            if position != positions[0]
        )
        return (
            f"CASE layout {cases}ELSE {positions[0]} END"
            if cases
            else str(positions[0])
        )

    layout_ids = {
        name: distinct_layouts.index(fields) for name, fields in layout_by_file.items()
    }
    records = _with_file_numbers_joined(
        dump.records_holding(holding), "layout", layout_ids
    )
    return _select_named_fields(
        records, {name: build_position_sql(name) for name in ESTABLISHMENT_FIELDS}
    )


def resolve_file_layouts(
    dump: ParsedDump, layout: str | None = None
) -> dict[str, tuple[str, ...]]:
    """Map each establishment file to its ordered fields. Files whose width matches no layout are logged and skipped.

    By default, a file gets the first known layout of its width. To override that for files of one width, set ``layout``
    to a known layout name or a comma-separated field list, where an empty name skips a field. Pass "detect" to give
    each file the known layout of its width that best matches its values, at the cost of an extra pass.
    """
    layout_by_width = {
        len(fields): fields for fields in reversed(ESTABLISHMENT_LAYOUTS.values())
    }
    if layout not in (None, DETECT_LAYOUT):
        override_fields = resolve_layout_fields(layout)
        layout_by_width[len(override_fields)] = override_fields
    layout_by_file = {
        name: layout_by_width[width]
        for name, width in _filter_files_by_width(dump, layout_by_width).items()
    }
    if layout == DETECT_LAYOUT:
        for name, mismatches in find_layout_mismatches(
            profile_fields(dump.records, count_distinct=False), dump.widths
        ).items():
            log.info(
                "Loading %s with the layout %s", name, choose_best_layout(mismatches)
            )
            layout_by_file[name] = ESTABLISHMENT_LAYOUTS[choose_best_layout(mismatches)]
    return {name: tuple(fields) for name, fields in layout_by_file.items()}


def resolve_layout_fields(layout: str) -> list[str]:
    """Return the fields of a layout given by name or as a comma-separated field list."""
    fields = ESTABLISHMENT_LAYOUTS.get(layout) or [
        name.strip() for name in layout.split(",")
    ]
    named_fields = list(filter(None, fields))
    if not set(named_fields) <= set(ESTABLISHMENT_FIELDS) or len(
        set(named_fields)
    ) < len(named_fields):
        valid_options = ", ".join([*ESTABLISHMENT_LAYOUTS, DETECT_LAYOUT])
        raise ValueError(
            f"A layout must be one of {valid_options}, or list establishment fields, each once; not {layout!r}."
        )
    return fields


def city_records(dump: ParsedDump) -> DataFrame:
    cities = _parse_lookup_records(dump).filter(
        F.col("source_file").contains(layouts.CITIES)
    )
    return cities.withColumnsRenamed(
        {"codigo": "cod_munic_rf", "descricao": "nome_municipio"}
    )


def code_records(dump: ParsedDump) -> DataFrame:
    return (
        _parse_lookup_records(dump)
        .filter(~F.col("source_file").contains(layouts.CITIES))
        .drop("uf")
    )


def lookup_entries(dump: ParsedDump) -> DataFrame:
    """Trim the city and code lookup entries and deduplicate them by file and code, keeping the last one read."""
    cleaned = _parse_lookup_records(dump).withColumns(
        {name: trimmed(name) for name in ("codigo", "descricao", "uf")}
    )
    entries = keep_last_per_key(cleaned, ["source_file", "codigo"]).drop("row_id")
    return entries.withColumn("descricao_norm", folded("descricao"))


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each ``record``. Lines with a null ``record`` are complete records and pass through."""
    record_bytes = F.array_join(
        collect_ordered_list(F.col("raw_line").cast("string")), "\n"
    ).cast("binary")
    grouped = lines.groupBy(
        F.expr("ifnull(record, row_id)"), "source_file", F.expr("ifnull(whole, true)")
    )
    return grouped.agg(F.count("*"), record_bytes).toDF(
        *_LINEAGE_COLUMNS, "whole", "n_lines", "raw_line"
    )


def _decode_lines(df: DataFrame) -> DataFrame:
    return df.select(*_LINEAGE_COLUMNS, decode_line("raw_line").alias("line"))


def _filter_files_by_width(
    dump: ParsedDump, allowed_widths: Collection[int]
) -> dict[str, int]:
    """Return the width of each file with an allowed width, and log a warning for every other file."""
    for name, width in dump.widths.items():
        if width not in allowed_widths:
            log.warning("Rejected %s: its first record has %d fields", name, width)
    return {
        name: width for name, width in dump.widths.items() if width in allowed_widths
    }


def _with_file_numbers_joined(
    records: DataFrame, column: str, value_by_file: Mapping[str, int]
) -> DataFrame:
    """Inner-join a per-file integer as ``column``. The lookup has one row per file, so it is safe to broadcast."""
    lookup = pa.table(
        {
            "source_file": pa.array(value_by_file.keys(), pa.string()),
            column: pa.array(value_by_file.values(), "i4"),
        }
    )
    return records.join(
        F.broadcast(records.sparkSession.createDataFrame(lookup)), "source_file"
    )


def _parse_lookup_records(dump: ParsedDump) -> DataFrame:
    """Parse ``codigo`` and ``descricao`` from files with at least two fields, and ``uf`` from city files that have it."""
    records = _with_file_numbers_joined(
        dump.records,
        "width",
        _filter_files_by_width(dump, set(dump.widths.values()) - {1}),
    )
    uf_position = f"if(width >= 3 AND contains(source_file, '{layouts.CITIES}'), 2, -1)"
    return _select_named_fields(
        records, {"codigo": "0", "descricao": "1", "uf": uf_position}
    )


def _select_named_fields(records: DataFrame, positions: dict[str, str]) -> DataFrame:
    """Select fields as named columns, given a SQL expression for the position of each."""
    field_exprs = [
        f"ifnull(get(fields, {position}), '') AS {name}"
        for name, position in positions.items()
    ]
    return with_computed_once(
        records, "fields", split_fields(F.col("line"))
    ).selectExpr(*_LINEAGE_COLUMNS, *field_exprs)
