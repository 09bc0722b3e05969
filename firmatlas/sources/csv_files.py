"""Parallel reader for UTF-8 CSV files with a header, whose quoted fields may contain line breaks.

Spark reads such a file in one task, since a split cannot tell whether it starts inside quotes. But each line applies
one of only four transitions (its ``effect``) to that parser state, and transitions compose. A first pass therefore
computes the transition of each block of lines, which gives every block's initial state and then the line range of each
multiline record. The second pass parses all other lines in the task that reads them. No text is materialized, and only
the lines of multiline records are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.operators.columns import with_computed_once
from firmatlas.operators.grouping import collect_ordered_list
from firmatlas.operators.joins import split_by_marked_keys
from firmatlas.scratch import materialize_and_aggregate, materialize_and_check_any
from firmatlas.sources.dump_files import DumpScan
from firmatlas.sources.read_order import (
    LINE_BITS,
    ListedFile,
    list_files,
    row_index_in_task,
    with_fixed_splits,
)

BLOCK_BITS = 16
_CSV_OPTIONS = {"escape": '"', "encoding": "UTF-8"}
_PEEK_BYTES = 1 << 16
# As in other CSV readers, a quote opens a quoted field only at the start of the field.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'

# The parser state is 1 inside quotes. Bit s of a transition is the next state when the current state is s.
_ENDS_OUTSIDE, _FLIPS, _CHANGES_NOTHING, _ENDS_IN_QUOTES = range(4)
# A mark is 4 * the line's offset in its block + its transition. Only the first of a run of _ENDS_OUTSIDE marks matters.
_SIGNIFICANT_MARKS_SQL = f"""array_compact(zip_with(
    marks, array_prepend(marks, 3), (mark, previous) -> if((mark | previous) & 3 = {_ENDS_OUTSIDE}, NULL, mark)))"""


def read_csv(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a file, or a folder of files with the same header, as string columns. The files must not change while in use.

    Empty and missing fields are null; extra fields and empty lines are dropped. A file that ends inside quotes is
    rejected, since one stray quote may have merged all later rows into one field. If ``numbered`` is set and there is no
    ``row_id``, one is added in read order; its low 32 bits are the line number at which the record starts.
    """
    csv_df = spark.read.csv(path, header=True, multiLine=True, **_CSV_OPTIONS)
    numbered = numbered and "row_id" not in csv_df.columns
    input_files = list_files(spark, path)
    if not input_files or not csv_df.columns:
        return (
            csv_df.withColumn("row_id", F.lit(0).cast("bigint")) if numbered else csv_df
        )
    text_df = spark.read.text(
        path, lineSep=_detect_line_separator(spark, input_files[0])
    )
    # Partition columns come last in both readers.
    partition_aliases = {
        f"folder_{index}": name for index, name in enumerate(text_df.columns[1:])
    }
    lines = text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        row_index_in_task().alias("place"),
        F.col("value").alias("line"),
        *(text_df[name].alias(alias) for alias, name in partition_aliases.items()),
    )
    scan = DumpScan(
        with_fixed_splits(lines),
        {file.uri: number for number, file in enumerate(input_files)},
    )
    schema = ", ".join(
        f"c{index} string"
        for index in range(len(csv_df.columns) - len(partition_aliases))
    )
    record = F.expr(
        r"if(endswith(line, '\r'), substr(line, 1, length(line) - 1), line)"
    )
    parsed_df = with_computed_once(
        _assemble_records(scan, list(partition_aliases)),
        "fields",
        F.from_csv(record, F.lit(schema), _CSV_OPTIONS),
    )
    id_columns = ["row_id"] if numbered else []
    return parsed_df.select("fields.*", *partition_aliases, *id_columns).toDF(
        *csv_df.columns, *id_columns
    )


def _detect_line_separator(spark: SparkSession, file: ListedFile) -> str:
    head = files.read_first_bytes(spark, file.path, _PEEK_BYTES)
    return "\r" if b"\r" in head and b"\n" not in head and b"\0" not in head else "\n"


def _assemble_records(scan: DumpScan, partition_columns: list[str]) -> DataFrame:
    """Return each non-header record as a single ``line``, with the ``row_id`` of its first physical line."""
    is_non_empty = ~F.col("line").isin("", "\r")
    opens_quotes = F.expr("exists(marks, mark -> mark & 1 = 1)")
    summaries, has_open_quotes = materialize_and_check_any(
        _summarize_blocks(scan.lines, is_non_empty), opens_quotes
    )
    add_row_ids = scan.numbering(summaries)
    blocks = add_row_ids(summaries)
    records = add_row_ids(scan.lines)
    if has_open_quotes:
        single_line_records, fragments = split_by_marked_keys(
            records, _find_multiline_record_lines(blocks), ["row_id"]
        )
        by_record = fragments.groupBy(
            "source_file",
            *partition_columns,
            F.ifnull("record", "row_id").alias("first"),
        )
        merged_records = by_record.agg(
            F.array_join(collect_ordered_list(F.col("line")), "\n").alias("line")
        )
        records = single_line_records.unionByName(
            merged_records.withColumnRenamed("first", "row_id")
        )
    # Safe to broadcast: one ID per file is less than Spark already holds to schedule the scan.
    headers = (
        blocks.groupBy("source_file")
        .agg(F.expr("min(row_id + first_filled) AS row_id"))
        .select("row_id")
    )
    return records.filter(is_non_empty).join(
        F.broadcast(headers), "row_id", "left_anti"
    )


def _summarize_blocks(lines: DataFrame, is_non_empty: Column) -> DataFrame:
    line = F.col("line")
    state_from_outside, state_from_inside = (
        text.rlike(_ENDS_IN_QUOTES_PATTERN).cast("int")
        for text in (line, F.concat(F.lit('"'), line))
    )
    offset = F.expr(f"int(place & {(1 << BLOCK_BITS) - 1})")
    mark = F.when(
        line.contains('"'), 4 * offset + state_from_outside + 2 * state_from_inside
    )
    summaries = lines.groupBy(
        "source_file", "split", F.expr(f"place & {-1 << BLOCK_BITS} AS origin")
    ).agg(
        F.count("*").alias("n_lines"),
        F.min("place").alias("first"),
        F.min(F.when(is_non_empty, offset)).alias("first_filled"),
        F.sort_array(F.collect_list(mark)).alias("marks"),
    )
    return summaries.withColumnRenamed("origin", "place").withColumn(
        "marks", F.expr(_SIGNIFICANT_MARKS_SQL)
    )


def _find_multiline_record_lines(blocks: DataFrame) -> DataFrame:
    """Return the ``row_id`` of every line of a multiline record, with the ID of its first line as ``record``."""
    end_state_exprs = [
        f"aggregate(marks, {state}, (state, mark) -> shiftright(mark, state) & 1)"
        for state in (0, 1)
    ]
    block_transitions = blocks.filter("size(marks) > 0").selectExpr(
        "*",
        "row_id + marks[0] DIV 4 AS at",
        f"{end_state_exprs[0]} + 2 * {end_state_exprs[1]} AS effect",
        "row_id + get(filter(marks, mark -> mark & 2 = 0), 0) DIV 4 AS closing",
    )
    # Keep window partitions small: the per-file window sees only a few numbers per block, and marks are windowed per block.
    file_transitions = block_transitions.selectExpr(
        "source_file",
        "at",
        "effect",
        "closing",
        "0 AS state",
        "bigint(NULL) AS next_closing",
    )
    block_states = _propagate_parser_state(file_transitions, "source_file").select(
        "at", "state", "next_closing"
    )
    marks = (
        block_transitions.join(block_states, "at")
        .selectExpr(
            "source_file",
            "row_id",
            "at AS block",
            "state",
            "next_closing",
            "explode(marks) AS mark",
        )
        .selectExpr(
            "*",
            "row_id + mark DIV 4 AS at",
            "mark & 3 AS effect",
            "if(mark & 2 = 0, at, NULL) AS closing",
        )
    )
    record_lines = (
        _propagate_parser_state(marks, "block")
        .filter("state = 0 AND effect & 1 = 1")
        .selectExpr(
            "explode_outer(sequence(at, next_closing)) AS row_id",
            "at AS record",
            "source_file",
        )
    )
    first_unclosed_expr = F.expr(
        f"min(if(row_id IS NULL, struct(source_file, record % {1 << LINE_BITS}), NULL))"
    )
    record_lines, unclosed_record = materialize_and_aggregate(
        record_lines, first_unclosed_expr
    )
    if unclosed_record:
        raise ValueError(
            "A quote in {} is never closed. Its record begins in line {}.".format(
                *unclosed_record
            )
        )
    return record_lines.drop("source_file")


def _propagate_parser_state(transitions: DataFrame, partition_key: str) -> DataFrame:
    """Given the ``state`` before a group of transitions and the ``next_closing`` line after it, compute both for each row."""
    window = Window.partitionBy(partition_key).orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    reset_state = F.expr(
        f"if(effect IN ({_ENDS_OUTSIDE}, {_ENDS_IN_QUOTES}), (effect & 1) - n_flips, NULL)"
    )
    last_reset_state = F.ifnull(
        F.last(reset_state, ignorenulls=True).over(preceding_window), "state"
    )
    next_closing = F.ifnull(
        F.expr("lead(closing) IGNORE NULLS").over(window), "next_closing"
    )
    with_flip_counts = transitions.withColumn(
        "n_flips", F.count_if(F.col("effect") == _FLIPS).over(preceding_window)
    )
    return with_flip_counts.withColumns(
        {
            "state": (last_reset_state + F.col("n_flips")) % 2,
            "next_closing": next_closing,
        }
    )
