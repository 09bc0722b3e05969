"""Detect dump file lines that are not complete records, using a compact summary of each block of lines.

Such a line is either malformed or part of a multiline record with line breaks inside quoted fields. At each line feed,
a sequential parser is either outside or inside a quoted field. Starting at the first unconsumed line, it takes the
shortest well-formed run of lines; if there is none, it skips that line. Only three properties of a line affect this:

* Opening: parsed from outside a quoted field, it ends inside one.
* Closing: parsed from inside a quoted field, it completes the record.
* Boundary: parsed from inside, it completes or invalidates the record. Opening and closing lines are always boundaries.

Scanning the boundary lines in order, each unconsumed opening line therefore pairs with the next one if that is closing.
A whole block can only set, flip or preserve the parser state, so each block's initial state can be derived from the
other blocks' summaries. No file has to pass through a single task, and a record may span any number of lines.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmatlas.functions.delimited import decode_line, is_well_formed
from firmatlas.operators.columns import with_computed_once

BLOCK_BITS = 16
_BLOCK_KEY_COLUMNS = ["source_file", "first"]

# A boundary line's mark is 4 * its offset in the block, plus its type flags: 2 if it is opening, 1 if it is closing.
_LINE_TYPES_SQL = "array_join(transform(marks, mark -> string(mark & 3)), '')"
_PAIR_REPLACEMENT_SQL = "'[23][13]', '<>'"
# Only the first mark, opening marks and the marks immediately after those can affect the result.
_SIGNIFICANT_MARKS_SQL = """array_compact(zip_with(
    marks, array_prepend(marks, 2), (mark, previous) -> if((mark | previous) & 2 > 0, mark, NULL)))"""


def summarise_blocks(lines: DataFrame, rejoin: bool) -> DataFrame:
    """Aggregate a ``DumpScan``'s lines into one row per block, starting at ``place``. Lines are identified by offset.

    Each row has ``n_lines``, the ``first`` and ``last`` offsets, the first well-formed line as ``head``, the offsets of
    ``broken`` lines and, if ``rejoin`` is set, the ``marks`` of boundary lines. No other text is shuffled.
    """
    line, quote = F.col("line"), F.lit('"')
    is_opening = is_well_formed(F.concat(line, quote))
    is_closing = is_well_formed(F.concat(quote, line))
    is_boundary = (
        F.lit(rejoin)
        & line.contains(quote)
        & ~is_well_formed(F.concat(quote, line, quote))
    )
    line_type = F.when(F.col("well_formed"), 0).otherwise(
        2 * is_opening.cast("int") + is_closing.cast("int")
    )
    decoded = with_computed_once(lines, "line", decode_line("raw_line"))
    classified = with_computed_once(
        decoded, "well_formed", is_well_formed(line)
    ).withColumns(
        {
            "place": F.expr(f"place & {-1 << BLOCK_BITS}"),
            "at": F.expr(f"int(place & {(1 << BLOCK_BITS) - 1})"),
            "kind": F.when(is_boundary, line_type),
        }
    )
    summaries = classified.groupBy("source_file", "split", "place").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("min(at) AS first"),
        F.expr("max(at) AS last"),
        F.expr("min(if(well_formed, at, NULL)) AS head_at"),
        F.expr("min_by(line, if(well_formed, at, NULL)) AS head"),
        F.expr("collect_list(if(well_formed OR line = '', NULL, at)) AS broken"),
        F.expr("sort_array(collect_list(4 * at + kind)) AS marks"),
    )
    return summaries.withColumn("marks", F.expr(_SIGNIFICANT_MARKS_SQL))


def find_irregular_lines(summaries: DataFrame) -> DataFrame:
    """Return the file and ``row_id`` of each malformed or multiline-record line, given block summaries with row IDs.

    For lines of a multiline record, ``record`` is the ``row_id`` of its first line and ``whole`` is true; a malformed
    line is its own ``record``. If row IDs have gaps, the result may include IDs that match no line.
    """
    blocks = summaries.withColumns(
        {
            "first": F.expr("row_id + first"),
            "last": F.expr("row_id + last"),
            "kinds": F.expr(_LINE_TYPES_SQL),
        }
    )
    # Pad the block's own boundary lines with the nearest ones before and after the block.
    pair_markers_sql = f"regexp_replace(if(starts_inside, '2', '0') || kinds || if(closed_later, '1', '0'), {_PAIR_REPLACEMENT_SQL})"
    boundary_ids_sql = "concat(array(earlier_decider), transform(marks, mark -> row_id + mark DIV 4), array(last))"
    spans_sql = """filter(
        zip_with(zip_with(deciders, slice(deciders, 2, size(deciders)), (low, high) -> struct(low, high)), signs,
            (span, sign) -> if(sign = '<', span, NULL)),
        span -> span IS NOT NULL)"""
    record_lines_sql = f"""flatten(transform({spans_sql}, span -> transform(
        sequence(greatest(span.low, first), span.high), id -> struct(id AS row_id, span.low AS record, true AS whole))))"""
    malformed_lines_sql = """transform(
        array_except(transform(broken, at -> row_id + at), in_records.row_id),
        id -> struct(id AS row_id, id AS record, false AS whole))"""
    return (
        blocks.join(_compute_block_context(blocks), _BLOCK_KEY_COLUMNS)
        .filter("starts_inside OR size(broken) > 0")
        .withColumns(
            {
                "signs": F.expr(f"split({pair_markers_sql}, '')"),
                "deciders": F.expr(boundary_ids_sql),
            }
        )
        .transform(with_computed_once, "in_records", F.expr(record_lines_sql))
        .selectExpr(
            "source_file", f"inline_outer(concat(in_records, {malformed_lines_sql}))"
        )
        .filter("row_id IS NOT NULL")
    )


def _compute_block_context(blocks: DataFrame) -> DataFrame:
    """Compute each block's initial parser state and adjacent boundary lines, shuffling only a few numbers per block."""
    end_state_from_outside, end_state_from_inside = (
        f"int(regexp_replace('{start}' || kinds, {_PAIR_REPLACEMENT_SQL}) RLIKE '[23]$')"
        for start in "02"
    )
    transitions = blocks.selectExpr(
        *_BLOCK_KEY_COLUMNS,
        f"if({end_state_from_outside} = {end_state_from_inside}, {end_state_from_outside}, NULL) AS sets",
        f"int({end_state_from_outside} > {end_state_from_inside}) AS flips",
        "row_id + try_element_at(marks, -1) DIV 4 AS last_decider",
        "get(marks, 0) & 1 = 1 AS first_closes",
    )
    file_window = Window.partitionBy("source_file").orderBy("first")
    cumulative_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    base_state = F.ifnull(
        F.last(F.expr("sets - n_flips"), ignorenulls=True).over(cumulative_window),
        F.lit(0),
    )
    return (
        transitions.withColumn("n_flips", F.sum("flips").over(cumulative_window))
        .withColumn("inside", (base_state + F.col("n_flips")) % 2 == 1)
        .select(
            *_BLOCK_KEY_COLUMNS,
            F.lag("inside", default=False).over(file_window).alias("starts_inside"),
            _nearest_non_null("lag", "last_decider", file_window).alias(
                "earlier_decider"
            ),
            _nearest_non_null("lead", "first_closes", file_window).alias(
                "closed_later"
            ),
        )
    )


def _nearest_non_null(window_function: str, column: str, window: WindowSpec) -> Column:
    return F.expr(f"{window_function}({column}) IGNORE NULLS").over(window)
