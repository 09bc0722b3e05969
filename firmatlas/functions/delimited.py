"""Parsing of dump file lines: Latin-1, ';'-delimited, optionally double-quoted, with inner quotes doubled.

Spark's CSV reader silently repairs or mis-splits lines with stray quotes and doesn't report a line's field count.
These expressions detect malformed lines and count fields one line at a time, so files remain splittable.
"""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName

_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^";]*+))'

# This code point is outside the Latin-1 range, so it cannot occur in a field.
_FIELD_SEPARATOR = "␟"


def decode_line(raw_line: ColumnOrName) -> Column:
    """Decode the bytes as Latin-1, stripping at most one trailing carriage return."""
    n_bytes = F.octet_length(raw_line) - F.endswith(raw_line, F.lit(b"\r")).cast("int")
    return F.decode(F.substring(raw_line, 1, n_bytes), "ISO-8859-1")


def may_contain(raw_line: ColumnOrName, values: Iterable[str]) -> Column:
    """Prefilter raw lines with a byte search, which is much cheaper than splitting them.

    Always true if a field equals one of the values, but false positives are possible.
    """
    encoded_values = (
        F.lit(value.replace('"', '""').encode("latin-1", "replace")) for value in values
    )
    return functools.reduce(
        operator.or_,
        (F.contains(raw_line, value) for value in encoded_values),
        F.lit(False),
    )


def is_well_formed(line: Column) -> Column:
    """Return whether the line is non-empty and every field either has no quotes or is fully quoted."""
    return F.when(
        line.contains('"'), line.rlike(rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z")
    ).otherwise(line != "")


def extract_first_field(line: Column) -> Column:
    """Return the first field that ``split_fields`` would produce, without splitting the rest of the line."""
    unquoted_field = F.replace(
        F.regexp_extract(line, rf"\A{_FIELD_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    return F.when(line.startswith('"'), unquoted_field).otherwise(
        F.substring_index(line, ";", 1)
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields."""
    delimited_line = F.regexp_replace(
        F.concat(F.lit(";"), line), f";{_FIELD_PATTERN}", f"{_FIELD_SEPARATOR}$1$2"
    )
    unescaped_line = F.replace(
        F.substr(delimited_line, F.lit(2)), F.lit('""'), F.lit('"')
    )
    return F.when(
        line.contains('"'), F.split(unescaped_line, _FIELD_SEPARATOR)
    ).otherwise(F.split(line, ";"))


def line_width(line: Column) -> Column:
    """Return the number of fields; null if the line is malformed."""
    delimiters = F.regexp_replace(line, r'"[^"]*+"|[^";]++', "")
    return F.when(is_well_formed(line), F.octet_length(delimiters) + 1)
