"""String expressions. The registry doesn't distinguish null from '', so only ``or_null`` returns null."""

import functools
import json
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName, built_once

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Reserved HTML characters and their entities. The ampersand must be replaced first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


@built_once
def or_empty(value: ColumnOrName) -> Column:
    return F.ifnull(value, F.lit(""))


def or_null(value: ColumnOrName) -> Column:
    """Convert '' to null, for expressions that skip nulls."""
    return F.nullif(value, F.lit(""))


@built_once
def trimmed(value: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` strips only spaces."""
    return F.btrim(or_empty(value), F.lit(WHITESPACE))


@built_once
def digits(value: ColumnOrName) -> Column:
    return F.regexp_replace(or_empty(value), "[^0-9]+", "")


def matches_fully(value: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return F.regexp_like(or_empty(value), F.lit(rf"\A(?:{pattern})\z"))


@built_once
def zero_padded(value: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer value."""
    text = or_empty(value)
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def upper(value: ColumnOrName) -> Column:
    """Convert to uppercase. 'i' is replaced first because some locales map it to a dotted capital I."""
    return F.upper(F.replace(or_empty(value), F.lit("i"), F.lit("I")))


def lower(value: ColumnOrName) -> Column:
    """Convert to lowercase. 'I' is replaced first because some locales map it to a dotless i."""
    return F.lower(F.replace(or_empty(value), F.lit("I"), F.lit("i")))


def first_non_empty(*values: ColumnOrName, default: str = "") -> Column:
    return F.coalesce(*map(or_null, values), F.lit(default))


def lookup_label(code: Column, labels: Mapping[str, str], default: str = "") -> Column:
    """Map a code to its label using a small, static lookup table."""
    return F.ifnull(F.try_element_at(_string_map_literal(labels), code), F.lit(default))


def html_escaped(value: ColumnOrName) -> Column:
    text = or_empty(value)
    for char, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


@built_once
def folded(value: ColumnOrName) -> Column:
    """Normalize a name for comparison: NFKD, ASCII only, single spaces, trimmed, uppercase.

    Spark has no Unicode normalization, but once the non-ASCII parts are dropped, decomposition reduces to a
    per-character replacement. Nearly all strings take the fast path, a single pass with the Latin-1 table. The
    rest fall back to the full table, in which some characters expand to several ('½', '™').
    """
    latin1_map, single_char_map, multi_char_map = _build_folding_tables()
    text = or_empty(value)
    fast_path = _translate_chars(text, latin1_map)
    is_fully_folded = (F.octet_length(fast_path) == F.length(fast_path)) & (
        F.instr(fast_path, "  ") == 0
    )

    expansion_lookup = F.lit(
        "".join(f"|{char}{replacement}" for char, replacement in multi_char_map.items())
    )

    def expand_token(token: Column) -> Column:
        """Return an ASCII run unchanged; replace any other character with its expansion, or '' if it has none."""
        expansion = F.substring_index(
            F.call_function("substring_index", expansion_lookup, token, F.lit(-1)),
            "|",
            1,
        )
        return F.when(F.ascii(token) < 128, token).otherwise(expansion)

    tokens = F.regexp_extract_all(
        _translate_chars(text, single_char_map), F.lit(r"(?s)[\x00-\x7F]+|."), 0
    )
    slow_path = F.regexp_replace(
        F.array_join(F.transform(tokens, expand_token), ""), "  +", " "
    )
    return F.trim(F.when(is_fully_folded, fast_path).otherwise(slow_path))


def fold_text(text: str) -> str:
    """Driver-side equivalent of ``folded``, for job arguments."""
    return " ".join(_to_ascii_upper(text).split())


def _to_ascii_upper(text: str) -> str:
    return (
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().upper()
    )


def _translate_chars(text: Column, replacements: Mapping[str, str]) -> Column:
    return F.translate(text, "".join(replacements), "".join(replacements.values()))


def _string_map_literal(entries: Mapping[str, str]) -> Column:
    return F.from_json(
        F.lit(json.dumps(dict(entries), ensure_ascii=False)), "map<string,string>"
    )


@functools.cache
def _build_folding_tables() -> tuple[dict[str, str], ...]:
    """Build three ASCII folding tables: Latin-1 one-to-one, all one-to-one, and one-to-many mappings."""
    single_char_map = dict.fromkeys("\t\n\x0b\x0c\r", " ")
    multi_char_map = {}
    # No character beyond the first two Unicode planes decomposes into ASCII.
    for char in map(chr, range(0x20000)):
        replacement = _to_ascii_upper(char)
        if replacement and replacement != char:
            (single_char_map if len(replacement) == 1 else multi_char_map)[
                char
            ] = replacement
    return (
        {
            char: replacement
            for char, replacement in single_char_map.items()
            if char <= "\xff"
        },
        single_char_map,
        multi_char_map,
    )
