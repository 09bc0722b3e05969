"""Expressions for seven-digit CNAE activity codes and for segments defined by lists of them."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName, built_once
from firmatlas.functions.text import matches_fully, or_empty

# The activity codes that make up the technology segment.
TECHNOLOGY_CNAE_CODES = (
    "6201501 6201502 6202300 6203100 6204000 6209100 6311900 6319400 6190601 6190602 "
    "2621300 2622100 4651601 4651602 4751201 8599603 9511800 1830003 7733100"
)

CNAE_CODE_PATTERN = "[0-9]{7}"
PRIMARY_CNAE_COLUMN = "cnae_fiscal_principal"
SECONDARY_CNAE_COLUMN = "cnaes_secundarios"

Codes = str | Iterable[str]


def parse_codes(raw_codes: Codes) -> list[str]:
    """Parse user-supplied codes, with or without punctuation, separated by commas or whitespace."""
    text = raw_codes if isinstance(raw_codes, str) else " ".join(raw_codes)
    codes = sorted(
        set(re.findall(rf"\b{CNAE_CODE_PATTERN}\b", re.sub(r"[^0-9,\s]", "", text)))
    )
    if not codes:
        raise ValueError(f"No valid seven-digit activity code in {text!r}.")
    return codes


def extract_secondary_codes(column: ColumnOrName = SECONDARY_CNAE_COLUMN) -> Column:
    """Extract all seven-digit sequences from left to right, regardless of delimiters or surrounding text."""
    return F.regexp_extract_all(or_empty(column), F.lit(CNAE_CODE_PATTERN), 0)


def declared_codes(
    primary: str = PRIMARY_CNAE_COLUMN, secondary: ColumnOrName = SECONDARY_CNAE_COLUMN
) -> Column:
    """Return an establishment's well-formed activity codes, deduplicated and sorted in ascending order."""
    combined_codes = F.concat_ws(
        ",",
        F.when(matches_fully(primary, CNAE_CODE_PATTERN), F.col(primary)),
        secondary,
    )
    return F.sort_array(F.array_distinct(extract_secondary_codes(combined_codes)))


def _match_codes(
    codes: Codes, primary: ColumnOrName, secondary: ColumnOrName
) -> tuple[Column, Column]:
    segment_codes = code_array(codes)
    return F.array_contains(segment_codes, or_empty(primary)), F.arrays_overlap(
        extract_secondary_codes(secondary), segment_codes
    )


def code_array(codes: Codes) -> Column:
    return F.split(F.lit(",".join(parse_codes(codes))), ",")


@built_once
def in_segment(
    codes: Codes,
    primary: ColumnOrName = PRIMARY_CNAE_COLUMN,
    secondary: ColumnOrName = SECONDARY_CNAE_COLUMN,
) -> Column:
    primary_match, secondary_match = _match_codes(codes, primary, secondary)
    return primary_match | secondary_match


@built_once
def match_tag(
    codes: Codes,
    primary: ColumnOrName = PRIMARY_CNAE_COLUMN,
    secondary: ColumnOrName = SECONDARY_CNAE_COLUMN,
) -> Column:
    """Return which activity matches the segment: 'ambos' (both), 'principal' or 'secundario'; null if none does."""
    primary_match, secondary_match = _match_codes(codes, primary, secondary)
    return (
        F.when(primary_match & secondary_match, "ambos")
        .when(primary_match, "principal")
        .when(secondary_match, "secundario")
    )
