"""Fuzzy matching of different spellings of the same address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.addresses import STREET_TYPES
from firmatlas.functions.geo import coordinate, on_the_map
from firmatlas.functions.text import (
    digits,
    first_non_empty,
    fold_text,
    folded,
    lookup_label,
    or_null,
)
from firmatlas.operators.joins import join_to_one_balanced, materialize_if_large
from firmatlas.operators.ranking import keep_first_per_key

# Common abbreviations of street types and of the titles in street names.
STREET_TYPE_ABBREVIATIONS = {
    "R": "RUA",
    "AV": "AVENIDA",
    "AL": "ALAMEDA",
    "TV": "TRAVESSA",
    "ROD": "RODOVIA",
    "PCA": "PRACA",
}
TITLE_ABBREVIATIONS = {
    "DOUTORA?|DRA": "DR",
    "PROFESSORA?|PROFA": "PROF",
    "SANTA": "STA",
    "SANTO": "STO",
    "CORONEL": "CEL",
}

# Cache entries that share a match key must lie within this many degrees (about 200 m), or the key is discarded.
COORDINATE_TOLERANCE = 0.002

# Allow one edit (Levenshtein distance) per this many characters of a street name.
LETTERS_PER_TYPO = 6

# Match rules in priority order, each with the address components that must be non-null and equal.
MATCH_RULES = {
    "same_text": ["letters"],
    "postal_code": ["cep", "street", "house"],
    "town": ["town", "kind", "street", "numbered_house"],
    "misspelt_street": ["cep", "numbered_house", "initial", "marks"],
}

# Patterns for normalised text with comma-separated components. Only an unabbreviated street type may precede the name
# without a space, and a number before "DE" is a date in the street name. Names may contain other numbers too, so the
# house number is the one after the first comma or, failing that, the last one before it.
_FULL_STREET_TYPES = sorted(
    {*map(fold_text, STREET_TYPES), "VIADUTO"} - {*STREET_TYPE_ABBREVIATIONS, "VIA"}
)
_STREET_TYPE_PATTERN = (
    rf"{'|'.join(_FULL_STREET_TYPES)}|(?:VIA|{'|'.join(STREET_TYPE_ABBREVIATIONS)})\b"
)
_NUMBER_PATTERN = r"[0-9]++(?:-?[A-Z]\b)?+(?!/| DE\b| ?ANDAR\b)|S/?N\b"
_NUMBER_PREFIX_PATTERN = r"(?:N[O.]*+ *+)*+"
_HOUSE_NUMBER_PATTERN = rf"{_NUMBER_PREFIX_PATTERN}({_NUMBER_PATTERN})(?!(?:[^,]*+,)?[ ,]*+{_NUMBER_PREFIX_PATTERN}(?:{_NUMBER_PATTERN}))"
_STREET_LINE_PATTERN = rf"\A[ ,]*+({_STREET_TYPE_PATTERN})?+[ .]*+([^,]+?)(?: *+,[ ,]*+{_NUMBER_PREFIX_PATTERN}({_NUMBER_PATTERN})| ++{_HOUSE_NUMBER_PATTERN})"
# Numbers, Roman numerals and single letters distinguish similar street names, so they never count as typos. Matches the rest.
_NON_DESIGNATOR_PATTERN = r"\b(?![IVXLC]+\b|[A-Z]\b)[A-Z]+\b|\W"
_TOWN_PATTERN = r",[^,0-9]+(?:/[A-Z]{2}\b|\([A-Z]{2}\))"
_POSTAL_CODE_PATTERN = r"CEP:? ?[0-9]{2}\.?[0-9]{3}[- ]?[0-9]{3}"


def match_addresses(addresses: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Match new addresses (``query``, ``city``, ``uf``) to geocoded cache entries for the same place.

    Both sides are reduced to a few join keys per row, and the cache is deduplicated by key, so an address joins to
    at most one entry per rule and an office building causes no fan-out. Floors and rooms are ignored. A match is
    rejected if the cached coordinates disagree or the postal codes conflict.
    """
    points = cache_entries.withColumns(
        {"north": coordinate("latitude"), "east": coordinate("longitude")}
    )
    points = points.filter(on_the_map("north", "east")).filter(
        "north != 0 OR east != 0"
    )
    cache_by_key = (
        _explode_match_keys(_parse_addresses(points, F.lit("")))
        .groupBy("key")
        .agg(
            F.expr(
                "min(struct(query AS matched_query, latitude, longitude, street)) AS entry"
            ),
            F.expr(
                "greatest(max(north) - min(north), max(east) - min(east)) AS spread"
            ),
            F.expr("array(min(cep), max(cep)) AS ceps"),
        )
        .filter(F.col("spread") <= COORDINATE_TOLERANCE)
    )
    query_keys = _explode_match_keys(
        _parse_addresses(addresses, folded(F.concat(or_null("city"), "uf")))
    )
    valid_matches = (
        join_to_one_balanced(
            materialize_if_large(query_keys), cache_by_key, ["key"], ["query"], "inner"
        )
        .filter("array_contains(ceps, cep) IS NOT FALSE")
        .filter(
            f"(levenshtein(street, entry.street) <= length(street) / {LETTERS_PER_TYPO}) IS NOT FALSE"
        )
    )
    return (
        keep_first_per_key(valid_matches, ["query"], ["rank"])
        .select("query", "entry.*", "matched_by")
        .drop("street")
    )


def _parse_addresses(addresses: DataFrame, fallback_town: Column) -> DataFrame:
    """Parse each ``query`` into address components. Missing components are null."""
    line = F.regexp_replace(
        F.regexp_replace("text", _POSTAL_CODE_PATTERN, ""), " -(?= |$)", ","
    )
    street_type, street, *numbers = (
        F.regexp_extract("line", _STREET_LINE_PATTERN, group) for group in (1, 2, 3, 4)
    )
    house_number = F.concat(*numbers)
    for title, abbreviation in {**TITLE_ABBREVIATIONS, "D[AEO]S?": ""}.items():
        street = F.regexp_replace(street, rf"\b(?:{title})\b", abbreviation)
    kilometre = F.regexp_extract("line", r"\bKM ?[0-9]+", 0)
    # Keep a separator between adjacent numbers so that stripping punctuation does not merge them.
    delimited_text = F.regexp_replace("text", "(?<=[0-9])[^A-Z0-9]+(?=[0-9])", "_")
    components = {
        "letters": _strip_non_word_chars(delimited_text),
        "cep": or_null(digits(F.regexp_extract("text", _POSTAL_CODE_PATTERN, 0))),
        "town": _strip_non_word_chars(
            first_non_empty(F.regexp_extract("line", _TOWN_PATTERN, 0), fallback_town)
        ),
        "kind": first_non_empty(
            lookup_label(street_type, STREET_TYPE_ABBREVIATIONS), street_type
        ),
        "street": _strip_non_word_chars(street),
        "marks": F.regexp_replace(street, _NON_DESIGNATOR_PATTERN, ""),
        "house": _strip_non_word_chars(
            F.concat(or_null(F.regexp_replace(house_number, "^0+(?=.)", "")), kilometre)
        ),
    }
    return (
        addresses.withColumn("text", folded(F.regexp_replace("query", "[–—]", "-")))
        .withColumn("line", line)
        .withColumns(components)
        .withColumns(
            {
                "numbered_house": F.nullif("house", F.lit("SN")),
                "initial": F.substring("street", 1, 1),
            }
        )
    )


def _explode_match_keys(parsed_addresses: DataFrame) -> DataFrame:
    """Return one row per address and rule whose components are all present, with the rule's ``rank`` and join ``key``."""
    key_structs = []
    for rank, (rule, required_columns) in enumerate(MATCH_RULES.items()):
        key_sql = " || '|' || ".join([*required_columns, f"'{rank}'"])
        key_structs.append(
            f"struct({rank} AS rank, '{rule}' AS matched_by, {key_sql} AS key)"
        )
    return parsed_addresses.selectExpr(
        "*", f"inline(array({', '.join(key_structs)}))"
    ).filter(F.isnotnull("key"))


def _strip_non_word_chars(text: Column) -> Column:
    return or_null(F.regexp_replace(text, r"\W+", ""))
