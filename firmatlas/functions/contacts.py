"""Expressions for extracting and normalizing email addresses and phone numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName, built_once
from firmatlas.functions.text import digits

COUNTRY_CODE = "55"

# Keywords that identify contact columns by name, and the registry's own phone columns.
EMAIL_KEYWORDS = ("email",)
PHONE_KEYWORDS = ("fone", "tel", "phone")
PARTNER_KEYWORDS = ("socio", "sócio")
NORMALISED_PHONE_COLUMNS = ("telefone_1_full", "telefone_2_full", "telefones_norm")
RAW_PHONE_COLUMNS = (("ddd_1", "telefone_1"), ("ddd_2", "telefone_2"))

# Matches one value in a cell delimited by semicolons, commas or slashes, excluding surrounding whitespace.
_CELL_VALUE_PATTERN = r"(?U)[^;,/\s](?:[^;,/]*[^;,/\s])?"


def find_columns_by_keyword(
    columns: Sequence[str], keywords: Sequence[str]
) -> list[str]:
    """Return the columns whose lowercased name contains any of the keywords."""
    return [
        name for name in columns if any(keyword in name.lower() for keyword in keywords)
    ]


def find_contact_columns(columns: Sequence[str]) -> dict[str, list[str]]:
    """Detect the ``emails`` and ``phones`` columns by name."""
    return {
        "emails": find_columns_by_keyword(columns, EMAIL_KEYWORDS),
        "phones": find_columns_by_keyword(columns, PHONE_KEYWORDS),
    }


@built_once
def international_phone(area_code: ColumnOrName, number: ColumnOrName) -> Column:
    """Concatenate '+55', the area code and the number, without repeating a code the number already starts with."""
    area_digits = digits(area_code)
    number_digits = digits(number)
    missing_prefix = (
        F.when(number_digits == "", "")
        .when(
            ~F.startswith(number_digits, area_digits),
            F.concat(F.lit(f"+{COUNTRY_CODE}"), area_digits),
        )
        .when(number_digits.startswith(COUNTRY_CODE), "+")
        .otherwise(f"+{COUNTRY_CODE}")
    )
    return F.concat(missing_prefix, number_digits)


@built_once
def cell_values(*cells: ColumnOrName) -> Column:
    """Split multi-valued cells into one array of distinct values, in order of appearance."""
    quoted_columns = [
        f"`{cell.replace('`', '``')}`" if isinstance(cell, str) else cell
        for cell in cells
    ]
    return F.array_distinct(
        F.regexp_extract_all(
            F.concat_ws(";", *quoted_columns), F.lit(_CELL_VALUE_PATTERN), 0
        )
    )


def merge_lists(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the order-preserving union of two arrays, or the second array if the first is null."""
    return F.ifnull(F.array_union(first, second), second)


def extract_emails(columns: Sequence[str]) -> Column:
    return cell_values(*find_columns_by_keyword(columns, EMAIL_KEYWORDS))


def extract_phones(columns: Sequence[str]) -> Column:
    """Return a row's normalized phone numbers, falling back to numbers built from its raw phone fields."""
    normalized_phones = cell_values(
        *[name for name in NORMALISED_PHONE_COLUMNS if name in columns]
    )
    fallback_phones = [
        international_phone(area_code if area_code in columns else F.lit(""), number)
        for area_code, number in RAW_PHONE_COLUMNS
        if number in columns
    ]
    return F.when(F.size(normalized_phones) > 0, normalized_phones).otherwise(
        cell_values(*fallback_phones)
    )
