"""Parsing of metadata from the names of dump files, archives and download folders."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName, built_once
from firmatlas.functions.text import matches_fully, or_empty
from firmatlas.layouts import ARCHIVE_STEMS, CATEGORIES, LOOKUP_CATEGORIES

_MONTH_PATTERN = r"(?s)\A(?:.*?K|.*?\.D)([0-9]{6})\."


@built_once
def file_month(name: ColumnOrName = "source_file") -> Column:
    """Extract yyyymm from the first 'K######.' in a name, falling back to the first '.D######.', then to ''."""
    return F.regexp_extract(name, _MONTH_PATTERN, 1)


def month_in_name(name: str) -> str:
    """Driver-side equivalent of ``file_month``, for names from a directory listing."""
    match = re.match(_MONTH_PATTERN, name)
    return match[1] if match else ""


@built_once
def file_category(name: ColumnOrName = "source_file") -> Column:
    file_name = or_empty(name)
    return F.coalesce(
        *[F.when(file_name.contains(category), category) for category in CATEGORIES],
        F.lit(""),
    )


def parse_file_index(name: ColumnOrName = "source_file") -> Column:
    return F.regexp_extract(name, r"([0-9]+)\.csv\z", 1)


def canonical_file_name(category: Column, month: Column, index: Column) -> Column:
    """Build the name under which a dump file is stored. Lookup tables are single files and have no index."""
    lookup_name = F.format_string("F.K03200$Z.D%s.%s.csv", month, category)
    indexed_name = F.format_string("K%s.%s%s.csv", month, category, index)
    return F.when(category.isin(*LOOKUP_CATEGORIES), lookup_name).otherwise(
        indexed_name
    )


def parse_link_category(href: ColumnOrName) -> Column:
    """Return the category of a download link that fully matches one of the publisher's archive names, else null."""
    patterns = {
        category: rf"(?i){stem}{'' if category in LOOKUP_CATEGORIES else '[0-9]+'}\.zip"
        for category, stem in ARCHIVE_STEMS.items()
    }
    return F.coalesce(
        *[
            F.when(matches_fully(href, pattern), category)
            for category, pattern in patterns.items()
        ]
    )


def infer_archive_category(name: ColumnOrName) -> Column:
    """Infer the category of a downloaded archive, which users may have renamed; null if no pattern matches."""
    archive_name = or_empty(name)
    patterns = {
        category: f"(?i){stem}|{category}" for category, stem in ARCHIVE_STEMS.items()
    }
    return F.coalesce(
        *[
            F.when(archive_name.rlike(pattern), category)
            for category, pattern in patterns.items()
        ]
    )


def parse_archive_index(name: ColumnOrName) -> Column:
    return F.regexp_extract(name, r"(?i)([0-9]+)\.zip\z", 1)


@built_once
def folder_month(folder: ColumnOrName) -> Column:
    """Convert a download folder name such as '2025-09/' to '202509'; null for any other format."""
    return F.when(
        matches_fully(folder, "20[0-9]{2}-[01][0-9]/"), F.translate(folder, "-/", "")
    )
