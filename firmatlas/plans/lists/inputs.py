"""Loaders for a user's list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.columns import with_missing_as_empty
from firmatlas.operators.geocache import filter_mappable_rows
from firmatlas.sources.tables import Tables
from firmatlas.sources.user_tables import read_list


def load_user_list(source: Tables, list_path: str | None = None) -> DataFrame:
    return read_list(source.spark, list_path or source.path("prospects"))


def load_list_addresses(
    source: Tables,
    list_path: str | None = None,
    city: str | None = None,
    uf: str | None = None,
) -> DataFrame:
    """Load the list's mappable rows. If given, ``city`` and ``uf`` override each row's values for geocoding."""
    user_list = with_missing_as_empty(
        load_user_list(source, list_path), ["municipio", "uf"]
    )
    overrides = {
        name: F.lit(value)
        for name, value in (("municipio", city), ("uf", uf))
        if value is not None
    }
    return filter_mappable_rows(user_list.withColumns(overrides))
