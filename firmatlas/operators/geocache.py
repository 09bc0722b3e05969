"""Query the geocache and find the addresses that still need geocoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.geo import coordinate, on_the_map
from firmatlas.functions.text import trimmed
from firmatlas.layouts import GEOCACHE_FIELDS
from firmatlas.operators.columns import require_columns
from firmatlas.operators.establishments import filter_valid_cnpj
from firmatlas.operators.joins import semi_join_skewed
from firmatlas.operators.ranking import keep_first_per_key


def cache_entries(cache: DataFrame) -> DataFrame:
    """Keep the first row per exact ``query``, leaving its coordinates as strings."""
    return keep_first_per_key(cache.fillna(""), ["query"]).select(GEOCACHE_FIELDS)


def filter_cache_by_queries(cache: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep the cache rows whose ``query`` is in ``queries``. If that list is small, other rows are not shuffled."""
    return semi_join_skewed(cache.fillna("", ["query"]), queries, ["query"])


def with_numeric_coordinates(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {name: coordinate(name) for name in ("latitude", "longitude")}
    )


def get_numeric_entries(cache: DataFrame) -> DataFrame:
    """Return the deduplicated cache with coordinates parsed as nullable doubles."""
    return cache_entries(with_numeric_coordinates(cache))


def get_cached_points(cache: DataFrame) -> DataFrame:
    """Return the rows from ``get_numeric_entries`` that can be plotted on a map."""
    return get_numeric_entries(cache).filter(on_the_map())


def get_cached_queries(cache: DataFrame) -> DataFrame:
    """Return every distinct address in the cache, including failed lookups."""
    return cache.select("query").fillna("").distinct()


def filter_mappable_rows(df: DataFrame) -> DataFrame:
    """Keep the rows with a valid CNPJ and a non-blank address, adding the trimmed address as ``query``."""
    require_columns(df, ["cnpj", "endereco"])
    return (
        filter_valid_cnpj(df)
        .withColumn("query", trimmed("endereco"))
        .filter("query != ''")
        .fillna("")
    )


def get_distinct_addresses(mappable_rows: DataFrame) -> DataFrame:
    """Return each ``query`` with its first row ID (``first_seen``), that row's city and state, and its row count."""
    first_occurrence = F.min(
        F.struct(
            F.col("row_id").alias("first_seen"), F.col("municipio").alias("city"), "uf"
        )
    )
    grouped = mappable_rows.groupBy("query").agg(
        first_occurrence.alias("first"), F.count("*").alias("n_rows")
    )
    return grouped.select("query", "first.*", "n_rows")


def get_pending_addresses(
    mappable_rows: DataFrame, cache: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the distinct addresses missing from the cache, or only the earliest ``limit`` by ``first_seen``."""
    pending = get_distinct_addresses(mappable_rows).join(
        get_cached_queries(cache), "query", "left_anti"
    )
    return (
        pending
        if limit is None
        else pending.orderBy("first_seen", "query").limit(limit)
    )
