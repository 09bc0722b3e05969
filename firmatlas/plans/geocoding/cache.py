"""Jobs that update the geocache or fill in its missing coordinates."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.functions.addresses import typed_postal_code
from firmatlas.functions.geo import coordinate, on_the_map
from firmatlas.functions.text import digits
from firmatlas.layouts import GEOCACHE_FIELDS, SCHEMAS
from firmatlas.operators.address_matching import match_addresses
from firmatlas.operators.geocache import (
    cache_entries,
    get_distinct_addresses,
    filter_cache_by_queries,
    get_numeric_entries,
    get_pending_addresses,
    with_numeric_coordinates,
)
from firmatlas.operators.geocoding import (
    build_failure_log,
    build_geocoder_requests,
    resolve_addresses,
    build_success_log,
)
from firmatlas.operators.grouping import exact_median
from firmatlas.operators.joins import join_to_one_balanced
from firmatlas.plans.lists.inputs import load_list_addresses
from firmatlas.scratch import materialize, materialize_and_check_any
from firmatlas.sinks.stored_table import IncrementalTable
from firmatlas.sinks.tables import write_csv
from firmatlas.sources.tables import Tables, empty_table
from firmatlas.sources.user_tables import read_geocache

log = logging.getLogger(__name__)


class Geocache:
    """A job's initial cache entries (``rows``) and the table that persists them (``saved``).

    The cache is saved to ``<out>/geocache``, and later runs with the same ``out`` resume from it. The first run
    is seeded from ``path``, or the ``geocache`` table by default, without modifying either. If there is no seed,
    or ``reset`` is set, the cache starts empty. If ``path`` is itself a saved cache, it is updated in place so
    that runs with different output folders can share it.
    """

    def __init__(
        self,
        source: Tables,
        out: str | None = None,
        path: str | None = None,
        reset: bool = False,
    ):
        spark = source.spark
        self.source, self.out = source, out
        is_shared = path and IncrementalTable(spark, path).exists()
        self.saved = (
            IncrementalTable(spark, path if is_shared else f"{out}/geocache")
            if is_shared or out
            else None
        )
        self._continues = not reset and self.saved is not None and self.saved.exists()
        if self._continues:
            self.rows = read_geocache(spark, self.saved.path)
        elif reset or not files.exists(spark, path or source.path("geocache")):
            log.warning("Starting from an empty geocache")
            self.rows = empty_table(spark, SCHEMAS["geocache"])
        else:
            self.rows = read_geocache(spark, path) if path else source["geocache"]

    def resolve(
        self, addresses: DataFrame, town: tuple[str, str] | None = None
    ) -> DataFrame:
        """Geocode the addresses. If an output folder is set, also write success and failure logs and report counts.

        If all addresses are in one city, pass ``town`` as (city, state) to read only that city's responses.
        """
        responses = self._answers(addresses)
        if town:
            responses = responses.filter(
                (F.col("city") == town[0]) & (F.col("uf") == town[1])
            )
        resolved = resolve_addresses(
            addresses, responses, self.source.or_empty("city_boxes")
        )
        if self.out:
            resolved = materialize(resolved)
            n_found = write_csv(
                build_success_log(resolved), f"{self.out}/geocode_successes"
            )
            n_failed = write_csv(
                build_failure_log(resolved), f"{self.out}/geocode_failures"
            )
            log.info(
                "Looked up %d addresses: %d found, %d failed",
                n_found + n_failed,
                n_found,
                n_failed,
            )
        return resolved

    def refresh(
        self,
        df: DataFrame,
        max_lookups: int | None = None,
        town: tuple[str, str] | None = None,
        whole: bool = False,
    ) -> DataFrame:
        """Geocode and save the uncached addresses in ``df``, and return its cache entries with an ``is_new`` flag.

        Unrelated cache entries are neither shuffled nor returned unless ``whole`` is set.
        """
        cached = (
            self.rows if whole else materialize(filter_cache_by_queries(self.rows, df))
        )
        new_entries = self.resolve(
            get_pending_addresses(df, cached, max_lookups), town
        ).select(GEOCACHE_FIELDS)
        self.add(new_entries)
        existing_entries = cache_entries(cached).withColumn("is_new", F.lit(False))
        return existing_entries.unionByName(
            new_entries.withColumn("is_new", F.lit(True))
        )

    def add(self, entries: DataFrame) -> None:
        """Insert entries for new queries. Existing entries are copied only on the first save."""
        if self.out and self._continues:
            self.saved.insert_new(entries, ["query"])
        elif self.out:
            self.saved.replace(cache_entries(self.rows).unionByName(entries))
            self._continues = True

    def add_inferred(self, matches: DataFrame) -> None:
        """Save inferred entries, recording them in the ``inferred`` table first so that none is cached untracked."""
        timestamped = matches.withColumn("inferred_at", F.current_timestamp())
        self._inferences().upsert(
            materialize(timestamped), ["query"], [F.desc("inferred_at")]
        )
        self.add(matches.select(GEOCACHE_FIELDS))

    def forget_inferred(self) -> None:
        """Delete inferred entries from the saved cache so that their addresses get geocoded."""
        if self._continues and self._inferences().exists():
            inferred = self._inferences().read()
            self.saved.replace(
                self.saved.read().join(inferred, GEOCACHE_FIELDS, "left_anti")
            )
            self._inferences().replace(inferred.limit(0))
            self.rows = read_geocache(self.source.spark, self.saved.path)

    def repair(self, entries: DataFrame) -> None:
        """Upsert successful lookups over the failed entries in the saved cache."""
        if not self._continues:
            self.add(entries.limit(0))
        entries, any_repaired = materialize_and_check_any(entries)
        if any_repaired:
            self.saved.upsert(entries, ["query"], [_is_failed_lookup()])

    def _inferences(self) -> IncrementalTable:
        return IncrementalTable(self.source.spark, f"{self.saved.path}/inferred")

    def _answers(self, addresses: DataFrame) -> DataFrame:
        """Return the recorded geocoder responses. Raise if they are missing, to avoid caching every address as failed."""
        if "geocoder_answers" in self.source or addresses.isEmpty():
            return self.source.or_empty("geocoder_answers")
        message = f"There are new addresses but no replies in {self.source.path('geocoder_answers')}."
        if self.out:
            write_csv(
                build_geocoder_requests(addresses), f"{self.out}/geocode_requests"
            )
            message += f" Send the requests in {self.out}/geocode_requests, store the replies and run again."
        raise FileNotFoundError(message)


def geocache_refresh(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    listed: str | None = None,
    cache: str | None = None,
    max_lookups: int | None = None,
    reset_cache: bool = False,
    forget_inferred: bool = False,
) -> DataFrame:
    """Update the geocache for a list, geocoding only new addresses and caching failures as well as successes.

    The result has one row per query, with ``is_new`` set on those added in this run. The job saves the cache and logs.
    ``forget_inferred`` first deletes the entries that ``address_variant_matching`` added to the saved cache.
    """
    source = Tables(spark, tables)
    geocache = Geocache(source, out, cache, reset_cache)
    if forget_inferred:
        geocache.forget_inferred()
    return geocache.refresh(
        load_list_addresses(source, listed), max_lookups, whole=True
    )


def geocache_retry_failures(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    listed: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Retry a list's failed lookups and update the saved cache with those that now succeed.

    The result has every cache entry with its ``outcome``: repaired, failed_again or kept.
    """
    source = Tables(spark, tables)
    geocache = Geocache(source, out, cache)
    entries = cache_entries(geocache.rows)
    failed = get_distinct_addresses(load_list_addresses(source, listed)).join(
        entries.filter(_is_failed_lookup()), "query", "left_semi"
    )
    retried = geocache.resolve(failed)
    if out:
        geocache.repair(build_success_log(retried).select(GEOCACHE_FIELDS))
    retry_results = retried.selectExpr(
        "query", "reason = '' AS found", "latitude AS north", "longitude AS east"
    )
    return entries.join(retry_results, "query", "left").selectExpr(
        "query",
        "if(found, north, latitude) AS latitude",
        "if(found, east, longitude) AS longitude",
        "CASE WHEN found THEN 'repaired' WHEN NOT found THEN 'failed_again' ELSE 'kept' END AS outcome",
    )


def geocode_fill_from_postal_code(
    spark: SparkSession, tables: str, *, cache: str | None = None
) -> DataFrame:
    """Impute coordinates for unlocated cache entries from the median of located entries with the same postal code."""
    entries = get_numeric_entries(Geocache(Tables(spark, tables), path=cache).rows)
    entries = materialize(entries.withColumn("cep", digits(typed_postal_code("query"))))
    located = entries.filter(on_the_map() & (F.col("cep") != ""))
    unpivoted = located.unpivot("cep", ["latitude", "longitude"], "axis", "degrees")
    medians = (
        exact_median(unpivoted, ["cep", "axis"], "degrees", bin_width=0.001)
        .groupBy("cep")
        .agg(
            F.max("n").alias("n_points"),
            *[
                F.expr(f"max(median) FILTER (WHERE axis = '{axis}') AS {axis}")
                for axis in ("latitude", "longitude")
            ],
        )
    )
    unlocated = entries.filter(~on_the_map()).select("query", "cep")
    imputed = join_to_one_balanced(unlocated, medians, ["cep"], ["query"]).fillna(
        0, ["n_points"]
    )
    return imputed.select("query", "cep", "n_points", "latitude", "longitude")


def address_variant_matching(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    listed: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Match a list's new addresses to cached spelling variants and reuse their coordinates to avoid lookups.

    The result has one row per matched address, with the cached query and the rule that matched. The job adds
    the matches to the saved cache, so that the next refresh skips them, and records them in the stored table
    ``geocache/inferred``. ``geocache_refresh`` can remove them again.
    """
    source = Tables(spark, tables)
    geocache = Geocache(source, out, cache)
    pending = get_pending_addresses(load_list_addresses(source, listed), geocache.rows)
    matches = match_addresses(pending, cache_entries(geocache.rows))
    if out:
        matches = materialize(matches)
        geocache.add_inferred(matches)
    return with_numeric_coordinates(matches)


def _is_failed_lookup() -> Column:
    return F.isnull(coordinate("latitude")) | F.isnull(coordinate("longitude"))
