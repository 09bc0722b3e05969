"""Jobs that write a map from the geocache and read saved map documents.

The read jobs use the ``map_documents`` table or, if ``documents`` is given, a directory of JSON files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.operators import map_documents
from firmatlas.operators.features import get_geocoded_entries, build_cache_features
from firmatlas.plans.nationwide.stages import national_segment_map
from firmatlas.plans.stages.selection import DEFAULT_CITIES, DEFAULT_UF
from firmatlas.scratch import materialize
from firmatlas.sinks.map_documents import (
    BYTES_PER_PAGE,
    FEATURES_PER_PAGE,
    read_map_features,
    read_map_meta,
    utc_now,
    build_viewer_pages,
    write_map_document,
    write_viewer_files,
)
from firmatlas.sinks.tables import write_csv, write_table
from firmatlas.sources.tables import Tables
from firmatlas.sources.user_tables import read_geocache, read_json_files

log = logging.getLogger(__name__)


def cache_to_map(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    cache: str | None = None,
    city: str = DEFAULT_CITIES[0],
    uf: str = DEFAULT_UF,
) -> DataFrame:
    """Build a map with one feature per geocoded address in the geocache, without company data.

    Fails if the cache does not exist. Writes the ``cache_to_map`` map document and its viewer pages, with
    ``city`` and ``uf`` as location hints in the metadata.
    """
    cache_path = cache or Tables(spark, tables).path("geocache")
    entries = get_geocoded_entries(read_geocache(spark, cache_path))
    if out:
        entries = materialize(entries)
        meta = {
            "source_geocache": cache_path,
            "city_hint": city,
            "uf_hint": uf,
            "count_input": entries.count(),
        }
        write_map_document(
            build_cache_features(entries).drop("row_id"),
            f"{out}/cache_to_map",
            meta,
            for_viewer=True,
        )
    return build_cache_features(entries)


def viewer_documents(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    document: str | None = None,
    features_per_document: int = FEATURES_PER_PAGE,
    bytes_per_document: int = BYTES_PER_PAGE,
) -> DataFrame:
    """Paginate a map's features into self-contained JSON documents that a browser can load.

    ``document`` is the path of a stored map document; by default, the national segment map is paginated by state.
    Each feature appears in exactly one document, with all its fields. Each document includes the map's source,
    timestamp and hints. Its features stay within both limits, unless it holds a single oversized feature. The result
    has the columns of the ``map_documents`` table. Writes one file per document.
    """
    if min(features_per_document, bytes_per_document) < 1:
        raise ValueError("The limits of a document must be positive.")
    if not document:
        features = materialize(national_segment_map(spark, tables))
        meta = {
            "generated_at": utc_now(),
            "source_base": Tables(spark, tables).path("estabelecimentos"),
        }
    elif meta := read_map_meta(spark, document):
        features = read_map_features(spark, document)
    else:
        raise FileNotFoundError(f"There is no finished map document in {document}.")
    pages = build_viewer_pages(
        features,
        {"source_base": document} | meta,
        features_per_document,
        bytes_per_document,
    )
    if out:
        write_viewer_files(pages, f"{out}/viewer_documents")
    return pages.select(
        F.xxhash64("meta.uf", "meta.page").alias("map_id"),
        F.format_string("map_%s_%d.json", "meta.uf", "meta.page").alias("file_name"),
        F.to_json(F.struct("meta", "features"), {"ignoreNullFields": "true"}).alias(
            "body"
        ),
    )


def read_map_documents(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    documents: str | None = None,
) -> DataFrame:
    """Parse saved maps (compact or pretty-printed JSON) into one feature table, skipping malformed documents.

    Writes the ``map_features`` table and lists the malformed documents in ``unreadable_documents``.
    """
    raw_documents = _load_documents(spark, tables, documents)
    features = map_documents.extract_document_features(raw_documents)
    if not out:
        return features
    if n_unreadable := write_csv(
        map_documents.find_unreadable_documents(raw_documents),
        f"{out}/unreadable_documents",
    ):
        log.warning("Passed over %d unreadable documents", n_unreadable)
    return write_table(features, f"{out}/map_features")


def map_extent(
    spark: SparkSession, tables: str, *, documents: str | None = None
) -> DataFrame:
    """Compute the total feature count, plottable feature count and bounding box of each saved map."""
    return map_documents.compute_document_extents(
        _load_documents(spark, tables, documents)
    )


def map_popups(
    spark: SparkSession,
    tables: str,
    *,
    documents: str | None = None,
    link: str = map_documents.MAP_LINK_TEMPLATE,
) -> DataFrame:
    """Build the HTML-escaped popup text and map link for each plotted feature."""
    return map_documents.build_popups(
        map_documents.extract_document_features(
            _load_documents(spark, tables, documents)
        ),
        link,
    )


def _load_documents(
    spark: SparkSession, tables: str, documents: str | None
) -> DataFrame:
    return (
        read_json_files(spark, documents)
        if documents
        else Tables(spark, tables)["map_documents"]
    )
