"""Apply pipeline stages 3, 4 and 5 to a user's list."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators.columns import existing_columns, require_columns
from firmatlas.operators.features import build_list_features
from firmatlas.operators.partners import (
    PARTNER_NAME_COLUMN,
    get_listed_companies,
    get_company_partners,
)
from firmatlas.operators.ranking import limit_by_row_id
from firmatlas.plans.geocoding.cache import Geocache
from firmatlas.plans.lists.inputs import load_list_addresses, load_user_list
from firmatlas.plans.stages.enrichment import (
    enrich,
    enrichment_index,
    link_list_to_partners,
)
from firmatlas.sinks.map_documents import write_map_document
from firmatlas.sources.tables import Tables


def enrich_list(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    listed: str | None = None,
) -> DataFrame:
    """Normalize a list's CNPJs and enrich each establishment with company data.

    The CSV table ``enrich_list`` also includes the list's address and contact columns. It is sorted by legal
    name and CNPJ, with unmatched companies last.
    """
    source = Tables(spark, tables)
    enriched = enrich(
        source, load_user_list(source, listed), out and f"{out}/enrich_list"
    )
    company_columns = [
        "razao_social",
        "capital_social",
        "porte_empresa_txt",
        "qualificacao_responsavel_txt",
    ]
    return enriched.select(
        "cnpj",
        *existing_columns(enriched, ["nome", "endereco", "email"]),
        *company_columns,
    )


def link_list_corporate_partners(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    listed: str | None = None,
    kind: str = "PJ",
    countries: bool = False,
) -> DataFrame:
    """Return the corporate partners of a list's companies. Set ``kind`` to ALL, PF or EXT for other partner types.

    Unless ``countries`` is set, the job needs no country lookup table and warns that countries are left blank.
    The CSV table ``link_list_corporate_partners`` includes all stage 4 columns.
    """
    source = Tables(spark, tables)
    output_path = out and f"{out}/link_list_corporate_partners"
    linked = link_list_to_partners(
        source,
        load_user_list(source, listed),
        output_path,
        kind=kind,
        countries=countries,
    )
    partner_columns = [
        PARTNER_NAME_COLUMN,
        "doc_socio",
        "qualificacao_socio_txt",
        "doc_representante",
        "cod_pais",
        "pais_txt",
    ]
    return linked.select(
        "row_id", "cnpj", *existing_columns(linked, ["nome"]), *partner_columns
    )


def link_partners_trial(
    spark: SparkSession,
    tables: str,
    *,
    listed: str | None = None,
    max_source_rows: int = 50_000,
) -> DataFrame:
    """Run a trial of partner linking on exactly the first ``max_source_rows`` partner rows in read order."""
    source = Tables(spark, tables)
    linked = get_company_partners(
        get_listed_companies(load_user_list(source, listed)),
        limit_by_row_id(source["socios"], max_source_rows),
    )
    return linked.select("row_id", "cnpj", PARTNER_NAME_COLUMN, "doc_socio")


def list_to_map(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    listed: str | None = None,
    enriched: str | None = None,
    cache: str | None = None,
    city: str | None = None,
    uf: str | None = None,
    max_lookups: int | None = None,
    keep_unlocated: bool = True,
) -> DataFrame:
    """Convert a list to map features, geocoding its uncached addresses.

    The list must have ``nome``, ``cnpj`` and ``endereco``. ``enriched`` is the path of a stage 3 or 4 output to
    include in the features. ``city`` and ``uf`` override each row's values for geocoding. The job saves the
    geocache and its logs, and writes the map document ``list_to_map`` with its pages for the viewer.
    """
    source = Tables(spark, tables)
    addresses = load_list_addresses(source, listed, city, uf)
    require_columns(addresses, ["nome"])
    geocache = Geocache(source, out, cache)
    enrichment_records = (
        enrichment_index(spark, tables, stage=enriched) if enriched else None
    )
    features = build_list_features(
        addresses,
        geocache.refresh(addresses, max_lookups),
        enrichment_records,
        keep_unlocated,
    )
    if out:
        metadata = {
            "source_base": listed or source.path("prospects"),
            "source_enriched": enriched,
            "geocache": geocache.saved.path,
            "city_hint": city,
            "uf_hint": uf,
            "count_input": addresses.count(),
        }
        write_map_document(
            features.drop("row_id"), f"{out}/list_to_map", metadata, for_viewer=True
        )
    return features
