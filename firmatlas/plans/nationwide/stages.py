"""Pipeline stages without a city filter, run on the latest registry snapshot and covering every branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.activities import (
    TECHNOLOGY_CNAE_CODES,
    Codes,
    code_array,
    declared_codes,
)
from firmatlas.functions.geo import on_the_map
from firmatlas.functions.registry import partner_kind, size_class
from firmatlas.functions.text import digits, trimmed
from firmatlas.layouts import ROLES
from firmatlas.operators.establishments import (
    get_active_in_latest_dump,
    filter_by_segment,
)
from firmatlas.operators.features import HAS_COORDINATES_SQL
from firmatlas.operators.geocache import (
    get_cached_points,
    filter_cache_by_queries,
    get_numeric_entries,
)
from firmatlas.operators.joins import (
    join_many_to_many,
    join_many_to_one,
    join_to_one_balanced,
    prefilter_by_keys,
    materialize_if_large,
)
from firmatlas.operators.lookups import get_code_lookup, decode
from firmatlas.operators.nearest import find_nearest_in_other_group
from firmatlas.operators.partners import PARTNER_NAME_COLUMN, count_partners
from firmatlas.operators.snapshots import (
    get_current_companies,
    list_dump_months,
    with_company,
)
from firmatlas.plans.geocoding.cache import Geocache
from firmatlas.scratch import materialize
from firmatlas.sinks.map_documents import write_map_document
from firmatlas.sinks.tables import overwrite_month_partitions, write_table
from firmatlas.sources.company_store import (
    get_active_sites,
    current_stakes,
    get_segment_sites,
)
from firmatlas.sources.tables import Tables

# Software development and hosting codes as raw user input. The last two tokens are not valid codes.
RAW_SOFTWARE_CNAE_CODES = "6201-5/01, 6202300 63.11-9-00,6201501,, 62015 62015020"

_SITE_COLUMNS = """
    cnpj nome endereco cnae_fiscal_principal cnaes_secundarios codigo_municipio municipio uf email telefones_norm
""".split()


def active_nationwide(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return the deduplicated active establishments in the latest dump, with address and contacts.

    The ``active_nationwide`` table is partitioned by month and state; a rerun overwrites only its own month.
    """
    source = Tables(spark, tables)
    sites = _get_latest_sites(source).select(*_SITE_COLUMNS, "month")
    if out:
        sites = overwrite_month_partitions(
            sites,
            f"{out}/active_nationwide",
            list_dump_months(source["estabelecimentos"])[-1:],
            ["uf"],
        )
    return sites.drop("month")


def segment_nationwide(
    spark: SparkSession, tables: str, *, codes: Codes = RAW_SOFTWARE_CNAE_CODES
) -> DataFrame:
    """Filter establishments by a free-form list of codes and report which matched. Fails if no code is valid."""
    segment = filter_by_segment(get_segment_sites(Tables(spark, tables), codes), codes)
    matched_codes = F.array_intersect(declared_codes(), code_array(codes))
    return segment.select(
        "cnpj",
        "uf",
        "codigo_municipio",
        "match_por",
        matched_codes.alias("matched_codes"),
    )


def national_segment_map(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    cache: str | None = None,
) -> DataFrame:
    """Build a nationwide map of a segment, with company data on every branch and cached coordinates only.

    Companies, partners and the cache are prefiltered to the materialized segment before deduplication. The features
    of the ``national_segment_map`` map document are partitioned by state.
    """
    source = Tables(spark, tables)
    site_columns = [
        "cnpj",
        "company",
        "nome",
        "endereco",
        "municipio",
        "uf",
        "match_por",
    ]
    sites = materialize(
        filter_by_segment(_get_latest_sites(source), codes).select(site_columns)
    )
    prefiltered = {
        name: prefilter_by_keys(with_company(source[name]), sites, ["company"])
        for name in ("empresas", "socios")
    }
    companies = (
        get_current_companies(prefiltered["empresas"])
        .select(
            "company", "razao_social", size_class().alias("porte"), "capital_social"
        )
        .join(
            count_partners(prefiltered["socios"]).selectExpr(
                "company", "int(n_socios) AS n_socios"
            ),
            "company",
            "full",
        )
    )
    cache_entries = filter_cache_by_queries(
        Geocache(source, path=cache).rows, sites.selectExpr("endereco AS query")
    )
    points = get_cached_points(cache_entries).withColumnRenamed("query", "endereco")
    geocoded = join_to_one_balanced(sites, points, ["endereco"], ["cnpj"])
    features = join_to_one_balanced(
        materialize_if_large(geocoded), companies, ["company"], ["cnpj"]
    )
    features = features.fillna("").fillna(0, ["n_socios"])
    features = features.select(
        *site_columns,
        "razao_social",
        "porte",
        "capital_social",
        "n_socios",
        "latitude",
        "longitude",
    )
    if out:
        features = materialize(features)
        meta = {
            "source_base": source.path("estabelecimentos"),
            "count_located": features.filter(HAS_COORDINATES_SQL).count(),
        }
        write_map_document(features, f"{out}/national_segment_map", meta, ["uf"])
    return features


def link_partners_all_branches(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Join every active establishment to each current partner of its company.

    Writes the ``link_partners_all_branches`` table.
    """
    source = Tables(spark, tables)
    branches = get_active_sites(source).select("company", "cnpj")
    partners = decode(
        current_stakes(source),
        "cod_qualificacao_socio",
        get_code_lookup(source["code_lists"], ROLES),
        "role",
    ).select(
        "company",
        F.col("row_id").alias("socio_row_id"),
        trimmed(PARTNER_NAME_COLUMN).alias("name"),
        digits("cnpj_cpf_socio").alias("doc_socio"),
        partner_kind().alias("kind"),
        "role",
    )
    pairs = join_many_to_many(
        materialize(branches), materialize(partners), ["company"]
    ).drop("company")
    return write_table(pairs, f"{out}/link_partners_all_branches") if out else pairs


def geocode_coverage(
    spark: SparkSession, tables: str, *, cache: str | None = None
) -> DataFrame:
    """Report geocache coverage of active establishments and the number of pending lookups for each city."""
    source = Tables(spark, tables)
    cache_entries = get_numeric_entries(Geocache(source, path=cache).rows)
    geocode_status = cache_entries.select(
        F.col("query").alias("endereco"), on_the_map().alias("located")
    )
    address_counts = (
        _get_latest_sites(source)
        .groupBy("uf", "codigo_municipio", "endereco")
        .agg(F.count("*").alias("n"))
    )
    return (
        join_many_to_one(address_counts, geocode_status, ["endereco"])
        .groupBy("uf", "codigo_municipio")
        .agg(
            F.expr("sum(n) AS n_establishments"),
            F.expr("sum(if(located, n, 0)) AS n_located"),
            F.expr("sum(if(NOT located, n, 0)) AS n_failed"),
            F.expr("sum(if(located IS NULL, n, 0)) AS n_pending"),
            F.expr("count_if(located IS NULL) AS n_lookups"),
            F.expr("sum(if(located, n, 0)) / sum(n) AS located_share"),
        )
    )


def nearest_competitor(
    spark: SparkSession,
    tables: str,
    *,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    cache: str | None = None,
    within_m: float = 1000.0,
) -> DataFrame:
    """For each geocoded establishment in a segment, find the nearest one of another company within ``within_m`` metres."""
    source = Tables(spark, tables)
    sites = filter_by_segment(_get_latest_sites(source), codes).select(
        "cnpj", "company", "endereco"
    )
    geocoded = join_to_one_balanced(
        sites, _load_points_by_address(source, cache), ["endereco"], ["cnpj"], "inner"
    )
    nearest = find_nearest_in_other_group(geocoded, "cnpj", "company", within_m)
    return nearest.withColumnRenamed("neighbour", "neighbour_cnpj")


def _get_latest_sites(source: Tables) -> DataFrame:
    return get_active_in_latest_dump(source["estabelecimentos"], source["municipios"])


def _load_points_by_address(source: Tables, cache: str | None) -> DataFrame:
    return get_cached_points(Geocache(source, path=cache).rows).withColumnRenamed(
        "query", "endereco"
    )
