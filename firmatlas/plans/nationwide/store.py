"""Bucket the registry by company for reuse across nationwide jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.registry import is_active
from firmatlas.layouts import COMPANY_HASH_COLUMN
from firmatlas.operators.columns import existing_columns, union_all
from firmatlas.operators.snapshots import (
    get_current_companies,
    current_establishments,
    month_number,
    with_company,
)
from firmatlas.scratch import create_scratch_folder
from firmatlas.sources.company_store import (
    STORE_FOLDER,
    CompanyStore,
    Registry,
    join_by_company,
)
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)


def store_by_company(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write establishments, companies and partners bucketed by company, and return a summary of each company.

    If ``out`` is the tables directory, the market, ownership and learning jobs use the store automatically. They can
    then select current rows and join companies to establishments without a shuffle, until a load modifies a table. An
    up-to-date store is not rewritten. ``n_buckets`` caps the parallelism of those steps and defaults to
    ``spark.sql.shuffle.partitions``.

    The result has one row per company with at least one establishment: its current legal name (null if there is no
    company record) and its counts of establishments, active establishments and current partners.
    """
    source = Tables(spark, tables)
    store = CompanyStore(spark, f"{out or create_scratch_folder(spark)}/{STORE_FOLDER}")
    if store.is_of(source) and n_buckets in (None, store.n_buckets):
        log.info("%s is up to date", store.path)
    else:
        store.write(
            source, n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return union_all(map(_build_company_overview, store.parts()))


def _build_company_overview(part: Registry) -> DataFrame:
    company_keys = [
        *existing_columns(part["empresas"], [COMPANY_HASH_COLUMN]),
        "company",
    ]
    site_counts = (
        current_establishments(part["estabelecimentos"])
        .groupBy(company_keys)
        .agg(
            F.count("*").alias("n_establishments"),
            F.count_if(is_active()).alias("n_active"),
        )
    )
    partner_counts = (
        with_company(part["socios"])
        .groupBy(*company_keys, month_number().alias("edition"))
        .count()
        .groupBy(company_keys)
        .agg(F.max_by("count", "edition").alias("n_partners"))
    )
    legal_names = get_current_companies(part["empresas"]).select(
        *company_keys, "razao_social"
    )
    return join_by_company(
        join_by_company(site_counts, legal_names), partner_counts
    ).selectExpr(
        "company",
        "razao_social",
        "n_establishments",
        "n_active",
        "ifnull(n_partners, 0) AS n_partners",
    )
