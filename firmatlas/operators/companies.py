"""Enrich a list of establishments with company data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.registry import size_class
from firmatlas.layouts import CONTACT_COLUMNS, ROLES, SITE_COLUMNS
from firmatlas.operators.columns import existing_columns, require_columns
from firmatlas.operators.establishments import filter_valid_cnpj
from firmatlas.operators.joins import (
    assert_unique_keys,
    join_to_one_balanced,
    prefilter_by_keys,
)
from firmatlas.operators.lookups import get_code_lookup, decode
from firmatlas.operators.ranking import keep_first_per_key

_COMPANY_DETAIL_COLUMNS = [
    "porte_empresa",
    "porte_empresa_txt",
    "capital_social",
    "qualificacao_responsavel",
    "qualificacao_responsavel_txt",
]


def add_company_data(
    establishments: DataFrame, companies: DataFrame, code_lists: DataFrame | None
) -> DataFrame:
    """Return one row per valid ``cnpj``, joined to its first company row in read order, or with '' if there is no match.

    Duplicate establishments are resolved by lowest ``row_id`` or, without that column, by name and then raw CNPJ.
    Companies are prefiltered by join key before deduplication, so a short list shuffles few of them. Without
    ``code_lists`` the role description is left blank.
    """
    require_columns(establishments, ["cnpj"])
    dedup_order = existing_columns(establishments, ["row_id"]) or [
        *existing_columns(establishments, ["nome"]),
        "_typed",
    ]
    site_columns = existing_columns(establishments, SITE_COLUMNS)
    contact_columns = existing_columns(establishments, CONTACT_COLUMNS)
    valid = filter_valid_cnpj(
        establishments.fillna("").withColumn("_typed", F.col("cnpj"))
    )
    valid = valid.withColumn("cnpj_basico", F.substring("cnpj", 1, 8))

    unique_companies = keep_first_per_key(
        prefilter_by_keys(companies, valid, ["cnpj_basico"]), ["cnpj_basico"]
    )
    roles = (
        None
        if code_lists is None
        else get_code_lookup(code_lists, ROLES, first_file_only=True, trim=False)
    )
    details = (
        assert_unique_keys(unique_companies, ["cnpj_basico"], "company row")
        .withColumn("porte_empresa_txt", size_class())
        .transform(
            decode, "qualificacao_responsavel", roles, "qualificacao_responsavel_txt"
        )
        .select("cnpj_basico", "razao_social", *_COMPANY_DETAIL_COLUMNS)
    )
    sites = keep_first_per_key(valid, ["cnpj"], dedup_order).select(
        "cnpj_basico", "cnpj", *site_columns, *contact_columns
    )
    enriched = join_to_one_balanced(sites, details, ["cnpj_basico"], ["cnpj"])
    return enriched.select(
        "razao_social",
        "cnpj",
        *site_columns,
        *_COMPANY_DETAIL_COLUMNS,
        *contact_columns
    ).fillna("")


def legal_name_sort_order() -> list[Column]:
    """Return the sort keys for an enriched table. Only unmatched rows lack a size class, and they sort last."""
    return [F.col("porte_empresa_txt") == "", F.col("razao_social"), F.col("cnpj")]
