"""Backfill monthly snapshots of a segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.activities import TECHNOLOGY_CNAE_CODES, Codes
from firmatlas.functions.registry import pad_cnpj_base, is_active, size_class
from firmatlas.functions.text import trimmed
from firmatlas.layouts import ROLES
from firmatlas.operators.establishments import filter_by_segment
from firmatlas.operators.grouping import collect_ordered_list
from firmatlas.operators.joins import join_to_one_balanced, semi_join_skewed
from firmatlas.operators.lookups import get_code_lookup, decode
from firmatlas.operators.partners import PARTNER_NAME_COLUMN
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.operators.snapshots import (
    list_dump_months,
    filter_by_months,
    with_cnpj,
    with_company,
)
from firmatlas.scratch import materialize
from firmatlas.sinks.tables import overwrite_month_partitions
from firmatlas.sources.tables import Tables

_SITE_COLUMNS = ["month", "cnpj", "nome", "uf", "codigo_municipio", "match_por"]
_COMPANY_COLUMNS = ["razao_social", "porte", "capital_social", "responsible_role"]
_JOIN_KEYS = ["month", "company"]


def segment_monthly_backfill(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild a segment as of each monthly dump, joining company data and partners to every establishment.

    Each month is built only from its own files, including the role lookup, so its rows do not depend on which other
    ``months`` are processed. The job fails if a requested month has no establishments. The table
    ``segment_monthly_backfill`` is partitioned by month, and a rerun overwrites only the partitions it builds.
    """
    source = Tables(spark, tables)
    establishments = source["estabelecimentos"]
    available_months = list_dump_months(
        establishments if months is None else filter_by_months(establishments, months)
    )
    if missing_months := sorted(set(months or ()) - set(available_months)):
        raise ValueError(
            f"There are no establishment rows of the month {' or '.join(missing_months)}."
        )

    active = with_cnpj(
        filter_by_months(establishments, available_months).filter(is_active())
    )
    segment = filter_by_segment(
        keep_first_per_key(active, ["month", "cnpj"]).fillna(""), codes
    )
    keyed = segment.withColumns(
        {"nome": F.col("nome_fantasia"), "company": pad_cnpj_base()}
    )
    sites = materialize(keyed.select(*_SITE_COLUMNS, "company"))
    roles = get_code_lookup(
        filter_by_months(source["code_lists"], available_months),
        ROLES,
        within=["month"],
    )

    def load_segment_rows(table: str) -> DataFrame:
        return semi_join_skewed(
            with_company(filter_by_months(source[table], available_months)),
            sites,
            _JOIN_KEYS,
        )

    companies = decode(
        keep_first_per_key(load_segment_rows("empresas"), _JOIN_KEYS),
        "qualificacao_responsavel",
        roles,
        "responsible_role",
    )
    partners = (
        decode(load_segment_rows("socios"), "cod_qualificacao_socio", roles, "role")
        .groupBy(_JOIN_KEYS)
        .agg(
            collect_ordered_list(
                F.struct(trimmed(PARTNER_NAME_COLUMN).alias("name"), "role")
            ).alias("socios")
        )
    )
    details = (
        companies.withColumn("porte", size_class())
        .select(_JOIN_KEYS + _COMPANY_COLUMNS)
        .join(partners, _JOIN_KEYS, "full")
    )
    joined = join_to_one_balanced(sites, details, _JOIN_KEYS, ["cnpj"])
    result = joined.fillna("").withColumn("socios", F.expr("ifnull(socios, array())"))
    result = result.select(
        *_SITE_COLUMNS, *_COMPANY_COLUMNS, F.size("socios").alias("n_socios"), "socios"
    )
    return (
        overwrite_month_partitions(
            result, f"{out}/segment_monthly_backfill", available_months
        )
        if out
        else result
    )
