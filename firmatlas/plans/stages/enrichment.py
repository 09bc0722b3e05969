"""Stages 3 and 4: enrich establishments with company data and partners."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.layouts import COUNTRIES, ROLES
from firmatlas.operators.companies import add_company_data, legal_name_sort_order
from firmatlas.operators.establishments import has_valid_cnpj, filter_valid_cnpj
from firmatlas.operators.partners import (
    add_partners,
    build_enrichment_records,
    select_enrichment_columns,
    filter_by_partner_type,
)
from firmatlas.operators.ranking import limit_by_row_id
from firmatlas.plans.stages.selection import segment_by_activity
from firmatlas.scratch import materialize, materialize_and_check_any
from firmatlas.sinks.tables import write_csv
from firmatlas.sources.tables import Tables, empty_table
from firmatlas.sources.user_tables import read_list, read_stage_table

log = logging.getLogger(__name__)


def enrich_with_companies(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    stage: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Stage 3: add legal name, size class, capital and the responsible person's role to each establishment.

    ``stage`` is the path of a table with a ``cnpj`` column; if omitted, the upstream stages run with their
    defaults. ``month`` (yyyymm) selects a single dump; otherwise all loaded dumps are read and the oldest takes
    precedence. Writes the ``enrich_with_companies`` CSV table, sorted by legal name and CNPJ.
    """
    source = Tables(spark, tables, month)
    output_path = out and f"{out}/enrich_with_companies"
    if stage:
        return enrich(source, read_stage_table(spark, stage), output_path)
    segment, any_valid_cnpj = materialize_and_check_any(
        segment_by_activity(spark, tables, month=month), has_valid_cnpj()
    )
    return enrich(source, segment, output_path, any_valid_cnpj)


def link_partners(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    stage: str | None = None,
    kind: str = "ALL",
    max_source_rows: int | None = None,
    month: str | None = None,
) -> DataFrame:
    """Stage 4: join each enriched company to its partners, decoding partner type, role, country and representative.

    Partners are attached to the company's establishment with the lowest CNPJ. ``stage`` is the path of a table with a
    ``cnpj`` column; if omitted, the upstream stages run with their defaults. ``kind`` is ALL, PF, PJ or EXT.
    ``max_source_rows`` limits the partner rows read, for trial runs. ``month`` (yyyymm) selects a single dump;
    otherwise partners are repeated for each loaded dump. Writes the ``link_partners`` CSV table.
    """
    sites = (
        read_stage_table(spark, stage)
        if stage
        else enrich_with_companies(spark, tables, month=month)
    )
    output_path = out and f"{out}/link_partners"
    return link_list_to_partners(
        Tables(spark, tables, month),
        sites,
        output_path,
        kind=kind,
        max_source_rows=max_source_rows,
    )


def enrichment_index(
    spark: SparkSession, tables: str, *, stage: str | None = None
) -> DataFrame:
    """Aggregate partner rows into one record per establishment, with contact lists and partner entries.

    ``stage`` is the path of a stage 3 or 4 output; the result is empty if it does not exist or has no ``cnpj``.
    If ``stage`` is omitted, the upstream stages run with their defaults.
    """
    if stage is None:
        return build_enrichment_records(
            materialize(select_enrichment_columns(link_partners(spark, tables)))
        )
    linked = (
        read_list(spark, stage)
        if files.exists(spark, stage)
        else empty_table(spark, "row_id bigint")
    )
    return build_enrichment_records(linked)


def enrich(
    source: Tables,
    sites: DataFrame,
    output_path: str | None = None,
    any_valid_cnpj: bool = False,
) -> DataFrame:
    """Add company data to ``sites``, validated by ``require_enrichable``.

    If ``output_path`` is set, also write the result and log its counts.
    """
    enriched = add_company_data(sites, source["empresas"], source["code_lists"])
    require_enrichable(source, sites, any_valid_cnpj, allow_empty=not output_path)
    if not output_path:
        return enriched
    enriched = materialize(enriched)
    n_rows = write_csv(enriched, output_path, legal_name_sort_order())
    n_companies = enriched.select(F.substring("cnpj", 1, 8)).distinct().count()
    log.info("Enriched %d establishments of %d companies", n_rows, n_companies)
    return enriched


def link_list_to_partners(
    source: Tables,
    sites: DataFrame,
    output_path: str | None = None,
    *,
    kind: str = "ALL",
    countries: bool = True,
    max_source_rows: int | None = None,
) -> DataFrame:
    """Join partners to ``sites``. If ``output_path`` is set, validate the inputs, write the result and log its count."""
    partners = (
        source["socios"]
        if max_source_rows is None
        else limit_by_row_id(source["socios"], max_source_rows)
    )
    linked = add_partners(
        sites, filter_by_partner_type(partners, kind), source["code_lists"], countries
    )
    if not countries or (output_path and not _has_code_list(source, COUNTRIES)):
        log.warning("There is no country list, so countries stay blank")
    if output_path:
        require_role_list(source)
        log.info("Linked %d partners", write_csv(linked, output_path))
    return linked


def require_enrichable(
    source: Tables, sites: DataFrame, any_valid_cnpj: bool, allow_empty: bool
) -> None:
    """Raise ``ValueError`` if ``sites`` has no valid CNPJ or the role list is missing.

    Set ``any_valid_cnpj`` to skip scanning ``sites`` when it is known to contain one. With ``allow_empty``, an empty
    input passes both checks.
    """
    any_valid_cnpj = any_valid_cnpj or not filter_valid_cnpj(sites).isEmpty()
    if any_valid_cnpj or not allow_empty:
        require_role_list(source)
    if not any_valid_cnpj and not (allow_empty and sites.isEmpty()):
        raise ValueError("The input has no cnpj of 14 digits.")


def require_role_list(source: Tables) -> None:
    if not _has_code_list(source, ROLES):
        raise ValueError(
            f"The role list is missing: {source.path('code_lists')} has no {ROLES} rows."
        )


def _has_code_list(source: Tables, category: str) -> bool:
    return (
        not source["code_lists"]
        .filter(F.col("source_file").contains(category))
        .isEmpty()
    )
