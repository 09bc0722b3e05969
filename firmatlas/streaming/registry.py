"""Streaming jobs over the registry dump files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.addresses import postal_address
from firmatlas.functions.registry import full_cnpj, is_active, size_class
from firmatlas.operators.columns import existing_columns
from firmatlas.operators.partners import (
    PARTNER_NAME_COLUMN,
    get_listed_companies,
    get_company_partners,
)
from firmatlas.operators.snapshots import month_number, with_company
from firmatlas.plans.lists.inputs import load_user_list
from firmatlas.scratch import materialize
from firmatlas.sources.tables import Tables
from firmatlas.streaming.runner import (
    get_job_folder,
    upsert_stream_to_table,
    emit_earliest_per_key,
)


def stream_active_establishments(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the first active row in read order for each establishment that was ever active, even if it arrives late."""
    establishments_stream = Tables(spark, tables).stream(
        "estabelecimentos", files_per_batch
    )
    sites = establishments_stream.filter(is_active()).select(
        full_cnpj().alias("cnpj"),
        "row_id",
        "source_file",
        F.col("nome_fantasia").alias("nome"),
        postal_address().alias("endereco"),
        "uf",
        "codigo_municipio",
    )
    folder = get_job_folder(spark, out, "stream_active_establishments")
    return upsert_stream_to_table(
        emit_earliest_per_key(sites.fillna(""), ["cnpj"], ["row_id"]), folder, ["cnpj"]
    )


def stream_company_upsert(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each company's latest record. A late file from an older month can insert companies but not update them."""
    companies = with_company(
        Tables(spark, tables).stream("empresas", files_per_batch)
    ).select(
        "company",
        "month",
        "row_id",
        "razao_social",
        "capital_social",
        size_class().alias("porte_empresa_txt"),
    )
    folder = get_job_folder(spark, out, "stream_company_upsert")
    return upsert_stream_to_table(
        emit_earliest_per_key(
            companies.fillna(""), ["company"], [-month_number(), "row_id"]
        ),
        folder,
        ["company"],
    )


def stream_partner_links(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    listed: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the partners of the companies in a list. Rows that arrive again, e.g. after a reload, are deduplicated."""
    source = Tables(spark, tables)
    listed_companies = get_listed_companies(load_user_list(source, listed))
    passthrough_columns = existing_columns(listed_companies, ["cnpj", "nome"])
    links = get_company_partners(
        materialize(listed_companies.select("cnpj_basico", *passthrough_columns)),
        source.stream("socios", files_per_batch),
    )
    links = links.select(
        "row_id",
        "source_file",
        *passthrough_columns,
        PARTNER_NAME_COLUMN,
        "doc_socio",
        "identificador_socio_txt",
    )
    folder = get_job_folder(spark, out, "stream_partner_links")
    return upsert_stream_to_table(
        emit_earliest_per_key(links, ["row_id"], ["source_file"]), folder, ["row_id"]
    )
