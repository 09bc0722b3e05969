"""Cleaned and normalized views of the establishment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.activities import extract_secondary_codes
from firmatlas.functions.addresses import postal_address
from firmatlas.functions.registry import (
    as_amount,
    as_date,
    formatted_cnpj,
    full_cnpj,
    is_active,
    is_head_office,
)
from firmatlas.functions.text import trimmed
from firmatlas.operators.establishments import with_normalized_contacts
from firmatlas.sinks.tables import write_table
from firmatlas.sources.company_store import get_sites_with_companies
from firmatlas.sources.tables import Tables


def establishment_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full CNPJ and a single-line postal address for each establishment record."""
    establishments = Tables(spark, tables)["estabelecimentos"].withColumn(
        "cnpj", full_cnpj()
    )
    return establishments.select(
        "row_id",
        "cnpj",
        formatted_cnpj("cnpj").alias("cnpj_formatado"),
        postal_address().alias("endereco"),
    )


def establishment_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the trimmed email and both phone numbers in international format for each establishment record."""
    normalized = with_normalized_contacts(Tables(spark, tables)["estabelecimentos"])
    return normalized.select(
        "row_id", "email", "telefone_1_full", "telefone_2_full", "telefones_norm"
    )


def typed_registry_table(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Build one typed row per establishment with its company's name and capital, for dashboards and analysis.

    Unparseable dates and amounts become null. Overwrites the ``typed_registry_table`` table, which is
    partitioned by state.
    """
    company_columns = {
        "razao_social": trimmed("razao_social"),
        "capital": as_amount("capital_social"),
    }
    table = get_sites_with_companies(Tables(spark, tables), company_columns).select(
        "cnpj",
        trimmed("nome_fantasia").alias("nome_fantasia"),
        "uf",
        "codigo_municipio",
        "cnae_fiscal_principal",
        F.sort_array(F.array_distinct(extract_secondary_codes())).alias(
            "secondary_codes"
        ),
        is_active().alias("is_active"),
        is_head_office().alias("is_head_office"),
        as_date("data_inicio_atividade").alias("opened_on"),
        as_date("data_situacao_cadastral").alias("status_on"),
        *company_columns,
    )
    return write_table(table, f"{out}/typed_registry_table", ["uf"]) if out else table
