"""Filter establishments by location, status and activity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.activities import Codes, in_segment, match_tag
from firmatlas.functions.addresses import postal_address
from firmatlas.functions.contacts import international_phone
from firmatlas.functions.registry import pad_cnpj_base, full_cnpj, is_active
from firmatlas.functions.text import (
    digits,
    first_non_empty,
    lookup_label,
    or_empty,
    trimmed,
)
from firmatlas.layouts import CONTACT_COLUMNS
from firmatlas.operators.columns import existing_columns, require_columns
from firmatlas.operators.joins import join_to_one_balanced
from firmatlas.operators.lookups import get_city_names
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.operators.snapshots import filter_latest_dump

_IDENTITY_COLUMNS = [
    "nome",
    "cnpj",
    "endereco",
    "cnae_fiscal_principal",
    "cnaes_secundarios",
]
_LOCATION_COLUMNS = ["municipio", "uf"]


def has_valid_cnpj() -> Column:
    """Return whether ``filter_valid_cnpj`` would keep the row."""
    return F.length(digits("cnpj")) == 14


def filter_valid_cnpj(df: DataFrame) -> DataFrame:
    """Strip non-digits from ``cnpj`` and keep the rows with exactly 14 digits. Check digits aren't verified."""
    require_columns(df, ["cnpj"])
    return df.withColumn("cnpj", digits("cnpj")).filter("length(cnpj) = 14")


def with_normalized_contacts(establishments: DataFrame) -> DataFrame:
    """Trim the email and add both phones in international format, separately and as one ';'-separated column."""
    cleaned = establishments.withColumns(
        {
            "email": trimmed("email"),
            "telefone_1_full": international_phone("ddd_1", "telefone_1"),
            "telefone_2_full": international_phone("ddd_2", "telefone_2"),
        }
    )
    phones = F.concat_ws(";", "telefone_1_full", "telefone_2_full")
    return cleaned.withColumn("telefones_norm", F.btrim(phones, F.lit(";")))


def deduplicate_active_establishments(establishments: DataFrame) -> DataFrame:
    """Keep the first active row per ``cnpj`` in read order. Null strings become '', and ``nome`` is the trade name."""
    active = establishments.filter(is_active()).withColumn("cnpj", full_cnpj())
    return (
        keep_first_per_key(active, ["cnpj"])
        .withColumnRenamed("nome_fantasia", "nome")
        .fillna("")
    )


def filter_active_in_cities(
    establishments: DataFrame, cities: Mapping[str, str], uf: str
) -> DataFrame:
    """Return establishments that are active in any dump in the given state and cities (see ``find_city_codes``).

    The state, city and status filters are all applied in the scan, so only rows for the selected cities are shuffled.
    """
    city_code = (
        or_empty("codigo_municipio") if "" in cities else F.col("codigo_municipio")
    )
    filtered = establishments.filter((F.col("uf") == uf) & city_code.isin(list(cities)))
    active = deduplicate_active_establishments(filtered).withColumn(
        "municipio", lookup_label(city_code, cities)
    )
    return (
        with_normalized_contacts(active)
        .withColumn("endereco", postal_address())
        .select(_IDENTITY_COLUMNS + _LOCATION_COLUMNS + CONTACT_COLUMNS)
    )


def get_active_in_latest_dump(
    establishments: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the latest dump's active establishments, filling blank city names from the city lookup."""
    active = (
        deduplicate_active_establishments(filter_latest_dump(establishments))
        .transform(
            join_to_one_balanced, get_city_names(cities), ["codigo_municipio"], ["cnpj"]
        )
        .withColumns(
            {
                "municipio": first_non_empty(trimmed("municipio"), "listed_name"),
                "uf": trimmed("uf"),
            }
        )
    )
    return with_normalized_contacts(active).withColumns(
        {"endereco": postal_address(), "company": pad_cnpj_base()}
    )


def filter_by_segment(establishments: DataFrame, codes: Codes) -> DataFrame:
    """Keep the rows with a primary or secondary activity in ``codes`` and tag them with ``match_por``."""
    return establishments.filter(in_segment(codes)).withColumn(
        "match_por", match_tag(codes)
    )


def build_segment_stage(establishments: DataFrame, codes: Codes) -> DataFrame:
    """Apply ``filter_by_segment`` to a stage table, passing through any contact columns it has."""
    require_columns(establishments, _IDENTITY_COLUMNS + _LOCATION_COLUMNS)
    columns = [
        *_IDENTITY_COLUMNS,
        "match_por",
        *_LOCATION_COLUMNS,
        *existing_columns(establishments, CONTACT_COLUMNS),
    ]
    return filter_by_segment(establishments, codes).select(columns).fillna("")
