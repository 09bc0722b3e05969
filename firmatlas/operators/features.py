"""Build the features of a map document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.contacts import merge_lists, extract_emails, extract_phones
from firmatlas.functions.registry import formatted_cnpj
from firmatlas.functions.text import trimmed
from firmatlas.operators.geocache import with_numeric_coordinates
from firmatlas.operators.joins import join_to_one_balanced, materialize_if_large
from firmatlas.operators.ranking import keep_first_per_key

FEATURE_FIELDS = [
    "cnpj",
    "cnpj_formatado",
    "nome",
    "endereco",
    "latitude",
    "longitude",
    "query_geocode",
]
ENRICHMENT_FIELDS = ["razao_social", "porte", "capital_social", "n_socios", "socios"]
HAS_COORDINATES_SQL = "latitude IS NOT NULL AND longitude IS NOT NULL"


def build_list_features(
    mappable_rows: DataFrame,
    cache_entries: DataFrame,
    enrichment: DataFrame | None = None,
    keep_unlocated: bool = False,
) -> DataFrame:
    """Build one feature per row from ``filter_mappable_rows``, preserving ``row_id``.

    ``cache_entries`` holds the coordinates of each ``query`` as strings. Contacts from a matching ``enrichment``
    record are listed before the row's own. Unmatched rows get null enrichment fields.
    """
    base_rows = mappable_rows.select(
        "row_id",
        "cnpj",
        "nome",
        "query",
        extract_emails(mappable_rows.columns).alias("emails"),
        extract_phones(mappable_rows.columns).alias("phones"),
    )
    features = join_to_one_balanced(
        base_rows, with_numeric_coordinates(cache_entries), ["query"], ["row_id"]
    ).withColumns(
        {
            "cnpj_formatado": formatted_cnpj("cnpj"),
            "endereco": F.col("query"),
            "query_geocode": F.col("query"),
        }
    )
    if not keep_unlocated:
        features = features.filter(HAS_COORDINATES_SQL)
    fields = ["row_id", *FEATURE_FIELDS, "emails", "phones"]
    if enrichment is None:
        return features.select(fields)
    renamed_enrichment = enrichment.withColumnsRenamed(
        {"emails": "known_emails", "phones": "known_phones"}
    )
    return (
        join_to_one_balanced(
            materialize_if_large(features), renamed_enrichment, ["cnpj"], ["row_id"]
        )
        .withColumns(
            {name: merge_lists(f"known_{name}", name) for name in ("emails", "phones")}
        )
        .select(fields + ENRICHMENT_FIELDS)
    )


def get_geocoded_entries(cache: DataFrame) -> DataFrame:
    """Return the first row with coordinates for each query, so a later success overrides an earlier failure."""
    return keep_first_per_key(
        cache.filter("latitude != '' AND longitude != ''").fillna(""), ["query"]
    )


def build_cache_features(cache_entries: DataFrame) -> DataFrame:
    """Build one feature per valid row from ``get_geocoded_entries``, using the address as the name."""
    address_columns = dict.fromkeys(
        ["nome", "endereco", "query_geocode"], trimmed("query")
    )
    cnpj_columns = dict.fromkeys(["cnpj", "cnpj_formatado"], F.lit(""))
    features = with_numeric_coordinates(cache_entries).withColumns(
        address_columns | cnpj_columns
    )
    return features.filter(f"endereco != '' AND {HAS_COORDINATES_SQL}").select(
        "row_id", *FEATURE_FIELDS
    )
