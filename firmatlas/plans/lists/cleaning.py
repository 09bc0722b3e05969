"""Clean a user's list: stale entries, contacts, duplicates, city names and missing CNPJs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.addresses import postal_address
from firmatlas.functions.contacts import (
    find_contact_columns,
    extract_emails,
    extract_phones,
)
from firmatlas.functions.registry import is_active, is_closed
from firmatlas.functions.text import digits, folded
from firmatlas.operators.columns import existing_columns, require_columns
from firmatlas.operators.establishments import (
    with_normalized_contacts,
    filter_valid_cnpj,
)
from firmatlas.operators.grouping import first_nonblank, collect_distinct_cell_values
from firmatlas.operators.joins import (
    join_many_to_many,
    join_to_one_balanced,
    semi_join_skewed,
)
from firmatlas.operators.lookups import resolve_cities
from firmatlas.operators.similarity import find_similar_names
from firmatlas.operators.snapshots import (
    current_establishments,
    list_dump_months,
    with_cnpj,
)
from firmatlas.plans.lists.inputs import load_user_list
from firmatlas.scratch import materialize
from firmatlas.sources.company_store import current_sites
from firmatlas.sources.tables import Tables


def check_list_against_registry(
    spark: SparkSession, tables: str, *, listed: str | None = None
) -> DataFrame:
    """Look up each list entry in the registry and return its ``outcome`` and current name, address and contacts.

    The outcome is bad_number, unknown, vanished (missing from the latest dump), active, closed or inactive.
    The registry is filtered to the list's CNPJs before its current rows are selected.
    """
    source = Tables(spark, tables)
    user_list = load_user_list(source, listed)
    establishments = source["estabelecimentos"]
    require_columns(user_list, ["cnpj"])
    entries = user_list.select("row_id", digits("cnpj").alias("cnpj"))
    valid_entries = entries.filter("length(cnpj) = 14")
    current = current_establishments(
        semi_join_skewed(with_cnpj(establishments), valid_entries, ["cnpj"])
    )
    latest_month = max(list_dump_months(establishments), default="")
    outcome = (
        F.when(F.col("month") != latest_month, "vanished")
        .when(is_active(), "active")
        .when(is_closed(), "closed")
    )
    registry_records = with_normalized_contacts(current).select(
        "cnpj",
        outcome.otherwise("inactive").alias("outcome"),
        F.col("month").alias("last_month"),
        F.col("nome_fantasia").alias("nome"),
        postal_address().alias("endereco"),
        "email",
        "telefones_norm",
    )
    joined = join_to_one_balanced(
        entries, registry_records, ["cnpj"], ["row_id"]
    ).select("row_id", *registry_records.columns)
    return joined.withColumn(
        "outcome",
        F.expr("ifnull(outcome, if(length(cnpj) = 14, 'unknown', 'bad_number'))"),
    )


def list_contacts(
    spark: SparkSession, tables: str, *, listed: str | None = None
) -> DataFrame:
    """Extract each row's emails (from all columns with email-like names) and phone numbers into normalized arrays."""
    user_list = load_user_list(Tables(spark, tables), listed)
    return user_list.select(
        "row_id",
        extract_emails(user_list.columns).alias("emails"),
        extract_phones(user_list.columns).alias("phones"),
    )


def merge_list_duplicates(
    spark: SparkSession, tables: str, *, listed: str | None = None
) -> DataFrame:
    """Merge duplicates into one record per establishment, keeping the first non-blank values and all contacts."""
    entries = filter_valid_cnpj(load_user_list(Tables(spark, tables), listed))
    first_values = [
        first_nonblank(name).alias(name)
        for name in existing_columns(entries, ["nome", "endereco", "municipio", "uf"])
    ]
    records = entries.groupBy("cnpj").agg(F.count("*").alias("n_rows"), *first_values)
    return records.join(
        collect_distinct_cell_values(
            entries, "cnpj", find_contact_columns(entries.columns)
        ),
        "cnpj",
    )


def resolve_city_names(
    spark: SparkSession, tables: str, *, listed: str | None = None
) -> DataFrame:
    """Resolve free-text city names to registry codes for each version of the city list."""
    source = Tables(spark, tables)
    return resolve_cities(load_user_list(source, listed), source["municipios"])


def match_list_by_name(
    spark: SparkSession,
    tables: str,
    *,
    listed: str | None = None,
    threshold: float = 0.7
) -> DataFrame:
    """Suggest CNPJs for rows without one by fuzzy matching trade names within the same city.

    The result has every pair whose normalized names have a trigram Jaccard similarity of at least ``threshold``.
    """
    source = Tables(spark, tables)
    blocking_keys = ["city", "state"]

    def normalize_for_matching(
        df: DataFrame, id_column: str, name_column: str
    ) -> DataFrame:
        normalized = [
            folded(column).alias(alias)
            for column, alias in zip(
                ["municipio", "uf", name_column], [*blocking_keys, "name"]
            )
        ]
        return materialize(df.select(id_column, *normalized)).filter("city != ''")

    without_cnpj = normalize_for_matching(
        load_user_list(source, listed).filter(F.length(digits("cnpj")) != 14),
        "row_id",
        "nome",
    )
    sites = normalize_for_matching(current_sites(source), "cnpj", "nome_fantasia")
    name_pairs = materialize(
        find_similar_names(without_cnpj, sites, blocking_keys, threshold)
    )
    candidates = join_many_to_many(
        without_cnpj.withColumnRenamed("name", "left_name"),
        name_pairs,
        [*blocking_keys, "left_name"],
    )
    matches = join_many_to_many(
        sites.withColumnRenamed("name", "right_name"),
        candidates,
        [*blocking_keys, "right_name"],
    )
    return matches.select("row_id", "cnpj", "similarity")
