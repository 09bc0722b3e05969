"""Partner lists, portfolios and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.registry import as_amount, as_date
from firmatlas.operators.grouping import sum_amounts
from firmatlas.operators.identities import resolve_identities
from firmatlas.operators.joins import join_to_one_balanced, materialize_if_large
from firmatlas.operators.partners import MAX_NAMES_SHOWN, build_partner_name_lists
from firmatlas.operators.snapshots import get_current_companies
from firmatlas.operators.stakes import with_shareholder
from firmatlas.sources.company_store import get_active_sites, current_stakes
from firmatlas.sources.tables import Tables


def company_partner_lists(
    spark: SparkSession, tables: str, *, shown: int = MAX_NAMES_SHOWN
) -> DataFrame:
    """Return each company's current partner count and up to ``shown`` partner names, as displayed in map popups."""
    return build_partner_name_lists(Tables(spark, tables)["socios"], shown)


def partner_portfolios(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize people with current stakes in multiple companies: company count, active count and total capital."""
    source = Tables(spark, tables)
    stakes = (
        with_shareholder(current_stakes(source))
        .filter("name != ''")
        .groupBy("name", "doc", "company")
        .agg(F.min(as_date("data_entrada_sociedade")).alias("entry"))
    )
    active_counts = (
        get_active_sites(source).groupBy("company").agg(F.count("*").alias("n_sites"))
    )
    capital = get_current_companies(source["empresas"]).select(
        "company", as_amount("capital_social").alias("capital")
    )
    company_stats = capital.join(active_counts, "company", "full")
    enriched_stakes = join_to_one_balanced(
        materialize_if_large(stakes), company_stats, ["company"], ["name", "doc"]
    )
    portfolios = enriched_stakes.groupBy("name", "doc").agg(
        F.count("*").alias("n_companies"),
        F.count("n_sites").alias("n_active"),
        sum_amounts("capital").alias("capital"),
        F.min("entry").alias("first_entry"),
    )
    return portfolios.filter("n_companies > 1")


def partner_identity_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each person to one identity across companies and months, despite masked tax IDs and name variants.

    Returns every partner row that refers to a person, with a ``person_id`` and that person's most frequent
    name as ``person_name``.
    """
    return resolve_identities(Tables(spark, tables)["socios"])
