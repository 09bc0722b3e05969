"""Relationships within and between companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.registry import is_active, is_head_office
from firmatlas.functions.text import trimmed
from firmatlas.operators.graphs import connected_components, shortest_paths
from firmatlas.operators.joins import join_to_one_balanced, with_group_aggregates
from firmatlas.operators.stakes import with_shareholder
from firmatlas.scratch import materialize
from firmatlas.sources.company_store import current_sites, current_stakes
from firmatlas.sources.tables import Tables


def branch_networks(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize companies with multiple establishments: active count, distinct states and cities, and head office."""

    def count_distinct_active(column: str):
        return F.count_distinct(
            F.when(is_active() & (trimmed(column) != ""), F.col(column))
        )

    networks = (
        current_sites(Tables(spark, tables))
        .groupBy("company")
        .agg(
            F.count("*").alias("n_establishments"),
            F.count_if(is_active()).alias("n_active"),
            count_distinct_active("uf").alias("n_states"),
            count_distinct_active("codigo_municipio").alias("n_cities"),
            F.min(
                F.when(
                    is_head_office(), F.expr("struct(cnpj AS head_cnpj, uf AS head_uf)")
                )
            ).alias("head"),
        )
    )
    return networks.filter("n_establishments > 1").select("*", "head.*").drop("head")


def company_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group companies into connected components, linked by shared individual partners or corporate ownership.

    Each of a person's companies is linked to the one with the lowest ID, which connects them all with one edge per stake.
    The group ID is the lowest company ID in the group.
    """
    shareholders = with_shareholder(current_stakes(Tables(spark, tables)))
    stakes = materialize(shareholders.select("company", "name", "doc", "owner"))
    person_stakes = stakes.filter("name != ''")
    with_min_company = with_group_aggregates(
        person_stakes, ["name", "doc"], ["company"], F.min("company").alias("other")
    )
    person_edges = with_min_company.select("company", "other")
    edges = materialize(
        person_edges.unionByName(stakes.selectExpr("company", "owner AS other")).filter(
            "company != other"
        )
    )

    nodes = (
        stakes.select(F.explode(F.array("company", "owner")).alias("node"))
        .dropna()
        .distinct()
    )
    members = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "node AS company", "ifnull(component, node) AS component"
    )
    aggregates = F.min("company").alias("group_id"), F.count("*").alias("group_size")
    return with_group_aggregates(members, ["component"], ["company"], *aggregates).drop(
        "component"
    )


def ownership_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Find each company's direct and indirect corporate owners, with the shortest path length to each.

    ``is_top`` flags owners with no corporate owner of their own, and ``is_circular`` flags those the company also owns.
    """
    shareholders = with_shareholder(current_stakes(Tables(spark, tables)))
    chains = shortest_paths(shareholders.select("company", "owner")).toDF(
        "company", "owner", "depth"
    )
    owned = (
        chains.filter("depth = 1")
        .selectExpr("company AS owner", "false AS is_top")
        .distinct()
    )
    reversed_chains = chains.selectExpr(
        "owner AS company", "company AS owner", "true AS is_circular"
    )
    flagged = join_to_one_balanced(chains, owned, ["owner"], ["company"]).join(
        reversed_chains, ["company", "owner"], "left"
    )
    return flagged.fillna({"is_top": True, "is_circular": False}).select(
        *chains.columns, "is_top", "is_circular"
    )
