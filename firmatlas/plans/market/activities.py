"""Statistics on the activity (CNAE) codes declared by active establishments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.functions.activities import PRIMARY_CNAE_COLUMN, declared_codes
from firmatlas.functions.text import trimmed
from firmatlas.layouts import ACTIVITIES
from firmatlas.operators.lookups import get_code_lookup, decode
from firmatlas.operators.ranking import top_n_per_key
from firmatlas.scratch import materialize
from firmatlas.sources.company_store import get_active_sites
from firmatlas.sources.tables import Tables

CODES_PER_BLOCK = 128


def top_activities(spark: SparkSession, tables: str, *, top: int = 5) -> DataFrame:
    """Return the most common primary activities in each city, with their share of the city's establishments."""
    source = Tables(spark, tables)
    city_column = "codigo_municipio"
    counts = (
        get_active_sites(source)
        .filter((trimmed(city_column) != "") & (trimmed(PRIMARY_CNAE_COLUMN) != ""))
        .groupBy(city_column, PRIMARY_CNAE_COLUMN)
        .agg(F.count("*").alias("n_establishments"))
    )
    # Window partitions stay small: after aggregation, even the largest city has only one row per activity code.
    city_total = F.sum("n_establishments").over(Window.partitionBy(city_column))
    shares = counts.withColumn("share", F.col("n_establishments") / city_total)
    ranked = top_n_per_key(
        shares, [city_column], [F.desc("n_establishments"), PRIMARY_CNAE_COLUMN], top
    )
    decoded = decode(
        ranked,
        PRIMARY_CNAE_COLUMN,
        get_code_lookup(source["code_lists"], ACTIVITIES),
        "descricao",
    )
    return decoded.select(
        city_column,
        "rank",
        PRIMARY_CNAE_COLUMN,
        "descricao",
        "n_establishments",
        "share",
    )


def activity_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute co-occurrence counts and ``lift`` for pairs of activity codes, to help define segments.

    Identical code sets are aggregated before being exploded into pairs, so branches with the same codes are expanded once.
    Each set is split into blocks and the block pairs are repartitioned, so a very large set does not cause task skew.
    """
    sites = get_active_sites(Tables(spark, tables))
    code_set_counts = sites.groupBy(declared_codes().alias("codes")).agg(
        F.count("*").alias("n")
    )
    code_sets = materialize(code_set_counts).filter("size(codes) > 0")
    code_counts = (
        code_sets.select(F.explode("codes").alias("code"), "n")
        .groupBy("code")
        .agg(F.sum("n"))
    )

    block_size = CODES_PER_BLOCK
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        code_sets.filter("size(codes) > 1")
        .withColumn("first", F.expr(f"explode(sequence(1, size(codes), {block_size}))"))
        .withColumn(
            "second", F.expr(f"explode(sequence(first, size(codes), {block_size}))")
        )
        .selectExpr(
            f"slice(codes, first, {block_size}) AS lower",
            f"slice(codes, second, {block_size}) AS upper",
            "n",
        )
        .repartition(n_partitions, "lower", "upper")
        .select(F.explode("lower").alias("code_a"), "upper", "n")
        .select("code_a", F.explode("upper").alias("code_b"), "n")
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.sum("n").alias("n_both"))
    )
    n_sites = code_sets.agg(F.sum("n").cast("double")).scalar()
    lift = F.col("n_both") * n_sites / F.expr("double(n_a) * n_b")
    joined = pairs.join(code_counts.toDF("code_a", "n_a"), "code_a").join(
        code_counts.toDF("code_b", "n_b"), "code_b"
    )
    return joined.select("code_a", "code_b", "n_both", "n_a", "n_b", lift.alias("lift"))
