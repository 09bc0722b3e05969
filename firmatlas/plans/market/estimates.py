"""Fast approximate statistics from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.activities import declared_codes
from firmatlas.functions.registry import as_amount, pad_cnpj_base, is_active, size_class
from firmatlas.functions.text import or_empty
from firmatlas.operators.snapshots import get_current_companies
from firmatlas.sources.tables import Tables

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13

# A KLL sketch of this size has a rank error within 0.04% at 99% confidence, and is exact up to this many values.
KLL_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_companies_by_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct companies active in any dump for each activity, per state and nationwide.

    Only sketches are shuffled, and the national estimates come from merging the state sketches.
    """
    active = (
        Tables(spark, tables)["estabelecimentos"]
        .filter(is_active())
        .withColumn("company", pad_cnpj_base())
    )
    state_sketches = (
        active.select(
            or_empty("uf").alias("uf"),
            "company",
            F.explode(declared_codes()).alias("activity"),
        )
        .groupBy("uf", "activity")
        .agg(F.hll_sketch_agg("company", HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        state_sketches.selectExpr(
            "stack(2, 'state', uf, 'country', '') AS (level, uf)", "activity", "sketch"
        )
        .groupBy("level", "uf", "activity")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_companies"))
    )


def approx_capital_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and upper quantiles of share capital by size class and legal form.

    The sketch stores integer cents, so every estimate is a value present in the data. ``percentile_approx`` uses
    doubles and would lose precision on the largest amounts.
    """
    cents = (as_amount("capital_social") * 100).cast("bigint")
    sketches = (
        get_current_companies(Tables(spark, tables)["empresas"])
        .select(size_class().alias("porte"), "natureza_juridica", cents.alias("cents"))
        .groupBy("porte", "natureza_juridica")
        .agg(
            F.count("cents").alias("n_companies"),
            F.kll_sketch_agg_bigint("cents", KLL_SKETCH_SIZE).alias("sketch"),
        )
        .filter("n_companies > 0")
    )
    estimates = {
        name: F.expr(
            f"cast(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS decimal(17, 2))"
        )
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
