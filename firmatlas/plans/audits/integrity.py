"""Audits for duplicate keys and orphaned foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import layouts
from firmatlas.functions.text import trimmed
from firmatlas.operators.columns import union_all
from firmatlas.operators.joins import join_to_one_balanced
from firmatlas.operators.snapshots import with_cnpj, with_company
from firmatlas.sources.tables import Tables

# Maps each table to its foreign key columns and the dump category that each one references.
FOREIGN_KEYS = {
    "estabelecimentos": {
        "cnpj_basico": layouts.COMPANIES,
        "codigo_municipio": layouts.CITIES,
        "cnae_fiscal_principal": layouts.ACTIVITIES,
    },
    "empresas": {"qualificacao_responsavel": layouts.ROLES},
    "socios": {
        "cnpj_basico": layouts.COMPANIES,
        "cod_qualificacao_socio": layouts.ROLES,
        "cod_pais": layouts.COUNTRIES,
    },
}


def duplicate_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report keys that are duplicated within a dump and would break many-to-one joins.

    ``n_variants = 1`` means the rows are exact duplicates. Row contents are compared by a 128-bit hash, so the wide
    rows are never shuffled, only the hashes for duplicate keys.
    """
    source = Tables(spark, tables)
    keys = ["table_name", "month", "key_value"]

    def hash_rows(
        table: str, df: DataFrame, key_column: str, fields: list[str]
    ) -> DataFrame:
        value_columns = ", ".join(
            name for name in fields if name not in layouts.CNPJ_FIELDS
        )
        return df.fillna("").selectExpr(
            f"'{table}' AS table_name",
            "month",
            f"{key_column} AS key_value",
            "row_id",
            "source_file",
            f"xxhash64(1, {value_columns}) AS high",
            f"xxhash64(2, {value_columns}) AS low",
        )

    establishments = with_cnpj(source["estabelecimentos"])
    companies = with_company(source["empresas"])
    row_hashes = hash_rows(
        "estabelecimentos", establishments, "cnpj", layouts.ESTABLISHMENT_FIELDS
    ).unionByName(hash_rows("empresas", companies, "company", layouts.COMPANY_FIELDS))
    duplicate_keys = (
        row_hashes.groupBy(keys).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    return (
        join_to_one_balanced(row_hashes, duplicate_keys, keys, ["row_id"], "inner")
        .groupBy(*keys, "n_rows")
        .agg(
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("high", "low").alias("n_variants"),
            F.min("row_id").alias("kept_row_id"),
        )
    )


def orphan_code_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count foreign key values with no matching company, city, activity, role or country.

    Values are trimmed but not padded before comparison, so lost leading zeros are detected. Each table is scanned
    once, and its values are aggregated before the lookup join.
    """
    source = Tables(spark, tables)

    def unpivot_foreign_keys(table: str) -> DataFrame:
        entries = [
            F.struct(
                F.lit(f"{table}.{column}").alias("reference"),
                F.lit(target).alias("target"),
                trimmed(column).alias("value"),
            )
            for column, target in FOREIGN_KEYS[table].items()
        ]
        return source[table].select(F.inline(F.array(*entries)))

    def select_target_keys(target: str, df: DataFrame, column: str) -> DataFrame:
        return df.select(F.lit(target).alias("target"), trimmed(column).alias("value"))

    targets = [
        select_target_keys(layouts.COMPANIES, source["empresas"], "cnpj_basico"),
        select_target_keys(layouts.CITIES, source["municipios"], "cod_munic_rf"),
    ]
    codes = source["code_lists"]
    for category in (layouts.ACTIVITIES, layouts.ROLES, layouts.COUNTRIES):
        targets.append(
            select_target_keys(
                category,
                codes.filter(F.col("source_file").contains(category)),
                "codigo",
            )
        )

    counts = (
        union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .groupBy("reference", "target", "value")
        .agg(F.count("*").alias("n"))
        .join(
            union_all(targets).distinct().withColumn("known", F.lit(True)),
            ["target", "value"],
            "left",
        )
        .withColumn("orphan", F.expr("value != '' AND known IS NULL"))
        .groupBy("reference")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value = '', n, 0)) AS n_blank"),
            F.expr("sum(if(orphan, n, 0)) AS n_orphans"),
            F.expr("count_if(orphan) AS n_orphan_values"),
        )
    )
    names = [
        f"{table}.{column}"
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    return (
        spark.range(1)
        .select(F.explode(F.lit(names)).alias("reference"))
        .join(counts, "reference", "left")
        .fillna(0)
    )
