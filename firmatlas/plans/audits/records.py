"""Row-level validation and size profiling of establishment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.activities import CNAE_CODE_PATTERN
from firmatlas.functions.registry import as_date, check_digits_hold, full_cnpj
from firmatlas.functions.text import digits, matches_fully, or_empty
from firmatlas.layouts import CNPJ_FIELDS
from firmatlas.sinks.tables import replacing, write_table
from firmatlas.sources.tables import Tables

# Establishment columns required by the pipeline stages.
MEASURED_COLUMNS = """
    cnpj_basico cnpj_ordem cnpj_dv nome_fantasia situacao_cadastral cnae_fiscal_principal cnaes_secundarios
    tipo_logradouro logradouro numero complemento bairro cep uf codigo_municipio municipio
""".split()


def establishment_validation(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return one row per establishment record and violated rule: invalid CNPJ, codes, dates or postal code.

    With ``out``, records are split into the ``establishment_validation/clean`` and
    ``establishment_validation/quarantine`` tables. Quarantined records list their violations in ``rules``. Both
    tables are replaced together.
    """
    establishments = Tables(spark, tables)["estabelecimentos"]
    # An outer explode stops Spark from inlining all the rules into a filter and evaluating them twice per record.
    validated = _with_rule_violations(establishments).select(
        "*", F.posexplode_outer("rules").alias("place", "rule")
    )
    if not out:
        return validated.where(F.isnotnull("rule")).select("row_id", "rule")
    output_dir = f"{out}/establishment_validation"
    with replacing(spark, output_dir) as target:
        write_table(
            validated.where("place = 0").drop("place", "rule"), f"{target}/quarantine"
        )
        write_table(
            validated.where(F.isnull("rule")).select(establishments.columns),
            f"{target}/clean",
        )
    return spark.read.parquet(f"{output_dir}/quarantine").select(
        "row_id", F.explode("rules").alias("rule")
    )


def row_width_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the UTF-8 byte size of the main columns per establishment file, for storage and batch size planning."""
    width = F.octet_length(F.concat_ws("", *MEASURED_COLUMNS)).cast("bigint")
    return (
        Tables(spark, tables)["estabelecimentos"]
        .withColumn("width", width)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("width").alias("total_bytes"),
            F.avg("width").alias("mean_bytes"),
            F.max("width").alias("max_bytes"),
        )
    )


def batch_size_advice(
    spark: SparkSession,
    tables: str,
    *,
    memory_mb: int = 1024,
    memory_share: float = 0.35,
    max_batch_mb: int = 400,
    min_rows: int = 10_000,
    max_rows: int = 300_000,
) -> DataFrame:
    """Recommend a pandas batch size for each establishment file, with the resulting number of batches.

    The memory budget per batch is ``memory_share`` of ``memory_mb``, capped at ``max_batch_mb``. Each cell is
    estimated as its text plus 57 bytes of overhead for the Python string object and its pointer.
    """
    budget_bytes = min(memory_mb * memory_share, max_batch_mb) * 2**20
    row_bytes = F.col("mean_bytes") + 57 * len(MEASURED_COLUMNS)
    batch_rows = F.least(
        F.greatest(F.floor(budget_bytes / row_bytes), F.lit(min_rows)), F.lit(max_rows)
    )
    return row_width_profile(spark, tables).select(
        "source_file",
        "n_rows",
        row_bytes.alias("row_bytes"),
        batch_rows.alias("batch_rows"),
        F.ceil(F.col("n_rows") / batch_rows).alias("n_batches"),
    )


def _with_rule_violations(establishments: DataFrame) -> DataFrame:
    helper_columns = {
        "cnpj": full_cnpj(),
        "well_formed": (F.least(*map(or_empty, CNPJ_FIELDS)) != "")
        & matches_fully(full_cnpj(), "[0-9]{14}"),
        "opened": as_date("data_inicio_atividade"),
    }
    violations = {
        "id_form": ~F.col("well_formed"),
        "check_digits": ~check_digits_hold("cnpj") & F.col("well_formed"),
        "status": ~matches_fully("situacao_cadastral", "0?[12348]"),
        "opening_date": F.isnull("opened"),
        "date_order": as_date("data_situacao_cadastral") < F.col("opened"),
        "activity": ~matches_fully("cnae_fiscal_principal", CNAE_CODE_PATTERN),
        "cep": (or_empty("uf") != "EX") & (F.length(digits("cep")) != 8),
    }
    rules = F.array_remove(
        F.array(
            *[F.when(failed, rule).otherwise("") for rule, failed in violations.items()]
        ),
        "",
    )
    return (
        establishments.withColumns(helper_columns)
        .withColumn("rules", rules)
        .drop(*helper_columns)
    )
