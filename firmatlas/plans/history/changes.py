"""Change detection between monthly dumps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.functions.registry import full_cnpj
from firmatlas.functions.text import digits, folded
from firmatlas.layouts import ESTABLISHMENT_FIELDS, CNPJ_FIELDS
from firmatlas.operators.joins import join_to_one_balanced, materialize_if_large
from firmatlas.operators.partners import PARTNER_NAME_COLUMN
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.operators.snapshots import (
    list_dump_months,
    filter_by_months,
    with_cnpj,
    with_company,
)
from firmatlas.sinks.tables import write_table
from firmatlas.sources.tables import Tables

TRACKED_COLUMNS = ["situacao_cadastral", "cnae_fiscal_principal", "codigo_municipio"]


def snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the establishments added, removed or changed between the two latest dumps, with the changed columns.

    A single aggregation selects both versions of each establishment, so the dumps are shuffled only once. Each version
    is encoded as one string, half the size of an array of its many short fields. Only strings that differ are split.
    """
    dumps = Tables(spark, tables)["estabelecimentos"]
    months = list_dump_months(dumps)[-2:]
    compared_columns = [
        name for name in ESTABLISHMENT_FIELDS if name not in CNPJ_FIELDS
    ]
    snapshots = filter_by_months(dumps, months if len(months) == 2 else []).fillna("")
    encoded = snapshots.withColumns(
        {
            "is_newer": F.col("month").isin(months[1:]),
            "content": _encode_fields(compared_columns),
        }
    )
    versions = encoded.groupBy(full_cnpj().alias("cnpj")).agg(
        F.expr("min_by(content, row_id) FILTER (WHERE NOT is_newer) AS older"),
        F.expr("min_by(content, row_id) FILTER (WHERE is_newer) AS newer"),
    )
    changed_columns = F.filter(
        F.lit(compared_columns),
        lambda _, index: _get_encoded_field("older", index)
        != _get_encoded_field("newer", index),
    )
    return versions.filter("NOT older <=> newer").select(
        "cnpj",
        F.expr(
            "CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed' ELSE 'changed' END AS change"
        ),
        F.sort_array(changed_columns).alias("changed_columns"),
    )


def establishment_history(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each establishment's status, activity and city across the dumps.

    A period ends when a value changes or the establishment is missing from a dump. ``valid_to`` is the first dump
    month after the period, or null if it is still current. The job writes the table ``establishment_history``.
    """
    dumps = Tables(spark, tables)["estabelecimentos"]
    dump_months = _month_array(list_dump_months(dumps))
    # Deduplicating to one version per month bounds each window partition by the number of dump months.
    versions = keep_first_per_key(with_cnpj(dumps), ["cnpj", "month"]).fillna("")
    indexed = versions.select(
        "cnpj",
        *TRACKED_COLUMNS,
        F.array_position(dump_months, F.col("month")).cast("int").alias("step"),
    )
    # Gaps and islands: month index minus row number is constant across consecutive months with equal values.
    island_id = F.col("step") - F.row_number().over(
        Window.partitionBy("cnpj", *TRACKED_COLUMNS).orderBy("step")
    )
    periods = (
        indexed.withColumn("run", island_id)
        .groupBy("cnpj", *TRACKED_COLUMNS, "run")
        .agg(
            F.get(dump_months, F.min("step") - 1).alias("valid_from"),
            F.get(dump_months, F.max("step")).alias("valid_to"),
        )
    )
    history = periods.select("cnpj", "valid_from", "valid_to", *TRACKED_COLUMNS)
    return write_table(history, f"{out}/establishment_history") if out else history


def partner_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the partners who joined or left a company between consecutive dumps.

    Only companies with rows in both dumps are compared, so a missing file does not produce false departures.
    """
    partners = Tables(spark, tables)["socios"].filter("cnpj_basico != ''")
    months = list_dump_months(partners)
    keyed = with_company(partners)
    partner_months = (
        keyed.groupBy(
            "company",
            folded(PARTNER_NAME_COLUMN).alias("name"),
            digits("cnpj_cpf_socio").alias("doc"),
        )
        .agg(F.collect_set("month").alias("present"))
        .filter(F.size("present") < len(months))
    )
    month_pairs = F.arrays_zip(
        _month_array(months[:-1]).alias("earlier"),
        _month_array(months[1:]).alias("month"),
    )
    changes = partner_months.select("*", F.inline(month_pairs)).filter(
        "if(name = '' AND doc = '', false, array_contains(present, earlier) != array_contains(present, month))"
    )
    company_months = keyed.groupBy("company").agg(
        F.collect_set("month").alias("covered")
    )
    return (
        join_to_one_balanced(
            materialize_if_large(changes), company_months, ["company"], ["name", "doc"]
        )
        .filter("array_contains(covered, earlier) AND array_contains(covered, month)")
        .selectExpr(
            "company",
            "month",
            "name",
            "doc",
            "if(array_contains(present, month), 'joined', 'left') AS change",
        )
    )


def _encode_fields(fields: list[str]) -> Column:
    """Join non-null string columns with semicolons, percent-encoding ``%`` and ``;`` to avoid collisions."""
    escaped = [
        F.replace(F.replace(name, F.lit("%"), F.lit("%25")), F.lit(";"), F.lit("%3B"))
        for name in fields
    ]
    return F.concat_ws(";", *escaped)


def _get_encoded_field(column: str, index: Column) -> Column:
    """Return the field at the zero-based ``index`` of an ``_encode_fields`` string, without decoding it."""
    return F.substring_index(
        F.call_function("substring_index", column, F.lit(";"), index + 1), ";", -1
    )


def _month_array(months: list[str]) -> Column:
    return F.lit(months).cast("array<string>")
