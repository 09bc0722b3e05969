"""Inventory of the loaded dump files and the files available from the publisher."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions import dump_names
from firmatlas.functions.text import or_empty
from firmatlas.layouts import CATEGORIES
from firmatlas.operators.columns import union_all
from firmatlas.scratch import materialize
from firmatlas.sinks.tables import write_csv
from firmatlas.sources.digests import rows_digest
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)

DUMP_TABLES = ("estabelecimentos", "empresas", "socios", "municipios", "code_lists")


def dump_file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """List the loaded source files with their category, month, file index and row count."""
    is_latest = F.expr(
        "month != '' AND month = max(month) OVER (PARTITION BY category)"
    )
    return _summarize_loaded_files(Tables(spark, tables)).withColumn(
        "is_latest", is_latest
    )


def dump_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a digest of each dump file's loaded rows, for comparing two loads or two copies of the tables.

    The digest changes with any value or ``row_id``, but is independent of row order and part file layout.
    """
    source = Tables(spark, tables)
    return union_all(
        source[name]
        .groupBy(F.lit(name).alias("table_name"), "source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.format_string("%015x", rows_digest(name)).alias("digest"),
        )
        for name in DUMP_TABLES
    )


def expected_dump_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the files of the latest published month, with their loaded row counts and a ``missing`` flag."""
    source = Tables(spark, tables)
    return _get_expected_files(source["mirror_links"], _summarize_loaded_files(source))


def dump_completeness(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Report, per dump category, whether the loaded data is complete and from the latest published month.

    Logs one line per category, listing the files that still need to be downloaded. With ``out``, writes the CSV
    tables ``dump_completeness`` and ``files_to_fetch``.
    """
    report = _build_completeness_report(Tables(spark, tables)).toArrow()
    for row in report.to_pylist():
        log.log(
            logging.INFO if row["status"] == "complete" else logging.WARNING,
            "%s is %s: %d rows of month %s loaded, month %s published, still to fetch: %s",
            row["category"],
            row["status"],
            row["n_rows"],
            row["local_month"] or "unknown",
            row["mirror_month"] or "unknown",
            ", ".join(row["to_fetch"] or ["nothing"]),
        )
    report_df = spark.createDataFrame(report)
    if out:
        write_csv(report_df.drop("to_fetch"), f"{out}/dump_completeness", ["category"])
        to_fetch = report_df.select(
            "category", F.explode("to_fetch").alias("file_name")
        )
        write_csv(to_fetch, f"{out}/files_to_fetch", ["file_name"])
    return report_df.drop("to_fetch")


def _summarize_loaded_files(source: Tables) -> DataFrame:
    """Count rows per source file. Aggregating first means file names are parsed once per file, not once per row."""
    table_dfs = [
        source.or_empty(name).select(F.lit(name).alias("table_name"), "source_file")
        for name in DUMP_TABLES
    ]
    return (
        union_all(table_dfs)
        .groupBy("table_name", "source_file")
        .count()
        .select(
            "table_name",
            "source_file",
            dump_names.file_category().alias("category"),
            dump_names.file_month().alias("month"),
            dump_names.parse_file_index().alias("file_index"),
            F.col("count").alias("n_rows"),
        )
    )


def _latest_mirror_month(links: DataFrame) -> Column:
    return links.agg(F.max(dump_names.folder_month("folder"))).scalar()


def _get_expected_files(links: DataFrame, loaded: DataFrame) -> DataFrame:
    published = links.select(
        dump_names.parse_link_category("href").alias("category"),
        dump_names.folder_month("folder").alias("month"),
        dump_names.parse_archive_index("href").alias("index"),
    ).filter(F.isnotnull("category") & (F.col("month") == _latest_mirror_month(links)))
    file_name = dump_names.canonical_file_name(
        F.col("category"), F.col("month"), F.col("index")
    )
    row_counts = loaded.groupBy(F.col("source_file").alias("file_name")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    expected = published.select(
        file_name.alias("file_name"), "category", "month"
    ).distinct()
    return (
        expected.join(row_counts, "file_name", "left")
        .fillna(0)
        .withColumn("missing", F.col("n_rows") == 0)
    )


def _build_completeness_report(source: Tables) -> DataFrame:
    links = source.or_empty("mirror_links")
    loaded = materialize(_summarize_loaded_files(source))
    latest_loaded = (
        loaded.withColumn(
            "local_month", F.expr("max(month) OVER (PARTITION BY category)")
        )
        .filter("month = local_month")
        .groupBy("category", "local_month")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    expected = (
        _get_expected_files(links, loaded)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_expected"),
            F.count_if("missing").alias("n_missing"),
            F.expr(
                "sort_array(collect_list(file_name) FILTER (WHERE missing)) AS to_fetch"
            ),
        )
    )
    status_sql = """
        CASE WHEN n_rows = 0 THEN 'absent'
             WHEN mirror_month = '' THEN 'unchecked'
             WHEN mirror_month != local_month THEN 'outdated'
             WHEN n_missing > 0 THEN 'incomplete'
             ELSE 'complete' END
    """
    return (
        source.spark.range(1)
        .select(F.explode(F.lit(list(CATEGORIES))).alias("category"))
        .withColumn("mirror_month", or_empty(_latest_mirror_month(links)))
        .join(latest_loaded, "category", "left")
        .join(expected, "category", "left")
        .fillna(0)
        .fillna("")
        .withColumn("status", F.expr(status_sql))
    )
