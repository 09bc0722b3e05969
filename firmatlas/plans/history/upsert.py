"""Incrementally upsert monthly dumps into a single establishment table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.dump_names import month_in_name
from firmatlas.functions.registry import full_cnpj
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.operators.snapshots import filter_by_months
from firmatlas.scratch import create_scratch_folder
from firmatlas.sinks.stored_table import IncrementalTable
from firmatlas.sources.digests import TableState, get_file_digests, compute_table_states
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)

VERSION_COLUMNS = """
    row_id nome_fantasia situacao_cadastral data_situacao_cadastral cnae_fiscal_principal cnaes_secundarios
    logradouro numero cep uf codigo_municipio email
""".split()


def registry_upsert(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the monthly dumps, one at a time, into the stored table ``registry`` and return that table.

    Each merge is committed together with the list of merged months and files, so an interrupted run resumes at the
    first unfinished month and a failed merge leaves the table unchanged. A month is merged again when one of its file
    digests changes, e.g. after a late-arriving or corrected file. ``months`` merges only the given months, even if
    already merged. Merges are idempotent and order-independent. Without ``out`` the table is built in scratch space.
    """
    source = Tables(spark, tables)
    registry = IncrementalTable(
        spark, f"{out or create_scratch_folder(spark)}/registry"
    )
    dumps = source["estabelecimentos"]
    properties = registry.properties()
    merged_files = properties.get("merged_files", {})
    states = compute_table_states(
        source, ["estabelecimentos"], [properties.get("states", {})]
    )
    for month, dump_files in _group_files_by_month(states["estabelecimentos"]).items():
        previous_files = merged_files.get(month, {})
        if (
            previous_files | dump_files != previous_files
            if months is None
            else month in months
        ):
            updates = _deduplicate_dump(filter_by_months(dumps, [month]))
            merged_files[month] = previous_files | dump_files
            has_all_files = merged_files[month] == dump_files
            result = (
                _upsert_versions(registry.read(), updates, has_all_files)
                if registry.exists()
                else updates
            )
            registry.replace(
                result,
                merged_months=sorted(merged_files),
                merged_files=merged_files,
                states=states,
            )
            log.info("Merged month %s", month)
    result = (
        registry.read()
        if registry.exists()
        else _deduplicate_dump(filter_by_months(dumps, []))
    )
    return result.withColumn(
        "in_latest", F.col("last_month") == max(merged_files, default="")
    )


def _group_files_by_month(state: TableState) -> dict[str, dict[str, list[int]]]:
    """Return each file's row count and digest, grouped by month in ascending order."""
    files_by_month: dict[str, dict[str, list[int]]] = {}
    for file_name, fingerprint in get_file_digests(state).items():
        files_by_month.setdefault(month_in_name(file_name), {})[file_name] = fingerprint
    return dict(sorted(files_by_month.items()))


def _deduplicate_dump(dump: DataFrame) -> DataFrame:
    """Deduplicate one month's dump, keeping the first row per establishment."""
    deduplicated = keep_first_per_key(dump.withColumn("cnpj", full_cnpj()), ["cnpj"])
    return deduplicated.selectExpr(
        "cnpj", *VERSION_COLUMNS, "month AS first_month", "month AS last_month"
    ).fillna("")


def _upsert_versions(
    existing: DataFrame, updates: DataFrame, has_all_files: bool
) -> DataFrame:
    """Upsert with a single full outer join; ``updates`` is already partitioned by the join key.

    If all of a month's files are present, the updates replace that month's existing rows. If a file has since been
    deleted, an existing row that comes earlier in read order is kept, because it may have come from that file.
    """
    keep_existing = f"""
        new.row_id IS NULL OR old.last_month > new.last_month
        OR old.last_month = new.last_month AND old.row_id < new.row_id AND NOT {has_all_files}
    """
    return (
        existing.alias("old")
        .join(updates.alias("new"), "cnpj", "full")
        .selectExpr(
            "cnpj",
            *[
                f"if({keep_existing}, old.{name}, new.{name}) AS {name}"
                for name in VERSION_COLUMNS
            ],
            "least(old.first_month, new.first_month) AS first_month",
            "greatest(old.last_month, new.last_month) AS last_month",
        )
    )
