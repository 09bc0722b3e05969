"""Build a map document directly from the raw files of one dump."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.addresses import postal_address
from firmatlas.functions.registry import pad_cnpj_base, size_class
from firmatlas.functions.text import or_null, trimmed
from firmatlas.layouts import ESTABLISHMENT_WIDTHS, MAIN_CATEGORIES
from firmatlas.operators.dump_parsing import (
    ParsedDump,
    company_records,
    establishment_records,
    partner_records,
)
from firmatlas.operators.establishments import (
    deduplicate_active_establishments,
    with_normalized_contacts,
)
from firmatlas.operators.geocache import get_cached_points
from firmatlas.operators.grouping import collect_ordered_list
from firmatlas.operators.joins import join_to_one_balanced, materialize_if_large
from firmatlas.operators.partners import PARTNER_NAME_COLUMN
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.operators.snapshots import with_company
from firmatlas.plans.geocoding.cache import Geocache
from firmatlas.sinks.map_documents import read_map_features, write_map_document
from firmatlas.sinks.tables import write_csv, write_table
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.sources.tables import Tables


def raw_dump_to_map(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    *,
    pattern: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Map all active establishments of one month's raw files, with their company data and partners' names.

    ``folder`` holds the files, which ``pattern`` may narrow down, or a ``wrapped_lines`` table of their lines. A
    file's name decides its category, and the job fails if one of the three has no file. Quoted fields may hold line
    breaks. Coordinates come from the ``cache`` alone; establishments that it cannot place stay, without any.

    The job writes the map document ``raw_dump_to_map``, the ``rejected_files`` of an unknown layout, and the
    ``broken_lines`` that belong to no record.
    """
    dump = DumpFiles(spark, folder, MAIN_CATEGORIES, pattern, table="wrapped_lines")
    if dump.versions or out:
        dump.require(MAIN_CATEGORIES)
    parsed = ParsedDump(dump, rejoin=True)
    establishment_files, company_files, partner_files = map(
        parsed.of_category, MAIN_CATEGORIES
    )
    establishments = establishment_records(establishment_files)
    active = with_normalized_contacts(
        deduplicate_active_establishments(establishments)
    ).select(
        pad_cnpj_base().alias("company"),
        "cnpj",
        "nome",
        postal_address().alias("endereco"),
        "email",
        "telefones_norm",
    )
    companies = keep_first_per_key(
        with_company(company_records(company_files)), ["company"]
    ).select("company", "razao_social", size_class().alias("porte"), "capital_social")
    partner_names = collect_ordered_list(or_null(trimmed(PARTNER_NAME_COLUMN))).alias(
        "socios"
    )
    partners = (
        with_company(partner_records(partner_files))
        .groupBy("company")
        .agg(partner_names)
    )
    points = get_cached_points(
        Geocache(Tables(spark, folder), path=cache).rows
    ).withColumnRenamed("query", "endereco")
    # Join the partner name arrays last, so that a cooperative's large array isn't reshuffled with each of its branches.
    company_details = companies.join(partners, "company", "full")
    geocoded = join_to_one_balanced(
        materialize_if_large(active), points, ["endereco"], ["cnpj"]
    )
    features = join_to_one_balanced(
        materialize_if_large(geocoded), company_details, ["company"], ["cnpj"]
    )
    features = features.fillna("").selectExpr(
        *active.columns[1:],
        *companies.columns[1:],
        "ifnull(socios, array()) AS socios",
        "latitude",
        "longitude",
    )
    if not out:
        return features
    write_table(parsed.aside, f"{out}/broken_lines/raw_dump_to_map")
    rejected = [
        (name, width)
        for name, width in establishment_files.widths.items()
        if width not in ESTABLISHMENT_WIDTHS
    ]
    write_csv(
        spark.createDataFrame(rejected, "source_file string, width int").coalesce(1),
        f"{out}/rejected_files",
    )
    metadata = {
        "source_base": folder,
        "source_files": sorted(
            name
            for name in dump.versions
            if any(category in name for category in MAIN_CATEGORIES)
        ),
        "geocache": cache or Tables(spark, folder).path("geocache"),
        "count_input": establishments.count(),
    }
    write_map_document(features, f"{out}/raw_dump_to_map", metadata)
    return read_map_features(spark, f"{out}/raw_dump_to_map")
