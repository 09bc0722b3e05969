"""Extract the records for selected cities while reading a raw national dump."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.delimited import extract_first_field
from firmatlas.functions.registry import pad_cnpj_base, is_active
from firmatlas.layouts import (
    CITIES,
    COMPANIES,
    COMPANY_FIELDS,
    ESTABLISHMENTS,
    MAIN_CATEGORIES,
    PARTNER_FIELDS,
    PARTNERS,
)
from firmatlas.operators.columns import union_all
from firmatlas.operators.dump_parsing import (
    ParsedDump,
    city_records,
    establishment_records,
    select_named_fields,
)
from firmatlas.operators.joins import semi_join_skewed
from firmatlas.operators.lookups import find_city_codes
from firmatlas.plans.audits.records import MEASURED_COLUMNS
from firmatlas.plans.stages.selection import DEFAULT_CITIES, DEFAULT_UF
from firmatlas.scratch import materialize
from firmatlas.sinks.tables import replacing, save
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)

_TABLE_BY_CATEGORY = {
    ESTABLISHMENTS: "estabelecimentos",
    COMPANIES: "empresas",
    PARTNERS: "socios",
}
_SELECTED_FIELDS = {
    ESTABLISHMENTS: [
        *MEASURED_COLUMNS,
        "ddd_1",
        "telefone_1",
        "ddd_2",
        "telefone_2",
        "ddd_fax",
        "fax",
        "email",
    ],
    COMPANIES: [
        "cnpj_basico",
        "razao_social",
        "qualificacao_responsavel",
        "capital_social",
        "porte_empresa",
    ],
    PARTNERS: PARTNER_FIELDS,
}


def regional_dump_extract(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    *,
    cities: Sequence[str] = DEFAULT_CITIES,
    uf: str = DEFAULT_UF,
    city_list: str | None = None,
    pattern: str | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Extract the given cities' active establishments, with their company and partner records, from raw files.

    ``folder`` contains the files, optionally filtered by ``pattern``, or a ``wrapped_lines`` table of their lines.
    ``city_list`` is a folder containing the ``municipios`` table or a raw city file, and defaults to ``folder``. See
    ``load_establishment_files`` for ``layout``. The job fails if no city matches or any of the three file categories
    is missing.

    The full dump is never persisted. An establishment line is parsed only if its raw bytes contain the state and one
    of the city codes, and a company or partner line only if its first field matches a selected company.

    Each result row holds a record's selected values in ``fields``. The job writes them as named columns to the tables
    ``estabelecimentos``, ``empresas`` and ``socios`` in ``regional_dump_extract``, which are replaced together.
    """
    dump = DumpFiles(spark, folder, MAIN_CATEGORIES, pattern, table="wrapped_lines")
    city_codes = find_city_codes(_load_cities(spark, city_list or folder), cities, uf)
    if dump.versions or out:
        dump.require(MAIN_CATEGORIES)
        if not city_codes:
            raise ValueError(
                f"The city list has no city named {' or '.join(cities)} in {uf}."
            )
    extracts = _filter_regional_records(
        ParsedDump(dump, rejoin=True), list(city_codes), uf, layout
    )
    if out:
        extracts = _write_and_reload(spark, extracts, f"{out}/regional_dump_extract")
    return union_all(
        df.select(
            "row_id",
            "source_file",
            F.lit(category).alias("category"),
            "company",
            F.array(_SELECTED_FIELDS[category]).alias("fields"),
        )
        for category, df in extracts.items()
    )


def _load_cities(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return (
        tables["municipios"]
        if "municipios" in tables
        else city_records(ParsedDump(DumpFiles(spark, folder, [CITIES])))
    )


def _filter_regional_records(
    parsed: ParsedDump, city_codes: list[str], uf: str, layout: str | None
) -> dict[str, DataFrame]:
    def select_output_columns(category: str, records: DataFrame) -> DataFrame:
        return records.select(
            "row_id",
            "source_file",
            pad_cnpj_base().alias("company"),
            *_SELECTED_FIELDS[category],
        )

    candidates = establishment_records(
        parsed.of_category(ESTABLISHMENTS), layout, holding=[city_codes, [uf]]
    )
    establishments = candidates.filter(
        (F.col("uf") == uf) & F.col("codigo_municipio").isin(city_codes) & is_active()
    )
    extracts = {
        ESTABLISHMENTS: materialize(
            select_output_columns(ESTABLISHMENTS, establishments)
        )
    }
    for category, fields in ((COMPANIES, COMPANY_FIELDS), (PARTNERS, PARTNER_FIELDS)):
        keyed = parsed.of_category(category).records.withColumn(
            "company", extract_first_field(F.col("line"))
        )
        extracts[category] = select_output_columns(
            category,
            select_named_fields(
                semi_join_skewed(keyed, extracts[ESTABLISHMENTS], ["company"]), fields
            ),
        )
    return extracts


def _write_and_reload(
    spark: SparkSession, extracts: dict[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    with replacing(spark, folder) as target:
        for category, df in extracts.items():
            log.info(
                "Kept %d %s records",
                save(df, Tables(spark, target).path(_TABLE_BY_CATEGORY[category])),
                category,
            )
    stored = Tables(spark, folder)
    return {
        category: spark.read.schema(df.schema).parquet(
            stored.path(_TABLE_BY_CATEGORY[category])
        )
        for category, df in extracts.items()
    }
