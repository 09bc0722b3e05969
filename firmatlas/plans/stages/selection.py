"""Stages 1 and 2: filter establishments by city and by activity."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.activities import TECHNOLOGY_CNAE_CODES, Codes
from firmatlas.operators.establishments import (
    filter_active_in_cities,
    build_segment_stage,
)
from firmatlas.operators.lookups import find_city_codes
from firmatlas.sinks.tables import write_csv
from firmatlas.sources.tables import Tables
from firmatlas.sources.user_tables import read_stage_table

log = logging.getLogger(__name__)

DEFAULT_CITIES = ("São Carlos", "Araraquara")
DEFAULT_UF = "SP"


def active_by_city(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    cities: Sequence[str] = DEFAULT_CITIES,
    uf: str = DEFAULT_UF,
    require_city: bool = True,
    month: str | None = None,
) -> DataFrame:
    """Stage 1: the active establishments of chosen cities, once each, with address and normalised contacts.

    Names match whatever their accents, case and spacing, and appear in the result as they were typed. The
    job fails if it finds none of the cities, unless ``require_city`` is off. ``month`` (yyyymm) takes one dump
    instead of all that are loaded. The job writes the CSV table ``active_by_city``, sorted by name and number.
    """
    sites = select_city_sites(Tables(spark, tables, month), cities, uf, require_city)
    if out:
        write_csv(sites, f"{out}/active_by_city", ["nome", "cnpj"])
    return sites


def segment_by_activity(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    stage: str | None = None,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    month: str | None = None,
) -> DataFrame:
    """Stage 2: select establishments whose primary or secondary activity is in ``codes``, tagged by which matched.

    ``stage`` is the path of a stored stage 1 output; if omitted, stage 1 runs for the default cities and ``month``,
    if given. The job fails if a required column is missing or there is no valid code. It writes the CSV table
    ``segment_by_activity``, sorted by name and CNPJ.
    """
    sites = (
        read_stage_table(spark, stage)
        if stage
        else select_city_sites(Tables(spark, tables, month), allow_empty=not out)
    )
    segment = build_segment_stage(sites, codes)
    if out:
        write_csv(segment, f"{out}/segment_by_activity", ["nome", "cnpj"])
    return segment


def select_city_sites(
    source: Tables,
    cities: Sequence[str] = DEFAULT_CITIES,
    uf: str = DEFAULT_UF,
    require_city: bool = True,
    allow_empty: bool = False,
) -> DataFrame:
    """Return the stage 1 rows.

    With ``require_city``, raise if no city matches, unless ``allow_empty`` is set and the registry is empty.
    """
    establishments = source["estabelecimentos"]
    city_codes = find_city_codes(source["municipios"], cities, uf)
    if (
        not city_codes
        and require_city
        and not (allow_empty and establishments.isEmpty())
    ):
        raise ValueError(
            f"The city list has no city named {' or '.join(cities)} in {uf}."
        )
    log.info("City codes: %s", city_codes)
    return filter_active_in_cities(establishments, city_codes, uf)
