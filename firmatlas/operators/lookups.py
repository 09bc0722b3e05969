"""Code and city lookup tables. Their plans have no joins, so Spark can estimate their size and broadcast them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.text import fold_text, folded, or_empty, trimmed
from firmatlas.operators.columns import existing_columns
from firmatlas.operators.joins import join_many_to_one_salted
from firmatlas.operators.ranking import keep_last_per_key


def filter_first_file(rows: DataFrame) -> DataFrame:
    """Keep the rows of the source file whose name sorts first."""
    return rows.filter(F.col("source_file") == rows.agg(F.min("source_file")).scalar())


def get_code_lookup(
    code_lists: DataFrame,
    category: str,
    first_file_only: bool = False,
    trim: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return a category's ``text`` for each trimmed ``code`` and ``within`` group, keeping the last row read."""
    rows = code_lists.filter(F.col("source_file").contains(category))
    entries = (filter_first_file(rows) if first_file_only else rows).select(
        *within,
        "row_id",
        trimmed("codigo").alias("code"),
        (trimmed if trim else or_empty)("descricao").alias("text")
    )
    return entries.groupBy(*within, "code").agg(
        F.max_by("text", "row_id").alias("text")
    )


def decode(
    rows: DataFrame, code: str, lookup: DataFrame | None, into: str
) -> DataFrame:
    """Add the trimmed code's text from a ``get_code_lookup`` table; '' if it is unmatched or ``lookup`` is None."""
    if lookup is None:
        return rows.withColumn(into, F.lit(""))
    keys = [*lookup.columns[:-2], "_code"]
    spread_by = existing_columns(rows, ["row_id"]) or rows.columns
    joined = join_many_to_one_salted(
        rows.withColumn("_code", trimmed(code)),
        lookup.toDF(*keys, into),
        keys,
        spread_by,
    )
    return joined.drop("_code").fillna("", [into])


def find_city_codes(cities: DataFrame, names: Sequence[str], uf: str) -> dict[str, str]:
    """Look up the named cities in the first city file and return a small mapping from code to input name.

    A file without states cannot disambiguate cities with the same name, so all of their codes are returned.
    If two of the cities share a code, it maps to the one read last.
    """
    input_names = {fold_text(name): name for name in names}
    matched_city = F.when(
        F.col("name").isin(list(input_names)),
        F.struct("row_id", "code", "name", "state"),
    )
    matches_by_file = (
        _normalize_cities(cities)
        .groupBy("source_file")
        .agg(_has_states(), F.collect_list(matched_city).alias("named"))
    )
    return {
        city.code: input_names[city.name]
        for first_file in matches_by_file.orderBy("source_file").take(1)
        for city in sorted(first_file.named)
        if city.state == fold_text(uf) or not first_file.has_states
    }


def resolve_cities(queries: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the candidate ``codes`` for each city file and distinct ``municipio`` and ``uf`` in ``queries``."""
    normalized_cities = _normalize_cities(cities)
    city_files = (
        normalized_cities.groupBy("source_file")
        .agg(_has_states())
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    queries_by_file = (
        queries.select("municipio", "uf")
        .fillna("")
        .distinct()
        .withColumns(
            {"name": folded("municipio"), "state": folded("uf"), "editions": city_files}
        )
        .select("municipio", "uf", "name", "state", F.inline("editions"))
        .withColumn("state", F.expr("if(has_states, state, '')"))
    )
    keys = ["source_file", "name", "state"]
    city_codes = normalized_cities.groupBy(keys).agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )
    return queries_by_file.join(city_codes, keys, "left").select(
        "source_file", "municipio", "uf", F.ifnull("codes", F.array()).alias("codes")
    )


def get_city_names(cities: DataFrame) -> DataFrame:
    """Return the last ``listed_name`` read for each ``codigo_municipio`` across all city files."""
    names = cities.select(
        "row_id",
        or_empty("cod_munic_rf").alias("codigo_municipio"),
        trimmed("nome_municipio").alias("listed_name"),
    )
    return keep_last_per_key(names, ["codigo_municipio"]).drop("row_id")


def _normalize_cities(cities: DataFrame) -> DataFrame:
    return cities.withColumns(
        {
            "code": or_empty("cod_munic_rf"),
            "name": folded("nome_municipio"),
            "state": folded("uf"),
        }
    )


def _has_states() -> Column:
    return F.expr("bool_or(state != '') AS has_states")
