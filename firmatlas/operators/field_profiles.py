"""Profile the values at each field position of a dump file and check them against the known layouts.

Field count alone cannot distinguish two 30-field layouts. Loading with the wrong one silently puts area codes in the
city name column and phone numbers in the area code column, so layout detection has to inspect the values.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.delimited import split_fields
from firmatlas.functions.registry import as_date
from firmatlas.functions.text import matches_fully, trimmed
from firmatlas.layouts import ESTABLISHMENT_LAYOUTS

_FIELD_KEYS = ["source_file", "position"]
_COUNT_COLUMNS = ["n_values", "n_blank", "n_digits", "n_dates", "n_with_at"]


def _majority_sql(count_sql: str) -> str:
    return f"2 * ({count_sql}) >= n_values - n_blank"


def _mostly_digits_sql(min_length: int, max_length: int) -> str:
    return f"{_majority_sql('n_digits')} AND usual_length BETWEEN {min_length} AND {max_length}"


_MOSTLY_TEXT_SQL = _majority_sql("n_values - n_blank - n_digits - n_with_at")

# Expected format of most non-blank values in each establishment field. Unlisted fields are not checked.
_FIELDS_BY_CHECK = {
    _mostly_digits_sql(
        1, 2
    ): "cnpj_dv identificador_matriz_filial situacao_cadastral motivo_situacao_cadastral",
    _mostly_digits_sql(1, 4): "cnpj_ordem pais codigo_municipio ddd_1 ddd_2 ddd_fax",
    _mostly_digits_sql(1, 8): "cnpj_basico",
    _mostly_digits_sql(6, 8): "cnae_fiscal_principal cep",
    _mostly_digits_sql(6, 11): "telefone_1 telefone_2 fax",
    _majority_sql(
        "n_dates"
    ): "data_situacao_cadastral data_inicio_atividade data_situacao_especial",
    _majority_sql("n_with_at"): "email",
    _MOSTLY_TEXT_SQL: "nome_fantasia nome_cidade_exterior tipo_logradouro logradouro bairro municipio situacao_especial",
    f"{_MOSTLY_TEXT_SQL} AND usual_length = 2": "uf",
}


def profile_fields(records: DataFrame, count_distinct: bool = True) -> DataFrame:
    """Profile the untrimmed values for each ``source_file`` and 1-based ``position`` present in its records.

    Out of ``n_values`` in total, ``n_blank`` are blank, ``n_digits`` are all digits, ``n_dates`` are dates and
    ``n_with_at`` contain '@'. For non-blank values, ``n_distinct`` is the distinct count, ``usual_length`` the most
    frequent length (the shortest on ties) and ``max_length`` the maximum. Both lengths are 0 if all values are blank.

    Duplicate values are pre-aggregated before being shuffled and checked. If ``count_distinct`` is false, the values
    themselves are never shuffled.
    """
    fields = records.select(
        "source_file",
        F.posexplode_outer(split_fields(F.col("line"))).alias("place", "value"),
    )
    values = fields.selectExpr("source_file", "place + 1 AS position", "value")
    values = (
        values.groupBy(*_FIELD_KEYS, "value").count()
        if count_distinct
        else values.withColumn("count", F.lit(1))
    )
    is_blank = trimmed("value") == ""
    conditions = (
        F.lit(True),
        is_blank,
        matches_fully("value", "[0-9]+"),
        F.isnotnull(as_date("value")),
        F.col("value").contains("@"),
    )
    counts_by_length = values.groupBy(
        *_FIELD_KEYS, F.when(is_blank, 0).otherwise(F.length("value")).alias("length")
    ).agg(
        *(
            _count_values_where(condition).alias(name)
            for name, condition in zip(_COUNT_COLUMNS, conditions)
        ),
        F.count_if(~is_blank).alias("n_distinct"),
    )
    return counts_by_length.groupBy(_FIELD_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in _COUNT_COLUMNS + ["n_distinct"] * count_distinct
        ),
        F.expr("max_by(length, struct(n_values - n_blank, -length)) AS usual_length"),
        F.expr("max(length) AS max_length"),
    )


def find_layout_mismatches(
    profile: DataFrame, widths: Mapping[str, int]
) -> dict[str, dict[str, list[int]]]:
    """Return the positions that fail the format checks, per establishment file and known layout of the same width.

    A position with only blank values matches any field. Layouts are listed in order of preference.
    """
    mismatch_exprs = [
        F.collect_list(F.when(~_matches_expected_format(fields), F.col("position")))
        for fields in ESTABLISHMENT_LAYOUTS.values()
    ]
    mismatches = defaultdict(dict)
    for name, *positions_per_layout in (
        profile.groupBy("source_file").agg(*map(F.sort_array, mismatch_exprs)).collect()
    ):
        for (layout, fields), positions in zip(
            ESTABLISHMENT_LAYOUTS.items(), positions_per_layout
        ):
            if widths.get(name) == len(fields):
                mismatches[name][layout] = positions
    return dict(mismatches)


def choose_best_layout(mismatches: Mapping[str, list[int]]) -> str:
    """Return the first layout with the fewest mismatches, given one file's result from ``find_layout_mismatches``."""
    return min(mismatches, key=lambda layout: len(mismatches[layout]))


def _count_values_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _matches_expected_format(fields: list[str]) -> Column:
    cases = [
        f"WHEN position = {fields.index(field) + 1} THEN {condition}"
        for condition, names in _FIELDS_BY_CHECK.items()
        for field in names.split()
        if field in fields
    ]
    return F.expr(
        f"CASE WHEN n_values = n_blank THEN true {' '.join(cases)} ELSE true END"
    )
