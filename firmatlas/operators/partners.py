"""Join partners to establishments and aggregate the result into one record per establishment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.contacts import (
    PARTNER_KEYWORDS,
    cell_values,
    find_columns_by_keyword,
    find_contact_columns,
)
from firmatlas.functions.registry import PARTNER_TYPE_CODES, partner_kind
from firmatlas.functions.text import digits, or_empty, trimmed
from firmatlas.layouts import CONTACT_COLUMNS, COUNTRIES, ROLES, SITE_COLUMNS
from firmatlas.operators.columns import existing_columns, with_missing_as_empty
from firmatlas.operators.establishments import filter_valid_cnpj
from firmatlas.operators.grouping import (
    first_nonblank,
    collect_distinct_cell_values,
    collect_ordered_list,
)
from firmatlas.operators.joins import assert_unique_keys, join_to_one_balanced
from firmatlas.operators.lookups import get_code_lookup, decode
from firmatlas.operators.ranking import top_n_per_key, keep_first_per_key
from firmatlas.operators.snapshots import month_number, with_company

PARTNER_NAME_COLUMN = "nome_socio_razao_social"
MAX_NAMES_SHOWN = 20

_COMPANY_COLUMNS = [
    "razao_social",
    "cnpj",
    *SITE_COLUMNS,
    "porte_empresa_txt",
    "capital_social",
    *CONTACT_COLUMNS,
]
_PARTNER_COLUMNS = """
    identificador_socio identificador_socio_txt nome_socio_razao_social doc_socio cod_qualificacao_socio
    qualificacao_socio_txt data_entrada_sociedade cod_pais pais_txt doc_representante
    nome_representante_legal cod_qualificacao_representante qualificacao_representante_txt faixa_etaria
""".split()

# Maps enrichment record fields to their source columns.
_COMPANY_ATTRIBUTES = {
    "razao_social": "razao_social",
    "porte": "porte_empresa_txt",
    "capital_social": "capital_social",
}


def filter_by_partner_type(partners: DataFrame, partner_type: str) -> DataFrame:
    """Filter partners by type: individuals (PF), companies (PJ), foreigners (EXT) or ALL."""
    if partner_type == "ALL":
        return partners
    if partner_type not in PARTNER_TYPE_CODES:
        raise ValueError(
            f"The partner kind must be ALL, PF, PJ or EXT, not {partner_type!r}."
        )
    return partners.filter(
        F.col("identificador_socio") == PARTNER_TYPE_CODES[partner_type]
    )


def get_listed_companies(establishments: DataFrame) -> DataFrame:
    """Deduplicate establishments by ``cnpj_basico``, keeping the lowest ``row_id`` or, if absent, lowest ``cnpj``."""
    valid = filter_valid_cnpj(establishments).withColumn(
        "cnpj_basico", F.substring("cnpj", 1, 8)
    )
    deduplicated = keep_first_per_key(
        valid, ["cnpj_basico"], existing_columns(establishments, ["row_id", "cnpj"])
    )
    validated = assert_unique_keys(
        deduplicated, ["cnpj_basico"], "listed establishment"
    )
    return validated.select(
        "cnpj_basico", *existing_columns(establishments, _COMPANY_COLUMNS)
    )


def get_company_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Join partners to ``get_listed_companies`` output, decoding their type and normalizing documents to digits."""
    joined = join_to_one_balanced(
        partners, companies, ["cnpj_basico"], ["row_id"], "inner"
    ).fillna("")
    return joined.withColumns(
        {
            "identificador_socio_txt": partner_kind(),
            "doc_socio": digits("cnpj_cpf_socio"),
            "doc_representante": digits("cpf_representante_legal"),
        }
    )


def add_partners(
    establishments: DataFrame,
    partners: DataFrame,
    code_lists: DataFrame,
    decode_countries: bool = True,
) -> DataFrame:
    """Return the partner rows of each listed company, with roles and, optionally, the country decoded."""
    roles = get_code_lookup(code_lists, ROLES, first_file_only=True)
    country_names = (
        get_code_lookup(code_lists, COUNTRIES, first_file_only=True)
        if decode_countries
        else None
    )
    return (
        get_company_partners(get_listed_companies(establishments), partners)
        .transform(decode, "cod_qualificacao_socio", roles, "qualificacao_socio_txt")
        .transform(
            decode,
            "cod_qualificacao_representante",
            roles,
            "qualificacao_representante_txt",
        )
        .transform(decode, "cod_pais", country_names, "pais_txt")
        .select(
            "row_id",
            *existing_columns(establishments, _COMPANY_COLUMNS),
            *_PARTNER_COLUMNS,
        )
    )


def select_enrichment_columns(company_partners: DataFrame) -> DataFrame:
    """Select only the columns that ``build_enrichment_records`` reads, so Spark can prune the unused lookups."""
    emails, phones = find_contact_columns(company_partners.columns).values()
    return company_partners.select(
        *existing_columns(
            company_partners,
            ["row_id", "cnpj", PARTNER_NAME_COLUMN, *_COMPANY_ATTRIBUTES.values()],
        ),
        *emails,
        *phones,
    )


def build_enrichment_records(company_partners: DataFrame) -> DataFrame:
    """Aggregate partner rows, in ``row_id`` order, into one nested record per ``cnpj``.

    Contact columns are detected by name. Each partner entry uses the partner-specific contact columns, falling
    back to the company's if there are none. An input without a ``cnpj`` column produces no records.
    """
    contact_cols = find_contact_columns(company_partners.columns)
    valid = filter_valid_cnpj(
        with_missing_as_empty(
            company_partners,
            ["cnpj", PARTNER_NAME_COLUMN, *_COMPANY_ATTRIBUTES.values()],
        )
    )
    has_name = trimmed(PARTNER_NAME_COLUMN) != ""

    partner_contacts = {
        field: cell_values(
            *find_columns_by_keyword(columns, PARTNER_KEYWORDS) or columns
        )
        for field, columns in contact_cols.items()
    }
    entry = F.struct(
        trimmed(PARTNER_NAME_COLUMN).alias("name"),
        *[
            _null_if_empty(partner_contacts[field]).alias(field)
            for field in partner_contacts
        ],
    )
    records = valid.groupBy("cnpj").agg(
        *[
            first_nonblank(column).alias(field)
            for field, column in _COMPANY_ATTRIBUTES.items()
        ],
        collect_ordered_list(F.when(has_name, entry)).alias("named"),
    )
    placeholders = _build_placeholder_entries(
        valid.filter(~has_name & F.lit(PARTNER_NAME_COLUMN in company_partners.columns))
    )
    return (
        records.join(collect_distinct_cell_values(valid, "cnpj", contact_cols), "cnpj")
        .join(placeholders, "cnpj", "left")
        .selectExpr(
            "cnpj",
            *_COMPANY_ATTRIBUTES,
            *contact_cols,
            "size(named) AS n_socios",
            "if(size(named) > 0 OR nameless IS NULL, named, nameless) AS socios",
        )
    )


def count_partners(partners: DataFrame) -> DataFrame:
    """Count the named partners (``n_socios``) of each ``company`` in the latest ``edition`` in which it has rows."""
    return (
        _with_edition_and_name(partners)
        .groupBy("company", "edition")
        .agg(F.expr("count_if(name != '') AS n"))
        .groupBy("company")
        .agg(
            F.max("edition").alias("edition"),
            F.max_by("n", "edition").alias("n_socios"),
        )
    )


def build_partner_name_lists(
    partners: DataFrame, max_names: int = MAX_NAMES_SHOWN
) -> DataFrame:
    """Return each company's current partner count, the first ``max_names`` names and the number of names omitted.

    Names beyond the limit are dropped before the shuffle, so companies with many partners, such as cooperatives,
    do not cause skew.
    """
    top_names = (
        top_n_per_key(
            _with_edition_and_name(partners).filter("name != ''"),
            ["company", "edition"],
            ["row_id"],
            max_names,
        )
        .groupBy("company", "edition")
        .agg(collect_ordered_list(F.col("name")).alias("names"))
    )
    name_lists = count_partners(partners).join(
        top_names, ["company", "edition"], "left"
    )
    return name_lists.selectExpr(
        "company",
        "n_socios",
        "ifnull(names, array()) AS names",
        f"greatest(n_socios - {max_names}, 0) AS n_more",
    )


def _with_edition_and_name(partners: DataFrame) -> DataFrame:
    return with_company(partners).withColumns(
        {"edition": month_number(), "name": trimmed(PARTNER_NAME_COLUMN)}
    )


def _null_if_empty(values: Column) -> Column:
    return F.when(F.size(values) > 0, values)


def _build_placeholder_entries(unnamed_partners: DataFrame) -> DataFrame:
    """Build one placeholder entry per distinct blank name value, to show that the company does have partners."""
    blank_names = unnamed_partners.groupBy(
        "cnpj", or_empty(PARTNER_NAME_COLUMN).alias("name")
    ).agg(F.min("row_id").alias("row_id"))
    null_array = F.lit(None).cast("array<string>")
    entry = F.struct("name", null_array.alias("emails"), null_array.alias("phones"))
    top_blank_names = top_n_per_key(blank_names, ["cnpj"], ["row_id"], MAX_NAMES_SHOWN)
    return top_blank_names.groupBy("cnpj").agg(
        collect_ordered_list(entry).alias("nameless")
    )
