"""Registry file layouts and input table schemas."""

# Maps each dump file category to the file name stem of the archives it is published in.
ARCHIVE_STEMS = {
    "ESTABELE": "Estabelecimentos",
    "EMPRECSV": "Empresas",
    "SOCIOCSV": "Socios",
    "MUNICCSV": "Municipios",
    "CNAECSV": "Cnaes",
    "QUALSCSV": "Qualificacoes",
    "PAISCSV": "Paises",
}
CATEGORIES = tuple(ARCHIVE_STEMS)
ESTABLISHMENTS, COMPANIES, PARTNERS, CITIES, ACTIVITIES, ROLES, COUNTRIES = CATEGORIES
MAIN_CATEGORIES = (ESTABLISHMENTS, COMPANIES, PARTNERS)
LOOKUP_CATEGORIES = (CITIES, ACTIVITIES, ROLES, COUNTRIES)

# The fields of the dump files, in file order.
ESTABLISHMENT_FIELDS = """
    cnpj_basico cnpj_ordem cnpj_dv identificador_matriz_filial nome_fantasia situacao_cadastral
    data_situacao_cadastral motivo_situacao_cadastral nome_cidade_exterior pais data_inicio_atividade
    cnae_fiscal_principal cnaes_secundarios tipo_logradouro logradouro numero complemento bairro cep uf
    codigo_municipio municipio ddd_1 telefone_1 ddd_2 telefone_2 ddd_fax fax email situacao_especial
    data_situacao_especial
""".split()
COMPANY_FIELDS = """
    cnpj_basico razao_social natureza_juridica qualificacao_responsavel capital_social porte_empresa
    ente_federativo_responsavel
""".split()
PARTNER_FIELDS = """
    cnpj_basico identificador_socio nome_socio_razao_social cnpj_cpf_socio cod_qualificacao_socio
    data_entrada_sociedade cod_pais cpf_representante_legal nome_representante_legal
    cod_qualificacao_representante faixa_etaria
""".split()
CNPJ_FIELDS = ESTABLISHMENT_FIELDS[:3]

# Known establishment file layouts. A file's layout is inferred as the first one with a matching field count.
ESTABLISHMENT_LAYOUTS = {
    "complete": ESTABLISHMENT_FIELDS,
    "without_fax_area": [field for field in ESTABLISHMENT_FIELDS if field != "ddd_fax"],
    "without_city_name": [
        field for field in ESTABLISHMENT_FIELDS if field != "municipio"
    ],
}
ESTABLISHMENT_WIDTHS = sorted(
    {len(fields) for fields in ESTABLISHMENT_LAYOUTS.values()}
)

# Within each month, loaded tables are partitioned by dump file.
FILE_PARTITION_COLUMN = "dump_file"
# Bucketing column for the company store tables. All rows of a company have the same value.
COMPANY_HASH_COLUMN = "company_hash"

# Columns that the stages pass through when present in their input.
SITE_COLUMNS = "nome nome_fantasia endereco cnae_fiscal_principal cnaes_secundarios municipio uf".split()
CONTACT_COLUMNS = """
    email ddd_1 telefone_1 ddd_2 telefone_2 fax telefone_1_full telefone_2_full telefones_norm
""".split()

GEOCACHE_FIELDS = ["query", "latitude", "longitude"]
GEOCODER_RESPONSE_FIELDS = "provider city uf street postalcode free_text lat lon place_class place_type display".split()


def _build_string_schema(prefix_ddl: str, fields: list[str]) -> str:
    return ", ".join([prefix_ddl, *(f"{field} string" for field in fields)])


_LINEAGE_SCHEMA = "row_id bigint, source_file string"

SCHEMAS = {
    "estabelecimentos": _build_string_schema(_LINEAGE_SCHEMA, ESTABLISHMENT_FIELDS),
    "empresas": _build_string_schema(_LINEAGE_SCHEMA, COMPANY_FIELDS),
    "socios": _build_string_schema(_LINEAGE_SCHEMA, PARTNER_FIELDS),
    "municipios": _build_string_schema(
        _LINEAGE_SCHEMA, ["cod_munic_rf", "nome_municipio", "uf"]
    ),
    "code_lists": _build_string_schema(_LINEAGE_SCHEMA, ["codigo", "descricao"]),
    "lookups": _build_string_schema(
        "source_file string", ["codigo", "descricao", "uf", "descricao_norm"]
    ),
    "dump_lines": f"{_LINEAGE_SCHEMA}, raw_line binary",
    "wrapped_lines": f"{_LINEAGE_SCHEMA}, raw_line binary",
    "geocache": _build_string_schema("row_id bigint", GEOCACHE_FIELDS),
    "geocoder_answers": _build_string_schema(
        "answer_id bigint, asked_at timestamp", GEOCODER_RESPONSE_FIELDS
    ),
    "city_boxes": "box_id bigint, city string, uf string, boundingbox array<string>",
    "map_documents": "map_id bigint, file_name string, body string",
    "mirror_links": "folder string, href string",
}
