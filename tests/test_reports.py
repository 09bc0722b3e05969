"""Tests for the report jobs on small synthetic registries, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from firmatlas import jobs
from firmatlas.plans.audits.records import MEASURED_COLUMNS
from firmatlas.plans.market import activities
from tests.support import get_file_mtimes, rows_of, write_tables

SOFTWARE = "6201501"
HOSTING = "6311900"
BAKERY = "1091102"


def make_establishment(
    company: str, branch: str = "1", month: int = 9, file: int = 0, **fields
) -> dict:
    defaults = {
        "cnpj_basico": company,
        "cnpj_ordem": branch,
        "cnpj_dv": "0",
        "situacao_cadastral": "02",
    }
    return {"source_file": f"K20250{month}.ESTABELE{file}.csv"} | defaults | fields


def make_company(company: str, month: int = 9, **fields) -> dict:
    return {
        "source_file": f"K20250{month}.EMPRECSV0.csv",
        "cnpj_basico": company,
    } | fields


def make_partner(
    company: str, name: str, document: str = "***1**", month: int = 9, **fields
) -> dict:
    person_fields = {
        "identificador_socio": "2",
        "nome_socio_razao_social": name,
        "cnpj_cpf_socio": document,
    }
    return (
        {"source_file": f"K20250{month}.SOCIOCSV0.csv", "cnpj_basico": company}
        | person_fields
        | fields
    )


def code(category: str, value: str, text: str, month: int = 9) -> dict:
    return {
        "source_file": f"F.K03200$Z.D20250{month}.{category}.csv",
        "codigo": value,
        "descricao": text,
    }


def make_point(query: str, latitude: float | str, longitude: float | str) -> dict:
    return {"query": query, "latitude": str(latitude), "longitude": str(longitude)}


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda job, **tables: rows_of(job(spark, write_tables(tmp_path, **tables)))


def test_snapshot_changes_compares_first_row_per_key_in_two_latest_snapshots(result_of):
    older_rows = [
        make_establishment("1", month=8, uf="SP"),
        make_establishment("2", month=8),
        make_establishment("4", month=8, cep="01"),
        make_establishment("5", month=7),
    ]
    latest_rows = [
        make_establishment("01", uf="sp", email="", cep="1"),
        make_establishment("3"),
        make_establishment("4", cep="01"),
        make_establishment("4", cep="02"),
    ]
    assert result_of(
        jobs.snapshot_changes, estabelecimentos=older_rows + latest_rows
    ) == [
        ("00000001000100", "changed", ["cep", "uf"]),
        ("00000002000100", "removed", []),
        ("00000003000100", "added", []),
    ]
    assert result_of(jobs.snapshot_changes, estabelecimentos=latest_rows) == []


def test_partner_changes_ignores_formatting_differences_and_missing_files(result_of):
    july_rows = [
        make_partner("1", "José", month=7),
        make_partner("1", "ANA", month=7),
        make_partner("2", "GONE", month=7),
    ]
    august_rows = [
        make_partner("01", " JOSE ", "1", month=8),
        make_partner("1", "BIA", month=8),
        make_partner("1", "", "", month=8),
    ]
    assert result_of(
        jobs.partner_changes,
        socios=[
            *july_rows,
            *august_rows,
            make_partner("2", "BACK"),
            make_partner("", "NOBODY"),
        ],
    ) == [
        ("00000001", "202508", "ANA", "1", "left"),
        ("00000001", "202508", "BIA", "1", "joined"),
    ]


def test_duplicate_key_audit_distinguishes_duplicates_from_conflicts_within_month(
    result_of,
):
    establishments = [
        make_establishment("1"),
        make_establishment("01", file=1, uf=""),
        make_establishment("1", month=8),
        make_establishment("2", uf="SP"),
        make_establishment("2", uf="RJ"),
    ]
    companies = [
        make_company(""),
        make_company(""),
        make_company("3", razao_social="A"),
        make_company("3", razao_social="a"),
        make_company("3", razao_social="a"),
    ]
    assert result_of(
        jobs.duplicate_key_audit, estabelecimentos=establishments, empresas=companies
    ) == [
        ("empresas", "202509", "00000003", 3, 1, 2, 3),
        ("estabelecimentos", "202509", "00000001000100", 2, 2, 1, 1),
        ("estabelecimentos", "202509", "00000002000100", 2, 1, 2, 4),
    ]


def test_orphan_code_audit_trims_keys_without_padding(result_of):
    establishments = [
        make_establishment(" 01 ", cnae_fiscal_principal="5"),
        make_establishment("1", cnae_fiscal_principal="7"),
        make_establishment("1"),
        make_establishment("\t"),
    ]
    lookup_rows = [code("CNAECSV", "7 ", "x"), code("QUALSCSV", "5", "y")]
    companies = [make_company("01", month=7, qualificacao_responsavel="5")]
    assert result_of(
        jobs.orphan_code_audit,
        estabelecimentos=establishments,
        empresas=companies,
        code_lists=lookup_rows,
    ) == [
        ("empresas.qualificacao_responsavel", 1, 0, 0, 0),
        ("estabelecimentos.cnae_fiscal_principal", 4, 2, 1, 1),
        ("estabelecimentos.cnpj_basico", 4, 1, 2, 1),
        ("estabelecimentos.codigo_municipio", 4, 4, 0, 0),
        ("socios.cnpj_basico", 0, 0, 0, 0),
        ("socios.cod_pais", 0, 0, 0, 0),
        ("socios.cod_qualificacao_socio", 0, 0, 0, 0),
    ]


def test_segment_rollup_counts_company_capital_once_per_group(result_of):
    locations = [("1", "1", "A"), ("1", "2", "A"), ("1", "3", "B"), ("2", "1", "A")]
    establishments = [
        make_establishment(
            company, branch, uf="SP", codigo_municipio=city, cnaes_secundarios=SOFTWARE
        )
        for company, branch, city in locations
    ]
    companies = [
        make_company("1", 8, capital_social="9,00"),
        make_company("1", capital_social="10,50", porte_empresa="5"),
    ]
    assert result_of(
        jobs.segment_rollup,
        estabelecimentos=[*establishments, make_establishment("3", uf="SP")],
        empresas=companies,
    ) == [
        ("city", "SP", "A", "", 1, 1, Decimal(0)),
        ("city", "SP", "A", "Demais", 2, 1, Decimal("10.5")),
        ("city", "SP", "B", "Demais", 1, 1, Decimal("10.5")),
        ("country", "", "", "", 1, 1, Decimal(0)),
        ("country", "", "", "Demais", 3, 1, Decimal("10.5")),
        ("state", "SP", "", "", 1, 1, Decimal(0)),
        ("state", "SP", "", "Demais", 3, 1, Decimal("10.5")),
    ]


def test_openings_closings_ignores_invalid_dates(result_of):
    lifecycles = [("20200131", "8", "20191201"), ("20200101", "02", "20200301")]
    lifecycles += [("20200230", "08", "20200115"), ("18991231", "08", "")]
    establishments = [
        make_establishment(
            str(i),
            data_inicio_atividade=start_date,
            situacao_cadastral=status,
            data_situacao_cadastral=status_date,
        )
        for i, (start_date, status, status_date) in enumerate(lifecycles)
    ]
    assert result_of(jobs.openings_closings, estabelecimentos=establishments) == [
        ("", False, date(2019, 12, 1), 0, 1, -1),
        ("", False, date(2020, 1, 1), 2, 1, 0),
    ]


def test_top_activities_breaks_ties_by_code_and_computes_share_over_all_activities(
    result_of,
):
    establishments = [
        make_establishment(str(n), codigo_municipio="A", cnae_fiscal_principal=value)
        for n, value in enumerate("99654321 ")
    ]
    lookup_rows = [code("CNAECSV", "9", "old"), code("CNAECSV", " 9", " new ")]
    expected = [
        ("A", 1, "9", "new", 2, 0.25),
        *(("A", rank, str(rank - 1), "", 1, 0.125) for rank in (2, 3, 4, 5)),
    ]
    assert (
        result_of(
            jobs.top_activities, estabelecimentos=establishments, code_lists=lookup_rows
        )
        == expected
    )


@pytest.mark.parametrize("codes_per_block", [1, 2, 128])
def test_activity_pairs_is_independent_of_block_size(
    result_of, monkeypatch, codes_per_block
):
    monkeypatch.setattr(activities, "CODES_PER_BLOCK", codes_per_block)
    secondary_codes = [
        f"{HOSTING},{BAKERY}{SOFTWARE},{HOSTING}",
        f"{SOFTWARE},{HOSTING}",
        BAKERY,
        BAKERY,
        "",
    ]
    establishments = [
        make_establishment(str(i), cnaes_secundarios=codes)
        for i, codes in enumerate(secondary_codes)
    ]
    assert result_of(jobs.activity_pairs, estabelecimentos=establishments) == [
        (BAKERY, SOFTWARE, 1, 3, 2, 4 / 6),
        (BAKERY, HOSTING, 1, 3, 2, 4 / 6),
        (SOFTWARE, HOSTING, 2, 2, 2, 2.0),
    ]


def test_partner_portfolios_counts_each_current_company_once(result_of):
    partners = [
        make_partner("1", "Ána", data_entrada_sociedade="20100230"),
        make_partner("1", "ANA"),
        make_partner("3", "ANA", month=8),
    ]
    partners += [
        make_partner("2", "ana", data_entrada_sociedade="20150101"),
        make_partner("3", "ANA", "2"),
    ]
    partners += [make_partner(company, "NO DOCUMENT", "") for company in "12"]
    tables = {
        "socios": partners,
        "empresas": [
            make_company("1", capital_social="2,50"),
            make_company("2", capital_social="much"),
        ],
        "estabelecimentos": [
            make_establishment("1"),
            make_establishment("1", "2"),
            make_establishment("2", month=8),
            make_establishment("2", situacao_cadastral="08"),
        ],
    }
    assert result_of(jobs.partner_portfolios, **tables) == [
        ("ANA", "1", 2, 1, Decimal("2.5"), date(2015, 1, 1))
    ]


def test_branch_networks_counts_locations_of_active_branches_only(result_of):
    closed_head_office = {
        "identificador_matriz_filial": "1",
        "situacao_cadastral": "08",
    }
    establishments = [
        make_establishment("1", "3", uf="MG", **closed_head_office),
        make_establishment("1", "2", uf="RJ", **closed_head_office),
        make_establishment("1", uf="SP", codigo_municipio=" "),
    ]
    establishments += [
        make_establishment("2"),
        make_establishment("2", "2"),
        make_establishment("3"),
        make_establishment("3"),
    ]
    assert result_of(jobs.branch_networks, estabelecimentos=establishments) == [
        ("00000001", 3, 1, 1, 0, "00000001000200", "RJ"),
        ("00000002", 2, 2, 0, 0, None, None),
    ]


def test_shared_contacts_requires_multiple_companies(result_of):
    establishments = [
        make_establishment(
            "1",
            email="A@x; a@X / own@x",
            ddd_1="16",
            telefone_1="3333",
            logradouro="São João",
        ),
        make_establishment("1", "2", email="a@x,own@x"),
        make_establishment(
            "2", email=" a@x", telefone_2="55163333", logradouro="SAO  JOAO"
        ),
        make_establishment("3", email="own@x", situacao_cadastral="08"),
    ]
    assert result_of(jobs.shared_contacts, estabelecimentos=establishments) == [
        ("address", "SAO JOAO", 2, 2),
        ("email", "a@x", 2, 3),
        ("phone", "+55163333", 2, 2),
    ]


def test_dense_cells_connect_diagonally_but_not_across_sparse_cells(result_of):
    coordinates = (
        [(-0.001, -0.001)] * 2
        + [(0, 0)] * 3
        + [(0, 0.01)]
        + [(0, 0.02)] * 2
        + [(86, 0)] * 2
    )
    geocache_rows = [
        make_point(str(i), *lat_lon) for i, lat_lon in enumerate(coordinates)
    ] + [make_point("0", 0, 0.01)]
    assert result_of(jobs.map_dense_areas, geocache=geocache_rows) == [
        (-1, -1, 2, -1, -1, 2, 5),
        (0, 0, 3, -1, -1, 2, 5),
        (2, 0, 2, 2, 0, 1, 2),
    ]


def test_geocode_coverage_distinguishes_located_failed_and_pending(result_of):
    establishments = [
        make_establishment(str(i), codigo_municipio="1", logradouro=street)
        for i, street in enumerate("ABCDD")
    ]
    geocache_rows = [
        make_point("A", 1, 1),
        make_point("A", "", ""),
        make_point("B", "", ""),
        make_point("B", 1, 1),
    ]
    geocache_rows += [make_point("C", 90, 1), make_point("d", 1, 1)]
    assert result_of(
        jobs.geocode_coverage, estabelecimentos=establishments, geocache=geocache_rows
    ) == [("", "1", 5, 1, 2, 2, 1, 0.2)]


@pytest.mark.parametrize(
    "options, rows_per_batch, n_batches",
    [
        ({"memory_mb": 2, "memory_share": 0.5}, 4, 3),
        ({"memory_mb": 100, "max_batch_mb": 2}, 8, 2),
        ({"memory_mb": 1, "memory_share": 0.1}, 2, 5),
        ({"memory_mb": 100}, 20, 1),
    ],
)
def test_batch_size_follows_memory_budget_within_row_limits(
    spark, tmp_path, options, rows_per_batch, n_batches
):
    """The input has ten rows of 0.25 MiB each, including 57 bytes of overhead per cell."""
    row = {
        "source_file": "K202509.ESTABELE0.csv",
        "nome_fantasia": "x" * (2**18 - 57 * len(MEASURED_COLUMNS)),
    }
    tables = write_tables(tmp_path, estabelecimentos=[row] * 10)
    advice = jobs.batch_size_advice(
        spark, tables, min_rows=2, max_rows=20, **options
    ).first()
    assert advice[-2:] == (rows_per_batch, n_batches)


def test_registry_check_assigns_first_matching_outcome_to_each_prospect(result_of):
    establishments = [
        make_establishment("1", nome_fantasia=" A", email=" a@x ", logradouro="R"),
        make_establishment("1", situacao_cadastral="08"),
    ]
    establishments += [
        make_establishment("2", situacao_cadastral="8"),
        make_establishment("3", situacao_cadastral=None),
        make_establishment("4", month=8),
    ]
    cnpjs = [
        "00.000.001/0001-00",
        "00000001000100",
        *(f"0000000{company}000100" for company in "2345"),
        "1",
        None,
    ]
    prospects = [{"cnpj": cnpj} for cnpj in cnpjs]
    result = result_of(
        jobs.check_list_against_registry,
        estabelecimentos=establishments,
        prospects=prospects,
    )
    assert (
        [row[2] for row in result]
        == "active active closed inactive vanished unknown bad_number bad_number".split()
    )
    assert result[0] == (1, "00000001000100", "active", "202509", " A", "R", "a@x", "")
    assert result[-1] == (8, "", "bad_number", None, None, None, None, None)


def test_backfill_processes_each_month_partition_independently(spark, tmp_path, out):
    tables = write_tables(
        tmp_path / "tables",
        estabelecimentos=[
            make_establishment("1", month=month, cnae_fiscal_principal=SOFTWARE)
            for month in (8, 9)
        ],
        empresas=[
            make_company("1", 8, razao_social="OLD", qualificacao_responsavel="5")
        ],
        socios=[
            make_partner("1", " B ", cod_qualificacao_socio="5"),
            make_partner("1", ""),
            make_partner("1", "A", month=8),
        ],
        code_lists=[code("QUALSCSV", "5", "Boss", month=8)],
    )
    columns = "month", "razao_social", "responsible_role", "n_socios", "socios"
    august_row = "202508", "OLD", "Boss", 1, [{"name": "A", "role": ""}]
    september_row = (
        "202509",
        "",
        "",
        2,
        [{"name": "B", "role": ""}, {"name": "", "role": ""}],
    )
    assert rows_of(jobs.segment_monthly_backfill(spark, tables, out), *columns) == [
        august_row,
        september_row,
    ]
    mtimes_before = get_file_mtimes(f"{out}/segment_monthly_backfill/month=202508")
    assert rows_of(
        jobs.segment_monthly_backfill(spark, tables, out, months=["202509"]), *columns
    ) == [september_row]
    assert (
        mtimes_before
        and get_file_mtimes(f"{out}/segment_monthly_backfill/month=202508")
        == mtimes_before
    )
    with pytest.raises(ValueError, match="month 202507"):
        jobs.segment_monthly_backfill(spark, tables, months=["202507", "202509"])


@pytest.fixture
def two_months(tmp_path):
    segment_fields = {
        "uf": "SP",
        "codigo_municipio": "1",
        "cnae_fiscal_principal": SOFTWARE,
    }
    return write_tables(
        tmp_path,
        estabelecimentos=[
            make_establishment("00000001", month=month, **segment_fields)
            for month in (8, 9)
        ],
        empresas=[
            make_company("00000001", month, razao_social=f"NAME {month}")
            for month in (8, 9)
        ],
        socios=[make_partner("00000001", "ANA", month=month) for month in (8, 9)],
        municipios=[
            {
                "source_file": "MUNICCSV",
                "cod_munic_rf": "1",
                "nome_municipio": "SAO CARLOS",
                "uf": "SP",
            }
        ],
        code_lists=[code("QUALSCSV", "5", "Boss")],
        prospects=[{"cnpj": "123"}],
    )


def test_pipeline_stages_support_month_filter(spark, two_months):
    assert (
        rows_of(jobs.link_partners(spark, two_months), "razao_social")
        == [("NAME 8",)] * 2
    )
    assert rows_of(
        jobs.link_partners(spark, two_months, month="202509"), "razao_social"
    ) == [("NAME 9",)]
    with pytest.raises(ValueError, match="no rows of the month 202507"):
        jobs.registry_to_map(spark, two_months, month="202507")


def test_inputs_are_validated_without_output_folder(spark, two_months):
    with pytest.raises(ValueError, match="no city named Nowhere"):
        jobs.registry_to_map(spark, two_months, cities=["Nowhere"])
    with pytest.raises(ValueError, match="no cnpj of 14 digits"):
        jobs.enrich_list(spark, two_months)


def test_survival_right_censors_open_establishments_at_current_age(spark, tmp_path):
    lifecycles = [
        ("08", "20200101", "20200601"),
        ("08", "20200101", "20220601"),
        ("02", "20240101", "20240601"),
        ("8", "20220101", "20251001"),
        ("08", "20200101", "20191231"),
        ("08", "20200101", "00000000"),
        ("02", "20251001", ""),
    ]
    columns = "situacao_cadastral", "data_inicio_atividade", "data_situacao_cadastral"
    establishments = [
        {"source_file": "x", "cnpj_basico": str(n), **dict(zip(columns, lifecycle))}
        for n, lifecycle in enumerate(lifecycles)
    ]
    survival_df = jobs.establishment_survival(
        spark, write_tables(tmp_path, estabelecimentos=establishments)
    )
    expected = [(0, 4, 1, 0.75), (1, 3, 0, 0.75), (2, 2, 1, 0.375), (3, 1, 0, 0.375)]
    assert rows_of(survival_df, "age", "n_at_risk", "n_closed", "survival") == expected
