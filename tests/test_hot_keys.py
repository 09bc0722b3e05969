"""Data skew tests for the audit, ownership and map jobs, on synthetic tables where one key has at least a third of the rows."""

from collections import Counter

import pytest

from firmatlas import jobs
from firmatlas.statements import render_statement
from tests.support import assert_same_rows, rows_of, run_sql, write_tables

HOT_KEY_ROWS = 4_000


@pytest.fixture
def evenly(spark, many_tasks, set_conf, event_log):
    """Return a helper that runs a job with cluster-like settings and asserts each task's shuffle read is under half the hot key's rows."""
    set_conf({"spark.sql.shuffle.partitions": "24"})

    def run_with_skew_check(job, tables: str):
        with event_log() as events:
            result = job(spark, tables).toArrow()
        max_shuffle_read = events.largest_shuffle_read
        assert max_shuffle_read < HOT_KEY_ROWS / 2
        return result

    return run_with_skew_check


def assert_job_matches_sql(run_job, job, tables: str, n_rows: int) -> None:
    result = run_job(job, tables)
    assert result.num_rows == n_rows
    assert_same_rows(result, run_sql(render_statement(job.__name__), tables))


def make_company(company_id: int, month: str = "202509") -> dict:
    return {"source_file": f"K{month}.X.csv", "cnpj_basico": f"{company_id:08d}"}


def make_person(person_id: int) -> dict:
    return {
        "identificador_socio": "2",
        "nome_socio_razao_social": f"PESSOA {person_id}",
        "cnpj_cpf_socio": str(person_id),
    }


def make_point(query: str, latitude: float, longitude: float) -> dict:
    return {
        "query": query,
        "latitude": f"{latitude:.7f}",
        "longitude": f"{longitude:.7f}",
    }


def test_duplicate_key_audit_handles_heavily_duplicated_key(evenly, tmp_path):
    rows = [
        make_company(n if n % 3 else 0) | {"razao_social": f"FIRMA {n}"}
        for n in range(3 * HOT_KEY_ROWS)
    ]
    assert_job_matches_sql(
        evenly,
        jobs.duplicate_key_audit,
        write_tables(tmp_path, empresas=rows + rows[1:3]),
        3,
    )


def test_partner_changes_handles_company_with_many_new_partners(evenly, tmp_path):
    previous_rows = [
        make_company(n, "202508") | make_person(n) for n in range(2 * HOT_KEY_ROWS)
    ]
    current_rows = [
        make_company(company_id) | make_person(n)
        for n in range(HOT_KEY_ROWS + 1)
        for company_id in (0, n)
    ]
    assert_job_matches_sql(
        evenly,
        jobs.partner_changes,
        write_tables(tmp_path, socios=previous_rows + current_rows),
        HOT_KEY_ROWS,
    )


def test_partner_portfolios_handles_company_in_many_portfolios(evenly, tmp_path):
    partners = [
        make_company(company_id) | make_person(n)
        for n in range(1, HOT_KEY_ROWS + 1)
        for company_id in (0, n, HOT_KEY_ROWS + n)
    ]
    tables = write_tables(
        tmp_path,
        socios=partners,
        empresas=[
            make_company(n) | {"capital_social": "1,50"} for n in range(HOT_KEY_ROWS)
        ],
    )
    assert_job_matches_sql(evenly, jobs.partner_portfolios, tables, HOT_KEY_ROWS)


def test_identity_resolution_handles_placeholder_document_shared_by_similar_names(
    evenly, tmp_path
):
    partners = [
        make_company(n) | make_person(999999) | {"nome_socio_razao_social": f"ANA {n}"}
        for n in range(HOT_KEY_ROWS)
    ]
    identities = evenly(
        jobs.partner_identity_resolution, write_tables(tmp_path, socios=partners)
    )
    assert (
        len(set(rows_of(identities, "person_id")))
        == identities.num_rows
        == HOT_KEY_ROWS
    )


def test_ownership_chains_handles_holding_with_many_subsidiaries(evenly, tmp_path):
    edges = [(1, 2), *((n, 1) for n in range(3, HOT_KEY_ROWS + 3))]
    partners = [
        make_company(owned)
        | {"identificador_socio": "1", "cnpj_cpf_socio": f"{owner:08d}000100"}
        for owned, owner in edges
    ]
    assert_job_matches_sql(
        evenly,
        jobs.ownership_chains,
        write_tables(tmp_path, socios=partners),
        2 * HOT_KEY_ROWS + 1,
    )


def test_marker_clusters_handles_many_colocated_points(evenly, tmp_path):
    colocated_points = [
        make_point(f"SALA {n}", -22 + n * 1e-7, -47) for n in range(HOT_KEY_ROWS)
    ]
    isolated_points = [make_point(f"SITIO {n}", n // 20, n % 20) for n in range(400)]
    clusters = evenly(
        jobs.map_marker_clusters,
        write_tables(tmp_path, geocache=colocated_points + isolated_points),
    )
    assert Counter(rows_of(clusters, "cluster_size")) == {
        (HOT_KEY_ROWS,): HOT_KEY_ROWS,
        (1,): 400,
    }


def test_dense_areas_handles_area_with_many_grid_cells(evenly, tmp_path):
    cells = [((n // 50 + 0.5) / 128, (n % 50 + 0.5) / 128) for n in range(HOT_KEY_ROWS)]
    tables = write_tables(
        tmp_path,
        geocache=[make_point(f"LOJA {n}", *cell) for n, cell in enumerate(2 * cells)],
    )
    areas = rows_of(
        evenly(jobs.map_dense_areas, tables),
        "area_x",
        "area_y",
        "area_cells",
        "area_points",
    )
    assert areas == [(0, 0, HOT_KEY_ROWS, 2 * HOT_KEY_ROWS)] * HOT_KEY_ROWS


def test_nearest_competitor_handles_many_branches_near_one_competitor(evenly, tmp_path):
    establishment = {
        "situacao_cadastral": "02",
        "cnae_fiscal_principal": "6201501",
        "uf": "SP",
        "codigo_municipio": "1",
    }
    # Half of the branches share one address, and the rest are spaced a centimetre apart.
    branches = [
        make_company(1)
        | establishment
        | {
            "cnpj_ordem": f"{n:04d}",
            "cnpj_dv": "00",
            "logradouro": f"RUA {max(n - HOT_KEY_ROWS, 0) + 1}",
        }
        for n in range(2 * HOT_KEY_ROWS)
    ]
    tables = write_tables(
        tmp_path,
        estabelecimentos=[
            *branches,
            make_company(2)
            | establishment
            | {"cnpj_ordem": "0001", "cnpj_dv": "00", "logradouro": "RUA 0"},
        ],
        municipios=[
            {
                "source_file": "MUNICCSV",
                "cod_munic_rf": "1",
                "nome_municipio": "ITU",
                "uf": "SP",
            }
        ],
        geocache=[
            make_point(f"RUA {n} - ITU/SP", -22 + n * 1e-7, -47)
            for n in range(HOT_KEY_ROWS + 1)
        ],
    )
    neighbour_counts = Counter(
        rows_of(evenly(jobs.nearest_competitor, tables), "neighbour_cnpj")
    )
    assert neighbour_counts == {
        ("00000002000100",): 2 * HOT_KEY_ROWS,
        ("00000001000000",): 1,
    }


def test_address_matching_handles_many_variants_of_one_address(evenly, tmp_path):
    cached_address = "RUA DAS FLORES, 10 - ITU/SP - CEP 13300-000"
    variants = [
        f"R. das Flores, 10 - Sala {n} - Itu/SP - CEP 13300-000"
        for n in range(HOT_KEY_ROWS)
    ]
    prospects = [
        {"endereco": variant, "municipio": "Itu", "uf": "SP", "cnpj": "00000001000100"}
        for variant in variants
    ]
    tables = write_tables(
        tmp_path, prospects=prospects, geocache=[make_point(cached_address, -23, -47)]
    )
    matches = evenly(jobs.address_variant_matching, tables)
    assert set(rows_of(matches, "query", "matched_query")) == {
        (variant, cached_address) for variant in variants
    }
