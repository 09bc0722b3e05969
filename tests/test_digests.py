"""Tests for detecting changed dump files using digests of their rows. All records are synthetic."""

import pyarrow.parquet as pq
import pytest

from firmatlas import jobs
from firmatlas.sources.digests import (
    find_changed_files,
    get_file_digests,
    compute_table_states,
)
from firmatlas.sources.tables import Tables
from tests.support import make_arrow_table, get_file_mtimes, rows_of, write_tables

ESTABLISHMENT = {
    "source_file": "K202509.ESTABELE0.csv",
    "cnpj_basico": "00000001",
    "cnpj_ordem": "0001",
    "cnpj_dv": "00",
}
ESTABLISHMENT |= {
    "situacao_cadastral": "02",
    "cnae_fiscal_principal": "6201501",
    "uf": "SP",
    "codigo_municipio": "1",
}


def write_parquet_part(path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def test_digests_depend_on_row_content_and_only_changed_partitions_are_read(
    spark, tmp_path, event_log
):
    rows = [
        {
            "row_id": n,
            "source_file": f"{n % 2}.csv",
            "cnpj_basico": str(n),
            "razao_social": "",
        }
        for n in range(100)
    ]
    source = Tables(spark, str(tmp_path))
    table_path = tmp_path / "empresas.parquet"

    def write_and_compute_state(previous_state: dict, **partitions: list[dict]) -> dict:
        for partition, partition_rows in partitions.items():
            write_parquet_part(
                table_path / f"dump_file={partition}/part.parquet",
                "empresas",
                partition_rows,
            )
        return compute_table_states(
            source, ["empresas"], [{"empresas": previous_state}]
        )["empresas"]

    initial_state = write_and_compute_state({}, a=rows[:50], b=rows[50:])
    rewritten_state = write_and_compute_state(
        initial_state,
        a=rows[:9:-1],
        b=[row | {"razao_social": None} for row in rows[:10]],
    )
    assert (
        get_file_digests(rewritten_state) == get_file_digests(initial_state)
        and get_file_digests(initial_state)["0.csv"][0] == 50
    )

    # Moving a value to the adjacent column must change the digest.
    edited_rows = [rows[0] | {"cnpj_basico": "", "razao_social": "0"}, *rows[1:10]]
    with event_log() as events:
        final_state = write_and_compute_state(
            rewritten_state, b=edited_rows, c=[{"source_file": "2.csv"}]
        )
    assert (
        find_changed_files(initial_state, final_state)
        == {"0.csv": "changed", "2.csv": "added"}
        and events.rows_read < 20
    )
    assert find_changed_files(final_state, initial_state) == {
        "0.csv": "changed",
        "2.csv": "removed",
    }


def test_upsert_reprocesses_corrected_file_with_same_row_count(spark, tmp_path, out):
    def run_upsert(*establishments: tuple[str, str]) -> list[tuple]:
        rows = [
            ESTABLISHMENT | {"cnpj_basico": company_id, "nome_fantasia": name}
            for company_id, name in establishments
        ]
        write_parquet_part(
            tmp_path / "estabelecimentos.parquet", "estabelecimentos", rows
        )
        return rows_of(jobs.registry_upsert(spark, str(tmp_path), out), "nome_fantasia")

    assert run_upsert(("1", "TYPO"), ("2", "BETA")) == [("BETA",), ("TYPO",)]
    mtimes_before = get_file_mtimes(out)
    assert (
        run_upsert(("1", "TYPO"), ("2", "BETA")) == [("BETA",), ("TYPO",)]
        and get_file_mtimes(out) == mtimes_before
    )
    assert run_upsert(("2", "BETA"), ("1", "ALFA")) == [("ALFA",), ("BETA",)]


def test_stale_stages_are_reported_and_rebuilt_on_request(spark, tmp_path, out, caplog):
    partner = {
        "source_file": "K202509.SOCIOCSV0.csv",
        "cnpj_basico": "00000001",
        "nome_socio_razao_social": "ANA",
    }
    tables = write_tables(
        tmp_path / "tables",
        estabelecimentos=[ESTABLISHMENT],
        socios=[partner],
        municipios=[
            {
                "source_file": "MUNICCSV",
                "cod_munic_rf": "1",
                "nome_municipio": "SAO CARLOS",
                "uf": "SP",
            }
        ],
        code_lists=[{"source_file": "QUALSCSV", "codigo": "1", "descricao": "role"}],
    )
    options = {"keep_unlocated": True, "max_lookups": 0}
    jobs.resume_run(spark, tables, out, **options)
    write_parquet_part(
        tmp_path / "tables/estabelecimentos.parquet",
        "estabelecimentos",
        [ESTABLISHMENT],
    )
    write_parquet_part(
        tmp_path / "tables/socios.parquet",
        "socios",
        [partner | {"nome_socio_razao_social": "EVA"}],
    )

    change = "socios", "K202509.SOCIOCSV0.csv", "changed"
    expected_stale = [(4, "link_partners", *change), (5, "registry_to_map", *change)]
    assert rows_of(jobs.stale_stages(spark, tables, run=out)) == expected_stale
    assert (
        rows_of(jobs.resume_run(spark, tables, out, **options), "action")
        == [("skipped",)] * 5
    )
    assert (
        "Stage link_partners is stale: K202509.SOCIOCSV0.csv was changed" in caplog.text
    )

    actions = rows_of(
        jobs.resume_run(spark, tables, out, stale="rebuild", **options),
        "stage",
        "action",
    )
    assert [action for _, action in actions] == ["skipped"] * 3 + ["rebuilt"] * 2
    assert jobs.stale_stages(spark, tables, run=out).count() == 0
    assert "EVA" in "".join(
        path.read_text()
        for path in (tmp_path / "out/registry_to_map/features").glob("*.json")
    )
    with pytest.raises(ValueError, match="stale must be one of"):
        jobs.resume_run(spark, tables, out, stale="yes")
