"""Tests for pipeline stage jobs: input validation, persisted output and resuming runs."""

import json
import logging
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from firmatlas import jobs
from firmatlas.operators.joins import assert_unique_keys
from firmatlas.plans.stages.run import STAGES
from firmatlas.sinks.stored_table import IncrementalTable
from firmatlas.statements import render_statement
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    get_file_mtimes,
    read_json_rows,
    rows_of,
    run_sql,
    write_tables,
)

# Synthetic company, partner and role lookup records.
COMPANY = {
    "source_file": "EMPRECSV0.csv",
    "cnpj_basico": "00000001",
    "razao_social": "ZETA",
    "porte_empresa": "77",
}
PARTNERS = [
    {
        "source_file": "K202509.SOCIOCSV0.csv",
        "cnpj_basico": "00000001",
        "identificador_socio": kind,
        "cod_pais": "1",
    }
    for kind in "1223"
]
ROLE = {"source_file": "QUALSCSV.csv", "codigo": "49", "descricao": "Sócio"}


@pytest.fixture
def small_tables(tmp_path):
    return write_tables(
        tmp_path / "tables", empresas=[COMPANY], socios=PARTNERS, code_lists=[ROLE]
    )


@pytest.fixture
def csv_file(tmp_path):
    def write(content: str, name: str = "list.csv") -> str:
        (tmp_path / name).write_text(content, encoding="utf-8")
        return str(tmp_path / name)

    return write


def test_stages_chain_through_sorted_csv_tables(spark, odd_tables, out, caplog):
    caplog.set_level(logging.INFO, "firmatlas")
    jobs.active_by_city(spark, odd_tables, out)
    for previous_stage, name in zip(STAGES, STAGES[1:4]):
        getattr(jobs, name)(spark, odd_tables, out, stage=f"{out}/{previous_stage}")

    def get_expected_rows(name, sort_key):
        rows = run_sql(render_statement(name), odd_tables).to_pylist()
        assert rows
        return [
            {column: str(value) for column, value in row.items()}
            for row in sorted(rows, key=sort_key)
        ]

    for name in STAGES[:2]:
        assert read_csv_rows(f"{out}/{name}") == get_expected_rows(
            name, lambda row: (row["nome"], row["cnpj"])
        )
    enriched = get_expected_rows(
        STAGES[2],
        lambda row: (row["porte_empresa_txt"] == "", row["razao_social"], row["cnpj"]),
    )
    assert read_csv_rows(f"{out}/{STAGES[2]}") == enriched
    linked = get_expected_rows(STAGES[3], lambda row: row["row_id"])
    assert (
        sorted(read_csv_rows(f"{out}/{STAGES[3]}"), key=lambda row: int(row["row_id"]))
        == linked
    )
    assert (
        f"Enriched {len(enriched)} establishments of {len({row['cnpj'][:8] for row in enriched})}"
        in caplog.text
    )
    assert f"Linked {len(linked)} partners" in caplog.text
    index_df = jobs.enrichment_index(spark, odd_tables, stage=f"{out}/{STAGES[3]}")
    assert_same_rows(
        index_df, run_sql(render_statement("enrichment_index"), odd_tables)
    )


def test_no_matches_writes_header_only_csv(spark, sample_tables, out):
    establishments_df = jobs.active_by_city(
        spark, sample_tables, out, cities=["sao  CARLOS"], uf="sp"
    )
    (part_file,) = Path(out, "active_by_city").glob("*.csv")
    assert part_file.read_text().splitlines() == [",".join(establishments_df.columns)]
    assert (
        jobs.segment_by_activity(
            spark, sample_tables, stage=f"{out}/active_by_city"
        ).count()
        == 0
    )


def test_segment_keeps_only_contact_columns_present_in_input(
    spark, small_tables, csv_file
):
    header = (
        "uf,municipio,nome,cnpj,endereco,cnae_fiscal_principal,cnaes_secundarios,fax,x"
    )
    stage_path = csv_file(f"{header}\n,,N,01,,0111301,,9,y")
    (row,) = jobs.segment_by_activity(
        spark, small_tables, stage=stage_path, codes="0111-3/01"
    ).collect()
    assert tuple(row) == ("N", "01", "", "0111301", "", "principal", "", "", "9")


@pytest.mark.parametrize(
    "job, argument, content, message",
    [
        (
            jobs.segment_by_activity,
            "stage",
            "nome,cnpj,endereco,municipio,uf",
            "principal, cnaes_secundarios",
        ),
        (jobs.enrich_with_companies, "stage", "nome\nA", "required columns: cnpj"),
        (jobs.enrich_with_companies, "stage", "cnpj\n123", "no cnpj of 14 digits"),
        (jobs.link_partners, "stage", "nome\nA", "required columns: cnpj"),
        (jobs.enrich_list, "listed", "cnpj\n123", "no cnpj of 14 digits"),
        (jobs.enrich_list, "listed", "", "required columns: cnpj"),
        (jobs.list_to_map, "listed", "cnpj,endereco\n1,A", "required columns: nome"),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, small_tables, csv_file, out, job, argument, content, message
):
    with pytest.raises(ValueError, match=message):
        job(spark, small_tables, out, **{argument: csv_file(content)})
    assert not Path(out).exists()


def test_missing_sources_raise_descriptive_errors(
    spark, empty_tables, csv_file, tmp_path, out
):
    stage_path = csv_file("cnpj\n00000001000100")
    for job in (jobs.enrich_with_companies, jobs.link_partners):
        with pytest.raises(ValueError, match="role list is missing"):
            job(spark, empty_tables, out, stage=stage_path)
    with pytest.raises(FileNotFoundError, match="socios"):
        jobs.link_partners(spark, str(tmp_path), out, stage=stage_path)


@pytest.mark.parametrize("job", [jobs.enrich_with_companies, jobs.registry_to_map])
@pytest.mark.parametrize(
    "company, message",
    [("123456789", "no cnpj of 14 digits"), ("1", "role list is missing")],
)
def test_segment_enrichment_failure_raises_descriptive_error(
    spark, tmp_path, job, company, message
):
    establishment = {
        "source_file": "K202509.ESTABELE0.csv",
        "cnpj_basico": company,
        "situacao_cadastral": "02",
    }
    establishment |= {
        "cnae_fiscal_principal": "6201501",
        "uf": "SP",
        "codigo_municipio": "1",
    }
    city = {
        "source_file": "MUNICCSV",
        "cod_munic_rf": "1",
        "nome_municipio": "SAO CARLOS",
        "uf": "SP",
    }
    with pytest.raises(ValueError, match=message):
        job(
            spark,
            write_tables(tmp_path, estabelecimentos=[establishment], municipios=[city]),
        )


def test_duplicate_join_key_fails_uniqueness_check(spark):
    with pytest.raises(PySparkException, match="More than one company row for 0"):
        assert_unique_keys(
            spark.range(3).selectExpr("id % 2 AS key"), ["key"], "company row"
        ).count()


def test_enrich_list_keeps_first_duplicate_and_sorts_unmatched_companies_last(
    spark, small_tables, csv_file, out
):
    list_path = csv_file(
        "cnpj,nome,uf,fax\n00000002000100,B,RJ,2\n00.000.001/0001-00,Z,SP,1\n00000001000100,A,MG,3"
    )
    jobs.enrich_list(spark, small_tables, out, listed=list_path)
    written = [
        (row["nome"], row["uf"], row["fax"], row["porte_empresa_txt"])
        for row in read_csv_rows(f"{out}/enrich_list")
    ]
    assert written == [("Z", "SP", "1", "Desconhecido"), ("B", "RJ", "2", "")]


def test_link_partners_filters_by_kind_and_overwrites_output(
    spark, small_tables, csv_file, out, caplog
):
    stage_path = csv_file("cnpj\n00000001000200\n00000001000100")
    for options, expected_kinds in [
        ({"kind": "PF"}, ["2", "2"]),
        ({"kind": "EXT", "max_source_rows": 3}, []),
    ]:
        jobs.link_partners(spark, small_tables, out, stage=stage_path, **options)
        rows = read_csv_rows(f"{out}/link_partners")
        written = [
            (row["cnpj"], row["identificador_socio"], row["pais_txt"]) for row in rows
        ]
        assert written == [("00000001000100", kind, "") for kind in expected_kinds]
    assert "no country list" in caplog.text
    with pytest.raises(ValueError, match="ALL, PF, PJ or EXT"):
        jobs.link_partners(spark, small_tables, stage=stage_path, kind="pf")


def test_enrichment_detects_contact_columns_by_name(
    spark, small_tables, csv_file, tmp_path
):
    lines = [
        "cnpj,nome_socio_razao_social,EMail,email_socio,Tel. 1",
        "00000001000100,Ana,firm@x,ana@x,1/2",
        "00000001000100, ,other@x,,3",
        "00000001000100,Bia,firm@x,,",
        "00000002000100, ,,,",
    ]
    first, second = rows_of(
        jobs.enrichment_index(spark, small_tables, stage=csv_file("\n".join(lines)))
    )
    partners = [
        {"name": "Ana", "emails": ["ana@x"], "phones": ["1", "2"]},
        {"name": "Bia", "emails": None, "phones": None},
    ]
    assert first[4:] == (["firm@x", "other@x", "ana@x"], ["1", "2", "3"], 2, partners)
    assert second[4:] == ([], [], 0, [{"name": " ", "emails": None, "phones": None}])
    no_partners_path = csv_file("cnpj,razao_social\n00000001000100, A", "bare.csv")
    no_partners_df = jobs.enrichment_index(spark, small_tables, stage=no_partners_path)
    assert rows_of(no_partners_df) == [("00000001000100", "A", "", "", [], [], 0, [])]
    for stage_path in (str(tmp_path / "absent"), csv_file("nome\nA", "other.csv")):
        assert jobs.enrichment_index(spark, small_tables, stage=stage_path).count() == 0


@pytest.fixture(scope="module")
def finished_run(spark, odd_tables, tmp_path_factory):
    out = tmp_path_factory.mktemp("run")
    return out, jobs.registry_to_map(spark, odd_tables, str(out)).toArrow()


def test_full_run_writes_map_document_cache_and_logs(spark, odd_tables, finished_run):
    out, features = finished_run
    assert_same_rows(features, run_sql(render_statement("registry_to_map"), odd_tables))
    written = read_json_rows(out / "registry_to_map/features")
    assert {"socios" in feature for feature in written} == {True, False}
    assert all(
        None not in feature.values() and "emails" in feature for feature in written
    )

    meta = json.loads((out / "registry_to_map/meta.json").read_text(encoding="utf-8"))
    assert (meta["city_hint"], meta["uf_hint"], meta["count_output"]) == (
        "São Carlos",
        "SP",
        len(written),
    )
    assert meta["count_input"] > meta["count_output"] and meta["generated_at"].endswith(
        "Z"
    )
    n_lookups = len(
        read_csv_rows(out / "geocode_successes")
        + read_csv_rows(out / "geocode_failures")
    )
    n_cached = run_sql(render_statement("cache_entries"), odd_tables).num_rows
    assert (
        n_lookups
        and IncrementalTable(spark, meta["geocache"]).read().count()
        == n_cached + n_lookups
    )


def test_resume_skips_all_stages_of_completed_run(spark, odd_tables, finished_run):
    out, _ = finished_run
    mtimes_before = get_file_mtimes(out)
    assert {
        row.action for row in jobs.resume_run(spark, odd_tables, str(out)).collect()
    } == {"skipped"}
    assert get_file_mtimes(out) == mtimes_before


def test_resume_rejects_different_filter_options(spark, odd_tables, finished_run):
    with pytest.raises(ValueError, match="another output folder"):
        jobs.resume_run(spark, odd_tables, str(finished_run[0]), codes="6201501")


def test_changed_map_option_rebuilds_only_map_stage(
    spark, odd_tables, finished_run, out
):
    shutil.copytree(finished_run[0], out)
    # A stage run standalone writes CSV, which can also be reused on resume.
    jobs.segment_by_activity(spark, odd_tables, out, stage=f"{out}/{STAGES[0]}")
    report = (
        jobs.resume_run(spark, odd_tables, out, keep_unlocated=True)
        .orderBy("stage")
        .collect()
    )
    assert [row.action for row in report] == ["skipped"] * 4 + ["rebuilt"]
    assert report[4].n_rows > finished_run[1].num_rows


def test_resume_rebuilds_only_invalid_or_missing_stages(
    spark, odd_tables, finished_run, out
):
    stage_dfs = {
        name: spark.read.parquet(f"{finished_run[0]}/{name}") for name in STAGES[:4]
    }
    stage_dfs[STAGES[0]].withColumnRenamed("email", "EMAIL").write.parquet(
        f"{out}/{STAGES[0]}"
    )
    stage_dfs[STAGES[1]].drop("telefones_norm").write.parquet(f"{out}/{STAGES[1]}")
    stage_dfs[STAGES[2]].write.parquet(f"{out}/{STAGES[2]}")
    no_marker_writer = (
        stage_dfs[STAGES[3]]
        .limit(1)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    )
    no_marker_writer.parquet(f"{out}/{STAGES[3]}")
    mtimes_before = [
        get_file_mtimes(f"{out}/{name}") for name in (STAGES[0], STAGES[2])
    ]

    report = jobs.resume_run(spark, odd_tables, out).orderBy("stage").collect()
    assert [row.action for row in report] == [
        "skipped",
        "rebuilt",
        "skipped",
        "rebuilt",
        "rebuilt",
    ]
    assert [row.n_rows for row in report] == [
        *(df.count() for df in stage_dfs.values()),
        finished_run[1].num_rows,
    ]
    assert [
        get_file_mtimes(f"{out}/{name}") for name in (STAGES[0], STAGES[2])
    ] == mtimes_before
    for name in (STAGES[1], STAGES[3]):
        assert_same_rows(spark.read.parquet(f"{out}/{name}"), stage_dfs[name])


def test_registry_to_map_applies_geocoding_options(spark, sample_tables):
    options = {"keep_unlocated": True, "reset_cache": True, "max_lookups": 20}
    features = jobs.registry_to_map(spark, sample_tables, **options).collect()
    sort_keys = [("nome", "ascending"), ("cnpj", "ascending")]
    segment = run_sql(render_statement("segment_by_activity"), sample_tables).sort_by(
        sort_keys
    )
    distinct_addresses = list(dict.fromkeys(segment["endereco"].to_pylist()))
    geocoded_addresses = {
        feature.endereco for feature in features if feature.latitude is not None
    }
    assert len(features) == segment.num_rows
    assert geocoded_addresses and geocoded_addresses <= set(distinct_addresses[:20])
