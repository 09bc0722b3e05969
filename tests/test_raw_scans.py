"""Tests for selective scans of raw dumps and loaded tables, and for layout detection. All records are synthetic."""

import logging
import random
from pathlib import Path

import pytest

from firmatlas import jobs
from firmatlas.layouts import ESTABLISHMENT_FIELDS, ESTABLISHMENT_LAYOUTS
from firmatlas.operators.dump_parsing import ParsedDump
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.sources.tables import Tables
from firmatlas.statements import render_statement
from tests.support import assert_same_rows, write_folder_contents, rows_of, run_sql

N_SITES, N_CITIES = 60_000, 300


def site(number: int) -> dict[str, str]:
    rng = random.Random(number)
    city_code = number % N_CITIES
    contact_fields = {
        name: str(rng.randrange(10**7, 10**8))
        for name in ("telefone_1", "telefone_2", "fax", "cep")
    }
    return contact_fields | {
        "cnpj_basico": f"{number:08d}",
        "cnpj_ordem": "0001",
        "nome_fantasia": f"LOJA{chr(10) if number % 1000 == 7 else ' '}{rng.randbytes(12).hex()}",
        "situacao_cadastral": "08" if number % 7 == 3 else "02",
        "data_inicio_atividade": "20200131",
        "numero": f"{rng.randrange(20):04d}",
        "uf": ("RJ", "SP", "MG")[city_code % 3],
        "codigo_municipio": f"{city_code:04d}",
        "municipio": f"VILA {city_code}",
        **dict.fromkeys(["ddd_1", "ddd_2", "ddd_fax"], "16"),
        "email": f"{rng.randbytes(6).hex()}@example.com",
    }


def make_dump_bytes(
    sites: list[dict], fields: list[str] = ESTABLISHMENT_FIELDS
) -> bytes:
    return "".join(
        ";".join(f'"{row.get(name, "")}"' for name in fields) + "\n" for row in sites
    ).encode("latin-1")


@pytest.fixture(scope="module")
def sites():
    return list(map(site, range(N_SITES)))


@pytest.fixture(scope="module")
def wanted(sites):
    """Return the active establishments in the two default cities."""
    return [
        row
        for row in sites
        if row["codigo_municipio"] in ("0007", "0010")
        and row["situacao_cadastral"] == "02"
    ]


@pytest.fixture(scope="module")
def national_dump(tmp_path_factory, sites):
    contents = {
        "K202509.ESTABELE0.csv": make_dump_bytes(sites) + b'stray"\n',
        "K202509.ESTABELE1.csv": b"1;2;3\n",
        "K202509.EMPRECSV0.csv": make_dump_bytes(
            sites, ["cnpj_basico", "nome_fantasia"]
        ),
        "K202509.SOCIOCSV0.csv": make_dump_bytes(
            sites[::2] * 2, ["cnpj_basico", "ddd_1", "email"]
        ),
        "F.K03200$Z.D202509.MUNICCSV.csv": b"0007;S\xc3O CARLOS\n0010;ARARAQUARA\n0011;ARARAQUARA\n",
    }
    return write_folder_contents(tmp_path_factory.mktemp("national"), contents)


def test_regional_extract_writes_and_shuffles_small_fraction_of_dump(
    spark, national_dump, wanted, out, event_log, caplog
):
    caplog.set_level(logging.INFO, "firmatlas")
    with event_log() as events:
        extract_df = jobs.regional_dump_extract(spark, national_dump, out)
    dump_bytes = sum(path.stat().st_size for path in Path(national_dump).iterdir())
    assert (
        events.bytes_written < dump_bytes / 50
        and events.bytes_shuffled < dump_bytes / 20
    )

    output_tables = Tables(spark, f"{out}/regional_dump_extract")
    expected_names = [(row["cnpj_basico"], row["nome_fantasia"]) for row in wanted]
    assert any("\n" in name for _, name in expected_names)
    assert (
        rows_of(output_tables["estabelecimentos"], "cnpj_basico", "nome_fantasia")
        == expected_names
    )
    assert (
        rows_of(output_tables["empresas"], "cnpj_basico", "razao_social")
        == expected_names
    )
    expected_partners = sorted(
        (row["cnpj_basico"], row["email"])
        for row in wanted * 2
        if int(row["cnpj_basico"]) % 2 == 0
    )
    assert (
        rows_of(output_tables["socios"], "cnpj_basico", "nome_socio_razao_social")
        == expected_partners
    )
    assert extract_df.count() == 2 * len(wanted) + len(expected_partners)
    assert f"Kept {len(expected_partners)} SOCIOCSV records" in caplog.text
    assert (
        "Rejected K202509.ESTABELE1.csv: its first record has 3 fields" in caplog.text
    )


def test_regional_extract_raises_on_unknown_city_or_missing_file_types(
    spark, sample_tables, national_dump
):
    with pytest.raises(ValueError, match="no city named Nowhere in SP"):
        jobs.regional_dump_extract(spark, sample_tables, cities=["Nowhere"])
    with pytest.raises(FileNotFoundError, match="no EMPRECSV and no SOCIOCSV file"):
        jobs.regional_dump_extract(
            spark, national_dump, city_list=sample_tables, pattern="*ESTABELE*"
        )


def test_regional_extract_matches_sql_without_broadcast_joins(
    spark, sample_tables, many_tasks
):
    expected = run_sql(render_statement("regional_dump_extract"), sample_tables)
    assert_same_rows(jobs.regional_dump_extract(spark, sample_tables), expected)


def test_line_numbers_are_stable_when_partition_size_changes_between_passes(
    spark, tmp_path, set_conf
):
    content = b"".join(b'%d;"A\nB"\n%d;C\n' % (number, number) for number in range(200))
    parsed = ParsedDump(
        DumpFiles(
            spark, write_folder_contents(tmp_path, {"K202509.EMPRECSV0.csv": content})
        ),
        rejoin=True,
    )
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = [
        pair
        for n in range(200)
        for pair in ((3 * n + 1, f'{n};"A\nB"'), (3 * n + 3, f"{n};C"))
    ]
    assert [
        (row_id % 2**32, line) for row_id, _, line in rows_of(parsed.records)
    ] == expected


def test_load_writes_rows_once_and_city_filter_skips_most_rows(
    spark, national_dump, wanted, out, event_log
):
    with event_log() as events:
        jobs.load_establishment_files(spark, national_dump, out)
    assert (
        N_SITES < events.rows_written < 1.01 * N_SITES
        and events.rows_shuffled < N_SITES / 100
    )
    jobs.load_lookup_files(spark, national_dump, out)
    with event_log() as events:
        actual = rows_of(jobs.active_by_city(spark, out), "cnpj")
    assert actual == [(row["cnpj_basico"] + "000100",) for row in wanted]
    assert events.rows_read < N_SITES / 4


@pytest.fixture
def equally_wide_files(tmp_path, sites):
    default_layout, shifted_layout = (
        ESTABLISHMENT_LAYOUTS[name]
        for name in ("without_fax_area", "without_city_name")
    )
    contents = {
        "K202509.ESTABELE0.csv": make_dump_bytes(sites[:20], default_layout),
        "K202509.ESTABELE1.csv": make_dump_bytes(sites[20:40], shifted_layout),
        "K202509.ESTABELE2.csv": make_dump_bytes(sites[40:60]),
    }
    return write_folder_contents(tmp_path / "raw", contents)


def test_field_profile_reports_file_with_shifted_columns(
    spark, equally_wide_files, caplog
):
    profile_df = jobs.dump_field_profile(spark, equally_wide_files, pattern="K*")
    assert [
        record.getMessage()
        for record in caplog.records
        if record.name.startswith("firmatlas")
    ] == [
        "K202509.ESTABELE1.csv doesn't suit the layout without_fax_area at positions [22, 23, 24, 25, 26]; "
        "load it with the layout without_city_name"
    ]
    city_field_stats = rows_of(
        profile_df.filter("position = 22"),
        "source_file",
        "origin",
        "n_digits",
        "n_distinct",
        "usual_length",
    )
    assert [row[1:] for row in city_field_stats] == [
        ("files", 0, 20, 6),
        ("files", 20, 1, 2),
        ("files", 0, 20, 7),
    ]


def test_layout_detection_loads_shifted_columns_correctly(
    spark, equally_wide_files, sites, out
):
    def load_rows(**options) -> list[tuple]:
        return rows_of(
            jobs.load_establishment_files(spark, equally_wide_files, out, **options),
            *ESTABLISHMENT_FIELDS,
        )

    missing_fields = [{"ddd_fax": ""}] * 20 + [{"municipio": ""}] * 20 + [{}] * 20
    expected_rows = [
        tuple((row | overrides).get(name, "") for name in ESTABLISHMENT_FIELDS)
        for row, overrides in zip(sites, missing_fields)
    ]
    assert [row == expected for row, expected in zip(load_rows(), expected_rows)] == [
        True
    ] * 20 + [False] * 20 + [True] * 20
    assert load_rows(layout="detect") == expected_rows


def test_layout_option_accepts_name_or_column_list(
    spark, equally_wide_files, sites, tmp_path
):
    named_layout_df = jobs.load_establishment_files(
        spark, equally_wide_files, pattern="*[12].csv", layout="without_city_name"
    )
    assert rows_of(named_layout_df, "telefone_1") == sorted(
        (row["telefone_1"],) for row in sites[20:60]
    )
    narrow_dump = write_folder_contents(
        tmp_path / "narrow", {"K202509.ESTABELE0.csv": b"SP;unused;1\n"}
    )
    custom_layout_df = jobs.load_establishment_files(
        spark, narrow_dump, layout="uf,, cnpj_basico"
    )
    assert rows_of(custom_layout_df, "cnpj_basico", "cnpj_ordem", "uf") == [
        ("1", "", "SP")
    ]
    for invalid_layout in ("newest", "uf,uf"):
        with pytest.raises(ValueError, match="A layout must be"):
            jobs.load_establishment_files(spark, narrow_dump, layout=invalid_layout)
