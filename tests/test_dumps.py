"""Tests for unpacking archives and loading raw files into tables. All records are synthetic; some are intentionally malformed."""

import functools
import io
import json
import logging
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from firmatlas import jobs
from firmatlas.sources import read_order
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    get_file_mtimes,
    write_folder_contents,
    read_json_rows,
    rows_of,
    write_tables,
)


def make_zip_bytes(content: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("../member", content)
    return buffer.getvalue()


def test_archives_are_unpacked_under_canonical_names(spark, tmp_path, caplog):
    archives = {
        "Empresas3.zip": make_zip_bytes(b"S\xe3o\r\n"),
        "SOCIOS7.ZIP": make_zip_bytes(b"first"),
        "Socios7.zip": make_zip_bytes(b"second"),
        "Socios1.zip": make_zip_bytes(b"newer"),
        "Paises.zip": make_zip_bytes(b"countries"),
        "Cnaes.zip": b"no archive",
        "Empresas4.zip": make_zip_bytes(b"checksum").replace(b"checksum", b"tampered"),
        "Outros.zip": make_zip_bytes(b"other"),
    }
    downloads_dir = write_folder_contents(tmp_path / "my downloads", archives)
    raw_dir = write_folder_contents(
        tmp_path / "raw",
        {"K202510.SOCIOCSV1.csv": b"older", "F.K03200$Z.D202510.PAISCSV.csv": b""},
    )
    mtimes_before = get_file_mtimes(downloads_dir)

    assert rows_of(
        jobs.unpack_archives(spark, downloads_dir, raw_dir, month="202510"),
        "archive",
        "status",
        "n_bytes",
    ) == [
        ("Cnaes.zip", "damaged", 0),
        ("Empresas3.zip", "unpacked", 5),
        ("Empresas4.zip", "damaged", 0),
        ("Outros.zip", "unknown", 0),
        ("Paises.zip", "unpacked", 9),
        ("SOCIOS7.ZIP", "unpacked", 5),
        ("Socios1.zip", "present", 0),
        ("Socios7.zip", "present", 0),
    ]
    assert {path.name: path.read_bytes() for path in Path(raw_dir).iterdir()} == {
        "K202510.EMPRECSV3.csv": b"S\xe3o\r\n",
        "K202510.SOCIOCSV7.csv": b"first",
        "K202510.SOCIOCSV1.csv": b"older",
        "F.K03200$Z.D202510.PAISCSV.csv": b"countries",
    }
    assert get_file_mtimes(downloads_dir) == mtimes_before
    assert "Cnaes.zip: damaged" in caplog.text and "Outros.zip: unknown" in caplog.text


def test_lines_are_numbered_in_read_order_across_splits(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"K202508.EMPRECSV1.csv": 40} | {
        f"K202509.EMPRECSV{n}.csv": count for n, count in enumerate([3, 900, 9])
    }
    lines = {
        name: [b"%d;\xe7\r" % number for number in range(count)]
        for name, count in line_counts.items()
    }
    raw_dir = write_folder_contents(
        tmp_path / "raw files",
        {name: b"\n".join(content) for name, content in lines.items()},
    )
    rows = (
        DumpFiles(spark, raw_dir, ["EMPRECSV"], "K*")
        .lines()
        .orderBy("row_id")
        .collect()
    )
    assert [(row.source_file, row.raw_line) for row in rows] == [
        (name, line) for name in lines for line in lines[name]
    ]
    line_numbers = [
        number + 1 for count in line_counts.values() for number in range(count)
    ]
    assert [row.row_id % 2**read_order.LINE_BITS for row in rows] == line_numbers


def test_file_numbers_depend_only_on_canonical_names():
    names = [
        f"K2025{month}.SOCIOCSV{index}.csv"
        for month in ("08", "12")
        for index in ("", 0, "07", 1, 10, 2, 99999)
    ]
    names += ["F.K03200$Z.D202508.QUALSCSV.csv", "K202508.EMPRECSV3.csv"]
    numbers = read_order.file_numbers(names)
    assert sorted(names, key=numbers.get) == sorted(names) and len(
        set(numbers.values())
    ) == len(names)
    assert all(
        read_order.file_numbers([name]) == {name: numbers[name]} for name in names
    )


def test_row_id_overflow_raises(spark, tmp_path, monkeypatch):
    with pytest.raises(ValueError, match="names no month"):
        read_order.file_numbers(["K210001.EMPRECSV0.csv"])
    monkeypatch.setattr(read_order, "LINE_BITS", 3)
    with pytest.raises(PySparkException, match="more than 7 rows"):
        jobs.load_company_files(
            spark,
            write_folder_contents(tmp_path, {"K202509.EMPRECSV0.csv": b"1;A\n" * 8}),
        ).collect()


def test_raw_file_load_matches_dump_lines_load_and_feeds_downstream_jobs(
    spark, sample_tables, tmp_path, out, caplog
):
    contents = {}
    for line in (
        pq.read_table(f"{sample_tables}/dump_lines.parquet")
        .sort_by("row_id")
        .to_pylist()
    ):
        contents[line["source_file"]] = (
            contents.get(line["source_file"], b"") + line["raw_line"] + b"\n"
        )
    raw_dir = write_folder_contents(tmp_path / "raw", contents)
    layouts_df = jobs.dump_layout_check(spark, raw_dir)
    assert_same_rows(layouts_df, jobs.dump_layout_check(spark, sample_tables))

    inventory_df = jobs.load_dumps(spark, raw_dir, out, rejoin=False)
    assert rows_of(inventory_df, "source_file") == rows_of(
        layouts_df.filter("accepted"), "source_file"
    )
    assert (
        "Rejected K202510.ESTABELE3.csv: its first record has 28 fields" in caplog.text
    )
    loaders = {
        "estabelecimentos": functools.partial(
            jobs.load_establishment_files, rejoin=False
        ),
        "socios": jobs.load_partner_files,
        "lookups": jobs.load_lookup_files,
    }
    for table, loader in loaders.items():
        assert_same_rows(
            Tables(spark, out)[table].drop("row_id", "month"),
            loader(spark, sample_tables).drop("row_id"),
        )
    malformed_df = spark.read.parquet(f"{out}/broken_lines", recursiveFileLookup=True)
    malformed_counts_df = malformed_df.groupBy("source_file").count()
    assert rows_of(malformed_counts_df) == rows_of(
        layouts_df.filter("n_broken > 0"), "source_file", "n_broken"
    )
    assert jobs.active_nationwide(spark, out).count() > 0


def test_loading_a_month_preserves_other_month_partitions(spark, tmp_path, out):
    def load_month(month, content):
        raw_dir = write_folder_contents(
            tmp_path / "raw", {f"K{month}.EMPRECSV0.csv": content}
        )
        jobs.load_company_files(spark, raw_dir, out, pattern=f"K{month}.*")

    load_month("202509", b"1;old\n")
    load_month("202508", b"1;august\n")
    load_month("202509", b"1;new\n")
    stored_rows = Tables(spark, out)["empresas"].orderBy("row_id").collect()
    assert [row.razao_social for row in stored_rows] == ["august", "new"]
    with pytest.raises(FileNotFoundError, match="SOCIOCSV"):
        jobs.load_partner_files(spark, str(tmp_path / "raw"), out)


def test_partial_load_preserves_other_files_and_overwrites_changed_files(
    spark, tmp_path, out
):
    raw_dir = write_folder_contents(
        tmp_path / "raw",
        {"K202509.EMPRECSV0.csv": b'1;A\n"cut\n', "K202509.EMPRECSV1.csv": b"2;B\n"},
    )
    for pattern in ("*0.csv", "*1.csv"):
        assert (
            jobs.load_company_files(spark, raw_dir, out, pattern=pattern).count() == 1
        )
    assert Tables(spark, out)["empresas"].count() == 2
    write_folder_contents(Path(raw_dir), {"K202509.EMPRECSV0.csv": b"1;A\n3;C\n"})
    assert (
        jobs.load_company_files(spark, raw_dir, out).count()
        == Tables(spark, out)["empresas"].count()
        == 3
    )
    assert (
        spark.read.schema("line string").parquet(f"{out}/broken_lines/empresas").count()
        == 0
    )


def test_month_with_non_canonical_file_names_requires_full_load(spark, tmp_path, out):
    raw_dir = write_folder_contents(
        tmp_path / "raw",
        {"a+ é.EMPRECSV.csv": b"1;A\n", "b [2].EMPRECSV.csv": b"2;B\n"},
    )
    loaded_df = jobs.load_company_files(spark, raw_dir, out)
    assert [row[1] for row in rows_of(loaded_df, "row_id", "source_file")] == [
        "a+ é.EMPRECSV.csv",
        "b [2].EMPRECSV.csv",
    ]
    with pytest.raises(ValueError, match="lacks a"):
        jobs.load_company_files(spark, raw_dir, out, pattern="b*")


def test_broad_glob_pattern_excludes_other_categories(spark, tmp_path):
    contents = {
        "K202509.EMPRECSV0.csv": b"1;FIRM\n",
        "K202509.SOCIOCSV0.csv": b"1;2;ANA\n",
        "K202509.mine": b"2;OWN\n",
    }
    loaded_df = jobs.load_company_files(
        spark, write_folder_contents(tmp_path, contents), pattern="K202509.*"
    )
    assert rows_of(loaded_df, "razao_social") == [("FIRM",), ("OWN",)]
    with pytest.raises(FileNotFoundError, match="EMPRECSV"):
        jobs.load_company_files(spark, str(tmp_path), pattern="*SOCIO*")


def test_incremental_run_with_late_arriving_file_matches_full_run(spark, tmp_path):
    list_path = tmp_path / "list.csv"
    list_path.write_text("cnpj,nome\n00000001000100,Alfa\n")

    def write_raw_files(*indices: int) -> None:
        for index in indices:
            establishments = b"".join(
                b"%d;1;0;1;FROM %d;02" % (company, index) + b";" * 25 + b"\n"
                for company in (index, index + 1)
            )
            partners = b"00000001;2;PARTNER %d\n" % index
            contents = {
                f"K202508.ESTABELE{index}.csv": establishments,
                f"K202508.SOCIOCSV{index}.csv": partners,
            }
            write_folder_contents(tmp_path / "raw", contents)

    def run_pipeline(name: str) -> list[list[tuple]]:
        tables = str(tmp_path / name)
        jobs.load_establishment_files(spark, str(tmp_path / "raw"), tables)
        jobs.load_partner_files(spark, str(tmp_path / "raw"), tables)
        return [
            rows_of(
                jobs.stream_partner_links(spark, tables, tables, listed=str(list_path))
            ),
            rows_of(jobs.stream_active_establishments(spark, tables, tables)),
            rows_of(
                jobs.registry_upsert(spark, tables, tables),
                "cnpj",
                "row_id",
                "nome_fantasia",
            ),
        ]

    write_raw_files(0, 2)
    run_pipeline("stepwise")
    mtimes_before = get_file_mtimes(tmp_path / "stepwise/socios.parquet")
    write_raw_files(1)
    links, _, registry = results = run_pipeline("stepwise")
    assert (
        mtimes_before.items()
        <= get_file_mtimes(tmp_path / "stepwise/socios.parquet").items()
    )
    assert len(links) == 3 and [row[2] for row in registry] == [
        "FROM 0",
        "FROM 0",
        "FROM 1",
        "FROM 2",
    ]
    assert results == run_pipeline("fresh")


@pytest.mark.parametrize(
    "name, after, n_passes", [(b"A", b"\n", 2), (b'"A\nB"', b'\nstray"\n', 3)]
)
def test_load_runs_third_scan_only_for_malformed_lines(
    spark, tmp_path, out, event_log, name, after, n_passes
):
    raw_dir = write_folder_contents(
        tmp_path / "raw",
        {"K202509.ESTABELE0.csv": (b"1;" + name + b";" * 29 + after) * 50},
    )
    with event_log() as events:
        assert jobs.load_establishment_files(spark, raw_dir, out).count() == 50
    assert events.n_stages_with("Scan text") == n_passes
    assert jobs.load_establishment_files(spark, raw_dir, strict=True).count() == 50


def test_raw_dump_to_map_end_to_end(spark, tmp_path, out):
    def make_establishment_line(
        company: bytes, branch: bytes, name: bytes, status: bytes = b"02"
    ) -> bytes:
        fields = [
            company,
            branch,
            b"0",
            b"1",
            name,
            status,
            *[b""] * 7,
            b"RUA",
            b"A",
            branch,
            *[b""] * 14,
        ]
        return b";".join(fields) + b"\r\n"

    contents = {
        "K202511.ESTABELE0.csv": make_establishment_line(b"1", b"1", b"X", b"08")
        + make_establishment_line(b"1", b"1", b'"S\xc3O\r\nJO\xc3O"')
        + b'"open\n',
        "K202511.ESTABELE1.csv": make_establishment_line(b"1", b"1", b"LATER")
        + make_establishment_line(b"01", b"2", b"BRANCH")
        + make_establishment_line(b"2", b"3", b"ALONE"),
        "K202511.ESTABELE2.csv": b"3;1;0;1;NARROW;02\n",
        "K202511.EMPRECSV0.csv": b'00000001;"ALFA\n\nSA";;;1,00;05\n1;LATER\n',
    }
    raw_dir = write_folder_contents(tmp_path / "raw", contents)
    with pytest.raises(FileNotFoundError, match="no SOCIOCSV file"):
        jobs.raw_dump_to_map(spark, raw_dir, pattern="*")
    write_folder_contents(
        tmp_path / "raw",
        {
            "K202511.SOCIOCSV0.csv": b'1;2; ZED \n1;2; \n1;2;"ANA\nLU"\n1;2;ZED\n;2;NOBODY\n'
        },
    )
    cache_dir = write_tables(
        tmp_path / "cache",
        geocache=[{"query": "RUA A, 2", "latitude": "1", "longitude": "2"}],
    )

    features_df = jobs.raw_dump_to_map(
        spark, raw_dir, out, pattern="*", cache=f"{cache_dir}/geocache.parquet"
    )
    company_fields = "ALFA\n\nSA", "Demais", ["ZED", "ANA\nLU", "ZED"]
    assert rows_of(
        features_df, "cnpj", "nome", "razao_social", "porte", "socios", "latitude"
    ) == [
        ("00000001000100", "SÃO\r\nJOÃO", *company_fields, None),
        ("00000001000200", "BRANCH", *company_fields, 1.0),
        ("00000002000300", "ALONE", "", "", [], None),
    ]
    assert len(read_json_rows(f"{out}/raw_dump_to_map/features")) == 3
    meta = json.loads(Path(out, "raw_dump_to_map/meta.json").read_text())
    assert (meta["count_input"], meta["count_output"], len(meta["source_files"])) == (
        5,
        3,
        5,
    )
    assert read_csv_rows(f"{out}/rejected_files") == [
        {"source_file": "K202511.ESTABELE2.csv", "width": "6"}
    ]
    assert rows_of(
        spark.read.parquet(f"{out}/broken_lines/raw_dump_to_map"), "line"
    ) == [('"open',)]


def test_strict_load_quarantines_lines_with_wrong_field_count(spark, tmp_path, out):
    # The first well-formed line comes long after the head of the file.
    raw_dir = write_folder_contents(
        tmp_path / "raw",
        {"K202509.EMPRECSV0.csv": b"\n" * 300 + b"1;A;x\n2;B\n3;C;x;y\n4;D;x\n"},
    )
    assert rows_of(
        jobs.load_company_files(spark, raw_dir, out, strict=True), "razao_social"
    ) == [("A",), ("D",)]
    assert rows_of(spark.read.parquet(f"{out}/broken_lines/empresas"), "line") == [
        ("2;B",),
        ("3;C;x;y",),
    ]


def test_multiline_records_are_rejoined_across_splits(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    multiline_records = [
        b'%d;"UPPER\nLOWER ""%d""";x\n' % (number, number) for number in range(100)
    ]
    raw_dir = write_folder_contents(
        tmp_path / "raw",
        {
            "K202509.EMPRECSV0.csv": b'0;"lone\n100;WHOLE\n'
            + b"".join(multiline_records)
        },
    )
    assert rows_of(
        jobs.load_company_files(spark, raw_dir, rejoin=False), "razao_social"
    ) == [("WHOLE",)]
    loaded_rows = jobs.load_company_files(spark, raw_dir).orderBy("row_id").collect()
    assert [row.razao_social for row in loaded_rows] == [
        "WHOLE",
        *(f'UPPER\nLOWER "{number}"' for number in range(100)),
    ]


def test_completeness_check_reports_missing_files(spark, sample_tables, out, caplog):
    caplog.set_level(logging.INFO, "firmatlas")
    status_rows = jobs.dump_completeness(spark, sample_tables, out).collect()
    missing_files = sorted(
        row.file_name
        for row in jobs.expected_dump_files(spark, sample_tables).collect()
        if row.missing
    )
    assert (
        missing_files
        and [row["file_name"] for row in read_csv_rows(f"{out}/files_to_fetch")]
        == missing_files
    )
    assert all(f"{row.category} is {row.status}" in caplog.text for row in status_rows)
    assert all(name in caplog.text for name in missing_files)
