"""Tests for records with line breaks in quoted fields. All are synthetic, and many lines are deliberately malformed."""

import csv
import io
import random
import re

import pyarrow.parquet as pq
import pytest

from firmatlas import jobs
from firmatlas.operators import cut_records
from firmatlas.operators.dump_parsing import ParsedDump
from firmatlas.sources.dump_files import DumpFiles
from firmatlas.statements import render_statement
from tests.support import (
    assert_same_rows,
    write_folder_contents,
    rows_of,
    run_sql,
    write_tables,
)

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^";\n]*+)'
RECORD_PATTERN = re.compile(f"{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+")


def parse_records_sequentially(lines: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Return the records and skipped lines from parsing each file in order, joining lines while a quote is open."""
    records, skipped = [], []
    for file_name in {line["source_file"] for line in lines}:
        file_lines = [line for line in lines if line["source_file"] == file_name]
        sorted_lines = sorted(
            (line["row_id"], line["raw_line"].decode("latin-1")) for line in file_lines
        )
        start = 0
        while start < len(sorted_lines):
            end, text = start, sorted_lines[start][1]
            while end + 1 < len(sorted_lines) and RECORD_PATTERN.fullmatch(text + '"'):
                end += 1
                text += "\n" + sorted_lines[end][1]
            if not RECORD_PATTERN.fullmatch(text := text.removesuffix("\r")):
                skipped.append(
                    (
                        sorted_lines[start][0],
                        file_name,
                        sorted_lines[start][1].removesuffix("\r"),
                    )
                )
                end = start
            elif text:
                records.append((sorted_lines[start][0], file_name, text))
            start = end + 1
    return sorted(records), sorted(skipped)


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_random_lines_match_sequential_parser(spark, tmp_path, monkeypatch, block_bits):
    monkeypatch.setattr(cut_records, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    line_variants = b'|\r|a;b|a;"b|";x|";"|"|b";c\r|""x|"a";"b"|x"y|""|a";"b\r'.split(
        b"|"
    )
    lines = [
        {
            "row_id": row_id,
            "source_file": f"K202509.EMPRECSV{row_id % 3}.csv",
            "raw_line": rng.choice(line_variants),
        }
        for row_id in rng.sample(range(-2000, 3000), 3000)
    ]
    tables = write_tables(tmp_path, dump_lines=lines)
    parsed = ParsedDump(DumpFiles(spark, tables, ["EMPRECSV"]), rejoin=True)
    assert (
        rows_of(parsed.records),
        rows_of(parsed.aside),
    ) == parse_records_sequentially(lines)
    assert_same_rows(
        jobs.rejoin_cut_records(spark, tables),
        run_sql(render_statement("rejoin_cut_records"), tables),
    )


def test_records_round_trip_across_splits(spark, tmp_path, out, set_conf, monkeypatch):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(cut_records, "BLOCK_BITS", 4)
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    fragments = ["\n", "\n", "\r\n", '"', ";", "ã", "x"]
    records = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(7))
        for _ in range(300)
    ]
    records.append(("1", "line\n" * 700, "", "", "", "", ""))
    csv.writer(buffer, delimiter=";").writerows(records)
    raw_dir = write_folder_contents(
        tmp_path / "raw", {"K202509.EMPRECSV0.csv": buffer.getvalue().encode("latin-1")}
    )
    assert [
        row[2:]
        for row in rows_of(jobs.load_company_files(spark, raw_dir, out, rejoin=True))
    ] == records
    assert (
        spark.read.schema("line string").parquet(f"{out}/broken_lines/empresas").count()
        == 0
    )


def test_no_spurious_or_lost_records_with_unbalanced_quotes(spark, tmp_path):
    content = b'0;"lone\n9;WHOLE\n1;"A\nMIDDLE\nC";x\n3;"F\n";z\n4;"\nG";w\n5;"never closed\n6;LAST'
    companies_df = jobs.load_company_files(
        spark,
        write_folder_contents(tmp_path, {"K202509.EMPRECSV0.csv": content}),
        rejoin=True,
    )
    names = [name for _, name in rows_of(companies_df, "row_id", "razao_social")]
    assert names == ["WHOLE", "A\nMIDDLE\nC", "F\n", "\nG", "LAST"]


def test_rejoins_multiline_records_in_sample_dump(spark, sample_tables):
    dump = DumpFiles(
        spark,
        sample_tables,
        ["ESTABELE", "EMPRECSV", "SOCIOCSV"],
        table="wrapped_lines",
    )
    parsed = ParsedDump(dump, rejoin=True)
    lines = pq.read_table(f"{sample_tables}/wrapped_lines.parquet").to_pylist()
    assert (
        rows_of(parsed.records),
        rows_of(parsed.aside),
    ) == parse_records_sequentially(lines)
    features = jobs.raw_dump_to_map(spark, sample_tables).collect()
    assert len(features) == len({row.cnpj for row in features}) > 0
    assert any("\n" in row.nome for row in features) and any(
        row.latitude is not None for row in features
    )
