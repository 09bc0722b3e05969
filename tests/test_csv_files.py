"""Check that user-supplied CSV files are read in parallel and yield the same rows as a sequential reader."""

import csv
import gzip
import io
import random

import pytest

from firmatlas import jobs
from firmatlas.sources import csv_files
from firmatlas.sources.user_tables import read_geocache, read_list, read_stage_table
from firmatlas.statements import render_statement
from tests.support import assert_same_rows, write_folder_contents, rows_of, run_sql

# Synthetic fragments that make record boundaries ambiguous to a reader starting mid-file.
FRAGMENTS = ["\n", "\n", "\r\n", '"', '","', ",", "São", "a,b,c", " ", "\\", "007", "#"]


def to_csv_bytes(rows: list, **dialect) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def collect_in_read_order(df) -> list[list[str]]:
    return [
        [value or "" for value in row[:-1]]
        for row in sorted(df.collect(), key=lambda row: row.row_id)
    ]


@pytest.fixture
def small_splits(set_conf):
    return lambda n_bytes: set_conf({"spark.sql.files.maxPartitionBytes": str(n_bytes)})


@pytest.mark.parametrize("broadcast_bytes, block_bits", [("10m", 1), ("-1", 4)])
def test_split_read_matches_sequential_read(
    spark, tmp_path, small_splits, set_conf, monkeypatch, broadcast_bytes, block_bits
):
    rng = random.Random(block_bits)
    rows = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(600)
    ]
    rows[77][1] = 'a "long"\nnote,\n\n' * 300
    contents = {
        "a b.csv": to_csv_bytes([list("abc"), *rows[:300]], lineterminator="\n"),
        "c.csv": to_csv_bytes(
            [list("abc"), *rows[300:]], quoting=csv.QUOTE_ALL
        ).rstrip(),
    }
    small_splits(1500)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    monkeypatch.setattr(csv_files, "BLOCK_BITS", block_bits)
    assert (
        collect_in_read_order(
            read_list(spark, write_folder_contents(tmp_path / "list", contents))
        )
        == rows
    )


def test_irregular_records_use_first_line_number_as_row_id(spark, tmp_path):
    content = '﻿name,"two\nlines"\n5" disk,x\n\n"a\n",7" and 8",surplus\r\nshort\n"",\n'
    df = read_list(
        spark,
        write_folder_contents(
            tmp_path / "list", {"odd.csv": content.encode(), "void.csv": b""}
        ),
    )
    assert df.columns == ["name", "two\nlines", "row_id"]
    assert set(rows_of(df)) == {
        ('5" disk', "x", 3),
        ("a\n", '7" and 8"', 5),
        ("short", None, 7),
        (None, None, 8),
    }


def test_rejects_unclosed_quote(spark, tmp_path):
    folder = write_folder_contents(
        tmp_path / "list",
        {"cut.csv": b'a,b\n"1\n",2\n3,"4\n5,6\n', "whole.csv": b'a,b\n7",8\n'},
    )
    with pytest.raises(ValueError, match=r"cut\.csv is never closed.* line 4"):
        read_stage_table(spark, folder)


def test_handles_cr_line_endings_compression_and_partition_directories(spark, tmp_path):
    assert rows_of(
        read_stage_table(
            spark, write_folder_contents(tmp_path / "old", {"a.csv": b"a,b\r1,2\r"})
        )
    ) == [("1", "2")]
    assert (
        rows_of(
            read_stage_table(
                spark, write_folder_contents(tmp_path / "bare", {"a.csv": b"\na,b\n"})
            )
        )
        == []
    )
    folder = write_folder_contents(tmp_path / "states", {})
    write_folder_contents(
        tmp_path / "states" / "uf=SP", {"a.csv.gz": gzip.compress(b"a,b\n1,2\n")}
    )
    assert rows_of(read_stage_table(spark, folder), "a", "b", "uf") == [
        ("1", "2", "SP")
    ]


def test_large_geocache_is_read_in_parallel_with_minimal_shuffle(
    spark, tmp_path, small_splits, many_tasks, event_log
):
    rng = random.Random(0)
    rows = [
        [rng.randbytes(30).hex() + "\nfundos" * (i % 200 == 0), "-22", "-47"]
        for i in range(40_000)
    ]
    content = to_csv_bytes(
        [["query", "latitude", "longitude"], *rows], quoting=csv.QUOTE_ALL
    )
    small_splits(len(content) // 10)
    with event_log() as events:
        cache_df = read_geocache(
            spark, write_folder_contents(tmp_path / "cache", {"geocache.csv": content})
        )
        result = (
            cache_df.selectExpr("*", "spark_partition_id() AS task")
            .toArrow()
            .sort_by("row_id")
        )
    assert result["query"].to_pylist() == [query for query, *_ in rows]
    assert (
        max(result["task"].value_counts().field("counts").to_pylist()) < len(rows) / 8
    )
    # Each line with quotes adds four bytes to its block's summary.
    assert (
        events.bytes_shuffled + events.bytes_written < 4 * len(rows) + len(content) / 15
    )


def test_list_contacts_from_split_csv_matches_parquet_input(
    spark, sample_tables, tmp_path, small_splits
):
    prospects_df = spark.read.parquet(f"{sample_tables}/prospects.parquet")
    content = to_csv_bytes(
        [
            [*prospects_df.columns, "note"],
            *([*row, 'called,\n"no" answer'] for row in prospects_df.collect()),
        ]
    )
    small_splits(len(content) // 6)
    contacts_df = jobs.list_contacts(
        spark,
        sample_tables,
        listed=write_folder_contents(tmp_path / "list", {"leads.csv": content}),
    )
    assert_same_rows(
        contacts_df, run_sql(render_statement("list_contacts"), sample_tables)
    )
