"""Tests that persisted tables stay consistent across failed writes, reruns and restarts."""

import json
import operator
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firmatlas import files, jobs
from firmatlas.operators.map_documents import (
    bundle_into_documents,
    extract_document_features,
)
from firmatlas.scratch import (
    materialize,
    materialize_and_cleanup,
    create_scratch_folder,
)
from firmatlas.sinks import stored_table
from firmatlas.sinks.stored_table import IncrementalTable
from firmatlas.sinks.tables import write_csv, write_table
from firmatlas.sources.user_tables import read_stage_table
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

WRITE_ERRORS = (PySparkException, Py4JJavaError)


def make_failing_df(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('stopped'), id) AS id"
    )


def test_csv_round_trip_preserves_special_characters(spark, out):
    texts = [" padded\t", 'a "quote", and\\', "", "#hash", "NULL", "São 🚀", '""', "\\"]
    texts += ["two\nlines", "cr\r\nlf", "lone\rcr"]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    assert write_csv(df, out) == len(texts)
    assert_same_rows(read_stage_table(spark, out).fillna(""), df)


def test_failed_overwrite_preserves_existing_table(spark, out):
    write_table(spark.range(3), out)
    with pytest.raises(WRITE_ERRORS):
        write_table(make_failing_df(spark), out)
    assert spark.read.parquet(out).count() == 3
    assert write_table(spark.read.parquet(out).filter("id > 0"), out).count() == 2


def test_failed_replace_preserves_rows_and_properties(spark, out):
    table = IncrementalTable(spark, out)
    table.replace(spark.range(3), step=1)
    with pytest.raises(WRITE_ERRORS):
        table.replace(make_failing_df(spark), step=2)
    assert (table.read().count(), table.properties()) == (3, {"step": 1})


def test_upsert_keeps_first_row_per_key_by_sort_order(spark, out):
    table = IncrementalTable(spark, out)
    for batch in (
        [("a", 5), ("b", 5), ("b", 6)],
        [("c", 5), ("a", 9)],
        [("c", 1), ("b", 5), ("d", 2)],
    ):
        table.upsert(
            spark.createDataFrame(batch, "key string, turn int"), ["key"], ["turn"]
        )
    assert rows_of(table.read()) == [("a", 5), ("b", 5), ("c", 1), ("d", 2)]


def test_small_upserts_avoid_full_table_shuffle_and_rewrite(
    spark, out, event_log, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_ABOVE", 3)
    table = IncrementalTable(spark, out)
    table.upsert(
        spark.range(100_000).selectExpr("id AS key", "0 AS turn"), ["key"], ["turn"]
    )
    with event_log() as events:
        for step in range(1, 9):
            table.upsert(
                spark.range(1).selectExpr(f"{step % 3}L AS key", f"{-step} AS turn"),
                ["key"],
                ["turn"],
            )
    assert events.rows_written < 50 and events.largest_shuffle_read < 50
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) <= 4 and min(active_dirs).startswith("00000001")
    assert table.read().count() == 100_000
    assert rows_of(table.read().filter("key < 4")) == [
        (0, -6),
        (1, -7),
        (2, -8),
        (3, 0),
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def build():
        intermediate_df = materialize_and_cleanup(
            lambda: materialize(existing_df.filter("id > 0"))
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (materialize_and_cleanup(build).count(), existing_df.count()) == (2, 3)
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_registry_upsert_is_order_independent_and_idempotent(spark, odd_tables, out):
    registry = IncrementalTable(spark, f"{out}/registry")
    for month in ("202509", "202507", "202509"):
        jobs.registry_upsert(spark, odd_tables, out, months=[month])
    assert registry.properties()["merged_months"] == ["202507", "202509"]
    assert_same_rows(
        jobs.registry_upsert(spark, odd_tables, out),
        run_sql(render_statement("registry_upsert"), odd_tables),
    )
    mtimes_before = get_file_mtimes(out)
    jobs.registry_upsert(spark, odd_tables, out)
    assert get_file_mtimes(out) == mtimes_before


def test_rerun_overwrites_only_its_month_partition(spark, tmp_path, out):
    for run_index, (month, states) in enumerate(
        [("202508", ["SP"]), ("202509", ["SP", "RJ"]), ("202509", ["MG", ""])]
    ):
        base_row = {
            "source_file": f"K{month}.ESTABELE0.csv",
            "situacao_cadastral": "02",
        }
        establishments = [base_row | {"cnpj_basico": uf, "uf": uf} for uf in states]
        tables_dir = write_tables(
            tmp_path / str(run_index), estabelecimentos=establishments
        )
        assert {
            row.uf for row in jobs.active_nationwide(spark, tables_dir, out).collect()
        } == set(states)
    stored_rows = (
        spark.read.parquet(f"{out}/active_nationwide").select("month", "uf").collect()
    )
    assert set(map(tuple, stored_rows)) == {
        (202508, "SP"),
        (202509, "MG"),
        (202509, None),
    }


@pytest.mark.parametrize(
    "name, folder",
    [
        ("typed_registry_table", "uf=SP"),
        ("map_grid_clusters", "zoom=19"),
        ("establishment_history", ""),
        ("link_partners_all_branches", ""),
    ],
)
def test_published_tables_match_reference_sql(spark, odd_tables, out, name, folder):
    published_df = getattr(jobs, name)(spark, odd_tables, out)
    assert all(f"{out}/{name}" in file for file in published_df.inputFiles())
    assert any(Path(out, name, folder).glob("*.parquet"))
    assert_same_rows(published_df, run_sql(render_statement(name), odd_tables))


def test_each_record_is_either_clean_or_quarantined(spark, odd_tables, out):
    jobs.establishment_validation(spark, odd_tables, out)
    clean_df = spark.read.parquet(f"{out}/establishment_validation/clean")
    quarantine_df = spark.read.parquet(f"{out}/establishment_validation/quarantine")
    source_df = spark.read.parquet(f"{odd_tables}/estabelecimentos.parquet")
    assert_same_rows(clean_df.union(quarantine_df.drop("rules")), source_df)
    violations_df = quarantine_df.select(
        "row_id", F.explode_outer("rules").alias("rule")
    )
    assert_same_rows(
        violations_df, run_sql(render_statement("establishment_validation"), odd_tables)
    )


def test_national_map_is_partitioned_by_state(spark, sample_tables, out):
    features = jobs.national_segment_map(spark, sample_tables, out).collect()
    assert len(read_json_rows(f"{out}/national_segment_map/features/uf=SP")) == sum(
        row.uf == "SP" for row in features
    )
    meta = json.loads(Path(out, "national_segment_map/meta.json").read_text())
    assert meta["count_output"] == len(features)
    assert meta["count_located"] == sum(row.latitude is not None for row in features)


def test_unreadable_map_files_are_reported(spark, empty_tables, tmp_path, out, caplog):
    (tmp_path / "whole.json").write_text(
        json.dumps({"features": [{"nome": "Á", "socios": [{"nome": "B"}]}]}, indent=2)
    )
    (tmp_path / "cut.json").write_text('{"features": [{"nome": "C"}')
    features_df = jobs.read_map_documents(
        spark, empty_tables, out, documents=str(tmp_path)
    )
    assert rows_of(features_df, "nome", "partner_names") == [("Á", ["B"])]
    assert [
        row["file_name"] for row in read_csv_rows(f"{out}/unreadable_documents")
    ] == ["cut.json"]
    assert "1 unreadable" in caplog.text


def test_viewer_documents_round_trip_preserves_features(spark, sample_tables, out):
    features = jobs.national_segment_map(spark, sample_tables, out).toArrow()
    columns = [
        "cnpj",
        "nome",
        "endereco",
        "razao_social",
        "n_socios",
        "latitude",
        "longitude",
    ]
    documents_df = jobs.viewer_documents(spark, sample_tables, features_per_document=20)
    assert rows_of(extract_document_features(documents_df), *columns) == rows_of(
        features, *columns
    )

    jobs.viewer_documents(
        spark,
        sample_tables,
        out,
        document=f"{out}/national_segment_map",
        features_per_document=20,
    )
    pages = [
        json.loads(path.read_bytes())
        for path in Path(out, "viewer_documents").glob("*.json")
    ]
    assert all(
        len(page["features"]) == page["meta"]["count_output"] <= 20 for page in pages
    )
    expected = [
        {name: value for name, value in row.items() if value is not None}
        for row in features.to_pylist()
    ]
    by_cnpj = operator.itemgetter("cnpj")
    assert sorted(
        (row for page in pages for row in page["features"]), key=by_cnpj
    ) == sorted(expected, key=by_cnpj)
    extents_df = jobs.map_extent(
        spark, sample_tables, documents=f"{out}/viewer_documents"
    )
    assert {row.source for row in extents_df.collect()} == {
        f"{sample_tables}/estabelecimentos.parquet"
    }
    reloaded_df = jobs.read_map_documents(
        spark, sample_tables, documents=f"{out}/viewer_documents"
    )
    assert rows_of(reloaded_df, *columns) == rows_of(features, *columns)


def test_map_job_writes_numbered_viewer_pages(spark, tmp_path, empty_tables, out):
    cache_rows = [
        {"query": f"RUA {number}", "latitude": "-22", "longitude": "-47"}
        for number in range(10_001)
    ]
    jobs.cache_to_map(
        spark, write_tables(tmp_path / "tables", geocache=cache_rows), out, city="Itu"
    )
    pages = [
        json.loads(Path(out, f"cache_to_map/viewer/map_{number}.json").read_bytes())
        for number in (1, 2, 3)
    ]
    get_meta_fields = operator.itemgetter("page", "n_pages", "city_hint")
    assert [get_meta_fields(page["meta"]) for page in pages] == [
        (number, 3, "Itu") for number in (1, 2, 3)
    ]
    assert sorted(row["nome"] for page in pages for row in page["features"]) == sorted(
        row["query"] for row in cache_rows
    )

    jobs.cache_to_map(spark, empty_tables, out)
    (page_file,) = Path(out, "cache_to_map/viewer").glob("*.json")
    assert (page_file.name, json.loads(page_file.read_bytes())["features"]) == (
        "map_1.json",
        [],
    )


def test_pages_respect_feature_and_byte_limits_and_are_numbered_consecutively(spark):
    features_df = spark.range(400).selectExpr(
        "string(id DIV 2) AS cnpj",
        "if(id < 50, 'RJ', 'SP') AS uf",
        "repeat('é', if(id % 97 = 0, 900, id % 60)) nome",
    )
    pages = list(
        map(
            json.loads,
            bundle_into_documents(features_df, "uf", 12, 1000, {"source_base": "x"})
            .toJSON()
            .collect(),
        )
    )
    for page in pages:
        size_bytes = (
            len(
                json.dumps(
                    page["features"], ensure_ascii=False, separators=",:"
                ).encode()
            )
            - 1
        )
        assert len(page["features"]) <= 12 and (
            size_bytes <= 1000 or len(page["features"]) == 1
        )
        page_numbers = [
            other["meta"]["page"]
            for other in pages
            if other["meta"]["uf"] == page["meta"]["uf"]
        ]
        assert sorted(page_numbers) == list(range(1, page["meta"]["n_pages"] + 1))
    assert sorted(
        tuple(row.values()) for page in pages for row in page["features"]
    ) == sorted(rows_of(features_df))


def test_reads_document_exceeding_variant_size_limit(spark, empty_tables, tmp_path):
    # Pad the document so it exceeds the 128 MiB VARIANT size limit.
    features = [
        {"nome": str(n), "latitude": n, "longitude": -n, "padding": "x" * 1_000_000}
        for n in range(136)
    ]
    (tmp_path / "large.json").write_text(
        json.dumps({"features": features, "meta": {"source_base": "all"}})
    )
    options = {"documents": str(tmp_path)}
    expected = [(number, str(number)) for number in range(136)]
    assert (
        rows_of(
            jobs.read_map_documents(spark, empty_tables, **options), "position", "nome"
        )
        == expected
    )
    assert (
        rows_of(jobs.map_popups(spark, empty_tables, **options), "position", "title")
        == expected
    )
    extent_df = jobs.map_extent(spark, empty_tables, **options)
    assert rows_of(extent_df, "readable", "source", "n_plotted", "north") == [
        (True, "all", 136, 135.0)
    ]
