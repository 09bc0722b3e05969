"""Tests for persisting the geocache between runs. All addresses are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from firmatlas import jobs
from firmatlas.sinks.stored_table import IncrementalTable
from tests.support import get_file_mtimes, read_json_rows, rows_of, write_tables


def make_address_row(address, city="Itu"):
    return {
        "cnpj": "00000001000100",
        "nome": "N",
        "endereco": address,
        "municipio": city,
        "uf": "SP",
    }


def make_geocode_result(**fields):
    return {
        "asked_at": datetime(2025, 9, 15),
        "provider": "primary",
        "city": "Itu",
        "uf": "SP",
    } | fields


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables",
        prospects=[
            make_address_row("Rua A, 1 - CEP 11111-000"),
            make_address_row("Rua B"),
            make_address_row("Rua C"),
            make_address_row("Rua D"),
            make_address_row("-"),
        ],
        geocache=[
            {"query": "Rua C"},
            {"query": "Rua C", "latitude": "9", "longitude": "9"},
            {"query": "Rua E"},
        ],
        city_boxes=[{"city": "ITU", "uf": "sp", "boundingbox": ["0", "5", "0", "5"]}],
        geocoder_answers=[
            make_geocode_result(
                provider="fallback",
                free_text="RUA A, 1, Itu, SP, Brasil, Itu, SP, Brasil",
                lat="1",
                lon="1",
            ),
            make_geocode_result(
                street="RUA A, 1", postalcode="11111-000", lat="6", lon="1"
            ),
            make_geocode_result(
                postalcode="11111-000", lat=" 5", lon="0", display="on the edge"
            ),
            make_geocode_result(street="RUA C", lat="3", lon="3"),
            make_geocode_result(
                provider="fallback",
                free_text="RUA D, Itu, SP, Brasil, Itu, SP, Brasil",
                lat="4",
                lon="4",
            ),
        ],
    )


def test_retry_repairs_persisted_cache_and_is_idempotent(spark, tables, out):
    outcomes = rows_of(jobs.geocache_retry_failures(spark, tables, out))
    assert outcomes == [("Rua C", "3", "3", "repaired"), ("Rua E", "", "", "kept")]
    assert rows_of(IncrementalTable(spark, f"{out}/geocache").read()) == [
        row[:3] for row in outcomes
    ]
    mtimes_before = get_file_mtimes(f"{out}/geocache")
    assert rows_of(jobs.geocache_retry_failures(spark, tables, out), "outcome") == [
        ("kept",),
        ("kept",),
    ]
    assert get_file_mtimes(f"{out}/geocache") == mtimes_before


def test_list_to_map_writes_enriched_features(spark, tables, tmp_path, out):
    lines = [
        "nome,cnpj,endereco,Email 2",
        "Á,00000001000100,Rua C,b@x",
        "B,00000002000100,Rua B,",
    ]
    (tmp_path / "list.csv").write_text("\n".join(lines), "utf-8")
    (tmp_path / "enriched.csv").write_text(
        "cnpj,razao_social,email\n00000001000100,ALFA,a@x;b@x;c@x"
    )
    options = {
        "listed": f"{tmp_path}/list.csv",
        "enriched": f"{tmp_path}/enriched.csv",
        "cache": f"{tmp_path}/none",
    }
    jobs.list_to_map(spark, tables, out, city="Itu", uf="SP", **options)

    geocoded, ungeocoded = sorted(
        read_json_rows(f"{out}/list_to_map/features"),
        key=lambda feature: feature["cnpj"],
    )
    assert (geocoded["nome"], geocoded["latitude"], geocoded["razao_social"]) == (
        "Á",
        3.0,
        "ALFA",
    )
    assert geocoded["emails"] == ["a@x", "b@x", "c@x"]
    assert ungeocoded["emails"] == [] and not {"latitude", "razao_social"} & set(
        ungeocoded
    )
    meta = json.loads(Path(out, "list_to_map/meta.json").read_text())
    assert (meta["count_input"], meta["count_output"], meta["source_base"]) == (
        2,
        2,
        options["listed"],
    )
    assert rows_of(
        jobs.cache_to_map(spark, tables, cache=meta["geocache"]), "nome"
    ) == [("Rua C",)]


def test_cache_to_map_builds_features_from_cache_only(spark, tables, tmp_path, out):
    (tmp_path / "cache.csv").write_text(
        "query,latitude,longitude\nA,,\nA,1,2\nA,3,4\nB,x,1\n"
    )
    jobs.cache_to_map(spark, tables, out, cache=f"{tmp_path}/cache.csv", city="Itu")
    assert [
        (row["nome"], row["latitude"])
        for row in read_json_rows(f"{out}/cache_to_map/features")
    ] == [("A", 1.0)]
    meta = json.loads(Path(out, "cache_to_map/meta.json").read_text())
    assert (meta["city_hint"], meta["count_input"], meta["count_output"]) == (
        "Itu",
        2,
        1,
    )

    (tmp_path / "narrow.csv").write_text("query,latitude\nA,1\n")
    assert jobs.cache_to_map(spark, tables, cache=f"{tmp_path}/narrow.csv").count() == 0
    with pytest.raises(FileNotFoundError):
        jobs.cache_to_map(spark, tables, cache=f"{tmp_path}/absent.csv")
