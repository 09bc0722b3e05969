"""Tests that nationwide jobs limit shuffle volume without dropping edge-case rows. All records are synthetic."""

import random
from decimal import Decimal

from firmatlas import jobs
from firmatlas.layouts import ESTABLISHMENT_FIELDS
from firmatlas.statements import render_statement
from tests.support import assert_same_rows, rows_of, run_sql, write_tables

N_ESTABLISHMENTS = 2_000


def make_establishment(company: str | None, month: int = 9, **fields) -> dict:
    defaults = {
        "cnpj_basico": company,
        "cnpj_ordem": "1",
        "cnpj_dv": "0",
        "situacao_cadastral": "02",
    }
    return {"source_file": f"K20250{month}.ESTABELE0.csv"} | defaults | fields


def make_company(company: str | None, month: int = 9, **fields) -> dict:
    return {
        "source_file": f"K20250{month}.EMPRECSV0.csv",
        "cnpj_basico": company,
    } | fields


def test_contacts_of_inactive_records_are_not_shuffled(spark, tmp_path, event_log):
    rng, field_bytes = random.Random(1), 200
    closed_rows = [
        make_establishment(
            str(n),
            situacao_cadastral="08",
            email=rng.randbytes(field_bytes).hex(),
            bairro=rng.randbytes(field_bytes).hex(),
        )
        for n in range(N_ESTABLISHMENTS)
    ]
    tables = write_tables(
        tmp_path,
        estabelecimentos=[
            *closed_rows,
            make_establishment("a", email="a@x"),
            make_establishment("b", email="a@x"),
        ],
    )
    with event_log() as events:
        assert rows_of(jobs.shared_contacts(spark, tables)) == [("email", "a@x", 2, 2)]
    assert events.bytes_shuffled < N_ESTABLISHMENTS * field_bytes / 2


def test_shared_contacts_deduplicates_before_filtering_inactive_records(
    spark, tmp_path
):
    contact_fields = {"email": "a@x", "telefone_1": "3333", "logradouro": "Sé"}
    closed = [
        make_establishment("1", 8, **contact_fields),
        make_establishment("1", situacao_cadastral="08", **contact_fields),
    ]
    null_status = [
        make_establishment("2", 8, **contact_fields),
        make_establishment("2", situacao_cadastral=None, **contact_fields),
    ]
    first_is_closed = [
        make_establishment("3", situacao_cadastral="08"),
        make_establishment("3", **contact_fields),
    ]
    reopened = [
        make_establishment("4", 8, situacao_cadastral="08"),
        make_establishment("4", situacao_cadastral="2", **contact_fields),
    ]
    old_snapshot_duplicates = [make_establishment("5", 7, **contact_fields)] * 2
    missing_cnpj = [
        make_establishment(None, email="a@x"),
        make_establishment("", **contact_fields),
    ]
    missing_contacts = [
        make_establishment("6"),
        make_establishment("7", email="", logradouro=" "),
    ]
    rows = (
        closed
        + null_status
        + first_is_closed
        + reopened
        + old_snapshot_duplicates
        + missing_cnpj
        + missing_contacts
    )
    tables = write_tables(tmp_path, estabelecimentos=rows)
    result = jobs.shared_contacts(spark, tables).toArrow()
    assert rows_of(result) == [
        ("address", "SE", 2, 2),
        ("email", "a@x", 3, 3),
        ("phone", "+553333", 2, 2),
    ]
    assert_same_rows(result, run_sql(render_statement("shared_contacts"), tables))


def test_snapshot_changes_shuffle_size_is_close_to_raw_text_size(
    spark, tmp_path, event_log
):
    rng = random.Random(1)
    compared_columns = ESTABLISHMENT_FIELDS[3:]
    payloads = [
        {name: rng.randbytes(rng.randrange(7)).hex() for name in compared_columns}
        for _ in range(2 * N_ESTABLISHMENTS)
    ]
    rows = [
        make_establishment(str(n // 2), 8 + n % 2, **payload)
        for n, payload in enumerate(payloads)
    ]
    tables = write_tables(tmp_path, estabelecimentos=rows)
    with event_log() as events:
        result = jobs.snapshot_changes(spark, tables).toArrow()
    assert events.bytes_shuffled < 1.25 * sum(
        len(row[name]) + 1 for row in rows for name in compared_columns
    )
    assert_same_rows(result, run_sql(render_statement("snapshot_changes"), tables))


def test_snapshot_changes_handles_delimiters_nulls_and_duplicates(spark, tmp_path):
    first_column = ESTABLISHMENT_FIELDS[3]
    last_column = ESTABLISHMENT_FIELDS[-1]
    versions_by_company = {
        "1": (
            {"numero": "1;2", "complemento": "3"},
            {"numero": "1", "complemento": "2;3"},
        ),
        "2": ({"email": "a;b"}, {"email": "a%3Bb"}),
        "3": ({"numero": "1"}, {"complemento": "1"}),
        "4": ({"bairro": ";é%;", "email": None}, {"bairro": ";é%;", "email": ""}),
        "5": ({"bairro": ";;", "uf": "SP"}, {"bairro": ";;", "uf": "SP "}),
        None: ({first_column: "1"}, {last_column: "\n"}),
    }
    rows = [
        make_establishment(company, month, **fields)
        for company, versions in versions_by_company.items()
        for month, fields in zip((8, 9), versions)
    ]
    blank_rows = [
        make_establishment("6", 8, situacao_cadastral=None),
        make_establishment("7", situacao_cadastral=""),
    ]
    tables = write_tables(
        tmp_path,
        estabelecimentos=[
            *rows,
            *blank_rows,
            *blank_rows,
            make_establishment("4", uf="RJ"),
        ],
    )
    result = jobs.snapshot_changes(spark, tables).toArrow()
    assert rows_of(result) == [
        ("00000000000100", "changed", [last_column, first_column]),
        ("00000001000100", "changed", ["complemento", "numero"]),
        ("00000002000100", "changed", ["email"]),
        ("00000003000100", "changed", ["complemento", "numero"]),
        ("00000005000100", "changed", ["uf"]),
        ("00000006000100", "removed", []),
        ("00000007000100", "added", []),
    ]
    assert_same_rows(result, run_sql(render_statement("snapshot_changes"), tables))


def test_hot_key_detection_does_not_shuffle_establishments(
    spark, tmp_path, many_tasks, event_log
):
    establishments = [make_establishment(str(n)) for n in range(N_ESTABLISHMENTS)]
    tables = write_tables(
        tmp_path,
        estabelecimentos=establishments,
        empresas=[make_company("1", razao_social="ONE")],
    )
    with event_log() as events:
        typed_df = jobs.typed_registry_table(spark, tables)
    assert events.rows_shuffled < N_ESTABLISHMENTS / 100
    assert_same_rows(
        typed_df, run_sql(render_statement("typed_registry_table"), tables)
    )


def test_hot_key_present_only_in_latest_snapshot_is_spread_across_tasks(
    spark, tmp_path, many_tasks, set_conf, event_log
):
    set_conf({"spark.sql.shuffle.partitions": "24"})
    uniform_rows = [
        make_establishment(str(n), month)
        for month in (7, 8, 9)
        for n in range(2 * N_ESTABLISHMENTS)
    ]
    hot_key_rows = [
        make_establishment("chain", cnpj_ordem=str(n)) for n in range(N_ESTABLISHMENTS)
    ]
    tables = write_tables(
        tmp_path,
        estabelecimentos=uniform_rows + hot_key_rows,
        empresas=[make_company("chain", razao_social="CHAIN")],
    )
    with event_log() as events:
        result = jobs.typed_registry_table(spark, tables).toArrow()
    assert events.largest_shuffle_read < N_ESTABLISHMENTS / 2
    assert_same_rows(result, run_sql(render_statement("typed_registry_table"), tables))


def test_malformed_and_duplicate_cnpjs_join_to_correct_company(
    spark, tmp_path, many_tasks
):
    # Both rows concatenate to the same cnpj, so the latest record determines the company.
    colliding_rows = [
        make_establishment("12345678", 8, cnpj_ordem="90001"),
        make_establishment("123456789", cnpj_ordem="0001"),
    ]
    duplicate_rows = [
        make_establishment("1", 8, nome_fantasia="OLD"),
        *[make_establishment("01", nome_fantasia=" NEW")] * 100,
        make_establishment("1"),
    ]
    establishments = [
        *colliding_rows,
        *duplicate_rows,
        make_establishment(None),
        make_establishment("", nome_fantasia="SECOND"),
        make_establishment("é", 7),
        make_establishment("2"),
    ]
    companies = [
        make_company(company, razao_social=f"FIRM {company}")
        for company in ("12345678", "123456789", "é", "", None)
    ]
    companies += [
        make_company("1", 8, razao_social="OLD"),
        make_company("001", capital_social="1,50"),
        make_company("1", razao_social="SECOND"),
    ]
    tables = write_tables(tmp_path, estabelecimentos=establishments, empresas=companies)
    result = jobs.typed_registry_table(spark, tables).toArrow()
    assert rows_of(result, "cnpj", "nome_fantasia", "razao_social", "capital") == [
        ("00000000000100", "", None, None),
        ("00000001000100", "NEW", "", Decimal("1.50")),
        ("00000002000100", "", None, None),
        ("0000000é000100", "", "FIRM é", None),
        ("123456789000100", "", "FIRM 123456789", None),
    ]
    assert_same_rows(result, run_sql(render_statement("typed_registry_table"), tables))
