"""Tests for the store of tables co-bucketed by company. All companies are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas import jobs
from firmatlas.operators.snapshots import current_establishments, current_partners
from firmatlas.sources.company_store import current_sites, current_stakes
from firmatlas.sources.tables import MONTHLY_TABLES, Tables
from firmatlas.statements import render_statement
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    write_tables,
)

HOT_KEY_ROWS = 6_000


def test_current_rows_are_selected_and_joined_without_shuffle(
    spark, odd_tables, tmp_path, many_tasks, event_log
):
    for table in TABLE_SCHEMAS:
        (tmp_path / f"{table}.parquet").symlink_to(f"{odd_tables}/{table}.parquet")
    tables = str(tmp_path)
    jobs.store_by_company(spark, tables, tables, n_buckets=3)
    mtimes_before = get_file_mtimes(tmp_path / "by_company")
    with event_log() as events:
        summary = jobs.store_by_company(spark, tables, tables).toArrow()
        typed_df = jobs.typed_registry_table(spark, tables)
        assert_same_rows(
            typed_df, run_sql(render_statement("typed_registry_table"), tables)
        )
    # Only the file listings of the three tables are shuffled. Each job uses them to check that the store is up to date.
    assert (
        events.rows_shuffled == 6
        and "Exchange" not in typed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(summary, run_sql(render_statement("store_by_company"), tables))
    assert_same_rows(
        jobs.segment_rollup(spark, tables),
        run_sql(render_statement("segment_rollup"), tables),
    )
    assert (
        get_file_mtimes(tmp_path / "by_company") == mtimes_before
        and not spark.catalog.listTables()
    )


@pytest.fixture(scope="module")
def stored_sample(spark, sample_tables, tmp_path_factory):
    """Copy the sample tables and build a store. Every fifth row goes to one hot company, which is stored separately."""
    folder = tmp_path_factory.mktemp("stored")
    for table in TABLE_SCHEMAS:
        arrow_table = pq.read_table(f"{sample_tables}/{table}.parquet")
        if table in MONTHLY_TABLES:
            company_ids = [
                company_id if n % 5 else "00000001"
                for n, company_id in enumerate(arrow_table["cnpj_basico"].to_pylist())
            ]
            arrow_table = arrow_table.set_column(
                arrow_table.column_names.index("cnpj_basico"),
                "cnpj_basico",
                [company_ids],
            )
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    jobs.store_by_company(spark, str(folder), str(folder), n_buckets=4)
    assert (folder / "by_company/crowded").exists()
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "top_activities",
        "segment_nationwide",
        "partner_portfolios",
        "link_partners_all_branches",
    ],
)
def test_store_does_not_change_job_results(spark, stored_sample, name):
    assert_same_rows(
        getattr(jobs, name)(spark, stored_sample),
        run_sql(render_statement(name), stored_sample),
    )


@pytest.mark.parametrize(
    "table, stored, plain",
    [
        ("estabelecimentos", current_sites, current_establishments),
        ("socios", current_stakes, current_partners),
    ],
)
def test_only_hot_keys_are_shuffled(
    spark, stored_sample, many_tasks, event_log, table, stored, plain
):
    source = Tables(spark, stored_sample)
    with event_log() as events:
        result = stored(source).toArrow()
    assert events.rows_shuffled < source[table].count() / 4
    assert_same_rows(result, plain(source[table]))


@pytest.mark.parametrize(
    "name", ["segment_nationwide", "segment_rollup", "segment_partner_profile"]
)
def test_shuffle_scales_with_segment_size_without_store(
    spark, tmp_path, many_tasks, event_log, name
):
    def make_company(company_id: int, month: int = 202508) -> dict:
        return {"source_file": f"K{month}.X.csv", "cnpj_basico": str(company_id)}

    def make_establishment(
        company_id: int, month: int, in_segment: bool, status: str = "02"
    ) -> dict:
        activity = "6201501" if in_segment else "4711302"
        return make_company(company_id, month) | {
            "cnae_fiscal_principal": activity,
            "situacao_cadastral": status,
        }

    # The segment starts with ten establishments. In the next dump, one leaves it, one closes and another joins.
    updates = [
        make_establishment(0, 202509, False),
        make_establishment(1, 202509, True, "08"),
        make_establishment(10, 202509, True),
    ]
    companies = list(map(make_company, range(HOT_KEY_ROWS)))
    establishments = [
        make_establishment(company_id, 202508, company_id < 10)
        for company_id in range(HOT_KEY_ROWS)
    ]
    tables = write_tables(
        tmp_path,
        estabelecimentos=establishments + updates,
        empresas=companies,
        socios=companies,
    )
    with event_log() as events:
        result = getattr(jobs, name)(spark, tables).toArrow()
    assert result.num_rows > 0 and events.rows_shuffled < HOT_KEY_ROWS / 2
    assert_same_rows(result, run_sql(render_statement(name), tables))


@pytest.mark.parametrize("name", ["segment_nationwide", "segment_rollup"])
def test_prefiltering_preserves_edge_case_rows(spark, odd_tables, many_tasks, name):
    assert_same_rows(
        getattr(jobs, name)(spark, odd_tables),
        run_sql(render_statement(name), odd_tables),
    )


@pytest.fixture
def chain_tables(tmp_path):
    """Write skewed tables: one company has a third of the establishments, and two others collide on the full CNPJ."""
    base_rows = [
        {"source_file": "K202509.X.csv", "cnpj_basico": str(n if n % 3 else 1)}
        for n in range(3 * HOT_KEY_ROWS)
    ]
    colliding_rows = [base_rows[0] | {"cnpj_basico": "123456789", "cnpj_ordem": "0001"}]
    colliding_rows += [
        base_rows[0] | {"cnpj_basico": "12345678", "cnpj_ordem": "90001"}
    ]
    establishments = [
        row | {"cnpj_ordem": str(i // 3), "cnpj_dv": str(i % 3)}
        for i, row in enumerate(base_rows)
    ]
    company_keys = [
        {"source_file": "K202509.X.csv", "cnpj_basico": row["cnpj_basico"]}
        for row in colliding_rows + base_rows[:100]
    ]
    companies = [
        row | {"razao_social": f"FIRMA {i}"} for i, row in enumerate(company_keys)
    ]
    return write_tables(
        tmp_path, estabelecimentos=establishments + colliding_rows, empresas=companies
    )


def test_hot_key_is_stored_outside_buckets(
    spark, chain_tables, many_tasks, set_conf, event_log
):
    set_conf({"spark.sql.shuffle.partitions": "24"})
    summary = jobs.store_by_company(spark, chain_tables, chain_tables, n_buckets=12)
    assert_same_rows(
        summary, run_sql(render_statement("store_by_company"), chain_tables)
    )
    assert (
        spark.read.parquet(
            f"{chain_tables}/by_company/crowded/estabelecimentos.parquet"
        ).count()
        == HOT_KEY_ROWS + 1
    )
    with event_log() as events:
        typed_table = jobs.typed_registry_table(spark, chain_tables).toArrow()
    assert (
        events.largest_shuffle_read < HOT_KEY_ROWS / 4
        and events.rows_shuffled < 3.5 * HOT_KEY_ROWS
    )
    assert_same_rows(
        typed_table, run_sql(render_statement("typed_registry_table"), chain_tables)
    )


def test_stale_store_is_ignored(spark, tmp_path, caplog):
    establishment = {"source_file": "K202509.X.csv", "cnpj_basico": "1"}
    tables = write_tables(
        tmp_path, estabelecimentos=[establishment | {"nome_fantasia": "OLD"}]
    )
    jobs.store_by_company(spark, tables, tables, n_buckets=1)
    write_tables(tmp_path, estabelecimentos=[establishment | {"nome_fantasia": "NEW"}])
    os.utime(Path(tables, "estabelecimentos.parquet"), (1, 1))
    assert jobs.typed_registry_table(spark, tables).first().nome_fantasia == "NEW"
    assert "by_company is out of date" in caplog.text
