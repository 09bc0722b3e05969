"""Tests for the query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from firmatlas import jobs
from firmatlas.operators import joins
from firmatlas.operators.joins import join_many_to_many, join_many_to_one
from firmatlas.operators.snapshots import current_partners
from tests.support import write_tables

N_ROWS = 120_000
HOT_KEY_ROWS = 6_000


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def hot_rows(spark, set_conf):
    """Return a DataFrame with two thirds of its rows on one key, and scale the AQE skew thresholds down to match."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    ids_df = spark.range(0, N_ROWS, 1, 16)
    return ids_df.selectExpr(
        "id", "string(if(id % 3 = 0, id, 0)) AS key", "md5(string(id)) AS text"
    )


def test_skew_join_splits_hot_key_when_lookup_and_result_are_grouped_by_join_key(
    hot_rows,
):
    lookup_df = hot_rows.groupBy("key").count()
    totals_df = (
        join_many_to_one(hot_rows, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    assert len(totals_df.collect()) == N_ROWS // 3
    assert "skew=true" in get_executed_plan(totals_df)


def test_current_partners_splits_skewed_company_across_partitions(hot_rows):
    partners_df = hot_rows.toDF("row_id", "cnpj_basico", "text").withColumn(
        "source_file", F.lit("K202509.SOCIOCSV0.csv")
    )
    partition_stats = (
        current_partners(partners_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("text"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == N_ROWS
        and max(row[1] for row in partition_stats) < N_ROWS / 8
    )


@pytest.fixture(scope="module")
def skewed_tables(tmp_path_factory):
    """Write a synthetic registry in which one company has a third of the partner rows and one person another third."""

    def make_partner(company_id: int, person_id: int) -> dict:
        person_fields = {
            "nome_socio_razao_social": f"PESSOA {person_id}",
            "cnpj_cpf_socio": f"***{person_id:06d}**",
        }
        company_fields = {
            "source_file": "K202509.SOCIOCSV0.csv",
            "cnpj_basico": f"{company_id:08d}",
        }
        return company_fields | person_fields | {"identificador_socio": "2"}

    establishment = {
        "source_file": "K202509.ESTABELE0.csv",
        "cnpj_basico": "00000001",
        "cnpj_ordem": "0001",
        "cnpj_dv": "00",
    }
    establishment |= {
        "situacao_cadastral": "02",
        "cnae_fiscal_principal": "6201501",
        "uf": "SP",
        "codigo_municipio": "1",
    }
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        estabelecimentos=[establishment],
        municipios=[
            {
                "source_file": "MUNICCSV",
                "cod_munic_rf": "1",
                "nome_municipio": "SAO CARLOS",
                "uf": "SP",
            }
        ],
        socios=[
            make_partner(*pair)
            for n in range(2, HOT_KEY_ROWS + 2)
            for pair in ((1, n), (n, 1), (HOT_KEY_ROWS + n, HOT_KEY_ROWS + n))
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.company_groups,
        jobs.partner_identity_resolution,
        jobs.segment_partner_profile,
        jobs.stage_funnel,
    ],
)
def test_no_task_reads_all_rows_of_a_hot_key(
    spark, skewed_tables, many_tasks, set_conf, event_log, job
):
    set_conf({"spark.sql.shuffle.partitions": "24"})
    with event_log() as events:
        assert job(spark, skewed_tables).toArrow().num_rows > 0
    assert events.largest_shuffle_read < HOT_KEY_ROWS / 2


@pytest.mark.parametrize(
    "job",
    [jobs.list_to_map, jobs.national_segment_map, jobs.check_list_against_registry],
)
def test_large_tables_are_filtered_before_shuffle(spark, tmp_path, event_log, job):
    base_row = {"source_file": "K202509.X.csv", "cnpj_basico": "00000001"}
    unmatched_rows = [base_row | {"cnpj_basico": f"{i:08d}"} for i in range(2, 5000)]
    establishment = base_row | {
        "cnpj_ordem": "1",
        "situacao_cadastral": "02",
        "cnae_fiscal_principal": "6201501",
    }
    tables = write_tables(
        tmp_path,
        estabelecimentos=[establishment, *unmatched_rows],
        empresas=unmatched_rows,
        socios=unmatched_rows,
        prospects=[{"nome": "A", "cnpj": "00000001000100", "endereco": "Rua 7"}],
        geocache=[
            {"query": f"Rua {i}", "latitude": "1", "longitude": "1"}
            for i in range(5000)
        ],
    )
    with event_log() as events:
        assert job(spark, tables).toArrow().num_rows == 1
    assert events.rows_shuffled < 100


@pytest.mark.parametrize("n_left, n_right", [(3000, 300), (100, 9000)])
def test_many_to_many_join_spreads_high_fanout_key_across_partitions(
    spark, n_left, n_right
):
    left_df = spark.range(0, n_left + 5, 1, 1).selectExpr(
        "id AS a", f"greatest(id - {n_left} + 1, 0) AS key"
    )
    right_df = spark.range(0, n_right + 5, 1, 1).selectExpr(
        "id AS b", f"greatest(id - {n_right} + 1, 0) AS key"
    )
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert joined_df.count() == joined_df.distinct().count() == n_left * n_right + 5
    assert get_max_partition_rows(joined_df) < n_left * n_right / 2


def test_many_to_many_join_salts_any_number_of_hot_keys(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_CELL", 3)
    monkeypatch.setattr(joins, "CELLS_PER_TASK", 10**6)
    left_df, right_df = (
        spark.range(220_000).selectExpr(id_expr, "id DIV 2 AS key")
        for id_expr in ("id AS a", "-id AS b")
    )
    grouped = (
        join_many_to_many(left_df, right_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .groupBy("key")
    )
    key_stats_df = grouped.agg(
        F.count("*").alias("n"), (F.min("task") != F.max("task")).alias("spread")
    )
    n_keys, n_complete, n_spread = key_stats_df.selectExpr(
        "count(*)", "count_if(n = 4)", "count_if(spread)"
    ).first()
    assert n_keys == n_complete == 110_000 and n_spread > 0.66 * n_keys


@pytest.mark.parametrize(
    "job, n_stored",
    [
        (jobs.enrich_with_companies, 1),
        (jobs.link_partners, 1),
        (jobs.registry_to_map, 3),
    ],
)
def test_segment_is_validated_during_write_without_extra_actions(
    spark, sample_tables, event_log, job, n_stored
):
    with event_log() as events:
        job(spark, sample_tables)
    # The other two actions read the city and role lookup tables.
    assert (events.n_stages_with("WriteFiles"), events.n_actions) == (
        n_stored,
        n_stored + 2,
    )


def test_active_by_city_pushes_filters_down_to_scan(spark, sample_tables, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(jobs.active_by_city(spark, sample_tables))
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(uf,SP)",
            "In(codigo_municipio",
            "In(situacao_cadastral",
        )
    )
    assert plan.count("Exchange") == 1 and "situacao_especial" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.registry_to_map,
        jobs.typed_registry_table,
        jobs.national_segment_map,
        jobs.company_partner_lists,
        jobs.list_to_map,
        jobs.enrich_list,
        jobs.points_in_city_boxes,
        jobs.segment_concentration,
    ],
)
def test_plans_use_partial_window_limits_and_avoid_cross_joins_and_python_udfs(
    spark, sample_tables, job
):
    plan = get_executed_plan(job(spark, sample_tables))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == len(re.findall(r"Window \[row_number", plan))
        > 0
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
