"""Accuracy tests for sketches, ML models and identity resolution. All names are synthetic."""

import json
import random
from bisect import bisect_left, bisect_right
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas import jobs
from firmatlas.statements import render_statement
from tests.support import get_data_folder, rows_of, run_sql, write_tables


def test_approx_company_counts_are_within_tolerance(spark):
    tables = get_data_folder("sf0.1")
    exact_sql = f"""
        SELECT if(grouping(uf) = 0, 'state', 'country'), coalesce(uf, ''), activity, count(DISTINCT company)
        FROM (SELECT uf, company, unnest(activities) AS activity FROM ({render_statement("establishment_rows")}) WHERE active)
        GROUP BY activity, ROLLUP (uf)
    """
    exact_counts = {row[:3]: row[3] for row in rows_of(run_sql(exact_sql, tables))}
    estimates = {
        row[:3]: row[3]
        for row in rows_of(jobs.approx_companies_by_activity(spark, tables))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 1)
        for key, count in exact_counts.items()
    )


def test_capital_quantiles_are_input_values_within_rank_error(spark, tmp_path):
    rng = random.Random(10)
    groups = {
        str(size): sorted(rng.randrange(10**17) for _ in range(size))
        for size in (1, 2, 10, 101, 60_000)
    }
    amounts = [
        (legal_form, f"{cents // 100},{cents % 100:02d}")
        for legal_form in groups
        for cents in groups[legal_form]
    ]
    companies = [
        {
            "source_file": "",
            "cnpj_basico": str(number),
            "natureza_juridica": legal_form,
            "capital_social": amount,
        }
        for number, (legal_form, amount) in enumerate(
            [*amounts, ("1", "n/a"), ("none", None)]
        )
    ]
    rows = jobs.approx_capital_quantiles(
        spark, write_tables(tmp_path, empresas=companies)
    ).collect()
    assert {row.natureza_juridica: row.n_companies for row in rows} == {
        legal_form: int(legal_form) for legal_form in groups
    }
    for row in rows:
        values = [Decimal(cents) / 100 for cents in groups[row.natureza_juridica]]
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.002) * len(values)


@pytest.mark.parametrize(
    "name, least_area", [("learn_segment_from_name", 0.8), ("learn_closure_risk", 0.65)]
)
def test_models_meet_minimum_holdout_auc_and_can_be_reloaded(
    spark, odd_tables, out, name, least_area
):
    train_job = getattr(jobs, name)
    holdout_pdf = (
        train_job(spark, get_data_folder("sf0.1"), out)
        .where("is_test")
        .toArrow()
        .to_pandas()
    )
    n_positive = holdout_pdf.label.sum()
    n_negative = (1 - holdout_pdf.label).sum()
    auc = (
        holdout_pdf.score.rank()[holdout_pdf.label == 1].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert auc >= least_area
    assert holdout_pdf.score.mean() == pytest.approx(holdout_pdf.label.mean(), abs=0.03)
    assert json.loads(Path(out, name, "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)
    predictions = train_job(spark, odd_tables, model=f"{out}/{name}/model").collect()
    assert len({row.score for row in predictions}) > 10 and all(
        0 <= row.score <= 1 for row in predictions
    )


@pytest.mark.parametrize(
    "learn", [jobs.learn_segment_from_name, jobs.learn_closure_risk]
)
def test_holdout_labels_do_not_leak_into_scores(spark, odd_tables, tmp_path, learn):
    table_names = ("estabelecimentos", "empresas")
    tables = {
        name: pq.read_table(f"{odd_tables}/{name}.parquet").to_pylist()
        for name in table_names
    }
    for row in tables["estabelecimentos"]:
        row["data_situacao_cadastral"] = row["motivo_situacao_cadastral"] = None
        if (row["cnpj_basico"] or "0")[-1] not in "01":
            continue
        if learn is jobs.learn_segment_from_name:
            row["cnae_fiscal_principal"] = "6201501"
        elif row["situacao_cadastral"] == "02":
            row["situacao_cadastral"] = "08"
    original, relabelled = (
        learn(spark, folder).toArrow()
        for folder in (odd_tables, write_tables(tmp_path, **tables))
    )
    assert rows_of(original, "cnpj", "label") != rows_of(relabelled, "cnpj", "label")
    assert rows_of(original, "cnpj", "score") == rows_of(relabelled, "cnpj", "score")


def test_identity_resolution_merges_name_variants_but_not_distinct_people(
    spark, tmp_path
):
    masked_cpf = "***123456**"
    records_by_person = {
        "MARIA SOUZA LIMA": [
            ("1", "MARIA SOUZA LIMA", masked_cpf),
            ("2", " Maria  Souza Lima", masked_cpf),
            ("3", "MARIA DE SOUZA LIMA", masked_cpf),
            ("4", "MRIA SOUZA LIMA", masked_cpf),
            ("5", "MARIA SOZUA LIMA", masked_cpf),
            ("6", "MARIA S. LIMA", masked_cpf),
            ("1", None, masked_cpf),
            ("2", "MARIA SOUZA LIMA", ""),
        ],
        "PEDRO ALVES ROCHA": [("7", "PEDRO ALVES ROCHA", masked_cpf)],
        "PEDRO ARAUJO ROCHA": [("8", "PEDRO ARAÚJO ROCHA", masked_cpf)],
        "PEDRO A. ROCHA": [("9", "PEDRO A. ROCHA", masked_cpf)],
        "MARIA SOUSA LIMA": [("1", "MARIA SOUSA LIMA", "***654321**")],
        "MARIO ROSSI BIANCHI": [
            ("1", "MARIO ROSSI BIANCHI", None),
            ("1", "Mario Rossi Bianchi", "***000000**"),
        ],
        "MARIA ROSSI BIANCHI": [("1", "MARIA ROSSI BIANCHI", None)],
    }
    mentions = [
        (person, *row) for person, rows in records_by_person.items() for row in rows
    ] + [(None, "1", " ", None)]
    columns = ["cnpj_basico", "nome_socio_razao_social", "cnpj_cpf_socio"]
    partners = [
        dict(zip(columns, row), source_file="", identificador_socio="2")
        for _, *row in mentions
    ]
    resolved = sorted(
        jobs.partner_identity_resolution(
            spark, write_tables(tmp_path, socios=partners)
        ).collect()
    )
    assert [row.person_name for row in resolved] == [
        person for person, *_ in mentions[:-1]
    ]
    assert len({row.person_id for row in resolved}) == len(records_by_person)
    assert len({(row.person_id, row.person_name) for row in resolved}) == len(
        records_by_person
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.address_variant_matching,
        jobs.approx_capital_quantiles,
        jobs.approx_companies_by_activity,
        jobs.learn_closure_risk,
        jobs.learn_segment_from_name,
        jobs.map_marker_clusters,
        jobs.partner_identity_resolution,
        jobs.viewer_documents,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0
