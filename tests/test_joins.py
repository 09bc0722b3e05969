"""Tests for sketches and the joins that use them. All keys, companies and addresses are synthetic."""

import pytest
from pyspark.sql import functions as F
from firmatlas.operators import sketches
from firmatlas.operators.joins import (
    join_to_one_balanced,
    semi_join_skewed,
    prefilter_by_keys,
    split_by_marked_keys,
)
from firmatlas.operators.sketches import BloomFilter, HotKeys
from firmatlas.scratch import materialize
from tests.support import assert_same_rows, rows_of, write_tables

HOT_KEY_ROWS = 6_000


@pytest.fixture
def cluster(many_tasks, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "24"})


def make_skewed_df(spark, n_rows: int):
    """Return a DataFrame where key 0 has a third of the rows, key 1 a fifteenth, a few keys are null and the rest are unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN 1 WHEN id % 1000 != 2 THEN id END"
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "id AS row_id", f"string({key_expr}) AS key"
    )


def test_sketch_salts_only_hot_keys_in_proportion_to_frequency(spark):
    df = make_skewed_df(spark, 120_000)
    salted_keys_df = (
        df.select("key", HotKeys.of(df, ["key"], n_tasks=20).n_pieces().alias("n"))
        .filter("n > 1")
        .distinct()
    )
    assert rows_of(salted_keys_df) == [("0", 64), ("1", 16)]
    assert HotKeys.of(df, ["row_id", "key"], n_tasks=10_000).hashes == {}
    assert HotKeys.of(df.limit(0), ["key"], n_tasks=20).hashes == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join_and_shuffles_rows_once(
    spark, cluster, event_log, how
):
    df = make_skewed_df(spark, 3 * HOT_KEY_ROWS)
    lookup_df = spark.range(0, 500, 2, 1).selectExpr(
        "string(id) AS key", "-id AS detail"
    )
    with event_log() as events:
        joined = join_to_one_balanced(df, lookup_df, ["key"], ["row_id"], how).toArrow()
    assert_same_rows(joined, df.join(F.broadcast(lookup_df), "key", how))
    assert (
        events.largest_shuffle_read < HOT_KEY_ROWS / 3
        and events.rows_shuffled < 3 * HOT_KEY_ROWS + 2000
    )


def test_small_side_is_joined_without_salting(spark):
    joined_df = join_to_one_balanced(
        make_skewed_df(spark, 30),
        make_skewed_df(spark, 30).groupBy("key").count(),
        ["key"],
        ["row_id"],
    )
    assert (
        joined_df.count() == 30
        and "hash(" not in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_mismatched_join_key_types_raise(spark):
    with pytest.raises(ValueError, match="same types: key"):
        semi_join_skewed(make_skewed_df(spark, 1), spark.range(1).toDF("key"), ["key"])


@pytest.mark.parametrize(
    "max_bytes, most_strangers", [(sketches.MAX_FILTER_BYTES, 0.01), (1 << 15, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_bytes, most_strangers
):
    monkeypatch.setattr(sketches, "MAX_FILTER_BYTES", max_bytes)
    df = spark.range(0, 150_000, 1, 2).selectExpr(
        "id", "string(id DIV 7) AS a", "id % 7 AS b"
    )
    bloom = BloomFilter.of(df.filter("id < 50000"), ["a", "b"], 50_000)
    n_true_positives, n_false_positives = (
        bloom.passed(df)
        .selectExpr("count_if(id < 50000)", "count_if(id >= 50000)")
        .first()
    )
    assert n_true_positives == 50_000 and n_false_positives < 100_000 * most_strangers
    assert bloom.rejected(df).count() == 100_000 - n_false_positives
    assert 8 * bloom.pages.selectExpr("sum(size(_words))").first()[0] <= max_bytes


def test_semi_join_shuffle_size_scales_with_matches_without_broadcast(
    spark, many_tasks, event_log
):
    keys_df = spark.range(0, 1000, 1, 1).selectExpr("string(id DIV 2) AS key")
    df = spark.range(0, 1_000_000, 1, 4).selectExpr("id AS row_id", "string(id) AS key")
    with event_log() as events:
        assert rows_of(semi_join_skewed(df, keys_df, ["key"]), "row_id") == [
            (number,) for number in range(500)
        ]
    assert events.rows_shuffled < 5000
    assert 500 <= prefilter_by_keys(df, keys_df, ["key"]).count() < 1000
    assert semi_join_skewed(df, keys_df.filter("key = 'none'"), ["key"]).count() == 0


def test_split_by_marked_keys_does_not_shuffle_unmarked_rows(
    spark, many_tasks, event_log
):
    marked_keys_df = materialize(
        spark.range(0, 100_000, 25, 1).selectExpr("id", "true AS marked")
    )
    unmarked, candidates = split_by_marked_keys(
        spark.range(0, 100_000, 1, 2), marked_keys_df, ["id"]
    )
    with event_log() as events:
        unmarked = rows_of(unmarked)
    assert events.rows_shuffled == 0 and len(unmarked) > 95_000
    candidates = rows_of(candidates)
    assert sorted(unmarked + [row[:1] for row in candidates]) == [
        (number,) for number in range(100_000)
    ]
    assert [number for number, marked in candidates if marked] == list(
        range(0, 100_000, 25)
    )


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write skewed tables, each with one company, address, postal code or city in at least a third of its rows."""
    tables = {
        name: []
        for name in ("estabelecimentos", "empresas", "socios", "prospects", "geocache")
    }
    tables["geocoder_answers"] = []
    for number in range(3 * HOT_KEY_ROWS):
        key = 1 if number % 3 == 0 else number
        company = {"source_file": "K202509.X.csv", "cnpj_basico": f"{key:08d}"}
        establishment = {
            "cnpj_ordem": f"{number // 3:04d}",
            "cnpj_dv": "00",
            "situacao_cadastral": "02",
            "uf": "SP",
        }
        establishment |= {
            "cnae_fiscal_principal": "6201501",
            "codigo_municipio": "1",
            "logradouro": f"RUA {key}",
        }
        city_fields = {"uf": "SP", "city": "Itu"}
        street = f"RUA {key}"
        address = [f"{street} - SAO CARLOS/SP", f"{street} - CEP 13560-000", street][
            number % 3
        ]
        tables["estabelecimentos"].append(company | establishment)
        tables["empresas"].append(company | {"razao_social": f"FIRMA {number}"})
        tables["socios"].append(
            company | {"nome_socio_razao_social": f"PESSOA {number}", "cod_pais": "105"}
        )
        tables["prospects"].append(
            {
                "cnpj": f"{key:08d}000100",
                "endereco": address,
                "municipio": "Itu",
                "uf": "SP",
            }
        )
        tables["geocache"].append(
            {
                "query": f"{street} - SAO CARLOS/SP",
                "latitude": "-22",
                "longitude": "-47",
            }
        )
        request = {"postalcode": "13560-000"} if key == 1 else {"street": street}
        tables["geocoder_answers"].append(
            city_fields | request | {"provider": "primary", "lat": "-23", "lon": "-47"}
        )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        municipios=[
            {
                "source_file": "MUNICCSV",
                "cod_munic_rf": "1",
                "nome_municipio": "SAO CARLOS",
                "uf": "SP",
            }
        ],
        code_lists=[
            {"source_file": name, "codigo": "105", "descricao": name}
            for name in ("QUALSCSV", "PAISCSV")
        ],
        city_boxes=[
            {"city": "Itu", "uf": "SP", "boundingbox": ["-24", "-22", "-48", "-46"]}
        ],
        **tables,
    )
