import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from firmatlas.llm.digest_index import SORTED_BUCKET_SCAN_CONF, DigestIndex
from firmatlas.llm.jobs import exact_duplicates
from firmatlas.statements import render_statement
from tests.llm.support import make_documents_df, with_colliding_columns
from tests.support import assert_same_rows, get_file_mtimes, rows_of

VERDICT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_max_id_among_duplicates(spark, out):
    long_text = "Long " * 500_000
    rows = [
        (1, "Aé"),
        (3, "aé"),
        (2, "aÉ"),
        (4, None),
        (5, ""),
        (6, long_text),
        (6, long_text),
        (None, "aé"),
        (None, "alone"),
    ]
    result_df = DigestIndex(spark, out).add(
        with_colliding_columns(make_documents_df(spark, rows))
    )
    assert rows_of(result_df, *VERDICT_COLUMNS) == [
        (1, 3, 3, False),
        (2, 2, 1, True),
        (3, 3, 3, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 2, True),
        (6, 6, 2, True),
        (None, 3, 3, False),
        (None, None, 1, False),
    ]
    assert (
        result_df.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256("aé".encode()).hexdigest()
    )


def test_deduplicates_new_batches_against_persisted_index(spark, tmp_path):
    index_dir = str(tmp_path / "the team's index")
    DigestIndex(spark, index_dir, n_buckets=3).add(
        make_documents_df(spark, {1: "old", 2: "other"})
    )
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(index_dir).items()
        if path.suffix == ".parquet"
    }
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("digest")
    ]

    index = DigestIndex(spark, index_dir, n_buckets=99)
    for _ in range(2):
        verdicts = rows_of(
            index.add(make_documents_df(spark, {7: "OLD", 8: "new", 9: "new"})),
            *VERDICT_COLUMNS,
        )
        assert verdicts == [(7, 1, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        assert rows_of(index.entries(), "keep_id") == [(1,), (2,), (9,)]
    assert (
        index.n_buckets == 3
        and initial_mtimes
        and initial_mtimes.items() <= get_file_mtimes(index_dir).items()
    )


def test_anti_join_does_not_shuffle_or_sort_index(spark, out, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false", **SORTED_BUCKET_SCAN_CONF})
    index = DigestIndex(spark, out, n_buckets=4)
    index.add(
        make_documents_df(spark, {doc_id: str(doc_id) for doc_id in range(50)}),
        n_deliveries=3,
    )
    plan = (
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
        ._jdf.queryExecution()
        .toString()
    )
    plan = plan.partition("== Physical Plan ==")[2]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_compaction_limits_files_per_bucket(spark, out):
    index = DigestIndex(spark, out, n_buckets=2)
    texts = {i: str(i % 170) for i in range(180)} | {-(2**63): "0"}
    texts = {max(i * 10**17 - 9 * 10**18, -(2**63)): text for i, text in texts.items()}
    deduped_df = index.add(make_documents_df(spark, texts), n_deliveries=6).filter(
        "kept"
    )
    assert (
        rows_of(deduped_df, "doc_id")
        == rows_of(index.entries(), "keep_id")
        == [(doc_id,) for doc_id in sorted(texts)[11:]]
    )
    assert len(index.entries().inputFiles()) == 2 * 2
    assert index.unused_folders() == [f"{out}/digests/{i}" for i in (1, 2, 3, 5)]


def test_deduplicates_sample_documents_across_batches(spark, sample_tables, out):
    ids_by_digest = defaultdict(list)
    for doc in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist():
        ids_by_digest[
            hashlib.sha256((doc["text"] or "").encode().lower()).hexdigest()
        ].append(doc["doc_id"])
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    assert rows_of(exact_duplicates(spark, sample_tables, out)) == sorted(expected)
    assert any(
        max(ids) - min(ids) > len(expected) / 2 for ids in ids_by_digest.values()
    )
    assert DigestIndex(spark, out).entries().count() == len(ids_by_digest)


def test_handles_empty_input(spark, out):
    assert DigestIndex(spark, out).add(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    assert_same_rows(
        exact_duplicates(spark, sample_tables),
        pa.table(connection.sql(render_statement("exact_duplicates"))),
    )
