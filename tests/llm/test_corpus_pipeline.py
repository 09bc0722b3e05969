import pytest

import corpus_pipeline
from firmatlas.llm.corpus import DOCUMENT_PARTITIONS_KEY, read_documents
from firmatlas.scratch import materialize
from firmatlas.session import with_settings
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus with a test case for each pipeline stage and return its directory."""
    clean = {
        doc_id: generate_prose(doc_id, 300, words_per_line=15) for doc_id in range(40)
    }
    junk = {
        doc_id: generate_prose(doc_id, 300).replace(" ", "### ")
        for doc_id in range(40, 60)
    }
    stage_cases = {
        100: clean[1],
        101: clean[2].replace("\n", " \n"),
        102: generate_prose(102, 300, words_per_line=15)
        + " "
        + " ".join(clean[3].split()[20:100]),
        103: None,
        104: "",
        105: generate_prose(105, 50_000, words_per_line=15),
    }
    rows = [*(clean | junk | stage_cases).items(), (5, clean[5]), (None, clean[6])]
    path = tmp_path_factory.mktemp("corpus")
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, None, "a", text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )
    with_colliding_columns(docs_df).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 55)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_content(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    schema, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, folder))
        dropped_ids.append(
            input_ids - {row.doc_id for row in docs_df.collect()} - {103, 104}
        )
        assert docs_df.dtypes == schema
        assert_input_columns_preserved(docs_df, [])
    assert dropped_ids == [set(range(40, 60)), {100}, {101}, set()]
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert all(
        rows_by_id[doc_id].text == generate_prose(doc_id, 300, words_per_line=15)
        for doc_id in range(40)
    )
    assert rows_by_id[102].text == generate_prose(
        102, 300, words_per_line=15
    ) + " " and rows_by_id[102].n_chars == len(rows_by_id[102].text)

    segments = corpus_pipeline.run_pipeline(spark, folder).collect()
    assert {segment.doc_id for segment in segments} == rows_by_id.keys() - {None}
    assert sum(segment.length for segment in segments) == sum(
        {s.doc_id: s.doc_tokens for s in segments}.values()
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.dedup_lines, corpus_pipeline.dedup_passages]
)
def test_dedup_drops_short_leftover_fragments_and_keeps_unique_passages(
    spark, folder, stage, caplog
):
    original = generate_prose(1, 1500, words_per_line=15)
    long_passage = generate_prose(2, 50)
    short_passage = generate_prose(3, 49)
    lines = original.split("\n")
    edited = "\n".join(
        generate_prose(100 + i, 15) if i % 12 == 5 else line
        for i, line in enumerate(lines)
    )
    texts = {
        1: original,
        2: edited,
        3: f"é{long_passage}\n{original}",
        4: f"{original}\n{short_passage}",
        5: "Few words",
        6: None,
        7: "",
    }
    deduped_df = stage(
        spark,
        make_documents_df(spark, [*texts.items(), (5, "Few"), (None, original)]),
        folder,
    )
    expected = {
        1: original,
        3: f"é{long_passage}\n",
        5: "Few words",
        6: None,
        7: "",
        None: original,
    }
    assert collect_by_id(deduped_df, "text") == expected
    assert "1 rows have no id" in caplog.text and "1 rows repeat the id" in caplog.text


def test_null_and_empty_texts_are_treated_as_equal_and_packed_once(spark, folder):
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (2, ""), (None, "")])
    assert corpus_pipeline.filter_quality(spark, docs_df, folder).count() == 4
    deduped_df = corpus_pipeline.dedup_documents(spark, docs_df, folder)
    assert collect_by_id(deduped_df, "text") == {1: None, None: ""}
    assert collect_by_id(corpus_pipeline.pack(spark, deduped_df, folder), "length") == {
        1: 1
    }


def test_documents_are_repartitioned_only_when_configured(spark, sample_tables):
    assert (
        "Repartition"
        not in read_documents(spark, sample_tables)._jdf.queryExecution().toString()
    )
    with with_settings(spark, {DOCUMENT_PARTITIONS_KEY: "5"}):
        assert read_documents(spark, sample_tables).rdd.getNumPartitions() == 5


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).collect() == []
