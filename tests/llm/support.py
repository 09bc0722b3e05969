"""Synthetic test documents and helpers for edge cases that every operator must handle."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = "body others notes start end digest fingerprint row _salt c0 n_removed removed_spans score kept a.b".split()


def generate_prose(seed: int, n_words: int, words_per_line: int = 0) -> str:
    """Generate sentences of random words. Texts generated with different seeds share no passages."""
    vocab_rng = random.Random(0)
    vocab = [
        "".join(
            vocab_rng.choices(string.ascii_lowercase[:12], k=vocab_rng.randint(2, 7))
        )
        for _ in range(600)
    ]
    rng = random.Random(seed)
    parts = []
    for i in range(1, n_words + 1):
        punctuation = "." if rng.random() < 0.1 else ""
        parts.append(
            rng.choice(vocab)
            + punctuation
            + ("\n" if words_per_line and i % words_per_line == 0 else " ")
        )
    return "".join(parts)[:-1]


def make_documents_df(
    spark: SparkSession,
    rows: list[tuple] | dict[int, str | None],
    n_partitions: int = 3,
) -> DataFrame:
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    pairs = df.select("doc_id", column).collect()
    assert len(pairs) == len({doc_id for doc_id, _ in pairs})
    return dict(pairs)


def assert_input_columns_preserved(
    result_df: DataFrame, added_columns: list[str]
) -> None:
    """Assert that colliding input columns keep their values, except those overwritten by the operator's output columns."""
    assert len(result_df.columns) == len(set(result_df.columns))
    row = result_df.first().asDict()
    assert all(
        (row[name] == f"own {name}") == (name not in added_columns)
        for name in COLLIDING_COLUMNS
    )
