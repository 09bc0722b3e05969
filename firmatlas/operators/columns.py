"""Column helpers for inputs with varying schemas."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(rows: DataFrame, required: Sequence[str]) -> None:
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}.")


def existing_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names in ``columns`` that exist in the DataFrame, in the order given."""
    return [name for name in columns if name in rows.columns]


def with_missing_as_empty(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        "*", *[F.lit("").alias(name) for name in columns if name not in rows.columns]
    )


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining its expression into every downstream condition."""
    return rows.withColumn(name, F.explode_outer(F.array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)
