"""Top-N selection and deduplication by key.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle, so each input task
emits at most ``n`` rows per key. Even a hot key holding a third of the table is reduced before the shuffle, as
in a partial aggregate, and columns that are not selected downstream are pruned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName] = ("row_id",),
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_last_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: str = "row_id"
) -> DataFrame:
    return keep_first_per_key(df, keys, [F.desc(order_by)])


def limit_by_row_id(df: DataFrame, n: int, id_col: str = "row_id") -> DataFrame:
    """Return the ``n`` rows with the lowest values of a unique integer column, preserving their partitioning.

    Sorting and limiting would send up to ``n`` rows from every task to a single partition. Counting ids per block
    first narrows the search for the ``n``-th id to about ``n`` values.
    """
    blocks = df.groupBy(F.shiftright(id_col, 16)).agg(
        F.max(id_col).alias("last"), F.count("*").alias("size")
    )
    rows_before = F.sum("size").over(Window.orderBy("last")) - F.col("size")
    leading_blocks = (
        blocks.orderBy("last")
        .limit(n)
        .withColumn("rows_before", rows_before)
        .filter(F.col("rows_before") < n)
    )
    candidates = df.select(id_col).filter(
        F.col(id_col) <= leading_blocks.agg(F.max("last")).scalar()
    )
    return df.filter(
        F.col(id_col) <= candidates.orderBy(id_col).limit(n).agg(F.max(id_col)).scalar()
    )
