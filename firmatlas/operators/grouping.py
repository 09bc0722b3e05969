"""Order-preserving aggregates and an exact median that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName
from firmatlas.functions.contacts import cell_values
from firmatlas.functions.text import or_empty, trimmed
from firmatlas.operators.joins import join_many_to_one


def first_nonblank(value: ColumnOrName, order_by: str = "row_id") -> Column:
    """Aggregate function: return the group's first non-blank value, trimmed, or '' if there is none."""
    text = trimmed(value)
    return or_empty(F.min_by(text, F.when(text != "", F.col(order_by))))


def collect_ordered_list(value: Column, order_by: ColumnOrName = "row_id") -> Column:
    """Aggregate function: collect the group's non-null values in order. Use only when the full list is the output."""
    entries = F.collect_list(
        F.when(F.isnotnull(value), F.struct(order_by, value.alias("value")))
    )
    return F.sort_array(entries)["value"]


def sum_amounts(amount: ColumnOrName) -> Column:
    """Aggregate function: sum amounts exactly, using a decimal wide enough to avoid overflow. Nulls count as 0."""
    return F.sum(F.ifnull(amount, F.lit(0)).cast("decimal(38,2)"))


def collect_distinct_cell_values(
    df: DataFrame,
    key: str,
    columns_by_list: Mapping[str, Sequence[str]],
    order_by: str = "row_id",
) -> DataFrame:
    """Collect each key's distinct cell values into named lists, ordered by source column and then by row.

    Values are deduplicated before the lists are built, so a key with millions of duplicate rows never holds more
    than its result in memory. Keys with no values get empty lists.
    """
    sources = [
        (name, column)
        for name, columns in columns_by_list.items()
        for column in columns
    ]
    cells = F.array(*[cell_values(column) for _, column in sources]).cast(
        "array<array<string>>"
    )
    list_names = F.array(*[F.lit(name) for name, _ in sources]).cast("array<string>")
    distinct_values = (
        df.select(key, order_by, F.posexplode_outer(cells).alias("source", "cell"))
        .select(
            key, order_by, "source", F.posexplode_outer("cell").alias("place", "value")
        )
        # Keep nulls from the first source column only, which is enough to retain keys with no values.
        .filter("value IS NOT NULL OR ifnull(source, 0) = 0")
        .groupBy(key, F.get(list_names, "source").alias("list"), "value")
        .agg(F.min(F.struct("source", order_by, "place")).alias("first_seen"))
    )
    return distinct_values.groupBy(key).agg(
        *[
            collect_ordered_list(
                F.when(F.col("list") == name, F.col("value")), "first_seen"
            ).alias(name)
            for name in columns_by_list
        ]
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, bin_width: float
) -> DataFrame:
    """Return the count ``n`` and the exact ``median`` of a non-null numeric column for each key.

    Spark's ``median`` holds a whole group in one task's memory. This uses a histogram to find the one or two bins
    containing the middle ranks, then sorts only their distinct values.
    """

    def filter_median_buckets(
        buckets: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        """Keep the buckets containing a middle rank. Input ``below`` counts the values before the window partition."""
        cumulative_count = F.col("below") + F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        )
        ranked = buckets.withColumn("below", cumulative_count - F.col("count"))
        return ranked.filter("2 * below <= n AND 2 * (below + count) >= n")

    value_counts = (
        df.groupBy(*keys, value_column)
        .count()
        .withColumn("bin", F.floor(F.col(value_column) / bin_width))
    )
    bins = value_counts.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))
    bins = bins.withColumns(
        {"n": F.sum("count").over(Window.partitionBy(*keys)), "below": F.lit(0)}
    )
    candidates = join_many_to_one(
        value_counts,
        filter_median_buckets(bins, keys, "bin").drop("count"),
        [*keys, "bin"],
        "inner",
    )
    return (
        filter_median_buckets(candidates, [*keys, "bin"], value_column)
        .groupBy(*keys, "n")
        .agg(F.avg(value_column).alias("median"))
    )
