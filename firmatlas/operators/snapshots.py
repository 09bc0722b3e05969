"""Select snapshots and current records from tables that contain multiple monthly dumps."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.dump_names import file_month
from firmatlas.functions.registry import pad_cnpj_base, full_cnpj
from firmatlas.functions.text import or_empty
from firmatlas.layouts import COMPANY_HASH_COLUMN
from firmatlas.operators.columns import existing_columns
from firmatlas.operators.joins import prefilter_by_keys, with_group_aggregates
from firmatlas.operators.ranking import keep_first_per_key


def with_month(df: DataFrame) -> DataFrame:
    """Add each row's dump ``month``, reusing the partition column if present so that filters can prune partitions."""
    if "month" not in df.columns:
        return df.withColumn("month", file_month())
    return df.withColumn(
        "month", or_empty(F.lpad(F.col("month").try_cast("int").cast("string"), 6, "0"))
    )


def with_company(df: DataFrame) -> DataFrame:
    """Add ``company`` and ``month`` to company or partner rows, dropping rows without a company key."""
    return with_month(df.filter("cnpj_basico != ''")).withColumn(
        "company", pad_cnpj_base()
    )


def with_cnpj(establishments: DataFrame) -> DataFrame:
    """Add ``cnpj`` and ``month`` to establishment rows."""
    return with_month(establishments).withColumn("cnpj", full_cnpj())


def latest_first_order() -> list[Column]:
    """Return the sort order that puts a key's current row first: latest month, then read order."""
    return [F.desc("month"), F.asc("row_id")]


def month_number(month: str = "month") -> Column:
    """Encode the month as an order-preserving integer, empty month first. Integers avoid sort-based aggregation."""
    return F.concat(F.lit("1"), month).cast("int")


def list_dump_months(df: DataFrame) -> list[str]:
    """Return the table's distinct months in ascending order. Only one short string per dump is collected."""
    sources = df.select("month" if "month" in df.columns else "source_file").distinct()
    return sorted(with_month(sources).agg(F.collect_set("month")).first()[0])


def filter_by_months(df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Filter to the given dump months and add ``month``. The file name predicate is pushed down to Parquet."""
    file_name_matches = functools.reduce(
        operator.or_, map(F.col("source_file").contains, months), F.lit(False)
    )
    return with_month(df.filter(file_name_matches)).filter(
        F.col("month").isin(list(months))
    )


def filter_latest_dump(df: DataFrame) -> DataFrame:
    return filter_by_months(df, list_dump_months(df)[-1:])


def current_establishments(establishments: DataFrame) -> DataFrame:
    """Return each establishment's first row from its latest dump, with ``cnpj``, ``company`` and nulls filled."""
    current = _get_latest_records(with_cnpj(establishments), "cnpj")
    return current.withColumn("company", pad_cnpj_base()).fillna("")


def find_current_establishments(
    establishments: DataFrame, condition: Column
) -> DataFrame:
    """Return the ``current_establishments`` that match a highly selective condition.

    The filter cannot run before deduplication, because a later dump may supersede a matching row. Instead, a scan of
    the condition's columns finds the establishments that matched in any dump, so very few others are shuffled.
    """
    df = with_cnpj(establishments)
    candidates = df.withColumn("company", pad_cnpj_base()).fillna("").filter(condition)
    return current_establishments(prefilter_by_keys(df, candidates, ["cnpj"])).filter(
        condition
    )


def get_current_companies(companies: DataFrame) -> DataFrame:
    """Return each ``company``'s first row from its latest dump, with nulls filled."""
    return _get_latest_records(with_company(companies), "company").fillna("")


def current_partners(partners: DataFrame) -> DataFrame:
    """Return each ``company``'s partner rows from the latest dump that has any, with nulls filled.

    A window would send all members of a large cooperative to one task, so the latest month is attached with a salted
    join. Tables bucketed by company contain no such skewed keys, and use a window because it needs no shuffle there.
    """
    df = with_company(partners).withColumn("_edition", month_number())
    if COMPANY_HASH_COLUMN in df.columns:
        latest_df = df.withColumn(
            "_latest",
            F.max("_edition").over(Window.partitionBy(COMPANY_HASH_COLUMN, "company")),
        )
    else:
        latest_df = with_group_aggregates(
            df, ["company"], ["row_id"], F.max("_edition").alias("_latest")
        )
    return (
        latest_df.filter("_edition = _latest")
        .select(df.columns)
        .drop("_edition")
        .fillna("")
    )


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key. Tables bucketed by company are deduplicated per bucket to avoid a shuffle."""
    return keep_first_per_key(
        df, existing_columns(df, [COMPANY_HASH_COLUMN, key]), latest_first_order()
    )
