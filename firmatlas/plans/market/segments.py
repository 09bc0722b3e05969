"""Exact segment statistics, computed from each establishment's current record."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.functions.activities import TECHNOLOGY_CNAE_CODES, Codes, in_segment
from firmatlas.functions.registry import (
    as_amount,
    as_date,
    is_active,
    is_closed,
    partner_kind,
    size_class,
)
from firmatlas.functions.text import trimmed
from firmatlas.layouts import COUNTRIES
from firmatlas.operators.columns import with_computed_once
from firmatlas.operators.grouping import sum_amounts
from firmatlas.operators.joins import prefilter_by_keys
from firmatlas.operators.lookups import get_code_lookup, decode
from firmatlas.operators.snapshots import with_company
from firmatlas.scratch import materialize
from firmatlas.sources.company_store import (
    get_active_sites,
    current_sites,
    get_segment_sites,
    get_sites_with_companies,
)
from firmatlas.sources.tables import Tables


def openings_closings(
    spark: SparkSession, tables: str, *, codes: Codes = TECHNOLOGY_CNAE_CODES
) -> DataFrame:
    """Compute monthly openings, closings and the running net total per state, inside and outside the segment."""
    event_dates = F.array(
        as_date("data_inicio_atividade"),
        F.when(is_closed(), as_date("data_situacao_cadastral")),
    )
    events = (
        current_sites(Tables(spark, tables))
        .withColumn("in_segment", in_segment(codes))
        .select("uf", "in_segment", F.posexplode(event_dates).alias("closed", "day"))
        .filter(F.isnotnull("day"))
    )
    monthly_counts = events.groupBy(
        "uf", "in_segment", F.trunc("day", "month").alias("month_start")
    ).agg(
        F.expr("count_if(closed = 0) AS n_opened"),
        F.expr("count_if(closed = 1) AS n_closed"),
    )
    # The window runs over monthly aggregates rather than establishments, so large states do not cause skew.
    running_window = Window.partitionBy("uf", "in_segment").orderBy("month_start")
    return monthly_counts.withColumn(
        "running_net", F.sum(F.expr("n_opened - n_closed")).over(running_window)
    )


def establishment_survival(
    spark: SparkSession,
    tables: str,
    *,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    last_day: str = "2025-09-30"
) -> DataFrame:
    """Compute Kaplan-Meier survival curves by age in years, per state, inside and outside the segment.

    Establishments still open on ``last_day``, the end of the observation period, are right-censored at that date.
    Excludes those that opened later, have no opening date, or are closed with a missing or invalid closing date.
    """
    end_date = F.lit(date.fromisoformat(last_day))
    opened, closed = F.col("opened"), F.col("closed")
    dates = F.struct(
        as_date("data_inicio_atividade").alias("opened"),
        as_date("data_situacao_cadastral").alias("closed"),
    )
    closed_by_end = is_closed() & (closed <= end_date)
    age = F.floor(
        F.datediff(F.when(closed_by_end, closed).otherwise(end_date), opened) / 365
    ).cast("int")
    age_counts = (
        with_computed_once(current_sites(Tables(spark, tables)), "days", dates)
        .select("*", "days.*")
        .filter((opened <= end_date) & (~is_closed() | (closed >= opened)))
        .groupBy("uf", in_segment(codes).alias("in_segment"), age.alias("age"))
        .agg(
            F.count("*").alias("n_leaving"), F.count_if(closed_by_end).alias("n_closed")
        )
    )
    # The windows run over per-age aggregates rather than establishments.
    curve_window = Window.partitionBy("uf", "in_segment")
    at_risk = (
        F.sum("n_leaving").over(curve_window.orderBy(F.desc("age"))).alias("n_at_risk")
    )
    survival = F.product(F.expr("1 - n_closed / n_at_risk")).over(
        curve_window.orderBy("age")
    )
    return age_counts.select("uf", "in_segment", "age", at_risk, "n_closed").withColumn(
        "survival", survival
    )


def segment_rollup(
    spark: SparkSession, tables: str, *, codes: Codes = TECHNOLOGY_CNAE_CODES
) -> DataFrame:
    """Aggregate a segment by company size class at city, state and national level.

    Each company and its capital are counted once per group, regardless of how many branches it has there.
    """
    company_columns = {"porte": size_class(), "capital": as_amount("capital_social")}
    group_keys = ["level", "uf", "codigo_municipio", "porte"]
    levels_sql = """
        stack(3, 'city', uf, codigo_municipio,
                 'state', uf, '',
                 'country', '', '') AS (level, uf, codigo_municipio)
    """
    return (
        get_sites_with_companies(
            Tables(spark, tables),
            company_columns,
            is_active() & in_segment(codes),
            few=True,
        )
        .selectExpr(levels_sql, "ifnull(porte, '') AS porte", "company", "capital")
        .groupBy(*group_keys, "company", "capital")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("n_establishments"),
            F.count("*").alias("n_companies"),
            sum_amounts("capital").alias("capital"),
        )
    )


def segment_concentration(
    spark: SparkSession, tables: str, *, codes: Codes = TECHNOLOGY_CNAE_CODES
) -> DataFrame:
    """Compute the segment's share of active establishments and its location quotient for each city.

    A ``quotient`` above 1 means the city's share exceeds the national share.
    """
    city_counts = (
        get_active_sites(Tables(spark, tables))
        .groupBy("codigo_municipio")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(in_segment(codes)).alias("n_segment"),
        )
    )
    national_share = city_counts.agg(F.sum("n_segment") / F.sum("n_active")).scalar()
    shares = city_counts.withColumn("share", F.expr("n_segment / n_active"))
    return shares.withColumn("quotient", F.try_divide("share", national_share))


def segment_partner_profile(
    spark: SparkSession, tables: str, *, codes: Codes = TECHNOLOGY_CNAE_CODES
) -> DataFrame:
    """Count the current partners of a segment's companies by partner type, country and age band.

    Partners are prefiltered to the segment and aggregated before the join, so companies with many partners, such as
    cooperatives, do not skew it.
    """
    source = Tables(spark, tables)
    companies = materialize(
        get_segment_sites(source, codes).select("company").distinct()
    )
    partners = prefilter_by_keys(with_company(source["socios"]), companies, ["company"])
    profile_keys = ["kind", "country", "age_band"]
    counts = (
        decode(
            partners,
            "cod_pais",
            get_code_lookup(source["code_lists"], COUNTRIES),
            "country",
        )
        .withColumns({"kind": partner_kind(), "age_band": trimmed("faixa_etaria")})
        .groupBy("company", "month", *profile_keys)
        .count()
    )
    current = counts.withColumn(
        "latest", F.max("month").over(Window.partitionBy("company"))
    ).filter("month = latest")
    return (
        current.join(companies, "company", "left_semi")
        .groupBy(profile_keys)
        .agg(F.sum("count").alias("n_partners"), F.count("*").alias("n_companies"))
    )
