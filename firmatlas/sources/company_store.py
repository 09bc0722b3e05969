"""Establishments, companies and partners, stored once and co-bucketed by company.

Without the store, selecting current rows and joining these tables shuffles them twice in every job. In the store, all
rows of a company share a bucket number, so one task does both steps for its bucket without a shuffle.

Each bucket is read by a single task. The few chains and cooperatives that would skew their buckets are therefore stored
separately, in unbucketed tables, and go through the regular path with skew-aware joins.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.functions.activities import Codes, in_segment
from firmatlas.functions.registry import pad_cnpj_base, is_active
from firmatlas.layouts import COMPANY_HASH_COLUMN, SCHEMAS
from firmatlas.operators.columns import existing_columns, union_all
from firmatlas.operators.joins import (
    join_to_one_balanced,
    prefilter_by_keys,
    has_small_inputs,
)
from firmatlas.operators.sketches import HotKeys
from firmatlas.operators.snapshots import (
    get_current_companies,
    current_establishments,
    current_partners,
    find_current_establishments,
    with_company,
)
from firmatlas.scratch import materialize
from firmatlas.sinks.buckets import BucketedTable
from firmatlas.sinks.tables import replacing
from firmatlas.sources.digests import hash_file_listings
from firmatlas.sources.tables import MONTHLY_TABLES, Tables

log = logging.getLogger(__name__)

STORE_FOLDER = "by_company"

# The three tables, or a subset of them that contains every row of its companies.
Registry = Tables | Mapping[str, DataFrame]
# A row-wise transform that changes or adds columns but preserves each record's number, source and status.
RowTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CompanyStore:
    spark: SparkSession
    path: str

    def write(self, source: Tables, n_buckets: int) -> None:
        """Overwrite the store with the source tables. Each table is shuffled once."""
        # An establishment's CNPJ always starts with these eight characters, even if one of its parts is too long.
        company_hash = F.xxhash64(F.substring(pad_cnpj_base(), 1, 8))
        hashed_dfs = {
            name: source[name]
            .drop("month")
            .withColumn(COMPANY_HASH_COLUMN, company_hash)
            for name in MONTHLY_TABLES
        }
        metadata = {
            "n_buckets": n_buckets,
            "listings": hash_file_listings(source, MONTHLY_TABLES),
        }
        hot_keys = HotKeys.of(
            union_all(df.select(COMPANY_HASH_COLUMN) for df in hashed_dfs.values()),
            [COMPANY_HASH_COLUMN],
            n_buckets,
        )
        with replacing(self.spark, self.path) as target:
            for name, df in hashed_dfs.items():
                _get_bucketed_table(self.spark, target, name, n_buckets).append(
                    df.filter(hot_keys.n_pieces() == 1)
                )
                if hot_keys.hashes:
                    df.filter(hot_keys.n_pieces() > 1).drop(
                        COMPANY_HASH_COLUMN
                    ).write.parquet(f"{target}/crowded/{name}.parquet")
            files.write_text(self.spark, f"{target}/layout.json", json.dumps(metadata))

    def is_of(self, source: Tables) -> bool:
        """Return whether the store is complete and the source files are unchanged since its write started."""
        is_complete = files.exists(self.spark, f"{self.path}/layout.json")
        return is_complete and self._note()["listings"] == hash_file_listings(
            source, MONTHLY_TABLES
        )

    @property
    def n_buckets(self) -> int:
        return self._note()["n_buckets"]

    def parts(self) -> list[Registry]:
        """Return the bucketed tables, which have ``COMPANY_HASH_COLUMN``, and the tables of skewed companies, if any."""
        n_buckets = self.n_buckets
        bucketed_tables = {
            name: _get_bucketed_table(self.spark, self.path, name, n_buckets).read()
            for name in MONTHLY_TABLES
        }
        skewed_tables = Tables(self.spark, f"{self.path}/crowded")
        return (
            [bucketed_tables, skewed_tables]
            if files.exists(self.spark, skewed_tables.folder)
            else [bucketed_tables]
        )

    def _note(self) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.path}/layout.json"))


def get_registry_parts(source: Tables) -> list[Registry]:
    """Return the parts of the company store, falling back to the source tables if it is missing or stale."""
    store = CompanyStore(source.spark, f"{source.folder}/{STORE_FOLDER}")
    if source.month or not files.exists(source.spark, store.path):
        return [source]
    if store.is_of(source):
        return store.parts()
    log.warning(
        "%s is out of date and isn't used; run store_by_company again", store.path
    )
    return [source]


def current_sites(source: Tables, shrink: RowTransform = lambda df: df) -> DataFrame:
    """Return the ``current_establishments``. With a company store, only the rows of skewed companies are shuffled.

    ``shrink`` is applied to the records of all dumps before that shuffle, and can reduce them to what a job needs.
    """
    parts = get_registry_parts(source)
    return union_all(
        current_establishments(shrink(part["estabelecimentos"])).drop(
            COMPANY_HASH_COLUMN
        )
        for part in parts
    )


def get_active_sites(source: Tables, shrink: RowTransform = lambda df: df) -> DataFrame:
    """Return the ``current_sites`` that are active."""
    return current_sites(source, shrink).filter(is_active())


def get_segment_sites(source: Tables, codes: Codes) -> DataFrame:
    """Return a segment's active sites. Even without a store, the shuffle scales with the segment, not the registry."""
    condition = is_active() & in_segment(codes)

    def filter_to_segment(establishments: DataFrame) -> DataFrame:
        if _should_prefilter(establishments):
            return find_current_establishments(establishments, condition)
        return (
            current_establishments(establishments)
            .filter(condition)
            .drop(COMPANY_HASH_COLUMN)
        )

    return union_all(
        filter_to_segment(part["estabelecimentos"])
        for part in get_registry_parts(source)
    )


def current_stakes(source: Tables) -> DataFrame:
    """Return the ``current_partners``, reading from the company store if there is one."""
    return union_all(
        current_partners(part["socios"]).drop(COMPANY_HASH_COLUMN)
        for part in get_registry_parts(source)
    )


def get_sites_with_companies(
    source: Tables,
    company_columns: Mapping[str, Column],
    where: Column | str = "true",
    few: bool = False,
) -> DataFrame:
    """Return the current establishments matching ``where``, with ``company_columns`` from their company's current row.

    ``company_columns`` maps names to expressions; the columns are null if the company has no current row. Set ``few``
    for a selective condition, so that both tables are prefiltered before the shuffle.
    """

    def join_companies(part: Registry) -> DataFrame:
        establishments = part["estabelecimentos"]
        companies = part["empresas"]
        if few and _should_prefilter(establishments):
            sites = sketch_input = materialize(
                find_current_establishments(establishments, where)
            )
            companies = prefilter_by_keys(with_company(companies), sites, ["company"])
        else:
            sites = current_establishments(establishments).filter(where)
            # Chains are also hot keys in the records of all dumps, which can be counted without a shuffle.
            sketch_input = establishments.select(pad_cnpj_base().alias("company"))
        companies = get_current_companies(companies).withColumns(dict(company_columns))
        if COMPANY_HASH_COLUMN in sites.columns:
            return join_by_company(
                sites,
                companies.select(COMPANY_HASH_COLUMN, "company", *company_columns),
            ).drop(COMPANY_HASH_COLUMN)
        companies = companies.select("company", *company_columns)
        return join_to_one_balanced(
            sites, companies, ["company"], ["cnpj"], sketched=sketch_input
        )

    return union_all(map(join_companies, get_registry_parts(source)))


def join_by_company(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``company``, without a shuffle if both sides are bucketed."""
    if COMPANY_HASH_COLUMN not in left.columns:
        return left.join(right, "company", "left")
    # Use between(): Spark would treat an equality as a second join key and reshuffle both sides on the two keys.
    join_condition = (F.col(COMPANY_HASH_COLUMN) == F.col("_hash")) & F.col(
        "company"
    ).between(F.col("_company"), F.col("_company"))
    renamed_right = right.withColumnsRenamed(
        {COMPANY_HASH_COLUMN: "_hash", "company": "_company"}
    )
    return left.join(renamed_right, join_condition, "left").drop("_hash", "_company")


def _should_prefilter(df: DataFrame) -> bool:
    """Skip prefiltering for bucketed tables (never shuffled) and broadcast-size ones (cheaper to shuffle than rescan)."""
    return COMPANY_HASH_COLUMN not in df.columns and not has_small_inputs(df)


def _get_bucketed_table(
    spark: SparkSession, store_path: str, name: str, n_buckets: int
) -> BucketedTable:
    return BucketedTable(
        spark,
        f"{store_path}/{name}",
        f"{SCHEMAS[name]}, {COMPANY_HASH_COLUMN} bigint",
        COMPANY_HASH_COLUMN,
        n_buckets,
    )
