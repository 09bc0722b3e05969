"""Run all five stages as a single resumable pipeline."""

import functools
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.functions.activities import TECHNOLOGY_CNAE_CODES, Codes, parse_codes
from firmatlas.functions.registry import full_cnpj
from firmatlas.layouts import CONTACT_COLUMNS
from firmatlas.operators.columns import union_all
from firmatlas.operators.companies import add_company_data
from firmatlas.operators.establishments import (
    has_valid_cnpj,
    build_segment_stage,
    filter_valid_cnpj,
)
from firmatlas.operators.features import build_list_features
from firmatlas.operators.geocache import filter_mappable_rows
from firmatlas.operators.partners import (
    build_enrichment_records,
    select_enrichment_columns,
    get_listed_companies,
    get_company_partners,
)
from firmatlas.plans.dumps.inventory import dump_completeness
from firmatlas.plans.geocoding.cache import Geocache
from firmatlas.plans.stages.enrichment import (
    enrich,
    link_list_to_partners,
    require_enrichable,
    require_role_list,
)
from firmatlas.plans.stages.inputs import STAGES, StageInputs
from firmatlas.plans.stages.selection import (
    DEFAULT_CITIES,
    DEFAULT_UF,
    active_by_city,
    select_city_sites,
)
from firmatlas.scratch import materialize, materialize_and_check_any
from firmatlas.sinks.map_documents import (
    read_map_features,
    read_map_meta,
    write_map_document,
)
from firmatlas.sinks.tables import write_table
from firmatlas.sources.tables import Tables
from firmatlas.sources.user_tables import read_stage_table

log = logging.getLogger(__name__)

SELECTION_METADATA_FILE = "selection.json"
STALE_POLICIES = ("report", "rebuild", "ignore")

# Stored outputs of the first two stages are reused only if they have these columns.
REQUIRED_CONTACT_COLUMNS = (
    "email",
    "telefone_1_full",
    "telefone_2_full",
    "telefones_norm",
)


def registry_to_map(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    cities: Sequence[str] = DEFAULT_CITIES,
    uf: str = DEFAULT_UF,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    cache: str | None = None,
    keep_unlocated: bool = False,
    max_lookups: int | None = None,
    reset_cache: bool = False,
    month: str | None = None,
    stale: str = "report",
) -> DataFrame:
    """The whole run: map the chosen cities' active establishments of a segment, with companies and partners.

    With ``out``, the job first reports whether the dumps are complete. It stores each stage under its name
    and skips those that an earlier run finished, so it refuses a folder of other cities or codes. It saves the
    geocache with its logs and writes the map document ``registry_to_map``, anew if an option asks for another.
    A browser can load its ``viewer/map_1.json`` as it is; a large map has further pages beside that one.

    New addresses are looked up in the first of the cities, at most ``max_lookups`` of them. ``cache`` is a
    geocache to start from instead of the table. ``month`` (yyyymm) takes one dump instead of all that are loaded.

    Each stage notes the digests of the dump files that it was built from, and is ``stale`` once they differ. The job
    can "report" that and still skip the stage, "rebuild" it, or "ignore" the matter, which spares digesting the tables.
    """
    source = Tables(spark, tables, month)
    run = Run(
        source,
        out,
        cities,
        uf,
        codes,
        cache,
        keep_unlocated,
        max_lookups,
        reset_cache,
        stale,
    )
    if out:
        dump_completeness(spark, tables)
    return run.features()


def resume_run(
    spark: SparkSession,
    tables: str,
    out: str,
    *,
    cities: Sequence[str] = DEFAULT_CITIES,
    uf: str = DEFAULT_UF,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    cache: str | None = None,
    keep_unlocated: bool = False,
    max_lookups: int | None = None,
    month: str | None = None,
    stale: str = "report",
) -> DataFrame:
    """Resume an interrupted run and report each stage's action (skipped or rebuilt) and row count.

    A stage is rebuilt if its output is missing, partially written or lacks the contact columns. This doesn't force
    a rebuild of downstream stages. See ``registry_to_map`` for ``stale``.
    """
    run = Run(
        Tables(spark, tables, month),
        out,
        cities,
        uf,
        codes,
        cache,
        keep_unlocated,
        max_lookups,
        stale=stale,
    )
    run.features()
    return run.report()


def stale_stages(spark: SparkSession, tables: str, *, run: str) -> DataFrame:
    """List the dump files that were added, removed or changed since each stored stage of a run was built.

    ``run`` is the run's output folder, which is not modified. Rewriting identical rows doesn't count as a change.
    """
    if not files.exists(spark, f"{run}/{SELECTION_METADATA_FILE}"):
        raise FileNotFoundError(f"There is no run in {run}.")
    month = json.loads(files.read_text(spark, f"{run}/{SELECTION_METADATA_FILE}")).get(
        "month"
    )
    inputs = StageInputs(Tables(spark, tables, month), run)
    stored = [
        (number, name)
        for number, name in enumerate(STAGES, start=1)
        if files.exists(spark, f"{run}/{name}")
    ]
    rows = [
        (number, name, *change)
        for number, name in stored
        for change in inputs.changes(name)
    ]
    return spark.createDataFrame(
        rows,
        "stage int, name string, table_name string, source_file string, change string",
    )


def stage_funnel(
    spark: SparkSession,
    tables: str,
    *,
    cities: Sequence[str] = DEFAULT_CITIES,
    uf: str = DEFAULT_UF,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
) -> DataFrame:
    """Count the rows, establishments and companies in the pipeline's input and after each stage.

    Stage 3 keeps every valid CNPJ and stage 4 produces one row per partner, so neither has to be run. Partner counts
    are pre-aggregated by company before the join, so even a cooperative contributes only one row.
    """
    source = Tables(spark, tables)
    sites = materialize(
        active_by_city(spark, tables, cities=cities, uf=uf, require_city=False).drop(
            *CONTACT_COLUMNS
        )
    )
    segment = build_segment_stage(sites, codes)
    enriched = filter_valid_cnpj(segment).select("cnpj").distinct()
    linked = get_listed_companies(enriched).join(
        source["socios"].groupBy("cnpj_basico").count(), "cnpj_basico"
    )
    establishments = source["estabelecimentos"].withColumn("cnpj", full_cnpj())
    outputs = [
        df.withColumn("count", F.lit(1))
        for df in (establishments, sites, segment, enriched)
    ] + [linked]
    tagged = [
        df.select(F.lit(number).alias("stage"), "cnpj", "count")
        for number, df in enumerate(outputs)
    ]
    counts = (
        union_all(tagged)
        .groupBy("stage", "cnpj")
        .agg(F.sum("count").alias("count"))
        .groupBy("stage")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_establishments"),
            F.count_distinct(F.substring("cnpj", 1, 8)).alias("n_companies"),
        )
    )
    stage_names = spark.range(1).select(
        F.posexplode(F.lit(["estabelecimentos", *STAGES[:4]])).alias("stage", "name")
    )
    return stage_names.join(counts, "stage", "left").fillna(0)


@dataclass
class Run:
    """Settings and state of one pipeline run. ``actions`` records whether each stored stage was skipped or rebuilt."""

    source: Tables
    out: str | None
    cities: Sequence[str] = DEFAULT_CITIES
    uf: str = DEFAULT_UF
    codes: Codes = TECHNOLOGY_CNAE_CODES
    cache: str | None = None
    keep_unlocated: bool = False
    max_lookups: int | None = None
    reset_cache: bool = False
    stale: str = "report"
    actions: dict[str, str] = field(default_factory=dict, init=False)
    outputs: dict[str, DataFrame] = field(default_factory=dict, init=False)

    def __post_init__(self):
        if self.stale not in STALE_POLICIES:
            raise ValueError(
                f"stale must be one of {', '.join(STALE_POLICIES)}, not {self.stale!r}."
            )

    def features(self) -> DataFrame:
        """Run any pending stages and return the map features."""
        if not self.out:
            return self._map_alone()
        require_role_list(self.source)
        self._require_same_selection()
        sites = self._stored(STAGES[0], self._sites, REQUIRED_CONTACT_COLUMNS)
        self._record_selection()
        segment = self._stored(
            STAGES[1],
            lambda: build_segment_stage(sites, self.codes),
            REQUIRED_CONTACT_COLUMNS,
        )
        enriched = self._stored(STAGES[2], lambda: enrich(self.source, segment))
        linked = self._stored(
            STAGES[3], lambda: link_list_to_partners(self.source, enriched)
        )
        if self._must_build(STAGES[4], finished=self._has_map()):
            self._build_map(segment, linked)
            self._record_inputs(STAGES[4])
        return read_map_features(self.source.spark, self._path(STAGES[4]))

    def report(self) -> DataFrame:
        row_counts = {name: df.count() for name, df in self.outputs.items()}
        row_counts[STAGES[4]] = read_map_meta(self.source.spark, self._path(STAGES[4]))[
            "count_output"
        ]
        rows = [
            {
                "stage": number,
                "name": name,
                "action": self.actions[name],
                "n_rows": row_counts[name],
            }
            for number, name in enumerate(STAGES, start=1)
        ]
        schema = "stage int, name string, action string, n_rows bigint"
        return self.source.spark.createDataFrame(pa.Table.from_pylist(rows), schema)

    def _map_alone(self) -> DataFrame:
        """Build the features without storing stages. Roles and countries aren't decoded, as the map omits them."""
        segment, any_valid_cnpj = materialize_and_check_any(
            build_segment_stage(self._sites(), self.codes), has_valid_cnpj()
        )
        require_enrichable(self.source, segment, any_valid_cnpj, allow_empty=True)
        enriched = select_enrichment_columns(
            add_company_data(segment, self.source["empresas"], code_lists=None)
        )
        linked = get_company_partners(
            get_listed_companies(enriched), self.source["socios"]
        )
        return self._build_map(segment, materialize(select_enrichment_columns(linked)))

    def _path(self, stage: str) -> str:
        return f"{self.out}/{stage}"

    def _selection(self) -> str:
        selection = {
            "cities": list(self.cities),
            "uf": self.uf,
            "codes": parse_codes(self.codes),
        }
        if self.source.month:
            selection["month"] = self.source.month
        return json.dumps(selection, ensure_ascii=False)

    def _require_same_selection(self) -> None:
        spark = self.source.spark
        path = self._path(SELECTION_METADATA_FILE)
        if (
            files.exists(spark, path)
            and (previous := files.read_text(spark, path)) != self._selection()
        ):
            raise ValueError(
                f"{self.out} holds the stages of {previous}. Choose another output folder."
            )

    def _record_selection(self) -> None:
        if not files.exists(self.source.spark, self._path(SELECTION_METADATA_FILE)):
            files.write_text(
                self.source.spark,
                self._path(SELECTION_METADATA_FILE),
                self._selection(),
            )

    def _map_options(self) -> dict:
        return {"keep_unlocated": self.keep_unlocated, "max_lookups": self.max_lookups}

    def _has_map(self) -> bool:
        meta = read_map_meta(self.source.spark, self._path(STAGES[4]))
        return (
            meta is not None
            and meta.get("options") == self._map_options()
            and not self.reset_cache
        )

    def _sites(self) -> DataFrame:
        return select_city_sites(
            self.source, self.cities, self.uf, allow_empty=not self.out
        )

    @functools.cached_property
    def _inputs(self) -> StageInputs | None:
        return None if self.stale == "ignore" else StageInputs(self.source, self.out)

    def _record_inputs(self, stage: str) -> None:
        if self._inputs:
            self._inputs.record(stage)

    def _must_build(self, stage: str, finished: bool) -> bool:
        if self._inputs and finished and (changes := list(self._inputs.changes(stage))):
            _, name, change = changes[0]
            log.warning(
                "Stage %s is stale: %s was %s, and %d more files differ",
                stage,
                name,
                change,
                len(changes) - 1,
            )
            finished = self.stale != "rebuild"
        self.actions[stage] = "skipped" if finished else "rebuilt"
        log.info("%s stage %s", "Skipping" if finished else "Building", stage)
        return not finished

    def _stored(
        self,
        stage: str,
        build: Callable[[], DataFrame],
        required_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return a stage's stored output, building it first unless it is complete and has the required columns."""
        spark, path = self.source.spark, self._path(stage)
        stored = (
            read_stage_table(spark, path)
            if files.is_write_committed(spark, path)
            else None
        )
        columns = [] if stored is None else [name.lower() for name in stored.columns]
        if self._must_build(
            stage, finished=stored is not None and set(required_columns) <= set(columns)
        ):
            self.outputs[stage] = write_table(build(), path)
            self._record_inputs(stage)
        else:
            self.outputs[stage] = stored.toDF(*columns)
        return self.outputs[stage]

    def _build_map(self, segment: DataFrame, linked: DataFrame) -> DataFrame:
        """Run stage 5. When lookups are limited, the segment is geocoded in order of name and CNPJ."""
        lookup_columns = {
            "municipio": F.lit(self.cities[0]),
            "uf": F.lit(self.uf),
            "row_id": F.struct("nome", "cnpj"),
        }
        mappable = filter_mappable_rows(segment.withColumns(lookup_columns))
        cache = Geocache(self.source, self.out, self.cache, self.reset_cache)
        entries = cache.refresh(
            mappable, self.max_lookups, town=(self.cities[0], self.uf)
        )
        features = build_list_features(
            mappable, entries, build_enrichment_records(linked), self.keep_unlocated
        ).drop("row_id")
        if self.out:
            meta = {
                "source_base": self._path(STAGES[1]),
                "source_enriched": self._path(STAGES[3]),
                "geocache": cache.saved.path,
                "city_hint": self.cities[0],
                "uf_hint": self.uf,
                "options": self._map_options(),
                "count_input": mappable.count(),
            }
            write_map_document(features, self._path(STAGES[4]), meta, for_viewer=True)
        return features
