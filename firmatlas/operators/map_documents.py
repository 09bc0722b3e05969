"""Parse saved map documents and prepare their contents for display in a viewer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.json_values import (
    is_json,
    get_array_elements,
    json_int,
    json_number,
    json_string,
    json_strings,
    get_variant_field,
    get_top_level_field,
)
from firmatlas.functions.text import first_non_empty, html_escaped
from firmatlas.operators.features import HAS_COORDINATES_SQL
from firmatlas.operators.grouping import collect_ordered_list
from firmatlas.operators.joins import salt_column
from firmatlas.operators.partners import MAX_NAMES_SHOWN
from firmatlas.scratch import materialize

MISSING_VALUE_PLACEHOLDER = "—"
MAP_LINK_TEMPLATE = "https://maps.example/search/?api=1&query=%s,%s"


def _parse_partner_names(partners: Column) -> Column:
    """Parse partner names from strings (older documents) or objects with ``name`` or ``nome`` (newer ones)."""

    def parse_name(partner: Column) -> Column:
        name_from_object = first_non_empty(
            *[json_string(get_variant_field(partner, key)) for key in ("name", "nome")],
            default=MISSING_VALUE_PLACEHOLDER,
        )
        return F.ifnull(json_string(partner), name_from_object)

    return F.transform(get_array_elements(partners), parse_name)


# Feature schema: maps each field to the parser for its JSON type.
FEATURE_SCHEMA = {
    "cnpj": json_string,
    "cnpj_formatado": json_string,
    "nome": json_string,
    "endereco": json_string,
    "razao_social": json_string,
    "porte": json_string,
    "capital_social": json_string,
    "latitude": json_number,
    "longitude": json_number,
    "n_socios": json_int,
    "emails": json_strings,
    "phones": json_strings,
    "socios": _parse_partner_names,
}


def _parse_features(is_readable: Column) -> Column:
    return F.when(
        is_readable, get_top_level_field("body", "features", "array<variant>")
    )


def _parse_feature_field(name: str) -> Column:
    return FEATURE_SCHEMA[name](get_variant_field(F.col("feature"), name)).alias(name)


def find_unreadable_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(~is_json("body")).select("map_id", "file_name")


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return one row per feature. Malformed documents are skipped, and fields of the wrong JSON type become null."""
    exploded = documents.select(
        "map_id",
        F.posexplode(_parse_features(is_json("body"))).alias("position", "feature"),
    )
    features = exploded.select(
        "map_id", "position", *map(_parse_feature_field, FEATURE_SCHEMA)
    )
    return features.withColumnRenamed("socios", "partner_names")


def compute_document_extents(documents: DataFrame) -> DataFrame:
    """Return each document's source, total and plottable feature counts, and the plottable features' bounding box."""
    is_readable = F.col("readable")
    source = F.ifnull(json_string(F.col("source")), F.lit(MISSING_VALUE_PLACEHOLDER))
    parsed = documents.withColumn("readable", is_json("body")).withColumns(
        {
            "source": F.when(
                is_readable,
                get_variant_field(get_top_level_field("body", "meta"), "source_base"),
            ),
            "features": _parse_features(is_readable),
        }
    )
    parsed = parsed.select("map_id", "readable", source.alias("source"), "features")
    exploded = parsed.select(
        "*", F.posexplode_outer("features").alias("position", "feature")
    )
    points = exploded.select(
        "*", _parse_feature_field("latitude"), _parse_feature_field("longitude")
    )
    has_coordinates = F.expr(HAS_COORDINATES_SQL)
    latitude = F.when(has_coordinates, F.col("latitude"))
    longitude = F.when(has_coordinates, F.col("longitude"))
    return points.groupBy("map_id", "readable", "source").agg(
        F.count("position").alias("n_features"),
        F.count_if(has_coordinates).alias("n_plotted"),
        F.min(latitude).alias("south"),
        F.max(latitude).alias("north"),
        F.min(longitude).alias("west"),
        F.max(longitude).alias("east"),
    )


def build_popups(
    features: DataFrame, link_template: str = MAP_LINK_TEMPLATE
) -> DataFrame:
    """Build HTML-escaped popup fields for each plottable feature; ``link_template`` takes latitude and longitude."""

    def escape_array(values: Column | str) -> Column:
        return F.transform(values, html_escaped)

    n_partners = F.expr("if(n_socios != 0, n_socios, size(partner_names))")
    return features.filter(HAS_COORDINATES_SQL).select(
        "map_id",
        "position",
        html_escaped(
            first_non_empty("razao_social", "nome", default=MISSING_VALUE_PLACEHOLDER)
        ).alias("title"),
        html_escaped(first_non_empty("cnpj_formatado", "cnpj")).alias("cnpj_text"),
        *[
            html_escaped(name).alias(name)
            for name in ("endereco", "porte", "capital_social")
        ],
        *[escape_array(name).alias(name) for name in ("emails", "phones")],
        n_partners.alias("n_partners"),
        escape_array(F.slice("partner_names", 1, MAX_NAMES_SHOWN)).alias("partners"),
        (F.greatest(n_partners, F.lit(MAX_NAMES_SHOWN)) - MAX_NAMES_SHOWN).alias(
            "n_more"
        ),
        F.format_string(link_template, "latitude", "longitude").alias("link"),
    )


def bundle_into_documents(
    features: DataFrame,
    area_col: str,
    max_features: int,
    max_bytes: int,
    meta: Mapping[str, str],
) -> DataFrame:
    """Bundle each area's features into documents, each with ``meta`` and ``features`` sorted by ``cnpj``.

    A browser loads a document in full, so each area is paginated into at most ``max_features`` features and
    ``max_bytes`` of feature JSON per page. Only a page with a single feature can exceed the byte limit.
    """
    is_large = F.expr(f"_bytes > {max_bytes // 2}")
    # Reserve room on each page for the area's largest regular feature; a large feature gets its own page.
    page_key = F.struct(
        F.expr(
            f"_n_before DIV {max_features} + _bytes_before DIV ({max_bytes} - _largest) AS stretch"
        ),
        F.when(is_large, F.col("_n_before")).otherwise(-1).alias("alone"),
    )
    paged = materialize(
        _with_running_sizes(features, area_col, is_large).select(
            *features.columns, page_key.alias("_cut")
        )
    )
    area_window = Window.partitionBy(area_col)
    pagination_cols = {
        "page": F.row_number().over(area_window.orderBy("_cut")),
        "n_pages": F.count("*").over(area_window),
    }
    pages = paged.select(area_col, "_cut").distinct().withColumns(pagination_cols)
    documents = paged.groupBy(area_col, "_cut").agg(
        collect_ordered_list(F.struct(*features.columns), "cnpj").alias("features")
    )
    meta_literals = [F.lit(value).alias(name) for name, value in meta.items()]
    meta_struct = F.struct(
        *meta_literals,
        area_col,
        *pagination_cols,
        F.size("features").alias("count_output"),
    )
    return documents.join(pages, [area_col, "_cut"]).select(
        meta_struct.alias("meta"), "features"
    )


def _with_running_sizes(
    features: DataFrame, area_col: str, is_large: Column
) -> DataFrame:
    """Add each feature's ``_bytes``, the count and size of preceding features in its area, and the area's ``_largest``.

    Each area is salted into blocks whose offsets are prefix sums of the block totals, so no single task has to
    sort a whole area.
    """
    feature_json = F.to_json(F.struct(*features.columns), {"ignoreNullFields": "true"})
    block = salt_column(features.sparkSession, *features.columns)
    sized = features.withColumns(
        {"_bytes": F.octet_length(feature_json) + 1, "_block": block}
    )
    area_window = Window.partitionBy(area_col)
    block_window = Window.partitionBy(area_col, "_block").orderBy(*features.columns)
    block_totals = sized.groupBy(area_col, "_block").agg(
        F.count("*").alias("n"),
        F.sum("_bytes").alias("bytes"),
        F.max(F.when(~is_large, F.col("_bytes"))).alias("largest"),
    )
    offsets = block_totals.select(
        area_col,
        "_block",
        (F.sum("n").over(area_window.orderBy("_block")) - F.col("n")).alias(
            "_n_before"
        ),
        (F.sum("bytes").over(area_window.orderBy("_block")) - F.col("bytes")).alias(
            "_bytes_before"
        ),
        F.ifnull(F.max("largest").over(area_window), F.lit(0)).alias("_largest"),
    )
    cumulative_bytes = F.sum("_bytes").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sized.join(offsets, [area_col, "_block"]).withColumns(
        {
            "_n_before": F.col("_n_before") + F.row_number().over(block_window) - 1,
            "_bytes_before": F.col("_bytes_before")
            + cumulative_bytes
            - F.col("_bytes"),
        }
    )
