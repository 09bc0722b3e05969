"""Clustering and validation of geocached points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.geo import to_mercator_pixels
from firmatlas.operators.boxes import with_containing_boxes
from firmatlas.operators.clustering import (
    find_dense_areas,
    compute_grid_clusters,
    compute_leader_clusters,
)
from firmatlas.operators.geocache import get_cached_points
from firmatlas.operators.geocoding import get_city_bounds
from firmatlas.operators.joins import join_to_one_balanced
from firmatlas.sinks.tables import write_table
from firmatlas.sources.tables import Tables
from firmatlas.sources.user_tables import read_geocache


def map_grid_clusters(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    cache: str | None = None,
    max_zoom: int = 19,
) -> DataFrame:
    """Compute grid-based marker clusters with point counts for every zoom level. The table is partitioned by zoom."""
    clusters = compute_grid_clusters(_load_points(spark, tables, cache), max_zoom)
    return (
        write_table(clusters, f"{out}/map_grid_clusters", ["zoom"]) if out else clusters
    )


def map_marker_clusters(
    spark: SparkSession,
    tables: str,
    *,
    cache: str | None = None,
    zoom: int = 12,
    radius_pixels: float = 80.0,
) -> DataFrame:
    """Cluster markers that would overlap at a zoom level around well-separated leader points."""
    points = _load_points(spark, tables, cache).withColumns(
        to_mercator_pixels(F.col("latitude"), F.col("longitude"), zoom)
    )
    members = compute_leader_clusters(points, "query", radius_pixels)
    cluster_sizes = members.groupBy("leader").agg(F.count("*").alias("cluster_size"))
    joined = join_to_one_balanced(members, cluster_sizes, ["leader"], ["query"])
    return joined.select("query", "latitude", "longitude", *cluster_sizes.columns)


def map_dense_areas(
    spark: SparkSession,
    tables: str,
    *,
    cache: str | None = None,
    cells_per_degree: int = 128,
    min_points: int = 2,
) -> DataFrame:
    """Find business districts as connected components of grid cells with high address density.

    The result has one row per dense cell. Each area is identified by the southernmost of its westernmost cells.
    """
    return find_dense_areas(
        _load_points(spark, tables, cache), cells_per_degree, min_points
    )


def points_in_city_boxes(
    spark: SparkSession, tables: str, *, cache: str | None = None
) -> DataFrame:
    """List the cities whose bounding boxes contain each cached point. No match suggests swapped or wrong coordinates."""
    boxes = get_city_bounds(Tables(spark, tables)["city_boxes"]).withColumn(
        "label", F.concat_ws("/", "city", "uf")
    )
    points_with_cities = with_containing_boxes(
        _load_points(spark, tables, cache), boxes, "cities"
    )
    return points_with_cities.select(
        "query", F.size("cities").alias("n_boxes"), "cities"
    )


def _load_points(spark: SparkSession, tables: str, cache: str | None) -> DataFrame:
    return get_cached_points(
        read_geocache(spark, cache) if cache else Tables(spark, tables)["geocache"]
    )
