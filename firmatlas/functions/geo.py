"""Expressions for coordinates, bounding boxes and projections."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName, built_once
from firmatlas.functions.text import or_null

EARTH_RADIUS_M = 6_371_000
TILE_PIXELS = 256


@built_once
def coordinate(value: ColumnOrName) -> Column:
    """Parse a plain decimal with up to three integer digits as a double; null for any other string."""
    numeric_text = F.regexp_extract(
        value, r"(?U)\A\s*([+-]?[0-9]{1,3}(?:\.[0-9]+)?)\s*\z", 1
    )
    return or_null(numeric_text).cast("double")


@built_once
def on_the_map(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether the point is within Web Mercator bounds; false if either coordinate is null."""
    return F.ifnull((F.abs(latitude) <= 85) & (F.abs(longitude) <= 180), F.lit(False))


def in_bounding_box(latitude: Column, longitude: Column, bbox: Column) -> Column:
    """Return whether a point is inside a struct of west, south, east and north. Bounds are inclusive."""
    return latitude.between(bbox["south"], bbox["north"]) & longitude.between(
        bbox["west"], bbox["east"]
    )


def explode_nearby_cells(position: Column, radius: float, cell_size: float) -> Column:
    """Explode into one row per grid cell within ``radius`` of the position along one axis."""
    return F.explode(
        F.sequence(
            F.floor((position - radius) / cell_size),
            F.floor((position + radius) / cell_size),
        )
    )


def to_mercator_pixels(
    latitude: Column, longitude: Column, zoom: int
) -> dict[str, Column]:
    """Project a point to Web Mercator ``x`` and ``y`` pixel coordinates at the given zoom level."""
    map_size_px = TILE_PIXELS * 2**zoom
    return {
        "x": (longitude / 360 + 0.5) * map_size_px,
        "y": (0.5 - F.atanh(F.sin(F.radians(latitude))) / (2 * math.pi)) * map_size_px,
    }


def to_ecef(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert a point to Earth-centered (ECEF) ``x``, ``y`` and ``z`` in meters.

    A grid on these coordinates has no discontinuities at the antimeridian or the poles.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lon_rad),
        "y": axis_distance * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def arc_to_chord(arc_length_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in meters."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_length_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_length_m: Column) -> Column:
    """Convert a straight-line (chord) distance to the great-circle distance, in meters."""
    return F.asin(chord_length_m / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)
