"""Spatial join of points to the bounding boxes that contain them, using grid cells as join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.geo import in_bounding_box
from firmatlas.operators.joins import join_to_one_balanced

# Boxes up to SMALL_BOX degrees wide are indexed on the fine grid, others on the coarse grid. Either way a box
# covers at most 81 cells.
FINE_CELL, COARSE_CELL, SMALL_BOX = 1, 32, 8


def with_containing_boxes(
    points: DataFrame, boxes: DataFrame, output_col: str
) -> DataFrame:
    """Add a sorted array of the ``label`` values of the boxes that contain each point.

    A point is tested only against the boxes that overlap its grid cell, and is never duplicated.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    clipped_boxes = boxes.selectExpr(
        "label",
        "greatest(box.west, -180) AS west",
        "greatest(box.south, -90) AS south",
        "least(box.east, 180) AS east",
        "least(box.north, 90) AS north",
        "box IS NOT NULL AS known",
    ).filter("known AND west <= east AND south <= north")
    is_small = F.expr("greatest(east - west, north - south)") <= SMALL_BOX
    with_candidates = points
    for candidates_col, cell_size, size_filter in (
        ("_small", FINE_CELL, is_small),
        ("_large", COARSE_CELL, ~is_small),
    ):
        grid_boxes = clipped_boxes.filter(size_filter)
        boxes_by_cell = (
            grid_boxes.withColumn(
                "_x",
                F.expr(
                    f"explode(sequence(floor(west / {cell_size}), floor(east / {cell_size})))"
                ),
            )
            .withColumn(
                "_y",
                F.expr(
                    f"explode(sequence(floor(south / {cell_size}), floor(north / {cell_size})))"
                ),
            )
            .groupBy("_x", "_y")
            .agg(
                F.collect_list(
                    F.struct("label", "west", "south", "east", "north")
                ).alias(candidates_col)
            )
        )
        keyed_points = with_candidates.withColumns(
            {"_x": F.floor(longitude / cell_size), "_y": F.floor(latitude / cell_size)}
        )
        joined = join_to_one_balanced(
            keyed_points, boxes_by_cell, ["_x", "_y"], points.columns
        )
        with_candidates = joined.withColumn(
            candidates_col, F.ifnull(candidates_col, F.array())
        )
    containing_boxes = F.filter(
        F.concat("_small", "_large"),
        lambda box: in_bounding_box(latitude, longitude, box),
    )
    return with_candidates.select(
        *points.columns, F.sort_array(containing_boxes["label"]).alias(output_col)
    )
