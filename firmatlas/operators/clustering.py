"""Spatial clustering of map points: grid clustering, leader clustering and dense-area detection."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.geo import explode_nearby_cells
from firmatlas.operators.columns import union_all
from firmatlas.operators.graphs import connected_components
from firmatlas.operators.joins import join_to_one_balanced, materialize_if_large
from firmatlas.operators.ranking import top_n_per_key
from firmatlas.scratch import materialize, materialize_and_check_any

# Leaders are selected on a grid whose cells are small enough (0.7 radii wide) to contain at most one each. A leader's
# radius then spans two cells, so cells three apart cannot conflict and nine phases cover all cells. A selection depends
# on at most eight earlier phases, so a tile with a halo that wide selects exactly the same leaders as its neighbours.
CELL_SIZE_IN_RADII = 0.7
NEIGHBOUR_RANGE_CELLS = 2
CELL_PHASES = list(itertools.product(range(NEIGHBOUR_RANGE_CELLS + 1), repeat=2))
MARGIN_CELLS = NEIGHBOUR_RANGE_CELLS * (len(CELL_PHASES) - 1)
TILE_CELLS = 128


def compute_grid_clusters(points: DataFrame, max_zoom: int) -> DataFrame:
    """Compute the point count and centroid of each cell of 90 / 2^zoom degrees, for every zoom up to ``max_zoom``.

    Cells nest, so the points are aggregated once at the finest zoom and only those sums are rolled up.
    """
    cell_size = 90 / 2**max_zoom
    finest_cells = points.groupBy(
        F.floor(F.col("longitude") / cell_size).alias("x"),
        F.floor(F.col("latitude") / cell_size).alias("y"),
    ).agg(
        F.count("*").alias("n"),
        F.sum("latitude").alias("north"),
        F.sum("longitude").alias("east"),
    )
    return (
        finest_cells.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
        )
        .groupBy(
            "zoom",
            *[
                F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS cell_{axis}")
                for axis in "xy"
            ],
        )
        .agg(
            F.expr("sum(n) AS n_points"),
            F.expr("sum(north) / sum(n) AS latitude"),
            F.expr("sum(east) / sum(n) AS longitude"),
        )
    )


def find_dense_areas(
    points: DataFrame, cells_per_degree: int, min_points: int
) -> DataFrame:
    """Return the grid cells with at least ``min_points`` points, grouped into areas connected by an edge or corner."""
    x_stride = 2**32
    cells = materialize(
        points.groupBy(
            F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
            F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        )
        .agg(F.count("*").alias("n_points"))
        .filter(F.col("n_points") >= min_points)
        .withColumn("node", F.col("cell_x") * x_stride + F.col("cell_y"))
    )
    # Checking the northern neighbour and the three eastern ones finds each adjacent pair exactly once.
    offsets = [1, x_stride - 1, x_stride, x_stride + 1]
    neighbours = cells.select(
        "node",
        F.explode(F.array(*[F.col("node") + offset for offset in offsets])).alias(
            "other"
        ),
    )
    edges = neighbours.join(cells.selectExpr("node AS other"), "other", "left_semi")
    labelled = cells.join(connected_components(edges), "node", "left")
    labelled = materialize_if_large(
        labelled.withColumn("component", F.ifnull("component", "node"))
    )
    areas = labelled.groupBy("component").agg(
        F.min("cell_x").alias("area_x"),
        F.min_by("cell_y", "node").alias("area_y"),
        F.count("*").alias("area_cells"),
        F.sum("n_points").alias("area_points"),
    )
    return join_to_one_balanced(labelled, areas, ["component"], ["node"]).drop(
        "component", "node"
    )


def compute_leader_clusters(
    points: DataFrame, id_col: str, radius: float, nominees_per_cell: int = 32
) -> DataFrame:
    """Assign each point (unique ``id_col``, ``x``, ``y``) a ``leader`` within ``radius``; leaders are further apart.

    Each pass selects leaders from a few candidates per cell, which bounds the work per task regardless of skew, and
    then assigns every point within range. Unassigned points carry over to the next pass. Every pass adds a leader
    near each cell that still has points, and only a few leaders fit there, so the loop converges in a few passes.
    """
    unassigned = materialize(points)
    has_unassigned = True
    assigned_dfs = []
    while has_unassigned:
        leaders = _select_leaders(unassigned, id_col, radius, nominees_per_cell)
        result, has_unassigned = materialize_and_check_any(
            _assign_nearest_leader(unassigned, id_col, leaders, radius),
            F.isnull("leader"),
        )
        assigned_dfs.append(result.filter(F.isnotnull("leader")))
        unassigned = result.filter(F.isnull("leader")).drop("leader")
    return union_all(assigned_dfs)


def _select_leaders(
    points: DataFrame, id_col: str, radius: float, nominees_per_cell: int
) -> DataFrame:
    cell_columns = {
        f"cell_{axis}": F.floor(F.col(axis) / (radius * CELL_SIZE_IN_RADII))
        for axis in "xy"
    }
    eligible_points = points.select(F.col(id_col).alias("leader"), "x", "y")
    hash_order = [F.xxhash64("leader"), "leader"]
    candidates = top_n_per_key(
        eligible_points.withColumns(cell_columns),
        list(cell_columns),
        hash_order,
        nominees_per_cell,
    )
    for axis in "xy":
        candidates = candidates.withColumn(
            f"tile_{axis}",
            explode_nearby_cells(F.col(f"cell_{axis}"), MARGIN_CELLS, TILE_CELLS),
        )

    def select_tile_leaders(tile: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        cells = np.stack([rows["cell_x"].to_numpy(), rows["cell_y"].to_numpy()], axis=1)
        coords = np.stack([rows["x"].to_numpy(), rows["y"].to_numpy()], axis=1)
        in_tile = (cells // TILE_CELLS == [index.as_py() for index in tile]).all(axis=1)
        return rows.filter(_mark_leaders(cells, coords, radius) & in_tile).select(
            ["leader", "x", "y"]
        )

    return candidates.groupBy("tile_x", "tile_y").applyInArrow(
        select_tile_leaders, eligible_points.schema
    )


def _mark_leaders(cells: np.ndarray, coords: np.ndarray, radius: float) -> np.ndarray:
    """Return a leader mask, selecting phase by phase each cell's first candidate with no earlier leader in range."""
    grid_index = cells - cells.min(axis=0) + NEIGHBOUR_RANGE_CELLS
    leader_grid = np.full(
        (*(grid_index.max(axis=0) + NEIGHBOUR_RANGE_CELLS + 1), 2), np.inf
    )
    offsets = np.array(
        list(
            itertools.product(
                range(-NEIGHBOUR_RANGE_CELLS, NEIGHBOUR_RANGE_CELLS + 1), repeat=2
            )
        )
    )
    is_leader = np.zeros(len(cells), bool)
    for phase in CELL_PHASES:
        active = np.flatnonzero(
            (cells % (NEIGHBOUR_RANGE_CELLS + 1) == phase).all(axis=1)
        )
        neighbours = grid_index[active, None] + offsets
        squared_distances = (
            (leader_grid[neighbours[..., 0], neighbours[..., 1]] - coords[active, None])
            ** 2
        ).sum(axis=2)
        uncovered = active[(squared_distances > radius**2).all(axis=1)]
        selected = uncovered[
            np.unique(
                grid_index[uncovered, 0] * leader_grid.shape[1]
                + grid_index[uncovered, 1],
                return_index=True,
            )[1]
        ]
        leader_grid[grid_index[selected, 0], grid_index[selected, 1]] = coords[selected]
        is_leader[selected] = True
    return is_leader


def _assign_nearest_leader(
    points: DataFrame, id_col: str, leaders: DataFrame, radius: float
) -> DataFrame:
    """Add the nearest ``leader`` within ``radius``. Leaders are spaced apart, so each grid cell has only a few nearby."""
    cell_size = 2 * radius
    join_keys = ["square_x", "square_y"]
    for axis in "xy":
        leaders = leaders.withColumn(
            f"square_{axis}", explode_nearby_cells(F.col(axis), radius, cell_size)
        )
    leaders_by_cell = leaders.groupBy(join_keys).agg(
        F.collect_list(F.struct("leader", "x", "y")).alias("nearby")
    )

    def with_squared_distance(leader: Column) -> Column:
        dx = leader["x"] - F.col("x")
        dy = leader["y"] - F.col("y")
        squared_distance = dx * dx + dy * dy
        return F.when(
            squared_distance <= radius**2,
            F.struct(squared_distance, leader["leader"].alias("leader")),
        )

    keyed_points = points.withColumns(
        {f"square_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xy"}
    )
    nearest = F.array_min(F.transform("nearby", with_squared_distance))["leader"]
    return join_to_one_balanced(
        keyed_points, leaders_by_cell, join_keys, [id_col]
    ).select(*points.columns, nearest.alias("leader"))
