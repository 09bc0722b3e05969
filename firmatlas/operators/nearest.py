"""Exact nearest-neighbour search on the sphere, using branch and bound over a progressively finer 3D grid.

Points with equal coordinates are deduplicated into one location and queried once. Each query starts in the cells
within its search radius. Each cell is split into subcells, and each subcell contributes a sample of its locations,
usually all of them. A subcell that exceeds the sample size is searched as a cell in the next iteration, but only by
queries for which it could still hold a nearer neighbour. Dense areas thus cost a few extra iterations instead of
an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.geo import (
    explode_nearby_cells,
    arc_to_chord,
    to_ecef,
    chord_to_arc,
)
from firmatlas.operators.columns import union_all
from firmatlas.operators.joins import (
    join_to_one_balanced,
    semi_join_skewed,
    materialize_if_large,
)
from firmatlas.operators.ranking import top_n_per_key, keep_first_per_key
from firmatlas.scratch import materialize, materialize_and_check_any

SUBCELLS_PER_AXIS = 4

# A subcell is pruned unless it could improve the best distance by more than this many metres.
DISTANCE_TOLERANCE_M = 1e-7

_AXES = ["x", "y", "z"]
_OTHER_AXES = ["other_x", "other_y", "other_z"]


def find_nearest_in_other_group(
    points: DataFrame,
    id_col: str,
    group_col: str,
    radius_m: float,
    sample_size: int = 24,
) -> DataFrame:
    """Find each point's nearest ``neighbour`` in another group and its ``distance_m``; null if none is in range."""
    ecef_cols = [
        value.alias(axis) for axis, value in to_ecef("latitude", "longitude").items()
    ]
    ecef_points = materialize(
        points.select(
            F.col(id_col).alias("name"), F.col(group_col).alias("group"), *ecef_cols
        )
    )
    # Keep two members per location, from different groups if it has several. In that case its group is null.
    members = F.expr(
        "array(min(struct(group, name)), max(struct(group, name))) AS members"
    )
    only_group = F.expr(
        "if(members[0].group = members[1].group, members[0].group, NULL)"
    )
    locations = materialize(
        ecef_points.groupBy(_AXES).agg(members).withColumn("group", only_group)
    )

    nearest = materialize_if_large(
        _find_nearest_locations(
            locations.drop("members"), arc_to_chord(radius_m), sample_size
        )
    )
    colocated_matches = locations.filter(F.isnull("group")).selectExpr(
        *_AXES, "0D AS distance", "members"
    )
    nearby_matches = join_to_one_balanced(
        nearest,
        locations.drop("group").toDF(*_OTHER_AXES, "members"),
        _OTHER_AXES,
        _AXES,
    ).drop(*_OTHER_AXES)
    return join_to_one_balanced(
        ecef_points, colocated_matches.unionByName(nearby_matches), _AXES, ["name"]
    ).select(
        F.col("name").alias(id_col),
        F.expr(
            "if(members[0].group = group, members[1], members[0]).name AS neighbour"
        ),
        chord_to_arc(F.col("distance")).alias("distance_m"),
    )


def _find_nearest_locations(
    locations: DataFrame, radius: float, sample_size: int
) -> DataFrame:
    """For each single-group location, find the nearest location within ``radius`` that has another group, if any."""
    cell_size = 2 * radius
    queries = locations.filter(F.isnotnull("group"))
    for axis in _AXES:
        queries = queries.withColumn(
            f"cube_{axis}", explode_nearby_cells(F.col(axis), radius, cell_size)
        )
    queries = queries.selectExpr(
        *locations.columns,
        "array(cube_x, cube_y, cube_z) AS cube",
        f"{radius}D AS bound",
    )
    targets = locations.withColumn("cube", _grid_cell(cell_size))

    level_results = []
    while True:
        cell_size /= SUBCELLS_PER_AXIS
        subcells = _summarize_subcells(targets, cell_size, sample_size)
        level_result, has_dense_cells = materialize_and_check_any(
            _find_nearest_in_samples(queries, subcells), F.col("crowded")
        )
        level_results.append(level_result)
        if not has_dense_cells:
            break
        queries, has_pending_queries = materialize_and_check_any(
            _select_candidate_subcells(level_result, subcells)
        )
        if not has_pending_queries:
            break
        targets = semi_join_skewed(
            locations.withColumn("cube", _grid_cell(cell_size)),
            queries,
            ["cube"],
            _AXES,
        )
    matches = union_all(level_results).filter(F.col("distance") <= radius)
    return keep_first_per_key(matches, _AXES, ["distance", *_OTHER_AXES]).select(
        *_AXES, "distance", *_OTHER_AXES
    )


def _grid_cell(cell_size: float) -> Column:
    return F.array(*[F.floor(F.col(axis) / cell_size) for axis in _AXES])


def _euclidean_norm(offsets: list[str]) -> Column:
    return F.expr(
        "sqrt(" + " + ".join(f"({offset}) * ({offset})" for offset in offsets) + ")"
    )


def _summarize_subcells(
    targets: DataFrame, cell_size: float, sample_size: int
) -> DataFrame:
    """Compute the ``sample``, bounding box and ``only_group`` (if any) of each subcell (``part``) of a ``cube``."""
    binned = targets.withColumn("part", _grid_cell(cell_size))
    samples = (
        top_n_per_key(
            binned, ["part", "cube"], [F.xxhash64(*_AXES), *_AXES], sample_size
        )
        .groupBy("part", "cube")
        .agg(
            F.expr(
                "collect_list(struct(x AS other_x, y AS other_y, z AS other_z, group AS other_group)) AS sample"
            )
        )
    )
    summaries = binned.groupBy("part", "cube").agg(
        (F.count("*") > sample_size).alias("crowded"),
        F.expr(
            "if(count(group) = count(*) AND min(group) = max(group), min(group), NULL) AS only_group"
        ),
        F.expr("struct(min(x) AS x, min(y) AS y, min(z) AS z) AS low"),
        F.expr("struct(max(x) AS x, max(y) AS y, max(z) AS z) AS high"),
    )
    return summaries.join(samples, ["part", "cube"])


def _find_nearest_in_samples(queries: DataFrame, subcells: DataFrame) -> DataFrame:
    """Find the nearest sampled location with another group per query and cell, and flag incomplete samples."""
    cell_samples = subcells.groupBy("cube").agg(
        F.flatten(F.collect_list("sample")).alias("sampled"),
        F.bool_or("crowded").alias("crowded"),
    )
    distance = F.when(
        F.expr("NOT other_group <=> group"),
        _euclidean_norm([f"other_{axis} - {axis}" for axis in _AXES]),
    )
    return (
        join_to_one_balanced(queries, cell_samples, ["cube"], _AXES, "inner")
        .select(
            *queries.columns,
            "crowded",
            F.posexplode_outer("sampled").alias("place", "other"),
        )
        .select("*", "other.*")
        .withColumn("distance", distance)
        # Always keep the first sample, so that a cell with no match within the bound still reports its crowded flag.
        .filter("distance <= bound OR place = 0")
        .groupBy(*queries.columns, "crowded")
        .agg(
            F.min("distance").alias("distance"),
            *[F.min_by(axis, "distance").alias(axis) for axis in _OTHER_AXES],
        )
    )


def _select_candidate_subcells(
    level_result: DataFrame, subcells: DataFrame
) -> DataFrame:
    """Build the next queries from dense subcells that have another group and could beat the current best distance."""
    bound = F.least("bound", F.min("distance").over(Window.partitionBy(_AXES)))
    dense_subcells = (
        subcells.filter("crowded")
        .groupBy("cube")
        .agg(F.expr("collect_list(struct(part, only_group, low, high)) AS parts"))
    )
    bbox_distance = _euclidean_norm(
        [f"greatest(low.{axis} - {axis}, {axis} - high.{axis}, 0)" for axis in _AXES]
    )
    return (
        join_to_one_balanced(
            level_result.withColumn("bound", bound),
            dense_subcells,
            ["cube"],
            _AXES,
            "inner",
        )
        .select(*_AXES, "group", "bound", F.inline_outer("parts"))
        .filter(
            F.expr("NOT only_group <=> group")
            & (bbox_distance < F.col("bound") - DISTANCE_TOLERANCE_M)
        )
        .selectExpr(*_AXES, "group", "part AS cube", "bound")
    )
