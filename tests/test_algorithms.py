"""Compare the distributed algorithms with brute-force references, on inputs that require multiple iterations."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from firmatlas import jobs
from firmatlas.operators.clustering import compute_leader_clusters
from firmatlas.operators.graphs import connected_components, shortest_paths
from firmatlas.operators.grouping import exact_median
from firmatlas.operators.nearest import find_nearest_in_other_group
from firmatlas.operators.ranking import limit_by_row_id
from firmatlas.operators.similarity import find_similar_names
from firmatlas.statements import render_statement
from tests.support import assert_same_rows, rows_of, run_sql, write_tables


def bfs_distances(start, edges):
    distances, frontier = {start: 0}, {start}
    for depth in itertools.count(1):
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, depth)


def haversine_distance(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def assert_nearest_neighbors(points, result):
    """Check ``result`` against a brute-force search. ``points`` are (name, group, latitude, longitude) tuples."""
    nearest_by_name = {
        name: (neighbor, distance) for name, neighbor, distance in result
    }
    assert len(result) == len(nearest_by_name) == len(points)
    for name, group, *coords in points:
        distances = {
            other: haversine_distance(coords, other_coords)
            for other, other_group, *other_coords in points
            if other_group != group
        }
        min_distance = min(distances.values(), default=math.inf)
        neighbor, distance = nearest_by_name[name]
        if min_distance > 1000:
            assert (neighbor, distance) == (None, None)
        else:
            assert distance == pytest.approx(
                min_distance, abs=1e-6 if min_distance else 0
            )
            assert distances[neighbor] == pytest.approx(min_distance, abs=1e-6)


def assert_valid_cluster_leaders(positions, leader_by_name, radius):
    assert set(leader_by_name) == set(positions)
    leaders = set(leader_by_name.values())
    assert all(leader_by_name[leader] == leader for leader in leaders)
    assert all(
        math.dist(positions[name], positions[leader]) <= radius + 1e-6
        for name, leader in leader_by_name.items()
    )
    assert all(
        math.dist(positions[a], positions[b]) > radius - 1e-6
        for a, b in itertools.combinations(leaders, 2)
    )
    assert len(
        {(positions[name], leader) for name, leader in leader_by_name.items()}
    ) == len(set(positions.values()))


def test_connected_components_on_chain_star_and_random_graphs(spark, many_tasks):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(1000, n) for n in range(1001, 1500)]
        + [(5000, 5000), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(400)
    ]
    edges_df = spark.createDataFrame(
        [(f"n{a}", f"n{b}") for a, b in edges], "a string, b string"
    )

    members = {}
    for node, component in connected_components(edges_df).collect():
        members.setdefault(int(component[1:]), []).append(int(node[1:]))
    undirected_edges = edges + [(b, a) for a, b in edges]
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        set(nodes) == set(bfs_distances(label, undirected_edges))
        for label, nodes in members.items()
    )


def test_connected_components_with_edges_processed_in_batches(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    cycles_df = spark.range(400).selectExpr("id", "(id + 2) % 400")
    counts_df = (
        connected_components(cycles_df, edges_in_memory=100)
        .groupBy("component", F.expr("node % 2"))
        .count()
    )
    assert [row["count"] for row in counts_df.collect()] == [200, 200]


def test_shortest_paths_with_chains_cycles_and_shortcuts(spark, many_tasks):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(12)] + [(12, 3), (2, 7), (4, 4), (0, 1)]
    edges += [(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(40)]
    expected = [
        (source, target, depth)
        for source in {source for source, _ in edges}
        for target, depth in bfs_distances(source, edges).items()
        if depth
    ]
    assert rows_of(
        shortest_paths(spark.createDataFrame(edges, "a int, b int"))
    ) == sorted(expected)


def test_cluster_leaders_cover_all_points_and_stay_separated_across_tiles(spark):
    rng = random.Random(4)
    # Four tiles meet at the origin.
    coords = [(rng.uniform(-1200, 1200), rng.uniform(-1200, 1200)) for _ in range(4000)]
    coords += [(3.0, 3.0)] * 500 + [(80.0 * step, 9000.0) for step in range(30)]
    positions = {f"p{i}": point for i, point in enumerate(coords)}
    points_df = spark.createDataFrame(
        [(name, *point) for name, point in positions.items()],
        "name string, x double, y double",
    )

    def collect_leaders(df):
        return dict(
            rows_of(
                compute_leader_clusters(df, "name", 80, nominees_per_cell=2),
                "name",
                "leader",
            )
        )

    leader_by_name = collect_leaders(points_df)
    assert_valid_cluster_leaders(positions, leader_by_name, 80)
    assert collect_leaders(points_df.repartition(3)) == leader_by_name


def test_marker_clusters_from_geocache(spark, odd_tables):
    rows = jobs.map_marker_clusters(spark, odd_tables).collect()
    entries = run_sql(render_statement("cache_entries"), odd_tables).to_pylist()
    positions = {
        entry["query"]: (
            entry["lon"] / 360 * 2**20,
            math.log(math.tan(math.pi / 4 + math.radians(entry["lat"]) / 2))
            / (2 * math.pi)
            * 2**20,
        )
        for entry in entries
        if entry["located"]
    }
    assert len(rows) == len(positions)
    assert_valid_cluster_leaders(positions, {row.query: row.leader for row in rows}, 80)
    assert all(
        row.cluster_size == sum(other.leader == row.leader for other in rows)
        for row in rows
    )


def test_nearest_neighbor_with_dense_clusters_duplicate_points_and_antimeridian(spark):
    rng = random.Random(5)

    def make_cluster(size, groups, lat, lon, stddev):
        return [
            (rng.choice(groups), rng.gauss(lat, stddev), rng.gauss(lon, stddev))
            for _ in range(size)
        ]

    locations = make_cluster(300, "abcdefgh", -22, -47, 0.01)
    locations += make_cluster(200, "a", -22, -47, 0.0001) + make_cluster(
        200, "b", -22.004, -47, 0.0001
    )
    locations += (
        make_cluster(100, "aaaab", 10, 10, 0)
        + make_cluster(50, "a", 20, 20, 0)
        + make_cluster(30, "ab", 84.9, 0, 0.02)
    )
    locations += [
        ("a", 0.0, 179.999),
        ("b", 0.0, -179.999),
        ("a", 30.0, 0.0),
        ("b", 30.00899, 0.0),
        ("c", 29.991, 0.0),
    ]
    points = [(f"p{i}", *location) for i, location in enumerate(locations)]
    points_df = spark.createDataFrame(
        points, "id string, firm string, latitude double, longitude double"
    )
    assert_nearest_neighbors(
        points,
        find_nearest_in_other_group(
            points_df, "id", "firm", 1000, sample_size=6
        ).collect(),
    )


@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
def test_nearest_competitor_in_segment(request, spark, tables):
    folder = request.getfixturevalue(tables)
    features = rows_of(
        run_sql(render_statement("national_segment_map"), folder),
        "cnpj",
        "company",
        "latitude",
        "longitude",
    )
    assert_nearest_neighbors(
        [row for row in features if row[2] is not None],
        jobs.nearest_competitor(spark, folder).collect(),
    )


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_similarity_join_finds_every_pair(spark, threshold):
    rng = random.Random(6)
    left, right = (
        [
            (
                rng.choice("xy"),
                "".join(rng.choices("AB ", [5, 5, 1], k=rng.randrange(16))),
            )
            for _ in range(300)
        ]
        for _ in range(2)
    )
    right.append(("x", "ZZZZ"))

    def jaccard(*names):
        trigrams_a, trigrams_b = (
            {name[i : i + 3] for i in range(len(name) - 2)} for name in names
        )
        return len(trigrams_a & trigrams_b) / (len(trigrams_a | trigrams_b) or 1)

    pairs = {
        (town, a, b, jaccard(a, b))
        for town, a in left
        for other_town, b in right
        if town == other_town
    }
    input_dfs = [
        spark.createDataFrame(side, "town string, name string")
        for side in (left, right)
    ]
    matches = rows_of(find_similar_names(*input_dfs, ["town"], threshold))
    assert matches and sorted(matches) == sorted(
        pair for pair in pairs if pair[3] >= threshold
    )


def test_medians_across_bins_and_ties(spark):
    rng = random.Random(7)
    groups = {
        size: [round(rng.gauss(0, 3), rng.randrange(3)) for _ in range(size)]
        for size in range(1, 60)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    expected = [
        (key, key, pytest.approx(statistics.median(values)))
        for key, values in groups.items()
    ]
    assert rows_of(exact_median(df, ["key"], "value", bin_width=0.5)) == expected


@pytest.mark.parametrize("n", [0, 1, 137, 5000])
def test_limit_by_row_id_is_exact_with_sparse_ids(spark, n):
    ids = random.Random(8).sample(range(-(10**6), 10**6), 400) + list(
        range(10**10, 10**10 + 100)
    )
    df = spark.createDataFrame([(value,) for value in ids], "row_id bigint")
    assert [row[0] for row in rows_of(limit_by_row_id(df, n))] == sorted(ids)[:n]


def test_activity_pairs_does_not_truncate_long_code_lists(spark, tmp_path):
    codes = [str(1_000_000 + i) for i in range(300)]
    establishments = [
        {
            "source_file": "",
            "cnpj_basico": company_id,
            "situacao_cadastral": "02",
            "cnaes_secundarios": secondary_codes,
        }
        for company_id, secondary_codes in [
            ("1", "".join(codes)),
            ("2", ",".join(codes[:3] * 2)),
        ]
    ]
    tables = write_tables(tmp_path, estabelecimentos=establishments)
    pairs = jobs.activity_pairs(spark, tables).toArrow()
    assert pairs.num_rows == 300 * 299 // 2
    assert_same_rows(pairs, run_sql(render_statement("activity_pairs"), tables))
