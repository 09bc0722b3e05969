"""Connected components and transitive closure.

Both algorithms are iterative and write each iteration's result to the shared checkpoint directory, so losing an
executor costs at most one iteration.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.joins import join_many_to_many, join_many_to_one_salted
from firmatlas.scratch import (
    materialize,
    materialize_and_check_any,
    materialize_and_cleanup,
)

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) with larger steps: each task contracts the
    components within its partition, and the contracted nodes form a smaller graph for the next iteration. The
    iteration count is logarithmic even on long chains. Edges are range-partitioned, which colocates a node's
    edges unless there are too many for one task. The choice of representative is arbitrary.
    """
    return materialize_and_cleanup(
        lambda: _contract_graph(edges.toDF("node", "other"), edges_in_memory)
    )


def _contract_graph(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    label_mappings = []
    for seed in itertools.count():
        parents = (
            _contract_within_partitions(edges, seed, edges_in_memory)
            .groupBy("node")
            .agg(
                F.min_by(
                    "root", F.struct(F.xxhash64("root", F.lit(seed)), "root")
                ).alias("component"),
                (F.min("root") != F.max("root")).alias("shared"),
            )
        )
        parents, has_shared_nodes = materialize_and_check_any(parents, F.col("shared"))
        label_mappings.append(parents.drop("shared"))
        if not has_shared_nodes:
            break
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "node", label_mappings[-1]),
            "other",
            label_mappings[-1],
        ).filter("node != other")
        canonical_edges = contracted_edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(canonical_edges.distinct())
    return functools.reduce(
        lambda acc, labels: _relabel_nodes(labels, "component", acc),
        reversed(label_mappings),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``depth`` from each ``source`` to every other reachable ``target``.

    ``edges`` is a two-column directed edge list. Each iteration extends the paths of the current maximum length by
    all known paths. This doubles the maximum length and builds each path of a chain only once.
    """
    direct_paths = (
        edges.toDF("source", "target")
        .filter("source != target")
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    paths, has_frontier = materialize_and_check_any(direct_paths)
    max_depth = 1
    while has_frontier:
        frontier = paths.filter(F.col("depth") == max_depth).selectExpr(
            "source", "target AS via"
        )
        new_paths = (
            join_many_to_many(frontier, paths.toDF("via", "target", "depth"), ["via"])
            .filter("source != target")
            .groupBy("source", "target")
            .agg((F.min("depth") + max_depth).alias("depth"))
            .join(paths, ["source", "target"], "left_anti")
        )
        max_depth *= 2
        new_paths, has_frontier = materialize_and_check_any(
            new_paths, F.col("depth") == max_depth
        )
        paths = paths.unionByName(new_paths)
    return paths


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    joined = join_many_to_one_salted(
        df, labels.toDF(column, "_label"), [column], df.columns
    )
    return joined.withColumn(column, F.ifnull("_label", column)).select(df.columns)


def _contract_within_partitions(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Split each partition's edges into chunks and map every node to the ``root`` of its component in that chunk."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    partitioned = symmetric_edges.repartitionByRange(
        "node", "other"
    ).sortWithinPartitions("node", "other")
    ranked = partitioned.select(
        "*",
        *[
            F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
            for endpoint in edges.columns
        ],
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_in_memory:
                yield _find_roots(pa.Table.from_batches(chunk))
                chunk, n_edges = [], 0
        if chunk:
            yield _find_roots(pa.Table.from_batches(chunk))

    node_type = edges.schema["node"].dataType.simpleString()
    return ranked.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["node_rank"].to_numpy(), edges["other_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks, kind="stable")
    src, dst = np.argsort(rank_order)[codes].reshape(2, -1)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(union_find_roots(src, dst, len(nodes)))}
    )


def union_find_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map nodes 0 to ``n_nodes - 1`` to the lowest node in their component, using vectorized union-find."""
    root = np.arange(n_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
    return root
