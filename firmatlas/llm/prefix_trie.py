"""Build a prefix trie over conversation turns and compute the bytes saved by deduplicating shared prefixes.

The trie is built by van Emde Boas recursion. Each turn sequence is split at half the trie height, and the prefix above
the split is assigned a node id. The upper halves form the upper trie, and the lower halves form a forest rooted at
those ids. Both have half the height and share one DataFrame, so they are split recursively together until every
segment is a single edge. Each lower forest's totals are then propagated to the upper half it is attached to.

Node ids are 128-bit digests, so equal prefixes get equal ids without being co-located. The recursion therefore takes a
logarithmic number of steps and needs no shuffle. Edges are partially aggregated within each task before being merged,
so a system prompt shared by a third of all conversations does not cause skew.

A single conversation holding a third of all turns does not cause skew either. It is sorted across all tasks and grouped
into blocks. The upper recursion levels treat each block as one symbol, and each block is then processed as a separate
segment.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.llm.batches import to_utf8_bytes
from firmatlas.operators.joins import join_many_to_one_salted, semi_join_skewed
from firmatlas.operators.ranking import top_n_per_key, keep_first_per_key
from firmatlas.scratch import materialize, materialize_and_aggregate

_NODE_ID_BYTES = 16
# A turn's symbol is the digest of its role and text, followed by the text's length.
_SYMBOL_BYTES = _NODE_ID_BYTES + 4
_ROOT_ID_SQL = f"X'{'00' * _NODE_ID_BYTES}'"
_TOTAL_COLUMNS = ["n_leaves", "saved_bytes"]
_SEGMENT_COLUMNS = ["tops", "depth", "symbols", "stem"]


@dataclass(frozen=True)
class PrefixTrie:
    """Trie in which each node is a distinct prefix of turns, shared by the conversations that start with it.

    ``nodes`` has one row per node, including the root at ``depth`` 0, which has no text:

    * ``node`` and ``parent`` are node ids, and ``symbol`` identifies the node's last turn.
    * ``conv_id`` is the minimum id of the node's conversations, and ``parent_conv_id`` is the same for its parent.
    * ``n_convs`` counts its conversations, ``n_ending`` those that end at the node, and ``n_children`` its children.
    * ``n_leaves`` counts the leaves of its subtree, which includes the node itself. ``saved_bytes`` is the sum over
      that subtree of each node's UTF-8 text size times ``n_convs - 1``.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        conv_id: str = "conv_id",
        turn: str = "turn",
        role: str = "role",
        text: str = "text",
        block_turns: int = 512,
    ) -> "PrefixTrie":
        """Build the trie from a table with one row per turn. ``conversations`` may add ids that have no turns.

        Turns are sorted by ``turn``, nulls first, with ties broken by role and then text. Duplicate rows count as
        separate turns. Null roles and texts are treated as empty strings, and rows with a null id are dropped. Texts
        are hashed in full, and are shuffled only for conversations that have ties or at least ``block_turns`` turns.
        No row holds more than ``block_turns`` turns. Other columns are ignored. If there are no conversations, the
        trie has no nodes, not even a root.
        """
        if block_turns < 2 or block_turns.bit_count() > 1:
            raise ValueError("block_turns must be a power of two, and at least 2.")
        hashed_turns = _with_symbols(turns, conv_id, turn, role, text)
        all_rows = (
            hashed_turns
            if conversations is None
            else hashed_turns.unionByName(
                _select_with_conv_id(conversations, conv_id).distinct(), True
            )
        )
        sequences, max_length = _build_symbol_sequences(all_rows, block_turns)
        height = min(1 << max_length.bit_length(), block_turns)
        segments = _to_root_segments(
            sequences.filter(f"n_turns BETWEEN 1 AND {block_turns - 1}")
        )
        blocks = None
        if max_length == block_turns:
            long_conv_ids = materialize(
                sequences.filter(F.col("n_turns") == block_turns).select("conv_id")
            )
            blocks = _Blocks.of(
                semi_join_skewed(
                    hashed_turns, long_conv_ids, ["conv_id"], ["turn", "symbol"]
                ),
                block_turns,
            )
            segments = segments.unionByName(blocks.pieces.select(segments.columns))
        root_visits = sequences.selectExpr(
            "conv_id", "n_turns", f"{_ROOT_ID_SQL} AS node", "0L AS depth"
        )
        visits = _explode_edges(segments, height).unionByName(
            root_visits, allowMissingColumns=True
        )
        nodes = materialize(_aggregate_nodes(visits))
        output_nodes = _build_node_output(
            nodes, _aggregate_descendants(nodes, height, blocks)
        )
        return cls(
            output_nodes,
            visits.filter("depth = n_turns").select("conv_id", "node"),
            hashed_turns,
        )

    def with_texts(self) -> DataFrame:
        """Return ``nodes`` with each last turn's ``role`` and ``text``: all conversations, prefixes deduplicated."""
        distinct_turns = keep_first_per_key(self.turns, ["symbol"], ["conv_id"])
        texts = distinct_turns.selectExpr(
            "symbol", "string(role) AS role", "string(body) AS text"
        )
        joined = join_many_to_one_salted(
            materialize(self.nodes), texts, ["symbol"], ["node"]
        )
        return joined.select(*self.nodes.columns, "role", "text")


@dataclass(frozen=True)
class _Blocks:
    """Long conversations split into blocks of ``size`` turns.

    ``pieces`` has one segment per block, with the ``symbol`` that represents it in the upper recursion levels.
    ``height`` is an exclusive upper bound on the height of the trie of those symbols.
    """

    pieces: DataFrame
    size: int
    height: int

    @classmethod
    def of(cls, turns: DataFrame, size: int) -> "_Blocks":
        grouped = _with_turn_positions(turns).groupBy(
            "conv_id", "n_turns", F.expr(f"place DIV {size} AS block")
        )
        blocks = grouped.agg(
            F.expr(f"{_concat_symbols_sql(_collect_sorted_sql('place'))} AS symbols")
        )
        # No text has this length, so block symbols cannot collide with turn symbols.
        hashed_blocks = blocks.withColumn(
            "symbol", F.expr(f"concat({_node_id_sql('symbols')}, X'FFFFFFFF')")
        )
        hashed_blocks, n_blocks = materialize_and_aggregate(
            hashed_blocks, F.max("block") + 1
        )
        height = 1 << n_blocks.bit_length()
        block_sequences = hashed_blocks.groupBy("conv_id").agg(
            F.expr(f"{_concat_symbols_sql(_collect_sorted_sql('block'))} AS symbols")
        )
        block_edges = _explode_edges(
            _to_root_segments(block_sequences), height
        ).selectExpr("conv_id", "depth - 1 AS block", "tops", "stem")
        segments = hashed_blocks.join(block_edges, ["conv_id", "block"]).withColumn(
            "depth", F.col("block") * size
        )
        return cls(materialize(segments), size, height)

    def inner_paths(self, roots: DataFrame) -> DataFrame:
        """Return one segment per block in the stems of ``roots``, without its last turn and with the summed totals."""
        edges = _explode_edges(
            _build_stem_segments(
                roots.filter(F.col("depth") % self.size == 0), n_left_out=0
            ),
            self.height,
        )
        parent_col = F.expr("slice(tops, -1, 1) AS tops")
        totals = edges.groupBy(parent_col, F.col("symbols").alias("symbol")).agg(
            *_sum_totals()
        )
        distinct_blocks = keep_first_per_key(
            self.pieces.select(parent_col, "symbol", "symbols", "conv_id"),
            ["tops", "symbol"],
            ["conv_id"],
        )
        inner_symbols_sql = (
            f"substr(symbols, 1, {(self.size - 1) * _SYMBOL_BYTES}) AS symbols"
        )
        joined = totals.join(distinct_blocks, ["tops", "symbol"])
        return materialize(
            joined.selectExpr(
                *_TOTAL_COLUMNS,
                "tops",
                "0L AS depth",
                inner_symbols_sql,
                "binary(NULL) AS stem",
            )
        )


def _select_with_conv_id(df: DataFrame, conv_id: str, *extra_cols) -> DataFrame:
    return df.select(F.col(conv_id).cast("long").alias("conv_id"), *extra_cols).filter(
        "conv_id IS NOT NULL"
    )


def _with_symbols(
    turns: DataFrame, conv_id: str, turn: str, role: str, text: str
) -> DataFrame:
    df = _select_with_conv_id(
        turns,
        conv_id,
        F.col(turn).alias("turn"),
        to_utf8_bytes(role).alias("role"),
        to_utf8_bytes(text).alias("body"),
    )
    digest_sql = _node_id_sql("concat(binary(length(role) || ':'), role, body)")
    return df.withColumn(
        "symbol",
        F.expr(f"concat({digest_sql}, unhex(lpad(hex(length(body)), 8, '0')))"),
    )


def _node_id_sql(content_sql: str) -> str:
    return f"unhex(left(sha2({content_sql}, 256), {2 * _NODE_ID_BYTES}))"


def _collect_sorted_sql(order_by: str) -> str:
    return f"sort_array(collect_list(struct({order_by}, symbol)) FILTER (WHERE symbol IS NOT NULL))"


def _concat_symbols_sql(turns_sql: str) -> str:
    return f"unhex(array_join(transform({turns_sql}, entry -> hex(entry.symbol)), ''))"


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def _build_symbol_sequences(df: DataFrame, max_turns: int) -> tuple[DataFrame, int]:
    """Return each conversation's ``symbols`` and ``n_turns`` (capped at ``max_turns``), and the largest ``n_turns``."""

    def collect_sequences(turns: DataFrame, order_by: str) -> DataFrame:
        return (
            turns.groupBy("conv_id")
            .agg(F.expr(f"{_collect_sorted_sql(order_by)} AS turns"))
            .selectExpr(
                "conv_id",
                "size(turns) AS n_turns",
                f"{_concat_symbols_sql('turns')} AS symbols",
                f"size(array_distinct(turns.turn)) < size(turns) AND size(turns) < {max_turns} AS tied",
            )
        )

    capped_turns = top_n_per_key(
        df, ["conv_id"], [F.asc_nulls_last("symbol")], max_turns
    )
    stats_expr = F.expr("struct(ifnull(max(n_turns), 0), count_if(tied))")
    sequences, (max_length, n_tied) = materialize_and_aggregate(
        collect_sequences(capped_turns, "turn"), stats_expr
    )
    if n_tied:
        tied_conv_turns = semi_join_skewed(
            df, sequences.filter("tied"), ["conv_id"], ["turn", "symbol"]
        )
        sequences = sequences.filter("NOT tied").unionByName(
            materialize(collect_sequences(tied_conv_turns, "turn, role, body"))
        )
    return sequences.drop("tied"), max_length


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's index (``place``) and its conversation's ``n_turns``. Sorted partitions exchange only counts."""
    sorted_turns = turns.orderBy("conv_id", "turn", "role", "body")
    id_exprs = "spark_partition_id() AS part", "monotonically_increasing_id() AS number"
    numbered = materialize(sorted_turns.selectExpr("conv_id", "symbol", *id_exprs))
    partition_stats = numbered.groupBy("conv_id", "part").agg(
        F.count("*").alias("n"), F.max("number").alias("last")
    )
    conv_window = Window.partitionBy("conv_id")
    offset_cols = {
        "n_turns": F.sum("n").over(conv_window),
        "shift": F.sum("n").over(conv_window.orderBy("part")) - 1 - F.col("last"),
    }
    return numbered.join(
        partition_stats.withColumns(offset_cols), ["conv_id", "part"]
    ).withColumn("place", F.expr("number + shift"))


def _to_root_segments(sequences: DataFrame) -> DataFrame:
    return sequences.selectExpr(
        "*", f"array({_ROOT_ID_SQL}) AS tops", "0L AS depth", "binary(NULL) AS stem"
    )


def _build_stem_segments(nodes: DataFrame, n_left_out: int) -> DataFrame:
    """Convert each node's stem to a segment carrying the node's totals, dropping the last ``n_left_out`` symbols."""
    return nodes.selectExpr(
        *_TOTAL_COLUMNS,
        f"array(substr(stem, 1, {_NODE_ID_BYTES})) AS tops",
        "0L AS depth",
        f"substr(stem, {_NODE_ID_BYTES + 1}, length(stem) - {_NODE_ID_BYTES + n_left_out * _SYMBOL_BYTES}) AS symbols",
        "binary(NULL) AS stem",
    )


def _explode_edges(segments: DataFrame, height: int) -> DataFrame:
    """Explode segments into one row per turn, with the edge's target ``node`` and that node's ``depth``.

    A segment is a path of 1 to ``height`` ``symbols`` starting from the last node in ``tops``, at ``depth``. The other
    entries in ``tops`` are the roots of its enclosing forests. A full-height segment ends at a split point, and its
    ``stem`` is the hash input for that node's id: the start node and symbols of the upper half above the split. All
    other columns are copied to both halves.
    """
    if height == 1:
        return segments.withColumns(
            {"node": F.expr(_node_id_sql("stem")), "depth": F.col("depth") + 1}
        )
    half_height = height // 2
    half_bytes = half_height * _SYMBOL_BYTES
    prefix_sql = f"substr(symbols, 1, {half_bytes})"
    suffix_sql = f"substr(symbols, {half_bytes + 1})"
    upper_sql = f"struct(tops, depth, {prefix_sql} AS symbols, cut AS stem)"
    lower_sql = f"struct(array_append(tops, {_node_id_sql('cut')}) AS tops, depth + {half_height} AS depth, {suffix_sql} AS symbols, stem)"
    halves = segments.withColumn(
        "cut",
        F.expr(
            f"if(length(symbols) >= {half_bytes}, concat(element_at(tops, -1), {prefix_sql}), NULL)"
        ),
    ).selectExpr(
        *(name for name in segments.columns if name not in _SEGMENT_COLUMNS),
        f"inline_outer(if(length(symbols) > {half_bytes}, array({upper_sql}, {lower_sql}), array({upper_sql})))",
    )
    return _explode_edges(halves, half_height)


def _aggregate_nodes(visits: DataFrame) -> DataFrame:
    """Aggregate visits to one row per node, with the node's own contribution to the totals."""
    nodes = visits.groupBy("node", *_SEGMENT_COLUMNS).agg(
        F.expr("min(conv_id) AS conv_id"),
        F.expr("count(*) AS n_convs"),
        F.expr("count_if(depth = n_turns) AS n_ending"),
    )
    n_bytes_sql = (
        f"ifnull(bigint(conv(hex(substr(symbols, {_NODE_ID_BYTES + 1})), 16, 10)), 0)"
    )
    return nodes.selectExpr(
        "*",
        "bigint(n_ending = n_convs) AS n_leaves",
        f"(n_convs - 1) * {n_bytes_sql} AS saved_bytes",
    )


def _aggregate_descendants(
    nodes: DataFrame, height: int, blocks: _Blocks | None
) -> DataFrame:
    """Compute the child count and descendant totals of each internal node.

    Exactly one split separates a node from any given ancestor. Adding each forest's totals to its root and to the other
    nodes on that root's stem therefore counts every descendant once. The same recursion finds those stem nodes.
    """
    forest_members = nodes.selectExpr(
        "explode(tops) AS node", "element_at(tops, -1) AS parent", *_TOTAL_COLUMNS
    )
    forest_totals = materialize(
        forest_members.groupBy("node").agg(
            F.expr("count_if(node = parent) AS n_children"), *_sum_totals()
        )
    )
    split_nodes = nodes.filter(
        F.length("stem") > _NODE_ID_BYTES + (0 if blocks else _SYMBOL_BYTES)
    )
    roots = split_nodes.select("node", "depth", "stem").join(forest_totals, "node")
    paths = _build_stem_segments(roots, n_left_out=1).filter("length(symbols) > 0")
    if blocks:
        paths = paths.unionByName(blocks.inner_paths(roots))
        height = max(height, blocks.height)
    partial_totals = forest_totals.unionByName(
        _explode_edges(paths, height).select("node", *_TOTAL_COLUMNS),
        allowMissingColumns=True,
    )
    return partial_totals.groupBy("node").agg(
        F.sum("n_children").alias("n_children"), F.struct(*_sum_totals()).alias("below")
    )


def _build_node_output(nodes: DataFrame, descendant_totals: DataFrame) -> DataFrame:
    children = nodes.withColumn("parent", F.element_at("tops", -1)).drop("tops", "stem")
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    joined = join_many_to_one_salted(children, parents, ["parent"], ["node"])
    return joined.join(descendant_totals, "node", "left").selectExpr(
        "node",
        "parent",
        "symbols AS symbol",
        "conv_id",
        "bigint(depth) AS depth",
        "parent_conv_id",
        "n_convs",
        "n_ending",
        "ifnull(n_children, 0) AS n_children",
        *(f"{name} + ifnull(below.{name}, 0) AS {name}" for name in _TOTAL_COLUMNS),
    )
