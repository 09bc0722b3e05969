"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from firmatlas.llm.jobs import conversation_trie
from firmatlas.llm.prefix_trie import PrefixTrie
from tests.llm.support import with_colliding_columns
from tests.support import rows_of

COUNT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
)


def reference_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return each node's ``COUNT_COLUMNS`` values and the IDs of the conversations that end at it."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_bytes = defaultdict(int)
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[node], node[:-1]
        n_leaves[node] = n_leaves[node] or 1
        if node:
            saved_bytes[node] += (len(ids) - 1) * len(node[-1][1].encode())
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved_bytes[parent] += saved_bytes[node]
        ending_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        ]
        parent_conv_id = ids_by_prefix[parent][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_conv_id,
                len(ids),
                n_children[node],
                n_leaves[node],
                saved_bytes[node],
                ending_ids,
            )
        )
    return sorted(rows)


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(3)


def make_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, turn_idx, *turn)
        for conv_id, turns in conversations.items()
        for turn_idx, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("block_turns", [512, 4])
def test_matches_brute_force_on_branching_conversations(spark, block_turns):
    rng, conversations = random.Random(1), {-5: []}
    turn_pool = [
        ("user", "hi"),
        ("use", "rhi"),
        ("assistant", "hi"),
        ("user", "olá 😀"),
        ("", ""),
    ]
    for conv_id in rng.sample(range(10_000), 300):
        base_turns = rng.choice(list(conversations.values()))
        prefix = base_turns[
            : rng.choice([len(base_turns), rng.randint(0, len(base_turns))])
        ]
        conversations[conv_id] = (
            prefix + rng.choices(turn_pool, k=rng.choice([0, 1, 2, 5, 17]))
        )[:32]
    assert max(map(len, conversations.values())) == 32
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = PrefixTrie.of(
        table(spark, make_turn_rows(conversations)),
        conv_ids_df,
        block_turns=block_turns,
    )
    ending_ids = defaultdict(list)
    for conv_id, node in rows_of(trie.ends):
        ending_ids[node].append(conv_id)
    nodes = rows_of(trie.nodes, *COUNT_COLUMNS, "n_ending", "node")
    assert [
        (*counts, ending_ids[node]) for *counts, _, node in nodes
    ] == reference_trie_nodes(conversations)
    assert all(n_ending == len(ending_ids[node]) for *_, n_ending, node in nodes)


@pytest.mark.parametrize("block_turns", [512, 2])
def test_handles_nulls_ties_duplicates_long_texts_and_colliding_columns(
    spark, block_turns
):
    long_text = "é" * 1_000_000
    rows = [
        (1, 5, "b", "x"),
        (1, 5, "a", long_text + "z"),
        (1, 5, "a", long_text + "y"),
        (1, None, None, None),
        (1, 5, "b", "x"),
    ]
    sorted_turns = [
        ("", ""),
        ("a", long_text + "y"),
        ("a", long_text + "z"),
        ("b", "x"),
        ("b", "x"),
    ]
    rows += [*make_turn_rows({2: sorted_turns[:4]}), (None, 0, "a", "no id")]
    turns_df = with_colliding_columns(table(spark, rows)).selectExpr(
        "*", "1 AS symbol", "2 AS depth"
    )
    trie = PrefixTrie.of(turns_df, block_turns=block_turns)
    assert rows_of(trie.nodes, *COUNT_COLUMNS) == [
        row[:-1] for row in reference_trie_nodes({1: sorted_turns, 2: sorted_turns[:4]})
    ]


def test_empty_input_has_no_nodes(spark):
    trie = PrefixTrie.of(table(spark, []))
    assert trie.nodes.collect() == trie.ends.collect() == []


def test_common_prefix_does_not_cause_skew(spark, many_tasks, set_conf, event_log):
    set_conf({"spark.sql.shuffle.partitions": "24"})
    turns_df = spark.range(0, 12_000, 1, 4).selectExpr(
        "id DIV 2 AS conv_id",
        "id % 2 AS turn",
        "'user' AS role",
        "if(id % 2 = 0, 'hello', string(id)) AS text",
    )
    with event_log() as events:
        top_nodes = rows_of(PrefixTrie.of(turns_df).nodes, *COUNT_COLUMNS)[:2]
    assert top_nodes == [
        (0, 0, None, 6000, 1, 6000, 5 * 5999),
        (0, 1, 0, 6000, 6000, 6000, 5 * 5999),
    ]
    assert events.largest_shuffle_read < 6000 / 4


def test_very_long_conversation_does_not_cause_skew(
    spark, many_tasks, set_conf, event_log
):
    set_conf({"spark.sql.shuffle.partitions": "24"})
    turns_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' AS role", "'again' AS text"
    )
    with event_log() as events:
        nodes = rows_of(
            PrefixTrie.of(turns_df).nodes, "depth", "n_children", "n_leaves"
        )
    assert nodes == [(depth, int(depth < 20_000), 1) for depth in range(20_001)]
    assert events.largest_shuffle_read < 20_000 / 3


def test_sample_conversations_round_trip_through_trie(spark, sample_tables):
    conversations = defaultdict(list)
    for turn in (
        pq.read_table(f"{sample_tables}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        conversations[turn["conv_id"]].append((turn["role"], turn["text"]))
    nodes = {
        row["node"]: row
        for row in conversation_trie(spark, sample_tables).toArrow().to_pylist()
    }

    def reconstruct_turns(row: dict) -> list[tuple[str, str]]:
        return (
            [*reconstruct_turns(nodes[row["parent"]]), (row["role"], row["text"])]
            if row["depth"]
            else []
        )

    reconstructed = [
        reconstruct_turns(row) for row in nodes.values() for _ in range(row["n_ending"])
    ]
    assert sorted(reconstructed) == sorted(conversations.values())
