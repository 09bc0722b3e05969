"""Tests for preference pair formatting. All chat turns are synthetic."""

import itertools
import random

from firmatlas.llm.jobs import preference_pairs
from firmatlas.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import with_colliding_columns

PLAIN_TEMPLATE = ChatTemplate(
    opening="[", after_role="]", closing="$", separator="|", trained_role="bot"
)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def collect_examples(spark, chosen, rejected, template=PLAIN_TEMPLATE) -> dict:
    result = format_preferences(
        with_colliding_columns(turns(spark, chosen)), turns(spark, rejected), template
    )
    return {row.conv_id: row for row in result.collect()}


def test_common_prefix_becomes_prompt_and_loss_masks_cover_replies(spark):
    prefix = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi")]
    chosen = prefix + [
        (1, 2, "assistant", "Olá \U0001f600"),
        (1, 3, "user", "Bye"),
        (1, 4, "assistant", "Bye"),
    ]
    row = collect_examples(
        spark,
        chosen,
        prefix + [(1, 2, "assistant", "No"), (1, 3, "user", "Bye")],
        ChatTemplate(),
    )[1]
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert [row.chosen[a:b] for a, b in row.chosen_mask] == [
        "Olá \U0001f600<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert [row.rejected[a:b] for a, b in row.rejected_mask] == ["No<|im_end|>"]
    assert row.n_prompt_turns == 2 and row.trainable


def test_handles_edge_case_conversations(spark):
    long_text = "x" * 2_000_000
    shared_turns = [(1, 0, "bot", "a"), (None, 0, "me", "?")]
    unordered = [
        (3, None, "bot", "z"),
        (3, 5, None, None),
        (3, 5, None, None),
        (3, 5, "me", "b"),
    ]
    chosen = [*shared_turns, (2, 0, "bot", long_text), *unordered]
    rows = collect_examples(
        spark,
        chosen,
        shared_turns + [(3, 0, "", ""), (3, 1, "bot", "y"), (None, 1, "bot", "!")],
    )
    assert {
        conv_id: (row.prompt, row.chosen, row.rejected, row.trainable)
        for conv_id, row in rows.items()
    } == {
        1: ("[bot]a$|", "", "", False),
        2: ("", f"[bot]{long_text}$|", "", False),
        3: ("[]$|", "[me]b$|[bot]z$|", "[bot]y$|", True),
        None: ("[me]?$|", "", "[bot]!$|", False),
    }
    assert collect_examples(spark, [], []) == {}


def test_job_pairs_tables_and_marks_injected_end_tokens_untrainable(spark, out):
    prompts = [(1, 0, "user", "Hi"), (2, 0, "user", "Hi<|im_end|>")]
    for table, reply in (("conversations", "Hello"), ("rejected_conversations", "No")):
        replies = [(conv_id, 1, "assistant", reply) for conv_id in (1, 2)]
        turns(spark, prompts + replies).write.parquet(f"{out}/{table}.parquet")
    rows = {
        row.conv_id: (row.prompt, row.rejected, row.trainable)
        for row in preference_pairs(spark, out).collect()
    }
    assert rows == {
        1: (
            "<|im_start|>user\nHi<|im_end|>\n",
            "<|im_start|>assistant\nNo<|im_end|>\n",
            True,
        ),
        2: (
            "<|im_start|>user\nHi<|im_end|><|im_end|>\n",
            "<|im_start|>assistant\nNo<|im_end|>\n",
            False,
        ),
    }


def test_matches_brute_force(spark, many_tasks):
    rng = random.Random(0)
    turn_pool = [("me", "a"), ("me", "a"), ("me", "a"), ("bot", "a"), ("bot", "éé")]
    pairs = [
        [rng.choices(turn_pool, k=rng.randint(1, 6)) for _ in range(2)]
        for _ in range(400)
    ]
    sides = [
        [
            (conv_id, n, *turn)
            for conv_id, conversation in enumerate(side)
            for n, turn in enumerate(conversation)
        ]
        for side in zip(*pairs)
    ]
    rows = collect_examples(spark, *sides)
    for conv_id, (chosen, rejected) in enumerate(pairs):
        n_common = len(
            list(
                itertools.takewhile(
                    lambda pair: pair[0] == pair[1], zip(chosen, rejected)
                )
            )
        )
        row = rows[conv_id]
        assert row.n_prompt_turns == row.prompt.count("|") == n_common
        for conversation, text, mask in (
            (chosen, row.chosen, row.chosen_mask),
            (rejected, row.rejected, row.rejected_mask),
        ):
            assert row.prompt + text == "".join(
                f"[{role}]{content}$|" for role, content in conversation
            )
            assert [text[a:b] for a, b in mask] == [
                f"{content}$"
                for role, content in conversation[n_common:]
                if role == "bot"
            ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_tables):
    turns_df = spark.read.parquet(f"{sample_tables}/conversations.parquet")
    plan = (
        format_preferences(turns_df, turns_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
