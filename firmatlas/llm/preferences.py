"""Format chosen/rejected conversation pairs for preference training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The loss is computed on the text and ``closing`` of ``trained_role`` turns. Defaults to ChatML.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Build one training example per ``conv_id`` from the chosen and rejected turn tables.

    The longest common prefix of the two conversations, ``n_prompt_turns`` turns long, is rendered once as ``prompt``.
    The remaining turns form the ``chosen`` and ``rejected`` completions. ``chosen_mask`` and ``rejected_mask`` list
    each completion's loss spans as zero-based, end-exclusive code point offsets. An example is ``trainable`` if both
    masks are non-empty and no role or text contains the template's opening or closing delimiter. Delimiters are not
    escaped, so a turn containing one would be parsed as multiple turns.

    Null roles and texts are treated as empty strings, and null ids are grouped into one conversation. Turns are sorted
    by turn number, nulls last, with ties broken by role and text. The sides are aligned by position, not by turn
    number. Identical rows are deduplicated. If the sides are equal, both completions are empty; if one side is missing,
    its completion and the prompt are empty. Turns are never truncated, empty inputs produce no examples, and no other
    columns are read. Requires a single shuffle, by conversation.
    """

    def select_turns(df: DataFrame, side: str) -> DataFrame:
        filled_cols = [
            F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text)
        ]
        return df.select(conv_id, turn, *filled_cols, F.lit(side)).toDF(
            "conv_id", "turn", "role", "text", "side"
        )

    header = F.concat(F.lit(template.opening), "role", F.lit(template.after_role))
    turn_window = Window.partitionBy("conv_id", "side").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    on_both_sides = (
        F.count("*").over(Window.partitionBy("conv_id", "place", "role", "text")) == 2
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "side")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = (
        select_turns(chosen, SIDES[0])
        .unionByName(select_turns(rejected, SIDES[1]))
        .repartition("conv_id")
        .distinct()
        .withColumn("place", F.row_number().over(turn_window))
        .withColumn("on_both_sides", on_both_sides)
        .withColumn("in_prompt", F.bool_and("on_both_sides").over(cumulative_window))
        .withColumn(
            "rendered",
            F.concat(header, "text", F.lit(template.closing + template.separator)),
        )
        .withColumn(
            "ends_at",
            F.sum(F.expr("if(in_prompt, 0, length(rendered))")).over(cumulative_window),
        )
    )

    def concat_turns(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(
                F.collect_list(F.when(condition, F.struct("place", "rendered")))
            ).rendered,
            "",
        )

    loss_span = F.struct(
        (F.col("ends_at") - F.length("rendered") + F.length(header)).alias("start"),
        (F.col("ends_at") - len(template.separator)).alias("end"),
    )
    is_prompt = F.col("in_prompt") & (F.col("side") == SIDES[0])
    agg_exprs = [
        F.count_if(is_prompt).alias("n_prompt_turns"),
        concat_turns(is_prompt).alias("prompt"),
    ]
    for side in SIDES:
        is_completion = ~F.col("in_prompt") & (F.col("side") == side)
        spans = F.collect_list(
            F.when(is_completion & (F.col("role") == template.trained_role), loss_span)
        )
        agg_exprs += [
            concat_turns(is_completion).alias(side),
            F.sort_array(spans).alias(f"{side}_mask"),
        ]
    has_delimiter = F.lit(False)
    for delimiter in filter(None, (template.opening, template.closing)):
        has_delimiter |= F.col("role").contains(delimiter) | F.col("text").contains(
            delimiter
        )
    examples = turns.groupBy("conv_id").agg(
        *agg_exprs, F.bool_or(has_delimiter).alias("marked")
    )
    trainable = F.expr(
        "size(chosen_mask) > 0 AND size(rejected_mask) > 0 AND NOT marked"
    )
    return examples.withColumn("trainable", trainable).drop("marked")
