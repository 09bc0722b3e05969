"""A naive Bayes classifier over tokens, with the model stored as a table of weights.

Training is a single count aggregation per token, so it reads the data once and produces identical weights
regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.joins import join_to_one_balanced

# Bias token added to every row; its weight is the prior log-odds of the label.
BASE_RATE_TOKEN = ""


def fit_weights(examples: DataFrame, smoothing: float) -> DataFrame:
    """Fit each token's log-odds weight from rows with distinct ``tokens`` and a 0/1 ``label``.

    Each token gets ``smoothing`` pseudo-observations at the base rate, which shrinks rare tokens' weights toward zero.
    """
    base_rate = examples.agg(
        F.expr("(count_if(label = 1) + 1) / (count(*) + 2)")
    ).scalar()
    counts = (
        _explode_tokens(examples, ["label"])
        .groupBy("token")
        .agg(F.count("*").alias("n"), F.sum("label").alias("positives"))
        .withColumn("overall", base_rate)
    )
    smoothed_rate = (F.col("positives") + F.col("overall") * smoothing) / (
        F.col("n") + smoothing
    )
    prior_log_odds = _log_odds(F.col("overall"))
    weight = F.when(F.col("token") == BASE_RATE_TOKEN, prior_log_odds).otherwise(
        _log_odds(smoothed_rate) - prior_log_odds
    )
    # Cast to decimal so that sums don't depend on row order.
    return counts.select(
        "token", "n", "positives", weight.cast("decimal(12,8)").alias("weight")
    )


def score_rows(df: DataFrame, weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the probability of label 1 as ``score``, grouped by ``keys``. Unseen tokens have zero weight."""
    weighted_tokens = join_to_one_balanced(
        _explode_tokens(df, keys), weights.select("token", "weight"), ["token"], keys
    )
    log_odds = F.ifnull(F.sum("weight").cast("double"), F.lit(0.0))
    return weighted_tokens.groupBy(*keys).agg(
        (1 / (1 + F.exp(-log_odds))).alias("score")
    )


def _explode_tokens(df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    return df.select(
        *passthrough_columns,
        F.explode(F.array_append("tokens", BASE_RATE_TOKEN)).alias("token")
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
