"""Exact similarity join on names, using the Jaccard similarity of their trigram sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName
from firmatlas.operators.joins import join_many_to_many, join_many_to_one_salted
from firmatlas.scratch import materialize

# Floating-point tolerance, so that rounding never makes a filter stricter than the threshold.
_EPSILON = 1e-9


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct three-character substrings of ``text``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def find_similar_names(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return distinct ``left_name``/``right_name`` pairs with equal ``block_keys`` and ``similarity >= threshold``.

    Both inputs must have a normalized ``name`` column. Candidate pairs come from prefix filtering (Bayardo, Ma and
    Srikant, 2007): with trigrams sorted by ascending frequency, two names can only reach the threshold if they share
    one of their rarest trigrams. Only those are used as join keys, so common words do not generate candidates. Cheap
    upper bounds on the overlap, from a positional filter (Xiao et al., 2008) and a 64-bit fingerprint, prune most
    candidates before the set intersection is computed.
    """
    left, right = (df.select(*block_keys, "name").distinct() for df in (left, right))
    # A trigram's ID packs its frequency in the left names above its three bytes, so rare trigrams sort first.
    vocabulary = materialize(
        left.select(F.explode(trigrams("name")).alias("trigram"))
        .groupBy("trigram")
        .agg(
            F.expr(
                "shiftleft(count(*), 24) + bigint(conv(hex(trigram), 16, 10)) AS number"
            )
        )
    )
    left_prefixes = _explode_prefix_trigrams(
        left, "left", block_keys, vocabulary, threshold
    )
    right_prefixes = _explode_prefix_trigrams(
        right, "right", block_keys, vocabulary, threshold
    )
    total_size = F.expr("left_size + right_size")
    min_overlap = total_size * (threshold / (1 + threshold)) - _EPSILON
    position_bound = F.expr(
        "least(size(left_numbers) - left_place, size(right_numbers) - right_place)"
    )
    fingerprint_bound = F.expr(
        "(size(left_numbers) + size(right_numbers) - bit_count(left_bits ^ right_bits)) / 2"
    )
    overlap = F.size(F.array_intersect("left_numbers", "right_numbers"))
    return (
        join_many_to_many(left_prefixes, right_prefixes, [*block_keys, "number"])
        .filter(
            F.when(
                (fingerprint_bound >= min_overlap) & (position_bound >= min_overlap),
                overlap >= min_overlap,
            )
        )
        .select(
            *block_keys,
            "left_name",
            "right_name",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
        .distinct()
    )


def _explode_prefix_trigrams(
    names: DataFrame,
    side: str,
    block_keys: Sequence[str],
    vocabulary: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return one row per name and prefix trigram. Any similar name shares at least one of these trigrams.

    Out-of-vocabulary trigrams cannot match, so they are dropped, but they still count towards the name's ``size``.
    """
    name_trigrams = names.withColumn("trigrams", trigrams("name")).select(
        *block_keys,
        "name",
        F.size("trigrams").alias("size"),
        F.explode_outer("trigrams").alias("trigram"),
    )
    signatures = materialize(
        join_many_to_one_salted(
            name_trigrams, vocabulary, ["trigram"], [*block_keys, "name"], "inner"
        )
        .groupBy("name", *block_keys, "size")
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(number), 64))) AS bits"),
        )
    )
    max_unmatched = F.size("numbers") - F.ceil(
        F.col("size") * threshold - _EPSILON
    ).cast("int")
    prefix = F.slice("numbers", 1, F.greatest(max_unmatched + 1, F.lit(0)))
    side_columns = [
        F.col(name).alias(f"{side}_{name}")
        for name in ("name", "size", "numbers", "bits")
    ]
    return signatures.select(
        *block_keys,
        *side_columns,
        F.posexplode(prefix).alias(f"{side}_place", "number"),
    )
