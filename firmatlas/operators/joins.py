"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.operators.sketches import BloomFilter, HotKeys
from firmatlas.scratch import materialize, materialize_and_aggregate

PAIRS_PER_CELL = 50_000
ROWS_PER_GRID_CELL = 500
CELLS_PER_TASK = 100
SALTS_PER_TASK = 8


def join_many_to_one(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key.

    Spark broadcasts ``details`` if it is small enough, and otherwise splits skewed partitions across tasks.
    That skew handling applies only if both sides come directly from a shuffle and no later step relies on its
    partitioning, which is not the case when ``details`` was just grouped by the same key. Adding a hash of the
    key to the join keys, seeded differently for each ``details`` table, forces dedicated shuffles for the join.
    """
    key_hash = F.hash(F.lit(",".join(details.columns)), *keys)
    joined = rows.withColumn("_spread", key_hash).join(
        details.withColumn("_spread", key_hash), ["_spread", *keys], how
    )
    return joined.drop("_spread")


def join_to_one_balanced(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sketched: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, salting only the hot keys.

    Hot keys are detected with a sketch of the key columns. Their rows are salted by a hash of ``spread_by``, and their
    ``details`` rows are replicated per salt; all other rows are shuffled once, without replication. Inner and semi
    joins first apply a Bloom filter that drops nearly all unmatched rows before any shuffle. All of this is skipped
    if either side is small enough to broadcast, or if ``rows`` is a stream, which cannot be sketched.

    Building the sketch evaluates ``rows`` an extra time. If that requires a shuffle, pass as ``sketched`` a table that
    is cheaper to read and has a similar key distribution. It affects only the partitioning, never the result.
    """
    _require_same_key_types(rows, details, keys)
    if rows.isStreaming:
        return join_many_to_one(rows, details, keys, how)
    if has_small_inputs(rows) or _fits_broadcast(details):
        return rows.join(details, list(keys), how)
    if how in ("inner", "left_semi"):
        details, n_keys = materialize_and_aggregate(details, F.count("*"))
        if _fits_broadcast(details):
            return rows.join(details, list(keys), how)
        rows = BloomFilter.of(details, keys, n_keys).passed(rows)
    hot_keys = HotKeys.of(
        rows if sketched is None else sketched,
        keys,
        _get_shuffle_partitions(rows.sparkSession),
    )
    salted = rows.withColumn("_piece", F.pmod(F.hash(*spread_by), hot_keys.n_pieces()))
    replicated = details.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), hot_keys.n_pieces() - 1))
    )
    return join_many_to_one(salted, replicated, [*keys, "_piece"], how).drop("_piece")


def join_many_to_one_salted(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, salting every key.

    Spark detects skew by compressed size, so it misses hot keys whose rows are narrow and similar. Here each row
    gets a salt from its ``spread_by`` columns, and each ``details`` row is replicated once per salt that occurs
    with its key. This needs no threshold or list of hot keys, but reads ``rows`` twice. Salting is skipped if
    Spark estimates that ``details`` is small enough to broadcast.
    """
    if _fits_broadcast(details):
        return rows.join(details, list(keys), how)
    salted = _with_salt(rows, spread_by)
    salts_by_key = salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    replicated = details.join(salts_by_key, list(keys)).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, as a window would, but salted like ``join_many_to_one_salted``.

    Rows with a null key are dropped.
    """
    salted = _with_salt(rows, spread_by)
    groups = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *aggregates
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def salt_column(spark: SparkSession, *spread_by: str) -> Column:
    """Return a salt that distributes the rows of any single key across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(*spread_by), F.lit(SALTS_PER_TASK * _get_shuffle_partitions(spark))
    )


def semi_join_skewed(
    rows: DataFrame,
    filter_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Keep rows whose key is in ``filter_keys``. Handles skew on both sides and shuffles very few unmatched rows."""
    return join_to_one_balanced(
        rows, filter_keys.select(*keys).distinct(), keys, spread_by, "left_semi"
    )


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``filter_keys``, possibly with false positives, without shuffling ``rows``.

    Intended for steps that are followed by an exact join.
    """
    _require_same_key_types(rows, filter_keys, keys)
    filter_keys = filter_keys.select(*keys)
    if not _fits_broadcast(filter_keys):
        filter_keys, n_keys = materialize_and_aggregate(
            filter_keys.distinct(), F.count("*")
        )
        if not _fits_broadcast(filter_keys):
            return BloomFilter.of(filter_keys, keys, n_keys).passed(rows)
    return rows.join(filter_keys, list(keys), "left_semi")


def split_by_marked_keys(
    rows: DataFrame, marks: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by whether their key is in ``marks``, a materialized table with one row per key.

    The first result has only unmatched rows and is not shuffled. The second has all matched rows, joined to
    ``marks``, and possibly a few Bloom filter false positives.
    """
    _require_same_key_types(rows, marks, keys)
    if _fits_broadcast(marks):
        return rows.join(marks, list(keys), "left_anti"), rows.join(marks, list(keys))
    bloom_filter = BloomFilter.of(marks, keys, marks.count())
    return bloom_filter.rejected(rows), bloom_filter.passed(rows).join(
        marks, list(keys), "left"
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Check whether the summed source table sizes fit the broadcast threshold. Spark's own estimates multiply them."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return n_bytes <= _get_broadcast_threshold(rows.sparkSession)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize rows that a sketch or filter will read before a join. Small inputs are cheaper to recompute."""
    return rows if has_small_inputs(rows) else materialize(rows)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables where the output for one key may be far larger than its input.

    Spark measures skew by input bytes and would assign such a key to a single task. Here the key's row pairs are
    partitioned into a grid: each side is hashed into buckets and replicated once per bucket of the other side.
    Finding such keys takes an extra pass over both sides. The grid sizes are materialized as a table, so there can
    be any number of them, and the task count scales with the number of pairs. A key with many rows on one side is
    split even if it has few pairs.
    """
    skew_grids, n_pairs = materialize_and_aggregate(
        _plan_skew_grids(left, right, keys), F.sum("n_pairs")
    )
    n_tasks = max(
        _get_shuffle_partitions(left.sparkSession),
        int(n_pairs or 0) // (PAIRS_PER_CELL * CELLS_PER_TASK),
    )

    def partition_by_grid(rows: DataFrame, side: str, other: str) -> DataFrame:
        return (
            join_many_to_one_salted(
                rows, skew_grids.drop("n_pairs"), keys, rows.columns
            )
            .withColumn(
                side,
                F.pmod(
                    F.xxhash64(*rows.columns), F.expr(f"ifnull({side}_portions, 1)")
                ),
            )
            .withColumn(
                other, F.expr(f"explode(sequence(0, ifnull({other}_portions, 1) - 1))")
            )
            .drop("_left_portions", "_right_portions")
            .repartition(n_tasks, *keys, "_left", "_right")
        )

    pairs = partition_by_grid(left, "_left", "_right").join(
        partition_by_grid(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return pairs.drop("_left", "_right")


def assert_unique_keys(
    rows: DataFrame, keys: Sequence[str], entity_name: str
) -> DataFrame:
    """Return ``rows`` with a lazy check that fails any job reading them if a key is duplicated.

    After a step that grouped by the same key, the check needs no extra shuffle.
    """
    message = F.concat_ws(" ", F.lit(f"More than one {entity_name} for"), *keys)
    counted = rows.withColumn("_copies", F.count("*").over(Window.partitionBy(*keys)))
    return counted.filter(F.isnull(F.assert_true(F.col("_copies") == 1, message))).drop(
        "_copies"
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn("_salt", salt_column(rows.sparkSession, *spread_by))


def _require_same_key_types(
    one: DataFrame, other: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if the join key types differ. Equal values of different types would join, but hash differently."""
    left_types = dict(one.dtypes)
    right_types = dict(other.dtypes)
    if mismatched_keys := [
        key for key in keys if left_types.get(key) != right_types.get(key)
    ]:
        raise ValueError(
            f"Both sides of a join must have keys of the same types: {', '.join(mismatched_keys)}."
        )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _fits_broadcast(rows: DataFrame) -> bool:
    """Check the estimated size against the session's broadcast threshold, as Spark's join planner does."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(rows.sparkSession)
    )


def _plan_skew_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys with many pairs or rows, along with their ``n_pairs`` and the bucket count for each side."""
    tagged_keys = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("greatest(count_if(is_left), 1D) AS n_left"),
        F.expr("greatest(count_if(NOT is_left), 1D) AS n_right"),
    )
    n_cells_for_rows = f"least((n_left + n_right) / {ROWS_PER_GRID_CELL}, {SALTS_PER_TASK * _get_shuffle_partitions(left.sparkSession)})"
    n_cells = f"greatest(n_left * n_right / {PAIRS_PER_CELL}, {n_cells_for_rows})"
    skewed_keys = key_counts.withColumn("n_cells", F.expr(n_cells)).filter(
        "n_cells > 1"
    )
    # Square cells minimize replication.
    return skewed_keys.selectExpr(
        *keys,
        "n_left * n_right AS n_pairs",
        "ceil(least(n_cells, sqrt(n_cells * n_left / n_right))) AS _left_portions",
        "ceil(least(n_cells, sqrt(n_cells * n_right / n_left))) AS _right_portions",
    )
