"""Run a streaming query until it has processed all available data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName
from firmatlas.scratch import create_scratch_folder
from firmatlas.session import with_settings
from firmatlas.sinks.stored_table import IncrementalTable
from firmatlas.sources.tables import empty_table

# Keep state on the executors' disks rather than on the heap. Each batch writes only its changelog to the checkpoint
# folder, from which any executor can restore the state of a lost one.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_job_folder(spark: SparkSession, out: str | None, name: str) -> str:
    return f"{out or create_scratch_folder(spark)}/{name}"


def emit_earliest_per_key(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Emit each batch's first row per key in ascending ``order_by``, if it sorts before all previous rows of that key.

    The first row seen so far is kept as state per key, so a batch looks up only its own keys and reads no table. A row
    that ties with the stored one is dropped. Partial aggregation leaves one row per key and task, so even a hot key
    with a third of the rows causes no skew.
    """
    # current_timestamp() is constant within a batch, and a replayed batch gets the same value.
    timestamped = stream.select(
        *keys,
        F.struct(
            *order_by, F.current_timestamp().alias("came"), F.struct("*").alias("row")
        ),
    )
    earliest = (
        timestamped.toDF(*keys, "entry")
        .groupBy(*keys)
        .agg(F.min("entry").alias("first"))
    )
    return earliest.filter(F.col("first.came") == F.current_timestamp()).select(
        "first.row.*"
    )


def upsert_stream_to_table(
    updates: DataFrame,
    folder: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each new batch, upsert the result into the folder's table, and return the table.

    A batch has one row per key, which supersedes the stored row. Spark replays a batch if the job stopped before it
    was committed; the upsert is idempotent, so this is safe.
    """
    spark = updates.sparkSession

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        IncrementalTable(batch_df.sparkSession, f"{folder}/table").overwrite_keys(
            transform(batch_df), keys
        )

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .trigger(availableNow=True)
    )
    with with_settings(spark, _STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", f"{folder}/progress").start()
    query.awaitTermination()
    table = IncrementalTable(spark, f"{folder}/table")
    return (
        table.read()
        if table.exists()
        else transform(empty_table(spark, updates.schema))
    )
