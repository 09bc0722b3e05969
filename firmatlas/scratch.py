"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and has a known size, which lets Spark decide
whether it is small enough to broadcast before it shuffles the other side of a join.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# (file system, path) pairs for the folders created within the innermost ``materialize_and_cleanup`` call.
_tracked_scratch_folders: ContextVar[list] = ContextVar("made_on_the_way")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/firmatlas-{uuid.uuid4().hex}"
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _tracked_scratch_folders.get([]).append((file_system, hadoop_path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Eager shuffle file cleanup is enabled for the write. Shuffle files would otherwise fill the executors' disks
    until a later garbage collection.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        # If cleanup was already enabled, another thread may have set it and is responsible for restoring it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate scratch folders it created."""
    scratch_folders = []
    token = _tracked_scratch_folders.set(scratch_folders)
    try:
        df = build()
    finally:
        _tracked_scratch_folders.reset(token)
    materialized = materialize(df)
    for file_system, folder in scratch_folders:
        file_system.delete(folder, True)
    return materialized


def materialize_and_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute an aggregate over it in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def materialize_and_check_any(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, bool]:
    """Materialize the DataFrame and check in the same pass whether any row matches the condition."""
    return materialize_and_aggregate(
        df, F.count_if(F.lit(True) if condition is None else condition) > 0
    )
