"""Helpers for capturing Spark's event log and reading task and stage metrics from it."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class SparkEventLog(list):
    def _task_metric(self, group: str, name: str) -> list[int]:
        return [
            event["Task Metrics"][group][name]
            for event in self
            if "Task Metrics" in event
        ]

    @property
    def largest_shuffle_read(self) -> int:
        return max(self._task_metric("Shuffle Read Metrics", "Total Records Read"))

    @property
    def rows_shuffled(self) -> int:
        return sum(
            self._task_metric("Shuffle Write Metrics", "Shuffle Records Written")
        )

    @property
    def rows_written(self) -> int:
        return sum(self._task_metric("Output Metrics", "Records Written"))

    @property
    def rows_read(self) -> int:
        return sum(self._task_metric("Input Metrics", "Records Read"))

    @property
    def bytes_shuffled(self) -> int:
        return sum(self._task_metric("Shuffle Write Metrics", "Shuffle Bytes Written"))

    @property
    def bytes_written(self) -> int:
        return sum(self._task_metric("Output Metrics", "Bytes Written"))

    @property
    def n_actions(self) -> int:
        return sum(event["Event"].endswith("SQLExecutionStart") for event in self)

    def n_stages_with(self, operator: str) -> int:
        stages = [
            event["Stage Info"]
            for event in self
            if event["Event"] == "SparkListenerStageCompleted"
        ]
        return sum(
            any(operator in rdd_info.get("Scope", "") for rdd_info in stage["RDD Info"])
            for stage in stages
        )


@contextmanager
def recording(spark: SparkSession, folder: Path) -> Iterator[SparkEventLog]:
    """Capture Spark events while the block runs. The yielded log is populated only after the block exits."""
    sc, events = spark._jsc.sc(), SparkEventLog()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", sc.applicationAttemptId(), spark._jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "log").read_bytes().splitlines()))
