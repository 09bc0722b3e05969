"""Spark session setup for the CLI. Job results don't depend on these settings."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # ICU case mappings take several seconds to initialize in every JVM; Java's built-in ones have no startup cost.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Pipeline stages share a lot of generated code, more than fits in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Wide plans are slow to build if every expression records its call site and every step is pretty-printed.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` adds to or overrides them."""
    builder = SparkSession.builder.appName("firmatlas").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock prevents threads from restoring each other's values."""
    with _SETTINGS_LOCK:
        previous_values = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
