"""Column expressions for registry values. All of them run in the JVM, with no Python UDFs."""

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column

ColumnOrName = Column | str


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext when all arguments are strings or integers.

    Each node of an expression takes several Py4J calls, so building an address or a normalized name takes hundreds.
    The cached Column holds no data and is not bound to a DataFrame.
    """

    @functools.lru_cache(maxsize=256)
    def cached_build(spark_context: SparkContext, *args, **kwargs) -> Column:
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if all(isinstance(value, str | int) for value in (*args, *kwargs.values())):
            return cached_build(SparkContext._active_spark_context, *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper
