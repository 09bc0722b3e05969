"""Directory and small-file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    # Using the fully qualified class name takes one JVM lookup instead of one per package level.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each directory entry, sorted by name; empty if the directory doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return dict(
        sorted((status.getPath().getName(), status.getLen()) for status in statuses)
    )


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, as expected by Spark readers and SQL."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)
