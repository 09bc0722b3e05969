"""Extract the publisher's ZIP archives on the executors."""

import logging
import re
import shutil
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.functions.dump_names import (
    infer_archive_category,
    parse_archive_index,
    canonical_file_name,
)
from firmatlas.scratch import materialize

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "archive string, status string, file_name string, n_bytes bigint"
_COPY_BUFFER_BYTES = 1 << 20

# Raised by truncated, corrupt or encrypted archives. I/O errors are excluded so that Spark retries the task.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ValueError,
    RuntimeError,
)


def unpack_archives(
    spark: SparkSession, folder: str, out: str, *, month: str
) -> DataFrame:
    """Unpack a month's archives into ``out`` as dump files with canonical names, one task per file.

    The category and file index are parsed from the archive name. The result reports each archive's ``status``:
    "unpacked", "present" (a non-empty file with that name already exists), "damaged" or "unknown". Any status
    other than "unpacked" is logged as a warning. Archives are never deleted.
    """
    if not re.fullmatch("[0-9]{6}", month):
        raise ValueError(f"The month must be written as yyyymm, not {month!r}.")
    archive_names = [
        name
        for name in files.list_file_sizes(spark, folder)
        if name.lower().endswith(".zip")
    ]
    if not archive_names:
        raise FileNotFoundError(f"There is no ZIP archive in {folder}.")
    files.make_directory(spark, out)
    # List existing files on the driver so that a retried task reports the same status as its first attempt would.
    existing_files = {
        name for name, size in files.list_file_sizes(spark, out).items() if size > 0
    }
    source_uri = files.qualified_uri(spark, folder)
    target_uri = files.qualified_uri(spark, out)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for job in batch.to_pylist():
                report = _unpack_one_file(
                    source_uri,
                    job["archives"],
                    target_uri,
                    job["file_name"],
                    existing_files,
                )
                yield pa.RecordBatch.from_pylist(list(report))

    category = infer_archive_category("archive")
    file_name = F.when(
        F.isnotnull(category),
        canonical_file_name(category, F.lit(month), parse_archive_index("archive")),
    )
    jobs = (
        spark.createDataFrame(pa.table({"archive": archive_names}))
        .groupBy(file_name.alias("file_name"))
        .agg(F.sort_array(F.collect_list("archive")).alias("archives"))
        .repartitionByRange(len(archive_names), "file_name")
    )
    results = materialize(jobs.mapInArrow(unpack_batches, _REPORT_SCHEMA))
    for row in results.filter("status != 'unpacked'").collect():
        log.warning("Passed over %s: %s", row.archive, row.status)
    return results


def resolve_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _unpack_one_file(
    source_uri: str,
    archives: list[str],
    target_uri: str,
    file_name: str | None,
    existing_files: set[str],
) -> Iterator[dict]:
    """Unpack the first valid archive for a target file, and yield a status record for every archive."""
    file_exists = file_name in existing_files
    for archive in archives:
        base_record = {
            "archive": archive,
            "status": "present" if file_exists else "unknown",
            "file_name": "",
            "n_bytes": 0,
        }
        if file_exists or file_name is None:
            yield base_record
            continue
        try:
            n_bytes = _extract_first_member(source_uri, archive, target_uri, file_name)
        except _CORRUPT_ARCHIVE_ERRORS:
            yield base_record | {"status": "damaged"}
        else:
            file_exists = True
            yield base_record | {
                "status": "unpacked",
                "file_name": file_name,
                "n_bytes": n_bytes,
            }


def _extract_first_member(
    source_uri: str, archive: str, target_uri: str, file_name: str
) -> int:
    """Stream the first non-empty member to a hidden temporary file, and rename it once its checksum is verified."""
    source_fs, source_path = resolve_task_file_system(source_uri)
    target_fs, target_path = resolve_task_file_system(target_uri)
    temp_path = f"{target_path}/.{uuid.uuid4().hex}.draft"
    with source_fs.open_input_file(
        f"{source_path}/{archive}"
    ) as archive_file, zipfile.ZipFile(archive_file) as zip_file:
        members = [member for member in zip_file.infolist() if not member.is_dir()]
        if not members:
            raise zipfile.BadZipFile("The archive holds no file.")
        first_member = min(
            members, key=lambda member: (member.file_size == 0, member.filename)
        )
        with zip_file.open(first_member) as input_stream:
            output_stream = target_fs.open_output_stream(temp_path, compression=None)
            try:
                with output_stream:
                    shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
            except Exception:
                target_fs.delete_file(temp_path)
                raise
    target_fs.move(temp_path, f"{target_path}/{file_name}")
    return target_fs.get_file_info(f"{target_path}/{file_name}").size
