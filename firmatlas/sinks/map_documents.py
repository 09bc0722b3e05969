"""Read and write map documents: a ``features`` folder of JSON Lines files, plus ``schema.json`` and ``meta.json``.

A document may also have a ``viewer`` folder with the same features split into pages that a browser can load.
"""

import json
import logging
import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmatlas import files
from firmatlas.operators.columns import with_missing_as_empty
from firmatlas.operators.map_documents import bundle_into_documents
from firmatlas.sinks.tables import rebalance_for_write, replacing, save

log = logging.getLogger(__name__)

FEATURES_PER_PAGE = 5000
BYTES_PER_PAGE = 8_000_000
_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*c([0-9]+)\.json")


def utc_now() -> str:
    return f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"


def write_map_document(
    features: DataFrame,
    path: str,
    meta: dict,
    partition_by: Sequence[str] = (),
    for_viewer: bool = False,
) -> None:
    """Write the features, omitting null fields, and finally ``meta`` with a timestamp and the feature count.

    ``for_viewer`` also writes pages starting at ``viewer/map_1.json``. The first page exists even for an empty map.
    """
    spark = features.sparkSession
    with replacing(spark, path) as target:
        n_features = save(
            rebalance_for_write(features, partition_by),
            f"{target}/features",
            "json",
            partition_by,
        )
        files.write_text(spark, f"{target}/schema.json", features.schema.json())
        full_meta = {"generated_at": utc_now(), **meta, "count_output": n_features}
        if for_viewer and n_features:
            write_viewer_files(
                build_viewer_pages(read_map_features(spark, target), full_meta),
                f"{target}/viewer",
            )
        elif for_viewer:
            files.write_text(
                spark,
                f"{target}/viewer/map_1.json",
                _to_json({"meta": full_meta, "features": []}),
            )
        files.write_text(spark, f"{target}/meta.json", _to_json(full_meta))
    log.info("Wrote %d features to %s", n_features, path)


def build_viewer_pages(
    features: DataFrame,
    meta: dict,
    max_features: int = FEATURES_PER_PAGE,
    max_bytes: int = BYTES_PER_PAGE,
) -> DataFrame:
    """Split features into self-contained pages, by state if present. Each includes the string fields of ``meta``."""
    string_meta = {
        name: value for name, value in meta.items() if isinstance(value, str)
    }
    return bundle_into_documents(
        with_missing_as_empty(features, ["uf"]).fillna("", ["uf"]),
        "uf",
        max_features,
        max_bytes,
        string_meta,
    )


def write_viewer_files(pages: DataFrame, path: str) -> None:
    """Write each page from ``build_viewer_pages`` to its own file, numbered from ``map_1.json`` by state and page."""
    spark = pages.sparkSession
    with replacing(spark, path) as target:
        pages.orderBy("meta.uf", "meta.page").write.option("maxRecordsPerFile", 1).json(
            target, ignoreNullFields=True
        )
        parts = [
            _PART_FILE_PATTERN.fullmatch(name)
            for name, size in files.list_file_sizes(spark, target).items()
            if size
        ]
        sorted_parts = sorted(
            filter(None, parts), key=lambda part: tuple(map(int, part.groups()))
        )
        for number, part in enumerate(sorted_parts, start=1):
            files.rename(spark, f"{target}/{part[0]}", f"{target}/map_{number}.json")


def read_map_meta(spark: SparkSession, path: str) -> dict | None:
    """Read a document's metadata. It is written last, so ``None`` means the document is missing or incomplete."""
    meta_path = f"{path}/meta.json"
    return (
        json.loads(files.read_text(spark, meta_path))
        if files.exists(spark, meta_path)
        else None
    )


def read_map_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a document's features using its stored schema. Omitted fields are read as null."""
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/schema.json"))
    )
    return spark.read.json(f"{path}/features", schema, mode="FAILFAST").select(
        schema.names
    )


def _to_json(content: dict) -> str:
    return json.dumps(content, ensure_ascii=False, indent=2, default=str)
