"""A Parquet table that is updated incrementally through atomic commits."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmatlas import files
from firmatlas.functions import ColumnOrName
from firmatlas.operators.columns import union_all
from firmatlas.operators.ranking import keep_first_per_key

COMPACT_ABOVE = 8


class IncrementalTable:
    """A single-writer table for state that persists across runs, such as the geocache, merged registries and queues.

    Each commit writes only its own rows to a new folder, followed by a small, versioned manifest listing the table's
    folders. Readers use the latest manifest, so an interrupted job leaves the previous version intact. A row
    supersedes rows with the same key in earlier folders. Above ``COMPACT_ABOVE`` folders, the newest ones of similar
    size are compacted, which keeps the folder count logarithmic. Nothing is deleted; ``unused_folders`` lists the
    folders that can be removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def exists(self) -> bool:
        return bool(self._state()["folders"])

    def read(self) -> DataFrame:
        state = self._state()
        if not state["folders"]:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
        return self._visible(state, state["folders"])

    def properties(self) -> dict:
        """Return the table properties that were committed with the data."""
        return self._state()["properties"]

    def replace(self, df: DataFrame, **properties) -> None:
        state = self._state()
        self._commit(
            state
            | {
                "folders": [],
                "keys": [],
                "properties": state["properties"] | properties,
            },
            df,
        )

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose key isn't in the table yet. ``df`` must have one row per key."""
        state = self._state()
        with self._rivals(state, df, keys) as existing:
            self._append(
                state, df.join(existing, list(keys), "left_anti").select(df.columns)
            )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> None:
        """For each key, keep the existing or new row that ranks first by ``order``. Ties keep the existing row."""
        state = self._state()
        df = keep_first_per_key(df, keys, order)
        with self._rivals(state, df, keys) as existing:
            candidates = df.withColumn("_new", F.lit(True)).unionByName(
                existing.withColumn("_new", F.lit(False))
            )
            updates = (
                keep_first_per_key(candidates, keys, [*order, "_new"])
                .filter("_new")
                .drop("_new")
            )
            self._append(state | {"keys": list(keys)}, updates)

    def overwrite_keys(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert unconditionally, without looking up existing rows. ``df`` must have one row per key."""
        self._append(self._state() | {"keys": list(keys)}, df)

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier versions and interrupted writes."""
        unused = set(files.list_file_sizes(self.spark, f"{self.path}/rows")) - set(
            self._state()["folders"]
        )
        return [f"{self.path}/rows/{folder}" for folder in sorted(unused)]

    def _state(self) -> dict:
        manifests = [
            name
            for name in files.list_file_sizes(self.spark, f"{self.path}/_notes")
            if name.endswith(".json")
        ]
        latest = (
            json.loads(
                files.read_text(self.spark, f"{self.path}/_notes/{manifests[-1]}")
            )
            if manifests
            else {}
        )
        return {"number": 0, "folders": [], "keys": [], "properties": {}} | latest

    def _scan(self, state: dict, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.parquet(*[f"{self.path}/rows/{folder}" for folder in folders])

    def _visible(self, state: dict, folders: Sequence[str]) -> DataFrame:
        """Return the rows not superseded by a later folder. ``keys`` is set only once the table has had an upsert."""
        if len(folders) == 1 or not state["keys"]:
            return self._scan(state, folders)
        dfs = [
            self._scan(state, [folder]).withColumn("_age", F.lit(-index))
            for index, folder in enumerate(folders)
        ]
        superseded = " AND ".join(
            [
                "later._age < own._age",
                *(f"later.{key} = own.{key}" for key in state["keys"]),
            ]
        )
        return (
            union_all(dfs)
            .alias("own")
            .join(union_all(dfs[1:]).alias("later"), F.expr(superseded), "anti")
            .drop("_age")
        )

    @contextmanager
    def _rivals(
        self, state: dict, df: DataFrame, keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the existing rows whose keys appear in ``df``.

        ``df`` is cached so that Spark knows its size. If it is small, Spark broadcasts its keys and avoids shuffling
        the rest of the table.
        """
        if not state["folders"]:
            yield df.limit(0)
            return
        try:
            df.persist().count()
            yield self._scan(state, state["folders"]).join(
                df.select(*keys), list(keys), "left_semi"
            )
        finally:
            df.unpersist()

    def _append(self, state: dict, df: DataFrame) -> None:
        state = self._commit(state, df)
        folders = state["folders"]
        if len(folders) <= COMPACT_ABOVE:
            return
        sizes = [
            sum(
                files.list_file_sizes(self.spark, f"{self.path}/rows/{folder}").values()
            )
            for folder in folders
        ]
        compactable = [
            index
            for index in range(len(sizes) - 1)
            if sizes[index] <= sum(sizes[index + 1 :])
        ]
        if compactable:
            compacted = self._visible(state, folders[compactable[0] :]).hint(
                "rebalance"
            )
            self._commit(state | {"folders": folders[: compactable[0]]}, compacted)

    def _commit(self, state: dict, df: DataFrame) -> dict:
        """Write ``df`` to a new folder, commit a manifest that adds it to ``state``, and return the new state."""
        version = state["number"] + 1
        folder = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.path}/rows/{folder}")
        manifest = state | {
            "number": version,
            "folders": [*state["folders"], folder],
            "schema": df.schema.jsonValue(),
        }
        files.write_text(
            self.spark, f"{self.path}/_notes/{version:08d}.json", json.dumps(manifest)
        )
        return manifest
