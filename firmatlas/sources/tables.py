"""The folder of Parquet tables that every job reads as input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmatlas import files
from firmatlas.layouts import FILE_PARTITION_COLUMN, SCHEMAS
from firmatlas.operators.snapshots import filter_by_months

MONTHLY_TABLES = ("estabelecimentos", "empresas", "socios")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


@dataclass(frozen=True)
class Tables:
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a folder of files.

    ``tables["socios"]`` reads a table with its declared schema. For a table without one, such as a user's list,
    the schema is inferred. If ``month`` is set, establishments, companies and partners are filtered to that
    month's dump.
    """

    spark: SparkSession
    folder: str
    month: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        self._require(name)
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        df = reader.parquet(self.path(name)).drop(FILE_PARTITION_COLUMN)
        if self.month is None or name not in MONTHLY_TABLES:
            return df
        df = filter_by_months(df, [self.month])
        if df.isEmpty():
            raise ValueError(f"The table {name} has no rows of the month {self.month}.")
        return df

    def or_empty(self, name: str) -> DataFrame:
        return self[name] if name in self else empty_table(self.spark, SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream."""
        self._require(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob; using a glob lets the table be a single file too.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def _require(self, name: str) -> None:
        if name not in self:
            raise FileNotFoundError(f"The table {name} is missing: {self.path(name)}")
