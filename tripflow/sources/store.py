"""The table store: the seven pipeline tables as Parquet folders under a root.

Layout (``<root>/<namespace>/<table>``):

* ``landing/zone_lookup``       zone dimension, loaded once per file
* ``landing/taxis``             landed trips, partitioned by ``file_name``
* ``landing/stg_taxis_data``    staged trips, partitioned by ``file_name``
* ``final/popular_destination_zones``          partitioned by ``month``
* ``final/popular_destination_borough_rides``  partitioned by ``month``
* ``final/history_table_zones_passengers``     versioned, replaced as a whole
* ``final/history_table_borough_rides``        versioned, replaced as a whole

Writes per file or per month use dynamic partition overwrite: Spark writes
the new partitions to a staging folder and swaps them in at job commit, so
a failed job leaves no part of a file or month behind and a re-run simply
replaces it.  That makes every step safe to repeat.

A versioned table has a folder for each version, and a small table that names them.  A version is named
once all of its rows are written, and readers take the latest one named.  They find a complete table at
any time, also while it is replaced or after that has failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schemas


@dataclass(frozen=True)
class TableSpec:
    namespace: str
    schema: T.StructType
    partition: str | None
    versioned: bool = False


TABLES = {
    "zone_lookup": TableSpec("landing", schemas.ZONES, None),
    "taxis": TableSpec("landing", schemas.LANDING, "file_name"),
    "stg_taxis_data": TableSpec("landing", schemas.STAGED, "file_name"),
    "popular_destination_zones": TableSpec("final", schemas.ZONE_RANKING, "month"),
    "popular_destination_borough_rides": TableSpec("final", schemas.BOROUGH_RANKING, "month"),
    "history_table_zones_passengers": TableSpec("final", schemas.ZONE_HISTORY, None, True),
    "history_table_borough_rides": TableSpec("final", schemas.BOROUGH_HISTORY, None, True),
}

# Extra tables the incremental runs keep: what each landed file held (files without rows too), the
# months that each staged file has rows in, the
# fill value each staging used, and the CSV lines and objects that could not be landed.
LANDED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("counted", T.LongType()),
    T.StructField("total", T.LongType()),
])
STAGED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("month", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
])
VERSIONS = "version long, folder string"
REJECTED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
RUN_LOG = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landing_rows", T.LongType()),
    T.StructField("counted", T.LongType()),
    T.StructField("mean_passengers", T.DoubleType()),
    T.StructField("fill", T.LongType()),
])
TABLES["staging_runs"] = TableSpec("landing", RUN_LOG, None)
TABLES["landed_files"] = TableSpec("landing", LANDED_FILES, "file_name")
TABLES["staged_files"] = TableSpec("landing", STAGED_FILES, "file_name")
TABLES["rejected_lines"] = TableSpec("landing", REJECTED_LINES, "file_name")


#: Partitions that a task writes side by side; only rows of further ones are sorted first.
OPEN_FILES = 2
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write a few partitions as their rows come.

    Spark otherwise sorts all rows of a task by partition, also when they belong to a single file, and
    holds them in memory for that.
    """
    before = spark.conf.get(_WRITERS, None)
    spark.conf.set(_WRITERS, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_WRITERS)
        else:
            spark.conf.set(_WRITERS, before)


class TableStore:
    """Reads and writes the pipeline tables by path, with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def spec(self, name: str) -> TableSpec:
        try:
            return TABLES[name]
        except KeyError:
            raise ValueError(f"unknown table {name!r}") from None

    def path(self, name: str) -> str:
        spec = self.spec(name)
        return f"{self.root}/{spec.namespace}/{name}"

    def folder(self, name: str) -> str | None:
        """Where the table's rows are now; None for a versioned table without a version."""
        latest = self._latest(name) if self.spec(name).versioned else None
        return f"{self.path(name)}/{latest.folder}" if latest else None if self.spec(name).versioned else self.path(name)

    def _latest(self, name: str):
        try:
            return self.spark.read.schema(VERSIONS).parquet(f"{self.path(name)}/versions").orderBy(F.desc("version"), "folder").first()
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    # -- creation ---------------------------------------------------------
    def create_namespace(self, namespace: str) -> None:
        """Create a namespace's folder and its empty tables if absent."""
        for name, spec in TABLES.items():
            if spec.namespace == namespace:
                self.ensure(name)

    def ensure(self, name: str) -> None:
        """Create an empty table with its declared schema if it is absent."""
        spec = self.spec(name)
        if spec.versioned:
            if not self._latest(name):
                self.replace(name, self._empty(spec.schema))
            return
        writer = self._empty(spec.schema).write.mode("ignore")
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        writer.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        if self.spec(name).versioned:
            return self._latest(name) is not None
        try:
            self.spark.read.schema(self.spec(name).schema).parquet(self.path(name))
            return True
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # -- reading ----------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table's rows in declared column order; empty when absent."""
        spec = self.spec(name)
        if not self.exists(name):
            return self._empty(spec.schema)
        df = self.spark.read.schema(spec.schema).parquet(self.folder(name))
        return df.select(*spec.schema.fieldNames())

    def file_names(self, name: str) -> DataFrame:
        """Distinct ``file_name`` values a table holds (the incremental state)."""
        return self.read(name).select("file_name").distinct()

    # -- writing ----------------------------------------------------------
    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        spec = self.spec(name)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name."""
        spec = self.spec(name)
        if spec.versioned:
            raise ValueError(f"{name} is replaced as a whole")
        writer = self._aligned(name, df).write.mode("append")
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay."""
        spec = self.spec(name)
        if not spec.partition:
            raise ValueError(f"{name} is not partitioned")
        with unsorted_writes(df.sparkSession):
            (self._aligned(name, df).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(spec.partition).parquet(self.path(name)))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a versioned table whole, or not at all if a row can't be written.

        Earlier versions stay for those who are reading them.
        """
        if not self.spec(name).versioned:
            raise ValueError(f"{name} is replaced by partition")
        latest, folder = self._latest(name), f"rows-{uuid.uuid4().hex}"
        self._aligned(name, df).write.parquet(f"{self.path(name)}/{folder}")
        named = self.spark.createDataFrame([(latest.version + 1 if latest else 1, folder)], VERSIONS)
        named.coalesce(1).write.mode("append").parquet(f"{self.path(name)}/versions")
