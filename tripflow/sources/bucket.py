"""Bucket listings and trip-file sources.

A listing is a DataFrame of object keys (``object_key``, ``last_modified``,
...).  It can come from a table (a stored listing) or from Spark's
``binaryFile`` source, which lists files without reading them.  A trip
source turns chosen keys into landing rows with lineage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import text

# The loader considers keys that end in ".csv" and contain both words,
# compared case-sensitively anywhere in the key.
DEFAULT_KIND = "yellow"
DEFAULT_YEAR = "2019"
DEFAULT_WINDOW = 5


#: What stands before a path in a URI.
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


def key_below(path: Column, root: str) -> Column:
    """The part of ``path`` below ``root``; either may be a plain path or a URI."""
    plain = re.sub("/+", "/", re.sub(_SCHEME, "", root)).rstrip("/") + "/"
    return F.regexp_replace(path, _SCHEME, "").substr(F.lit(len(plain) + 1), F.length(path))


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every file under ``root`` whose key starts with ``prefix``, as (object_key, size_bytes, last_modified).

    ``root`` is an absolute path or URI, with or without a slash at its end.  Keys are relative to it, as
    written, without escapes; file content is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return (files.select(key_below(F.col("path"), root).alias("object_key"), F.col("length").alias("size_bytes"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))
            .where(F.col("object_key").startswith(prefix)))


def is_trip_file(key: Column, kind: str = DEFAULT_KIND, year: str = DEFAULT_YEAR) -> Column:
    """Keys ending in ``.csv`` that contain ``kind`` and ``year`` (case-sensitive)."""
    return key.endswith(".csv") & key.contains(kind) & key.contains(year)


def trip_files(listing: DataFrame, kind: str = DEFAULT_KIND, year: str = DEFAULT_YEAR,
               last_n: int = DEFAULT_WINDOW) -> DataFrame:
    """Matching keys numbered 1..n in ascending key order, the last ``last_n`` marked.

    Listings are small (one row per object), so the numbering runs as one
    ordered window; ``position`` is the listing order a paged listing
    returns (ascending code points).
    """
    keys = listing.where(is_trip_file(F.col("object_key"), kind, year))
    ordered = Window.orderBy(F.col("object_key").asc())
    numbered = keys.select("object_key", F.row_number().over(ordered).alias("position"))
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return numbered.select(
        "object_key",
        F.col("position").cast("int"),
        (F.col("position") > total - F.lit(last_n)).alias("in_window"))


def window_keys(listing: DataFrame, **kw) -> DataFrame:
    """The keys the loader considers: the last five matching keys."""
    return trip_files(listing, **kw).where("in_window").select(
        F.col("object_key").alias("file_name"), "position")


class TableTripSource:
    """Trip files whose rows are kept in a table with a ``file_name`` column.

    Reading a set of keys filters the table by key, which prunes to the
    matching partitions or row groups.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def read(self, keys: list[str]) -> DataFrame:
        return self.rows.where(F.col("file_name").isin(keys)).select(*schemas.LANDING_COLUMNS)


class CsvTripSource:
    """Headered trip CSV files under a root folder, keyed by relative path.

    Each file is read with its own header (columns by name, letter case
    folded), null tokens become NULL, values are cast to the landing types
    (a bad value fails the load), and ``bucket`` and ``file_name`` are added.
    A column missing from a file is NULL; an unknown extra column fails.
    """

    def __init__(self, spark: SparkSession, root: str, bucket: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket = bucket

    def read(self, keys: list[str]) -> DataFrame:
        frames = [self._read_one(k) for k in keys]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _read_one(self, key: str) -> DataFrame:
        path = f"{self.root}/{key}"
        raw = (self.spark.read.option("header", "true").option("inferSchema", "false")
               .option("mode", "FAILFAST").option("enforceSchema", "false")
               .option("nullValue", "\u0000").option("emptyValue", "").csv(path))
        lower = {c.strip().lower(): c for c in raw.columns}
        extra = sorted(set(lower) - set(schemas.TRIP_COLUMN_NAMES))
        if extra:
            raise ValueError(f"{key}: columns not in the trip schema: {extra}")
        cols = []
        for name, dtype in schemas.TRIP_COLUMNS:
            if name in lower:
                value = text.null_tokens_to_null(F.col(f"`{lower[name]}`"))
                if dtype.typeName() != "string":
                    value = F.trim(value)
                cols.append(value.cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        return raw.select(*cols, F.lit(self.bucket).alias("bucket"), F.lit(key).alias("file_name"))
