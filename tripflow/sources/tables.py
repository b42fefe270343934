"""Readers for input tables kept as Parquet files in one folder.

Each table is read with its declared schema, so no inference job runs and
the scan can prune columns and push filters down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with the declared schema when known."""
    reader = spark.read
    schema = schemas.INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trip rows (the landing table): 18 trip columns plus lineage."""
    return read_table(spark, folder, "trip_records")


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension rows, text verbatim, with lineage."""
    return read_table(spark, folder, "zone_lookup")


def bucket_objects(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of the source bucket: key, size, upload time, etag, class."""
    return read_table(spark, folder, "bucket_objects")


def trip_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of uploaded CSV files: file_name, line_no, line."""
    return read_table(spark, folder, "trip_file_lines")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking lookup requests: id, arrival time, table, pickup, month."""
    return read_table(spark, folder, "lookup_requests")


def bucket_csv_objects(spark: SparkSession, folder: str) -> DataFrame:
    """CSV objects of the source bucket with their text: object_key, bucket, last_modified, content."""
    return read_table(spark, folder, "bucket_csv_objects")
