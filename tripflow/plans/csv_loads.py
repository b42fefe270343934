"""Loads from CSV text: accepted lines go to the landing table by column name, others to quarantine.

``bucket_csv_objects`` holds whole objects, ``trip_file_lines`` single lines of uploads.  Each job
builds a new store under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators.lookups import RANKING_TABLES
from tripflow.operators.requests import ranking_union
from tripflow.plans import incremental as inc
from tripflow.plans.daily import new_store
from tripflow.session import stored
from tripflow.sources import tables, uploads
from tripflow.sources.bucket import is_trip_file
from tripflow.sources.store import TableStore

ZONE_OBJECT = "zone+index.csv"


def land_lines(store: TableStore, lines: DataFrame, buckets: DataFrame) -> DataFrame:
    """Land every file of ``lines`` whole; returns its accepted rows with ``line_no``.

    ``buckets`` has ``file_name`` and ``bucket``.  Rejected lines are kept with their reason.  Both
    writes replace a file's partition, so a repeated load leaves one copy.
    """
    checked = stored(uploads.checked_lines(lines), "checked-lines")
    rejected = checked.where("reason is not null").select("file_name", "line_no", "line", "reason")
    store.replace_partitions("rejected_lines", rejected)
    accepted = checked.where("reason is null").select(
        *[F.col(f"_v_{name}").cast(kind).alias(name) for name, kind in schemas.TRIP_COLUMNS], "file_name", "line_no")
    store.replace_partitions("taxis", accepted.join(buckets, "file_name", "left"))
    return accepted


def land_objects(store: TableStore, objects: DataFrame) -> list[str]:
    """Land all trip objects that are not landed yet; returns their keys, those without rows too."""
    store.ensure("taxis")
    trips = objects.where(is_trip_file(F.col("object_key")))
    pending = trips.join(store.file_names("landed_files").withColumnRenamed("file_name", "object_key"), "object_key", "left_anti")
    keys = [row.object_key for row in pending.select("object_key").collect()]
    if keys:
        buckets = pending.select(F.col("object_key").alias("file_name"), "bucket")
        land_lines(store, uploads.object_lines(pending), buckets)
        inc.record_landed(store, keys)
    return keys


def parse_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted uploaded lines as typed rows, after landing them and keeping the rejected ones apart."""
    none = spark.createDataFrame([], "file_name string, bucket string")
    return land_lines(new_store(spark, "lines"), tables.trip_file_lines(spark, folder), none)


def csv_ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table after all trip objects of the bucket are landed."""
    store = new_store(spark, "csv-ingest")
    land_objects(store, tables.bucket_csv_objects(spark, folder))
    return store.read("taxis")


def load_report(store: TableStore, objects: DataFrame) -> DataFrame:
    """Per object: ``status``, ``data_lines``, ``landed_rows`` and ``rejected_lines``.

    Objects that are not trip files are ``not_selected`` and have no counts; ``rejected`` ones have a
    column that trips don't have, and ``empty`` ones landed no line.
    """
    trips = objects.where(is_trip_file(F.col("object_key")))
    verdicts = uploads.check_file_headers(uploads.object_lines(trips)).select("file_name", "verdict")
    refused = store.read("rejected_lines").groupBy("file_name").agg(F.count("*").alias("refused"))
    counts = (verdicts.join(store.read("landed_files").select("file_name", F.col("rows").alias("landed_rows")), "file_name", "left")
              .join(refused, "file_name", "left").fillna(0, ["landed_rows", "refused"]).withColumnRenamed("file_name", "object_key"))
    status = (F.when(F.col("verdict").isNull(), "not_selected").when(F.col("verdict") == "rejected", "rejected")
              .when(F.col("landed_rows") == 0, "empty").otherwise("landed"))
    return objects.select("object_key").join(counts, "object_key", "left").select(
        "object_key", status.alias("status"), (F.col("landed_rows") + F.col("refused")).alias("data_lines"), "landed_rows", F.col("refused").alias("rejected_lines"))


def csv_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every object in the bucket once all trip objects are landed."""
    store, objects = new_store(spark, "csv-report"), tables.bucket_csv_objects(spark, folder)
    land_objects(store, objects)
    return load_report(store, objects)


def _load_zones(store: TableStore, objects: DataFrame) -> None:
    inc.load_zones(store, uploads.zone_rows(objects.where(F.col("object_key") == ZONE_OBJECT)))


def csv_load_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension after loading its CSV object; a second load adds nothing."""
    store = new_store(spark, "csv-zones")
    for _ in range(2):
        _load_zones(store, tables.bucket_csv_objects(spark, folder))
    return store.read("zone_lookup")


def refresh_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Both rankings after a refresh of an empty store from the bucket's CSV objects."""
    store, objects = new_store(spark, "csv-refresh"), tables.bucket_csv_objects(spark, folder)
    _load_zones(store, objects)
    land_objects(store, objects)
    inc.rank_months(store, inc.stage_pending(store))
    inc.rebuild_histories(store)
    return ranking_union(*[store.read(table) for table in RANKING_TABLES]).select(
        F.col("_table").alias("table_name"), F.col("_month").alias("month"), F.col("_pickup").alias("pickup"),
        F.col("_dropoff").alias("dropoff"), F.col("_rank").alias("rank"))
