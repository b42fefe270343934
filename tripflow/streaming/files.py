"""Land, stage and rank trip files as they arrive, with Structured Streaming.

The stream carries records of uploaded objects, as a bucket's notifications do, not the trips.  Each
trigger takes the next record files and, for each trip file named in them, in upload order:

1. lands the whole file through a trip source, however many data files it is stored in, unless it is
   landed already;
2. optionally stages every landed file not staged yet, with the fill value over everything landed;
3. optionally re-ranks the months that staging touched.

The checkpoint records which records were handed over, so a restart resumes after the last committed
trigger; a replayed trigger finds its files landed and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.plans import incremental as inc
from tripflow.sources.bucket import DEFAULT_KIND, DEFAULT_YEAR, is_trip_file
from tripflow.sources.store import TableStore


def upload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of object records (``object_key``, ``last_modified``, ...) from Parquet files in ``folder``."""
    return (spark.readStream.schema(schemas.BUCKET_OBJECTS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def upload_handler(store: TableStore, source, stage: bool = False, rank: bool = False, zones: DataFrame | None = None,
                   kind: str = DEFAULT_KIND, year: str = DEFAULT_YEAR):
    """The ``foreachBatch`` function for a stream of object records.

    ``source`` reads whole trip files by key; ``zones`` is the dimension to stage with, by default the
    stored one.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        uploads = (batch.where(is_trip_file(F.col("object_key"), kind, year))
                   .groupBy("object_key").agg(F.min("last_modified").alias("at")).orderBy("at", "object_key").collect())
        store.ensure("taxis")
        for key in [upload.object_key for upload in uploads]:
            if store.file_names("landed_files").where(F.col("file_name") == key).isEmpty():
                inc.land_files(store, source, [key])
            if stage:
                staged = inc.stage_pending(store, zones=zones)
                if rank:
                    inc.rank_months(store, staged, "replace", tables=("popular_destination_zones",))
    return handle


def start_trip_stream(uploads: DataFrame, store: TableStore, source, checkpoint: str, available_now: bool = True,
                      **handling) -> StreamingQuery:
    """Start landing the trip files named in a stream of object records; see ``upload_handler``."""
    writer = (uploads.writeStream.foreachBatch(upload_handler(store, source, **handling))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
