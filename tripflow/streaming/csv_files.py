"""Land trip CSV files as they arrive in a folder, with Structured Streaming.

Each file is one record with its whole text, so it keeps a header of its own and lands whole.  Its key
comes from its path.  The handler skips files that are landed already, which makes a replayed trigger
harmless; rejected lines are kept with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.plans.csv_loads import land_objects
from tripflow.sources.bucket import key_below
from tripflow.sources.store import TableStore

TRIGGER_BYTES = 1 << 30


def csv_file_stream(spark: SparkSession, root: str, bucket: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``object_key``, ``bucket`` and ``content`` of the files under ``root``, in all its subfolders.

    Without ``max_files_per_trigger``, a trigger takes files of up to TRIGGER_BYTES, so that many small ones
    don't need many triggers.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", TRIGGER_BYTES)
    files = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .option(*limit).load(root))
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))  # only blanks and the like are escaped
    return files.select(key_below(path, root).alias("object_key"), F.lit(bucket).alias("bucket"), F.col("value").alias("content"))


def start_csv_stream(files: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start landing the trip files of a stream from ``csv_file_stream``."""
    writer = files.writeStream.foreachBatch(lambda batch, batch_id: land_objects(store, batch) and None).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
