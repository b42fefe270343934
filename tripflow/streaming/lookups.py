"""Answer ranking lookup requests as they arrive, each request once.

Requests are read as a file stream.  Client retries repeat a request's id, in the same trigger or days
later.  Each trigger answers the ids that no other trigger has answered, however late they arrive,
and its answers replace that trigger's own partition of the answer table, so a replayed trigger after
a restart writes the same rows again instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.operators.requests import ANSWER_COLUMNS, ANSWER_SCHEMA, answer_requests


def request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of lookup requests from Parquet files in ``folder``."""
    return (spark.readStream.schema(schemas.LOOKUP_REQUESTS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def start_answer_stream(requests: DataFrame, zone_ranking: DataFrame, borough_ranking: DataFrame,
                        answers_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Answer each distinct request against the given (stored) rankings."""
    spark = requests.sparkSession
    schema = f"{ANSWER_SCHEMA}, trigger long"
    spark.createDataFrame([], schema).write.mode("append").partitionBy("trigger").parquet(answers_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answered = spark.read.schema(schema).parquet(answers_path).where(F.col("trigger") != batch_id).select("request_id").distinct()
        answers = answer_requests(batch.join(answered, "request_id", "left_anti"), zone_ranking, borough_ranking)
        (answers.withColumn("trigger", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trigger").parquet(answers_path))

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    """All answers written so far, without the trigger column."""
    return spark.read.schema(ANSWER_SCHEMA).parquet(answers_path).select(*ANSWER_COLUMNS)
