"""Tables that corpus jobs read, and tables they write to cut a plan in two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import fresh_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back.

    Later steps then start from files that every executor can read, so a lost executor costs no
    more than its own tasks, and Spark plans joins by the table's true size.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
