"""Prepare a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before it kept and writes what it keeps as Parquet, so a
run that fails can be followed stage by stage.  All stages but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.byte_pairs import encoded, vocabulary
from tripflow.llm.decontamination import benchmark_overlaps
from tripflow.llm.language import UNKNOWN, language_of, learn_profiles
from tripflow.llm.line_duplicates import without_repeated_lines
from tripflow.llm.near_duplicates import near_duplicates
from tripflow.llm.tables import documents, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language can be told: null texts and texts without a letter."""
    found, unused = language_of("text", learn_profiles(docs))["lang"], "_" * max(map(len, docs.columns)) + "language"
    return docs.withColumn(unused, found).where(F.col(unused) != UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one line of each group of equal or nearly equal lines; documents without any line left go."""
    return without_repeated_lines(docs).where(F.trim("text") != "")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    gone = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text in place of the text."""
    return docs.withColumn("token_ids", encoded("text", vocabulary(spark))).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmarks", drop_benchmark_documents),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
