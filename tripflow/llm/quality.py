"""Text quality by a regularised quadratic discriminant over document statistics.

Each text becomes a few statistics, transformed so that ordinary prose forms one compact cloud.  Both
classes get a mean and a covariance matrix, shrunk towards the two classes' pooled covariance and
towards its diagonal, so that few or equal examples never make it singular.  The score compares a
text's log-density under the two classes; the Cholesky factors that this takes are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tripflow.llm.tables import documents, written
from tripflow.llm.wordhash import word_hashes

STATISTICS = ("length", "marks", "digits", "capitals", "vocabulary", "top_word", "word_length", "lines", "bare_marks")
SHRINK_TO_POOLED = 0.1
SHRINK_TO_DIAGONAL = 0.05
_FLOOR = 1e-4

_UPPER, _LETTER, _DIGIT, _MARK = (np.array([test(chr(c)) for c in range(128)] + [letter] * 128) for test, letter in (
    (str.isupper, False), (str.isalpha, True), (str.isdigit, False), (lambda c: c.isprintable() and not c.isalnum() and c != " ", False)))


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text, in the order of STATISTICS; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    words, repeats = np.unique(word_hashes(text), return_counts=True)
    total = max(int(repeats.sum()), 1)
    lines = (text or "").split("\n")
    blanks = int(counts[[9, 10, 11, 12, 13, 32]].sum())
    return [
        np.log1p(total),
        np.sqrt(counts[_MARK].sum() / size),
        np.sqrt(counts[_DIGIT].sum() / size),
        np.sqrt(counts[_UPPER].sum() / max(int(counts[_LETTER].sum()), 1)),
        np.log((len(words) + 1) / (total + 1)) / np.log(total + 2),
        np.sqrt(repeats.max(initial=0) / total),
        np.log1p((size - blanks) / total),
        np.log(len(set(lines)) / len(lines)),
        np.sqrt(counts[[ord(c) for c in "#$%&*|!"]].sum() / total),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics_of(texts: pa.Array) -> pa.Array:
    return pa.array([[float(x) for x in text_statistics(value.as_py())] for value in texts], pa.list_(pa.float64()))


@dataclass
class Discriminant:
    """Two Gaussian densities, as means and inverse Cholesky factors, and the log-odds of label 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offset: float

    @classmethod
    def fit(cls, counts: list[float], sums: list[np.ndarray], squares: list[np.ndarray]) -> Discriminant:
        """From each class's number of rows, sum of the statistics and sum of their outer products."""
        n = len(STATISTICS)
        means = [total / max(count, 1) for count, total in zip(counts, sums)]
        scatters = [square - count * np.outer(mean, mean) for count, mean, square in zip(counts, means, squares)]
        pooled = sum(scatters) / max(sum(counts), 1) + _FLOOR * np.eye(n)
        factors, logs = [], []
        for count, scatter in zip(counts, scatters):
            own = (1 - SHRINK_TO_POOLED) * scatter / max(count, 1) + SHRINK_TO_POOLED * pooled
            own = (1 - SHRINK_TO_DIAGONAL) * own + SHRINK_TO_DIAGONAL * np.diag(np.diag(own)) + _FLOOR * np.eye(n)
            lower = np.linalg.cholesky(own)
            factors.append(np.linalg.inv(lower))
            logs.append(np.log(np.diag(lower)).sum())
        offset = np.log((counts[1] + 1) / (counts[0] + 1)) + (logs[0] - logs[1] if min(counts) else 0)
        return cls(means, factors if min(counts) else [np.zeros((n, n))] * 2, float(offset))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        far = [(((rows - mean) @ factor.T) ** 2).sum(axis=1) for mean, factor in zip(self.means, self.factors)]
        return 1 / (1 + np.exp(-np.clip(self.offset + (far[0] - far[1]) / 2, -500, 500)))


def fit_discriminant(rows: DataFrame, label: str = "label", statistics: str = "statistics") -> Discriminant:
    """Fits on every row with a label of 0 or 1; the sums are aggregated by Spark, a few numbers a class."""
    n = len(STATISTICS)
    x = [F.col(statistics)[i] for i in range(n)]
    moments = [F.sum(x[i]) for i in range(n)] + [F.sum(x[i] * x[j]) for i in range(n) for j in range(i, n)]
    found = {row[0]: row[1:] for row in rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).agg(F.count("*"), *moments).collect()}
    counts, sums, squares = [], [], []
    for k in (0, 1):
        count, *values = found.get(k, [0] * (1 + len(moments)))
        upper = np.zeros((n, n))
        upper[np.triu_indices(n)] = values[n:]
        counts.append(count)
        sums.append(np.array(values[:n], float))
        squares.append(upper + np.triu(upper, 1).T)
    return Discriminant.fit(counts, sums, squares)


def quality_score(statistics: Column | str, model: Discriminant) -> Column:
    """The model's probability of label 1 for a column made by statistics_of()."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))))

    return score(statistics)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = written(documents(spark, folder).select("doc_id", held_out.alias("held_out"), statistics_of("text").alias("statistics")), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_discriminant(rows.where("not held_out").join(labels, "doc_id"))
    return (rows.select("doc_id", "held_out", quality_score("statistics", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
