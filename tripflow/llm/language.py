"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the product of its
letters' vectors, the first shifted by two places and the second by one, so that order counts.  A
text is the sum of its runs, a language the sum of its texts' unit vectors, and a text is given the
language whose profile has the highest cosine with it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.pretokens import LETTER, character_classes
from tripflow.llm.tables import documents
from tripflow.llm.wordhash import mix

DIMENSIONS = 1024
UNKNOWN = "und"
#: Texts of each language, at most about this many, from which its profile is learned.
TEXTS_PER_LANGUAGE = 4000
_REMEMBERED = 40_000
_BLOCK = 4096


def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a character; the same in every task."""
    bits = mix(np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64((letter + 1) << 16))
    return (np.unpackbits(bits.view(np.uint8)).astype(np.int8) * 2 - 1)


@dataclass
class Runs:
    """Vectors of three-letter runs, made when first met and remembered up to a bound."""

    rows: dict[int, int] = field(default_factory=dict)
    table: np.ndarray = field(default_factory=lambda: np.zeros((_REMEMBERED + _BLOCK, DIMENSIONS), np.int8))

    def vectors(self, runs: list[int]) -> np.ndarray:
        if len(self.rows) > _REMEMBERED:
            self.rows.clear()
        rows = []
        for run in runs:
            row = self.rows.get(run)
            if row is None:
                row = self.rows[run] = len(self.rows)
                first, second, third = (letter_vector((run >> shift) & 0x1FFFFF) for shift in (42, 21, 0))
                self.table[row] = np.roll(first, 2) * np.roll(second, 1) * third
            rows.append(row)
        return self.table[rows]


@functools.cache
def _runs() -> Runs:
    return Runs()


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a whole text; None if it has no letter.

    Case is ignored, and everything between letters counts as one blank.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters = character_classes()[points] == LETTER
    if not letters.any():
        return None
    points = np.where(letters, points, 0x20)
    points = np.concatenate([[0x20], points[np.append(True, letters[1:] | letters[:-1])], [0x20]])
    runs, counts = np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(runs), _BLOCK):
        part = slice(start, start + _BLOCK)
        total += counts[part].astype(np.float32) @ _runs().vectors(runs[part].tolist()).astype(np.float32)
    return total / max(np.linalg.norm(total), 1e-9)


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                   texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A unit vector per language in ``docs``; rows without text or language are left out.

    A language with more than ``texts_per_language`` texts is learned from about that many, picked by
    a hash of the text, so that the fit costs the same for a corpus of any size.
    """
    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text is not null and lang is not null")
    rates = known.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("rate"))
    picked = (known.join(rates, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("rate") * (1 << 20))
              .select("lang", "text").repartition(12))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = text_vector(text.as_py())
                if vector is not None:
                    sums[language] = sums.get(language, 0) + vector
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float32()))], ["lang", "vector"])

    profiles: dict[str, np.ndarray] = {}
    for language, vector in picked.mapInArrow(bundle, "lang string, vector array<float>").collect():
        profiles[language] = profiles.get(language, 0) + np.array(vector)
    return {language: profile / max(np.linalg.norm(profile), 1e-9) for language, profile in sorted(profiles.items())}


def language_of(text: Column | str, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with that language's profile, 0 at least.

    Null texts, texts without a letter and any text if there is no profile get ``und`` and 0.  Of
    equally close languages the alphabetically first wins.
    """
    names = [*profiles]
    table = np.array([profiles[name] for name in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for value in texts:
            vector = text_vector(value.as_py()) if names else None
            cosines = table @ vector if vector is not None else None
            found.append(UNKNOWN if cosines is None else names[int(cosines.argmax())])
            scores.append(0.0 if cosines is None else float(min(1, max(0, cosines.max()))))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
