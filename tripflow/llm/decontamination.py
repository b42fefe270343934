"""Passages of benchmark items in training documents, found by spaced seeds.

A seed hashes only the words that a fixed mask selects from a short run, so it still matches when the
words between them were replaced.  The masks are chosen so that any overlap of OVERLAP words with up
to two replaced ones holds at least one matching seed.  Around each match the two texts are then
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.membership import key_filter, possible
from tripflow.llm.tables import documents, written
from tripflow.llm.wordhash import mix, word_hashes

MASKS = ("111111", "1110111", "1101101011")
#: An overlap has at least so many words, or all of a shorter benchmark item, of which PERCENT are equal.
OVERLAP = 13
PERCENT = 80
_LONGEST_MASK = max(map(len, MASKS))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seed hashes of a text for every mask that fits it, and the word at which each starts."""
    if not len(words):
        return words, np.zeros(0, np.int64)
    hashes, starts = [], []
    for number, mask in enumerate(MASKS, 1):
        count = len(words) - len(mask) + 1
        if count > 0:
            total = np.full(count, number, np.uint64)
            for i, used in enumerate(mask):
                if used == "1":
                    total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + count]
            hashes.append(mix(total))
            starts.append(np.arange(count))
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(text.as_py()) for text in batch.column(1)]
        found = [seeds(x) for x in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x.tobytes() for x in words], pa.binary()),
             pa.array([x.view(np.int64).tolist() for x, _ in found], pa.list_(pa.int64())),
             pa.array([x.tolist() for _, x in found], pa.list_(pa.int32()))], ["item", "item_words", "seeds", "places"])


def _stretches(starts: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Joined stretches of a text of ``size`` words around seeds at ``starts``, and the seeds in each."""
    order = np.argsort(starts, kind="stable")
    gaps = np.flatnonzero(np.diff(starts[order]) > 2 * OVERLAP + _LONGEST_MASK) + 1
    for part in np.split(order, gaps):
        yield max(0, int(starts[part[0]]) - OVERLAP), min(size, int(starts[part[-1]]) + _LONGEST_MASK + OVERLAP), part


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps overlaps with enough equal words, and cuts them to where these are."""
    for batch in batches:
        rows, firsts, lengths, equals = [], [], [], []
        columns = (batch.column(name).to_pylist() for name in ("start", "words", "item_words", "shift"))
        for row, (start, words, item, shift) in enumerate(zip(*columns)):
            words, item = np.frombuffer(words, np.uint64), np.frombuffer(item, np.uint64)
            # Word i of the item stands at i + shift in the stretch.
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            size = min(OVERLAP, len(item))
            if high - low < size:
                continue
            same = np.append(0, np.cumsum(item[low:high] == words[low + shift : high + shift]))
            good = np.flatnonzero(100 * (same[size:] - same[:-size]) >= PERCENT * size)
            if len(good):
                rows.append(row)
                firsts.append(start + low + shift + int(good[0]))
                lengths.append(int(good[-1] - good[0]) + size)
                equals.append(int(same[good[-1] + size] - same[good[0]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(rows, pa.int64())), batch.column("item").take(pa.array(rows, pa.int64())),
             pa.array(firsts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(equals, pa.int64())],
            ["doc", "item", "first_word", "n_words", "n_equal"])


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that overlap: the longest overlap's first word, number of
    words and number of equal words.

    Ids are integers; rows without one are left out, as are null and blank texts.  Items of fewer words
    than the shortest mask are too common to tell anything and match nothing.  Those below OVERLAP words
    are sure to be found only as they are; with replaced words, one mask must still fit.  Repeated rows
    give one.
    """
    listed = items.select(F.col(item_column).cast("bigint").alias("item"), F.col(text_column).cast("string").alias("text")).where("item is not null")
    listed = written(listed.mapInArrow(_item_rows, "item bigint, item_words binary, seeds array<bigint>, places array<int>"), "items")
    item_seeds = listed.select("item", F.explode(F.arrays_zip("seeds", "places")).alias("x")).select("item", "x.seeds", "x.places").toDF("item", "seed", "item_place")
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(item_seeds, "seed"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, begins, texts, hits, places = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = word_hashes(text.as_py())
                found, starts = seeds(words)
                hit = possible(wanted.value, found)
                if hit.any():
                    found, starts = found[hit].view(np.int64), starts[hit]
                    for low, high, part in _stretches(starts, len(words)):
                        rows.append(row)
                        begins.append(low)
                        texts.append(words[low:high].tobytes())
                        hits.append(found[part].tolist())
                        places.append((starts[part] - low).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(begins, pa.int64()), pa.array(texts, pa.binary()),
                 pa.array(hits, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))], ["doc", "start", "words", "seeds", "places"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("string").alias("text")).where("doc is not null")
    found = rows.mapInArrow(look, "doc bigint, start bigint, words binary, seeds array<bigint>, places array<int>")
    found = written(found.withColumn("stretch", F.xxhash64("doc", "start", "words")), "stretches")
    hits = found.select("stretch", F.explode(F.arrays_zip("seeds", "places")).alias("x")).select("stretch", F.col("x.seeds").alias("seed"), "x.places")
    aligned = hits.join(item_seeds, "seed").select("stretch", "item", (F.col("places") - F.col("item_place")).alias("shift")).distinct()
    cases = aligned.join(found.select("stretch", "doc", "start", "words").dropDuplicates(["stretch"]), "stretch").join(listed.select("item", "item_words"), "item")
    overlaps = cases.select("doc", "item", "start", "words", "item_words", "shift").mapInArrow(
        _compare, "doc bigint, item bigint, first_word bigint, n_words bigint, n_equal bigint")
    longest = F.max(F.struct("n_words", "n_equal", (-F.col("first_word")).alias("first"))).alias("x")
    return (overlaps.groupBy("doc", "item").agg(longest)
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), (-F.col("x.first")).alias("first_word"), "x.n_words", "x.n_equal"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps of all documents with the benchmark's items."""
    return benchmark_overlaps(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
