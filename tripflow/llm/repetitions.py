"""Stretches of words that repeat with a period, found as maximal pairs of suffixes.

Two suffixes of a text's words form a maximal pair if they begin alike for some number of words, and
neither the words before nor those after these are equal.  A maximal pair whose distance is small
against what it has in common is a run: the distance is its period, and it can't be extended.

The pairs come from the tree of LCP intervals, built bottom-up: suffixes are sorted, and neighbours are
merged in order of what they have in common, longest first.  A node lists its suffixes in text order
with the word to the left of each as their class.  Only neighbours in text order can be a period apart,
so each suffix of the smaller list is looked up in the larger one and compared with the two around it.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.wordhash import run_hashes

#: Texts are sorted together until they have so many words.
_WORDS = 1 << 19
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def shortest_match(least_words: int, least_repeats: int) -> int:
    """The fewest words that the two suffixes of a run have in common."""
    return min(max((least_repeats - 1) * period, least_words - period) for period in range(1, least_words + 1))


def numbered_words(words: list[bytes], first: int) -> np.ndarray:
    """A number for each word, ``first`` plus the place where the text has it first."""
    return np.fromiter(map({}.setdefault, words, count(first)), np.int64, len(words))


def may_repeat(numbers: np.ndarray, ends: np.ndarray, match: int, least_repeats: int) -> np.ndarray:
    """Places from which ``match`` words recur near enough for a run that ends before the text does."""
    if len(numbers) <= match:
        return np.zeros(0, np.int64)
    windows = run_hashes(numbers.view(np.uint64), match)
    order = np.argsort(windows, kind="stable")
    here, there = order[:-1], order[1:]
    return here[(windows[here] == windows[there]) & (least_repeats * (there - here) <= ends[here] - here)]


def sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their words, and how many words each has in common with the next."""
    n = len(numbers)
    ranks, span = np.unique(numbers, return_inverse=True)[1].astype(np.int64), 1
    levels = [np.append(ranks, -1)]
    while ranks.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: max(0, n - span)] = ranks[span:] + 1
        ranks, span = np.unique(ranks * (n + 1) + after, return_inverse=True)[1], 2 * span
        levels.append(np.append(ranks, -1))
    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    here, there, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        alike = levels[level][np.minimum(here + common, n)] == levels[level][np.minimum(there + common, n)]
        common += alike.astype(np.int64) << level
    return order, common


def maximal_pairs(order: np.ndarray, common: np.ndarray, left: np.ndarray, match: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Start, distance and common words of every maximal pair that is a run of enough repeats.

    A run also shows up at multiples of its period, with the same start and end.
    """
    merges = np.flatnonzero(common >= match)
    merges = merges[np.argsort(-common[merges], kind="stable")]
    left, found = left.tolist(), []
    lists = [[x] for x in order.tolist()]
    first, last = list(range(len(order))), list(range(len(order)))
    for at, alike in zip(merges.tolist(), common[merges].tolist()):
        few, many = lists[at], lists[at + 1]
        if len(few) > len(many):
            few, many = many, few
        reach = alike // (least_repeats - 1)
        for x in few:
            place = bisect(many, x)
            if place < len(many) and many[place] - x <= reach and left[many[place]] != left[x]:
                found.append((x, many[place] - x, alike))
            if place and x - many[place - 1] <= reach and left[many[place - 1]] != left[x]:
                found.append((many[place - 1], x - many[place - 1], alike))
        if 8 * len(few) < len(many):
            for x in few:
                insort(many, x)
        else:
            many += few
            many.sort()
        low, high = first[at], last[at + 1]
        last[low], first[high] = high, low
        lists[low] = lists[high] = many
    return found


def runs_of(texts: list[list[bytes]], least_words: int, least_repeats: int) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words, the runs as (start, length, period), ordered by start and period."""
    match = shortest_match(least_words, least_repeats)
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    numbers = np.concatenate([np.zeros(0, np.int64), *[numbered_words(words, int(start)) for words, start in zip(texts, starts)]])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    wanted = np.unique(text_of[may_repeat(numbers, (starts + sizes)[text_of], match, least_repeats)])
    kept = np.flatnonzero(np.isin(text_of, wanted))
    if not len(kept):
        return out
    numbers, text_of = numbers[kept], text_of[kept]
    left = np.append(-1, numbers[:-1])
    begins = np.append(True, text_of[1:] != text_of[:-1])
    left[begins] = -1
    first = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    periods: dict[tuple[int, int], int] = {}
    for start, period, alike in maximal_pairs(*sorted_suffixes(numbers), left, match, least_repeats):
        if alike + period >= least_words:
            key = start, alike + period
            periods[key] = min(period, periods.get(key, period))
    for (start, length), period in periods.items():
        out[text_of[start]].append((int(start - first[start]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, of every run only its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _search(least_words: int, least_repeats: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, texts = 0, 0, []
            for i, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= _WORDS or i == batch.num_rows:
                    runs = runs_of(texts, least_words, least_repeats)
                    flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
                    ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                    fields = pa.StructArray.from_arrays([pa.array(x) for x in flat.T], fields=list(_RUN))
                    joined = pa.array([collapsed(*pair) for pair in zip(texts, runs)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:i], pa.ListArray.from_arrays(ends, fields), joined], ["id", "runs", "text"])
                    start, size, texts = i, 0, []

    return search


def repetitions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed_text``.

    ``runs`` lists every stretch of at least ``least_words`` words that repeats its first ``period`` words
    at least ``least_repeats`` times (twice or more) and can't be extended, as structs of start (from 0), length and
    period, ordered by start and period.  ``collapsed_text`` has one blank between words and keeps the
    first period of each run.  Words are divided by ASCII white space.  Null, empty and blank texts have
    no runs and an empty text; ids may be null or repeat, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_search(least_words, least_repeats), f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text binary")
    return found.select(F.col("id").alias(id_column), "runs", F.col("text").cast("string").alias("collapsed_text"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, run -> struct(run.length as length, -run.start as start, -run.period as period)))")
    listed = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return (repetitions(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"), F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
