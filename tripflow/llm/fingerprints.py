"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over every seven bytes of a text; where it hits a trigger, a chunk ends.  Each chunk
gives one of 64 characters.  An edit changes only the chunks that it touches, so the edit distance of
two signatures tells how much two texts share, without the texts.  The trigger's spacing, a power of
two times three bytes, follows the text's length; a fingerprint has the signatures for one spacing
and for twice that, and so texts of up to about twice the length still compare.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import documents
from tripflow.llm.wordhash import mix, span_hashes

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7
#: A signature's length is about half of this to all of it; what exceeds it is one chunk.
LONGEST = 64
#: Signatures without a common run of so many characters, or of half the shorter one, have nothing in common.
COMMON_RUN = 4
_SMALLEST = 3
_LETTERS = np.frombuffer(ALPHABET.encode(), np.uint8)


def _signature(raw: np.ndarray, rolling: np.ndarray, spacing: int) -> str:
    ends = np.flatnonzero(rolling % np.uint64(spacing) == spacing - 1) + 1
    bounds = np.unique(np.concatenate([[0], ends[: LONGEST - 1], [len(raw)]]))
    return _LETTERS[(span_hashes(raw, bounds[:-1], bounds[1:]) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``spacing:signature:signature for twice the spacing``; null and empty texts give ``3::``."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    spacing = _SMALLEST
    if not len(raw):
        return f"{spacing}::"
    rolling = np.zeros(len(raw), np.uint64)
    for back in range(min(WINDOW, len(raw))):
        rolling[back:] += (raw[: len(raw) - back] + np.uint64(1)) * np.uint64(pow(0x9E3779B1, back + 1, 1 << 64))
    rolling = mix(rolling)
    while spacing * LONGEST < len(raw):
        spacing *= 2
    return f"{spacing}:{_signature(raw, rolling, spacing)}:{_signature(raw, rolling, 2 * spacing)}"


def _likeness_of(pairs: list[tuple[str, str]]) -> np.ndarray:
    """1 less the edit distance over the total length, where a replacement costs two; 0 without a
    common run.  All pairs advance together, with the table's current row as the bits of one word."""
    sizes = np.array([[len(a), len(b)] for a, b in pairs], np.int64).reshape(-1, 2)
    codes = np.zeros((2, len(pairs), LONGEST), np.uint8)
    for i, pair in enumerate(pairs):
        for side in (0, 1):
            codes[side, i, : len(pair[side])] = np.frombuffer(pair[side].encode(), np.uint8)
    spots = np.zeros((len(pairs), 128), np.uint64)
    rows = np.arange(len(pairs))
    for j in range(LONGEST):
        spots[rows, codes[0, :, j]] |= np.uint64(1 << j)
    spots[:, 0] = 0
    open_bits = np.full(len(pairs), np.iinfo(np.uint64).max, np.uint64)
    runs, longest = [np.zeros(len(pairs), np.uint64)] * COMMON_RUN, np.zeros(len(pairs), np.int64)
    for j in range(LONGEST):
        here = spots[rows, codes[1, :, j]]
        hit = open_bits & here
        open_bits = (open_bits + hit) | (open_bits - hit)
        runs = [here] + [(run << np.uint64(1)) & here for run in runs[:-1]]
        for size, run in enumerate(runs, 1):
            longest[run != 0] = np.maximum(longest[run != 0], size)
    shared = np.bitwise_count(~open_bits).astype(np.int64)
    return np.where(longest >= np.clip(sizes.min(axis=1) // 2, 1, COMMON_RUN), 2 * shared / np.maximum(sizes.sum(axis=1), 1), 0.0)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """How alike the fingerprints in each place of two lists are, from 0 to 1.

    Equal ones score 1, and fingerprints whose spacings differ by more than one step 0.  Otherwise the
    better of the signatures with equal spacing counts.
    """
    places, pairs, out = [], [], np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left, right)):
        if a == b:
            out[i] = 1
            continue
        (s, a1, a2), (t, b1, b2) = a.split(":"), b.split(":")
        s, t = int(s), int(t)
        both = [(a1, b1), (a2, b2)] if s == t else [(a2, b1)] if 2 * s == t else [(a1, b2)] if s == 2 * t else []
        pairs += both
        places += [i] * len(both)
    if pairs:
        np.maximum.at(out, places, _likeness_of(pairs))
    return out


def with_next_row(rows: DataFrame, id_column: str, column: str) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row of the next smaller id; after the smallest, from the
    largest.

    Ids are cut into ranges of about equal numbers of rows, each sorted on its own.  The first row of a
    range is also sent to the range before it, as that one's end.  A single row is its own next.  Rows
    with equal ids follow one another by the column's hash, then in no fixed order.  Rows without an id come
    after the smallest; if no row has an id, the last one's next is null.
    """
    parts = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx(id_column, [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = F.array(*[F.lit(cut) for cut in sorted(set(cuts))]).cast("array<bigint>")
    ranged = rows.withColumn("id_range", F.size(F.filter(cuts, lambda cut: cut < F.col(id_column))))
    firsts = sorted(tuple(row) for row in ranged.where(F.col(id_column).isNotNull()).groupBy("id_range").agg(F.max(id_column)).collect())
    before = dict(zip([first for _, first in firsts], [*[number for number, _ in firsts[1:]], *[number for number, _ in firsts[:1]]]))
    other = F.element_at(F.map_from_arrays(F.array(*map(F.lit, before)), F.array(*map(F.lit, before.values()))), F.col(id_column)) if before else F.lit(None)
    places = F.array_compact(F.array("id_range", other.cast("int")))
    placed = ranged.select(*rows.columns, F.posexplode(places).alias("is_end", "id_range"))
    order = Window.partitionBy("id_range").orderBy("is_end", F.col(id_column).desc(), F.xxhash64(column))
    return placed.withColumn(f"next_{column}", F.lead(column).over(order)).where("is_end = 0").drop("is_end", "id_range")


def edited_text(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``, or all of that."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def compare_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of id, text and next text: fingerprints of the text, its edited form and the next text."""
    known = functools.lru_cache(maxsize=8)(fingerprint)  # a row's next text is the text of the row after it
    for batch in batches:
        sizes, digests, prints = [], [], []
        for text, other in zip(batch.column(1), batch.column(2)):
            text, other = text.as_py() or "", other.as_py() or ""
            edited = edited_text(text, other)
            sizes.append(len(text))
            digests.append(hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest())
            prints.append((known(text), fingerprint(edited), known(other)))
        own, edits, others = ([x[i] for x in prints] for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(own, pa.string()), pa.array(edits, pa.string()),
             pa.array(likeness(own, edits)), pa.array(likeness(own, others))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how alike it is to that of the document with its last
    third replaced, and to that of the next document."""
    rows = with_next_row(documents(spark, folder).select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text")
    return rows.select("doc_id", "text", "next_text").mapInArrow(
        compare_edits, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
