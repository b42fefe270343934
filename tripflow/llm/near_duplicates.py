"""Near-duplicate documents by an LSH forest of minimum hashes, with links confirmed on full sets.

A document's set holds its distinct runs of ``shingle_words`` words; two documents are linked if
their sets' Jaccard similarity reaches ``percent``.  The forest finds the pairs to compare: each
tree sorts all documents by its own sequence of minimum hashes, so that the longer the common
prefix of two documents, the closer they stand.  A document is compared with the next ones that
share at least the first value.  In a sparse region that takes in everything with one common value;
in a crowded one only those with long common prefixes are near enough, so the depth adapts to each
region without any setting for it.

Documents with equal sets count as one from the start, however many there are.  The forest is then
read twice.  First each document is compared with three of its closest neighbours, the likeliest and
two picked at random, which joins all but the fringe of a large group.  The second reading looks much
farther, but only for pairs that the first links have not put in one component, so a large group of
copies costs a few comparisons a document.

Where even that doesn't reach the end of a crowd, its documents are read again in new orders, by longer
prefixes from other parts of their sketches, until a reading adds no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.membership import key_filter, possible
from tripflow.llm.tables import documents, written
from tripflow.llm.wordhash import mix, run_hashes, word_hashes

TREES = 12
DEPTH = 4
#: Minimum hashes by which two documents' similarity is estimated before their sets are fetched.
SKETCH = 192
CLOSE_REACH = 2
FAR_REACH = 32
#: A region is a crowd where documents FAR_REACH apart still share this many values.  Elsewhere a link of 80 % shares more
#: in half of all orders, so that its ends stand near enough in at least one tree but for two cases in ten thousand.
CROWDED = 3
_BLOCK = 1 << 14


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of words in ``text``."""
    return np.unique(run_hashes(word_hashes(text), shingle_words))


def minimum_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` minimum hashes of a set, as 32-bit values; the set must not be empty."""
    by = _multipliers(count)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        np.minimum(least, (shingles[start : start + _BLOCK, None] * by).min(axis=0), out=least)
    return (mix(least) >> np.uint64(32)).astype(">u4")


def signatures(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Per row: id, set size, two keys that are equal for equal sets, the trees' minimum hashes,
    and the last byte of each one in the sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, others, mins, brief = [], [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                keys.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                others.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                least = minimum_hashes(shingles, SKETCH) if len(shingles) else None
                mins.append(None if least is None else least[: TREES * DEPTH].tobytes())
                brief.append(None if least is None else least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(others, pa.int64()),
                 pa.array(mins, pa.binary()), pa.array(brief, pa.binary())], ["doc", "size", "key", "other", "mins", "brief"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(sign, "doc bigint, size bigint, key bigint, other bigint, mins binary, brief binary")


def _neighbours(reach: int, enough: int, value: str, crowds: bool):
    """Pairs of rows at most ``reach`` apart in one tree that share its first value and ``enough`` of the
    sketch; ``value`` is the type of the values in a prefix.

    With ``crowds``, rows ``reach`` apart that still share the first CROWDED values are each paired with
    themselves as well: they may have links to rows that they weren't compared with.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            fields = [batch.column(name).to_numpy() for name in ("tree", "doc", "root")]
            for name, kind, count in (("prefix", value, 4 * DEPTH // np.dtype(value).itemsize), ("brief", np.uint8, SKETCH)):
                fields.append(np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(-1, count))
            kept = len(last[0]) if last else 0
            if last:
                fields = [np.concatenate(x) for x in zip(last, fields)]
            tree, doc, root, prefix, brief = fields
            for step in range(1, reach + 1):
                i = np.arange(max(0, kept - step), len(doc) - step)
                i = i[(prefix[i, 0] == prefix[i + step, 0]) & (tree[i] == tree[i + step])]
                if crowds and step == reach:
                    cut = i[(prefix[i, :CROWDED] == prefix[i + step, :CROWDED]).all(axis=1)]
                    cut = pa.array(np.unique(np.concatenate([doc[cut], doc[cut + step]])))
                    yield pa.RecordBatch.from_arrays([cut, cut, pa.array(np.zeros(len(cut), np.int32))], ["a", "b", "alike"])
                i = i[root[i] != root[i + step]]
                alike = (brief[i] == brief[i + step]).sum(axis=1)
                i, alike = i[alike >= enough], alike[alike >= enough]
                if len(i):
                    yield pa.RecordBatch.from_arrays([pa.array(doc[i]), pa.array(doc[i + step]), pa.array(alike, pa.int32())], ["a", "b", "alike"])
            last = [x[-reach:] for x in fields]

    return pairs


def candidates(signed: DataFrame, reach: int, percent: int, turn: int = 0, crowds: bool = False) -> DataFrame:
    """Pairs ``a`` < ``b`` with different ``root`` at most ``reach`` apart in some tree, and how much of
    the sketch they share; with ``crowds``, also pairs ``a`` = ``b`` for documents in crowds.

    Trees are ordered by minimum hashes at first and by other parts of the sketch in each later ``turn``.

    ``signed`` has one row per distinct set.  Range partitions cut each sorted order in a few places;
    pairs across a cut meet in the other trees.  Pairs whose estimated similarity lies four standard
    errors below ``percent`` are left out; of true pairs that is less than one in ten thousand.
    """
    share = percent / 100
    enough = int(SKETCH * (share - 4 * (share * (1 - share) / SKETCH) ** 0.5))
    trees = signed.select("doc", "root", "mins", "brief", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    start = (F.lit(TREES * (turn - 1)) + F.col("tree")) * 37 % SKETCH if turn else F.col("tree") * 4 * DEPTH
    values = F.concat("brief", "brief") if turn else F.col("mins")
    trees = trees.select("tree", "doc", "root", "brief", F.substring(values, start + 1, F.lit(4 * DEPTH)).alias("prefix"))
    ordered = trees.repartitionByRange("tree", "prefix", "doc").sortWithinPartitions("tree", "prefix", "doc")
    pairs = ordered.mapInArrow(_neighbours(reach, enough, "u1" if turn else ">u4", crowds), "a bigint, b bigint, alike int")
    return (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.max("alike").alias("alike")))


def confirmed(docs: DataFrame, pairs: DataFrame, id_column: str, text_column: str, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough, with their similarity."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(ends, "doc"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(possible(wanted.value, batch.column(0).to_numpy(zero_copy_only=False))))
            sets = [shingle_set(text.as_py(), shingle_words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                shared.append(both)
                total.append(len(a) + len(b) - both)
            shared, total = np.array(shared, np.int64), np.array(total, np.int64)
            linked = pa.array(100 * shared >= percent * total)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared / np.maximum(total, 1))],
                                             ["a", "b", "jaccard"]).filter(linked)

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("string").alias("text")).where("doc is not null")
    sets = written(rows.mapInArrow(build, "doc bigint, shingles binary"), "sets")
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(compare, "a bigint, b bigint, jaccard double"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links reach from the document, itself included, and
    ``kept`` marks the document of that id.  A text with fewer words than a run is one run; null and
    blank texts have an empty set and link with nothing.  Rows without an id get a null component
    and are kept.  Rows that repeat an id share a component.  Other columns are ignored.
    """
    signed = written(signatures(docs, id_column, text_column, shingle_words), "signatures")
    classes = written(signed.where("size > 0 and doc is not null").groupBy("key", "other", "size")
                      .agg(F.min(F.struct("doc", "mins", "brief")).alias("first")).select("key", "other", "size", "first.*"), "classes")
    pairs = written(candidates(classes.withColumn("root", F.col("doc")), CLOSE_REACH, percent), "pairs")
    order = F.xxhash64(F.least("a", "b"), F.greatest("a", "b"))
    best = (pairs.select("a", "b", "alike").union(pairs.select("b", "a", "alike")).groupBy("a")
            .agg(F.array(F.max_by("b", F.struct("alike", "b")), F.min_by("b", order), F.max_by("b", order)).alias("partners"))
            .select("a", F.explode("partners").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = components(confirmed(docs, written(best, "pairs"), id_column, text_column, shingle_words, percent))
    crowd, compared, turn = classes, None, 0
    while True:
        rooted = crowd.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
        found = written(candidates(written(rooted, "classes"), FAR_REACH, percent, turn, crowds=True), "pairs")
        others = found.where("a <> b").select("a", "b")
        if compared is not None:
            others = written(others.join(compared, ["a", "b"], "left_anti"), "pairs")
        more = written(confirmed(docs, others, id_column, text_column, shingle_words, percent), "links")
        linked = not more.isEmpty()
        if linked:
            roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more.select("a", "b")))
        crowd = written(crowd.join(found.where("a = b").select(F.col("a").alias("doc")), "doc", "left_semi"), "classes")
        if (turn and not linked) or crowd.isEmpty():
            break
        compared, turn = others if compared is None else compared.union(others), turn + 1
    classes = classes.select("key", "other", "size", F.col("doc").alias("node"))
    return (signed.join(classes, ["key", "other", "size"], "left").join(roots, "node", "left")
            .select(F.col("doc").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.coalesce("root", "node", "doc")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicates(documents(spark, folder), shingle_words=4, percent=80)
