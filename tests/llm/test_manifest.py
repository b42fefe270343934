"""Merkle manifests against trees built row by row; all rows are made up."""

import hashlib

from pyspark.sql import functions as F

from corpora import prose
from tripflow.llm.manifest import LEAF_COLUMNS, folded_root, proofs, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))


def tree_of(leaves):
    """The root, and for each leaf the digests of the others on its way up."""
    nodes, paths, ends = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves], []
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for digest, members in run:
                for i in members:
                    paths[i] += [other for other, theirs in run if theirs is not members]
        nodes = [(sha("".join(digest for digest, _ in run)), [i for _, members in run for i in members]) for run in runs]
    return nodes[0][0], paths


def expected(rows):
    sources = sorted({row[1] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((row[0] is not None, row[0] or 0, leaf_of(row)) for row in rows if row[1] == source) for source in sources]
    trees = [tree_of([leaf for *_, leaf in group]) for group in groups]
    root, above = tree_of([subroot for subroot, _ in trees])
    return sorted((str(i if known else None), leaf, subroot, root, "".join(path + top)) for group, (subroot, paths), top in zip(groups, trees, above)
                  for (known, i, leaf), path in zip(group, paths))


def found(docs):
    return sorted((str(row.doc_id), row.leaf, row.subroot, row.root, "".join(step.others for step in row.proof)) for row in proofs(docs).collect())


def rows_of(sizes):
    return [(1000 * k + 7 * i % 997, None if not k else f"s{k}é", "en" if i % 3 else None, i, prose(i, 3), "x", 1) for k, size in enumerate(sizes) for i in range(size)]


def test_proofs_equal_trees_built_row_by_row(spark):
    for sizes in ([17, 1, 300, 16], [1], [5], [257], [1] * 40):
        rows = rows_of(sizes)
        assert found(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected(rows), sizes


def test_odd_rows_have_a_fixed_place(spark):
    rows = rows_of([3, 30]) + [(None, "s1é", None, None, None, None, None)] * 2 + [(1000, "s1é", "en", 1, "", "x", 1), (None, None, None, None, "", "x", 1), (7, "", "en", 1, "a", "x", 1)]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected(rows)
    assert proofs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_changed_row_misses_the_root(spark):
    docs = spark.createDataFrame(rows_of([20, 40]), SCHEMA)
    text = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    rows = proofs(docs.withColumn("now", row_digest(*LEAF_COLUMNS[:4], text)), keep=("now",))
    assert rows.where((folded_root("now", "proof") == F.col("root")) != (F.col("doc_id") % 2 == 1)).count() == 0
    assert rows.where(folded_root("leaf", "proof") != F.col("root")).count() == 0
