"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows of one source are the leaves of a tree in which each node digests up to FAN nodes in a row; the
sources' roots are the leaves of another such tree.  A proof is the path from a row to the root: at each
step the other nodes of the run, and the row's own place among them.

Paths are built by pointer jumping.  Every node first holds one step and a pointer to its parent.  A
self-join then appends to each node's steps those of the node it points to and takes over that one's
pointer, which doubles the distance covered.  After a few joins every pointer has reached the root.
Rows of one run share their parent's path, so only the nodes above them take part; that is a
sixteenth of the rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import documents, written

FAN = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<place:int,others:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' texts, each with its length in bytes; a null counts as a dash."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def folded_root(digest: str | Column, proof: str | Column) -> Column:
    """The root that follows from a row's digest and its proof; another than the manifest's if either was changed."""
    def up(below: Column, step: Column) -> Column:
        before = 64 * step["place"]
        return F.sha2(F.concat(F.substr(step["others"], F.lit(1), before), below, F.substr(step["others"], before + 1)), 256)

    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, up)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 and the number of ``nodes`` in their ``tree``, by ``order``.

    Rows are sorted in ranges, so a tree of any size is spread over many tasks; only the number of rows
    of each tree in each range is added up.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("nodes"))
    return ranged.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _runs(nodes: DataFrame, level: str) -> DataFrame:
    """Each FAN nodes in a row as one node, with their digests and what else they hold in ``children``.

    A tree's only node is passed on as it is.
    """
    runs = (nodes.groupBy("tree", F.expr(f"place div {FAN}").alias("place"), "nodes")
            .agg(F.sort_array(F.collect_list(F.struct(F.expr(f"place % {FAN}").cast("int").alias("slot"), "digest", "node"))).alias("children")))
    return runs.select("tree", "place", F.expr(f"(nodes + {FAN - 1}) div {FAN}").alias("nodes"), F.concat_ws(":", F.lit(level), "place", "tree").alias("node"),
                       F.when(F.col("nodes") > 1, F.sha2(F.array_join("children.digest", ""), 256)).otherwise(F.col("children")[0]["digest"]).alias("digest"),
                       (F.col("nodes") > 1).alias("joined"), "children")


def _step(child: str) -> Column:
    """The step from a child of a run to the run, as a list; none from an only node, which is passed on."""
    every, place = F.array_join("children.digest", ""), F.col(f"{child}.slot")
    others = F.concat(F.substr(every, F.lit(1), 64 * place), F.substr(every, 64 * place + 65))
    return F.when(F.col("joined"), F.array(F.struct(place.alias("place"), others.alias("others")))).otherwise(F.array().cast(_STEPS))


def _climbed(nodes: DataFrame, most: int, level: str) -> tuple[DataFrame, DataFrame]:
    """The steps of all nodes to their parents, and the root of every tree, of at most ``most`` nodes."""
    columns = ["tree", "place", "nodes", "node", "digest"]
    steps, roots, height = [], [nodes.where("nodes = 1").select(*columns)], 0
    while most > 1:
        runs = written(_runs(nodes.where("nodes > 1"), f"{level}{height}"), "nodes")
        steps.append(runs.withColumn("child", F.explode("children")).select(F.col("child.node").alias("node"), F.col("node").alias("up"), _step("child").alias("steps")))
        roots.append(runs.where("nodes = 1").select(*columns))
        nodes, most, height = runs.select(*columns), -(-most // FAN), height + 1
    none = nodes.select("node", F.col("node").alias("up"), F.array().cast(_STEPS).alias("steps")).where("false")
    return functools.reduce(DataFrame.union, steps, none), functools.reduce(DataFrame.union, roots)


def _paths(steps: DataFrame, height: int) -> DataFrame:
    """All steps from each node to the root, by joins that double the distance until it covers ``height``."""
    distance = 1
    steps = written(steps, "paths")
    while distance < height:
        above = steps.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("passed"))
        joined = steps.join(above, "up", "left")
        steps = written(joined.select("node", F.col("next").alias("up"), F.concat("steps", F.coalesce("more", F.array().cast(_STEPS))).alias("steps"),
                                      F.coalesce("subroot", "passed").alias("subroot")), "paths")
        distance *= 2
    return steps.drop("up")


def _height(most: int) -> int:
    height = 0
    while most > 1:
        most, height = -(-most // FAN), height + 1
    return height


def proofs(docs: DataFrame, digest: Column | None = None, id_column: str = "doc_id", source_column: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot``, ``root`` and ``proof``, and the columns in ``keep``.

    ``leaf`` is ``digest``, by default that of the columns in LEAF_COLUMNS.  ``proof`` lists the steps to the root as structs
    of ``place``, the row's or its ancestor's place in a run, and ``others``, the digests of the rest of the
    run.  Leaves are ordered by id, then by digest, so that rows with equal or null ids have a fixed place;
    null sources come first.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("-"))
    held = F.struct(F.col(id_column).alias("id"), *keep)
    leaves = docs.select(tree.alias("tree"), F.col(id_column).alias("id"), (row_digest(*LEAF_COLUMNS) if digest is None else digest).alias("digest"), held.alias("node"))
    first = written(_runs(_placed(leaves, ["id", "digest"]).drop("id"), "row"), "leaves")
    most = FAN * (first.agg(F.max("nodes")).first()[0] or 0)
    steps, roots = _climbed(first.select("tree", "place", "nodes", "node", "digest"), -(-most // FAN), "source")
    subroots = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node", "digest"), ["source"]).drop("source")
    subroots = written(subroots, "subroots")
    count = subroots.count()
    more, top = _climbed(subroots, count, "top")
    root = top.first()
    passed = subroots.select("node", F.col("digest").alias("subroot"))
    links = steps.union(more).join(passed, "node", "left")
    paths = _paths(links, _height(most) + _height(count))
    rows = first.join(paths, "node", "left").withColumn("child", F.explode("children"))
    whole = F.lit(root["digest"] if root else None).cast("string")
    return rows.select(F.col("child.node.id").alias(id_column), F.col("child.digest").alias("leaf"), F.coalesce("subroot", whole).alias("subroot"), whole.alias("root"),
                       F.concat(_step("child"), F.coalesce("steps", F.array().cast(_STEPS))).alias("proof"), *[F.col(f"child.node.{name}") for name in keep])


def verified_documents(docs: DataFrame, found_leaf: Column) -> DataFrame:
    """The manifest of ``docs`` with digests of all proofs, and whether ``found_leaf``, the digest of each row
    as it is found later, still leads to the root."""
    rows = proofs(docs.withColumn("found_leaf", found_leaf), keep=("found_leaf",)).withColumn("folded_root", folded_root("found_leaf", "proof"))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof.others", ""), 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
