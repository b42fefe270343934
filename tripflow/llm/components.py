"""Connected components of a link table: union-find as repeated DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")),
                    F.bit_xor(F.xxhash64("root", "node"))).first()
    return tuple(row)


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node that each linked node can reach.

    Roots themselves and nodes without a link to another node are absent, as are links with a null end.  Each turn hooks
    every node to the smallest neighbour of its neighbours (first for larger neighbours, then for
    smaller ones), which halves the distances to the roots or better; it ends when a turn changes
    nothing.  A component of any size only adds rows, never a long list in one row, and minima are
    taken per task before they are shuffled.
    """
    kind = links.schema[left].dataType
    edges = (links.select(F.greatest(left, right).cast(kind).alias("node"), F.least(left, right).cast(kind).alias("root"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct())
    edges = written(edges, "links")
    state = _state(edges)
    while state[0]:
        both = edges.select("node", "root").union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        upward = (both.where(F.col("other") > F.col("node")).join(least, "node")
                  .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        upward = written(upward, "links")
        least = upward.groupBy("node").agg(F.min("root").alias("low"))
        downward = (upward.join(least, "node").where(F.col("root") != F.col("low"))
                    .select(F.col("root").alias("node"), F.col("low").alias("root")))
        edges = written(downward.union(least).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges
