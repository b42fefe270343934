"""Token counts by greedy longest match, without building the tokens.

The vocabulary's pieces form a trie over bytes.  Where no piece goes on with the next byte, a failure
link leads to the trie node of what remains once the longest pieces so far are taken off, and the
number of those pieces is known beforehand.  Each byte so costs one step at most through a table that
has all links resolved: the next node, and the count of pieces that were taken off on the way.

All pre-tokens of a text advance together, one byte a turn.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.pretokens import pretokens, read_ranks
from tripflow.llm.tables import documents

ENGLISH_RANKS = "byte_bpe_50k.tiktoken"
#: With fewer pre-tokens left than this, they advance one by one.
_FEW = 6


class PieceCounter:
    """Counts greedy longest-match pieces.  The vocabulary must hold every single byte in use.

    ``steps[node, byte]`` is the next node with, in the bits from 24 up, the pieces completed by the
    step.  Nodes without children need no row: they are replaced by the node their failure link leads
    to, with that link's pieces.  ``last[node]`` counts the pieces that remain when a word ends there.
    """

    def __init__(self, pieces: list[bytes]):
        known = set(pieces)
        prefixes = {piece[:i] for piece in known for i in range(len(piece) + 1)}
        order = sorted(prefixes, key=len)
        number = {prefix: i for i, prefix in enumerate(order)}
        children: list[list[int]] = [[] for _ in order]
        for prefix in order[1:]:
            children[number[prefix[:-1]]].append(number[prefix])
        # Of each node: where its failure link leads, and how many pieces the link takes off; -1: nowhere.
        link, popped = [-1] * len(order), [0] * len(order)
        for node, prefix in enumerate(order[1:], 1):
            if prefix in known:
                link[node], popped[node] = 0, 1
                continue
            at, count = link[number[prefix[:-1]]], popped[number[prefix[:-1]]]
            while at >= 0 and (below := number.get(order[at] + prefix[-1:])) is None:
                at, count = link[at], count + popped[at]
            if at >= 0:
                link[node], popped[node] = below, count
        self._build(order, children, link, popped)

    def _build(self, order: list[bytes], children: list[list[int]], link: list[int], popped: list[int]) -> None:
        inner = [node for node in range(len(order)) if children[node]]
        row = {node: i for i, node in enumerate(inner)}

        def settled(node: int) -> int:
            """A node as a table entry; a leaf as what its failure link leads to."""
            count = 0
            while node not in row:
                node, count = link[node], count + popped[node]
            return row[node] | count << 24

        steps = np.zeros((len(inner), 256), np.int64)
        last = np.zeros(len(inner), np.int64)
        for i, node in enumerate(inner):
            if node and link[node] >= 0:
                target = settled(link[node])
                count = popped[node] + (target >> 24)
                steps[i] = steps[target & 0xFFFFFF] + (count << 24)
                last[i] = last[target & 0xFFFFFF] + count
            for child in children[node]:
                steps[i, order[child][-1]] = settled(child)
        # Half the size does unless one step completes 128 pieces or more.
        self.steps, self.last = steps.astype(np.int32) if steps.max(initial=0) < 1 << 31 else steps, last

    def count(self, text: str | None) -> int:
        """The number of pieces in all pre-tokens of a text; 0 for null and empty text."""
        data, bounds = pretokens(text)
        if not data:
            return 0
        raw = np.frombuffer(data, np.uint8)
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        at, sizes = bounds[:-1][order], sizes[order]
        nodes, total = np.zeros(len(at), np.int64), 0
        longer = len(at) - np.searchsorted(sizes[::-1], np.arange(int(sizes[0])), side="right")
        for i, left in enumerate(longer.tolist()):
            if left < _FEW:
                return total + int(self.last[nodes[left:]].sum()) + sum(
                    self._rest(data, int(nodes[j]), int(at[j]) + i, int(at[j] + sizes[j])) for j in range(left))
            step = self.steps[nodes[:left], raw[at[:left] + i]]
            nodes[:left] = step & 0xFFFFFF
            total += int((step >> 24).sum())
        return total + int(self.last[nodes].sum())

    def _rest(self, data: bytes, node: int, start: int, end: int) -> int:
        total, item = 0, self.steps.item
        for byte in data[start:end]:
            step = item(node, byte)
            node, total = step & 0xFFFFFF, total + (step >> 24)
        return total + int(self.last[node])


def piece_counter(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The counter for a rank file, ready for tasks; by default the English one in TOKENIZER_DIR.

    Its size depends on the vocabulary alone: a KiB for each piece that others continue.
    """
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], ENGLISH_RANKS), "rb") as file:
            lines = file.read()
    else:
        lines = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return spark.sparkContext.broadcast(PieceCounter([*read_ranks(lines)]))


def piece_count(text: Column | str, counter: Broadcast) -> Column:
    """The number of greedy longest-match pieces of a text column; 0 for null and empty text."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([counter.value.count(value.as_py()) for value in texts], pa.int64())

    return count(text)


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of greedy pieces of every document."""
    return documents(spark, folder).select("doc_id", piece_count("text", piece_counter(spark)).alias("n_pieces"))
