"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary file.

Pre-tokens that are pieces themselves, about half of running text, are looked up all at once in a
minimal perfect hash of the vocabulary: two small arrays and no stored keys to compare.  The others
are merged from their bytes, kept as a linked list with a heap of the pairs that could merge next,
and remembered per task process, up to a bound.

A perfect hash also answers for strings outside the vocabulary, so a 64-bit check value is kept per
piece.  Encoding then compares the decoded ids with the text, so the result never rests on hashes: a
text that differs is encoded again from its bytes.
"""

from __future__ import annotations

import heapq
import itertools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.pretokens import pretokens, read_ranks
from tripflow.llm.tables import documents
from tripflow.llm.wordhash import mix, span_hashes

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 300_000
#: Texts that are encoded at a time.
_TOGETHER = 500
_SEED = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PerfectHash:
    """Distinct 64-bit keys, each with a slot of its own among as many slots as there are keys.

    Keys fall into groups.  Large groups come first; each gets the first shift that sends its keys to
    free slots.  A group of one takes a free slot directly, stored as a negative number.
    """

    shifts: np.ndarray
    size: int

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        n = len(keys)
        table = cls(np.zeros(max(1, n // 3), np.int64), n)
        group = table._groups(keys)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(table.shifts) + 1))
        sizes = np.diff(bounds)
        taken = np.zeros(n, bool)
        tries = np.arange(1, 257)
        for g in np.argsort(-sizes, kind="stable"):
            members = keys[order[bounds[g] : bounds[g + 1]]]
            if len(members) < 2:
                break
            base = 0
            while not table.shifts[g]:
                slots = np.sort(table._slots(members[None, :], (tries + base)[:, None]), axis=1)
                free = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if free.any():
                    table.shifts[g] = tries[free.argmax()] + base
                    taken[slots[free.argmax()]] = True
                base += len(tries)
        single = np.flatnonzero(sizes == 1)
        table.shifts[single] = -1 - np.flatnonzero(~taken)[: len(single)]
        return table

    def _groups(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(20)) % np.uint64(len(self.shifts))

    def _slots(self, keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(keys + shifts.astype(np.uint64) * _SEED) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot for keys that were not built in."""
        shifts = self.shifts[self._groups(keys)]
        return np.where(shifts < 0, -1 - shifts, self._slots(keys, shifts))


class Vocabulary:
    """Pieces and ranks, with the perfect hash of all pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        ordered = sorted(ranks, key=ranks.get)
        self._sizes, self._starts = np.zeros((2, max(ranks.values()) + 1), np.int64)
        self._sizes[[ranks[piece] for piece in ordered]] = [len(piece) for piece in ordered]
        self._starts[:] = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(ordered), np.uint8)
        raw = np.frombuffer(b"".join(ranks), np.uint8)
        ends = np.cumsum([len(piece) for piece in ranks])
        keys = span_hashes(raw, np.append(0, ends[:-1]), ends)
        self._pairs = [-1] * (1 << 16)
        for piece, rank in ranks.items():
            if len(piece) == 2:
                self._pairs[piece[0] << 8 | piece[1]] = rank
        self.table = PerfectHash.build(keys)
        slots = self.table.find(keys)
        self.checks = np.zeros(len(keys), np.uint64)
        self.checks[slots] = keys
        self.ids = np.zeros(len(keys), np.int64)
        self.ids[slots] = list(ranks.values())
        self._young: dict[bytes, tuple[int, ...]] = {}
        self._old: dict[bytes, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_young": {}, "_old": {}}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token: the pair of neighbours with the lowest rank merges until none is left."""
        rank_of, n, pairs = self.ranks.get, len(piece), self._pairs
        bits = n.bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        wait = [pairs[a << 8 | b] for a, b in zip(piece, piece[1:])]  # rank of the pair that starts here
        wait.append(-1)
        heap = [rank << bits | i for i, rank in enumerate(wait) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            i = heapq.heappop(heap)
            rank, i = i >> bits, i & ((1 << bits) - 1)
            if wait[i] != rank:
                continue
            gone = after[i]
            after[i] = end = after[gone]
            wait[gone] = wait[i] = -1
            if end < n:
                before[end] = i
                wait[i] = rank = rank_of(piece[i : after[end]], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << bits | i)
            if i:
                left = before[i]
                wait[left] = rank = rank_of(piece[left:end], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << bits | left)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(out)

    def remember(self, piece: bytes) -> tuple[int, ...]:
        """As merge(), for a piece that is not among the latest ones."""
        if len(self._young) >= REMEMBERED:
            self._old, self._young = self._young, {}
        self._young[piece] = ids = self._old.get(piece) or self.merge(piece)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of one text; none for null and empty text."""
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.  Each different pre-token that isn't
        a piece is looked up or merged once."""
        cut = [pretokens(text) for text in texts]
        data = b"".join(part for part, _ in cut)
        shifts = np.cumsum([0, *[len(part) for part, _ in cut]])
        starts = np.concatenate([np.zeros(0, np.int64), *[bounds[:-1] + shift for (_, bounds), shift in zip(cut, shifts)]])
        tokens = np.array([len(bounds) - 1 for _, bounds in cut])
        if not data:
            return np.zeros(0, np.int32), tokens
        ends = np.append(starts[1:], len(data))
        keys = np.concatenate([span_hashes(np.frombuffer(part, np.uint8), bounds[:-1], bounds[1:]) for part, bounds in cut if part])
        slots = self.table.find(keys)
        missed = self.checks[slots] != keys
        _, first, kind = np.unique(keys[missed], return_index=True, return_inverse=True)
        begins, stops = starts[missed][first].tolist(), ends[missed][first].tolist()
        merged = [self._young.get(piece) or self.remember(piece) for piece in (data[i:j] for i, j in zip(begins, stops))]
        ids, sizes = self._laid_out(slots, missed, kind, merged)
        if self.decode(ids) != data:
            merged = [self.merge(data[i:j]) for i, j in zip(starts.tolist(), ends.tolist())]
            ids, sizes = np.fromiter(itertools.chain.from_iterable(merged), np.int32), np.array([len(x) for x in merged])
        return ids, np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(tokens))])

    def _laid_out(self, slots: np.ndarray, missed: np.ndarray, kind: np.ndarray, merged: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every pre-token in order, and their number for each."""
        pool = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(merged), np.int64)])
        lengths = np.array([len(x) for x in merged], np.int64)
        places, sizes = slots.copy(), np.ones(len(slots), np.int64)
        places[missed] = (len(self.ids) + np.cumsum(lengths) - lengths)[kind]
        sizes[missed] = lengths[kind]
        return pool[_stretched(places, sizes)].astype(np.int32), sizes

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        ids = np.asarray(ids, np.int64)
        return self._bytes[_stretched(self._starts[ids], self._sizes[ids])].tobytes()


def _stretched(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(int(sizes.sum())) + np.repeat(starts - ends + sizes, sizes)


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary in a rank file, ready for tasks.

    ``path`` may be anything Spark reads; by default it is the multilingual file in the folder that
    the environment variable TOKENIZER_DIR names.  Its size is bounded by the vocabulary's.
    """
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb") as file:
            lines = file.read()
    else:
        lines = spark.read.format("binaryFile").load(path).first()["content"]
    return spark.sparkContext.broadcast(Vocabulary(read_ranks(bytes(lines))))


def encoded(text: Column | str, words: Broadcast) -> Column:
    """Token ids of a text column as an array of int; none for null or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known, ids, sizes = words.value, [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for start in range(0, len(texts), _TOGETHER):
            part = known.encode_all(texts.slice(start, _TOGETHER).to_pylist())
            ids.append(part[0])
            sizes.append(part[1])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(ids)))

    return encode(text)


def decoded(ids: Column | str, words: Broadcast) -> Column:
    """The bytes that an array of token ids stands for; null for null, an error for unknown ids."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        ids, ends = rows.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())
        texts = [words.value.decode(part) for part in np.split(ids, ends[:-1])] if len(rows) else []
        return pc.if_else(rows.is_valid(), pa.array(texts, pa.binary()), None)

    return decode(ids)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of tokens, and digests of its ids and of the text decoded from them."""
    words = vocabulary(spark)
    ids = documents(spark, folder).select("doc_id", encoded("text", words).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(decoded("ids", words), 256).alias("decoded_sha256"))
