"""Which trigrams a text must hold to match a regular expression, and an index to find such texts.

A query is a frozenset of trigrams that must all occur, or ("all", queries) or ("any", queries).
Trigrams are three bytes with A-Z as a-z, so one index serves patterns of either case.
"""

from __future__ import annotations

import functools
import itertools
from re import _constants as kinds
from re import _parser as patterns

import numpy as np

#: Alternatives that are followed word by word; beyond that, a place counts as unknown.
_MOST = 64
#: And so many where the same may follow again.
_FEW = 4
ALWAYS: frozenset = frozenset()


def _code(three: str) -> int:
    return int.from_bytes(three.encode("ascii"), "big")


def _held(texts: set[str]):
    """What a text must hold that has one of ``texts`` in it."""
    if min(map(len, texts)) < 3:
        return ALWAYS
    return _any([frozenset(_code(text[i : i + 3]) for i in range(len(text) - 2)) for text in sorted(texts)])


def _any(queries: list):
    return ALWAYS if ALWAYS in queries else queries[0] if len(queries) == 1 else ("any", tuple(queries))


def _all(queries: list):
    queries = [query for query in queries if query != ALWAYS]
    return ALWAYS if not queries else queries[0] if len(queries) == 1 else ("all", tuple(queries))


def _one_of(tokens) -> set[str] | None:
    """The characters of a set in brackets, if it names a few."""
    found: set[str] = set()
    for kind, value in tokens:
        if kind is kinds.LITERAL and value < 128:
            found.add(chr(value).lower())
        elif kind is kinds.RANGE and value[1] < 128 and value[1] - value[0] < _MOST:
            found |= {chr(x).lower() for x in range(value[0], value[1] + 1)}
        else:
            return None
    return found


def _read(tokens) -> tuple[set[str] | None, object]:
    """All texts that the tokens can match, or None if these are many, and the query that follows."""
    ends, needs, whole = {""}, [], True
    for kind, value in tokens:
        texts, query, last = None, ALWAYS, False
        if kind is kinds.LITERAL:
            texts = {chr(value).lower()} if value < 128 else None
        elif kind is kinds.IN:
            texts = _one_of(value)
        elif kind is kinds.AT:
            texts = {""}
        elif kind is kinds.SUBPATTERN:
            texts, query = _read(value[-1])
        elif kind is kinds.BRANCH:
            parts = [_read(part) for part in value[1]]
            query = _any([query for _, query in parts])
            texts = None if any(part is None for part, _ in parts) else set().union(*[part for part, _ in parts])
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
            least, most, inner = value
            texts, query = _read(inner)
            last = most > max(1, least)
            if not least:
                texts, query = texts | {""} if texts and not last else None, ALWAYS
            elif texts and len(texts) ** least <= (_FEW if last else _MOST):
                texts = {"".join(some) for some in itertools.product(texts, repeat=least)}
            else:
                texts = None
        if texts is None or len(ends) * len(texts) > _MOST:
            needs += [_held(ends), query]
            ends, whole = texts or {""}, False
        else:
            ends = {a + b for a, b in itertools.product(ends, texts)}
        if last and ends != {""}:
            needs.append(_held(ends))
            ends, whole = {""}, False
    needs.append(_held(ends))
    return ends if whole else None, _all(needs)


@functools.cache
def trigram_query(pattern: str):
    """The query that every text with a match of ``pattern`` meets; ALWAYS if no trigram is sure to occur."""
    return _read(patterns.parse(pattern))[1]


def trigrams_in(query) -> frozenset[int]:
    """All trigrams that a query names."""
    return query if isinstance(query, frozenset) else frozenset().union(*map(trigrams_in, query[1]))


class TrigramIndex:
    """For each wanted trigram, the numbers of the texts that hold it, in order."""

    def __init__(self, texts: list[bytes], wanted: frozenset[int]) -> None:
        self.size = len(texts)
        raw = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8)
        ends = np.cumsum([len(text) + 2 for text in texts])
        codes = np.array(sorted(wanted), np.int64)
        # Most places are ruled out by their first two bytes.
        pairs = np.zeros(1 << 16, bool)
        pairs[codes >> 8] = True
        at = np.flatnonzero(pairs[(raw[:-1].astype(np.uint16) << 8) | raw[1:]]) if len(raw) else np.zeros(0, np.int64)
        at = at[at < len(raw) - 2]
        found = (raw[at].astype(np.int64) << 16) | (raw[at + 1].astype(np.int64) << 8) | raw[at + 2]
        keep = np.isin(found, codes)
        both = np.unique((found[keep] << 32) | np.searchsorted(ends, at[keep], side="right"))
        cuts = np.searchsorted(both, [code << 32 for code in codes.tolist()] + [1 << 62])
        self.postings = {code: both[a:b] & 0xFFFFFFFF for code, a, b in zip(codes.tolist(), cuts, cuts[1:])}

    def matching(self, query) -> np.ndarray:
        """The numbers of the texts that meet ``query``."""
        if query == ALWAYS:
            return np.arange(self.size)
        if isinstance(query, frozenset):
            lists = sorted((self.postings[code] for code in query), key=len)
            return functools.reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), lists)
        join = np.union1d if query[0] == "any" else np.intersect1d
        return functools.reduce(join, map(self.matching, query[1]))
