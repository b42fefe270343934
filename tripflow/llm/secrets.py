"""Credentials in texts, found through an inverted index of trigrams.

A rule is a regular expression.  From each one follows which trigrams a text must hold to match it.
Every task indexes the texts of its batches by these trigrams, intersects their postings, and runs a
rule only on the texts that remain.  The index never leaves the task, so nothing is shuffled.  A rule
for which no trigram is sure, such as one for long hexadecimal numbers, runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import documents
from tripflow.llm.trigrams import TrigramIndex, trigram_query, trigrams_in


class Rule(NamedTuple):
    """Matches of ``pattern`` count if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGNED = Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 18)
HEXADECIMAL = Rule("hex", r"[0-9a-f]{16,}")
RULES = (
    ASSIGNED,
    ACCESS,
    HEXADECIMAL,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"[a-z]{2,12}://[^\s/:@]{1,64}:([^\s/:@]+)@", 1, 6),
)
#: Texts are indexed together until they have so many bytes.
_BYTES = 1 << 24


def spans_of(texts: Sequence[bytes], rules: Sequence[Rule]) -> list[list[tuple[str, int, int]]]:
    """For each text, its matches as (kind, start, end) in characters, by start and then as ``rules`` are listed."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    index = TrigramIndex(list(texts), frozenset().union(*map(trigrams_in, queries)))
    found: dict[int, list[tuple[int, int, int]]] = {}
    decoded: dict[int, str] = {}
    for place, (rule, query) in enumerate(zip(rules, queries)):
        search = re.compile(rule.pattern).finditer
        for i in index.matching(query).tolist():
            if i not in decoded:
                decoded[i] = texts[i].decode("utf-8", "replace")
            for match in search(decoded[i]):
                start, end = match.span(rule.group)
                if end - start >= rule.least:
                    found.setdefault(i, []).append((match.start(), place, match.end()))
    return [[(rules[place].kind, start, end) for start, place, end in sorted(found.get(i, []))] for i in range(len(texts))]


def _search(rules: Sequence[Rule]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, texts = 0, 0, []
            for i, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= _BYTES or i == batch.num_rows:
                    spans = spans_of(texts, rules)
                    kinds, starts, ends = [*zip(*(span for some in spans for span in some))] or ((), (), ())
                    fields = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["kind", "start", "end"])
                    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, spans)]).astype(np.int32), fields)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:i], lists], ["id", "secrets"])
                    start, size, texts = i, 0, []

    return search


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its id and ``secrets``, structs of kind, start and end in characters.

    Matches of one rule don't overlap; those of different rules may.  They are ordered by start, then as
    ``rules`` lists the kinds.  Null and empty texts have none.  Ids may be null or repeat, and other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_search(rules), f"id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents, counted by kind, with a digest of the three plain kinds' places."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    plain = [rule.kind for rule in (ASSIGNED, ACCESS, HEXADECIMAL)]
    counts = [F.expr(f"cast(size(filter(secrets, span -> span.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in plain]
    return secrets(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda span: span["kind"].isin(plain))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
