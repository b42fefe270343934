"""Repeated words against a search of all periods, on made-up texts."""

import random

from corpora import SCHEMA, prose
from tripflow.llm.repetitions import collapsed, repetitions, runs_of


def all_runs(words, least_words, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_words, least_repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_all_periods():
    pick = random.Random(5)
    texts = []
    for i in range(400):
        words = [pick.choice([b"a", b"b", b"c"][: 1 + i % 3]) for _ in range(pick.randint(0, 40))]
        part = [pick.choice([b"a", b"b"]) for _ in range(pick.randint(1, 7))]
        texts.append(words + part * pick.randint(1, 9) + words[: pick.randint(0, 5)])
    for least_words, least_repeats in ((6, 4), (2, 2), (9, 3)):
        assert runs_of(texts, least_words, least_repeats) == [all_runs(words, least_words, least_repeats) for words in texts]


def test_first_period_of_each_run_is_kept(spark, documents, no_documents):
    chorus = "la di da "
    rows = [(1, f"x {chorus * 5}end"), (2, "no " * 3000), (3, "a b " * 4), (4, "one\ttwo\n one two"), (4, None), (None, "\n"), (5, prose(1, 20_000))]
    found = {(row.doc_id, len(row.collapsed_text)): row for row in repetitions(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)).collect()}
    assert found[1, 14].collapsed_text == "x la di da end" and [tuple(run) for run in found[1, 14].runs] == [(1, 15, 3)]
    assert found[2, 2].collapsed_text == "no" and [tuple(run) for run in found[2, 2].runs] == [(0, 3000, 1)]
    assert found[3, 15].runs == [] and found[4, 15].collapsed_text == "one two one two"
    assert found[4, 0].runs == [] and found[None, 0].runs == [] and found[5, len(rows[-1][1])].runs == []
    assert repetitions(documents).count() == documents.count() and repetitions(no_documents).count() == 0


def test_overlapping_runs_collapse_together():
    words = b"a a a a a a b a b a b a b".split()
    runs = runs_of([words], 6, 4)[0]
    assert runs == [(0, 6, 1), (5, 8, 2)] and collapsed(words, runs) == b"a b"
