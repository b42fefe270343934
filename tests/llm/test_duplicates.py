"""Near-duplicate documents, lines and passages against comparisons of all pairs."""

import itertools
import random

from corpora import SCHEMA, changed, prose
from tripflow.llm.components import components
from tripflow.llm.line_duplicates import line_groups, without_repeated_lines
from tripflow.llm.near_duplicates import FAR_REACH, candidates, near_duplicates, signatures


def smallest_reachable(nodes, links):
    root = {node: node for node in nodes}
    changing = True
    while changing:
        changing = False
        for a, b in links:
            low = min(root[a], root[b])
            changing |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (500, 501), (501, 500)]
    found = {row.node: row.root for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for link in links for x in link if x is not None}, [link for link in links if None not in link])
    assert found == {node: root for node, root in want.items() if node != root}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def word_runs(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_document_groups_equal_all_pairs(documents, no_documents):
    rows = [row for row in documents.collect() if row.doc_id is not None]
    sets = {row.doc_id: word_runs(row.text, 5) for row in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]]
    want = smallest_reachable(sets, links)
    found = near_duplicates(documents).collect()
    assert len(found) == documents.count()
    assert {row.doc_id: row.component_id for row in found if row.doc_id is not None} == want
    assert all(row.component_id is None and row.kept for row in found if row.doc_id is None)
    assert all(row.kept == (row.doc_id is None or row.doc_id == row.component_id) for row in found)
    assert {row.doc_id: row.n_shingles for row in found if row.doc_id is not None} == {i: len(x) for i, x in sets.items()}
    assert near_duplicates(no_documents).count() == 0


def test_document_pairs_in_a_crowd_below_the_threshold(spark):
    """400 texts about 0.7 alike, most far apart in any one order, among them 20 pairs that are closer."""
    base, rows = prose(1, 200), []
    for i in range(400):
        rows.append((i, changed(base, i, 0.035)))
    rows += [(2000 + i, f"{rows[i][1]} {prose(5000 + i, 12)}") for i in range(20)]
    sets = {i: word_runs(text, 5) for i, text in rows}
    found = {row.doc_id: row.component_id for row in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    assert all(found[a] == found[b] for a, b in links if b >= 2000 and b - a == 2000)
    assert sum(found[i] != want[i] for i in sets) <= 2


def test_only_documents_with_much_in_common_are_a_crowd(spark):
    """A line that all documents share brings them together in some orders, but leaves no links to look for."""
    def crowd(texts):
        signed = signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text", 5)
        return candidates(signed.withColumn("root", signed.doc), FAR_REACH, 80, crowds=True).where("a = b").count()

    assert crowd([f"{prose(1, 30)} {prose(10 + i, 60)}" for i in range(60)]) == 0
    assert crowd([changed(prose(1, 200), i, 0.03) for i in range(200)]) > 100


def test_lines_keep_one_of_each_group(spark, no_documents):
    common, near = prose(1, 30), prose(2, 40)
    texts = [f"{common}\n{prose(10 + i, 20)}\n\n{changed(near, i, 0.03)}" for i in range(12)]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(50, None, "x", 1), (51, "", "x", 1), (52, f"  {common} ", "x", 1), (None, common, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    lines = line_groups(docs).collect()
    assert [(row.doc_id, row.line_no) for row in lines if row.kept and row.line_no == 0] == [(0, 0)]
    assert all(row.kept for row in lines if row.line_no == 1)
    sets = {i: {line[j : j + 5] for j in range(len(line) - 4)} for i, line in enumerate(text.split("\n")[3] for text in texts)}
    root = smallest_reachable(sets, [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    assert {row.doc_id for row in lines if row.kept and row.line_no == 3} == set(root.values()) and len(set(root.values())) < 6
    left = {row.doc_id: row.text for row in without_repeated_lines(docs).collect()}
    assert left[0] == texts[0] and left[5] == f"{prose(15, 20)}\n" and left[50] is None and left[51] == "" and left[52] == ""
    assert without_repeated_lines(docs).columns == docs.columns
    assert line_groups(no_documents).count() == 0


def test_lines_of_different_texts_under_one_id_are_apart(spark):
    common, alone = prose(1, 12), prose(2, 12)
    rows = [(1, common, "a", "b"), (2, f"{common}\n{alone}", "a", "b"), (2, f"{prose(3, 12)}\n{common}", "a", "b"), (2, f"{prose(3, 12)}\n{common}", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_doc string, gone_lines string")
    assert sorted(row.text for row in without_repeated_lines(docs).collect()) == sorted([common, alone, prose(3, 12), prose(3, 12)])


def assert_line_groups_equal_all_pairs(spark, texts):
    found = {row.doc_id: row.line_group for row in line_groups(spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)).collect()}
    sets = [{text[j : j + 5] for j in range(len(text) - 4)} for text in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(range(len(texts)), links)
    first = {}
    for i in range(len(texts)):
        first.setdefault(found[i], i)
    assert {i: first[found[i]] for i in found} == root and len(links) >= len(texts) // 4


def test_near_lines_meet_in_a_crowd_of_one_template(spark):
    # The template and the numbers filled in are made up for this test.
    template = [word for word in prose(3, 60).split() if len(word) > 5][:10]
    texts = []
    for i in range(200):
        filled = [f"{i * 7919 % 100_003:05d}{i * 104_729 % 1_000_003:07d}", f"{i * 15_485_863 % 10**9:09d}{i:04d}"]
        texts += [" ".join([*template[:4], filled[0], *template[4:8], filled[1], *template[8:], end]) for end in ("one", "two")]
    assert_line_groups_equal_all_pairs(spark, texts)


def test_short_lines_with_one_changed_letter_are_near(spark):
    # Made-up lines, each with a copy that has one letter replaced on purpose.
    texts = []
    for i in range(150):
        line = " ".join([word for word in prose(i + 1000, 60).split() if len(word) > 7][:5])
        texts += [line, line[: 9 + i % 25] + "Z" + line[10 + i % 25 :]]
    assert_line_groups_equal_all_pairs(spark, texts)
