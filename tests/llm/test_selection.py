"""Languages, quality, URLs, benchmark passages, fingerprints and the pipeline on small made-up rows."""

import math

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from corpora import SCHEMA, changed, prose
from tripflow.llm import decontamination, fingerprints, language, quality, url_rules


def test_languages_of_held_out_texts(spark, documents, no_documents):
    rows = [(prose(i, 80, lang), lang) for i in range(60) for lang in ("en", "fr")] + [(None, "en"), ("abc", None), ("123", "fr")]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(prose(i, 30, lang), lang) for i in range(900, 930) for lang in ("en", "fr")], "text string, lang string")
    assert texts.where(language.language_of("text", profiles)["lang"] != F.col("lang")).count() == 0
    found = {row.doc_id: row.x for row in documents.select("doc_id", language.language_of("text", profiles).alias("x")).collect()}
    assert all(found[i] == ("und", 0.0) for i in (400, 401, 402, 406)) and found[405].lang == "en"
    assert language.learn_profiles(no_documents.withColumn("lang", F.lit("en"))) == {}
    assert documents.where(language.language_of("text", {})["lang"] != "und").count() == 0


def test_quality_tells_noise_from_prose(spark):
    noise = [" ".join(f"{word}$$$" for word in prose(i, 60).split()) for i in range(80)]
    rows = [(prose(i, 60), 1) for i in range(80)] + [(text, 0) for text in noise] + [(None, None), ("", 1)]
    table = spark.createDataFrame(rows, "text string, label int").select("label", quality.statistics_of("text").alias("statistics"))
    scores = table.select("label", quality.quality_score("statistics", quality.fit_discriminant(table)).alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert np.mean([(row.score >= 0.5) == bool(row.label) for row in scores if row.label is not None]) > 0.95
    one_class = quality.fit_discriminant(table.where("label = 1"))
    assert one_class.score(np.zeros((1, len(quality.STATISTICS))))[0] > 0.9
    assert quality.fit_discriminant(table.where("label = 5")).score(np.zeros((1, len(quality.STATISTICS))))[0] == 0.5


def test_longest_url_rule_wins(spark):
    urls = {"http://WWW.Example.com/en/1?x": "www.example.com/en/", "https://m.example.com/en/": "example.com/en/", "http://a.net/fr/x#y": "net/fr/",
            "http://example.com/de/": "com/", "http://example.com": None, "http://xnet/es/": None, "example.com/en/": None, None: None, "http://net/es/?": "net/es/"}
    rows = [(i, url, "x", "y") for i, url in enumerate(urls)] + [(0, [*urls][0], "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    found = url_rules.judge_urls(pages, spark.sql(url_rules.RULES)).collect()
    assert sorted((row.page_id, row.rule or "") for row in found) == sorted((row[0], urls[row[1]] or "") for row in rows)
    assert {row.verdict for row in found if row.rule in ("example.com/en/", "net/fr/", "net/es/")} == {"block"}
    assert {row.verdict for row in found if row.rule in (None, "com/", "www.example.com/en/")} == {"allow"}
    none = spark.sql(url_rules.RULES).limit(0)
    assert url_rules.judge_urls(pages, none).where("verdict = 'allow' and rule is null").count() == len(rows)


def test_benchmark_passages_survive_two_replaced_words(spark, documents, no_documents):
    item = prose(70, 40).split()
    edited = item[:13] + ["x"] + item[14:22] + ["y"] + item[23:]
    rows = [(1, prose(71, 50) + " " + " ".join(edited) + " " + prose(72, 50)), (2, " ".join(item[5:18])), (3, prose(73, 200)), (4, " ".join(item[5:12])), (5, None)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "a b"), (9, " ".join(item))], "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.benchmark_overlaps(docs, items).collect()}
    assert sorted(found) == [1, 2]
    assert (found[1].item_id, found[1].first_word, found[1].n_words, found[1].n_equal) == (9, 50, 40, 38)
    assert decontamination.benchmark_overlaps(no_documents, items).count() == 0
    assert decontamination.benchmark_overlaps(documents, items.limit(0)).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def test_fingerprint_likeness():
    texts = [prose(i, 400) for i in range(20)]
    edits = [changed(text, 1, 0.02) for text in texts]
    prints, others = [fingerprints.fingerprint(x) for x in texts], [fingerprints.fingerprint(x) for x in edits]
    assert np.median(fingerprints.likeness(prints, others)) > 0.6 and fingerprints.likeness(prints, prints).min() == 1
    assert fingerprints.likeness(prints, prints[1:] + prints[:1]).max() < 0.3
    for a, b in zip(prints, others):
        pairs = [(a.split(":")[i], b.split(":")[i]) for i in (1, 2)]
        if a.split(":")[0] == b.split(":")[0] and a != b:
            assert math.isclose(fingerprints.likeness([a], [b])[0], max(1 - edit_distance(x, y) / (len(x) + len(y)) for x, y in pairs))
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == "3::"


def test_next_rows_follow_descending_ids(spark, no_documents):
    ids = [*range(0, 200, 7), 10**12, -5]
    rows = fingerprints.with_next_row(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5), "doc_id", "text")
    order = sorted(ids, reverse=True)
    assert {row.doc_id: int(row.next_text) for row in rows.collect()} == dict(zip(order, order[1:] + order[:1]))
    assert fingerprints.with_next_row(no_documents, "doc_id", "text").count() == 0


def test_next_rows_with_null_and_equal_ids(spark):
    def following(ids):
        rows = spark.createDataFrame([(x, str(i)) for i, x in enumerate(ids)], "doc_id long, text string")
        return {row.text: row.next_text for row in fingerprints.with_next_row(rows, "doc_id", "text").collect()}

    found = following([5, None, 9, 5])
    assert found["2"] in ("0", "3") and found["1"] == "2" and sorted(found.values()) == ["0", "1", "2", "3"]
    assert sorted(following([None, None]).values(), key=str) in (["0", None], ["1", None])


def test_pipeline_keeps_clean_documents(spark, documents, tmp_path):
    folder, item = str(tmp_path), prose(800, 30)
    leak = spark.createDataFrame([(900, prose(801, 90) + " " + item), (901, prose(802, 90))], "doc_id long, text string")
    docs = documents.where("doc_id is not null").select("doc_id", "text").union(leak)
    docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {row.doc_id: row.token_ids for row in corpus_pipeline.run(spark, folder).collect()}
    assert {1, 200, 305, 405, 901} <= set(kept) and not {100, 101, 400, 401, 402, 406, 900} & set(kept)
    assert all(kept.values())
