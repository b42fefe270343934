"""Token ids and counts against a public tokenizer library and plain greedy matching."""

import os
import random

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tripflow.llm import byte_pairs, piece_counts
from tripflow.llm.pretokens import pretokens, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "the", "'s", "'re", "'", " ", "  ", "\n", "é", "字", "\U0001F600", "1", "½", "ing", "!", "\x1c", "=====", "क"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MULTILINGUAL_RANKS), "rb") as file:
        return read_ranks(file.read())


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return ["", " ", "x" * 5000, *["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 25))) for _ in range(3000)]]


def test_pretokens_follow_the_pattern(texts):
    for text in texts:
        data, bounds = pretokens(text)
        assert [data[a:b].decode() for a, b in zip(bounds, bounds[1:])] == regex.findall(PATTERN, text)


def test_ids_equal_the_library_s(ranks, texts):
    words = byte_pairs.Vocabulary(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in texts:
        ids = words.encode(text)
        assert ids == library.encode_ordinary(text)
        assert words.decode(ids) == text.encode()


def test_perfect_hash_gives_each_key_a_slot(ranks):
    table = byte_pairs.Vocabulary(ranks).table
    assert table.size == len(ranks)


def test_round_trip_of_all_rows(spark, documents, no_documents):
    words = byte_pairs.vocabulary(spark)
    rows = documents.select("text", byte_pairs.encoded("text", words).alias("ids"))
    rows = rows.withColumn("back", byte_pairs.decoded("ids", words).cast("string"))
    assert rows.where(F.coalesce("text", F.lit("")) != F.col("back")).count() == 0
    assert rows.where("text is null and size(ids) = 0").count() == 1
    assert no_documents.select(byte_pairs.encoded("text", words)).count() == 0


def greedy(text, pieces):
    data, bounds = pretokens(text)
    count = 0
    for start, end in zip(bounds, bounds[1:]):
        while start < end:
            start = next(cut for cut in range(end, start, -1) if data[start:cut] in pieces)
            count += 1
    return count


def test_counts_equal_greedy_matching():
    pick = random.Random(5)
    for _ in range(300):
        pieces = {b"a", b"b", b"c", *("".join(pick.choice("abc") for _ in range(pick.randint(2, 6))).encode() for _ in range(pick.randint(0, 12)))}
        counter = piece_counts.PieceCounter([*pieces])
        for _ in range(10):
            text = "".join(pick.choice("abc") for _ in range(pick.randint(0, 40)))
            assert counter.count(text) == greedy(text, pieces)


def test_one_step_can_complete_many_pieces():
    counter = piece_counts.PieceCounter([b"a", b"b", b"a" * 150])
    assert counter.count("a" * 149 + "b") == 150 and counter.count("a" * 151) == 2


def test_counts_of_all_rows(spark, documents):
    rows = documents.select("doc_id", piece_counts.piece_count("text", piece_counts.piece_counter(spark)).alias("n")).collect()
    assert {row.doc_id: row.n for row in rows}[400] == 0 and len(rows) == documents.count()
