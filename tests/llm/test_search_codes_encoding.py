"""Ranked search, vector codes and byte-level encoding against plain versions, on small odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from odd_texts import no_documents, odd_documents, odd_rows
from pyspark.sql import functions as F

from basketry.llm import ranked_search
from basketry.llm.byte_pairs import PATTERN, ByteCodec, PrefixTokens, decode_ids, encode_texts
from basketry.llm.ranked_search import Block, search_documents
from basketry.llm.vector_codes import NearestEntry, code_vectors

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


# Ranked search

def term_counts(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))


def plain_search(docs, queries, best):
    """Score every document for every query: (query id, rank, document id, score)."""
    counted = [(id, term_counts(text)) for id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    result = []
    for name, text in queries:
        scores = []
        for id, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, n_words)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in term_counts(text) if c[t]), id is None, id))
        kept = sorted((x for x in scores if x[0] < 0), key=lambda x: (x[0], x[1], x[2] or 0))[:best]
        result += [(name, rank, id, -score) for rank, (score, _, id) in enumerate(kept, 1)]
    return Counter(result)


@pytest.mark.parametrize("best", [3, 50])
def test_search_odd_rows(spark, best):
    docs = [(r[0], r[1]) for r in odd_rows()]
    queries = [(1, docs[8][1]), (2, "ONE two b"), (3, None), (4, " -- "), (5, docs[13][1]), (6, "word é"), (None, "a")]
    asked = spark.createDataFrame([(*q, 1.0) for q in [*queries, queries[0]]], "item_id long, text string, score double")
    found = search_documents(odd_documents(spark), asked, best=best)
    assert Counter(map(tuple, found.collect())) == plain_search(docs, queries, best)


def test_search_in_several_passes_and_without_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    docs = [(i, f"w{i % 7} w{i % 5} w{i % 3} " * (1 + i % 4)) for i in range(300)]
    queries = [(i, f"w{i} w{i + 1} W2") for i in range(5)]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), asked, best=10)
    assert Counter(map(tuple, found.collect())) == plain_search(docs, queries, 10)
    assert search_documents(no_documents(spark), asked).count() == 0
    assert search_documents(odd_documents(spark), asked.limit(0)).count() == 0


def test_skipping_by_pair_bounds_loses_nothing():
    rng = np.random.default_rng(5)
    held = rng.random((200, 9)) < np.linspace(0.9, 0.05, 9)
    doc, term = np.nonzero(held)
    impact = rng.integers(1, 50, len(doc)) * (term + 1)
    block = Block(term, doc, impact, 200, 9)
    scores = np.bincount(doc, impact, 200)
    row = list(range(9))
    pairs = list(zip(row[::2], row[1::2]))
    for pair in pairs:
        block.intersect(*pair)
    for a, b in pairs:
        both = held[:, a] & held[:, b]
        together = [sum(impact[(doc == d) & np.isin(term, (a, b))]) for d in np.flatnonzero(both)]
        assert block.bound(a, b) == max([*together, block.most[a], block.most[b]])
    for least in (1, 200, 500, 800, 5000):
        found, reached = block.best(row, pairs, least, 20)
        want = sorted((-s, d) for d, s in enumerate(scores) if s >= least)[:20]
        assert [(-s, d) for d, s in zip(found, reached)] == want


# Vector codes

def test_nearest_entries_are_exact():
    rng = np.random.default_rng(2)
    for n, width, spread in [(1, 3, 5), (70, 2, 4), (256, 16, 300)]:
        book, x = rng.integers(-spread, spread, (n, width)), rng.integers(-3 * spread, 3 * spread, (500, width))
        apart = ((x[:, None] - book) ** 2).sum(axis=2)
        code, error = NearestEntry(book)(x)
        assert (code == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()


def plain_codes(vectors, parts, entries, rounds):
    """Codes and errors of vectors in the order of their ids."""
    steps = np.floor(np.array(vectors, np.float32).astype(np.float64) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(steps, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            code = apart.argmin(axis=1)
            for e in set(code) if turn < rounds else ():
                book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors = errors + apart.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1).tolist(), errors.tolist(), np.array(books)


def test_vector_codes(spark):
    rng = random.Random(4)
    good = [(i, [rng.choice([-1.5, 0.0, 0.3, 2.25, rng.gauss(0, 1)]) for _ in range(8)]) for i in range(120)]
    good[50] = (50, good[3][1])
    bad = [(200, None), (201, []), (202, [None] * 8), (203, [float("nan")] * 8), (204, [0.0] * 7 + [float("inf")]),
           (205, [1e30] * 8)]
    rows = [(*r, "x", 1) for r in [*good, *bad]]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, error int").repartition(5)
    coded, books = code_vectors(df, parts=4, entries=10, rounds=3)
    codes, errors, want = plain_codes([v for _, v in good], 4, 10, 3)
    assert sorted(map(tuple, coded.collect())) == [(i, c, e) for (i, _), c, e in zip(good, codes, errors)]
    assert (books == want).all()
    repeated = code_vectors(df.unionByName(df), parts=4, entries=300, rounds=0)[0]
    assert repeated.count() == 2 * len(good) and repeated.agg(F.max("error")).first()[0] == 0
    assert code_vectors(df.where("vec_id >= 200"))[0].count() == 0


# Byte-level encoding

@pytest.fixture(scope="module")
def codec():
    return ByteCodec(VOCABULARY)


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=codec.pairs.ranks, special_tokens={})


def test_encoding_agrees_with_the_library(codec, library):
    rng = random.Random(6)
    parts = ["a", "in", "tion", " ", "  ", "\n", "é", "中", "12", "'s", "'ll", "--", "<|endoftext|>", "\x1c", " ", "՘",
             "\U00011de0", "\U0001f600", *(chr(rng.randrange(0x20, 0xD000)) for _ in range(60))]
    texts = ["".join(rng.choice(parts) * rng.choice([1, 1, 1, 9]) for _ in range(rng.randrange(30))) for _ in range(2000)]
    texts += ["", "ab" * 30_000, " " * 5000 + "x"]
    for text, packed in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(packed, np.int32)
        assert ids.tolist() == library.encode_ordinary(text), text[:50]
        assert codec.decode(ids) == text.encode()


def test_appends_and_edits_keep_the_other_prefixes(codec):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdeinorst") for _ in range(n)).encode()
    table = PrefixTokens(codec.pairs, letters(2000))
    for _ in range(40):
        start = rng.randrange(len(table.data))
        end = min(len(table.data), start + rng.randrange(6))
        redone = table.replace(start, end, letters(rng.randrange(6)))
        table.append(letters(3))
        assert redone <= max(400, len(table.data) - start) and len(table.last) == len(table.data) + 1
        assert table.last == PrefixTokens(codec.pairs, table.data).last
    assert table.replace(5, 6, b"q") < 400


def test_encoding_odd_rows(spark, library):
    docs = odd_documents(spark)
    encoded = encode_texts(docs, VOCABULARY).withColumn("text", F.lit("kept"))
    decoded = decode_ids(encoded.withColumn("copy", F.col("ids")), VOCABULARY)
    want = Counter((r[0], tuple(library.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in odd_rows())
    assert Counter((r["doc_id"], tuple(r["copy"]), bytes(r["data"])) for r in decoded.collect()) == want
    assert decode_ids(encode_texts(no_documents(spark), VOCABULARY), VOCABULARY).count() == 0
