"""Ranked search against scoring every document in plain Python."""

import math
import random
import re

import pytest

from tidemark.llm import ranking

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
DOCS, ITEMS = "doc_id BIGINT, text STRING, terms INT", "item_id BIGINT, text STRING"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items, best=20):
    words = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    df = {}
    for _, w in words:
        for t in set(w):
            df[t] = df.get(t, 0) + 1
    out = []
    for item, text in items:
        scored = []
        for doc, w in words:
            m = 75 + 25 * len(w) * n // total if w else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * w.count(t) // (1000 * w.count(t) + 12 * m)) for t in terms(text) if t in df and t in w)
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents over few words: copies, ties, odd ones."""
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abcé9", k=rnd.randint(1, 3))) for _ in range(60)]
    draw = lambda n: "-".join(rnd.choices(words, weights=range(1, 61), k=n))
    docs = [(i, draw(rnd.choice([1, 3, 20, 60]))) for i in range(300)] + [(i, draw(5) if i < 402 else docs_text) for i in range(400, 440) for docs_text in ["ab Ab AB"]]
    docs += [(900, None), (901, ""), (902, "?! ..."), (903, words[3] * 2000), (904, f"{words[0]} " * 3000)]
    items = [(i, draw(rnd.randint(1, 12)).upper()) for i in range(25)] + [(50, "ab"), (51, None), (52, "nowhere else"), (53, "")]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_brute_force(spark, rows, monkeypatch, small):
    docs, items = rows
    if small:  # several buckets, searched in small parts
        monkeypatch.setattr(ranking, "BUCKET_TERMS", 700)
        monkeypatch.setattr(ranking, "PART_TERMS", 90)
    queries = spark.createDataFrame([*items, items[0]], ITEMS)
    got = ranking.rank_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], DOCS).repartition(4), queries, 60 if small else ranking.BLOCK_BYTES)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "cat", 0), (1, "cat", 0), (2, "dog", 0), (3, "cat dog", 0)], DOCS)
    items = spark.createDataFrame([(7, "cat"), (7, "cat"), (None, "dog")], ITEMS)
    got = sorted(((r.item_id, r.rank, r.doc_id) for r in ranking.rank_documents(docs, items).collect()), key=str)
    assert got == [(7, 1, 1), (7, 2, 1), (7, 3, 3), (None, 1, 2), (None, 2, 3)]
    assert ranking.rank_documents(docs.limit(0), items).count() == ranking.rank_documents(docs, items.limit(0)).count() == 0
