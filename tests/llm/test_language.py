"""Language identification: the parse against brute force, and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import language


def greedy_phrases(text: bytes, sample: bytes) -> int:
    n, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        n, at = n + 1, at + size
    return n


def automaton(name, sample):
    return {"lang": name, "n_bytes": len(sample), **dict(zip(("state", "byte", "next"), language.suffix_automaton(sample), strict=True))}


def test_phrases_equal_a_greedy_search():
    rnd = random.Random(4)
    samples = [bytes(rnd.choices(b"ab c", k=300)), bytes(rnd.choices(b"bcd", k=50)), b"\xc3\xa9a"]
    parser = language.Parser([automaton(str(i), s) for i, s in enumerate(samples)])
    texts = [bytes(rnd.choices(b"abcd x", k=n)) for n in (0, 1, 40, 511, 512, 1300)]
    want = [[sum(greedy_phrases(t[i : i + language.WINDOW], s) for i in range(0, len(t), language.WINDOW)) for s in samples] for t in texts]
    assert parser.phrases([np.frombuffer(t, np.uint8) for t in texts]).tolist() == want


def test_only_letters_and_breaks_are_left():
    got = [t.tobytes().decode() for t in language.plain_texts(pa.array(["&& Été,  L'a\n9", None, "", "***"]))]
    assert got == ["été l a ", "", "", ""]


def test_held_out_documents_get_their_language(spark, root):
    documents = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    langs = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    rows = language.predict_languages(documents).collect()
    held = [r for r in rows if r.held_out and langs[r.doc_id]]
    assert len(rows) == len(langs) and len(held) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) / len(held) > 0.97


def test_odd_texts_and_tables(spark):
    made = [(i, t, lang, "x") for i, (t, lang) in enumerate([("the cat sat on the mat", "en"), ("le chat est sur le tapis", "fr"), ("the dog sat", None), (None, "en"), ("12 !", "fr"), ("", None), ("Б" * 3000, None)] * 4)]
    docs = spark.createDataFrame([*made, (None, "the cat", "en", "x")], "doc_id BIGINT, text STRING, lang STRING, language STRING")
    got = {r.doc_id: r for r in language.predict_languages(docs).collect()}
    assert len(got) == len(made) + 1 and all(got[i].lang_pred == "und" and got[i].score == 0 for i, t, *_ in made if t in (None, "12 !", ""))
    assert all(got[i].lang_pred == "en" for i, t, *_ in made if t and t.startswith("the"))
    assert language.predict_languages(docs.limit(0)).count() == 0
    nameless = language.predict_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in nameless.collect()} == {("und", 0.0)}
