"""Telling languages apart by how well labelled text of each explains a text.

A text is parsed against a sample of each language into the fewest phrases that
occur there: from where a phrase ends, the next one is the longest match. The
suffix automaton of a sample finds such matches in one step a byte. Ten times as
much sample text makes phrases longer whatever the language, so their number is
weighed by the logarithm of the sample's length; the language with the fewest
bits a byte wins.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column
from tidemark.llm.tables import stored
from tidemark.llm.words import text_bytes

ship_with_tasks(__name__)

#: Bytes of labelled text that stand for a language, and for all languages together.
SAMPLE_BYTES, ALL_BYTES = 100_000, 400_000
#: Documents that a language's sample comes from, at most about.
SAMPLE_DOCUMENTS = 400
#: Texts are parsed in windows of so many bytes, many at a time.
WINDOW = 512

UNKNOWN = "und"

# Lower-case letters stay, and so do all bytes of other scripts; anything else parts words.
_KEPT = np.full(256, 32, np.uint8)
_KEPT[97:123], _KEPT[128:] = np.arange(97, 123), np.arange(128, 256)


def plain_texts(texts: pa.Array) -> list[np.ndarray]:
    """The bytes of each text in lower case, with one blank for whatever parts words."""
    data, rows = text_bytes(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    data = _KEPT[data]
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        text = data[a:b]
        blank = text == 32
        out.append(text[~(blank & np.concatenate([[True], blank[:-1]]))] if b > a else text)
    return out


def suffix_automaton(sample: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(state, byte, next state) for every transition; state 0 is the start, and
    a string leads somewhere exactly if it occurs in ``sample``."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in sample:
        now = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = now
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = copy
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                q = copy
            link[now] = q
        last = now
    count = [len(m) for m in moves]
    return (np.repeat(np.arange(len(moves), dtype=np.int32), count), np.fromiter((c for m in moves for c in m), np.uint8), np.fromiter((t for m in moves for t in m.values()), np.int32))


class Parser:
    """Counts of phrases against the automata of all languages at once.

    ``table[state + byte's class]`` is the next state, or its complement where a
    new phrase begins: on every way out of a start, and where no match goes on.
    """

    def __init__(self, automata: list[dict]):
        self.languages = [a["lang"] for a in automata]
        used = np.unique(np.concatenate([a["byte"] for a in automata]))
        self.classes = np.ones(256, np.uint8)  # 0 fills up windows, 1 is any byte that no sample has
        self.classes[used] = np.arange(2, len(used) + 2)
        width = len(used) + 2
        tables, starts, begin = [], [], 0
        for a in automata:
            n = int(a["next"].max(initial=0)) + 1
            first = np.full(width, ~begin, np.int32)
            root = a["state"] == 0
            first[self.classes[a["byte"][root]]] = ~(begin + a["next"][root] * width)
            table = np.tile(first, (n, 1))
            inner = ~root
            table[a["state"][inner], self.classes[a["byte"][inner]]] = begin + a["next"][inner] * width
            table[:, 0] = begin
            tables.append(table.ravel())
            starts.append(begin)
            begin += n * width
        self.table, self.starts = np.concatenate(tables), np.array(starts, np.int32)
        self.bits = np.array([math.log2(a["n_bytes"] + 1) for a in automata])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """The number of phrases of each text (row) in each language (column)."""
        windows = np.array([-(-len(t) // WINDOW) for t in texts])
        first = np.concatenate([[0], np.cumsum(windows)])
        padded = np.zeros(first[-1] * WINDOW, np.uint8)
        for text, at in zip(texts, (first * WINDOW).tolist(), strict=False):
            padded[at : at + len(text)] = self.classes[text]
        state = np.repeat(self.starts[:, None], first[-1], axis=1)
        count = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(padded.reshape(-1, WINDOW).T):
            state = self.table[state + column]
            begins = state < 0
            count += begins
            state = np.where(begins, ~state, state)
        sums = np.concatenate([np.zeros((len(self.starts), 1), np.int64), np.cumsum(count, axis=1)], axis=1)
        return (sums[:, first[1:]] - sums[:, first[:-1]]).T

    def bits_per_byte(self, texts: list[np.ndarray]) -> np.ndarray:
        length = np.maximum([len(t) for t in texts], 1)
        return self.phrases(texts) * self.bits / length[:, None]


def learn_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES, all_bytes: int = ALL_BYTES) -> DataFrame:
    """One row for each language of ``labelled`` (doc_id, text, lang): lang,
    n_bytes of its sample and the sample's automaton.

    A sample is made of stretches from documents that a hash of doc_id picks, so
    it is bounded and comes from all over the corpus. Rows without a language, a
    doc_id or text are left out.
    """
    rows = labelled.where("lang is not null and doc_id is not null and text rlike '\\\\p{L}'").select("doc_id", "lang", "text")
    counts = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n_documents")), "languages")
    share = min(sample_bytes, all_bytes // max(counts.count(), 1))
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    stretch = F.ceil(F.lit(2 * share) / F.least("n_documents", F.lit(SAMPLE_DOCUMENTS))).cast("int")
    spare = F.greatest(F.char_length("text") - F.col("stretch"), F.lit(0))
    picked = rows.join(counts, "lang").where(dice * F.col("n_documents") < SAMPLE_DOCUMENTS).withColumn("stretch", stretch)
    stretches = picked.select("lang", F.xxhash64("doc_id").alias("place"), F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(1)), spare + 1) + 1).cast("int"), F.col("stretch")).alias("text"))

    def automaton(group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("text", "ascending")])
        sample = b" ".join(t.tobytes() for t in plain_texts(group.column("text").combine_chunks()))[:share]
        state, byte, after = suffix_automaton(sample)
        return pa.table({
            "lang": group.column("lang").slice(0, 1), "n_bytes": pa.array([len(sample)], pa.int64()),
            "state": pa.array([state.tobytes()]), "byte": pa.array([byte.tobytes()]), "next": pa.array([after.tobytes()])})

    return stretches.groupBy("lang").applyInArrow(automaton, "lang string, n_bytes bigint, state binary, byte binary, next binary")


def add_language(documents: DataFrame, languages: DataFrame, into: str = "language") -> DataFrame:
    """``documents`` with column ``into``: the language of each whole text (lang)
    and how far the second best is behind it, from 0 to 1 (score).

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no language was learned. Equally good languages: the first by name.
    """
    # A few megabytes: the samples are bounded together, whatever the number of languages.
    rows = sorted(languages.collect(), key=lambda r: r["lang"])
    kinds = {"state": np.int32, "byte": np.uint8, "next": np.int32}
    shared = documents.sparkSession.sparkContext.broadcast({"automata": [{"lang": r["lang"], "n_bytes": r["n_bytes"], **{k: bytes(r[k]) for k in kinds}} for r in rows]})

    def start():
        model = shared.value
        if "parser" not in model and model["automata"]:  # built once in each Python worker
            model["parser"] = Parser([{**a, **{k: np.frombuffer(a[k], t) for k, t in kinds.items()}} for a in model["automata"]])

        def column(batch: pa.RecordBatch) -> list[dict]:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
            if "parser" not in model:
                return [{"lang": UNKNOWN, "score": 0.0}] * len(texts)
            bits = model["parser"].bits_per_byte(plain_texts(texts))
            best = bits.argmin(axis=1)
            least = np.sort(bits, axis=1)
            second = least[:, 1] if bits.shape[1] > 1 else np.full(len(bits), np.inf)
            ahead = 1 - np.divide(least[:, 0], second, out=np.ones(len(bits)), where=second > 0)
            names = model["parser"].languages
            return [{"lang": names[b], "score": a} if known else {"lang": UNKNOWN, "score": 0.0} for b, a, known in zip(best.tolist(), ahead.tolist(), lettered, strict=True)]

        return column

    return add_column(documents, into, "struct<lang: string, score: double>", start)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from learning: a quarter, by a checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score. Languages are learned
    from the text and lang of the documents that aren't held out."""
    texts = documents.select("doc_id", "text", is_held_out().alias("held_out"))
    languages = learn_languages(documents.where(~is_held_out()))
    return add_language(texts, languages).select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
