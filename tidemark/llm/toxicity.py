"""Toxicity scores from compression lengths.

Two Zstandard dictionaries are trained, one on words typical of toxic texts
and one on ordinary words. Every word of a document is a window: it is
compressed with either dictionary, and a window that only the toxic dictionary
shortens speaks for toxicity. How much it speaks is calibrated: the pair of
compressed lengths has a log-odds weight, and a logistic curve over a
document's strongest windows gives its score.

The model is fitted on a bounded sample of labelled rows (``SAMPLE_ROWS``) on
Spark's driver; scoring reads whole texts, batch by batch.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column

ship_with_tasks(__name__)

#: Labelled rows that a model is fitted on, at most about so many ordinary and
#: toxic ones. More ordinary rows keep clean documents from being rejected.
SAMPLE_ROWS = 6000, 2500
#: Bytes of words in a dictionary; the most frequent words are kept.
DICTIONARY_BYTES = 1 << 16
#: A toxic word occurs in so many toxic texts at least, and so many times as often as in ordinary ones.
TOXIC_TEXTS, TOXIC_TIMES = 3, 10

#: Follows every window and ends every dictionary: the compressor leaves the
#: last bytes of its input alone, and these are the same for all windows.
CARRIER = b"0123456789{}#@~<>"

_word = re.compile(r"[^\W_]+")


def _words(text: str | None) -> list[str]:
    return _word.findall((text or "").lower())


def _compressor(words: list[str]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """A compressor whose dictionary holds ``words``, the weightiest last."""
    data = " ".join(["", *words, ""]).encode()[-DICTIONARY_BYTES:] + CARRIER
    return data, _load(data)


def _load(data: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=15, chain_log=15, search_log=5, min_match=3, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)


def train_dictionaries(texts: list[list[str]], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionary contents for ordinary and toxic words, from word lists."""
    seen = Counter(), Counter()
    for words, label in zip(texts, toxic, strict=True):
        seen[int(label)].update(set(words))
    times = TOXIC_TIMES * toxic.sum() / max(1, (~toxic).sum())
    typical = {w for w, n in seen[1].items() if n >= TOXIC_TEXTS and n >= times * (seen[0][w] + 1)}
    by_use = lambda counts: sorted(counts, key=lambda w: (counts[w], w))
    return (
        _compressor([w for w in by_use(seen[0]) if w not in typical])[0],
        _compressor([w for w in by_use(seen[1]) if w in typical])[0],
    )


def _window_lengths(dictionaries: tuple[bytes, bytes]):
    """word -> (its bytes, its compressed length with either dictionary)."""
    ordinary, toxic = (_load(x) for x in dictionaries)

    def lengths(word: str) -> tuple[int, int, int]:
        window = f" {word} ".encode() + CARRIER
        return min(len(window), 48), len(ordinary.compress(window)), len(toxic.compress(window))

    return lengths


def _evidence(weights: list[float]) -> list[float]:
    """What a document's window weights say: the strongest three, their sum
    above one, and that sum per window."""
    top = sorted(weights, reverse=True)[:3]
    strong = sum(x for x in weights if x > 1)
    return [*top, *[0.0] * (3 - len(top)), np.log1p(strong), 10 * strong / (10 + len(weights))]


def fit(texts: list[str | None], toxic: list[int]) -> dict:
    """Fit dictionaries, window weights and the logistic curve.

    The weights come from cross-fitting: each half of the rows is measured
    with dictionaries trained on the other half. Without rows of both classes
    every text scores the share of toxic rows.
    """
    label = np.array(toxic, dtype=bool)
    share = float((label.sum() + 0.5) / (len(label) + 1))
    if not label.any() or label.all():
        return {"share": share}
    words = [[*map(sys.intern, _words(t))] for t in texts]  # one string for all uses of a word
    half = np.zeros(len(label), bool)
    for kind in (True, False):
        half[np.flatnonzero(label == kind)[::2]] = True
    cells: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for part in (half, ~half):
        own = [words[i] for i in np.flatnonzero(part)]
        measure = lru_cache(1 << 18)(_window_lengths(train_dictionaries(own, label[part])))
        for i in np.flatnonzero(~part):
            cells[i] = [measure(w) for w in words[i]]
    seen = Counter(), Counter()
    for own, kind in zip(cells, label, strict=True):
        seen[int(kind)].update(set(own))
    n = (~label).sum(), label.sum()
    weights = {
        c: float(np.log((seen[1][c] + 0.5) / (n[1] + 1) / ((seen[0][c] + 0.5) / (n[0] + 1))))
        for c in seen[0].keys() | seen[1].keys() if seen[0][c] + seen[1][c] >= 3
    }
    x = np.array([_evidence([weights.get(c, 0.0) for c in own]) for own in cells])
    return {
        "dictionaries": train_dictionaries(words, label), "weights": weights,
        "curve": _logistic(x, label.astype(float)), "share": share,
    }


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Coefficients of a logistic regression, the intercept last (Newton's method)."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
    return beta.tolist()


def scorer(model: dict):
    """text -> probability that it is toxic, from 0 to 1. A null or empty text
    has no windows and scores as its lack of evidence says."""
    if "curve" not in model:
        return lambda text: model["share"]
    measure, weights = _window_lengths(model["dictionaries"]), model["weights"]
    weight = lru_cache(1 << 17)(lambda word: weights.get(measure(word), 0.0))
    curve = np.array(model["curve"])

    def score(text: str | None) -> float:
        z = float(np.dot([*_evidence([weight(w) for w in _words(text)]), 1.0], curve))
        return 1 / (1 + np.exp(-min(30.0, max(-30.0, z))))

    return score


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: tuple[int, int] = SAMPLE_ROWS) -> list[tuple[str, int]]:
    """Text and label of a bounded sample of labelled rows, about ``rows``
    ordinary and toxic ones, chosen by a hash of the id. Rows without a label are left out."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    ordinary, toxic = (F.lit(1e6 * rows[y] / max(1, sizes.get(y, 0))) for y in (0, 1))
    chosen = known.where(place < F.when(F.col("toxic") == 1, toxic).otherwise(ordinary))  # as many ids, whatever the table's size
    return [(r.text, r.toxic) for r in documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()]


def add_toxicity(documents: DataFrame, model: dict, into: str = "toxicity") -> DataFrame:
    """``documents`` with each text's score in column ``into`` (replaced if it exists)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # two dictionaries and a table of lengths

    def start():
        score = scorer(shared.value)
        return lambda batch: [score(t) for t in batch.column("text").to_pylist()]

    return add_column(documents, into, "double", start)


def is_held_out(doc_id: str = "doc_id"):
    """The fifth of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows: tuple[int, int] = SAMPLE_ROWS) -> dict:
    """A model fitted on labelled rows outside the held-out fifth."""
    sample = labelled_sample(documents, labels.where(~is_held_out()), rows)
    sample.sort(key=lambda r: (zlib.crc32((r[0] or "").encode()), r[1]))  # the same model in whatever order rows arrive
    return fit([t for t, _ in sample], [y for _, y in sample])


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from a
    score of 0.5)."""
    scored = add_toxicity(documents.select("doc_id", "text"), fit_on_labels(documents, labels), "score")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
