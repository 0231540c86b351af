"""Removing passages that already occur in an earlier document.

A passage counts as repeated from ``window`` words on. Looking for every
window at once would shuffle a row for each word, so candidates are found at a
shorter length first and then at twice that length, until the window's length
is reached: only windows that hold a repeated run at one length are looked at
again at the next.

At a length below the window's, the run with the smallest hash stands for its
window. Equal windows have equal runs inside, hence the same smallest one, so
none is missed, and neighbouring windows mostly share it, so few are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column
from tidemark.llm.tables import join_counted, rows_with_keys, stored
from tidemark.llm.words import WordBatch, run_hasher, text_slices

ship_with_tasks(__name__)

#: Words of the shortest passage that is removed.
WINDOW = 50
#: The shortest run that candidates are looked for with.
SHORTEST = 20

CUT = "struct<n_words: bigint, n_removed: bigint, kept: string>"


def run_lengths(window: int = WINDOW, shortest: int = SHORTEST) -> list[int]:
    """Lengths that double up to ``window``."""
    lengths = [window]
    while lengths[0] // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    held = 1
    while held < width:
        step = min(held, width - held)
        x = np.minimum(x[:-step], x[step:])
        held += step
    return x


def window_marks(words: WordBatch, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each text: its first word, and the smallest hash of
    the runs of ``length`` words in it."""
    n = len(words.start)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = np.arange(n - length + 1)
    marks = _sliding_min(run_hasher(words.hashes()).hashes(runs, runs + length), window - length + 1)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)  # words from here to the text's end
    starts = np.flatnonzero(left[: len(marks)] >= window)
    return starts, marks[starts].view(np.int64)


def _is_known(words: WordBatch, starts: np.ndarray, marks: np.ndarray, known: pa.Array) -> np.ndarray:
    """Which windows have a mark that is listed for their text."""
    out = np.zeros(len(starts), bool)
    edges = np.searchsorted(starts, words.first)
    for row in range(len(known)):
        a, b = edges[row], edges[row + 1]
        if b > a and known[row].is_valid:
            out[a:b] = np.isin(marks[a:b], known[row].values.to_numpy())
    return out


def _marks(texts: DataFrame, length: int, window: int, before: int | None) -> DataFrame:
    """(doc_id, mark) of all windows, or of those known by their marks at length ``before``."""
    schema = StructType([texts.schema["doc_id"], StructField("mark", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = WordBatch(part.column("text"))
                starts, marks = window_marks(words, length, window)
                if before and len(starts):
                    keep = _is_known(words, *window_marks(words, before, window), part.column("known"))
                    starts, marks = starts[keep], marks[keep]
                row = np.searchsorted(words.first, starts, side="right") - 1
                new = np.ones(len(row), bool)  # neighbours mostly have the same mark
                new[1:] = (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row[new])), pa.array(marks[new])], names=schema.names)

    return texts.mapInArrow(run, schema)


def repeated_windows(documents: DataFrame, window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """Documents with windows that occur in a document with a smaller doc_id:
    doc_id and ``known``, the hashes of these windows. Two different windows
    are taken for one only if their 64-bit hashes and those of shorter runs agree."""
    texts, before = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull()), None
    for length in run_lengths(window, shortest):
        marks = _marks(texts, length, window, before)
        # Grouping combines on the map side, and the join deals out a frequent mark's rows.
        ends = F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("size")
        shared = stored(marks.groupBy("mark").agg(*ends).where("first < last").select("mark", "first", "size"), "shared-marks")
        found = join_counted(marks, shared, "mark")
        if length == window:
            found = found.where(F.col("doc_id") > F.col("first"))
        known = stored(found.groupBy("doc_id").agg(F.collect_set("mark").alias("known")), "repeated-runs")
        if length < window:
            texts = rows_with_keys(documents.select("doc_id", "text"), known.select("doc_id"), "doc_id").join(known, "doc_id")
            before = length
    return known


def cut_windows(documents: DataFrame, window: int = WINDOW, into: str = "cut") -> DataFrame:
    """``documents`` with column ``into``: the number of words, how many lie in
    a window listed in column ``known``, and the other words joined by one
    space. Nothing is cut where ``known`` is null."""

    def start():
        def column(batch: pa.RecordBatch) -> list[dict]:
            words = WordBatch(batch.column("text"))
            known, starts = batch.column("known"), np.zeros(0, np.int64)
            if known.null_count < len(known):
                starts, marks = window_marks(words, window, window)
                starts = starts[_is_known(words, starts, marks, known)]
            covered = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + window, -1)
            keep = np.cumsum(covered)[:-1] == 0
            texts, out = batch.column("text").to_pylist(), []
            for row, n in enumerate(words.counts.tolist()):
                own = keep[words.first[row] : words.first[row + 1]]
                kept = [*compress(texts[row].encode().split(), own.tolist())] if n else []
                out.append({"n_words": n, "n_removed": n - len(kept), "kept": b" ".join(kept).decode()})
            return out

        return column

    return add_column(documents, into, CUT, start)


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with repeated passages taken out of their texts.

    A changed text has one space between its words; others stay as they are,
    null and empty ones included. A passage stays in the document with the
    smallest doc_id: in all its rows, if it is repeated. Rows without doc_id
    aren't changed.
    """
    # Other columns travel packed, so their names can't clash with those made here.
    other = [c for c in documents.columns if c not in ("doc_id", "text")]
    rows = documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *other).alias("other"))
    cut = cut_windows(rows.join(repeated_windows(documents, window), "doc_id", "left"), window)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("text")).alias("text")
    return cut.select(*(text if c == "text" else F.col(c) if c == "doc_id" else F.col("other")[c].alias(c) for c in documents.columns))


def repeated_words(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256 (of the kept
    words joined by one space). A null or empty text has no words; each repeated
    row gives a row."""
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    known = repeated_windows(documents, window)
    whole = cut_windows(documents.withColumn("known", F.lit(None).cast("array<bigint>")), window)
    changed = cut_windows(rows_with_keys(documents, known.select("doc_id"), "doc_id").join(known, "doc_id"), window)
    digest = ["doc_id", "version", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256")]
    # Texts stay out of the last join: it is between rows of numbers and digests.
    now = changed.select(*digest).withColumnsRenamed({"n_removed": "removed_now", "kept_sha256": "kept_now"}).drop("n_words").dropDuplicates(["doc_id", "version"])
    return whole.select(*digest).join(now, ["doc_id", "version"], "left").select(
        "doc_id", "n_words", F.coalesce("removed_now", "n_removed").alias("n_removed"), F.coalesce("kept_now", "kept_sha256").alias("kept_sha256"))
