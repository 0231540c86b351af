"""Finding benchmark text inside training documents.

The benchmark's windows of consecutive words become the patterns of one
Aho-Corasick automaton. Each document is normalised in the same way and read
once; matches are mapped back to words and to characters of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column
from tidemark.llm.tables import free_name
from tidemark.llm.words import WordBatch

ship_with_tasks(__name__)

#: Consecutive words that give a benchmark item away.
WINDOW = 10
#: Bytes of benchmark text in one automaton; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 8 << 20

#: What stands between words: ASCII but for digits and letters (after lower-casing).
BETWEEN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum() or chr(b).isupper())
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else 32 if b in BETWEEN_WORDS else b for b in range(256))

FOUND = "struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, end: bigint, word: bigint, words: bigint>>, items: array<string>>"


def normalised(text: str | None) -> str:
    """Lower-case words between single blanks, one character for each UTF-8
    byte; a null or a text without words gives one blank or less."""
    words = (text or "").encode().translate(_NORMAL).split()
    return f" {b' '.join(words).decode('latin-1')} "


def item_windows(text: str | None, window: int = WINDOW) -> set[str]:
    """The windows of an item; one with fewer words is a single window, one without words has none."""
    words = normalised(text).split(" ")[1:-1]
    words = [w for w in words if w]
    return {f" {' '.join(words[i : i + window])} " for i in range(max(1, len(words) - window + 1))} if words else set()


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[dict[str, list[str | None]]]:
    """Windows and the ids of their items, block by block of bounded size."""
    block: dict[str, set] = {}
    held = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for w in item_windows(row.text, window):
            block.setdefault(w, set()).add(row.item_id)
        held += len(row.text or "")
        if held >= block_bytes:
            yield {w: sorted(ids, key=str) for w, ids in block.items()}
            block, held = {}, 0
    yield {w: sorted(ids, key=str) for w, ids in block.items()}


def _automaton(windows: dict[str, list[str | None]]):
    automaton = ahocorasick.Automaton()
    for w, ids in windows.items():
        automaton.add_word(w, (len(w), ids))
    automaton.make_automaton()
    return automaton


def _char_spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Runs of words as character spans of the original text."""
    words = WordBatch(pa.array([text]), BETWEEN_WORDS, fold_case=True)
    characters = np.cumsum((words.data & 0xC0) != 0x80)  # up to and with each byte
    return [{"start": int(characters[words.start[a]]) - 1, "end": int(characters[words.end[b - 1] - 1]), "word": a, "words": b - a} for a, b in runs]


def search(automaton, text: str | None, before: dict | None = None) -> dict:
    """Words of ``text`` that lie in any occurrence of a window, with the items
    they come from; ``before`` is what an earlier pass found in the same text."""
    line = normalised(text)
    n_words = line.count(" ") - 1 if line.strip(" ") else 0
    before = before or {"spans": [], "items": []}
    matches = [(end + 1 - length, end, ids) for end, (length, ids) in automaton.iter(line)] if len(automaton) else []
    if not matches and not before["spans"]:
        return {"n_words": n_words, "n_hit": 0, "spans": [], "items": []}
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    hit = np.zeros(n_words, bool)
    items = set(before["items"])
    for start, end, ids in matches:
        hit[np.searchsorted(blanks, start) : np.searchsorted(blanks, end)] = True
        items.update(i for i in ids if i is not None)
    for span in before["spans"]:
        hit[span["word"] : span["word"] + span["words"]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()
    spans = _char_spans(text, list(zip(edges[::2], edges[1::2], strict=True)))
    return {"n_words": n_words, "n_hit": int(hit.sum()), "spans": spans, "items": sorted(items)}


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, into: str = "found", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with column ``into``: the number of words, how many lie in
    a benchmark window, their spans (characters of the text, end exclusive, and
    words) and the ids of the items whose windows occur.

    A null or empty text has no words. Items without an id count for the words
    but aren't named; repeated items count once.
    """
    sc = documents.sparkSession.sparkContext
    found = free_name(documents.drop(into), f"{into}_before")  # what earlier passes found
    for n, windows in enumerate(benchmark_blocks(benchmark, window, block_bytes)):
        if n and not windows:
            break
        shared = sc.broadcast({"windows": windows})  # bounded by block_bytes

        def start(shared=shared, again=n > 0):
            block = shared.value
            if "automaton" not in block:  # built once in each Python worker
                block["automaton"] = _automaton(block["windows"])

            def column(batch: pa.RecordBatch) -> list[dict]:
                before = batch.column(found).to_pylist() if again else [None] * batch.num_rows
                texts = batch.column("text").to_pylist()
                return [search(block["automaton"], t, b) for t, b in zip(texts, before, strict=True)]

            return column

        if n:  # each pass has its own automaton; let one go before the next
            documents = documents.drop(found).withColumnRenamed(into, found).checkpoint()
        documents = add_column(documents, into, FOUND, start)
    return documents.drop(found)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted,
    comma-joined item ids), contaminated, and the spans that were hit."""
    found = find_benchmark_text(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans",
    )
