"""Token counts and token ids under a byte-level BPE vocabulary.

Both read the vocabulary from the JSON file that the ``tokenizers`` library
uses. Counting needs no ids: a word of n bytes has n symbols, and each merge
takes one away. The merges are found with a heap of adjacent pairs over a
linked list of symbols.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column

ship_with_tasks(__name__)

#: How byte-level BPE cuts a text before merging; a token never crosses these cuts.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose counts a task remembers.
REMEMBERED = 1 << 19


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Merge ranks, ids and special strings of a byte-level BPE JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    if stored["model"]["type"] != "BPE" or stored["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} holds no byte-level BPE vocabulary")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
    return {
        "ranks": {pair: rank for rank, pair in enumerate(merges)},
        "ids": stored["model"]["vocab"],
        "special": {t["content"]: t["id"] for t in stored["added_tokens"]},
    }


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the pair of lowest rank, leftmost first, again and again."""
    n = len(symbols)
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two was merged meanwhile
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        merges += 1
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < n and (found := ranks.get((symbols[left], symbols[right]))) is not None:
                heapq.heappush(heap, (found, left))
    return n - merges


def counter(vocabulary: dict):
    """text -> its number of tokens. A special string inside a text is one token."""
    ranks, letters = vocabulary["ranks"], str.maketrans(dict(enumerate(byte_letters())))
    pieces = regex.compile(PIECES)
    special = regex.compile("|".join(map(regex.escape, sorted(vocabulary["special"], key=len, reverse=True))) or r"(?!)")

    @lru_cache(REMEMBERED)
    def size(piece: str) -> int:
        return count_merged(list(piece.encode().decode("latin-1").translate(letters)), ranks)

    def count(text: str | None) -> int:
        parts = special.split(text or "")
        return len(parts) - 1 + sum(size(m) for part in parts for m in pieces.findall(part))

    return count


def add_token_counts(documents: DataFrame, vocabulary_path: str, into: str = "n_tokens") -> DataFrame:
    """``documents`` with each text's number of tokens in column ``into``; a null text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))  # one vocabulary

    def start():
        state = shared.value
        if "count" not in state:  # remembered pieces stay with the Python worker
            state["count"] = counter(state)
        return lambda batch: [*map(state["count"], batch.column("text").to_pylist())]

    return add_column(documents, into, "bigint", start)


def token_lengths(documents: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit if more than ``limit`` tokens."""
    counted = add_token_counts(documents.select("doc_id", "text"), vocabulary_path)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def encoder(vocabulary: dict):
    """text -> its token ids as a NumPy array."""
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    ids = {bytes(byte_of[c] for c in token): i for token, i in vocabulary["ids"].items() if token not in vocabulary["special"]}
    encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ids, special_tokens=vocabulary["special"])
    return lambda text: encoding.encode_to_numpy(text or "", allowed_special="all")
