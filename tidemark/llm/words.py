"""Word splitting and hashing of whole Arrow text columns with NumPy.

A batch of texts is one byte buffer. Words are found by comparing each byte
with its neighbour, and every word or run of words gets a 64-bit hash from
prefix sums, so no Python object is made per word. Hash values depend on the
words alone, never on where they stand, and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Bytes of text worked on at a time; temporary arrays take about 50 times this.
CHUNK_BYTES = 1 << 21

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd, so invertible modulo 2**64


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about ``max_bytes``.

    A longer text forms a run of its own.
    """
    if batch.num_rows == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins (one more entry
    than rows). A null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RunHasher:
    """Hashes of runs ``values[start:end]``, each from two prefix sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.inverse = _powers(pow(base, -1, 1 << 64), len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values))[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


class WordBatch:
    """The words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of row r
    are those numbered ``first[r]`` to ``first[r + 1]``. ``fold_case``
    lower-cases A-Z alone.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False):
        self.data, self.rows = text_bytes(texts)
        if fold_case:
            lower = np.arange(256, dtype=np.uint8)
            lower[65:91] += 32
            self.data = lower[self.data]
        between = np.zeros(256, bool)
        between[list(separators)] = True
        inside = ~between[self.data]
        edge = np.ones(len(self.data) + 1, bool)  # a word can begin here or end just before
        edge[1:-1] = ~inside[:-1] | ~inside[1:]
        edge[self.rows] = True
        self.start = np.flatnonzero(inside & edge[:-1])
        self.end = np.flatnonzero(inside & edge[1:]) + 1
        self.first = np.searchsorted(self.start, self.rows)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hasher(self) -> RunHasher:
        """Hashes of any runs of bytes."""
        return RunHasher(self.data.astype(np.uint64) + np.uint64(1), _BYTE_BASE)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word."""
        return self.hasher().hashes(self.start, self.end)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self, row: int) -> list[bytes]:
        """The words of one row."""
        data, a, b = self.data.tobytes(), self.first[row], self.first[row + 1]
        return [data[s:e] for s, e in zip(self.start[a:b], self.end[a:b], strict=True)]


def run_hasher(word_hashes: np.ndarray) -> RunHasher:
    """Hashes of runs of words, from the words' hashes."""
    return RunHasher(word_hashes, _WORD_BASE)
