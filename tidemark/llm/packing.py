"""Packing tokenized documents into training sequences of one length.

A document is cut into whole sequences and a rest. The rests, in short pieces,
are shared out by multiway differencing (Karmarkar-Karp): partial solutions
with opposing imbalances are merged until one is left, whose windows hold
nearly the same number of tokens. If a window exceeds the sequence length,
the pieces are shared out again over one window more.

Each task packs what it reads, in groups of bounded size, so nothing is
shuffled and a repeated task gives the same sequences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.tokens import encoder, read_vocabulary
from tidemark.llm.words import text_slices

ship_with_tasks(__name__)

#: Tokens in a sequence, and in a piece of a document's rest at most.
SEQUENCE, PIECE = 1024, 128
#: Sequences that are balanced together.
GROUP = 96


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Share out the numbered ``sizes`` over ``windows`` with nearly equal sums."""
    # A partial solution lists (sum, tree of items) of its filled windows, the fullest first; a tree is an item or a pair of trees.
    heap = [(-size if windows > 1 else 0, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    n = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        b.reverse()
        apart = windows - len(b)  # b's emptiest windows meet a's fullest, so these are left as they are
        met = [(s + t, (x, y)) for (s, x), (t, y) in zip(a[apart:], b, strict=False)]
        merged = a[:apart] + met + b[len(met) :]
        merged.sort(key=lambda w: -w[0])
        n += 1
        heapq.heappush(heap, ((merged[-1][0] if len(merged) == windows else 0) - merged[0][0], n, merged))
    return [_items(tree) for _, tree in heap[0][2]] if heap else []


def _items(tree) -> list[int]:
    found, todo = [], [tree]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo += x
        elif x is not None:
            found.append(x)
    return sorted(found)


def share_out(sizes: list[int], capacity: int = SEQUENCE) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``, as few as differencing manages."""
    windows = -(-sum(sizes) // capacity)
    while True:
        shared = balance(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in shared):
            return [w for w in shared if w]
        windows += 1


def pack_documents(documents: DataFrame, vocabulary_path: str, sequence: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document: doc_id, start (its document's tokens
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset in the sequence.

    Every document is closed with ``end_id``; a null or empty text has that
    token alone. Rows with the same doc_id are packed each for itself.
    """
    documents = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))  # one vocabulary
    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), *_parse_datatype_string(
        "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "encode" not in state:
            state["encode"] = encoder(state)
        next_id = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []  # pieces that wait for a group
        held = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True)], names=schema.names)

        def group() -> list[tuple]:
            nonlocal next_id, rest, held
            out = []
            for window in share_out([p[2] for p in rest], sequence):
                offset = 0
                for i in window:
                    out.append((*rest[i], next_id, offset))
                    offset += rest[i][2]
                next_id += 1
            rest, held = [], 0
            return out

        types = [None] * 7
        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for part in text_slices(batch):
                out = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(state["encode"](text), np.uint32(end_id)).astype("<u4")
                    whole = len(ids) // sequence * sequence
                    for start in range(0, whole, sequence):
                        out.append((doc_id, start, sequence, ids[start : start + sequence].tobytes(), len(ids), next_id, 0))
                        next_id += 1
                    for start in range(whole, len(ids), PIECE):
                        piece = ids[start : start + PIECE]
                        rest.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
                        held += len(piece)
                    if held >= GROUP * sequence:
                        out += group()
                if out:
                    yield rows(out)
        if rest:
            yield rows(group())

    return documents.mapInArrow(run, schema)


def packed_pieces(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """The pieces with a checksum of their ids in place of the ids."""
    return pack_documents(documents, vocabulary_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
