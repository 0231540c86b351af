"""Scoring documents by how well a language model predicts each of their words.

Frequent words are units of the model. Any other word is halved until its parts
are units; single bytes always are, so every word is predicted letter for
letter. The model predicts each unit from the two before it and the two behind
it (masked pseudo-likelihood). A document's score is the sum of its units'
conditional log-probabilities.

The network embeds the four neighbours by place, and finds the unit in a tree
of three levels with 16 branches at each node, so that 4096 units need 48
outputs. It is trained where the data lies: every task goes through all of
its words from the same start, and the tasks' weights are averaged. Units
and weights thus come from all documents, and only they are of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column
from tidemark.llm.tables import stored
from tidemark.llm.words import RunHasher, WordBatch, text_slices

ship_with_tasks(__name__)

#: Branches of each node, and levels of the tree whose leaves are the units.
BRANCHES, LEVELS = 16, 3
UNITS = BRANCHES**LEVELS
#: The last units are single bytes, at a word's begin and further inside.
BYTES = 2 * 256
#: Units that are whole words; the others are parts of words.
WHOLE = 2048
#: Width of the hidden layer, places that neighbours are read from, units of a training step.
HIDDEN, PLACES, STEP = 16, (-2, -1, 1, 2), 32768
#: The farthest of these places.
REACH = 2
RATE = 0.1
#: exp() of outputs up to this size neither overflows nor vanishes.
SAFE_OUTPUT = 60
#: Numbers in one piece of the weights while tasks are averaged.
PIECE = 1024


class Runs:
    """Runs of bytes of a batch: words, or parts of them. ``inner`` tells
    the parts that don't begin a word."""

    def __init__(self, start: np.ndarray, end: np.ndarray, inner: np.ndarray):
        self.start, self.end, self.inner = start, end, inner

    @classmethod
    def of_words(cls, batch: WordBatch) -> Runs:
        return cls(batch.start, batch.end, np.zeros(len(batch.start), bool))

    def __getitem__(self, chosen: np.ndarray) -> Runs:
        return Runs(self.start[chosen], self.end[chosen], self.inner[chosen])

    def halves(self) -> Runs:
        """Both parts of each run of two bytes and more; the first has a power of two."""
        length = self.end - self.start
        middle = self.start + (1 << (np.frexp(length - 1)[1].astype(np.int64) - 1))
        return Runs(np.concatenate([self.start, middle]), np.concatenate([middle, self.end]), np.concatenate([self.inner, np.ones(len(middle), bool)]))

    def hashes(self, hasher: RunHasher) -> np.ndarray:
        return (hasher.hashes(self.start, self.end) ^ self.inner.astype(np.uint64)).view(np.int64)


def _word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs: word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                split = WordBatch(part.column("text"), fold_case=True)
                _, at, count = np.unique(split.hashes(), return_index=True, return_counts=True)
                order = np.argsort(at)
                at, count = at[order], count[order]
                # Every other value is a word, and those between are what lies between them.
                edges = np.stack([split.start[at], split.end[at]], axis=1).ravel()
                if len(at):
                    values = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(split.data)])
                    yield pa.RecordBatch.from_arrays([values.take(pa.array(np.arange(0, len(edges), 2))).cast(pa.string()), pa.array(count)], names=["word", "n"])

    return documents.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(documents: DataFrame) -> np.ndarray:
    """Hashes of the units but single bytes, most frequent first: the most
    frequent words of all documents, and the most frequent parts of all others."""
    counts = stored(_word_counts(documents), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(WHOLE).collect()
    whole = WordBatch(pa.array([r.word for r in top], pa.string()), separators=b"").hashes().view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "word"):
                words = WordBatch(part.column("word"), separators=b"")
                hasher, runs, n = words.hasher(), Runs.of_words(words), part.column("n").to_numpy()
                longer = ~np.isin(runs.hashes(hasher), whole) & (runs.end - runs.start > 1)
                found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                while longer.any():
                    runs, n = runs[longer].halves(), np.tile(n[longer], 2)
                    longer = runs.end - runs.start > 1
                    found.append(runs[longer].hashes(hasher))
                    times.append(n[longer])
                unit, at = np.unique(np.concatenate(found), return_inverse=True)
                total = np.bincount(at, np.concatenate(times), len(unit)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(total)], names=["unit", "n"])

    parts = counts.mapInArrow(run, "unit bigint, n bigint").groupBy("unit").agg(F.sum("n").alias("n"))
    parts = parts.orderBy(F.desc("n"), "unit").limit(UNITS - BYTES - WHOLE).collect()
    n = np.array([r.n for r in top + parts], np.int64)
    return np.concatenate([whole, np.array([r.unit for r in parts], np.int64)])[np.argsort(-n, kind="stable")]


class Reader:
    """Turns texts into the numbers of their units."""

    def __init__(self, units: np.ndarray):
        self.order = np.argsort(units).astype(np.int16)
        self.units = np.sort(units)
        # Hashes are spread evenly, so each stretch of 2**48 holds few units; a search begins at the first.
        self.begin = np.searchsorted(self.units >> 48, np.arange(-(1 << 15), (1 << 15) + 1))
        self.most = int(np.diff(self.begin).max())

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands among the sorted units, and whether it is there."""
        last = len(self.units) - 1
        at = np.minimum(self.begin[(hashes >> 48) + (1 << 15)], last)
        for _ in range(self.most - 1):
            at = np.minimum(at + (self.units[at] < hashes), last)
        return at, self.units[at] == hashes

    def numbers(self, batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The units' numbers, and where each row begins (one more entry than rows)."""
        hasher, runs = batch.hasher(), Runs.of_words(batch)
        by_byte = np.full(len(batch.data), -1, np.int16)  # a unit's number where it begins
        while len(runs.start):
            number = (UNITS - BYTES + 256 * runs.inner + batch.data[runs.start]).astype(np.int16)
            known = runs.end - runs.start == 1
            if len(self.units):
                at, found = self._find(runs.hashes(hasher))
                number, known = np.where(found, self.order[at], number), known | found
            by_byte[runs.start[known]] = number[known]
            runs = runs[~known].halves()
        start = np.flatnonzero(by_byte >= 0)
        return by_byte[start], np.searchsorted(start, batch.rows)


def steps(numbers: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All units of a batch in runs of STEP: a line of numbers, and which of them
    are to be predicted, counted from the line's number REACH. UNITS stands for
    what lies beyond a text's edge."""
    at = np.arange(len(numbers)) + REACH * np.repeat(np.arange(len(first) - 1), np.diff(first))
    line = np.full(len(numbers) + REACH * len(first), UNITS, np.int16)
    line[at + REACH] = numbers
    for i in range(0, len(at), STEP):
        own = at[i : i + STEP]
        yield line[own[0] : own[-1] + 2 * REACH + 1], own - own[0]


def _beside(line: np.ndarray, place: int) -> np.ndarray:
    """What stands at ``place`` from each number of a line but the outer ones."""
    return line[REACH + place : len(line) - REACH + place]


class Network:
    """The weights as one vector, and views of its parts. The last row of a
    node's weights is added whatever the neighbours."""

    SHAPES = ((UNITS + 1, HIDDEN), (len(PLACES), HIDDEN), *((BRANCHES**level, HIDDEN + 1, BRANCHES) for level in range(LEVELS)))

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        self.weights = (np.random.default_rng(0).normal(0, 0.1, sum(sizes)) if weights is None else weights).astype(np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.embed, self.gate, *self.levels = (p.reshape(s) for p, s in zip(parts, self.SHAPES, strict=True))
        if weights is None:
            for level in self.levels:
                level[:, HIDDEN] = 0

    def _hidden(self, line: np.ndarray) -> np.ndarray:
        """Neighbours' embeddings, each weighted by its place, through tanh; then a 1."""
        out = np.ones((len(line) - 2 * REACH, HIDDEN + 1), np.float32)
        np.tanh(sum(np.take(self.embed * (1 + gate), _beside(line, place), axis=0) for gate, place in zip(self.gate, PLACES, strict=True)), out=out[:, :HIDDEN])
        return out

    def _nodes(self, target: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
        """The nodes on the way to the sorted ``target`` units: level, weights, and whose way it is."""
        for level, weights in enumerate(self.levels):
            edges = np.searchsorted(target, np.arange(len(weights) + 1) * (UNITS // len(weights))).tolist()
            for node, begin, end in zip(weights, edges, edges[1:], strict=False):
                if end > begin:
                    yield level, node, slice(begin, end)

    def _outputs(self, target: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By level, unit and branch: the outputs on the way to the sorted
        ``target`` units, and where in them the branches taken are."""
        out = np.empty((LEVELS, len(target), BRANCHES), np.float32)
        for level, node, own in self._nodes(target):
            np.matmul(hidden[own], node, out=out[level, own])
        if max(np.abs(level).sum(axis=1).max() for level in self.levels) > SAFE_OUTPUT:
            out -= out.max(axis=2, keepdims=True)
        branch = np.stack([target // BRANCHES ** (LEVELS - 1 - level) % BRANCHES for level in range(LEVELS)])
        return out, np.arange(0, out.size, BRANCHES).reshape(branch.shape) + branch

    def log_probability(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of each unit at ``at``, given its neighbours."""
        target = line[at + REACH]
        order = np.argsort(target, kind="stable")
        out, taken = self._outputs(target[order], self._hidden(line)[at[order]])
        found = out.ravel()[taken]
        found -= np.log(np.exp(out, out=out) @ np.ones(BRANCHES, np.float32))
        result = np.empty(len(at), np.float32)
        result[order] = found.sum(axis=0)
        return result

    def learn(self, line: np.ndarray, at: np.ndarray, rate: float) -> None:
        """One gradient step on the units at ``at``."""
        target = line[at + REACH]
        order = np.argsort(target, kind="stable")
        target, at = target[order], at[order]
        hidden = self._hidden(line)[at]
        error, taken = self._outputs(target, hidden)
        np.exp(error, out=error)
        error /= (error @ np.ones(BRANCHES, np.float32))[:, :, None]
        error.ravel()[taken] -= 1
        asked = np.zeros((len(at), HIDDEN + 1), np.float32)
        for level, node, own in self._nodes(target):
            wrong = error[level, own]
            asked[own] += wrong @ node.T
            node -= 30 * rate / (len(wrong) + 100) * (wrong.T @ hidden[own]).T
        asked *= 1 - hidden * hidden
        asked[:, HIDDEN] = 1
        back = np.zeros((len(line) - 2 * REACH, HIDDEN + 1), np.float32)
        back[at] = asked
        # Each unit's embedding moves by the mean of what its places ask for; the last column counts them.
        asked = np.zeros((len(line), HIDDEN + 1), np.float32)
        for gate, place in zip(self.gate, PLACES, strict=True):
            _beside(asked, place)[:] += back * np.append(1 + gate, np.float32(1))
        order = np.argsort(line, kind="stable")
        unit = line[order]
        begin = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
        total = np.add.reduceat(np.take(asked, order, axis=0), begin)
        self.embed[unit[begin]] -= rate * 10 / (total[:, HIDDEN:] + 10) * total[:, :HIDDEN]
        near, every = np.take(self.embed, line, axis=0), np.ones(len(back), np.float32)
        self.gate -= 10 * rate / len(at) * np.stack([every @ (back[:, :HIDDEN] * _beside(near, place)) for place in PLACES])


def train(documents: DataFrame, units: np.ndarray, rounds: int = 1) -> np.ndarray:
    """Weights after ``rounds`` passes over all words of all documents."""
    sc = documents.sparkSession.sparkContext
    weights = Network().weights
    for _ in range(rounds):
        shared = sc.broadcast((units, weights))  # of fixed size

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            units, start = shared.value
            reader, network, seen = Reader(units), Network(start.copy()), 0
            for batch in batches:
                for part in text_slices(batch):
                    split = WordBatch(part.column("text"), fold_case=True)
                    for line, at in steps(*reader.numbers(split)):
                        network.learn(line, at, RATE)
                        seen += len(at)
            if seen:
                pieces = [(network.weights[i : i + PIECE].astype(np.float64) * seen).tobytes() for i in range(0, len(start), PIECE)]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces))), pa.array([task] * len(pieces)), pa.array([seen] * len(pieces)), pa.array(pieces)], names=["piece", "task", "seen", "sums"])

        def add(group: pa.Table) -> pa.Table:
            sums = np.sum([np.frombuffer(x) for x in group.column("sums").to_pylist()], axis=0)
            return pa.table({"piece": group.column("piece")[:1], "task": pa.array([0]), "seen": pa.array([sum(group.column("seen").to_pylist())]), "sums": pa.array([sums.tobytes()])})

        columns = "piece bigint, task bigint, seen bigint, sums binary"
        sums = documents.select("text").mapInArrow(run, columns)
        # First over every hundredth task, then over these sums: no group holds the pieces of all tasks.
        sums = sums.groupBy("piece", F.expr("task % 100").alias("hundredth")).applyInArrow(add, columns).groupBy("piece").applyInArrow(add, columns)
        found = sums.orderBy("piece").collect()
        if found:
            weights = np.concatenate([np.frombuffer(r.sums) / r.seen for r in found]).astype(np.float32)
    return weights


def add_log_likelihood(documents: DataFrame, units: np.ndarray, weights: np.ndarray, into: str = "likelihood") -> DataFrame:
    """``documents`` with column ``into``: the number of words and the sum of
    their units' log-probabilities; both are 0 for a null or empty text."""
    shared = documents.sparkSession.sparkContext.broadcast((units, weights))

    def start():
        reader, network = Reader(shared.value[0]), Network(shared.value[1])

        def column(batch: pa.RecordBatch) -> list[dict]:
            split = WordBatch(batch.column("text"), fold_case=True)
            numbers, first = reader.numbers(split)
            found = [network.log_probability(line, at) for line, at in steps(numbers, first)]
            total = np.concatenate([[0.0], np.cumsum(np.concatenate([[], *found]))])[first]
            return [{"n_words": n, "log_probability": x} for n, x in zip(split.counts.tolist(), np.diff(total).tolist(), strict=True)]

        return column

    return add_column(documents, into, "struct<n_words: bigint, log_probability: double>", start)


def document_likelihood(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, log_probability (the sum over its words)
    and per_word (their mean, null without words), from a model of all documents."""
    documents = documents.select("doc_id", "text")
    units = vocabulary(documents)
    scored = add_log_likelihood(documents, units, train(documents, units))
    return scored.select("doc_id", "likelihood.n_words", "likelihood.log_probability", F.expr("try_divide(likelihood.log_probability, likelihood.n_words)").alias("per_word"))
