"""Joining documents whose sets of word n-grams are similar, without missing a pair.

PartEnum signatures: if two sets differ in at most k n-grams and the domain of
n-grams is cut into more than k parts, then the sets agree in one part. So
each document sends a hash of what it has in each of its first k + 1 parts
that aren't empty, and similar documents share a hash. How much two sets may
differ depends on their sizes; documents are compared within bands of sizes,
which overlap so that any two of similar size meet in one.

Documents that share a signature are candidates. Most belong to groups of
copies: each is compared with one document it shares most signatures with.
Only documents that this leaves in different components are then compared
pairwise, after bounds on their difference from counts, so that a
large group of copies never becomes all its pairs. Documents that share a
signature share its hub, the smallest document that has it. So they are compared
once for each hub, however many signatures they have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column
from tidemark.llm.components import components
from tidemark.llm.tables import BROADCAST_ROWS, join_counted, key_filter, passes, rows_with_keys, sent_if_short, stored
from tidemark.llm.words import WordBatch, mixed, run_hasher, text_slices

ship_with_tasks(__name__)

#: Words of an n-gram, and the least similarity of a link in percent.
NGRAM, PERCENT = 5, 80
#: How many of a set's n-grams fall in each of so many parts bounds how much two
#: sets differ: for all documents under a signature it is enough to know which
#: of these numbers are odd, a bit for each; the pairs that are left have counts.
PARTS = 512
#: Documents of one hub that are compared in one group; more are split into blocks.
BLOCK = 250
#: Pairs that a task holds to give each once.
HELD_PAIRS = 500_000


class NgramSets:
    """The distinct n-gram hashes of a batch of texts; those of row r are
    ``hashes[first[r]:first[r + 1]]``, ascending. A text of fewer words, but
    not none, has one n-gram of all its words."""

    def __init__(self, texts: pa.Array, n: int):
        words = WordBatch(texts, fold_case=True)
        counts = words.counts
        grams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
        row = np.repeat(np.arange(len(counts)), grams)
        place = np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams)
        start = words.first[row] + place
        hashes = run_hasher(words.hashes()).hashes(start, np.minimum(start + n, words.first[row + 1]))
        order = np.lexsort((hashes, row))
        hashes = hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        self.hashes, self.row = hashes[new], row[new]
        self.first = np.searchsorted(self.row, np.arange(len(counts) + 1))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def most_different(both: np.ndarray | float, percent: int) -> np.ndarray:
    """How many n-grams two linked sets can differ in, from the sum of their sizes."""
    return np.floor(both * (100 - percent) / (100 + percent) + 1e-9).astype(np.int64)


class Band:
    """Sets of ``low`` to below ``high`` n-grams. Bands grow by 1/s² and reach
    1/s³ far for similarity s, so a set and one up to 1/s larger share a band."""

    def __init__(self, number: int, percent: int):
        self.number = number
        self.low = (100 / percent) ** (2 * number)
        self.high = self.low * (100 / percent) ** 3
        k = int(most_different(2 * self.high, percent))
        self.parts = 1 if k == 0 else k + 2 + k // 50  # some parts may be empty


def signatures(sets: NgramSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) of a batch; linked sets share one at least."""
    rows, found = [], []
    sizes = sets.sizes
    if not len(sets.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = int(math.log(max(sizes.max(), 1)) / (2 * math.log(100 / percent))) + 1 if percent < 100 else 0
    for band in (Band(j, percent) for j in range(last + 1)):
        member = (sizes >= band.low) & (sizes < band.high)
        if not member.any():
            continue
        own = member[sets.row]
        hashes, row, size = sets.hashes[own], sets.row[own], sizes
        part = ((hashes >> np.uint64(32)) * np.uint64(band.parts)) >> np.uint64(32)  # ascends with the hash
        begin = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (row[1:] != row[:-1])]))
        content, row, part = np.add.reduceat(mixed(hashes), begin), row[begin], part[begin]
        # A set of this size and its partners differ in so many n-grams at most, so one of its first `enough` parts agrees.
        enough = most_different(size + np.minimum(size * 100 / percent, band.high), percent) + 1
        edges = np.searchsorted(row, np.arange(len(sizes) + 1))
        rank = np.arange(len(row)) - edges[row]
        salt = np.uint64(band.number + 1) << np.uint64(40)
        used = rank < enough[row]
        rows.append(row[used])
        found.append(mixed(content[used] ^ mixed(part[used] + salt)))
        # Too few parts have n-grams: then the empty ones can be those that agree.
        for r in np.flatnonzero(member & (np.diff(edges) < enough)):
            empty = np.setdiff1d(np.arange(band.parts, dtype=np.uint64), part[edges[r] : edges[r + 1]])
            rows.append(np.full(len(empty), r))
            found.append(mixed(~mixed(empty + salt)))
    return np.concatenate(rows), np.concatenate(found).view(np.int64)


def _signature_rows(documents: DataFrame, n: int, percent: int) -> DataFrame:
    schema = StructType([StructField("signature", LongType()), documents.schema["doc_id"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                row, signature = signatures(NgramSets(part.column("text"), n), percent)
                yield pa.RecordBatch.from_arrays([pa.array(signature), part.column("doc_id").take(pa.array(row))], names=schema.names)

    return documents.mapInArrow(run, schema)


def _shared_signatures(documents: DataFrame, n: int, percent: int, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Signatures of several documents: signature, doc_id, hub (the smallest
    doc_id with it) and size (how many rows have it)."""
    rows = stored(_signature_rows(documents, n, percent), "signatures")
    # Grouping combines on the map side, so a frequent signature is no hot key here.
    shared = stored(rows.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).cast("int").alias("size")).where("size > 1"), "signature-hubs")
    if shared.limit(broadcast_rows + 1).count() > broadcast_rows:
        # Most signatures belong to one document: a filter of fixed size keeps their rows out of the shuffle.
        bits = documents.sparkSession.sparkContext.broadcast(key_filter(shared, "signature"))
        rows = rows.mapInArrow(lambda batches: (b.filter(pa.array(passes(bits.value, b.column("signature").to_numpy()))) for b in batches), rows.schema)
    return join_counted(rows, shared, "signature", broadcast_rows).select("signature", "doc_id", "hub", "size")


def _links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose n-gram sets are similar enough."""
    # Both sides rename both columns, so that Spark sees one plan and shuffles the texts once.
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)

    def start():
        def column(batch: pa.RecordBatch) -> list[bool]:
            # A text that many pairs have in common is cut into n-grams once.
            texts = [batch.column(c).dictionary_encode() for c in ("text_a", "text_b")]
            x, y = (NgramSets(t.dictionary, n) for t in texts)
            out = []
            for i, j in zip(*(t.indices.to_pylist() for t in texts), strict=True):
                a, b = x.hashes[x.first[i] : x.first[i + 1]], y.hashes[y.first[j] : y.first[j + 1]]
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= percent * (len(a) + len(b) - common) > 0)
            return out

        return column

    return add_column(pairs, "linked", "boolean", start, text="text_a").where("linked").select("a", "b")


def add_set_counts(documents: DataFrame, n: int, into: str = "ngrams") -> DataFrame:
    """``documents`` with the size of each text's n-gram set in column ``into``."""
    return add_column(documents, into, "bigint", lambda: lambda batch: NgramSets(batch.column("text"), n).sizes.tolist())


def _counted(texts: DataFrame, n: int, parts: int = PARTS) -> DataFrame:
    """Per text: doc_id, ``size`` of its n-gram set, ``counts`` of its n-grams in
    ``parts``, up to 255 in each, and ``odd``, a bit for each part, set where that number is odd."""

    def start():
        def column(batch: pa.RecordBatch) -> list[dict]:
            sets = NgramSets(batch.column("text"), n)
            at = sets.row * parts + (mixed(sets.hashes) % np.uint64(parts)).astype(np.int64)
            counts = np.bincount(at, minlength=batch.num_rows * parts).reshape(-1, parts)
            odd, counts = np.packbits(counts & 1, axis=1), np.minimum(counts, 255).astype(np.uint8)
            return [{"size": s, "counts": c.tobytes(), "odd": o.tobytes()} for s, c, o in zip(sets.sizes.tolist(), counts, odd, strict=True)]

        return column

    return add_column(texts, "ngrams", "struct<size: bigint, counts: binary, odd: binary>", start).select("doc_id", "ngrams.*")


def _counts(column: pa.Array) -> np.ndarray:
    """One row of counts for each value."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1).astype(np.int16)


def _possible(pairs: DataFrame, counted: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that can be similar by their ``counts``."""
    for side in ("a", "b"):
        own = counted.select(F.col("doc_id").alias(side), F.col("counts").alias(f"counts_{side}"), F.col("size").alias(f"size_{side}"))
        pairs = pairs.join(own, side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.abs(_counts(batch.column("counts_a")) - _counts(batch.column("counts_b"))).sum(axis=1)
            both = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(differ <= most_different(both, percent)))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that end where a group ends, with each row's group."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        columns = [table.column(k).to_numpy() for k in key]
        group = np.cumsum(np.concatenate([[0], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))
        end = int(np.searchsorted(group, group[-1]))  # the last group can go on
        if end:
            yield table.slice(0, end), group[:end]
        held = table.slice(end).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.zeros(table.num_rows, np.int64)


def _near_pairs(batches: Iterator[pa.RecordBatch], percent: int, key: str = "signature") -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of documents in one group (``key``, i, j) that lie in
    different components and can be similar: a part of which one has an odd number
    of n-grams and the other an even one has an n-gram of one alone. Most groups are
    small, so all are paired at once: each row with the next, the next but one...
    Similar documents meet in many groups; their pairs are held to be given once."""
    held, n_held = [np.zeros((0, 2), np.int64)], 0
    for table, group in _whole_groups(batches, [key, "i", "j"]):
        doc, part, size = (table.column(c).to_numpy() for c in ("doc_id", "component", "size"))
        odd = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint64).reshape(len(doc), -1)
        rows, step = np.arange(len(doc)), 1
        while len(rows):
            rows = rows[rows + step < len(doc)]
            rows = rows[group[rows] == group[rows + step]]
            x = rows[part[rows] != part[rows + step]]
            for x in np.array_split(x, len(x) // 20_000 + 1):
                y = x + step
                near = np.bitwise_count(odd[x] ^ odd[y]).sum(axis=1) <= most_different(size[x] + size[y], percent)
                held.append(np.sort(np.stack([doc[x[near]], doc[y[near]]], axis=1), axis=1))
                n_held += int(near.sum())
            if n_held > HELD_PAIRS or len(held) > HELD_PAIRS // 100:
                held = [_distinct(held)]
                n_held = len(held[0])
                if n_held > HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0].T], names=["a", "b"])
                    held, n_held = [np.zeros((0, 2), np.int64)], 0
            step += 1
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _distinct(held).T], names=["a", "b"])


def _distinct(pairs: list[np.ndarray]) -> np.ndarray:
    """The different rows of arrays with two columns."""
    rows = np.concatenate(pairs)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    return rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[: len(rows)]]


def _dealt(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """``members`` (hub, doc_id, component) in groups (hub, i, j), so that any two
    of a hub's documents in different components meet in one.

    A hub's documents are one group if they are few. Else most of them tend to be
    similar, in one component: these are cut into blocks, and each block meets the
    others, but not its like. So many copies with few others give few rows.
    """
    sizes = members.groupBy("hub", "component").count().groupBy("hub")
    sizes = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("home"), F.max("count").alias("n_home"), F.sum("count").alias("n")).where(F.col("n") > block)
    large = sizes.select("hub", "home", F.expr(f"int(ceil(n_home / {block}))").alias("near"), F.expr(f"int(ceil((n - n_home) / {block}))").alias("far"))
    # Hubs of so many documents are few.
    members = members.join(F.broadcast(large), "hub", "left").withColumn("at_home", F.col("component") == F.col("home"))
    own = F.expr("CASE WHEN home IS NULL THEN 0 WHEN at_home THEN int(pmod(xxhash64(doc_id), near)) ELSE near + int(pmod(xxhash64(doc_id), far)) END")
    other = F.expr("CASE WHEN home IS NULL THEN array(0) ELSE sequence(if(at_home, near, 0), near + far - 1) END")
    members = members.withColumn("own", own).withColumn("other", F.explode(other)).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    # Beside a block of the largest component the others aren't compared with each other.
    return members.select("hub", "i", "j", "doc_id", F.expr("if(i < near, if(at_home, 1L, 0L), component)").alias("component"))


def _pairs_across(shared: DataFrame, component: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs of documents under one signature that lie in different components
    and, by their counts, can be similar."""
    component = sent_if_short(component.withColumnsRenamed({"node": "doc_id"}))
    placed = shared.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_ = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("signature")
    members = rows_with_keys(placed, stored(open_, "open-signatures"), "signature")
    members = stored(members.select("hub", "doc_id", "component").distinct(), "open-members")
    texts = rows_with_keys(texts, stored(members.select("doc_id").distinct(), "open-documents"), "doc_id")
    counted = stored(_counted(texts, n), "counts")
    members = _dealt(members).join(counted.select("doc_id", "size", F.col("odd").alias("counts")), "doc_id")
    grouped = members.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
    across = grouped.mapInArrow(lambda batches: _near_pairs(batches, percent, "hub"), "a bigint, b bigint").distinct()
    return _possible(across, counted, percent)


def similar_groups(documents: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """(node, component) for every document with a similar one: its doc_id (an
    integer) and the smallest doc_id that links lead to. Texts without words,
    null texts and rows without doc_id are linked with nothing."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    shared = stored(_shared_signatures(texts, n, percent), "shared-signatures")
    texts = stored(rows_with_keys(texts, stored(shared.select("doc_id").distinct(), "candidates"), "doc_id"), "candidate-texts")
    votes = shared.where("doc_id <> hub").groupBy("doc_id", "hub").count()
    nearest = votes.groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub"))
    first = stored(_links(nearest.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), texts, n, percent), "first-links")
    component = stored(components(first), "first-components")
    across = stored(_pairs_across(shared, component, texts, n, percent), "open-pairs")
    compared = stored(across.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-documents")
    more = _links(across, rows_with_keys(texts, compared, "doc_id"), n, percent)
    return components(component.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))


def one_of_each_group(documents: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``documents`` without those that links lead from to a smaller doc_id.

    Null and empty texts, rows without doc_id and repeated rows of a document that stays are kept.
    """
    copies = stored(similar_groups(documents, n, percent).where("node <> component").select(F.col("node").alias("doc_id")), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def similar_documents(documents: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles (distinct n-grams) and component_id
    (the smallest doc_id that links lead to, its own if none does)."""
    sizes = add_set_counts(documents.select("doc_id", "text"), n, "n_shingles").select("doc_id", "n_shingles")
    groups = similar_groups(documents, n, percent)
    return sizes.join(groups, sizes.doc_id == groups.node, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
