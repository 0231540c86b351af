"""The best documents for each of a set of queries, by weighted terms.

A document is a vector of impacts, one for each term that some query has, and a
query a vector of weights; a score is their product. Documents are ordered by the
length of their vectors and cut into buckets. The longest give every query a
score that its best documents must reach at least. By the Cauchy-Schwarz
inequality a bucket can't reach it if the product of lengths falls short, and
then the query skips the bucket. Inside, only documents with one of the query's
strongest terms can reach it: the others' share is bounded by the greatest impact
of each term and by lengths again. What survives is scored exactly in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.tables import stored
from tidemark.llm.words import WordBatch, text_slices

ship_with_tasks(__name__)

#: Bytes between terms: ASCII other than letters and digits.
BETWEEN_TERMS = bytes(b for b in range(128) if not chr(b).isalnum())

#: Documents that are kept for each query.
BEST = 20
#: Query texts that are looked for in one pass over the documents, in bytes.
BLOCK_BYTES = 4 << 20
#: Impacts in a bucket, about, and in the part of one that is searched at a time.
BUCKET_TERMS, PART_TERMS = 2_000_000, 1_000_000

# A term's impact is SCALE * tf / (TF * tf + LENGTH * m); m is 75 % plus 25 % of the document's relative length.
SCALE, TF, LENGTH, LENGTH_SHARE = 1_000_000_000, 1000, 12, 25


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every term of a column of texts, A-Z in lower case."""
    words = WordBatch(texts, BETWEEN_TERMS, fold_case=True)
    return words.row_of_word(), words.hashes()


def query_blocks(queries: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """Queries (item_id, text) in blocks of bounded size. Different texts of one
    item are one query; equal rows count once, and null texts have no terms."""
    texts = F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")
    block, held = [], 0
    for item in queries.groupBy("item_id").agg(texts).toLocalIterator():
        block.append((item["item_id"], item["text"]))
        held += len(item["text"])
        if held > block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts) for each document with a term: how many
    it has in all, and which of the sorted ``vocabulary`` of hashes how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by the block of queries
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_slices(batch):
                row, hashes = term_hashes(part.column("text"))
                n_terms = np.bincount(row, minlength=part.num_rows)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                pairs, counts = np.unique(row[hit] * len(known) + place[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v, k)) for v, k in ((pairs % max(len(known), 1), pa.int32()), (counts, pa.int64()))]
                out = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_terms), *lists], schema=schema)
                yield out.filter(pa.array(n_terms > 0))

    schema = pa.schema(list(zip(("doc_id", "n_terms", "terms", "counts"), kinds, strict=True)))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>")


class Queries:
    """Weights of all queries' terms; query i has terms ``terms[i]``, strongest
    share first only within a bucket."""

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray]):
        self.terms, self.weights = terms, weights

    def __len__(self) -> int:
        return len(self.terms)


def search_part(queries: Queries, best: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, doc: np.ndarray, first: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
    """Bring ``best`` (scores and documents of each query) and ``least`` (the
    score a document must reach) up to date with more documents. The impacts of
    document i are those numbered ``first[i]`` to ``first[i + 1]``."""
    row = np.repeat(np.arange(len(doc)), np.diff(first))
    lengths = np.sqrt(np.bincount(row, impact.astype(float) ** 2, minlength=len(doc)))
    longest = lengths.max(initial=0.0)
    order = np.argsort(term, kind="stable")
    row, impact = row[order], impact[order]
    edges = np.searchsorted(term[order], np.arange(term.max(initial=-1) + 2))
    greatest = np.maximum.reduceat(np.append(impact, 0), edges[:-1]) * (np.diff(edges) > 0) if len(edges) > 1 else np.zeros(0, np.int64)
    for q in range(len(queries)):
        terms, weights = queries.terms[q], queries.weights[q]
        if not len(terms) or np.sqrt((weights.astype(float) ** 2).sum()) * longest * (1 + 1e-9) < least[q]:
            continue  # Cauchy-Schwarz: no document of this part is good enough
        here = (terms < len(greatest)) & (weights > 0)
        terms, weights = terms[here], weights[here]
        share = weights * greatest[terms]
        strongest = np.argsort(-share, kind="stable")
        terms, weights, share = terms[strongest], weights[strongest], share[strongest]
        # What the terms from each place on can add to a score at most.
        left = np.append(np.cumsum(share[::-1])[::-1], 0)
        by_length = np.sqrt(np.append(np.cumsum((weights.astype(float) ** 2)[::-1])[::-1], 0)) * longest * (1 + 1e-9)
        left = np.minimum(left, by_length)
        needed = int(np.searchsorted(-left, -max(least[q], 1), side="right"))  # documents without these terms fall short
        scores = np.zeros(len(doc), np.int64)
        for t, w in zip(terms[:needed].tolist(), weights[:needed].tolist(), strict=True):
            scores[row[edges[t] : edges[t + 1]]] += w * impact[edges[t] : edges[t + 1]]
        found = np.flatnonzero((scores > 0) & (scores + left[needed] >= least[q]))
        if not len(found):
            continue
        exact = scores[found]
        for t, w in zip(terms[needed:].tolist(), weights[needed:].tolist(), strict=True):
            rows = row[edges[t] : edges[t + 1]]  # ascending
            if len(rows):
                at = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
                exact += np.where(rows[at] == found, w * impact[edges[t] + at], 0)
        exact, docs = np.append(best[q][0], exact), np.append(best[q][1], doc[found])
        keep = np.lexsort((docs, -exact))[:BEST]
        best[q] = exact[keep], docs[keep]
        if len(keep) == BEST:
            least[q] = max(least[q], exact[keep[-1]])


def best_of_buckets(buckets: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """(query, doc_id, score): for each query the best documents of every task
    that reach its ``least`` score."""
    shared = buckets.sparkSession.sparkContext.broadcast((queries, least))  # bounded by the block of queries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value[0], shared.value[1].copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            doc = batch.column("doc_id").fill_null(-1).to_numpy()
            first = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            term, impact = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "impacts"))
            start = 0
            while start < len(doc):
                stop = max(start + 1, int(np.searchsorted(first, first[start] + PART_TERMS, side="right")) - 1)
                a, b = first[start], first[stop]
                search_part(queries, best, least, doc[start:stop], first[start : stop + 1] - a, term[a:b], impact[a:b])
                start = stop
        n = [len(s) for s, _ in best]
        columns = np.repeat(np.arange(len(best)), n), np.concatenate([d for _, d in best] or [[]]), np.concatenate([s for s, _ in best] or [[]])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return buckets.select("doc_id", "terms", "impacts").mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _search(documents: DataFrame, items: list[tuple]) -> DataFrame:
    """(query, doc_id, score, rank) for one block of queries."""
    row, hashes = term_hashes(pa.array([t for _, t in items], pa.string()))
    vocabulary = np.unique(hashes)
    vectors = stored(term_counts(documents, vocabulary), "term-counts")
    n, total = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    n_terms = 0
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more than the queries' terms
        held[r["term"]] = r["count"]
        n_terms += r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    terms, weights = [], []
    for q in range(len(items)):
        own, repeats = np.unique(np.searchsorted(vocabulary, hashes[row == q]), return_counts=True)
        terms.append(own)
        weights.append(weight[own] * repeats)
    queries = Queries(terms, weights)

    m = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n_terms * {n}L) div {max(total, 1)}L")
    vectors = vectors.where(F.size("terms") > 0).withColumn("m", m)
    vectors = vectors.select("doc_id", "terms", F.expr(f"transform(counts, tf -> ({SCALE}L * tf) div ({TF}L * tf + {LENGTH}L * m))").alias("impacts"))
    length = F.expr("sqrt(aggregate(impacts, 0D, (s, x) -> s + double(x) * x))")
    buckets = vectors.withColumn("length", length).repartitionByRange(n_terms // BUCKET_TERMS + 2, F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    buckets = stored(buckets.withColumn("bucket", F.spark_partition_id()), "length-buckets")
    # The longest vectors first: what they reach is the least that all others must.
    none = np.zeros(len(items), np.int64)
    first = stored(_ranked(best_of_buckets(buckets.where("bucket = 0"), queries, none)), "first-found")
    least = none.copy()
    for r in first.where(F.col("rank") == BEST).collect():  # one number a query
        least[r["query"]] = r["score"]
    rest = best_of_buckets(buckets.where("bucket > 0"), queries, least)
    return _ranked(first.drop("rank").unionByName(rest))


def rank_documents(documents: DataFrame, queries: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each query (item_id, text) its 20 best documents with a score above 0:
    item_id, rank from 1, doc_id and score.

    Equal scores rank by doc_id, and repeated rows of a document each have a rank.
    Null and empty texts have no terms; queries without any, or without a
    document, give no rows. The whole text of every document counts.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    spark, out = documents.sparkSession, None
    for items in query_blocks(queries, block_bytes):
        names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(items)], f"query bigint, item_id {kind}")
        found = stored(_search(documents, items).join(F.broadcast(names), "query"), "ranked").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
