"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the stage before kept and
the folder of tables, and returns a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, packing, similar, substrings, toxicity
from tidemark.llm.queries import table, vocabulary_path
from tidemark.llm.tables import free_name, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go; it is fitted on the labelled ones.

    Null and empty texts score like the rest and stay unless most labelled
    documents are toxic. Repeated rows share one fate.
    """
    model = toxicity.fit_on_labels(docs, table(spark, folder, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.add_toxicity(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest doc_id stays.
    Texts without words and rows without doc_id are like no other and stay."""
    return similar.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 50 words and more stay in the document with the smallest doc_id
    that has them. Every row stays, even if nothing is left of its text."""
    return substrings.without_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold text of a benchmark item go; null and empty texts hold none."""
    found = free_name(docs, "found")
    searched = decontaminate.find_benchmark_text(docs, table(spark, folder, "benchmark"), into=found)
    return searched.where(F.col(found)["n_hit"] == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, in sequences of equal length. A null or empty
    text is packed as its end mark alone."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on ``documents``, each written and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
