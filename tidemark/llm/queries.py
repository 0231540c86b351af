"""The corpus jobs as functions of the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, html, language, likelihood, packing, ranking, similar, substrings, tokens, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learned from the labelled documents."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed_pieces(table(spark, folder, "documents"), vocabulary_path())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one sequence."""
    return tokens.token_lengths(table(spark, folder, "documents"), vocabulary_path())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return substrings.repeated_words(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return similar.similar_documents(table(spark, folder, "documents"), n=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page."""
    return html.page_texts(table(spark, folder, "pages"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well a language model of all documents predicts each one."""
    return likelihood.document_likelihood(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that have one."""
    return language.predict_languages(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like each benchmark item, best first."""
    return ranking.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
