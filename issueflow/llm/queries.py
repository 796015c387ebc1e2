"""The corpus queries: each reads its table under a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.llm import (
    byte_bpe,
    collocations,
    decontamination,
    jaccard_join,
    line_chunks,
    lm_scoring,
    personal_data,
    secrets,
    simhash,
    toxicity,
)
from issueflow.sources.tables import read_table


def id_remainder(column: str, modulus: int) -> Column:
    """The remainder that deals a row's id, as text, to a fold."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, root, "labels"), id_remainder("doc_id", 5) != 0)
    return toxicity.score_documents(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by 3-word shingle sets with a Jaccard similarity of 0.9 or more."""
    return jaccard_join.similarity_classes(read_table(spark, root, "documents"))


def vocabulary_path() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    return byte_bpe.round_trip_digests(read_table(spark, root, "documents"), vocabulary_path())


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document; its source is the owner, each language of a source a repository."""
    docs = read_table(spark, root, "documents").withColumn("repository", F.concat_ws("/", "source", "lang"))
    return secrets.find_secrets(docs, "repository", "source")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with how much of them."""
    return decontamination.contained_items(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that a document before it has."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_runs(docs)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by a model learned from nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = lm_scoring.score_documents(docs, id_remainder("doc_id", 10) != 0)
    return scores.withColumn("held_out", id_remainder("doc_id", 10) == 0)


def cohesive_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most tellingly."""
    return collocations.collocations(read_table(spark, root, "documents"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by similarity fingerprints that differ in at most two bits."""
    return simhash.similar_groups(read_table(spark, root, "documents"))
