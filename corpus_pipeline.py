"""Prepares documents for training: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.llm import byte_bpe, decontamination, jaccard_join, line_chunks, toxicity
from issueflow.llm.queries import id_remainder, vocabulary_path
from issueflow.llm.texts import stored
from issueflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the toxicity model does not call toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), id_remainder("doc_id", 5) != 0)
    toxic = toxicity.score_documents(docs, model).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that a document before has; a text of which nothing is left goes."""
    cut = line_chunks.remove_repeated_runs(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return cut.where(~emptied).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
                                          if "n_chars" in docs.columns else F.lit(None)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their 5-word shingles, keeps that with the lowest id."""
    classes = jaccard_join.similarity_classes(docs, words=5, percent=80)
    others = classes.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    leaks = decontamination.contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_bpe.encode_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
