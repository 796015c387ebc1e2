"""Flattening typed issue documents into issue rows and directed link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.functions.fields import (
    DEFAULT_LINK_TYPE,
    DESCRIPTION_CHARS,
    LINK_COLUMNS,
    LINKS_PATH,
    export_columns,
    key_or_empty,
    link_edges,
)


def flatten_issues(docs: DataFrame, keep_ids: bool = True,
                   description_chars: int = DESCRIPTION_CHARS) -> DataFrame:
    """The 15 export columns of each typed document, optionally after collection and doc_id."""
    ids = [F.col("collection"), F.col("doc_id")] if keep_ids else []
    return docs.select(*ids, *export_columns(description_chars))


def unnest_links(docs: DataFrame) -> DataFrame:
    """One row per non-NULL link element, with the owning document and key.

    ``explode`` skips NULL and empty arrays; repeated elements stay repeated.
    """
    exploded = docs.select(
        "doc_id",
        key_or_empty().alias("from_key"),
        F.explode(LINKS_PATH).alias("l"),
    ).where(F.col("l").isNotNull())
    return exploded.select(
        "doc_id",
        "from_key",
        F.col("l.id").alias("link_id"),
        F.col("l.type.name").alias("type_name"),
        F.col("l.type.outward").alias("outward_type"),
        F.col("l.type.inward").alias("inward_type"),
        F.col("l.outwardIssue").isNotNull().alias("has_outward"),
        F.col("l.inwardIssue").isNotNull().alias("has_inward"),
        F.col("l.outwardIssue.key").alias("outward_key"),
        F.col("l.inwardIssue.key").alias("inward_key"),
    )


def _side_edges(docs: DataFrame, issue: str, type_field: str, direction: str) -> DataFrame:
    exploded = docs.select(
        "doc_id", key_or_empty().alias("from_key"), F.explode(LINKS_PATH).alias("l"))
    return exploded.where(F.col(f"l.{issue}").isNotNull()).select(
        "doc_id",
        "from_key",
        F.coalesce(F.col(f"l.{issue}.key"), F.lit("")).alias("to_key"),
        F.coalesce(F.col(f"l.type.{type_field}"), F.lit(DEFAULT_LINK_TYPE)).alias("link_type"),
        F.lit(direction).alias("direction"),
    )


def outward_edges(docs: DataFrame) -> DataFrame:
    """An outward row for every element that names an ``outwardIssue``."""
    return _side_edges(docs, "outwardIssue", "outward", "outward")


def inward_edges(docs: DataFrame) -> DataFrame:
    """An inward row for every element that names an ``inwardIssue``; ends are not swapped."""
    return _side_edges(docs, "inwardIssue", "inward", "inward")


def link_rows(docs: DataFrame, keep_doc_id: bool = False) -> DataFrame:
    """Both directions of every link element in one pass over the array.

    Each element yields 0, 1 or 2 rows (outward and inward are independent).
    """
    ids = ["doc_id"] if keep_doc_id else []
    return docs.select(*ids, F.inline(link_edges(F.col(LINKS_PATH), key_or_empty())))


def distinct_edges(docs: DataFrame) -> DataFrame:
    """Distinct (from_key, to_key, link_type, direction) rows of the documents.

    Copies of a document give the same rows, so no per-document de-duplication
    is needed first; the partial aggregation of ``distinct`` removes repeats
    before the shuffle.
    """
    return link_rows(docs).select(*LINK_COLUMNS).distinct()
