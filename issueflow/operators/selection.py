"""Selecting the most heavily linked issue documents.

The selection works on a narrow projection (doc_id, collection, key,
link_count) so that only a few columns cross the network; the wide document
is only touched again for the few rows that are selected.

Rows that share a ``doc_id`` are copies of one document (a replayed export).
They are collapsed with ``dropDuplicates``, whose partial aggregation removes
copies inside each input partition before the shuffle, so a document that is
copied very many times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.functions.fields import key_or_empty, link_count

MIN_LINKS = 3
TOP_K = 1000
# Number of salt buckets used to split a hot collection in the per-collection cut.
COLLECTION_SALT_BUCKETS = 64


def dedupe_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: copies sharing ``id_col`` are collapsed."""
    return docs.dropDuplicates([id_col])


def add_link_count(docs: DataFrame) -> DataFrame:
    """Typed documents with ``link_count`` = length of ``fields.issuelinks`` (0 if NULL).

    A ``link_count`` already stored in the document is replaced, never trusted.
    """
    return docs.withColumn("link_count", link_count())


def document_link_counts(docs: DataFrame) -> DataFrame:
    """The narrow selection input: doc_id, collection, key, link_count."""
    return docs.select("doc_id", "collection", "key", link_count().alias("link_count"))


def filter_min_links(docs: DataFrame, min_links: int = MIN_LINKS) -> DataFrame:
    """Documents whose ``link_count`` is at least ``min_links``."""
    return docs.where(F.col("link_count") >= F.lit(min_links))


def selection_order(with_collection: bool = True) -> list[Column]:
    """Total order of the cut: most links first, then collection, key, doc_id.

    Spark compares strings as UTF-8 bytes, which is code point order. A NULL
    key sorts as empty text.
    """
    order = [F.col("link_count").desc()]
    if with_collection:
        order.append(F.col("collection").asc())
    order += [key_or_empty().asc(), F.col("doc_id").asc()]
    return order


def qualifying_documents(docs: DataFrame, min_links: int = MIN_LINKS) -> DataFrame:
    """Distinct narrow rows of the documents with at least ``min_links`` links."""
    narrow = filter_min_links(document_link_counts(docs), min_links)
    return dedupe_documents(narrow)


def top_k_global(qualifying: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` first documents across all collections, numbered by ``rank``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows and one task merges them, so no full sort happens.
    Numbering the at most k survivors needs no further exchange of note.
    """
    top = qualifying.orderBy(*selection_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*selection_order()))
    return top.select(rank.alias("rank"), "doc_id", "collection", "key", "link_count")


def top_k_per_collection(qualifying: DataFrame, k: int = TOP_K,
                         salt_buckets: int = COLLECTION_SALT_BUCKETS) -> DataFrame:
    """The ``k`` first documents of every collection, numbered by ``rank``.

    A ranking window partitioned by collection alone would put a hot
    collection in one task. So the cut runs twice: first within
    (collection, salt) groups, which split every collection into
    ``salt_buckets`` parts, then within each collection over at most
    ``k * salt_buckets`` survivors. The first cut is exact because the best k
    of a collection are among the best k of each of its parts.
    """
    order = selection_order(with_collection=False)
    salted = qualifying.withColumn(
        "_salt", F.pmod(F.xxhash64("doc_id"), F.lit(salt_buckets)))
    part_rank = F.row_number().over(Window.partitionBy("collection", "_salt").orderBy(*order))
    survivors = salted.withColumn("_r", part_rank).where(F.col("_r") <= k).drop("_r", "_salt")
    rank = F.row_number().over(Window.partitionBy("collection").orderBy(*order))
    return (survivors.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("collection", "rank", "doc_id", "key", "link_count"))


def collection_counts(docs: DataFrame, k: int | None = TOP_K, min_links: int = MIN_LINKS) -> DataFrame:
    """(collection, issues): how many documents the per-collection cut keeps, 0 where none qualifies."""
    counted = document_link_counts(docs)
    qualifying = F.when(F.col("link_count") >= min_links, F.col("doc_id"))
    counts = counted.groupBy("collection").agg(F.count_distinct(qualifying).alias("issues"))
    if k is None:
        return counts
    return counts.select("collection", F.least("issues", F.lit(k).cast("bigint")).alias("issues"))


def select_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``selection``, copies included.

    Spark broadcasts the selection where the size it measures allows it.
    """
    return docs.join(selection.select("doc_id"), on="doc_id", how="left_semi")


def look_up(table: DataFrame, lookups: Sequence[tuple[str, str]]) -> DataFrame:
    """The rows of ``table`` that have a value in a column, for each (column, value), with ``looked_up`` before them.

    Each lookup is a scan of its own, so its filter reaches the files and skips
    those that cannot hold the value. A row is returned for every lookup it matches.
    """
    found = [table.where(F.col(column) == F.lit(value)).select(F.lit(column).alias("looked_up"), "*")
             for column, value in lookups]
    return reduce(DataFrame.unionByName, found)
