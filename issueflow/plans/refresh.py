"""Keeping the flattened issues up to date from later exports of changed documents.

The table ``issue_documents`` has one row for each document: its export
columns, its link rows, and the version they come from. A version is the
export run and the line that brought it; the initial documents have none. A
refresh takes the latest valid line of each document and replaces the row if
the line is later than its version. So lines may arrive repeatedly, late or in
any order, and the table ends the same.

Every table is written to a new folder and switched over to it at once. A
refresh that stops anywhere leaves whole tables, and running it again completes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions import variant as V
from issueflow.functions.fields import EXPORT_COLUMNS, LINK_COLUMNS, LINKS_PATH, export_columns, key_or_empty
from issueflow.functions.fields import link_edges as typed_link_edges
from issueflow.operators.selection import dedupe_documents
from issueflow.session import new_run_dir
from issueflow.sources import catalog as cat
from issueflow.sources import documents as D

DOCUMENTS_TABLE = "issue_documents"
REJECTED_TABLE = "rejected_documents"
ISSUE_COLUMNS = ["collection", "doc_id", *EXPORT_COLUMNS]
VERSION = ["run", "line"]
#: More characters than any description has.
WHOLE_TEXT = 2**31 - 1


def checked_lines(updates: DataFrame) -> DataFrame:
    """(collection, line, run, reason, doc_id): each distinct line with its highest run, and why it is rejected.

    A line has to be a document that the JSON extract accepts, with a text as
    its id. ``reason`` is NULL for such lines.
    """
    lines = updates.groupBy("collection", "line").agg(F.max("run").alias("run"))
    doc = F.col("doc")
    has_id = F.schema_of_variant(V.node(doc, V.ID_PATH)) == "STRING"
    reason = F.coalesce(F.col("reason"), F.when(~F.coalesce(has_id, F.lit(False)), F.lit("no_id")))
    return D.with_reason(D.with_document(lines)).select("collection", "line", "run", reason.alias("reason"),
                                                        V.doc_id(doc).alias("doc_id"))


def latest_lines(checked: DataFrame) -> DataFrame:
    """(doc_id, run, line, collection): of each document the line of the highest run, of equal ones the greatest."""
    latest = checked.where(F.col("reason").isNull()).groupBy("doc_id").agg(
        F.max(F.struct("run", "line", "collection")).alias("latest"))
    return latest.select("doc_id", "latest.*")


def updated_documents(latest: DataFrame, description_chars: int = V.DESCRIPTION_CHARS) -> DataFrame:
    """The export columns, ``links`` and version of lines; a null field is filled like an absent one."""
    doc = F.col("doc")
    return D.with_document(latest).select(
        "collection", "doc_id", *V.export_columns(doc, description_chars, nulls=False),
        _distinct_links(V.link_edges(doc, nulls=False)), *VERSION)


def initial_documents(docs: DataFrame, description_chars: int = V.DESCRIPTION_CHARS) -> DataFrame:
    """The same columns of typed documents, whose version is empty."""
    return dedupe_documents(docs).select(
        "collection", "doc_id", *export_columns(description_chars),
        _distinct_links(typed_link_edges(F.col(LINKS_PATH), key_or_empty())),
        F.lit(None).cast("bigint").alias("run"), F.lit(None).cast("string").alias("line"))


def _distinct_links(edges):
    return F.array_sort(F.array_distinct(F.coalesce(edges, F.array()))).alias("links")


def merged(documents: DataFrame, updated: DataFrame) -> DataFrame:
    """``documents`` with every row of ``updated`` that is new or later than the row it replaces."""
    version = F.struct("run", "line", "collection")
    known = documents.select("doc_id", version.alias("known"))
    later = updated.join(known, "doc_id", "left").where(
        F.col("known.run").isNull() | (version > F.col("known"))).select(updated.columns)
    return documents.join(later.select("doc_id"), "doc_id", "left_anti").unionByName(later)


def start_documents(docs: DataFrame, database: str) -> None:
    """Create the table of documents from the first, typed export."""
    cat.switch_table(initial_documents(docs), DOCUMENTS_TABLE, database, new_run_dir(docs.sparkSession, "documents"))


def run_refresh_job(updates: DataFrame, database: str) -> DataFrame:
    """Bring the documents up to date with ``updates`` (collection, run, line); returns the issues table.

    Replaces the tables ``issue_documents``, ``issues`` (one row for each
    document) and ``ticket_links`` (distinct link rows), and adds the lines that
    are no valid documents to ``rejected_documents``.
    """
    spark = updates.sparkSession

    def switch(df: DataFrame, table: str) -> DataFrame:
        cat.switch_table(df, table, database, new_run_dir(spark, table))
        return spark.table(cat.qualified(database, table))

    checked = checked_lines(updates)
    rejected = checked.where(F.col("reason").isNotNull()).select("collection", "line", "reason")
    name = cat.qualified(database, REJECTED_TABLE)
    if spark.catalog.tableExists(name):
        rejected = rejected.unionByName(spark.table(name)).distinct()
    switch(rejected, REJECTED_TABLE)
    documents = spark.table(cat.qualified(database, DOCUMENTS_TABLE))
    documents = switch(merged(documents, updated_documents(latest_lines(checked))), DOCUMENTS_TABLE)
    switch(documents.select(F.inline("links")).select(*LINK_COLUMNS).distinct(), cat.LINKS_TABLE)
    return switch(documents.select(*ISSUE_COLUMNS), cat.ISSUES_TABLE)


def compare_exports(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """(doc_id, in_docs, differences): how the latest line of each document differs from the typed document.

    ``differences`` names the collection, export columns (descriptions compared
    whole) and ``links`` (compared as sets), in this order. It is empty for a
    document that ``docs`` lacks.
    """
    new = updated_documents(latest_lines(checked_lines(updates)), WHOLE_TEXT)
    old = initial_documents(docs.join(new.select("doc_id"), "doc_id", "left_semi"), WHOLE_TEXT)
    compared = ["collection", *EXPORT_COLUMNS, "links"]
    old = old.select("doc_id", F.struct(*compared).alias("old"))
    joined = new.select("doc_id", F.struct(*compared).alias("new")).join(old, "doc_id", "left")
    differences = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    in_docs = F.col("old").isNotNull()
    return joined.select("doc_id", in_docs.alias("in_docs"),
                         F.when(in_docs, differences).otherwise(F.array().cast("array<string>")).alias("differences"))


def refreshed_database(spark: SparkSession, docs: DataFrame, updates: DataFrame) -> str:
    """A new database with the tables of ``docs`` brought up to date with ``updates``; returns its name."""
    database = cat.create_database(spark, new_run_dir(spark, "refresh"))
    start_documents(docs, database)
    run_refresh_job(updates, database)
    return database
