"""The extract job on raw JSON-lines documents.

Same selection as for typed documents, but over VARIANT documents, where a
field can be absent, null or empty and each state has its own default.
Lines that are not documents, or whose link field cannot be counted, are
set aside in a quarantine table instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.functions import variant as V
from issueflow.functions.fields import LINK_COLUMNS
from issueflow.operators.reports import row_counts, value_counts
from issueflow.operators.selection import MIN_LINKS, TOP_K, top_k_per_collection
from issueflow.session import new_run_dir
from issueflow.sources import documents as D
from issueflow.sources.csv import export_csv, scan_csv

# Number of rows of the link type report.
LINK_TYPE_ROWS = 10


def counted_documents(lines: DataFrame) -> DataFrame:
    """Usable documents with ``link_count`` (0 when the link field is absent or null)."""
    docs = D.usable_documents(lines)
    return docs.withColumn("link_count", F.coalesce(V.link_count(F.col("doc")), F.lit(0).cast("bigint")))


def json_selection_order() -> list[Column]:
    """Most links first, then collection, key ('' if absent or null), ``_id``; the line breaks ties."""
    return [
        F.col("link_count").desc(),
        F.col("collection").asc(),
        F.coalesce(F.col("key"), F.lit("")).asc(),
        F.col("doc_id").asc_nulls_first(),
        F.col("line").asc(),
    ]


def qualifying_json_documents(lines: DataFrame, min_links: int = MIN_LINKS) -> DataFrame:
    """Documents whose link field is present, not [] and holds at least ``min_links`` elements."""
    return counted_documents(lines).where(F.col("link_count") >= F.lit(max(min_links, 1)))


def select_json_documents(lines: DataFrame, k: int | None = TOP_K,
                          min_links: int = MIN_LINKS) -> DataFrame:
    """The ``k`` first qualifying documents (all of them when ``k`` is None).

    ``orderBy().limit()`` runs as a per-task top-k merged in one task; the
    documents are distinct lines already, so no join back is needed.
    """
    qualifying = qualifying_json_documents(lines, min_links)
    if k is None:
        return qualifying
    return qualifying.orderBy(*json_selection_order()).limit(k)


def flatten_json(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """The 15 export columns of each raw document."""
    ids = [F.col("collection"), F.col("doc_id")] if keep_ids else []
    return docs.select(*ids, *V.export_columns(F.col("doc")))


def json_link_rows(docs: DataFrame) -> DataFrame:
    """Distinct directed link rows of raw documents, absent and null kept apart."""
    return docs.select(F.inline(V.link_edges(F.col("doc")))).select(*LINK_COLUMNS).distinct()


def _screened(lines: DataFrame, min_links: int) -> DataFrame:
    """The lines that any output needs, from one pass over all: rejected ones, and documents with enough links.

    Stored with what the selection looks at, so that documents are parsed
    again only once they are chosen.
    """
    spark = lines.sparkSession
    count = F.coalesce(V.link_count(F.col("doc")), F.lit(0).cast("bigint"))
    screened = D.with_reason(D.parse_lines(lines)).select(
        "collection", "line", "reason", V.doc_id(F.col("doc")).alias("doc_id"), V.key_text(F.col("doc")).alias("key"),
        count.alias("link_count")).where(F.col("reason").isNotNull() | (F.col("link_count") >= max(min_links, 1)))
    path = new_run_dir(spark, "screened-lines")
    screened.write.parquet(path)
    return spark.read.schema(screened.schema).parquet(path)


def kept_per_collection(qualifying: DataFrame, collections: DataFrame, k: int = TOP_K) -> DataFrame:
    """(collection, kept, rank, doc_id, key, link_count): the ``k`` first documents of each collection.

    A collection of ``collections`` without any gives one row with kept 0.
    """
    named = qualifying.select("collection", "link_count", *[
        F.coalesce(c, F.lit("")).alias(c) for c in ("doc_id", "key")])
    top = top_k_per_collection(named, k)
    kept = top.groupBy("collection").agg(F.count(F.lit(1)).alias("kept"))
    return collections.select("collection").distinct().join(kept, "collection", "left").join(
        top, "collection", "left").select(
        "collection", F.coalesce("kept", F.lit(0)).alias("kept"), "rank", "doc_id", "key", "link_count")


def figures(issues: DataFrame, links: DataFrame) -> DataFrame:
    """(report, rank, value, count): rows of both exports, and how often types, statuses and top link types occur."""
    order = Window.orderBy(F.desc("count"), "value")
    out = row_counts({"issues": issues, "links": links}, "value", "count").select(
        F.lit("rows").alias("report"), F.row_number().over(order).alias("rank"), "value", "count")
    parts = {"type": value_counts(issues, "type"), "status": value_counts(issues, "status"),
             "link_type": value_counts(links, "link_type", limit=LINK_TYPE_ROWS)}
    for name, part in parts.items():
        out = out.unionByName(part.select(F.lit(name).alias("report"), "rank", F.col(name).alias("value"), "count"))
    return out


def run_extract_json_job(lines: DataFrame, issues_out: str, links_out: str, quarantine_out: str,
                         k: int | None = TOP_K, min_links: int = MIN_LINKS,
                         collections: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the quarantine table and both CSV exports of the JSON documents; return the reports.

    ``figures`` counts what the exports hold. ``kept_per_collection`` lists the
    first documents of each collection, those of ``collections`` without any
    included. Each output replaces what was at its path, so a rerun replaces
    all three.
    """
    screened = _screened(lines, min_links)
    screened.where(F.col("reason").isNotNull()).select("collection", "line", "reason").write.mode(
        "overwrite").parquet(quarantine_out)
    qualifying = screened.where(F.col("reason").isNull())
    chosen = qualifying if k is None else qualifying.orderBy(*json_selection_order()).limit(k)
    chosen = D.with_document(chosen)
    export_csv(flatten_json(chosen), issues_out)
    export_csv(json_link_rows(chosen), links_out)
    spark = lines.sparkSession
    named = lines.select("collection")
    return {
        "figures": figures(scan_csv(spark, issues_out), scan_csv(spark, links_out)),
        "kept_per_collection": kept_per_collection(
            qualifying, named if collections is None else named.unionByName(collections.select("collection")), k or TOP_K),
    }
