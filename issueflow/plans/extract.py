"""The extract job: select the most linked issue documents and export them.

Plan, for typed documents:

1. Narrow projection (doc_id, collection, key, link_count); only the link
   array's length is needed from the nested fields.
2. Keep documents with at least ``min_links`` links, collapse copies.
3. Cut the ``k`` first by (link_count desc, collection, key, doc_id), or keep
   all of them when ``k`` is None.
4. Join the cut back to the documents (a broadcast semi join while ``k`` is
   small), flatten, and collapse copies again.
5. The issue rows and the distinct link rows of the selection are the two
   exports.

The per-collection cut of the source system is not applied separately: with
the same ``k``, the global cut over all collections gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from issueflow.functions.fields import EXPORT_COLUMNS, LINK_COLUMNS, link_count
from issueflow.operators.flatten import flatten_issues, link_rows
from issueflow.operators.reports import value_counts
from issueflow.operators.selection import (
    MIN_LINKS,
    TOP_K,
    collection_counts,
    dedupe_documents,
    qualifying_documents,
    select_documents,
    selection_order,
    top_k_global,
)
from issueflow.sources.csv import export_csv, scan_csv


@dataclass
class Extract:
    """The outputs of one extract: the cut, the issue rows and the link rows."""

    selection: DataFrame
    issues: DataFrame
    links: DataFrame


def selected_documents(docs: DataFrame, k: int | None = TOP_K,
                       min_links: int = MIN_LINKS) -> tuple[DataFrame, DataFrame]:
    """(selection, documents): the narrow cut and the full documents it keeps, once each."""
    qualifying = qualifying_documents(docs, min_links)
    if k is None:
        selection = qualifying
        chosen = docs.where(link_count() >= min_links)
    else:
        selection = top_k_global(qualifying, k)
        chosen = select_documents(docs, selection)
    return selection, dedupe_documents(chosen)


def extract(docs: DataFrame, k: int | None = TOP_K, min_links: int = MIN_LINKS) -> Extract:
    """Issue rows (15 export columns) and distinct link rows of the selected documents."""
    selection, chosen = selected_documents(docs, k, min_links)
    issues = flatten_issues(chosen, keep_ids=True)
    if k is not None:
        issues = issues.orderBy(*selection_order())
    links = link_rows(chosen).select(*LINK_COLUMNS).distinct()
    return Extract(selection=selection, issues=issues, links=links)


def export_issues(issues: DataFrame) -> DataFrame:
    """The issue rows as exported: the 15 columns, without collection and doc_id."""
    return issues.select(*EXPORT_COLUMNS)


def run_extract_job(docs: DataFrame, issues_out: str, links_out: str,
                    k: int | None = TOP_K, min_links: int = MIN_LINKS,
                    keep_ids: bool = False) -> dict[str, DataFrame]:
    """Run the extract: write both exports and return its reports.

    With a bounded ``k`` the chosen documents, at most ``k``, are kept while
    both exports are written, so the source is scanned for them only once.
    Without one they may be most of the source, and each export reads what it
    needs of it. ``keep_ids`` puts collection and doc_id before the issue
    columns. Each export replaces what was at its path, so a rerun replaces both.
    """
    selection, chosen = selected_documents(docs, k, min_links)
    if k is not None:
        chosen = chosen.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        issues = flatten_issues(chosen, keep_ids=True)
        links = link_rows(chosen).select(*LINK_COLUMNS).distinct()
        exports = {"issues_export": (issues if keep_ids else export_issues(issues), issues_out),
                   "links_export": (links, links_out)}
        written = [(name, export_csv(df, path), len(df.columns)) for name, (df, path) in exports.items()]
    finally:
        if k is not None:
            chosen.unpersist()
    spark = issues.sparkSession
    written_issues = scan_csv(spark, issues_out)
    written_links = scan_csv(spark, links_out)
    return {
        "collection_counts": collection_counts(docs, k, min_links),
        "issue_type_counts": value_counts(written_issues, "type"),
        "issue_status_counts": value_counts(written_issues, "status"),
        "link_type_top10": value_counts(written_links, "link_type", limit=10),
        "table_shapes": spark.createDataFrame(written, "name string, rows long, columns long"),
    }
