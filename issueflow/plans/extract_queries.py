"""Extract-side queries over a folder of tables, each ``(spark, root) -> DataFrame``.

``root`` is a folder holding ``issue_docs.parquet`` and the other tables.
Queries that run a job write its outputs under a fresh folder inside the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions.fields import EXPORT_COLUMNS, EXPORT_SCHEMA
from issueflow.operators import flatten as fl
from issueflow.operators import selection as sel
from issueflow.operators.reports import value_counts
from issueflow.plans.extract import extract, run_extract_job
from issueflow.session import new_run_dir
from issueflow.sources.csv import scan_csv
from issueflow.sources.tables import issue_docs


def extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the extract on the typed documents and return the issue export read back."""
    out = new_run_dir(spark, "extract")
    run_extract_job(issue_docs(spark, root), f"{out}/issues", f"{out}/links")
    return scan_csv(spark, f"{out}/issues", schema=EXPORT_SCHEMA)


def extract_issues(spark: SparkSession, root: str) -> DataFrame:
    """The issue rows the extract selects, computed without writing files."""
    return extract(issue_docs(spark, root)).issues.select(*EXPORT_COLUMNS)


def selected_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed link rows of the documents the extract selects."""
    return extract(issue_docs(spark, root)).links


def extract_all_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Run the extract without a limit; the issue export, with collection and doc_id, read back."""
    out = new_run_dir(spark, "extract-all")
    run_extract_job(issue_docs(spark, root), f"{out}/issues", f"{out}/links", k=None, keep_ids=True)
    return scan_csv(spark, f"{out}/issues", schema=f"collection STRING, doc_id STRING, {EXPORT_SCHEMA}")


def flatten_issues(spark: SparkSession, root: str) -> DataFrame:
    """All typed documents, once each, as the 15 export columns plus ids."""
    flat = fl.flatten_issues(issue_docs(spark, root), keep_ids=True)
    return sel.dedupe_documents(flat)


def unnest_links(spark: SparkSession, root: str) -> DataFrame:
    """One row per link element of every document."""
    return fl.unnest_links(_link_docs(spark, root))


def _link_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents once each, reduced to what link extraction reads."""
    docs = issue_docs(spark, root).select(
        "doc_id", "key", F.struct(F.col("fields.issuelinks").alias("issuelinks")).alias("fields"))
    return sel.dedupe_documents(docs)


def outward_edges(spark: SparkSession, root: str) -> DataFrame:
    """An outward link row per element naming an outward issue."""
    return fl.outward_edges(_link_docs(spark, root))


def inward_edges(spark: SparkSession, root: str) -> DataFrame:
    """An inward link row per element naming an inward issue."""
    return fl.inward_edges(_link_docs(spark, root))


def distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed link rows of all documents."""
    return fl.distinct_edges(issue_docs(spark, root))


def add_link_count(spark: SparkSession, root: str) -> DataFrame:
    """Every document once with its number of link elements."""
    counted = sel.document_link_counts(issue_docs(spark, root))
    return sel.dedupe_documents(counted).select("doc_id", "collection", "key", "link_count")


def filter_min_links(spark: SparkSession, root: str) -> DataFrame:
    """Documents with at least 3 link elements."""
    return sel.qualifying_documents(issue_docs(spark, root)).select(
        "doc_id", "collection", "key", "link_count")


def top_k_per_collection(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 most linked qualifying documents of each collection."""
    return sel.top_k_per_collection(sel.qualifying_documents(issue_docs(spark, root)))


def top_k_global(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 most linked qualifying documents across collections."""
    return sel.top_k_global(sel.qualifying_documents(issue_docs(spark, root)))


def issue_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of issue types among the selected issues."""
    return value_counts(extract_issues(spark, root), "type")


def issue_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of statuses among the selected issues."""
    return value_counts(extract_issues(spark, root), "status")


def link_type_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent link types of the selection's distinct link rows."""
    return value_counts(selected_link_rows(spark, root), "link_type", limit=10)


# Reference SQL (DuckDB dialect) stating the same results from the flat tables.
# Used by the tests; it shares no code with the Spark plans above.

DOCUMENTS_SQL = """
docs AS (
  SELECT * FROM issue_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1
),
counted AS (
  SELECT doc_id, collection, key, coalesce(len(fields.issuelinks), 0)::BIGINT AS link_count
  FROM docs
)"""

FLAT_COLUMNS_SQL = """
  coalesce(key, '') AS key,
  coalesce(fields.summary, '') AS summary,
  coalesce(fields.issuetype.name, '') AS type,
  coalesce(fields.status.name, '') AS status,
  coalesce(fields.priority.name, '') AS priority,
  coalesce(fields.project.key, '') AS project,
  coalesce(fields.project.name, '') AS project_name,
  coalesce(fields.assignee.displayName, 'unassigned') AS assignee,
  coalesce(fields.reporter.displayName, 'unknown') AS reporter,
  coalesce(fields.created, '') AS created,
  coalesce(fields.updated, '') AS updated,
  coalesce(fields.resolutiondate, '') AS resolved,
  CASE WHEN coalesce(fields.story_points, fields.customfield_10016) IS NULL
         OR coalesce(fields.story_points, fields.customfield_10016) = 0 THEN 0.0
       ELSE coalesce(fields.story_points, fields.customfield_10016) END::DOUBLE AS story_points,
  coalesce(len(fields.issuelinks), 0)::BIGINT AS link_count,
  substring(coalesce(fields.description, ''), 1, 300) AS description"""

TOP_K_GLOBAL_SQL = f"""
WITH {DOCUMENTS_SQL},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY link_count DESC, collection, coalesce(key, ''), doc_id) AS rank
  FROM counted WHERE link_count >= 3
)
SELECT rank::INT AS rank, doc_id, collection, key, link_count FROM ranked WHERE rank <= 1000
"""

TOP_K_PER_COLLECTION_SQL = f"""
WITH {DOCUMENTS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY collection
                               ORDER BY link_count DESC, coalesce(key, ''), doc_id) AS rank
  FROM counted WHERE link_count >= 3
)
SELECT collection, rank::INT AS rank, doc_id, key, link_count FROM ranked WHERE rank <= 1000
"""

ADD_LINK_COUNT_SQL = f"""
WITH {DOCUMENTS_SQL}
SELECT doc_id, collection, key, link_count FROM counted
"""

FILTER_MIN_LINKS_SQL = f"""
WITH {DOCUMENTS_SQL}
SELECT doc_id, collection, key, link_count FROM counted WHERE link_count >= 3
"""

FLATTEN_ISSUES_SQL = f"""
WITH {DOCUMENTS_SQL}
SELECT collection, doc_id, {FLAT_COLUMNS_SQL} FROM docs
"""

EXTRACT_ALL_QUALIFYING_SQL = f"""
WITH {DOCUMENTS_SQL}
SELECT collection, doc_id, {FLAT_COLUMNS_SQL} FROM docs
WHERE coalesce(len(fields.issuelinks), 0) >= 3
"""

SELECTED_DOCS_SQL = f"""
WITH {DOCUMENTS_SQL},
ranked AS (
  SELECT doc_id, row_number() OVER (ORDER BY link_count DESC, collection, coalesce(key, ''), doc_id) AS rank
  FROM counted WHERE link_count >= 3
),
selected AS (
  SELECT docs.* FROM docs JOIN ranked USING (doc_id) WHERE rank <= 1000
)"""

EXTRACT_JOB_SQL = f"""
{SELECTED_DOCS_SQL}
SELECT {FLAT_COLUMNS_SQL} FROM selected
"""

LINK_ELEMENTS_SQL = """
elements AS (
  SELECT doc_id, coalesce(key, '') AS from_key, unnest(fields.issuelinks) AS l FROM {source}
),
edges AS (
  SELECT doc_id, from_key, coalesce(l.outwardIssue.key, '') AS to_key,
         coalesce(l.type.outward, 'relates to') AS link_type, 'outward' AS direction
  FROM elements WHERE l IS NOT NULL AND l.outwardIssue IS NOT NULL
  UNION ALL
  SELECT doc_id, from_key, coalesce(l.inwardIssue.key, '') AS to_key,
         coalesce(l.type.inward, 'relates to') AS link_type, 'inward' AS direction
  FROM elements WHERE l IS NOT NULL AND l.inwardIssue IS NOT NULL
)"""

SELECTED_LINK_ROWS_SQL = f"""
{SELECTED_DOCS_SQL},
{LINK_ELEMENTS_SQL.format(source="selected")}
SELECT DISTINCT from_key, to_key, link_type, direction FROM edges
"""

DISTINCT_EDGES_SQL = f"""
WITH {DOCUMENTS_SQL},
{LINK_ELEMENTS_SQL.format(source="docs")}
SELECT DISTINCT from_key, to_key, link_type, direction FROM edges
"""

OUTWARD_EDGES_SQL = f"""
WITH {DOCUMENTS_SQL},
{LINK_ELEMENTS_SQL.format(source="docs")}
SELECT doc_id, from_key, to_key, link_type, direction FROM edges WHERE direction = 'outward'
"""

INWARD_EDGES_SQL = f"""
WITH {DOCUMENTS_SQL},
{LINK_ELEMENTS_SQL.format(source="docs")}
SELECT doc_id, from_key, to_key, link_type, direction FROM edges WHERE direction = 'inward'
"""

UNNEST_LINKS_SQL = f"""
WITH {DOCUMENTS_SQL},
elements AS (
  SELECT doc_id, coalesce(key, '') AS from_key, unnest(fields.issuelinks) AS l FROM docs
)
SELECT doc_id, from_key, l.id AS link_id, l.type.name AS type_name, l.type.outward AS outward_type,
       l.type.inward AS inward_type, l.outwardIssue IS NOT NULL AS has_outward,
       l.inwardIssue IS NOT NULL AS has_inward, l.outwardIssue.key AS outward_key,
       l.inwardIssue.key AS inward_key
FROM elements WHERE l IS NOT NULL
"""


def _frequency_sql(source: str, col: str, limit: int | None = None) -> str:
    cut = f"WHERE rank <= {limit}" if limit is not None else ""
    return f"""
{source},
freq AS (SELECT {col}, count(*)::BIGINT AS count FROM picked WHERE {col} IS NOT NULL GROUP BY {col}),
freq_ranked AS (SELECT row_number() OVER (ORDER BY count DESC, {col})::INT AS rank, {col}, count FROM freq)
SELECT rank, {col}, count FROM freq_ranked {cut}
"""


ISSUE_TYPE_COUNTS_SQL = _frequency_sql(
    f"{SELECTED_DOCS_SQL}, picked AS (SELECT {FLAT_COLUMNS_SQL} FROM selected)", "type")
ISSUE_STATUS_COUNTS_SQL = _frequency_sql(
    f"{SELECTED_DOCS_SQL}, picked AS (SELECT {FLAT_COLUMNS_SQL} FROM selected)", "status")
LINK_TYPE_TOP10_SQL = _frequency_sql(
    f"{SELECTED_DOCS_SQL}, {LINK_ELEMENTS_SQL.format(source='selected')}, "
    "picked AS (SELECT DISTINCT from_key, to_key, link_type, direction FROM edges)",
    "link_type", limit=10)
