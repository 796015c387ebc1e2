"""Streaming queries over the typed documents, each ``(spark, root) -> DataFrame``.

Each query reads ``<root>/issue_docs.parquet`` as a stream, runs until every
file present has been processed, and returns the rows its sink committed,
read back as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issueflow.session import new_run_dir
from issueflow.sources.tables import issue_docs
from issueflow.streaming import documents as sd


def _docs_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = issue_docs(spark, root).schema
    # A brace glob names the table whether it is one file or a folder of parts.
    return sd.document_stream(spark, f"{root.rstrip('/')}/{{issue_docs.parquet}}", schema)


def _target(spark: SparkSession, purpose: str) -> sd.StreamTarget:
    out = new_run_dir(spark, purpose)
    return sd.StreamTarget(output=f"{out}/rows", checkpoint=f"{out}/checkpoint")


def stream_qualifying_issues(spark: SparkSession, root: str) -> DataFrame:
    """Flattened qualifying documents, each once, appended as the stream is read."""
    target = _target(spark, "stream-issues")
    sd.run_to_end(sd.qualifying_issue_rows(_docs_stream(spark, root)), target)
    return spark.read.parquet(target.output)


def stream_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link rows of all qualifying documents of the stream."""
    target = _target(spark, "stream-links")
    sd.run_to_end(sd.distinct_link_rows(_docs_stream(spark, root)), target)
    return spark.read.parquet(target.output)


def stream_collection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and qualifying documents per collection over the stream.

    The stream appends each distinct document once; the counts are a grouping
    over what it committed, so a restart never counts a document twice.
    """
    target = _target(spark, "stream-counts")
    sd.run_to_end(sd.distinct_documents(_docs_stream(spark, root)), target)
    return sd.collection_counts(spark.read.parquet(target.output))


# Reference SQL (DuckDB dialect); the stream's final result equals these batch answers.

STREAM_LINK_ROWS_SQL = """
WITH docs AS (SELECT * FROM issue_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
q AS (SELECT * FROM docs WHERE coalesce(len(fields.issuelinks), 0) >= 3),
elements AS (SELECT coalesce(key, '') AS from_key, unnest(fields.issuelinks) AS l FROM q)
SELECT DISTINCT * FROM (
  SELECT from_key, coalesce(l.outwardIssue.key, '') AS to_key,
         coalesce(l.type.outward, 'relates to') AS link_type, 'outward' AS direction
  FROM elements WHERE l IS NOT NULL AND l.outwardIssue IS NOT NULL
  UNION ALL
  SELECT from_key, coalesce(l.inwardIssue.key, '') AS to_key,
         coalesce(l.type.inward, 'relates to') AS link_type, 'inward' AS direction
  FROM elements WHERE l IS NOT NULL AND l.inwardIssue IS NOT NULL
)
"""

STREAM_COLLECTION_COUNTS_SQL = """
WITH docs AS (SELECT * FROM issue_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1)
SELECT collection, count(*)::BIGINT AS documents,
       count(*) FILTER (WHERE coalesce(len(fields.issuelinks), 0) >= 3)::BIGINT AS qualifying
FROM docs GROUP BY collection
"""
