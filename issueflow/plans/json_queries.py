"""Queries over the raw JSON-lines documents, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions import variant as V
from issueflow.functions.fields import EXPORT_SCHEMA
from issueflow.operators.selection import MIN_LINKS, TOP_K, dedupe_documents, document_link_counts
from issueflow.plans import extract_json as J
from issueflow.session import new_run_dir
from issueflow.sources import documents as D
from issueflow.sources.csv import scan_csv
from issueflow.sources.tables import collection_catalog, issue_docs, issue_json


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return D.scan_json_documents(issue_json(spark, root))


def scan_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Distinct JSON-object lines as schemaless documents."""
    return _documents(spark, root)


def quarantine_bad_documents(spark: SparkSession, root: str) -> DataFrame:
    """Set aside lines that are no documents or whose links cannot be counted; the stored table."""
    out = new_run_dir(spark, "quarantine")
    rejected = D.quarantine(issue_json(spark, root))
    rejected.write.parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)


def filter_has_links(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose link field exists and is not []; a JSON null passes."""
    docs = _documents(spark, root)
    kind = V.links_kind(F.col("doc"))
    links = V.links_array(F.col("doc"))
    keep = kind.isNotNull() & ~((kind == "array") & (F.array_size(links) == 0))
    return docs.where(keep).select("collection", "doc_id", "key", kind.alias("links_kind"))


def field_or_default(spark: SparkSession, root: str) -> DataFrame:
    """key and summary with their default applied only when the key is absent."""
    doc = F.col("doc")
    return _documents(spark, root).select(
        "collection", "doc_id",
        V.text_or_default(doc, V.KEY_PATH).alias("key"),
        V.text_or_default(doc, "$.fields.summary").alias("summary"))


def nested_or_default(spark: SparkSession, root: str) -> DataFrame:
    """Children of parents that may be absent, null or empty, with per-column defaults."""
    doc = F.col("doc")
    return _documents(spark, root).select(
        "collection", "doc_id",
        V.text_or_default(doc, "$.fields.issuetype.name").alias("type"),
        V.text_or_default(doc, "$.fields.status.name").alias("status"),
        V.text_or_default(doc, "$.fields.priority.name").alias("priority"),
        V.text_or_default(doc, "$.fields.project.key").alias("project"),
        V.text_or_default(doc, "$.fields.project.name").alias("project_name"),
        V.text_or_default(doc, "$.fields.assignee.displayName", V.DEFAULT_ASSIGNEE).alias("assignee"),
        V.text_or_default(doc, "$.fields.reporter.displayName", V.DEFAULT_REPORTER).alias("reporter"))


def timestamps_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Three time values rendered as text, strings unparsed."""
    doc = F.col("doc")
    return _documents(spark, root).select(
        "collection", "doc_id",
        V.timestamp_text(doc, "$.fields.created").alias("created"),
        V.timestamp_text(doc, "$.fields.updated").alias("updated"),
        V.timestamp_text(doc, "$.fields.resolutiondate").alias("resolved"))


def story_points_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Story points from the first present of two fields."""
    return _documents(spark, root).select(
        "collection", "doc_id", V.story_points(F.col("doc")).alias("story_points"))


def truncate_description(spark: SparkSession, root: str) -> DataFrame:
    """The first 300 code points of the description, with its length."""
    text = V.description_text(F.col("doc"))
    return _documents(spark, root).select(
        "collection", "doc_id", text.alias("description"),
        F.char_length(text).cast("int").alias("n_chars"))


def extract_json_issues(spark: SparkSession, root: str) -> DataFrame:
    """The issue rows the JSON extract selects, computed without writing files."""
    return J.flatten_json(J.select_json_documents(issue_json(spark, root)))


def extract_job_json(spark: SparkSession, root: str) -> DataFrame:
    """Run the JSON extract (quarantine and both exports) and return the issue export read back."""
    out = new_run_dir(spark, "extract-json")
    J.run_extract_json_job(issue_json(spark, root), f"{out}/issues", f"{out}/links",
                           f"{out}/quarantine")
    return scan_csv(spark, f"{out}/issues", schema=EXPORT_SCHEMA)


def _reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    out = new_run_dir(spark, "extract-json")
    return J.run_extract_json_job(issue_json(spark, root), f"{out}/issues", f"{out}/links", f"{out}/quarantine",
                                  collections=collection_catalog(spark, root))


def extract_json_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both exports of the JSON extract, and how often each type, status and top link type occurs."""
    return _reports(spark, root)["figures"]


def extract_json_per_collection(spark: SparkSession, root: str) -> DataFrame:
    """The first documents of each collection, as the JSON extract reports them; kept 0 where there are none."""
    return _reports(spark, root)["kept_per_collection"]


def json_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link rows of the documents the JSON extract selects."""
    return J.json_link_rows(J.select_json_documents(issue_json(spark, root)))


def union_collections(spark: SparkSession, root: str) -> DataFrame:
    """Documents of both sources in one frame, with their link counts."""
    typed = dedupe_documents(document_link_counts(issue_docs(spark, root))).withColumn("source", F.lit("typed"))
    raw = _documents(spark, root).select(
        F.lit("json").alias("source"), "collection", "doc_id", "key",
        V.link_count(F.col("doc")).alias("link_count"))
    return typed.unionByName(raw).select("source", "collection", "doc_id", "key", "link_count")


def discover_collections(spark: SparkSession, root: str) -> DataFrame:
    """Every listed collection and every collection holding documents."""
    return D.discover_collections(collection_catalog(spark, root),
                                  issue_docs(spark, root), issue_json(spark, root))


def collection_counts(spark: SparkSession, root: str, k: int = TOP_K,
                      min_links: int = MIN_LINKS) -> DataFrame:
    """Per collection, how many documents the per-collection cut keeps (at most k)."""
    typed = document_link_counts(issue_docs(spark, root)).where(F.col("link_count") >= min_links)
    typed_counts = typed.groupBy("collection").agg(F.count_distinct("doc_id").alias("n"))
    raw_counts = (J.qualifying_json_documents(issue_json(spark, root), min_links)
                  .groupBy("collection").agg(F.count(F.lit(1)).alias("n")))
    qualifying = typed_counts.unionByName(raw_counts).groupBy("collection").agg(F.sum("n").alias("n"))
    names = discover_collections(spark, root).select("collection")
    return names.join(qualifying, on="collection", how="left").select(
        "collection",
        F.least(F.coalesce(F.col("n"), F.lit(0)), F.lit(k)).cast("bigint").alias("issues"))


# Reference SQL (DuckDB dialect) for the JSON queries; used by the tests.

JSON_DOCUMENTS_SQL = """
lines AS (SELECT DISTINCT collection, line FROM issue_json),
objects AS (
  SELECT collection, line, line::JSON AS j FROM lines
  WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
),
docs AS (
  SELECT collection, line, j, json_extract_string(j, '$._id."$oid"') AS doc_id,
         json_extract_string(j, '$.key') AS key,
         json_type(json_extract(j, '$.fields.issuelinks')) AS links_type
  FROM objects
)"""


def _json_text_sql(path: str, default: str) -> str:
    value = f"json_extract(j, '{path}')"
    return (f"CASE WHEN {value} IS NULL THEN '{default}' "
            f"WHEN json_type({value}) = 'NULL' THEN NULL ELSE json_extract_string(j, '{path}') END")


FIELD_OR_DEFAULT_SQL = f"""
WITH {JSON_DOCUMENTS_SQL}
SELECT collection, doc_id, {_json_text_sql('$.key', '')} AS key,
       {_json_text_sql('$.fields.summary', '')} AS summary
FROM docs
"""

NESTED_OR_DEFAULT_SQL = f"""
WITH {JSON_DOCUMENTS_SQL}
SELECT collection, doc_id,
  {_json_text_sql('$.fields.issuetype.name', '')} AS type,
  {_json_text_sql('$.fields.status.name', '')} AS status,
  {_json_text_sql('$.fields.priority.name', '')} AS priority,
  {_json_text_sql('$.fields.project.key', '')} AS project,
  {_json_text_sql('$.fields.project.name', '')} AS project_name,
  {_json_text_sql('$.fields.assignee.displayName', 'unassigned')} AS assignee,
  {_json_text_sql('$.fields.reporter.displayName', 'unknown')} AS reporter
FROM docs
"""

STORY_POINTS_FALLBACK_SQL = f"""
WITH {JSON_DOCUMENTS_SQL},
chosen AS (
  SELECT collection, doc_id,
         CASE WHEN json_extract(j, '$.fields.story_points') IS NOT NULL
              THEN json_extract(j, '$.fields.story_points')
              ELSE json_extract(j, '$.fields.customfield_10016') END AS v
  FROM docs
)
SELECT collection, doc_id,
       CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE ELSE 0.0 END AS story_points
FROM chosen
"""

QUARANTINE_BAD_DOCUMENTS_SQL = """
WITH lines AS (SELECT DISTINCT collection, line FROM issue_json),
checked AS (
  SELECT collection, line,
         CASE WHEN NOT json_valid(line) OR json_type(line::JSON) <> 'OBJECT' THEN 'unparsable'
              WHEN json_type(json_extract(line::JSON, '$.fields.issuelinks')) NOT IN ('ARRAY', 'NULL')
              THEN 'links_not_array' END AS reason
  FROM lines
)
SELECT collection, line, reason FROM checked WHERE reason IS NOT NULL
"""

FILTER_HAS_LINKS_SQL = f"""
WITH {JSON_DOCUMENTS_SQL}
SELECT collection, doc_id, key,
       CASE links_type WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'other' END AS links_kind
FROM docs
WHERE links_type IS NOT NULL
  AND NOT (links_type = 'ARRAY' AND json_array_length(json_extract(j, '$.fields.issuelinks')) = 0)
"""

_JSON_SELECTED_SQL = f"""
WITH {JSON_DOCUMENTS_SQL},
counted AS (
  SELECT *, json_array_length(json_extract(j, '$.fields.issuelinks'))::BIGINT AS link_count
  FROM docs WHERE links_type = 'ARRAY'
),
selected AS (
  SELECT * FROM counted WHERE link_count >= 3
  ORDER BY link_count DESC, collection, coalesce(key, ''), doc_id NULLS FIRST, line
  LIMIT 1000
)"""

JSON_LINK_ROWS_SQL = f"""
{_JSON_SELECTED_SQL},
elements AS (
  SELECT {_json_text_sql('$.key', '')} AS from_key, unnest(json_extract(j, '$.fields.issuelinks[*]')) AS el
  FROM selected
),
sides AS (
  SELECT from_key, el, 'outward' AS direction, json_extract(el, '$.outwardIssue') AS target,
         json_extract(el, '$.type.outward') AS type_value FROM elements
  UNION ALL
  SELECT from_key, el, 'inward', json_extract(el, '$.inwardIssue'), json_extract(el, '$.type.inward')
  FROM elements
)
SELECT DISTINCT from_key,
  CASE WHEN json_extract(target, '$.key') IS NULL THEN ''
       WHEN json_type(json_extract(target, '$.key')) = 'NULL' THEN NULL
       ELSE json_extract_string(target, '$.key') END AS to_key,
  CASE WHEN type_value IS NULL THEN 'relates to'
       WHEN json_type(type_value) = 'NULL' THEN NULL
       ELSE json_extract_string(type_value, '$') END AS link_type,
  direction
FROM sides
WHERE json_type(el) <> 'NULL' AND target IS NOT NULL AND json_type(target) <> 'NULL'
"""

COLLECTION_COUNTS_SQL = f"""
WITH {JSON_DOCUMENTS_SQL},
typed AS (
  SELECT collection, count(DISTINCT doc_id) AS n FROM issue_docs
  WHERE coalesce(len(fields.issuelinks), 0) >= 3 GROUP BY collection
),
raw AS (
  SELECT collection, count(*) AS n FROM docs
  WHERE links_type = 'ARRAY' AND json_array_length(json_extract(j, '$.fields.issuelinks')) >= 3
  GROUP BY collection
),
names AS (
  SELECT collection FROM collection_catalog UNION SELECT collection FROM issue_docs
  UNION SELECT collection FROM issue_json
),
counts AS (SELECT collection, sum(n) AS n FROM (SELECT * FROM typed UNION ALL SELECT * FROM raw) GROUP BY collection)
SELECT names.collection, least(coalesce(n, 0), 1000)::BIGINT AS issues
FROM names LEFT JOIN counts USING (collection)
"""

DISCOVER_COLLECTIONS_SQL = """
WITH holding AS (SELECT collection FROM issue_docs UNION SELECT collection FROM issue_json),
names AS (SELECT collection FROM collection_catalog UNION SELECT collection FROM holding)
SELECT n.collection, c.kind, c.collection IS NOT NULL AS listed, h.collection IS NOT NULL AS has_documents
FROM names n LEFT JOIN collection_catalog c USING (collection) LEFT JOIN holding h USING (collection)
"""
