"""Analytical queries over the typed documents and their link rows.

Each is ``(spark, root) -> DataFrame`` over ``<root>/issue_docs.parquet``.
Link rows are the distinct directed rows of all documents; issue rows are the
flattened documents, once per doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions.fields import LINKS_PATH, key_or_empty, link_edges
from issueflow.operators import flatten as fl
from issueflow.operators import links as lk
from issueflow.operators import profile as pf
from issueflow.operators import selection as sel
from issueflow.operators.similarity import similar_pairs
from issueflow.plans import extract_queries as ex
from issueflow.sources.tables import issue_docs, read_table

# The issue looked up by default: the umbrella issue many links point at.
LOOKUP_KEY = "NEXUS-1"
# Relative standard deviation of the distinct-target estimate.
DISTINCT_RSD = 0.01
# Accuracy of the approximate percentiles (relative error about 1 / accuracy).
PERCENTILE_ACCURACY = 10_000
TOP_TARGETS = 20


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return fl.distinct_edges(issue_docs(spark, root))


def _document_keys(spark: SparkSession, root: str) -> DataFrame:
    return issue_docs(spark, root).where(F.col("key").isNotNull()).select("key").distinct()


def issue_links_lookup(spark: SparkSession, root: str, target: str = LOOKUP_KEY) -> DataFrame:
    """Distinct link rows with ``target`` at either end."""
    return lk.touching(_edges(spark, root), target)


def project_link_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per project: issues, linked, qualifying, links and the largest link count."""
    return pf.project_summary(ex.flatten_issues(spark, root))


def link_target_indegree(spark: SparkSession, root: str) -> DataFrame:
    """Per link target: rows, distinct sources, and whether it is a known document."""
    return lk.target_indegree(_edges(spark, root), _document_keys(spark, root))


def dangling_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link rows whose target is the key of no document."""
    return lk.dangling(_edges(spark, root), _document_keys(spark, root))


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Link rows paired with the row recorded at their other end."""
    return lk.reciprocal(_edges(spark, root))


def status_type_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Issues per (status, type)."""
    return pf.status_type_counts(ex.flatten_issues(spark, root))


def resolution_days_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Per project, count and mean, min and max days from creation to resolution."""
    return pf.resolution_days(ex.flatten_issues(spark, root))


def link_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Links created per month and link type."""
    return lk.links_created_by_month(issue_docs(spark, root), read_table(spark, root, "link_history"))


def cross_collection_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys found in more than one collection."""
    return pf.keys_in_several_collections(issue_docs(spark, root))


def two_hop_links(spark: SparkSession, root: str) -> DataFrame:
    """Chains A blocks B blocks C."""
    return lk.two_hops(lk.blocks_edges(_edges(spark, root)))


def link_type_direction_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per link type, outward and inward row counts."""
    return lk.direction_balance(_edges(spark, root))


def open_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished issues that block others, with how many distinct issues they block."""
    return sel.dedupe_documents(pf.open_blockers(issue_docs(spark, root)))


def field_presence_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per document path: documents, NULLs and empty values."""
    return pf.field_presence(issue_docs(spark, root))


def stale_stored_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose stored link count differs from their link array."""
    return sel.dedupe_documents(pf.stale_link_counts(issue_docs(spark, root)))


def repeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_ids stored on more than one row."""
    return pf.repeated(issue_docs(spark, root))


def _targets(spark: SparkSession, root: str) -> DataFrame:
    """(collection, to_key) of every outward and inward row, repeated ones included, of each document once."""
    keys = F.transform(link_edges(F.col(LINKS_PATH), key_or_empty()), lambda e: e["to_key"])
    documents = sel.dedupe_documents(issue_docs(spark, root).select("doc_id", "collection", keys.alias("keys")))
    return documents.select("collection", F.explode("keys").alias("to_key")).where(lk.has_target())


def approx_distinct_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: exact link rows and an estimate of distinct targets (HyperLogLog++)."""
    rows = _targets(spark, root)
    per = rows.groupBy("collection").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.approx_count_distinct("to_key", rsd=DISTINCT_RSD).cast("double").alias("distinct_targets"))
    collections = issue_docs(spark, root).select("collection").distinct()
    return collections.join(per, on="collection", how="left").select(
        "collection",
        F.coalesce(F.col("link_rows"), F.lit(0)).cast("bigint").alias("link_rows"),
        F.coalesce(F.col("distinct_targets"), F.lit(0.0)).alias("distinct_targets"))


def approx_link_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: documents and approximate 50th, 90th and 99th percentile link counts."""
    counted = sel.dedupe_documents(sel.document_link_counts(issue_docs(spark, root)))
    q = F.percentile_approx("link_count", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return counted.groupBy("collection").agg(
        F.count(F.lit(1)).alias("documents"), q.alias("q")).select(
        "collection", "documents",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def approx_top_targets(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most linked-to keys over all link rows, with their counts.

    The counts are exact: a grouping with partial aggregation is as cheap as a
    sketch here, because each task first reduces its rows to one per key.
    """
    rows = _targets(spark, root)
    counts = rows.groupBy("to_key").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.orderBy(F.col("estimate").desc(), F.col("to_key")).limit(TOP_TARGETS)


def similar_summary_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents whose summaries share nearly all words."""
    flat = ex.flatten_issues(spark, root).select("doc_id", "key", "summary")
    return similar_pairs(flat)


# Reference SQL (DuckDB dialect) for the exact queries above; used by the tests.

_EDGES_SQL = f"""WITH {ex.DOCUMENTS_SQL},
{ex.LINK_ELEMENTS_SQL.format(source="docs")},
dedges AS (SELECT DISTINCT from_key, to_key, link_type, direction FROM edges),
flat AS (SELECT collection, doc_id, {ex.FLAT_COLUMNS_SQL} FROM docs),
dockeys AS (SELECT DISTINCT key FROM issue_docs WHERE key IS NOT NULL),
blocks AS (
  SELECT DISTINCT src, dst FROM (
    SELECT from_key AS src, to_key AS dst FROM dedges WHERE link_type = 'blocks' AND direction = 'outward'
    UNION ALL
    SELECT to_key, from_key FROM dedges WHERE link_type = 'is blocked by' AND direction = 'inward'
  ) WHERE src <> '' AND dst <> ''
)"""

ISSUE_LINKS_LOOKUP_SQL = f"""{_EDGES_SQL}
SELECT * FROM dedges WHERE from_key = '{LOOKUP_KEY}' OR to_key = '{LOOKUP_KEY}'"""

PROJECT_LINK_SUMMARY_SQL = f"""{_EDGES_SQL}
SELECT project, count(*)::BIGINT AS issues, count(*) FILTER (WHERE link_count >= 1)::BIGINT AS linked,
       count(*) FILTER (WHERE link_count >= 3)::BIGINT AS qualifying, sum(link_count)::BIGINT AS links,
       max(link_count)::BIGINT AS max_links
FROM flat GROUP BY project"""

LINK_TARGET_INDEGREE_SQL = f"""{_EDGES_SQL}
SELECT to_key, count(*)::BIGINT AS rows, count(DISTINCT from_key)::BIGINT AS sources,
       to_key IN (SELECT key FROM dockeys) AS known
FROM dedges WHERE to_key <> '' GROUP BY to_key"""

DANGLING_LINK_TARGETS_SQL = f"""{_EDGES_SQL}
SELECT * FROM dedges WHERE to_key <> '' AND to_key NOT IN (SELECT key FROM dockeys)"""

RECIPROCAL_LINKS_SQL = f"""{_EDGES_SQL}
SELECT r.from_key, r.to_key, r.link_type, r.direction, s.link_type AS partner_link_type
FROM dedges r JOIN dedges s
  ON s.from_key = r.to_key AND s.to_key = r.from_key AND s.direction <> r.direction"""

STATUS_TYPE_MATRIX_SQL = f"""{_EDGES_SQL}
SELECT status, type, count(*)::BIGINT AS issues FROM flat GROUP BY status, type"""

_OFFSET_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"
_UTC_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def _epoch_sql(col: str) -> str:
    return f"""(CASE
  WHEN regexp_matches({col}, '{_OFFSET_FORM}') THEN epoch_ms(try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%g%z'))
  WHEN regexp_matches({col}, '{_UTC_FORM}') THEN epoch_ms(try_strptime({col} || ' +0000', '%Y-%m-%d %H:%M:%S %z'))
  WHEN regexp_matches({col}, '{_DATE_FORM}') THEN epoch_ms(try_strptime({col} || ' +0000', '%Y-%m-%d %z'))
END) / 1000.0"""


RESOLUTION_DAYS_BY_PROJECT_SQL = f"""{_EDGES_SQL},
spans AS (SELECT project, ({_epoch_sql('resolved')} - {_epoch_sql('created')}) / 86400.0 AS days FROM flat)
SELECT project, count(*)::BIGINT AS resolved_issues, avg(days) AS mean_days, min(days) AS min_days,
       max(days) AS max_days
FROM spans WHERE days IS NOT NULL GROUP BY project"""

CROSS_COLLECTION_KEYS_SQL = f"""{_EDGES_SQL}
SELECT key, count(DISTINCT collection)::BIGINT AS collections, count(DISTINCT doc_id)::BIGINT AS documents
FROM docs WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT collection) >= 2"""

TWO_HOP_LINKS_SQL = f"""{_EDGES_SQL}
SELECT DISTINCT a.src AS from_key, a.dst AS via_key, b.dst AS to_key
FROM blocks a JOIN blocks b ON a.dst = b.src WHERE a.src <> b.dst"""

LINK_TYPE_DIRECTION_BALANCE_SQL = f"""{_EDGES_SQL}
SELECT link_type, count(*) FILTER (WHERE direction = 'outward')::BIGINT AS outward,
       count(*) FILTER (WHERE direction = 'inward')::BIGINT AS inward
FROM dedges GROUP BY link_type"""

OPEN_BLOCKERS_SQL = f"""{_EDGES_SQL},
own AS (
  SELECT DISTINCT doc_id, to_key FROM edges
  WHERE direction = 'outward' AND link_type = 'blocks' AND to_key <> ''
)
SELECT f.doc_id, f.key, f.status, count(*)::BIGINT AS blocked
FROM flat f JOIN own USING (doc_id)
WHERE f.status NOT IN ('Closed', 'Resolved', 'Done')
GROUP BY f.doc_id, f.key, f.status"""


def _presence_sql(path: str, is_text: bool) -> str:
    if is_text:
        empty = f"count(*) FILTER (WHERE {path} = '')"
    elif path == "fields.issuelinks":
        empty = f"count(*) FILTER (WHERE len({path}) = 0)"
    else:
        empty = "0"
    return (f"SELECT '{path}' AS field, count(*)::BIGINT AS total, "
            f"count(*) FILTER (WHERE {path} IS NULL)::BIGINT AS nulls, ({empty})::BIGINT AS empty FROM docs")


FIELD_PRESENCE_PROFILE_SQL = f"{_EDGES_SQL}\n" + "\nUNION ALL\n".join(
    _presence_sql(p, t) for p, t in pf.PROFILED_PATHS)

STALE_STORED_LINK_COUNTS_SQL = f"""{_EDGES_SQL}
SELECT doc_id, collection, key, link_count::BIGINT AS stored,
       coalesce(len(fields.issuelinks), 0)::BIGINT AS actual
FROM docs WHERE link_count IS NOT NULL AND link_count <> coalesce(len(fields.issuelinks), 0)"""

REPEATED_DOCUMENTS_SQL = """
SELECT doc_id, min(collection) AS collection, count(*)::BIGINT AS copies
FROM issue_docs GROUP BY doc_id HAVING count(*) > 1"""

# Exact answers that the approximate queries are checked against.

EXACT_DISTINCT_TARGETS_SQL = f"""{_EDGES_SQL}
SELECT c.collection, coalesce(x.link_rows, 0)::BIGINT AS link_rows, coalesce(x.targets, 0)::BIGINT AS targets
FROM (SELECT DISTINCT collection FROM issue_docs) c
LEFT JOIN (SELECT d.collection, count(*) AS link_rows, count(DISTINCT e.to_key) AS targets
           FROM edges e JOIN docs d USING (doc_id) WHERE e.to_key <> '' GROUP BY d.collection) x
USING (collection)"""

DOCUMENT_LINK_COUNTS_SQL = f"""{_EDGES_SQL}
SELECT collection, link_count FROM counted"""

TARGET_COUNTS_SQL = f"""{_EDGES_SQL}
SELECT to_key, count(*)::BIGINT AS n FROM edges WHERE to_key <> '' GROUP BY to_key"""

SUMMARIES_SQL = f"""{_EDGES_SQL}
SELECT doc_id, key, summary FROM flat"""
