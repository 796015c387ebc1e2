"""Load-side queries over a folder of tables, each ``(spark, root) -> DataFrame``.

``issue_export`` and ``link_export`` hold the two CSV exports as read (all
text). Queries that write tables create a fresh database whose files live in
a new folder under the session's checkpoint folder, load into it and return
what they read back, so every answer comes from what was actually stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions.fields import EXPORT_SCHEMA
from issueflow.plans import extract_queries as ex
from issueflow.operators import conform as cf
from issueflow.operators.link_ends import links_of_type, store_by_key
from issueflow.operators.selection import look_up
from issueflow.plans import load as ld
from issueflow.plans.extract import run_extract_job
from issueflow.session import new_run_dir
from issueflow.sources import catalog as cat
from issueflow.sources.csv import export_csv, scan_csv
from issueflow.sources.tables import issue_docs, issue_export, link_export

# Target key of the example lookup: the umbrella issue many links point at.
LOOKUP_TARGET = "NEXUS-1"


# Example lookups of issues: one value for each column that the issues table is laid out for.
ISSUE_LOOKUPS = (("key", "NEXUS-6000000"), ("status", "Reopened"), ("type", "Epic"), ("project", "NEXUS"))


def _database(spark: SparkSession, purpose: str) -> str:
    return cat.create_database(spark, new_run_dir(spark, purpose))


def _loaded(spark: SparkSession, root: str, purpose: str) -> tuple[str, dict[str, DataFrame]]:
    database = _database(spark, purpose)
    reports = ld.run_load_job(issue_export(spark, root), link_export(spark, root), database)
    return database, reports


def load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load both exports into issues and ticket_links; return the issues table."""
    database, _ = _loaded(spark, root, "load")
    return spark.table(cat.qualified(database, cat.ISSUES_TABLE))


def loaded_ticket_links(spark: SparkSession, root: str) -> DataFrame:
    """Replace ticket_links with the conformed link export; return the table."""
    database = _database(spark, "links")
    links = ld.prepare_links(link_export(spark, root))
    cat.replace_table(links.frame, cat.LINKS_TABLE, database, cat.LINKS_LAYOUT)
    return spark.table(cat.qualified(database, cat.LINKS_TABLE))


def etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Extract the typed documents to CSV, load the exports; return the issues table."""
    out = new_run_dir(spark, "etl")
    database = cat.create_database(spark, f"{out}/tables")
    return ld.etl_run(issue_docs(spark, root), f"{out}/issues", f"{out}/links", database)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of both exports and both loaded tables of one run."""
    out = new_run_dir(spark, "etl")
    database = cat.create_database(spark, f"{out}/tables")
    exported = run_extract_job(issue_docs(spark, root), f"{out}/issues", f"{out}/links")["table_shapes"]
    ld.load_exports(spark, f"{out}/issues", f"{out}/links", database)
    return exported.unionByName(ld.loaded_shapes(spark, database)).withColumnRenamed("name", "frame")


def loaded_issue_lookup(spark: SparkSession, root: str, lookups=ISSUE_LOOKUPS) -> DataFrame:
    """Loaded issues with a given key, status, type or project, each with the column it was looked up by."""
    database = _database(spark, "lookup")
    cat.replace_table(ld.prepare_issues(issue_export(spark, root)).frame, cat.ISSUES_TABLE, database, cat.ISSUES_LAYOUT)
    return look_up(spark.table(cat.qualified(database, cat.ISSUES_TABLE)), lookups)


def loaded_links_by_type(spark: SparkSession, root: str, link_type: str = "is blocked by") -> DataFrame:
    """Loaded links of one type, with project, type and status of the issues at both ends."""
    database, _ = _loaded(spark, root, "links-by-type")
    issues, links = (spark.table(cat.qualified(database, t)) for t in (cat.ISSUES_TABLE, cat.LINKS_TABLE))
    return links_of_type(store_by_key(issues, links, database), link_type)


def loaded_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each loaded table, read back after the load."""
    return _loaded(spark, root, "load")[1]["loaded_row_counts"]


def loaded_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of issue types in the loaded issues table, NULL a group of its own."""
    return _loaded(spark, root, "load")[1]["loaded_type_counts"]


def loaded_link_type_top8(spark: SparkSession, root: str) -> DataFrame:
    """The eight most frequent loaded link types, NULL a group of its own."""
    return _loaded(spark, root, "load")[1]["loaded_link_type_top8"]


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Table, column, position and type of both loaded tables."""
    return _loaded(spark, root, "load")[1]["describe_columns"]


def drop_excluded_columns(spark: SparkSession, root: str) -> DataFrame:
    """The issue export text without assignee, reporter, priority and description."""
    return cf.drop_excluded_columns(issue_export(spark, root))


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The issue export with null marker values turned into NULL."""
    return cf.null_tokens(issue_export(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """The type chosen for each column of both tables as they are loaded."""
    issues = ld.prepare_issues(issue_export(spark, root)).types
    links = ld.prepare_links(link_export(spark, root)).types
    rows = [(t, c.position, c.name, c.data_type)
            for t, types in ((cat.ISSUES_TABLE, issues), (cat.LINKS_TABLE, links))
            for c in types]
    return spark.createDataFrame(
        rows, "table STRING, position INT, column_name STRING, data_type STRING")


def export_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write both exports of the extract as CSV; read the issue export back as text."""
    out = new_run_dir(spark, "export")
    run_extract_job(issue_docs(spark, root), f"{out}/issues", f"{out}/links")
    return scan_csv(spark, f"{out}/issues")


def scan_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the issue export as CSV and read it back, every column as text."""
    out = new_run_dir(spark, "scan")
    export_csv(issue_export(spark, root), out)
    return scan_csv(spark, out)


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Fill issues with link rows, then replace it with the loaded issue rows."""
    database = _database(spark, "replace")
    cat.replace_table(ld.prepare_links(link_export(spark, root)).frame, cat.ISSUES_TABLE, database)
    issues = ld.prepare_issues(issue_export(spark, root)).frame
    cat.replace_table(issues, cat.ISSUES_TABLE, database, cat.ISSUES_LAYOUT)
    return spark.table(cat.qualified(database, cat.ISSUES_TABLE))


def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the loaded issue rows twice to an empty issues table, once with columns reversed."""
    database = _database(spark, "append")
    issues = ld.prepare_issues(issue_export(spark, root)).frame
    cat.create_empty_table(spark, cat.ISSUES_TABLE, issues.schema, database)
    cat.bulk_load(issues, cat.ISSUES_TABLE, database)
    cat.bulk_load(issues.select(*reversed(issues.columns)), cat.ISSUES_TABLE, database)
    return spark.table(cat.qualified(database, cat.ISSUES_TABLE))


def lookup_layout(spark: SparkSession, root: str, target: str = LOOKUP_TARGET) -> DataFrame:
    """Load with the lookup layout; the ticket_links rows pointing at ``target``."""
    database, _ = _loaded(spark, root, "lookup")
    links = spark.table(cat.qualified(database, cat.LINKS_TABLE))
    return links.where(F.col("to_key") == F.lit(target))


# Reference SQL (DuckDB dialect) for the load queries; used by the tests.

def _null_if_token(col: str) -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in cf.NULL_TOKENS)
    return f"CASE WHEN \"{col}\" IN ({listed}) THEN NULL ELSE \"{col}\" END"


ISSUE_TEXT_COLUMNS = ["key", "summary", "type", "status", "project", "project_name",
                      "created", "updated", "resolved"]
ALL_EXPORT_COLUMNS = [c.split()[0] for c in EXPORT_SCHEMA.split(", ")]
LINK_TEXT_COLUMNS = ["from_key", "to_key", "link_type", "direction"]


def _text_loaded(col: str) -> str:
    return f"CASE WHEN {_null_if_token(col)} = '\\N' THEN NULL ELSE {_null_if_token(col)} END AS \"{col}\""


LOADED_ISSUES_SQL = "SELECT " + ", ".join(
    [_text_loaded(c) for c in ISSUE_TEXT_COLUMNS]
    + [f"CAST({_null_if_token('story_points')} AS DOUBLE) AS story_points",
       f"CAST({_null_if_token('link_count')} AS BIGINT) AS link_count"]
) + " FROM issue_export"

LOADED_LINKS_SQL = "SELECT " + ", ".join(_text_loaded(c) for c in LINK_TEXT_COLUMNS) + " FROM link_export"

LOAD_JOB_SQL = LOADED_ISSUES_SQL
LOADED_TICKET_LINKS_SQL = LOADED_LINKS_SQL
REPLACE_TABLE_SQL = LOADED_ISSUES_SQL
BULK_LOAD_SQL = f"{LOADED_ISSUES_SQL} UNION ALL {LOADED_ISSUES_SQL}"

DROP_EXCLUDED_COLUMNS_SQL = "SELECT " + ", ".join(
    f'"{c}"' for c in ALL_EXPORT_COLUMNS if c not in cf.EXCLUDED_COLUMNS) + " FROM issue_export"

NULL_TOKENS_SQL = "SELECT " + ", ".join(
    f"{_null_if_token(c)} AS \"{c}\"" for c in ALL_EXPORT_COLUMNS) + " FROM issue_export"

SCAN_CSV_SQL = "SELECT * FROM issue_export"

LOADED_ROW_COUNTS_SQL = """
SELECT 'issues' AS "table", count(*)::BIGINT AS rows FROM issue_export
UNION ALL
SELECT 'ticket_links', count(*)::BIGINT FROM link_export
"""


def _loaded_frequency_sql(source: str, col: str, limit: int | None = None) -> str:
    cut = f"WHERE rank <= {limit}" if limit is not None else ""
    return f"""
WITH loaded AS ({source}),
freq AS (SELECT {col}, count(*)::BIGINT AS n FROM loaded GROUP BY {col}),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, {col} NULLS LAST)::INT AS rank, {col}, n FROM freq)
SELECT rank, {col}, n FROM ranked {cut}
"""


LOADED_TYPE_COUNTS_SQL = _loaded_frequency_sql(LOADED_ISSUES_SQL, "type")
LOADED_LINK_TYPE_TOP8_SQL = _loaded_frequency_sql(LOADED_LINKS_SQL, "link_type", limit=8)

LOOKUP_LAYOUT_SQL = f"SELECT * FROM ({LOADED_LINKS_SQL}) WHERE to_key = '{LOOKUP_TARGET}'"

INTEGER_SQL_PATTERN = cf.INTEGER_PATTERN
DECIMAL_SQL_PATTERN = cf.DECIMAL_PATTERN


def _type_profile_sql(table: str, source: str, columns: list[str]) -> str:
    parts = []
    for pos, c in enumerate(columns, start=1):
        parts.append(f"""
SELECT '{table}' AS "table", {pos}::INT AS position, '{c}' AS column_name,
  CASE
    WHEN count(*) = 0 THEN 'text'
    WHEN count(*) FILTER (WHERE "{c}" IS NULL) = 0
     AND count(*) FILTER (WHERE NOT (regexp_matches("{c}", '{INTEGER_SQL_PATTERN}')
                                     AND TRY_CAST("{c}" AS HUGEINT) BETWEEN -9223372036854775808
                                                                      AND 9223372036854775807)) = 0
      THEN 'bigint'
    WHEN count(*) FILTER (WHERE "{c}" IS NOT NULL
                            AND NOT regexp_matches("{c}", '{DECIMAL_SQL_PATTERN}')) = 0
      THEN 'double precision'
    ELSE 'text' END AS data_type
FROM ({source})""")
    return " UNION ALL ".join(parts)


_ISSUE_TOKENS_SQL = "SELECT " + ", ".join(
    f"{_null_if_token(c)} AS \"{c}\"" for c in ALL_EXPORT_COLUMNS
    if c not in cf.EXCLUDED_COLUMNS) + " FROM issue_export"
_LINK_TOKENS_SQL = "SELECT " + ", ".join(
    f"{_null_if_token(c)} AS \"{c}\"" for c in LINK_TEXT_COLUMNS) + " FROM link_export"

INFER_COLUMN_TYPES_SQL = (
    _type_profile_sql("issues", _ISSUE_TOKENS_SQL,
                      [c for c in ALL_EXPORT_COLUMNS if c not in cf.EXCLUDED_COLUMNS])
    + " UNION ALL "
    + _type_profile_sql("ticket_links", _LINK_TOKENS_SQL, LINK_TEXT_COLUMNS)
)

DESCRIBE_COLUMNS_SQL = f"""
SELECT "table" AS table_name, column_name, position, data_type
FROM ({INFER_COLUMN_TYPES_SQL})
"""

ETL_RUN_SQL = "SELECT " + ", ".join(
    [_text_loaded(c) for c in ISSUE_TEXT_COLUMNS]
    + [f"CAST({_null_if_token('story_points')} AS DOUBLE) AS story_points",
       f"CAST({_null_if_token('link_count')} AS BIGINT) AS link_count"]
) + f" FROM (SELECT * REPLACE (CAST(story_points AS VARCHAR) AS story_points, CAST(link_count AS VARCHAR) AS link_count) FROM ({ex.EXTRACT_JOB_SQL}))"

TABLE_SHAPES_SQL = f"""
SELECT 'issues_export' AS frame, count(*)::BIGINT AS rows, 15::BIGINT AS columns FROM ({ex.EXTRACT_JOB_SQL})
UNION ALL SELECT 'links_export', count(*)::BIGINT, 4::BIGINT FROM ({ex.SELECTED_LINK_ROWS_SQL})
UNION ALL SELECT 'issues_loaded', count(*)::BIGINT, 11::BIGINT FROM ({ex.EXTRACT_JOB_SQL})
UNION ALL SELECT 'links_loaded', count(*)::BIGINT, 4::BIGINT FROM ({ex.SELECTED_LINK_ROWS_SQL})
"""

LOADED_ISSUE_LOOKUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{column}' AS looked_up, * FROM ({LOAD_JOB_SQL}) WHERE {column} = '{value}'" for column, value in ISSUE_LOOKUPS)

LOADED_LINKS_BY_TYPE_SQL = f"""
WITH issues AS ({LOADED_ISSUES_SQL}), links AS ({LOADED_LINKS_SQL})
SELECT DISTINCT l.from_key, l.to_key, l.direction,
  f.key IS NOT NULL AS from_loaded, f.project AS from_project, f.type AS from_type, f.status AS from_status,
  t.key IS NOT NULL AS to_loaded, t.project AS to_project, t.type AS to_type, t.status AS to_status
FROM links l LEFT JOIN issues f ON f.key = l.from_key LEFT JOIN issues t ON t.key = l.to_key
WHERE l.link_type = 'is blocked by'
"""
