"""The load job, and the run that chains extract and load.

Load plan:

1. Conform both inputs (drop excluded columns, null tokens) and profile each
   in one aggregation to choose column types. Both are typed before anything
   is written, so a bad input fails the job before a table changes.
2. Replace ``issues`` and ``ticket_links`` whole, laid out for lookups.
3. Read the tables back for the validation reports.

Two tables cannot be replaced atomically together. A stopped load leaves at
most one table replaced, and a rerun replaces both again, so rerunning the
job is how it is repaired.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from issueflow.operators.conform import EXCLUDED_COLUMNS, NULL_TOKENS, ColumnType, conform
from issueflow.operators.reports import row_counts, shapes, value_counts
from issueflow.operators.selection import MIN_LINKS, TOP_K
from issueflow.plans.extract import run_extract_job
from issueflow.sources import catalog as cat
from issueflow.sources.csv import scan_csv

# Number of rows of the link type report.
LINK_TYPE_REPORT_ROWS = 8


@dataclass
class Prepared:
    """A conformed, typed frame ready to be written, and its chosen types."""

    frame: DataFrame
    types: list[ColumnType]


def prepare_issues(issues_text: DataFrame, excluded=EXCLUDED_COLUMNS,
                   tokens=NULL_TOKENS) -> Prepared:
    """The issue rows as loaded: excluded columns dropped, null tokens NULL, typed."""
    frame, types = conform(issues_text, excluded, tokens)
    return Prepared(frame, types)


def prepare_links(links_text: DataFrame, tokens=NULL_TOKENS) -> Prepared:
    """The link rows as loaded: null tokens NULL, typed; no column is excluded."""
    frame, types = conform(links_text, excluded=(), tokens=tokens)
    return Prepared(frame, types)


def load_reports(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Validation reports read back from the loaded tables."""
    issues = spark.table(cat.qualified(database, cat.ISSUES_TABLE))
    links = spark.table(cat.qualified(database, cat.LINKS_TABLE))
    return {
        "loaded_row_counts": row_counts(
            {cat.ISSUES_TABLE: issues, cat.LINKS_TABLE: links}, name_col="table", count_col="rows"),
        "loaded_type_counts": value_counts(issues, "type", keep_nulls=True, count_name="n"),
        "loaded_link_type_top8": value_counts(
            links, "link_type", limit=LINK_TYPE_REPORT_ROWS, keep_nulls=True, count_name="n"),
        "describe_columns": cat.describe_columns(
            spark, [cat.ISSUES_TABLE, cat.LINKS_TABLE], database),
    }


def run_load_job(issues_text: DataFrame, links_text: DataFrame, database: str, excluded=EXCLUDED_COLUMNS,
                 tokens=NULL_TOKENS) -> dict[str, DataFrame]:
    """Load the two exports into ``database``.issues and .ticket_links; return the reports."""
    issues = prepare_issues(issues_text, excluded, tokens)
    links = prepare_links(links_text, tokens)
    cat.replace_table(issues.frame, cat.ISSUES_TABLE, database, cat.ISSUES_LAYOUT)
    cat.replace_table(links.frame, cat.LINKS_TABLE, database, cat.LINKS_LAYOUT)
    return load_reports(issues_text.sparkSession, database)


def load_exports(spark: SparkSession, issues_path: str, links_path: str, database: str) -> dict[str, DataFrame]:
    """The load job on CSV exports: read both as text, then load them."""
    return run_load_job(scan_csv(spark, issues_path), scan_csv(spark, links_path),
                        database)


def etl_run(docs: DataFrame, issues_path: str, links_path: str, database: str,
            skip_export: bool = False, skip_load: bool = False, k: int | None = TOP_K,
            min_links: int = MIN_LINKS) -> DataFrame | None:
    """Extract the documents to two CSV exports, then load them into ``database``.

    With ``skip_export`` the load reads exports already at the paths; with
    ``skip_load`` no table changes. An extract that fails raises before the
    load starts. Returns the loaded issues table, or None when nothing was loaded.
    """
    spark = docs.sparkSession
    if not skip_export:
        run_extract_job(docs, issues_path, links_path, k, min_links)
    if skip_load:
        return None
    load_exports(spark, issues_path, links_path, database)
    return spark.table(cat.qualified(database, cat.ISSUES_TABLE))


def loaded_shapes(spark: SparkSession, database: str) -> DataFrame:
    """(name, rows, columns) of both loaded tables."""
    return shapes({
        "issues_loaded": spark.table(cat.qualified(database, cat.ISSUES_TABLE)),
        "links_loaded": spark.table(cat.qualified(database, cat.LINKS_TABLE)),
    })
