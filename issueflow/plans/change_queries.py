"""Queries over later exports and times of change, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issueflow.operators import timelines
from issueflow.operators.flatten import flatten_issues
from issueflow.operators.selection import dedupe_documents
from issueflow.plans import refresh
from issueflow.sources import catalog as cat
from issueflow.sources.tables import issue_docs, read_table


def refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The issues table of all documents, brought up to date with later exports of some."""
    database = refresh.refreshed_database(spark, issue_docs(spark, root), read_table(spark, root, "issue_updates"))
    return spark.table(cat.qualified(database, cat.ISSUES_TABLE))


def compare_exports(spark: SparkSession, root: str) -> DataFrame:
    """For each document exported again, which of its fields differ."""
    return refresh.compare_exports(issue_docs(spark, root), read_table(spark, root, "issue_updates"))


def blocked_time_by_issue(spark: SparkSession, root: str) -> DataFrame:
    """How long each issue was held up by unresolved blockers."""
    return timelines.blocked_time(issue_docs(spark, root), read_table(spark, root, "link_history"))


def backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Issues created, resolved and open for each project and month."""
    return timelines.backlog(flatten_issues(dedupe_documents(issue_docs(spark, root))))
