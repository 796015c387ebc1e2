"""Readers for the Parquet tables the jobs start from.

Every table lives at ``<root>/<name>.parquet``. Paths always come from the
caller; nothing here knows where data is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filter pushdown stay with Spark."""
    return spark.read.parquet(table_path(root, name))


def issue_docs(spark: SparkSession, root: str) -> DataFrame:
    """Typed issue documents: doc_id, collection, key, link_count, fields."""
    return read_table(spark, root, "issue_docs")


def issue_json(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON-lines documents: collection, line."""
    return read_table(spark, root, "issue_json")


def collection_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Listed collections: collection, kind, created_at."""
    return read_table(spark, root, "collection_catalog")


def issue_export(spark: SparkSession, root: str) -> DataFrame:
    """Flat issue rows of an earlier export, every column as text."""
    return read_table(spark, root, "issue_export")


def link_export(spark: SparkSession, root: str) -> DataFrame:
    """Flat link rows of an earlier export, every column as text."""
    return read_table(spark, root, "link_export")
