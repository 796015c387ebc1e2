"""Lookup layout of loaded tables, lines that hold more than one value, and typed numbers."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issueflow.operators.conform import DECIMAL_PATTERN, INTEGER_PATTERN
from issueflow.session import new_run_dir
from issueflow.sources import catalog
from issueflow.sources.documents import parse_lines


def test_lines_with_more_than_an_object_are_not_documents(spark):
    lines = {'{"key":"B"}': True, ' {"a":[1,{"b":2}]} ': True, '{"key":"B"}{"key":"B2"}': False,
             '{"key":"B"} trailing': False, '{"key":"B"},{"key":"B2"}': False, '{"a":1},"x":{"b":2}': False,
             '{"key":"A","key":"B"}': True, "[1]": False, "": False, '{"key":': False}
    df = spark.createDataFrame([("c", line) for line in lines], "collection string, line string")
    got = {r["line"]: r["ok"] for r in parse_lines(df).select("line", F.col("doc").isNotNull().alias("ok")).collect()}
    assert got == lines


def test_numbers_end_with_their_last_digit(spark):
    values = spark.createDataFrame([("5",), ("5\n",), ("5.0",), ("5.0\n",)], "v string")
    got = values.select(F.col("v").rlike(INTEGER_PATTERN), F.col("v").rlike(DECIMAL_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, True), (False, False)]


def test_lookups_read_few_files_and_extra_columns_fail(spark):
    database = catalog.create_database(spark, new_run_dir(spark, "layout-test"))
    rows = spark.range(4000).selectExpr(
        "concat('P', id % 20, '-', id) AS key", "concat('P', id % 20) AS project",
        "concat('s', (id div 20) % 5) AS status", "'Bug' AS type")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # or so few rows share one file
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        catalog.replace_table(rows.repartition(8), "issues", database, catalog.ISSUES_LAYOUT)
    finally:
        spark.conf.set(merge, before)
    files = glob.glob(spark.table(f"`{database}`.issues").inputFiles()[0].removeprefix("file:").rpartition("/")[0] + "/*.parquet")
    projects = pq.read_schema(files[0]).get_field_index("project")
    ranges = [(s.min, s.max) for f in files if (m := pq.ParquetFile(f).metadata).num_rows
              for s in [m.row_group(0).column(projects).statistics]]
    assert sum(low <= "P7" <= high for low, high in ranges) < len(ranges)
    with pytest.raises(ValueError, match="lacks columns"):
        catalog.bulk_load(rows.withColumn("more", F.lit(1)), "issues", database)
