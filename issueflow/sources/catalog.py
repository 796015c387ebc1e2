"""Loading frames into tables: replace, append, lay out for lookups, describe.

Tables are Spark catalog tables stored as Parquet, or tables of a database
reached through Spark's JDBC writer. A table is always written whole by many
tasks in parallel; nothing passes through the driver but table metadata.

Lookup layout replaces database indexes:

* rows are dealt to files by ranges of interleaved key, status, type and
  project (issues) or of link type, source and target (links) and sorted by
  them, so file and row group statistics show where a value can be;
* keys, which recur in many of these ranges, get Parquet bloom filters too.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from issueflow.operators.conform import BIGINT, DOUBLE, TEXT

ISSUES_TABLE = "issues"
LINKS_TABLE = "ticket_links"


@dataclass(frozen=True)
class TableLayout:
    """How a table is organized on storage for lookups.

    Rows are dealt to files by ranges of the columns ``order_by`` and sorted by
    them, so the statistics of each file and row group tell which values it can
    hold. An order serves its first column best; ``interleaved`` columns are
    served alike, each by itself. ``bloom_filters`` tell of columns whose values
    are spread.
    """

    order_by: tuple[str, ...] = ()
    interleaved: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()


ISSUES_LAYOUT = TableLayout(interleaved=("key", "status", "type", "project"), bloom_filters=("key",))
LINKS_LAYOUT = TableLayout(("link_type", "from_key", "to_key"), bloom_filters=("from_key", "to_key"))

#: Bits of a value's rank in its column, and about how many rows the ranks are estimated from.
RANK_BITS = 5
RANK_SAMPLE = 20_000


def create_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a database whose tables are stored under ``location``; returns its name."""
    name = name or f"issueflow_{uuid.uuid4().hex[:16]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def _rank(value: Column, dividing: list) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, dividing)), lambda v: F.coalesce(v <= value, F.lit(False))))


def with_place(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Adds ``_place``, which grows with the values of all ``columns`` alike: their ranks, bit by bit in turn.

    A rank counts how many of up to ``2 ** RANK_BITS - 1`` dividing values are
    not above a value; NULL has rank 0. The dividing values are quantiles of a
    sample of bounded size. They shape the layout and never what it holds.
    """
    share = min(1.0, RANK_SAMPLE / max(df.count(), 1))
    sample = df.select(*columns).sample(share, seed=1).limit(2 * RANK_SAMPLE).toPandas()
    parts, ranks = 1 << RANK_BITS, []
    for name in columns:
        values = sorted(sample[name].dropna(), key=lambda v: v.encode() if isinstance(v, str) else v)
        # a frequent value divides more than once, so that the ranks of few values are as far apart as those of many
        dividing = [values[len(values) * i // parts] for i in range(1, parts)] if values else []
        ranks.append((_rank(F.col(name), dividing) if dividing else F.lit(0)).alias(name))
    # out of an explode, or each bit would count the rank again
    df = df.withColumn("_ranks", F.explode(F.array(F.struct(*ranks))))
    place = F.lit(0)
    for bit in range(RANK_BITS):
        for i, name in enumerate(columns):
            one = F.shiftright(F.col("_ranks")[name], bit).bitwiseAND(F.lit(1))
            place = place + F.shiftleft(one, bit * len(columns) + i)
    return df.withColumn("_place", place).drop("_ranks")


def _writer(df: DataFrame, layout: TableLayout | None):
    if layout is None:
        return df.write
    columns = tuple(c for c in layout.interleaved if c in df.columns)
    if columns:
        df = with_place(df, columns).repartitionByRange("_place", *columns).sortWithinPartitions(
            "_place", *columns).drop("_place")
    # ranges over several columns split the rows of a frequent or missing value too
    order = [c for c in layout.order_by if c in df.columns]
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = df.write
    for col in layout.bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    return writer


def replace_table(df: DataFrame, table: str, database: str | None = None,
                  layout: TableLayout | None = None) -> None:
    """Drop what ``table`` held and recreate it with ``df``'s columns and rows.

    A rerun after a failure replaces the table again, so it always ends whole.
    """
    _writer(df, layout).format("parquet").mode("overwrite").saveAsTable(qualified(database, table))


def replace_bucketed(df: DataFrame, table: str, database: str, buckets: int, by: tuple[str, ...],
                     sort: tuple[str, ...]) -> None:
    """Replace ``table`` with ``df`` in buckets of the columns ``by``, one file each, sorted by ``sort``.

    Tables with equal buckets are joined on these columns without a shuffle.
    """
    df.repartition(buckets, *by).write.format("parquet").mode("overwrite").bucketBy(buckets, *by).sortBy(
        *sort).saveAsTable(qualified(database, table))


def switch_table(df: DataFrame, table: str, database: str, location: str) -> None:
    """Write ``df`` to the new folder ``location``, then let ``table`` read from there.

    The table may be read to make ``df``, and always holds either all of its old
    rows or all of the new ones, also when a run stops in between. Earlier
    folders stay for readers that still use them.
    """
    spark, name = df.sparkSession, qualified(database, table)
    df.write.parquet(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, location, "parquet")


def create_empty_table(spark: SparkSession, table: str, schema: StructType | str,
                       database: str | None = None, layout: TableLayout | None = None) -> None:
    """Create (or replace) ``table`` with ``schema`` and no rows."""
    replace_table(spark.createDataFrame([], schema), table, database, layout)


def bulk_load(df: DataFrame, table: str, database: str | None = None) -> None:
    """Append all rows of ``df`` to the existing ``table``, matching columns by name.

    NULL stays NULL. The frame's columns are put in the table's order first,
    so a frame with the same columns in another order loads correctly.
    """
    spark = df.sparkSession
    name = qualified(database, table)
    columns = spark.table(name).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"frame lacks columns of {table}: {missing}")
    extra = [c for c in df.columns if c not in columns]
    if extra:
        raise ValueError(f"{table} lacks columns of the frame: {extra}")
    df.select(*[F.col(f"`{c}`") for c in columns]).write.insertInto(name)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Replace a database table through JDBC, written by ``partitions`` parallel connections."""
    if partitions is not None:
        df = df.repartition(partitions)
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                      partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table through JDBC, in batches per connection."""
    if partitions is not None:
        df = df.repartition(partitions)
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def _type_name(spark_type: str) -> str:
    if spark_type in ("bigint", "int", "smallint", "tinyint"):
        return BIGINT
    if spark_type in ("double", "float"):
        return DOUBLE
    return TEXT


def describe_columns(spark: SparkSession, tables: list[str], database: str | None = None) -> DataFrame:
    """(table_name, column_name, position, data_type) for every column of ``tables``.

    Reads the catalog only. Positions are 1-based in table order; types are
    named bigint, double precision or text.
    """
    rows = []
    for table in tables:
        name = f"{database}.{table}" if database else table
        for pos, col in enumerate(spark.catalog.listColumns(name), start=1):
            rows.append((table, col.name, pos, _type_name(col.dataType)))
    return spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, position INT, data_type STRING")
