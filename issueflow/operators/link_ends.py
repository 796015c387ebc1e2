"""Links with the issues at both ends, over tables stored in buckets of their keys.

Links and issues are dealt to the same number of buckets by issue key, so a
link's bucket holds the issues that it can name, and neither table is shuffled
when they are joined. A key that very many links name would fill its bucket:
its links are dealt to several parts, and its issues are copied to each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.sources import catalog as cat

LINKS_BY_KEY = "ticket_links_by_key"
ISSUES_BY_KEY = "issues_by_key"
ISSUE_COLUMNS = ("project", "type", "status")
#: Links that name a key before it is split, and how many keys can be split at most.
PART_LINKS = 100_000
SPLIT_KEYS = 10_000


@dataclass(frozen=True)
class KeyedTables:
    """The two bucketed tables, open for joins."""

    links: DataFrame
    issues: DataFrame


def split_keys(links: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """(_key, _parts) of the keys that more than ``part_links`` links have at one end.

    In very large tables a part grows with the number of links, so that at most
    ``2 * SPLIT_KEYS`` keys are ever split and the result stays small enough to broadcast.
    """
    part = max(part_links, links.count() // SPLIT_KEYS)
    ends = [links.groupBy(F.col(c).alias("_key")).agg(F.count(F.lit(1)).alias("_n")) for c in ("from_key", "to_key")]
    return ends[0].unionByName(ends[1]).where(F.col("_key").isNotNull() & (F.col("_n") > part)).groupBy("_key").agg(
        F.ceil(F.max("_n") / part).cast("int").alias("_parts"))


def _with_part(links: DataFrame, end: str, other: str, split: DataFrame, buckets: int) -> DataFrame:
    """Adds ``<end>_part``; links without a key there match nothing and are spread over all buckets."""
    parts = split.select(F.col("_key").alias(f"{end}_key"), "_parts")
    spread = F.xxhash64(f"{other}_key", "link_type", "direction")
    count = F.when(F.col(f"{end}_key").isNull(), buckets).otherwise(F.coalesce("_parts", F.lit(1)))
    return links.join(F.broadcast(parts), f"{end}_key", "left").withColumn(
        f"{end}_part", F.pmod(spread, count).cast("int")).drop("_parts")


def store_by_key(issues: DataFrame, links: DataFrame, database: str, buckets: int | None = None,
                 part_links: int = PART_LINKS) -> KeyedTables:
    """Store distinct links and distinct issue states in buckets of their keys, replacing earlier ones.

    ``buckets`` is the session's number of shuffle partitions unless given. Links
    are dealt by the key they point to and sorted by type within a bucket.
    """
    spark = issues.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = links.select("from_key", "to_key", "link_type", "direction").distinct()
    split = split_keys(links, part_links)
    dealt = _with_part(_with_part(links, "from", "to", split, buckets), "to", "from", split, buckets)
    states = issues.where(F.col("key").isNotNull()).select("key", *ISSUE_COLUMNS).distinct().join(
        F.broadcast(split.withColumnRenamed("_key", "key")), "key", "left").select(
        "key", *ISSUE_COLUMNS, F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("part"))
    cat.replace_bucketed(dealt, LINKS_BY_KEY, database, buckets, ("to_key", "to_part"), ("link_type", "from_key"))
    cat.replace_bucketed(states, ISSUES_BY_KEY, database, buckets, ("key", "part"), ("key", "part"))
    return keyed_tables(spark, database)


def keyed_tables(spark: SparkSession, database: str) -> KeyedTables:
    return KeyedTables(spark.table(cat.qualified(database, LINKS_BY_KEY)),
                       spark.table(cat.qualified(database, ISSUES_BY_KEY)))


def _end(issues: DataFrame, end: str) -> DataFrame:
    return issues.select(F.col("key").alias(f"{end}_key"), F.col("part").alias(f"{end}_part"),
                         *[F.col(c).alias(f"{end}_{c}") for c in ISSUE_COLUMNS], F.lit(True).alias(f"{end}_found"))


def links_of_type(tables: KeyedTables, link_type: str) -> DataFrame:
    """Every distinct link of the type, with project, type and status of the issues at its ends.

    An issue stored in several states gives a row for each. An end whose issue
    is not stored, or whose key is NULL, has NULLs and ``<end>_loaded`` false.
    Only the links of this type move between the two joins, never a table.
    """
    links = tables.links.where(F.col("link_type") == link_type)
    for end in ("to", "from"):
        links = links.join(_end(tables.issues, end).hint("merge"), [f"{end}_key", f"{end}_part"], "left")

    def columns(end: str) -> list[Column]:
        return [F.col(f"{end}_found").isNotNull().alias(f"{end}_loaded"), *[F.col(f"{end}_{c}") for c in ISSUE_COLUMNS]]

    return links.select("from_key", "to_key", "direction", *columns("from"), *columns("to"))
