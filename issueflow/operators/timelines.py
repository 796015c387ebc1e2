"""What happened to issues over time: how long they were blocked, and how backlogs grew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.functions.times import epoch_seconds
from issueflow.operators.flatten import unnest_links
from issueflow.operators.links import BLOCKS, IS_BLOCKED_BY

DAY = 86_400
#: Intervals are first united within spans of this many seconds, so that no issue's intervals all meet in one task at once.
SPAN = 30 * DAY
AS_OF = "2026-10-01"


def united(intervals: DataFrame, key: str, parts: Column | None = None) -> DataFrame:
    """(key, start, end): the intervals of each key with overlapping and touching ones joined.

    With ``parts`` only intervals of the same part are joined.
    """
    groups = [F.col(key), *([] if parts is None else [parts])]
    in_order = Window.partitionBy(*groups).orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")
    numbered = intervals.withColumn("_part", F.lit(0) if parts is None else parts).withColumn("_begins", begins)
    numbered = numbered.withColumn("_island", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_part", "_island").agg(F.min("start").alias("start"), F.max("end").alias("end")).select(
        key, "start", "end")


def first_times(history: DataFrame) -> DataFrame:
    """(link_id, start): the earliest readable creation time of each link."""
    return history.select("link_id", epoch_seconds(F.col("created")).alias("at")).groupBy("link_id").agg(
        F.min("at").alias("start")).where(F.col("start").isNotNull())


def blocking_intervals(docs: DataFrame, history: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """(blocker, key, start, end) in seconds: from a blocking link's creation to its blocker's resolution, or ``as_of``."""
    links = unnest_links(docs)
    outward = links.where(F.col("has_outward") & (F.col("outward_type") == BLOCKS)).select(
        "link_id", F.col("from_key").alias("blocker"), F.col("outward_key").alias("key"))
    inward = links.where(F.col("has_inward") & (F.col("inward_type") == IS_BLOCKED_BY)).select(
        "link_id", F.col("inward_key").alias("blocker"), F.col("from_key").alias("key"))
    blocks = outward.unionByName(inward).where("blocker != '' and key != ''").distinct()
    resolved = docs.select(F.col("key").alias("blocker"), epoch_seconds(F.col("fields.resolutiondate")).alias("at"))
    resolved = resolved.groupBy("blocker").agg(F.min("at").alias("resolved"))
    last = epoch_seconds(F.lit(as_of))
    return (blocks.join(first_times(history), "link_id").join(resolved, "blocker", "left")
            .select("blocker", "key", "start", F.least(F.coalesce("resolved", last), last).alias("end"))
            .where("end > start"))


def blocked_time(docs: DataFrame, history: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """(key, blockers, blocked_days, longest_days): how long blockers held each issue up, overlaps counted once.

    ``longest_days`` is the longest time without a break. Documents and link
    elements may be repeated; a link without a readable creation time counts for nothing.
    """
    blocks = blocking_intervals(docs, history, as_of)
    blockers = blocks.groupBy("key").agg(F.count_distinct("blocker").alias("blockers"))
    spans = united(united(blocks, "key", F.floor(F.col("start") / SPAN)), "key")
    length = F.col("end") - F.col("start")
    times = spans.groupBy("key").agg((F.sum(length) / DAY).alias("blocked_days"), (F.max(length) / DAY).alias("longest_days"))
    return blockers.join(times, "key")


def backlog(issues: DataFrame) -> DataFrame:
    """(project, month, created, resolved, open): issues created and resolved in each month, and open at its end.

    ``issues`` has project, created and resolved as time text. Issues without a
    readable creation time are left out. Every month from a project's first to
    its last is there. The counts are reduced to months before any project's
    rows come together, so a project has one row for each month then.
    """

    def month(text: str) -> Column:
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch_seconds(F.col(text)) / DAY).cast("int"))
        return F.trunc(day, "month")

    times = issues.select("project", month("created").alias("c"), month("resolved").alias("r")).where("c is not null")
    events = times.select("project", F.inline(F.array(
        F.struct(F.col("c").alias("at"), F.lit(1).alias("created"), F.lit(0).alias("resolved")),
        F.struct(F.col("r").alias("at"), F.lit(0).alias("created"), F.lit(1).alias("resolved"))))).where("at is not null")
    counts = events.groupBy("project", "at").agg(F.sum("created").alias("created"), F.sum("resolved").alias("resolved"))
    months = counts.groupBy("project").agg(F.expr("sequence(min(at), max(at), interval 1 month)").alias("months"))
    calendar = months.select("project", F.explode("months").alias("at")).join(counts, ["project", "at"], "left").na.fill(
        0, ["created", "resolved"])
    so_far = Window.partitionBy("project").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.select("project", F.date_format("at", "yyyy-MM").alias("month"), "created", "resolved",
                           F.sum(F.col("created") - F.col("resolved")).over(so_far).alias("open"))
