"""Profiles of the issue documents and of their flattened rows.

Each profile is one grouping or one global aggregation: partial aggregates
are computed where the data lies and only per-group totals cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.functions.fields import DEFAULT_LINK_TYPE, LINKS_PATH, key_or_empty, link_count
from issueflow.functions.times import epoch_seconds
from issueflow.operators.links import BLOCKS, DONE_STATUSES

SECONDS_PER_DAY = 86400.0

# Document paths profiled for presence, with whether each holds text.
PROFILED_PATHS = (
    ("key", True),
    ("fields", False),
    ("fields.summary", True),
    ("fields.issuetype.name", True),
    ("fields.status.name", True),
    ("fields.priority.name", True),
    ("fields.project.key", True),
    ("fields.project.name", True),
    ("fields.assignee.displayName", True),
    ("fields.reporter.displayName", True),
    ("fields.created", True),
    ("fields.updated", True),
    ("fields.resolutiondate", True),
    ("fields.story_points", False),
    ("fields.customfield_10016", False),
    ("fields.description", True),
    ("fields.issuelinks", False),
)


def _state(path: str, is_text: bool) -> Column:
    """0 where the path (or a parent) is NULL, 1 where it is empty, else 2."""
    value = F.col(path)
    empty = value == F.lit("") if is_text else F.array_size(value) == 0 if path == LINKS_PATH else F.lit(False)
    return F.when(value.isNull(), 0).when(empty, 1).otherwise(2).cast("tinyint")


def field_presence(docs: DataFrame, paths=PROFILED_PATHS, id_col: str = "doc_id") -> DataFrame:
    """Per path: documents, documents where it (or a parent) is NULL, and empty values.

    Empty means '' for text and [] for the link array. Copies of a document
    count once; only a byte for each path is kept of a document to find them.
    The single row of totals is then turned into one row per path.
    """
    states = docs.select(F.col(id_col).alias("_id"), *[_state(*p).alias(f"s{i}") for i, p in enumerate(paths)])
    totals = states.dropDuplicates(["_id"]).agg(F.count(F.lit(1)).alias("total"), *[
        F.count_if(F.col(f"s{i}") == state).alias(f"{name}{i}")
        for i in range(len(paths)) for state, name in enumerate(("nulls", "empty"))])
    rows = F.array(*[
        F.struct(F.lit(path).alias("field"), F.col("total"),
                 F.col(f"nulls{i}").alias("nulls"), F.col(f"empty{i}").alias("empty"))
        for i, (path, _) in enumerate(paths)
    ])
    return totals.select(F.inline(rows))


def stale_link_counts(docs: DataFrame) -> DataFrame:
    """Documents whose stored link_count is set and differs from their link array length."""
    return docs.select(
        "doc_id", "collection", "key",
        F.col("link_count").cast("bigint").alias("stored"),
        link_count().alias("actual"),
    ).where(F.col("stored").isNotNull() & (F.col("stored") != F.col("actual")))


def repeated(docs: DataFrame) -> DataFrame:
    """doc_ids found on more than one row, with their collection and number of copies."""
    return (docs.groupBy("doc_id").agg(
        F.min("collection").alias("collection"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1))


def project_summary(flat: DataFrame) -> DataFrame:
    """Per project: issues, linked issues, qualifying issues, links and the largest count."""
    lc = F.col("link_count")
    return flat.groupBy("project").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(lc >= 1).cast("bigint").alias("linked"),
        F.count_if(lc >= 3).cast("bigint").alias("qualifying"),
        F.sum(lc).cast("bigint").alias("links"),
        F.max(lc).cast("bigint").alias("max_links"),
    )


def status_type_counts(flat: DataFrame) -> DataFrame:
    """Issues per (status, type) pair that occurs."""
    return flat.groupBy("status", "type").agg(F.count(F.lit(1)).alias("issues"))


def resolution_days(flat: DataFrame) -> DataFrame:
    """Per project: resolved issues with readable times, and mean, min and max days to resolve."""
    days = (epoch_seconds(F.col("resolved")) - epoch_seconds(F.col("created"))) / F.lit(SECONDS_PER_DAY)
    spans = flat.select("project", days.alias("days")).where(F.col("days").isNotNull())
    return spans.groupBy("project").agg(
        F.count(F.lit(1)).alias("resolved_issues"),
        F.avg("days").alias("mean_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def keys_in_several_collections(docs: DataFrame) -> DataFrame:
    """Keys found in two or more collections, with collections and documents having them."""
    return (docs.where(F.col("key").isNotNull())
            .groupBy("key").agg(
                F.countDistinct("collection").alias("collections"),
                F.countDistinct("doc_id").alias("documents"))
            .where(F.col("collections") >= 2))


def open_blockers(docs: DataFrame) -> DataFrame:
    """Documents not done whose own outward 'blocks' links name at least one target.

    ``blocked`` counts the distinct non-empty targets; it is computed from the
    document's own link array, so no shuffle is needed.
    """
    status = F.coalesce(F.col("fields.status.name"), F.lit(""))
    targets = F.transform(
        F.col(LINKS_PATH),
        lambda el: F.when(
            el["outwardIssue"].isNotNull()
            & (F.coalesce(el["type"]["outward"], F.lit(DEFAULT_LINK_TYPE)) == F.lit(BLOCKS)),
            F.coalesce(el["outwardIssue"]["key"], F.lit("")),
        ),
    )
    blocked = F.coalesce(
        F.array_size(F.array_distinct(F.filter(targets, lambda k: k.isNotNull() & (k != F.lit(""))))),
        F.lit(0),
    ).cast("bigint")
    return (docs.select("doc_id", key_or_empty().alias("key"), status.alias("status"),
                        blocked.alias("blocked"))
            .where(~F.col("status").isin(*DONE_STATUSES) & (F.col("blocked") >= 1)))
