"""Analyses of the directed link rows (from_key, to_key, link_type, direction).

Link rows are skewed: a popular target such as an umbrella issue can be the
``to_key`` of a large share of all rows. Every grouping below therefore runs
as partial then final aggregation, so a hot key is first reduced inside each
input partition; joins keyed on a hot key rely on adaptive execution
splitting skewed partitions (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.functions.times import epoch_seconds

BLOCKS = "blocks"
IS_BLOCKED_BY = "is blocked by"
DUPLICATE_TYPES = ("duplicates", "is duplicated by")
DONE_STATUSES = ("Closed", "Resolved", "Done")
#: Pairs on one side of a hub that are joined at a time.
HUB_PART = 2000


def has_target() -> Column:
    return F.col("to_key") != F.lit("")


def touching(edges: DataFrame, key: str) -> DataFrame:
    """Rows whose source or target equals ``key`` exactly."""
    return edges.where((F.col("from_key") == F.lit(key)) | (F.col("to_key") == F.lit(key)))


def target_indegree(edges: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Per non-empty target: rows, distinct sources, and whether a document has that key."""
    per_target = edges.where(has_target()).groupBy("to_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("from_key").alias("sources"),
    )
    known = document_keys.select(F.col("key").alias("to_key"), F.lit(True).alias("known"))
    return (per_target.join(known, on="to_key", how="left")
            .select("to_key", "rows", "sources",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def dangling(edges: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Rows with a non-empty target that is the key of no document."""
    keys = document_keys.select(F.col("key").alias("to_key"))
    return edges.where(has_target()).join(keys, on="to_key", how="left_anti").select(
        "from_key", "to_key", "link_type", "direction")


def reciprocal(edges: DataFrame) -> DataFrame:
    """Each row paired with a row recorded at the other end, in the other direction.

    The join key is the pair of ends, so even a hot target spreads over as
    many partitions as it has distinct sources.
    """
    r = edges.alias("r")
    s = edges.select(
        F.col("from_key").alias("s_from"), F.col("to_key").alias("s_to"),
        F.col("link_type").alias("partner_link_type"), F.col("direction").alias("s_direction"))
    joined = r.join(
        s,
        (F.col("s_from") == F.col("r.to_key")) & (F.col("s_to") == F.col("r.from_key"))
        & (F.col("s_direction") != F.col("r.direction")),
    )
    return joined.select("r.from_key", "r.to_key", "r.link_type", "r.direction", "partner_link_type")


def direction_balance(edges: DataFrame) -> DataFrame:
    """Per link type, the number of outward and of inward rows."""
    return edges.groupBy("link_type").agg(
        F.count_if(F.col("direction") == "outward").cast("bigint").alias("outward"),
        F.count_if(F.col("direction") == "inward").cast("bigint").alias("inward"),
    )


def blocks_edges(edges: DataFrame) -> DataFrame:
    """Distinct (blocker, blocked) pairs: outward 'blocks' rows and reversed inward 'is blocked by' rows."""
    outward = edges.where((F.col("link_type") == BLOCKS) & (F.col("direction") == "outward")).select(
        F.col("from_key").alias("src"), F.col("to_key").alias("dst"))
    inward = edges.where((F.col("link_type") == IS_BLOCKED_BY) & (F.col("direction") == "inward")).select(
        F.col("to_key").alias("src"), F.col("from_key").alias("dst"))
    both = outward.unionByName(inward)
    return both.where((F.col("src") != "") & (F.col("dst") != "")).distinct()


def two_hops(blocks: DataFrame) -> DataFrame:
    """Distinct chains A blocks B, B blocks C with A different from C.

    A hub B has as many chains as its blockers times what it blocks. Both sides
    of a hub are cut into parts, and every two parts are joined on their own, so
    that no task makes all its chains. Distinct pairs give distinct chains.
    """
    pairs = blocks.select("src", "dst").distinct()
    first = pairs.select(F.col("src").alias("from_key"), F.col("dst").alias("via_key"))
    second = pairs.select(F.col("src").alias("via_key"), F.col("dst").alias("to_key"))
    parts = []
    for side in (first, second):
        often = side.groupBy("via_key").agg(F.ceil(F.count(F.lit(1)) / HUB_PART).alias("parts"))
        parts.append(often.where(F.col("parts") > 1))
    hubs = parts[0].withColumnRenamed("parts", "ins").join(parts[1].withColumnRenamed("parts", "outs"), "via_key", "full")
    ins, outs = (F.coalesce(c, F.lit(1)) for c in ("ins", "outs"))

    def cut(side: DataFrame, end: str, own: tuple[str, Column], other: tuple[str, Column]) -> DataFrame:
        """Deals rows to the parts of their side, and repeats them for each part of the other."""
        return side.join(F.broadcast(hubs), "via_key", "left").select(
            end, "via_key", F.pmod(F.xxhash64(end), own[1]).alias(own[0]),
            F.explode(F.sequence(F.lit(0).cast("bigint"), other[1] - 1)).alias(other[0]))

    first = cut(first, "from_key", ("i", ins), ("o", outs))
    second = cut(second, "to_key", ("o", outs), ("i", ins))
    return (first.join(second, on=["via_key", "i", "o"])
            .where(F.col("from_key") != F.col("to_key"))
            .select("from_key", "via_key", "to_key"))


def undirected_pairs(edges: DataFrame, types: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct (src, dst) vertex pairs joined by a row with both ends non-empty."""
    picked = edges if types is None else edges.where(F.col("link_type").isin(*types))
    return (picked.where((F.col("from_key") != "") & (F.col("to_key") != ""))
            .select(F.col("from_key").alias("src"), F.col("to_key").alias("dst")).distinct())


def rank_edges(edges: DataFrame) -> DataFrame:
    """Directed (src, dst) pairs of the link graph: outward rows point from the
    recording issue to its target, inward rows the other way; self-loops dropped."""
    oriented = edges.where((F.col("from_key") != "") & (F.col("to_key") != "")).select(
        F.when(F.col("direction") == "outward", F.col("from_key")).otherwise(F.col("to_key")).alias("src"),
        F.when(F.col("direction") == "outward", F.col("to_key")).otherwise(F.col("from_key")).alias("dst"),
    )
    return oriented.where(F.col("src") != F.col("dst")).distinct()


def link_vertices(edges: DataFrame) -> DataFrame:
    """Distinct non-empty keys found at either end of a link row."""
    ends = edges.select(F.col("from_key").alias("key")).unionByName(
        edges.select(F.col("to_key").alias("key")))
    return ends.where(F.col("key") != "").distinct()


def links_created_by_month(docs: DataFrame, history: DataFrame) -> DataFrame:
    """(month, link_type, links): distinct links by the UTC month of their earliest readable creation time.

    A link is an id among the documents' link elements. ``history`` has link_id
    and created, as time text. Links without a readable time have month NULL.
    """
    links = docs.select(F.explode("fields.issuelinks").alias("l")).select(
        F.col("l.id").alias("link_id"), F.col("l.type.name").alias("link_type")).where(
        F.col("link_id").isNotNull()).distinct()
    first = history.select("link_id", epoch_seconds(F.col("created")).alias("at")).groupBy("link_id").agg(
        F.min("at").alias("at"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / 86400).cast("int"))
    return links.join(first, "link_id", "left").groupBy(
        F.date_format(day, "yyyy-MM").alias("month"), "link_type").agg(F.count(F.lit(1)).alias("links"))
