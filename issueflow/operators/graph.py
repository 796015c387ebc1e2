"""Iterative graph algorithms on DataFrames of vertices and edges.

Vertices are a DataFrame with a ``key`` column; edges have ``src`` and ``dst``.
Each algorithm is a loop of joins and groupings. The driver only decides
whether to go on, from one aggregated number per round, and every round's
result is checkpointed to the session's checkpoint folder, which cuts the
lineage (so plans stay small) and lets a lost executor be recovered from
storage instead of recomputing all earlier rounds.

Joins of edges with per-vertex values are keyed on a vertex. A hub vertex
with very many edges makes one join partition large; adaptive execution
splits such partitions (``spark.sql.adaptive.skewJoin.enabled``), except in the
searches for strongly connected groups and ranks, where edges stay dealt by
vertex and all edges of a hub lie in one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.session import new_run_dir

ADAPTIVE = "spark.sql.adaptive.enabled"
#: Stands for all words of a side.
WHOLE_SIDE = -1


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and start a new lineage from it."""
    return df.checkpoint(eager=True)


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two directed ones, without self-loops or repeats."""
    e = edges.select("src", "dst")
    return (e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _numbered(vertices: DataFrame) -> DataFrame:
    """(key, id): numbers in the order of the keys, which are smaller to move than the keys."""
    return _cut(vertices.select("key").where(F.col("key").isNotNull()).distinct().orderBy("key").withColumn(
        "id", F.monotonically_increasing_id()))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, component, size): component is the smallest key of the connected component.

    Minimum-label propagation: every round each vertex takes the smallest label
    among its own, its neighbours' and its label's label (pointer jumping,
    which shortens long chains). Only labels that changed in the round before are
    sent to neighbours, which know the others. The loop stops when no label changes.
    """
    numbers = _numbered(vertices)
    adjacency = _cut(both_directions(_by_number(edges, numbers)))
    # at the start every label is a vertex's own number, so the smallest neighbour needs no join
    first = adjacency.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("least"))
    labels = _cut(numbers.join(first, on="id", how="left").select(
        "id", F.least("id", "least").alias("label"), F.col("id").alias("before")))
    while labels.where("label < before").limit(1).count():
        own = labels.select("id", "label", F.col("label").alias("before"))
        changed = labels.where("label < before").select(F.col("id").alias("src"), "label")
        from_neighbours = adjacency.join(changed, on="src").groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("label"))
        jump = labels.where("label < id").select(F.col("id").alias("via"), F.col("label").alias("jump"))
        jumped = labels.join(jump, F.col("label") == F.col("via")).select("id", F.col("jump").alias("label"))
        sent = from_neighbours.unionByName(jumped).withColumn("before", F.lit(None).cast("long"))
        labels = _cut(own.unionByName(sent).groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).join(
        numbers.select(F.col("id").alias("label"), F.col("key").alias("component")), on="label")
    return labels.join(numbers, on="id").join(sizes, on="label").select("key", "component", "size")


def _by_number(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """The edges with the numbers of their ends instead of the keys."""
    src, dst = (numbers.select(F.col("key").alias(c), F.col("id").alias(f"{c}_id")) for c in ("src", "dst"))
    return edges.join(src, on="src").join(dst, on="dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


@contextmanager
def _dealt_once(spark: SparkSession) -> Iterator[None]:
    """Within this, checkpoints keep by which column their rows are dealt out and sorted.

    Edges and values of vertices that are dealt by the same number then meet in
    every round without being moved, and only what goes along the edges is
    shuffled. Adaptive execution would deal all rows anew each time.
    """
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "false")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


def _dealt(df: DataFrame, column: str) -> DataFrame:
    return _cut(df.repartition(column).sortWithinPartitions(column))


def _hubs_first(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, id): numbers of the vertices; those with many edges in both directions have the smallest."""
    none, one = F.lit(0).alias("ins"), F.lit(1).alias("outs")
    ends = vertices.select("key", none, F.lit(0).alias("outs")).unionByName(
        edges.select(F.col("src").alias("key"), none, one)).unionByName(
        edges.select(F.col("dst").alias("key"), F.lit(1).alias("ins"), F.lit(0).alias("outs")))
    degrees = ends.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("ins").alias("ins"), F.sum("outs").alias("outs"))
    return _cut(degrees.orderBy(F.least("ins", "outs").desc(), "key").select("key", F.monotonically_increasing_id().alias("id")))


def _trim(edges: DataFrame) -> DataFrame:
    """The edges without those that start where none ends or end where none starts, round after round."""
    size = edges.count()
    while size:
        edges = _cut(edges.join(edges.select(F.col("dst").alias("src")), on="src", how="left_semi")
                     .join(edges.select(F.col("src").alias("dst")), on="dst", how="left_semi"))
        before, size = size, edges.count()
        if size == before:
            break
    return edges


def _furthest(steps: DataFrame) -> DataFrame:
    """(id, above, below): the smallest number among a vertex and all that reach it, and among it and all it reaches.

    ``steps`` has each edge from both of its ends, ``forward`` or not, dealt by
    ``src``. A round sends the numbers that changed in the round before.
    """
    marks = _cut(steps.groupBy(F.col("src").alias("id")).agg(
        F.min(F.when(~F.col("forward"), F.col("dst"))).alias("above"), F.min(F.when(F.col("forward"), F.col("dst"))).alias("below")).select(
        "id", F.least("id", "above").alias("above"), F.least("id", "below").alias("below"),
        F.col("id").alias("old_above"), F.col("id").alias("old_below")))
    changed = "above < old_above or below < old_below"
    while marks.where(changed).limit(1).count():
        news = marks.where(changed).select(
            F.col("id").alias("src"), F.expr("if(above < old_above, above, null)").alias("above"),
            F.expr("if(below < old_below, below, null)").alias("below"))
        sent = steps.join(news, on="src").select(
            F.col("dst").alias("id"), F.expr("if(forward, above, null)").alias("above"), F.expr("if(forward, null, below)").alias("below"))
        heard = sent.where("above is not null or below is not null").groupBy("id").agg(
            F.min("above").alias("above"), F.min("below").alias("below"))
        unknown = F.lit(None).cast("long")
        own = marks.select("id", "above", "below", F.col("above").alias("old_above"), F.col("below").alias("old_below"))
        marks = _cut(own.unionByName(heard.select("id", "above", "below", unknown.alias("old_above"), unknown.alias("old_below")))
                     .groupBy("id").agg(*[F.min(c).alias(c) for c in ("above", "below", "old_above", "old_below")]))
    return marks.select("id", "above", "below")


def strongly_connected(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, group, size, above, below): the strongly connected group of every vertex, named by its smallest key.

    Vertices are numbered, hubs first. Every vertex learns the smallest number
    that reaches it (above) and that it reaches (below). Where both are one
    number, the vertex is in that one's group. The members of any other group
    have both numbers in common, so only edges between such vertices are
    looked at again, after acyclic parts are trimmed. ``above`` and ``below``
    are those over all edges.
    """
    numbers = _hubs_first(vertices, edges)
    with _dealt_once(edges.sparkSession):
        left = _by_number(edges, numbers).where("src != dst").distinct()
        marks, found = None, []
        while True:
            steps = _dealt(left.select("src", "dst", F.lit(True).alias("forward")).unionByName(
                left.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(False).alias("forward"))), "src")
            if found and not steps.limit(1).count():
                break
            ends = _furthest(steps)
            marks = marks or ends
            found.append(ends.where("above = below").select("id", F.col("above").alias("label")))
            open_ends = ends.where("above != below")
            left = _trim(_cut(
                steps.where("forward").join(open_ends.withColumnRenamed("id", "src"), on="src")
                .join(open_ends.withColumnRenamed("id", "dst"), on=["dst", "above", "below"]).select("src", "dst")))
        own = F.col("id")
        labelled = numbers.join(marks, on="id", how="left").join(reduce(DataFrame.unionByName, found), on="id", how="left").select(
            "key", *[F.coalesce(c, own).alias(c) for c in ("label", "above", "below")])
        labelled = _dealt(labelled, "label")
        named = labelled.groupBy("label").agg(F.min("key").alias("group"), F.count(F.lit(1)).alias("size"))
        return _cut(labelled.join(named, on="label").select("key", "group", "size", "above", "below"))


def on_cycles(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, group_key, size) for vertices that reach themselves: groups of two or
    more, and single vertices with an edge to themselves."""
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("key")).distinct()
    single_loops = groups.where(F.col("size") == 1).join(loops, on="key", how="left_semi")
    cyclic = groups.where(F.col("size") >= 2).unionByName(single_loops)
    return cyclic.select("key", F.col("group").alias("group_key"), "size")


def condensed_edges(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """(src, dst) edges between distinct strongly connected groups; acyclic."""
    group_of = groups.select("key", "group")
    return (edges.join(group_of.select(F.col("key").alias("src"), F.col("group").alias("g_src")), on="src")
            .join(group_of.select(F.col("key").alias("dst"), F.col("group").alias("g_dst")), on="dst")
            .where(F.col("g_src") != F.col("g_dst"))
            .select(F.col("g_src").alias("src"), F.col("g_dst").alias("dst")).distinct())


def _words(members: DataFrame) -> DataFrame:
    """(group, side, word, bits): the vertices of each group, a bit for each, in words of 64."""
    numbered = members.orderBy("below", "group").select("group", F.col("below").alias("side"), F.monotonically_increasing_id().alias("n"))
    return numbered.groupBy("group", "side", F.expr("shiftright(n, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(n & 63 as int)))").alias("bits"))


def ancestor_counts(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, ancestors): how many other vertices reach each vertex by a path.

    ``groups`` comes from ``strongly_connected``. All vertices with one number
    ``below`` are a side: they reach that hub, and so whatever has the hub
    ``above``. A side is counted once for all of these and never listed. Only
    what reaches a vertex besides is passed on along the condensed graph, level by
    level: other sides as a whole, and single vertices as bits in words of 64.
    An edge that leads past a side's hub to what the hub reaches tells nothing new, and is left out.
    """
    spark = edges.sparkSession
    path = new_run_dir(spark, "reached-by")
    sides = _cut(groups.groupBy(F.col("below").alias("side")).agg(F.count(F.lit(1)).alias("members")))
    marks = groups.where("key = group").select("group", "above", "below")
    past_hub = "src_below = dst_above and src_above != src_below and dst_above != dst_below"
    steps = condensed_edges(groups, edges).join(marks.toDF("src", "src_above", "src_below"), on="src").join(
        marks.toDF("dst", "dst_above", "dst_below"), on="dst").where(f"not ({past_hub})")
    steps = _cut(steps.select("src", "dst", "dst_above"))
    depths = _cut(_depths(steps.select("src", "dst")))
    steps = _cut(steps.join(depths.toDF("dst", "dst_depth"), on="dst").join(depths.toDF("src", "src_depth"), on="src", how="left"))

    def send(held: DataFrame, along: DataFrame) -> None:
        """Writes what the groups hold for the groups after them, which know the side of their own hub."""
        held.join(along.withColumnRenamed("src", "group"), on="group").where("side != dst_above").select(
            F.col("dst").alias("group"), F.col("dst_depth").alias("depth"), "side", "word", "bits").write.mode("append").parquet(path)

    whole = [F.lit(WHOLE_SIDE).cast("long").alias("word"), F.lit(0).cast("long").alias("bits")]
    hubs = marks.join(sides.withColumnRenamed("side", "above"), on="above", how="left_semi").select("group", F.col("above").alias("side"), *whole)
    send(_words(groups).unionByName(hubs), steps)
    schema = "group string, depth int, side long, word long, bits long"
    for depth in range(1, (steps.agg(F.max("src_depth")).first()[0] or 0) + 1):
        heard = spark.read.schema(schema).parquet(path).where(F.col("depth") == depth)
        send(heard.groupBy("group", "side", "word").agg(F.bit_or("bits").alias("bits")), steps.where(F.col("src_depth") == depth))
    heard = spark.read.schema(schema).parquet(path).groupBy("group", "side", "word").agg(F.bit_or("bits").alias("bits"))
    per_side = heard.groupBy("group", "side").agg(
        F.sum(F.bit_count("bits")).alias("n"), F.min("word").alias("least")).join(sides, on="side")
    besides = per_side.groupBy("group").agg(F.sum(F.when(F.col("least") == WHOLE_SIDE, F.col("members")).otherwise(F.col("n"))).alias("besides"))
    # the members of a hub's own group are on its side, all others are not on the side above them
    own = F.when(F.col("above") == F.col("below"), F.lit(0)).otherwise(F.col("size"))
    return groups.join(sides.toDF("above", "members"), on="above", how="left").join(besides, on="group", how="left").select(
        "key", (F.coalesce("members", F.lit(0)) + F.coalesce("besides", F.lit(0)) + own - 1).cast("bigint").alias("ancestors"))


def _depths(condensed: DataFrame) -> DataFrame:
    """(group, depth) of the groups that an edge leads to: the most edges on any path that ends there.

    Every round drops the edges that start at groups nothing leads to any more.
    A group's depth is the round that drops its last incoming edge, so each
    group is written once, and the edges shrink from round to round.
    """
    spark = condensed.sparkSession
    path = new_run_dir(spark, "chain-depths")
    left = _cut(condensed)
    depth = 0
    while left.limit(1).count():
        depth += 1
        waiting = left.select(F.col("dst").alias("group")).distinct()
        rest = _cut(left.join(waiting.withColumnRenamed("group", "src"), on="src", how="left_semi"))
        done = waiting.join(rest.select(F.col("dst").alias("group")), on="group", how="left_anti")
        done.select("group", F.lit(depth).alias("depth")).write.mode("append").parquet(path)
        left = rest
    if not depth:
        return condensed.select(F.col("dst").alias("group"), F.lit(0).alias("depth"))
    return spark.read.parquet(path)


def chain_depths(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, group, depth): the most edges on any path of the condensed graph
    that ends at the vertex's group.

    Each strongly connected group counts as one step, so the longest chain is
    well defined even where the graph has cycles.
    """
    return groups.join(_depths(condensed_edges(groups, edges)), on="group", how="left").select(
        "key", "group", F.coalesce("depth", F.lit(0)).alias("depth"))


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-12) -> DataFrame:
    """(key, rank): PageRank with uniform teleport and dangling mass spread evenly.

    Power iteration of rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/out(u)
    + D/N), D the total rank of vertices without out-edges. Stops when the
    summed absolute change is below ``tolerance``. Edges and ranks lie together,
    by number, so that a round shuffles only the shares that vertices pass on.
    """
    numbers = _numbered(vertices)
    n = numbers.count()
    if n == 0:
        return numbers.select("key", F.lit(0.0).alias("rank"))
    with _dealt_once(edges.sparkSession):
        links = _dealt(_by_number(edges, numbers), "src")
        out_degree = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
        nodes = _dealt(numbers.select("id").join(out_degree, on="id", how="left"), "id")
        ranks = nodes.withColumn("rank", F.lit(1.0 / n))
        dangling = nodes.where("out is null").count() / n
        while True:
            sent = links.join(ranks.select(F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share")), on="src")
            flow = sent.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("flow"))
            base = (1.0 - damping) / n + damping * dangling / n
            updated = _cut(nodes.join(flow, on="id", how="left").select(
                "id", "out", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("flow"), F.lit(0.0))).alias("rank")))
            stats = updated.join(ranks.select("id", F.col("rank").alias("before")), on="id").agg(
                F.sum(F.abs(F.col("rank") - F.col("before"))).alias("change"),
                F.sum(F.when(F.col("out").isNull(), F.col("rank"))).alias("dangling")).first()
            ranks = updated
            dangling = stats["dangling"] or 0.0
            if stats["change"] < tolerance:
                break
    return ranks.join(numbers, on="id").select("key", "rank")
