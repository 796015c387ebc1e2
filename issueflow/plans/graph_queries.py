"""Queries over the link graph of the typed documents, each ``(spark, root) -> DataFrame``.

Vertices are the non-empty issue keys at either end of the distinct link
rows. The graph algorithms run as rounds of Spark joins (see
``issueflow.operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.operators import graph as gr
from issueflow.operators import links as lk
from issueflow.operators.flatten import distinct_edges
from issueflow.sources.tables import issue_docs


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return distinct_edges(issue_docs(spark, root))


def link_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Every linked key with the smallest key and the size of its connected group."""
    edges = _edges(spark, root)
    return gr.connected_components(lk.link_vertices(edges), lk.undirected_pairs(edges))


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Keys joined by duplicate links, grouped; groups of one key are left out."""
    pairs = lk.undirected_pairs(_edges(spark, root), lk.DUPLICATE_TYPES)
    vertices = pairs.select(F.col("src").alias("key")).unionByName(
        pairs.select(F.col("dst").alias("key"))).distinct()
    groups = gr.connected_components(vertices, pairs)
    return groups.where(F.col("size") >= 2).select(
        "key", F.col("component").alias("cluster"), "size")


def _blocking_groups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    blocks = lk.blocks_edges(_edges(spark, root)).checkpoint()
    vertices = blocks.select(F.col("src").alias("key")).unionByName(
        blocks.select(F.col("dst").alias("key"))).distinct()
    return blocks, gr.strongly_connected(vertices, blocks)


def transitive_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Per blocked key: direct blockers and all keys that block it through chains."""
    blocks, groups = _blocking_groups(spark, root)
    direct = blocks.groupBy(F.col("dst").alias("key")).agg(F.countDistinct("src").alias("direct"))
    ancestors = gr.ancestor_counts(groups, blocks)
    return direct.join(ancestors, on="key").select(
        "key", "direct", F.col("ancestors").alias("blockers"))


def blocking_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Keys on cycles of blocking links, with the smallest key and size of their group."""
    blocks, groups = _blocking_groups(spark, root)
    return gr.on_cycles(groups, blocks)


def blocking_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per blocked key: how many levels of blockers lie above it on its longest
    chain of blockers, where all keys of one blocking cycle form one level, and
    whether it sits on such a cycle. Release planning reads the depth as the
    number of rounds of fixes that must land before the key can close."""
    blocks, groups = _blocking_groups(spark, root)
    blocked = blocks.select(F.col("dst").alias("key")).distinct()
    depths = gr.chain_depths(groups, blocks)
    cyclic = gr.on_cycles(groups, blocks).select("key", F.lit(True).alias("on_cycle"))
    return (blocked.join(depths, on="key").join(cyclic, on="key", how="left")
            .select("key", F.col("group").alias("group_key"),
                    F.col("depth").cast("bigint").alias("depth"),
                    F.coalesce(F.col("on_cycle"), F.lit(False)).alias("on_cycle")))


def issue_link_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every linked key over the directed link graph."""
    edges = _edges(spark, root)
    return gr.page_rank(lk.link_vertices(edges), lk.rank_edges(edges))
