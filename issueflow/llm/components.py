"""Connected groups of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.llm.texts import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(id, root) for every end of an edge (src, dst): the smallest id connected with it.

    Each round hangs the larger neighbours of every node, and then the smaller
    ones and the node itself, on the smallest neighbour. Paths shorten to stars
    in a number of rounds that grows with the logarithm of their length. Every
    round is written to shared storage; the driver only compares checksums.
    """
    edges = stored(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "components")
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        smallest = edges.groupBy("src").agg(F.min("dst").alias("least"))
        larger = edges.join(smallest.withColumnRenamed("src", "dst"), "dst", "left").select(
            "src", F.coalesce("least", "dst").alias("dst")).distinct()
        smallest = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = larger.join(smallest, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        own = smallest.select("src", F.col("least").alias("dst"))
        edges = stored(smaller.unionByName(own).where("src != dst").distinct(), "components")
    roots = edges.select(F.col("dst").alias("id"), F.col("dst").alias("root")).distinct()
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("root")).unionByName(roots)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())
