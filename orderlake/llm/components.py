"""Connected components of a graph given as an edge table, in distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.materialize import materialize


def _summary(links: DataFrame) -> tuple:
    """Count and checksum of the links, equal only for equal tables."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")),
                           F.sum(F.hash("node", "root").cast("bigint"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, root. ``edges`` has columns a and b.

    Each round hangs every node under its smallest neighbour, first from the larger, then from
    the smaller side, until nothing changes; the number of rounds grows with the logarithm of
    the longest path. Minima are partial aggregates, so a node with very many neighbours is
    reduced before it is shuffled, and every round is stored in the shared folder.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node > root").distinct(), "links")
    before = _summary(links)
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        # Larger neighbours move to the least neighbour.
        wide = links.select(F.col("node").alias("far"), F.col("root").alias("node")).join(least, "node").select(
            F.col("far").alias("node"), F.col("least").alias("root"))
        # Then each node and its smaller neighbours move to the least of them.
        wide = wide.distinct()
        down = wide.groupBy("node").agg(F.min("root").alias("least"))
        moved = wide.join(down, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")
        ).select("e.*").where("node > root").distinct()
        following = materialize(moved, "links")
        state = _summary(following)
        if state == before:
            return following
        links, before = following, state
