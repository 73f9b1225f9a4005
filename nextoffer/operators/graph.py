"""Linked records: groups of connected nodes, and chains followed back to their start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.sources.scratch import drop_stored, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one type that has an order;
    direction, repeats and loops don't matter. Returns ``node, component``. Alternating large-star and
    small-star steps replace each node's neighbours by the smallest of them
    until every component is a star around its smallest node, which takes a
    number of rounds that grows with the logarithm of the longest chain. The
    minimum of a node is aggregated before the join, so hubs stay spread.
    """
    def counted(df: DataFrame) -> tuple[DataFrame, tuple]:
        out = stored(df.distinct(), "edges")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current, state = counted(
        edges.where("a is not null and b is not null and a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
    )
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
        )
        previous, before = current, state
        current, state = counted(small)
        drop_stored(previous)
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def chain_starts(links: DataFrame) -> DataFrame:
    """Where the chain behind every node starts: ``node, start, steps``.

    ``links`` has one row per ``node`` with its predecessor ``back``; nodes
    without one have no row. Each round doubles the distance that every node
    looks back, so a chain of n links takes about log2(n) rounds. Nodes whose
    chain never ends, since it runs into a circle, have null ``start`` and
    ``steps``; the search stops as soon as a round settles no node.
    """
    def counted(df: DataFrame) -> tuple[DataFrame, int]:
        out = stored(df, "chains")
        return out, out.where("not settled").count()

    current, left = counted(links.select("node", F.col("back").alias("start"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("settled")))
    while left:
        behind = current.select(F.col("node").alias("start"), F.col("start").alias("further"), F.col("steps").alias("more"), F.col("settled").alias("found"))
        going = current.where("not settled").join(behind, "start", "left")
        # A predecessor without a row is where the chain starts.
        going = going.select(
            "node",
            F.coalesce("further", "start").alias("start"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("found", F.lit(True)).alias("settled"),
        )
        previous, before = current, left
        current, left = counted(current.where("settled").unionByName(going))
        drop_stored(previous)
        if left == before:
            break
    return current.select("node", F.when(F.col("settled"), F.col("start")).alias("start"), F.when(F.col("settled"), F.col("steps")).alias("steps"))
