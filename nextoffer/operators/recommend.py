"""Top-N next-product recommendations with reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.transitions import transition_grid


def last_purchase(purchases: DataFrame) -> DataFrame:
    """Each client's latest purchase by (ts, event_id): an aggregation, not a window."""
    last = purchases.groupBy("client_id").agg(
        F.max(F.struct("ts", "event_id", "item")).alias("l")
    )
    return last.select("client_id", "l.event_id", "l.ts", "l.item")


def reason(candidate: Column, anchor_item: Column, held: Column, p: Column) -> Column:
    """First matching reason: renewal, held_likely, held, likely, possible, diversify."""
    return (
        F.when(candidate == anchor_item, "renewal")
        .when(held & (p > 0.15), "held_likely")
        .when(held, "held")
        .when(p > 0.20, "likely")
        .when(p > 0.08, "possible")
        .otherwise("diversify")
    )


def top_by_anchor_item(trans: DataFrame, vocab: Sequence[int], n: int) -> DataFrame:
    """Best ``n`` candidates for each anchor item, by p descending then smaller item.

    The ranking only depends on the anchor's item, so it is computed once on
    the catalogue-sized grid instead of once per client.
    """
    grid = transition_grid(trans, vocab)
    w = Window.partitionBy("from_item").orderBy(F.desc("p"), "to_item")
    return grid.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def recommend_next(purchases: DataFrame, trans: DataFrame, vocab: Sequence[int], n: int = 3) -> DataFrame:
    """For every client, the ``n`` most likely next products after the latest purchase.

    The per-item top list has at most |catalogue| x n rows and is broadcast;
    ownership comes from an equi-join on (client_id, item).
    """
    anchors = last_purchase(purchases)
    top = F.broadcast(top_by_anchor_item(trans, vocab, n))
    recs = anchors.join(top, anchors["item"] == top["from_item"]).select(
        "client_id",
        F.col("item").alias("anchor_item"),
        F.col("rank").cast("int").alias("rank"),
        F.col("to_item").alias("candidate"),
        F.col("p").alias("score"),
    )
    held = purchases.select("client_id", F.col("item").alias("candidate")).distinct().withColumn(
        "held", F.lit(True)
    )
    out = recs.join(held, ["client_id", "candidate"], "left")
    return out.select(
        "client_id",
        "rank",
        F.col("candidate").alias("item"),
        "score",
        reason(
            F.col("candidate"), F.col("anchor_item"), F.coalesce("held", F.lit(False)), F.col("score")
        ).alias("reason"),
    )


def top_n_unowned(purchases: DataFrame, trans: DataFrame, vocab: Sequence[int], n: int = 3) -> DataFrame:
    """Best ``n`` products each client never bought, by p from the latest purchase.

    Candidate rows per client are bounded by the catalogue, so the per-client
    ranking window is small even for the heaviest client.
    """
    anchors = last_purchase(purchases)
    grid = F.broadcast(transition_grid(trans, vocab))
    cands = anchors.join(grid, anchors["item"] == grid["from_item"]).select(
        "client_id", F.col("to_item").alias("item"), F.col("p").alias("score")
    )
    owned = purchases.select("client_id", "item").distinct()
    cands = cands.join(owned, ["client_id", "item"], "left_anti")
    w = Window.partitionBy("client_id").orderBy(F.desc("score"), "item")
    return (
        cands.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("client_id", "rank", "item", "score")
    )
