"""Neighbour-vote scores over binary product baskets.

Cosine similarity of two clients depends only on their baskets, so clients
are collapsed to distinct baskets with a multiplicity. Basket pairs that
share a product are scored once; each basket takes neighbours in order of
similarity, counting whole baskets by multiplicity until 50 neighbours are
used. In a tie at the boundary, the smallest client ids win, resolved from
each basket's 51 smallest ids. Nothing is ever compared client by client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


K_NEIGHBOURS = 50


def client_baskets(p: DataFrame) -> DataFrame:
    return p.groupBy("client_id").agg(F.array_sort(F.collect_set("item")).alias("basket"))


def basket_scores(cb: DataFrame, k: int = K_NEIGHBOURS) -> DataFrame:
    """(basket, item, score): similarity-weighted votes of the basket's k nearest other clients."""
    w_ids = Window.partitionBy("basket").orderBy("client_id")
    ids = cb.withColumn("r", F.row_number().over(w_ids)).filter(F.col("r") <= k + 1)
    bs = cb.groupBy("basket").agg(F.count(F.lit(1)).alias("m"))
    ex = bs.select("basket", "m", F.explode("basket").alias("item"))
    a = ex.select(F.col("basket").alias("a"), "item")
    b = ex.select(F.col("basket").alias("b"), F.col("m").alias("mb"), "item")
    pairs = a.join(b, "item").select("a", "b", "mb").distinct()
    inter = F.size(F.array_intersect("a", "b"))
    pairs = pairs.withColumn("sim", inter / F.sqrt(F.size("a") * F.size("b")))
    pairs = pairs.withColumn("others", F.col("mb") - (F.col("a") == F.col("b")).cast("int"))
    groups = pairs.groupBy("a", "sim").agg(F.sum("others").alias("g"))
    wg = Window.partitionBy("a").orderBy(F.desc("sim")).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("g").over(wg), F.lit(0)))
    groups = groups.filter(F.col("before") < k).withColumn("quota", F.lit(k) - F.col("before"))
    x = pairs.join(groups, ["a", "sim"])
    full = x.filter(F.col("g") <= F.col("quota")).select("a", "b", "sim", F.col("others").alias("used"))
    # Boundary groups: pick the smallest client ids across the group's baskets.
    cut = x.filter(F.col("g") > F.col("quota"))
    cand = cut.filter(F.col("a") != F.col("b")).join(ids.select(F.col("basket").alias("b"), "client_id"), "b")
    wr = Window.partitionBy("a", "sim").orderBy("client_id")
    picked = (
        cand.withColumn("r", F.row_number().over(wr))
        .filter(F.col("r") <= F.col("quota"))
        .groupBy("a", "b", "sim")
        .agg(F.count(F.lit(1)).alias("used"))
    )
    # A basket's own group only arises at similarity 1, where any ids give the same count.
    own = cut.filter(F.col("a") == F.col("b")).select("a", "b", "sim", F.col("quota").alias("used"))
    used = full.unionByName(picked).unionByName(own)
    votes = used.select("a", F.explode("b").alias("item"), (F.col("used") * F.col("sim")).alias("v"))
    return votes.groupBy(F.col("a").alias("basket"), "item").agg(F.sum("v").alias("score"))


def neighbour_scores(p: DataFrame, k: int = K_NEIGHBOURS) -> DataFrame:
    """(client_id, item, score, norm_score, owned) with score > 0."""
    cb = client_baskets(p)
    return scores_for(cb, k)


def scores_for(cb: DataFrame, k: int = K_NEIGHBOURS) -> DataFrame:
    s = basket_scores(cb, k).filter(F.col("score") > 0)
    s = s.withColumn("norm_score", F.col("score") / F.max("score").over(Window.partitionBy("basket")))
    # Many clients share a common basket. The per-basket score table is small
    # (distinct baskets x catalogue); adaptive execution broadcasts it from its
    # measured size, or splits the common basket's partition as a skewed join.
    out = cb.join(s, "basket")
    return out.select(
        "client_id",
        "item",
        "score",
        "norm_score",
        F.array_contains("basket", F.col("item")).cast("int").alias("owned"),
    )


def leave_one_out(p: DataFrame, k: int = K_NEIGHBOURS, top: int = 5) -> DataFrame:
    """Hide each multi-product client's largest product code; hit rate of the top five unowned picks."""
    cb = client_baskets(p)
    hidden = F.when(F.size("basket") >= 2, F.array_max("basket"))
    cb = cb.withColumn("hidden", hidden).withColumn(
        "basket", F.when(F.col("hidden").isNotNull(), F.array_remove("basket", F.col("hidden"))).otherwise(F.col("basket"))
    )
    s = scores_for(cb.select("client_id", "basket"), k).filter(F.col("owned") == 0)
    tested = cb.filter(F.col("hidden").isNotNull()).select("client_id", "hidden")
    w = Window.partitionBy("client_id").orderBy(F.desc("score"), "item")  # at most the catalogue per client
    topk = s.join(tested.select("client_id"), "client_id").withColumn("r", F.row_number().over(w)).filter(F.col("r") <= top)
    hits = topk.join(tested, "client_id").filter(F.col("item") == F.col("hidden")).select("client_id").distinct()
    return tested.select(
        F.count(F.lit(1)).alias("clients"),
    ).select(
        "clients",
        hits.select(F.count(F.lit(1))).scalar().alias("hits"),
    ).withColumn("hit_rate", F.when(F.col("clients") > 0, F.col("hits") / F.col("clients")))
