"""Frequent product sets, association rules and rule-based scores.

Itemsets come from Spark ML's parallel FP-Growth. Rules are derived by
joining every itemset to its proper subsets, so consequents may hold several
products (FP-Growth's own rules keep single-item consequents only).
Scoring works per *distinct portfolio* rather than per purchase: many
purchases share a portfolio, and the rule table and the portfolio table are
both bounded by the catalogue's combinations, not by the data volume. Joins
against these small tables are left to adaptive execution, which broadcasts
them from their measured size (a common portfolio would otherwise skew the
join) or splits the skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.sequence import neighbours, sessions, with_position
from nextoffer.sources.scratch import stored


def baskets(p: DataFrame) -> DataFrame:
    """(client_id, items): sorted distinct items per client."""
    return p.groupBy("client_id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def frequent_itemsets(p: DataFrame, min_support: float = 0.01, max_support: float = 0.5) -> DataFrame:
    """Frequent item sets after removing items held by more than ``max_support`` of clients.

    Emptied baskets stay in the denominator. Fewer than two remaining items
    give no rows.
    """
    b = baskets(p)
    n = b.count()
    held = p.select("client_id", "item").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("c"))
    keep = sorted(r["item"] for r in held.filter(F.col("c") <= max_support * n).collect())
    spark = p.sparkSession
    schema = "items array<int>, clients bigint, support double"
    if len(keep) < 2:
        return spark.createDataFrame([], schema)
    kept = F.array(*[F.lit(int(k)) for k in keep])
    tx = b.select(F.array_intersect("items", kept).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(tx)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").alias("clients"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def fold_itemsets(baskets: DataFrame, min_support: float = 0.01, max_support: float = 0.5) -> DataFrame:
    """Frequent item sets of many folds at once: ``fold, items, support``.

    ``baskets`` has one row per ``fold`` and different basket (``items``,
    sorted) with its number of ``clients``, so the search reads a table bounded
    by the catalogue's combinations. As for :func:`frequent_itemsets`, items of
    more than ``max_support`` of a fold's clients are left out first. Sets grow
    by one item a round, in all folds together, until none is frequent.
    """
    size = baskets.groupBy("fold").agg(F.sum("clients").alias("n"))
    rows = baskets.join(size, "fold")
    held = rows.select("fold", "n", "clients", F.explode("items").alias("item")).groupBy("fold", "n", "item").agg(F.sum("clients").alias("c"))
    kept = held.where(F.col("c") <= max_support * F.col("n")).groupBy("fold").agg(F.collect_set("item").alias("kept")).where(F.size("kept") >= 2)
    grown = stored(
        rows.join(kept, "fold").select("fold", "n", "clients", F.array_sort(F.array_intersect("items", "kept")).alias("items"), F.array().cast("array<int>").alias("found")),
        "baskets",
    )
    found = []
    while True:
        longer = F.filter("items", lambda x: F.coalesce(x > F.array_max("found"), F.lit(True)))
        grown = grown.select("fold", "n", "clients", "items", F.explode(F.transform(longer, lambda x: F.array_append("found", x))).alias("found"))
        sets = grown.groupBy("fold", "n", "found").agg(F.sum("clients").alias("c")).where(F.col("c") >= min_support * F.col("n"))
        sets = stored(sets.select("fold", "found", (F.col("c") / F.col("n")).alias("support")), "itemsets")
        found.append(sets.withColumnRenamed("found", "items"))
        if sets.isEmpty():
            return reduce(DataFrame.unionByName, found)
        grown = stored(grown.join(sets.select("fold", "found"), ["fold", "found"], "left_semi").select("fold", "n", "clients", "items", "found"), "baskets")


def association_rules(itemsets: DataFrame, min_confidence: float = 0.1, by: Sequence[str] = ()) -> DataFrame:
    """Rules A -> I \\ A for every itemset I of 2+ items and non-empty proper subset A, for each value of ``by``."""
    big = itemsets.filter(F.size("items") >= 2)
    masks = big.select(
        *by,
        "items",
        "support",
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)).alias("mask"),
    )
    split = masks.select(
        *by,
        "support",
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequent"),
    )
    sup = itemsets.select(*by, "items", F.col("support").alias("s"))
    # Every subset of a frequent set is frequent, so both lookups succeed.
    r = split.join(
        sup.withColumnRenamed("items", "antecedent").withColumnRenamed("s", "sa"), [*by, "antecedent"]
    ).join(sup.withColumnRenamed("items", "consequent").withColumnRenamed("s", "sc"), [*by, "consequent"])
    conf = F.col("support") / F.col("sa")
    return r.select(
        *by,
        "antecedent",
        "consequent",
        "support",
        conf.alias("confidence"),
        (conf / F.col("sc")).alias("lift"),
    ).filter(F.col("confidence") >= min_confidence)


def rule_weight(formula: str = "v11") -> F.Column:
    """Per-rule contribution: 10 * conf * lift^2 * ln(1 + 1000 * support) ('v11'),
    the same without the 10 ('v12'), or conf * ln(1 + lift) ('v10', combined by max)."""
    c, lift, s = F.col("confidence"), F.col("lift"), F.col("support")
    if formula == "v11":
        return 10 * c * lift * lift * F.log1p(1000 * s)
    if formula == "v12":
        return c * lift * lift * F.log1p(1000 * s)
    if formula == "v10":
        return c * F.log1p(lift)
    raise ValueError(formula)


def portfolio_scores(portfolios: DataFrame, rules: DataFrame, formula: str = "v11", by: Sequence[str] = ()) -> DataFrame:
    """(portfolio, candidate, score) for each distinct portfolio over applicable rules, for each value of ``by``."""
    r = rules.select(*by, "antecedent", F.explode("consequent").alias("candidate"), rule_weight(formula).alias("w"))
    first = r.withColumn("key", F.element_at("antecedent", 1))
    pf = portfolios.select(*by, "portfolio", F.explode("portfolio").alias("key"))
    # Join on the antecedent's smallest item, then test full containment.
    m = pf.join(first, [*by, "key"]).filter(F.size(F.array_except("antecedent", "portfolio")) == 0)
    agg = F.max("w") if formula == "v10" else F.sum("w")
    return m.groupBy(*by, "portfolio", "candidate").agg(agg.alias("score"))


def portfolios(p: DataFrame) -> DataFrame:
    """``client_id, event_id, ts, portfolio``: the items that the client had bought strictly before each purchase.

    A client's first purchase of every item, one short list, tells all portfolios.
    """
    firsts = p.groupBy("client_id", "item").agg(F.min(F.struct("ts", "event_id")).alias("first"))
    firsts = firsts.groupBy("client_id").agg(F.array_sort(F.collect_list(F.struct("item", "first"))).alias("firsts"))
    held = F.filter("firsts", lambda h: h["first"] < F.struct("ts", "event_id"))
    return p.select("client_id", "event_id", "ts").join(firsts, "client_id").select("client_id", "event_id", "ts", F.transform(held, lambda h: h["item"]).alias("portfolio"))


def fold_baskets(p: DataFrame, held: DataFrame, folds: DataFrame) -> DataFrame:
    """``fold, items, clients``: baskets of each fold's training purchases, without every client's last one.

    A client has one basket in a fold: what it held before its last training
    purchase. Baskets are counted once where they start and taken off where
    the next one starts, so no client is repeated for every fold.
    """
    order = with_position(p.select("client_id", "event_id", "ts"))
    order = neighbours(order, ["ts"], [-1]).join(held.select("client_id", "event_id", "portfolio"), ["client_id", "event_id"])
    order = order.where(F.size("portfolio") > 0).groupBy("ts", "ts_next1", "portfolio").agg(F.count("*").alias("n"))
    spans = order.join(folds.select("fold", "cutoff"), (F.col("ts") < F.col("cutoff")) & (F.col("ts_next1").isNull() | (F.col("ts_next1") >= F.col("cutoff"))))
    return spans.groupBy("fold", F.col("portfolio").alias("items")).agg(F.sum("n").alias("clients"))


def fold_rule_scores(p: DataFrame, folds: DataFrame) -> DataFrame:
    """Rule score of every candidate at every anchor of every fold, with rules of the fold's training purchases.

    Anchors are the first purchases of client-days that have a label inside
    their side of the fold: ``fold, client_id, event_id, candidate,
    is_validation, score``; scores of 0 have no row.
    """
    held = stored(portfolios(p), "portfolios")
    rules = association_rules(fold_itemsets(fold_baskets(p, held, folds)), by=["fold"])
    days = sessions(p).select("client_id", F.col("first_event_id").alias("event_id"), "ts", "n", "next_ts")
    anchors = days.join(folds.select("fold", "cutoff", "val_end"), F.col("ts") < F.col("val_end"))
    later = F.col("ts") >= F.col("cutoff")
    end = F.when(later, F.col("val_end")).otherwise(F.col("cutoff"))
    anchors = anchors.where((F.col("n") > 1) | (F.col("next_ts") < end)).select("fold", "client_id", "event_id", later.cast("int").alias("is_validation"))
    anchors = anchors.join(held.where(F.size("portfolio") > 0).drop("ts"), ["client_id", "event_id"])
    scores = portfolio_scores(anchors.select("fold", "portfolio").distinct(), rules, by=["fold"]).where("score > 0")
    return anchors.join(scores, ["fold", "portfolio"]).select("fold", "client_id", "event_id", "candidate", "is_validation", "score")


def rule_scores(p: DataFrame, rules: DataFrame, formula: str = "v11") -> DataFrame:
    """As-of rule score of every candidate at every purchase (portfolio = strictly earlier items)."""
    port = portfolios(p).where(F.size("portfolio") > 0)
    distinct = port.select("portfolio").distinct()
    scores = portfolio_scores(distinct, rules, formula)
    return port.join(scores, "portfolio").filter(F.col("score") > 0).select(
        "client_id", "event_id", "candidate", "score"
    )


def explain(recs: DataFrame, p: DataFrame, rules: DataFrame) -> DataFrame:
    """Strongest applicable rule for each recommendation (lift, confidence, shorter, smaller antecedent)."""
    port = p.groupBy("client_id").agg(F.array_sort(F.collect_set("item")).alias("portfolio"))
    x = recs.join(port, "client_id")
    pairs = x.select("portfolio", "item").distinct()
    r = rules.select("antecedent", F.explode("consequent").alias("item"), "lift", "confidence").withColumn(
        "key", F.element_at("antecedent", 1)
    )
    pk = pairs.select("portfolio", "item", F.explode("portfolio").alias("key"))
    m = pk.join(r, ["key", "item"]).filter(F.size(F.array_except("antecedent", "portfolio")) == 0)
    w = Window.partitionBy("portfolio", "item").orderBy(
        F.desc("lift"), F.desc("confidence"), F.size("antecedent"), "antecedent"
    )
    best = m.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1).drop("r", "key")
    return x.join(best, ["portfolio", "item"], "left").select(
        "client_id", "rank", "item", "antecedent", "lift", "confidence"
    )
