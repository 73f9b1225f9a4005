"""Point-in-time features of every purchase.

'Earlier' always means strictly before a row in the client's (ts, event_id)
order, so adding later purchases never changes an earlier row's features.
All per-client state goes through the two-grain primitives of
:mod:`nextoffer.operators.sequence`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.sequence import (
    anchor_histories,
    item_history,
    neighbours,
    running_totals,
    sessions,
)

KEY = ["client_id", "event_id"]


def _int(c: str) -> F.Column:
    return F.col(c).cast("int")


def with_counts(p: DataFrame) -> DataFrame:
    """Add prior_count (earlier purchases), prior_same_item and seq."""
    x = running_totals(p, {"prior_count": F.lit(1)})
    x = running_totals(x, {"prior_same_item": F.lit(1)}, keys=("client_id", "item"))
    return (
        x.withColumn("prior_count", _int("prior_count"))
        .withColumn("prior_same_item", _int("prior_same_item"))
        .withColumn("seq", F.col("prior_count") + 1)
    )


def with_days_since_last(p: DataFrame) -> DataFrame:
    """Days since the previous purchase: 0 inside a day, else since the previous day."""
    sess = sessions(p).select("client_id", "ts", "prev_ts")
    w = Window.partitionBy("client_id", "ts").orderBy("event_id")
    x = p.join(sess, ["client_id", "ts"]).withColumn("__pos", F.row_number().over(w))
    return x.withColumn(
        "days_since_last",
        F.when(F.col("__pos") > 1, F.lit(0)).otherwise(F.datediff("ts", "prev_ts")),
    ).drop("__pos", "prev_ts")


def purchase_sequence(p: DataFrame) -> DataFrame:
    x = with_days_since_last(with_counts(p))
    return x.select(
        *KEY,
        "prior_count",
        "days_since_last",
        "prior_same_item",
        (F.col("prior_same_item") > 0).cast("int").alias("had_item"),
    )


def portfolio_diversity(p: DataFrame) -> DataFrame:
    """Distinct earlier items and cross-sell ratio; an item counts once from its first purchase on."""
    x = with_counts(p)
    x = running_totals(x, {"distinct_prior_items": (F.col("prior_same_item") == 0).cast("int")})
    return x.select(
        *KEY,
        _int("distinct_prior_items").alias("distinct_prior_items"),
        (F.col("distinct_prior_items") / (F.col("prior_count") + 1)).alias("cross_sell_ratio"),
    )


def mean_of(cols: Sequence[str]) -> F.Column:
    """Mean of the columns that hold a value; null if none does."""
    total = F.lit(0.0)
    n = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
        n = n + F.col(c).isNotNull().cast("int")
    return F.when(n > 0, total / n)


def rolling_premium_means(p: DataFrame) -> DataFrame:
    x = with_counts(p)
    x = neighbours(x, ["amount"], [1, 2, 3])
    # Premiums carry cents; an exact decimal sum keeps the expanding mean
    # independent of how partial sums are combined.
    x = running_totals(x, {"__sum": F.col("amount")}, dtype="decimal(38,6)")
    x = running_totals(x, {"__n": F.col("amount").isNotNull().cast("int")})
    return x.select(
        *KEY,
        mean_of(["amount_prev1", "amount_prev2", "amount_prev3"]).alias("prev3_mean"),
        mean_of(["amount_prev1", "amount_prev2", "amount"]).alias("last3_mean"),
        F.when(F.col("__n") > 0, F.col("__sum").cast("double") / F.col("__n")).alias("expanding_mean"),
    )


def history_counts(p: DataFrame, vocab: Sequence[int]) -> DataFrame:
    """Long form: per purchase, every item bought at or before it with prior and inclusive counts."""
    own = p.select("client_id", "event_id", "ts", F.col("item").alias("own_item"))
    x = anchor_histories(p, own, vocab).select(*KEY, "own_item", F.inline("history"))
    incl = F.col("prior_count") + (F.col("candidate") == F.col("own_item")).cast("int")
    return x.select(
        *KEY,
        F.col("candidate").alias("item"),
        F.col("prior_count"),
        incl.cast("int").alias("incl_count"),
    ).filter(F.col("incl_count") > 0)


RENEWAL_NONE = 9999


def renewal_features(p: DataFrame) -> DataFrame:
    """Gap to the previous purchase of the same item, with annual and half-yearly flags."""
    x = with_counts(p).withColumn("item_seq", F.col("prior_same_item") + 1)
    x = neighbours(x, ["ts"], [1], keys=("client_id", "item"), seq="item_seq")
    gap = F.coalesce(F.datediff("ts", "ts_prev1"), F.lit(RENEWAL_NONE))
    return x.select(
        *KEY,
        gap.cast("int").alias("gap_days"),
        F.col("ts_prev1").isNull().cast("int").alias("first_of_item"),
        gap.between(330, 400).cast("int").alias("annual"),
        gap.between(150, 200).cast("int").alias("half_yearly"),
    )


def seasonal_features(p: DataFrame) -> DataFrame:
    m = F.month("ts")
    return p.select(
        *KEY,
        m.alias("month"),
        F.quarter("ts").alias("quarter"),
        F.sin(F.lit(2 * math.pi) * m / 12).alias("month_sin"),
        F.cos(F.lit(2 * math.pi) * m / 12).alias("month_cos"),
    )


NO_RECENCY_DAYS = 999


def lag_features(p: DataFrame) -> DataFrame:
    x = with_days_since_last(with_counts(p))
    x = neighbours(x, ["item"], [1, 2, 3])
    # The client's first item rides on the day-level table, so it is attached
    # with a (client_id, ts) join instead of a join on the client alone.
    sess = sessions(p).select("client_id", "ts", "first_item")
    w = Window.partitionBy("client_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    sess = sess.withColumn("client_first_item", F.first("first_item").over(w)).drop("first_item")
    x = x.join(sess, ["client_id", "ts"])
    d = F.coalesce(F.col("days_since_last"), F.lit(NO_RECENCY_DAYS)).cast("double")
    return x.select(
        *KEY,
        F.col("item_prev1").alias("prev_item_1"),
        F.col("item_prev2").alias("prev_item_2"),
        F.col("item_prev3").alias("prev_item_3"),
        F.col("client_first_item").alias("first_item"),
        F.coalesce((F.col("item") == F.col("item_prev1")).cast("int"), F.lit(0)).alias("repeat_prev"),
        (1.0 / (1.0 + d)).alias("recency_inv"),
        F.exp(-0.01 * d).alias("recency_exp"),
    )


def type_affinity(p: DataFrame) -> DataFrame:
    x = with_counts(p)
    return x.select(*KEY, (F.col("prior_same_item") / (F.col("prior_count") + 1)).alias("affinity"))


def candidate_recency(p: DataFrame, vocab: Sequence[int]) -> DataFrame:
    h = item_history(p, p.select("client_id", "event_id", "ts"), vocab)
    return h.select(
        *KEY,
        "candidate",
        F.coalesce(F.datediff("ts", "last_ts"), F.lit(0)).cast("int").alias("days_since"),
        F.col("last_ts").isNull().cast("int").alias("never_bought"),
    )


def history_at(p: DataFrame, cutoff: str, vocab: Sequence[int]) -> DataFrame:
    """Item counts frozen at ``cutoff`` for every purchase on or after it.

    Counts are attached per (client, day, item), so the expansion to the
    catalogue is joined on (client_id, ts) and spreads a heavy client by day.
    """
    c = F.to_date(F.lit(cutoff))
    counts = (
        p.filter(F.col("ts") < c)
        .groupBy("client_id", "item")
        .agg(F.count(F.lit(1)).cast("int").alias("count"))
    )
    anchors = p.filter(F.col("ts") >= c)
    days = anchors.select("client_id", "ts").distinct().select(
        "client_id", "ts", F.explode(F.array(*[F.lit(int(v)) for v in vocab])).alias("item")
    )
    days = days.join(counts, ["client_id", "item"], "left")
    return anchors.select("client_id", "event_id", "ts").join(days, ["client_id", "ts"]).select(
        "client_id", "event_id", "item", F.coalesce("count", F.lit(0)).alias("count")
    )


def drop_last(p: DataFrame) -> DataFrame:
    """Every purchase except each client's last by (ts, event_id)."""
    sess = sessions(p).select("client_id", "ts", "next_ts")
    w = Window.partitionBy("client_id", "ts")
    x = p.join(sess, ["client_id", "ts"]).withColumn("__last_ev", F.max("event_id").over(w))
    last = F.col("next_ts").isNull() & (F.col("event_id") == F.col("__last_ev"))
    return x.filter(~last).select("client_id", "event_id", "ts", "item")


def session_anchors(p: DataFrame) -> DataFrame:
    """First purchase of each client-day that has a label (another purchase that day or a later day)."""
    sess = sessions(p)
    kept = sess.filter((F.col("n") > 1) | F.col("next_ts").isNotNull())
    anchors = kept.select("client_id", "ts", F.col("first_event_id").alias("event_id"), F.col("first_item").alias("item"))
    return anchors
