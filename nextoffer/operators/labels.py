"""Next-purchase labels and candidate expansion.

Every label mode returns distinct ``(event_id, candidate, is_renewal, label)``
rows; anchors without a label give no rows. Labels are read from the day
grain (the client's sessions) and from windows inside one client-day, never
from a window over all of a client's purchases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextoffer.operators.features import with_counts
from nextoffer.operators.sequence import anchor_histories, neighbours, sessions, within_session

MODES = ("next", "next_date", "same_day_or_next", "next_purchase_date", "session")


def _emit(anchors: DataFrame, labels: Column, by: Sequence[str] = ("event_id",)) -> DataFrame:
    out = anchors.select(*by, "item", F.explode(labels).alias("candidate"))
    return (
        out.select(
            *by,
            "candidate",
            (F.col("candidate") == F.col("item")).cast("int").alias("is_renewal"),
            F.lit(1).alias("label"),
        )
        .distinct()
    )


def labels(p: DataFrame, mode: str = "session", by: Sequence[str] = ("event_id",)) -> DataFrame:
    """Labels of every purchase under one of :data:`MODES`.

    * ``next``: the item of the immediately following purchase.
    * ``next_date``: every item of the client's next later day.
    * ``same_day_or_next``: items of later purchases that day, else the first
      item of the next day.
    * ``next_purchase_date``: all later items sharing the date of the next
      purchase.
    * ``session``: items of the other purchases that day, or if alone, all
      items of the next day.

    Labels are one set per ``by``; an offer with two policyholders has one
    purchase of each.
    """
    if mode == "next":
        x = neighbours(with_counts(p), ["item"], [-1])
        return _emit(x.filter(F.col("item_next1").isNotNull()), F.array("item_next1"), by)
    sess = sessions(p).select("client_id", "ts", "n", "next_items", "next_first_item")
    x = within_session(p).join(sess, ["client_id", "ts"])
    empty = F.array().cast("array<int>")
    next_items = F.coalesce(F.col("next_items"), empty)
    if mode == "next_date":
        lab = next_items
    elif mode == "same_day_or_next":
        lab = F.when(F.size("items_after") > 0, F.col("items_after")).otherwise(
            F.when(F.col("next_first_item").isNotNull(), F.array("next_first_item")).otherwise(empty)
        )
    elif mode == "next_purchase_date":
        lab = F.when(F.size("items_after") > 0, F.col("items_after")).otherwise(next_items)
    elif mode == "session":
        lab = F.when(F.col("n") > 1, F.concat("items_before", "items_after")).otherwise(next_items)
    else:
        raise ValueError(f"unknown label mode {mode!r}")
    return _emit(x, lab, by)


def any_future_labels(p: DataFrame) -> DataFrame:
    """Per client and held item, every item bought strictly after that item's first purchase.

    Works on one row per (client, item), at most the catalogue size per client.
    """
    span = p.groupBy("client_id", "item").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    a = span.select("client_id", F.col("item").alias("anchor_item"), "first_ts")
    c = span.select("client_id", F.col("item").alias("candidate"), "last_ts")
    pairs = a.join(c, "client_id").filter(F.col("last_ts") > F.col("first_ts"))
    return pairs.select(
        "client_id",
        "anchor_item",
        "candidate",
        (F.col("anchor_item") == F.col("candidate")).cast("int").alias("is_renewal"),
        F.lit(1).alias("label"),
    )


def expand_candidates(
    p: DataFrame, anchors: DataFrame, lab: DataFrame, vocab: Sequence[int], partitions: int | None = None
) -> DataFrame:
    """Every anchor x every vocabulary item with label and the candidate's as-of history.

    Labels that name their client go to that client's anchors only. Further
    columns of ``anchors`` are kept. Anchors are expanded last, so joins see one
    row per anchor. ``partitions`` deals the anchors out by event beforehand.
    """
    x = anchor_histories(p, anchors.withColumnRenamed("item", "anchor_item"), vocab)
    query = [c for c in ("client_id", "event_id") if c in lab.columns]
    bought = lab.filter(F.col("label") == 1).groupBy(*query).agg(F.collect_set("candidate").alias("__bought"))
    x = x.join(bought, query, "left")
    if partitions:
        x = x.repartition(partitions, "event_id")
    more = [c for c in anchors.columns if c not in ("client_id", "event_id", "ts", "item")]
    x = x.select("client_id", "event_id", "anchor_item", "ts", "__bought", *more, F.inline("history"))
    had = (F.col("prior_count") > 0).cast("int")
    return x.select(
        "client_id",
        "event_id",
        "candidate",
        F.coalesce(F.array_contains("__bought", F.col("candidate")).cast("int"), F.lit(0)).alias("label"),
        (F.col("candidate") == F.col("anchor_item")).cast("int").alias("same_as_current"),
        F.col("prior_count").alias("cand_prior_count"),
        had.alias("cand_had"),
        (1 - had).alias("is_new_item"),
        "anchor_item",
        "ts",
        F.col("last_ts").alias("cand_last_ts"),
        *more,
    )
