"""Skew-safe primitives over each client's purchase sequence.

A client's purchases are ordered by ``(ts, event_id)``. One client may hold a
large share of all purchases (a leasing firm is policyholder of a sixth of
all offers), so no operator here partitions a window by client alone over raw
purchase rows. Instead histories are handled at two grains:

* the **session** ``(client_id, ts)``: the client's purchases on one day,
  ordered by ``event_id``;
* the client's **sequence of sessions**: one row per day, bounded by the
  number of distinct dates, not by the number of purchases.

Running totals combine a prefix sum over the session sequence with a running
sum inside the session. Values of neighbouring rows are fetched through the
row's global position ``seq`` by an equi-join on the unique key
``(client_id, seq)``, which hashes evenly whatever the client sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def running_totals(
    df: DataFrame,
    values: dict[str, Column],
    keys: Sequence[str] = ("client_id",),
    inclusive: bool = False,
    dtype: str = "double",
) -> DataFrame:
    """Add, per ``keys`` partition in (ts, event_id) order, the sum of each value
    over the rows strictly before each row (or up to and including it).

    Nulls count as 0. Works at two grains so a heavy key is spread over its
    days: session prefix sums per ``keys`` plus sums inside ``keys + ts``.
    A decimal ``dtype`` makes money sums exact, so they do not depend on the
    order in which partial sums meet.
    """
    keys = list(keys)
    day = keys + ["ts"]
    tmp = {name: f"__v_{name}" for name in values}
    v = df
    zero = F.lit(0).cast(dtype)
    for name, expr in values.items():
        v = v.withColumn(tmp[name], F.coalesce(expr.cast(dtype), zero))
    sess = v.groupBy(*day).agg(*[F.sum(tmp[n]).alias(f"__s_{n}") for n in values])
    w_sess = Window.partitionBy(*keys).orderBy("ts").rowsBetween(UNBOUNDED, -1)
    sess = sess.select(
        *day,
        *[F.coalesce(F.sum(f"__s_{n}").over(w_sess), zero).alias(f"__b_{n}") for n in values],
    )
    w_in = Window.partitionBy(*day).orderBy("event_id").rowsBetween(
        UNBOUNDED, 0 if inclusive else -1
    )
    for n in values:
        v = v.withColumn(f"__w_{n}", F.coalesce(F.sum(tmp[n]).over(w_in), zero))
    out = v.join(sess, day)
    for n in values:
        out = out.withColumn(n, F.col(f"__b_{n}") + F.col(f"__w_{n}"))
    drop = [c for n in values for c in (tmp[n], f"__b_{n}", f"__w_{n}")]
    return out.drop(*drop)


def with_position(df: DataFrame, keys: Sequence[str] = ("client_id",), name: str = "seq") -> DataFrame:
    """Add ``name``: 1-based position of each row in its partition's (ts, event_id) order."""
    out = running_totals(df, {name: F.lit(1)}, keys, inclusive=True)
    return out.withColumn(name, F.col(name).cast("int"))


def neighbours(
    df: DataFrame,
    columns: Sequence[str],
    offsets: Sequence[int],
    keys: Sequence[str] = ("client_id",),
    seq: str = "seq",
) -> DataFrame:
    """Add ``<col>_<k>`` holding ``col`` of the row ``k`` positions earlier
    (``k > 0``) or ``-k`` positions later (``k < 0``); null past either end.

    Every row is sent once per offset to the position it serves, regrouped on
    the unique key (keys, position), and joined back: two evenly hashed
    shuffles whatever the size of a client.
    """
    keys = list(keys)
    shifted = df.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("__k"),
                        (F.col(seq) + F.lit(k)).alias("__pos"),
                        *[F.col(c).alias(c) for c in columns],
                    )
                    for k in offsets
                ]
            )
        ).alias("__s"),
    ).select(*keys, "__s.*")
    aggs = []
    for k in offsets:
        suffix = f"next{-k}" if k < 0 else f"prev{k}"
        for c in columns:
            aggs.append(F.max(F.when(F.col("__k") == k, F.col(c))).alias(f"{c}_{suffix}"))
    grouped = shifted.groupBy(*keys, F.col("__pos").alias(seq)).agg(*aggs)
    return df.join(grouped, keys + [seq], "left")


def sessions(purchases: DataFrame) -> DataFrame:
    """One row per (client_id, ts): item set, first item, size, and the next session's values."""
    sess = purchases.groupBy("client_id", "ts").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.min_by("item", "event_id").alias("first_item"),
        F.min("event_id").alias("first_event_id"),
        F.count(F.lit(1)).alias("n"),
    )
    w = Window.partitionBy("client_id").orderBy("ts")
    return (
        sess.withColumn("next_ts", F.lead("ts").over(w))
        .withColumn("next_items", F.lead("items").over(w))
        .withColumn("next_first_item", F.lead("first_item").over(w))
        .withColumn("prev_ts", F.lag("ts").over(w))
    )


def within_session(df: DataFrame) -> DataFrame:
    """Add the distinct items of earlier and of later purchases of the same session.

    Both are growing frames (the later items run over the reversed order), so
    a busy client-day costs linear time, and the sets are bounded by the
    catalogue.
    """
    part = Window.partitionBy("client_id", "ts")
    before = part.orderBy("event_id").rowsBetween(UNBOUNDED, -1)
    after = part.orderBy(F.desc("event_id")).rowsBetween(UNBOUNDED, -1)
    return df.withColumn("items_before", F.collect_set("item").over(before)).withColumn(
        "items_after", F.collect_set("item").over(after)
    )


def anchor_histories(purchases: DataFrame, anchors: DataFrame, vocabulary: Sequence[int]) -> DataFrame:
    """Every anchor purchase with ``history``: one entry per item of ``vocabulary``.

    ``anchors`` holds (client_id, event_id, ts) rows of ``purchases`` and may
    carry further columns, which are kept. An entry has ``candidate``,
    ``prior_count`` (the client's purchases of it strictly before the anchor in
    (ts, event_id) order) and ``last_ts``, the date of the latest of them (null
    if none).

    Counts before the anchor's day come from running totals over the client's
    days, counts earlier that same day from running totals inside the day, so
    no partition grows with a client's purchases. Only one row per purchase or
    day is shuffled, never one per anchor and item.
    """
    day = ["client_id", "ts"]
    bought = purchases.select(*day, "event_id", F.col("item").alias("__item"), F.lit(1).alias("__kind"))
    rows = bought.unionByName(anchors.withColumn("__kind", F.lit(0)), allowMissingColumns=True).repartition(*day)
    counts = F.array(*[F.count(F.when(F.col("__item") == int(v), 1)).cast("int") for v in vocabulary])
    days = rows.groupBy(*day).agg(counts.alias("__n"))
    w = Window.partitionBy("client_id").orderBy("ts").rowsBetween(UNBOUNDED, -1)
    places = range(len(vocabulary))
    before = days.select(
        *day,
        F.array(*[F.coalesce(F.sum(F.col("__n")[i]).over(w), F.lit(0)).cast("int") for i in places]).alias("__before"),
        F.array(*[F.max(F.when(F.col("__n")[i] > 0, F.col("ts"))).over(w) for i in places]).alias("__last"),
    )
    # An anchor sorts before the purchase of its own event.
    w_day = Window.partitionBy(*day).orderBy("event_id", "__kind").rowsBetween(UNBOUNDED, 0)
    today = F.array(*[F.count(F.when(F.col("__item") == int(v), 1)).over(w_day).cast("int") for v in vocabulary])
    found = rows.withColumn("__today", today).filter(F.col("__kind") == 0).join(before, day)
    entries = [
        F.struct(
            F.lit(int(v)).alias("candidate"),
            (F.col("__before")[i] + F.col("__today")[i]).alias("prior_count"),
            F.when(F.col("__today")[i] > 0, F.col("ts")).otherwise(F.col("__last")[i]).alias("last_ts"),
        )
        for i, v in enumerate(vocabulary)
    ]
    none = F.array().cast("array<struct<candidate:int,prior_count:int,last_ts:date>>")
    return found.select(*anchors.columns, (F.array(*entries) if entries else none).alias("history"))


def item_history(purchases: DataFrame, anchors: DataFrame, vocabulary: Sequence[int]) -> DataFrame:
    """The entries of :func:`anchor_histories` as rows: one per anchor and candidate item."""
    found = anchor_histories(purchases, anchors.select("client_id", "event_id", "ts"), vocabulary)
    return found.select("client_id", "event_id", "ts", F.inline("history"))


def vocabulary(purchases: DataFrame, column: str = "item", limit: int = 1_000) -> list[int]:
    """Sorted distinct items, frozen on the driver; bounded by the catalogue size."""
    rows = purchases.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} distinct {column} values; not a catalogue")
    return sorted(r[0] for r in rows if r[0] is not None)

