"""Temporal folds and train/test splits.

Fold bounds are derived from per-day purchase counts, so the fold search
reads a table bounded by the number of dates, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.functions.columns import md5_bucket
from nextoffer.operators.quantiles import exact_quantiles


def daily_counts(p: DataFrame) -> DataFrame:
    return p.groupBy("ts").agg(F.count(F.lit(1)).alias("n"))


def _fold_counts(days: DataFrame, bounds: DataFrame) -> DataFrame:
    """Train and validation row counts per (cutoff, val_end); bounds is a small table."""
    b = F.broadcast(bounds)  # one row per candidate fold
    x = days.join(b, days["ts"] < b["val_end"])
    return x.groupBy("cutoff", "val_end").agg(
        F.sum(F.when(F.col("ts") < F.col("cutoff"), F.col("n")).otherwise(0)).alias("train_rows"),
        F.sum(
            F.when((F.col("ts") >= F.col("cutoff")) & (F.col("ts") < F.col("val_end")), F.col("n")).otherwise(0)
        ).alias("val_rows"),
    )


def temporal_folds(
    p: DataFrame,
    val_months: int = 3,
    min_train_months: int = 6,
    step_months: int = 3,
    min_train: int = 500,
    min_val: int = 100,
) -> DataFrame:
    """Expanding-window folds with month-start cutoffs; the last of two or more is the holdout."""
    days = daily_counts(p)
    start = F.add_months(F.min("ts"), min_train_months)
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    end = F.add_months(F.max("ts"), -val_months)
    spec = days.agg(first.alias("first"), end.alias("end"))
    cutoffs = spec.select(
        F.explode(
            F.when(
                F.col("first") <= F.col("end"),
                F.sequence("first", "end", F.expr(f"make_interval(0, {step_months})")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("cutoff")
    ).withColumn("val_end", F.add_months("cutoff", val_months))
    counts = _fold_counts(days, cutoffs)
    kept = counts.filter((F.col("train_rows") >= min_train) & (F.col("val_rows") >= min_val))
    w = Window.orderBy("cutoff")  # at most one row per candidate cutoff
    kept = kept.withColumn("fold", F.row_number().over(w).cast("int")).withColumn(
        "n_folds", F.count(F.lit(1)).over(Window.partitionBy())
    )
    return kept.select(
        "fold",
        "cutoff",
        "val_end",
        ((F.col("fold") == F.col("n_folds")) & (F.col("n_folds") >= 2)).alias("is_holdout"),
        F.col("train_rows").cast("long").alias("train_rows"),
        F.col("val_rows").cast("long").alias("val_rows"),
    )


def equal_span_folds(p: DataFrame, n: int = 4, min_train: int = 500, min_val: int = 100) -> DataFrame:
    """Expanding folds of floor(span / (n + 1)) days; each keeps its index."""
    days = daily_counts(p)
    spec = days.agg(F.min("ts").alias("lo"), F.datediff(F.max("ts"), F.min("ts")).alias("d"))
    span = F.floor(F.col("d") / (n + 1)).cast("int")
    bounds = spec.select(
        "lo", span.alias("span"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("fold")
    ).select(
        "fold",
        F.date_add("lo", F.col("fold") * F.col("span")).alias("cutoff"),
        F.date_add("lo", (F.col("fold") + 1) * F.col("span")).alias("val_end"),
    )
    counts = _fold_counts(days, bounds).join(bounds, ["cutoff", "val_end"])
    return counts.filter((F.col("train_rows") >= min_train) & (F.col("val_rows") >= min_val)).select(
        F.col("fold").cast("int").alias("fold"),
        "cutoff",
        "val_end",
        F.col("train_rows").cast("long").alias("train_rows"),
        F.col("val_rows").cast("long").alias("val_rows"),
    )


def assign_validation_fold(p: DataFrame, folds: DataFrame) -> DataFrame:
    """Attach the fold whose validation window holds each row (windows do not overlap)."""
    f = F.broadcast(folds.select("fold", "cutoff", "val_end"))  # a handful of folds
    return p.join(f, (p["ts"] >= f["cutoff"]) & (p["ts"] < f["val_end"]))


def training_rows(p: DataFrame, folds: DataFrame) -> DataFrame:
    """Every row once per fold it trains (ts < cutoff); use only on aggregated input."""
    f = F.broadcast(folds.select("fold", "cutoff"))
    return p.join(f, p["ts"] < f["cutoff"])


def quantile_split(p: DataFrame, offers: DataFrame, q: float = 0.8) -> DataFrame:
    """Split on the q-quantile of cover start; rows with no cover start are left out.

    Adds ``valid_from`` and ``is_test`` (cover start after the quantile).
    """
    o = offers.dropDuplicates(["offer_id"]).select(F.col("offer_id").alias("event_id"), "valid_from")
    x = p.join(o, "event_id").filter(F.col("valid_from").isNotNull())
    micros = F.unix_micros(F.col("valid_from").cast("timestamp")).cast("double")
    cut = F.lit(exact_quantiles(x, micros, [q]).get(None, [None])[0]).cast("double")
    return x.withColumn("is_test", micros > cut)


def date_quantile_split(p: DataFrame, offers: DataFrame, q: float = 0.8) -> DataFrame:
    x = quantile_split(p, offers, q)
    return x.groupBy("client_id").agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
    ).withColumn("evaluable", (F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def random_split(p: DataFrame, train_share: int = 80) -> DataFrame:
    """Seeded client split from an MD5 of the key; independent of row order."""
    c = p.select("client_id").distinct()
    return c.select(
        "client_id",
        F.when(md5_bucket("client_id") % 100 < train_share, "train").otherwise("test").alias("side"),
    )


def screen_folds(p: DataFrame, folds: DataFrame, min_sessions: int = 300, max_drift: float = 0.10) -> DataFrame:
    """Validation sessions and train-vs-validation product-mix drift per fold.

    Both come from (day, item) and per-day session counts, bounded by dates.
    """
    day_item = p.groupBy("ts", "item").agg(F.count(F.lit(1)).alias("n"))
    day_sessions = p.select("client_id", "ts").distinct().groupBy("ts").agg(F.count(F.lit(1)).alias("s"))
    f = F.broadcast(folds.select("fold", "cutoff", "val_end"))
    x = day_item.join(f, day_item["ts"] < f["val_end"]).withColumn(
        "side",
        F.when(F.col("ts") < F.col("cutoff"), "train").when(F.col("ts") < F.col("val_end"), "val"),
    ).filter(F.col("side").isNotNull())
    per = x.groupBy("fold", "side", "item").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("fold", "side")
    per = per.withColumn("share", F.col("n") / F.sum("n").over(w))
    tr = per.filter(F.col("side") == "train").select("fold", "item", F.col("share").alias("se"))
    va = per.filter(F.col("side") == "val").select("fold", "item", F.col("share").alias("sa"))
    drift = tr.join(va, ["fold", "item"]).groupBy("fold").agg(F.avg(F.abs(F.col("sa") - F.col("se"))).alias("drift"))
    sess = (
        day_sessions.join(f, (day_sessions["ts"] >= f["cutoff"]) & (day_sessions["ts"] < f["val_end"]))
        .groupBy("fold")
        .agg(F.sum("s").alias("val_sessions"))
    )
    out = folds.select("fold").join(sess, "fold", "left").join(drift, "fold", "left")
    return out.select(
        "fold",
        F.coalesce("val_sessions", F.lit(0)).cast("long").alias("val_sessions"),
        "drift",
        (
            (F.coalesce("val_sessions", F.lit(0)) >= min_sessions)
            & F.coalesce(F.col("drift") <= max_drift, F.lit(False))
        ).alias("kept"),
    )


def split_overlap(p: DataFrame, cutoff: str) -> DataFrame:
    """Validation items unseen in training, and new vs returning validation clients."""
    c = F.to_date(F.lit(cutoff))
    tr, va = p.filter(F.col("ts") < c), p.filter(F.col("ts") >= c)
    unseen = va.select("item").distinct().join(tr.select("item").distinct(), "item", "left_anti")
    items = unseen.agg(F.array_sort(F.collect_list("item")).alias("unseen_items"))
    vc = va.select("client_id").distinct()
    tc = tr.select("client_id").distinct().withColumn("seen", F.lit(1))
    joined = vc.join(tc, "client_id", "left")
    return items.select(
        "unseen_items",
        joined.select(F.count_if(F.col("seen").isNull())).scalar().alias("new_clients"),
        joined.select(F.count_if(F.col("seen").isNotNull())).scalar().alias("returning_clients"),
    )
