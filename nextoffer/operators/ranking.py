"""Scoring, ranking metrics, score fusion and candidate sampling.

A ranking query is one anchor purchase (``event_id``) with one row per
candidate product, so every per-query window holds at most the catalogue
size, whatever the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.functions.columns import md5_key

DRAW_BYTES = 8
METRICS = ("hr1", "hr3", "hr5", "mrr3", "mrr5", "ndcg3", "ndcg5")


def add_scores(cands: DataFrame, grid: DataFrame, pop: DataFrame) -> DataFrame:
    """Attach p = P(candidate | anchor item) and pop = candidate's purchase share.

    ``grid`` (item x item) and ``pop`` (one row per item) are catalogue-sized
    and broadcast.
    """
    g = F.broadcast(grid.select(F.col("from_item").alias("anchor_item"), F.col("to_item").alias("candidate"), "p"))
    po = F.broadcast(pop.select(F.col("item").alias("candidate"), "pop"))
    return (
        cands.join(g, ["anchor_item", "candidate"], "left")
        .join(po, "candidate", "left")
        .fillna(0.0, ["p", "pop"])
    )


def with_rank(df: DataFrame, score: str, query: Sequence[str] = ("event_id",), name: str = "rank") -> DataFrame:
    """1-based ordinal rank by score descending, ties by smaller candidate.

    An offer with two policyholders yields two anchors with one event_id;
    client_id settles the order between their otherwise equal rows.
    """
    order = [F.desc(score), "candidate"] + (["client_id"] if "client_id" in df.columns else [])
    w = Window.partitionBy(*query).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def _idcg(k: int, positives: Column) -> Column:
    expr = F.lit(0.0)
    total = 0.0
    for i in range(1, k + 1):
        total += 1.0 / math.log2(i + 1)
        expr = F.when(positives >= i, F.lit(total)).otherwise(expr)
    return expr


def per_query(ranked: DataFrame, query: Sequence[str] = ("event_id",), extra: Sequence[Column] = ()) -> DataFrame:
    """One row per query: hit, reciprocal-rank and NDCG values at 1, 3 and 5."""
    pos = F.col("label") == 1
    gain = F.when(pos, 1.0 / F.log2(F.col("rank") + 1))
    q = ranked.groupBy(*query).agg(
        F.min(F.when(pos, F.col("rank"))).alias("best"),
        F.sum(F.col("label")).alias("positives"),
        F.sum(F.when(F.col("rank") <= 3, gain)).alias("dcg3"),
        F.sum(F.when(F.col("rank") <= 5, gain)).alias("dcg5"),
        F.max(F.when(pos & (F.col("same_as_current") == 1), 1).otherwise(0)).alias("renewal"),
        *extra,
    )
    return _with_metrics(q)


def query_lists(df: DataFrame, columns: Sequence[str] = (), query: Sequence[str] = ("event_id",)) -> DataFrame:
    """One row per query with its ``candidates``: structs of candidate, client, label, renewal flag and ``columns``.

    Several orders of the same candidates are then judged within a row, see
    :func:`per_query_list`, instead of sorting every candidate again for each.
    """
    names = ["candidate", *[c for c in ("client_id",) if c in df.columns and c not in query], "label", "same_as_current", *columns]
    return df.groupBy(*query).agg(F.collect_list(F.struct(*names)).alias("candidates"))


def per_query_list(lists: DataFrame, place: Callable[[Column], Column]) -> DataFrame:
    """The metrics of :func:`per_query` for candidates ordered by ``place`` (of one struct), smallest first.

    Equal places are ordered as in :func:`with_rank`.
    """
    ordered = F.sort_array(F.transform("candidates", lambda c: F.struct(place(c).alias("place"), c.alias("c"))))
    x = lists.withColumn("__labels", F.transform(ordered, lambda c: c["c"]["label"]))
    renews = F.exists("candidates", lambda c: (c["label"] == 1) & (c["same_as_current"] == 1))

    def dcg(k: int) -> Column:
        gains = [F.when(F.get("__labels", F.lit(i)) == 1, 1.0 / math.log2(i + 2)).otherwise(0.0) for i in range(k)]
        return sum(gains[1:], gains[0])

    return _with_metrics(
        x.select(
            *[c for c in lists.columns if c != "candidates"],
            F.nullif(F.array_position("__labels", 1), F.lit(0)).alias("best"),
            F.size(F.filter("__labels", lambda v: v == 1)).cast("long").alias("positives"),
            dcg(3).alias("dcg3"),
            dcg(5).alias("dcg5"),
            renews.cast("int").alias("renewal"),
        )
    )


def _with_metrics(q: DataFrame) -> DataFrame:
    best = F.col("best")
    cols = {}
    for k in (1, 3, 5):
        cols[f"hr{k}"] = F.coalesce((best <= k).cast("double"), F.lit(0.0))
    for k in (3, 5):
        cols[f"mrr{k}"] = F.when(best <= k, 1.0 / best).otherwise(0.0)
        cols[f"ndcg{k}"] = F.when(
            F.col("positives") > 0, F.coalesce(F.col(f"dcg{k}"), F.lit(0.0)) / _idcg(k, F.col("positives"))
        )
    return q.select("*", *[v.alias(k) for k, v in cols.items()])


def summarize(pq: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Long rows (group..., metric, value, queries): means over queries.

    HR and MRR average over all queries; NDCG over queries with a positive.
    """
    aggs = []
    for m in METRICS:
        aggs.append(F.avg(m).alias(m))
        aggs.append(F.count(m).alias(f"n_{m}"))
    s = pq.groupBy(*group).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"n_{m}").alias("queries"))
                for m in METRICS
            ]
        )
    )
    return s.select(*group, rows.alias("r")).select(*group, "r.metric", "r.value", "r.queries")


def sliced_metrics(pq: DataFrame) -> DataFrame:
    """Metrics for 'all', 'renewal' and 'cross_sell' queries, plus the tuning objective.

    One rollup over the per-query table yields the overall and per-slice rows.
    """
    pq = pq.withColumn("slice", F.when(F.col("renewal") == 1, "renewal").otherwise("cross_sell"))
    aggs = [F.count(F.lit(1)).alias("n_queries")]
    for m in METRICS:
        aggs += [F.avg(m).alias(m), F.count(m).alias(f"n_{m}")]
    s = pq.rollup("slice").agg(*aggs).withColumn("slice", F.coalesce("slice", F.lit("all")))
    rows = [
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"n_{m}").alias("queries"))
        for m in METRICS
    ]
    objective = F.struct(
        F.lit("objective").alias("metric"),
        (0.4 * F.col("hr3") + 0.6 * F.col("ndcg3")).alias("value"),
        F.col("n_queries").alias("queries"),
    )
    all_rows = F.when(F.col("slice") == "all", F.array(*rows, objective)).otherwise(F.array(*rows))
    return s.select("slice", F.explode(all_rows).alias("r")).select("slice", "r.metric", "r.value", "r.queries")


def normalize(df: DataFrame, score: str, name: str, query: Sequence[str] = ("event_id",), constant: float = 0.0) -> DataFrame:
    """Min-max scale ``score`` within each query; a constant query gives ``constant``."""
    w = Window.partitionBy(*query)
    lo, hi = F.min(score).over(w), F.max(score).over(w)
    return df.withColumn(name, F.when(hi > lo, (F.col(score) - lo) / (hi - lo)).otherwise(F.lit(constant)))


def softmax(df: DataFrame, score: str, name: str, query: Sequence[str] = ("event_id",), temperature: float = 1.0) -> DataFrame:
    """Max-shifted softmax of ``score`` within each query."""
    w = Window.partitionBy(*query)
    e = F.exp((F.col(score) - F.max(score).over(w)) / temperature)
    return df.withColumn("__e", e).withColumn(name, F.col("__e") / F.sum("__e").over(w)).drop("__e")


def rank_fusion(df: DataFrame, weights: dict[str, float], k: int = 60, query: Sequence[str] = ("event_id",)) -> DataFrame:
    """Reciprocal rank fusion: sum of w / (k + rank) over scorers with non-zero weight."""
    out = df
    total = F.lit(0.0)
    for score, w in weights.items():
        out = with_rank(out, score, query, name=f"rank_{score}")
        if w != 0:
            total = total + F.lit(w) / (k + F.col(f"rank_{score}"))
    return out.withColumn("rrf", total)


def linear_blend(df: DataFrame, weights: dict[str, float], query: Sequence[str] = ("event_id",)) -> DataFrame:
    """Weighted sum of per-query min-max normalised scores."""
    out = df
    total = F.lit(0.0)
    for score, w in weights.items():
        out = normalize(out, score, f"norm_{score}", query)
        total = total + F.lit(w) * F.col(f"norm_{score}")
    return out.withColumn("blend", total)


def sample_negatives(df: DataFrame, n_hard: int = 3, n_random: int = 2, score: str = "p") -> DataFrame:
    """All positives, the ``n_hard`` highest-scored negatives and ``n_random`` seeded draws."""
    neg = F.col("label") == 0
    w_hard = Window.partitionBy("event_id", "label").orderBy(F.desc(score), "candidate")
    w_rand = Window.partitionBy("event_id", "label").orderBy(md5_key("event_id", "candidate"), "candidate")
    x = df.withColumn("__h", F.row_number().over(w_hard)).withColumn("__r", F.row_number().over(w_rand))
    return x.filter((F.col("label") == 1) | (neg & ((F.col("__h") <= n_hard) | (F.col("__r") <= n_random)))).drop(
        "__h", "__r"
    )


def rankable(df: DataFrame) -> DataFrame:
    """Queries with at least two candidates and at least one positive."""
    q = df.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("positives")
    )
    return q.filter((F.col("candidates") >= 2) & (F.col("positives") >= 1))


def query_weights(df: DataFrame, renewal_weight: float = 0.3) -> DataFrame:
    """Weight ``renewal_weight`` for queries whose positives include the current product."""
    q = df.groupBy("event_id").agg(
        F.max(((F.col("label") == 1) & (F.col("same_as_current") == 1)).cast("int")).alias("is_renewal_query")
    )
    return q.withColumn(
        "weight", F.when(F.col("is_renewal_query") == 1, F.lit(renewal_weight)).otherwise(F.lit(1.0))
    )


def smallest_by_hash(df: DataFrame, quota: int, hash_col: str, tie: str, prefix: int = 3) -> DataFrame:
    """The ``quota`` rows with the smallest hex hash (ties by ``tie``), exactly.

    Rows are bucketed by the hash's leading hex digits (uniform buckets); the
    bucket counts locate the boundary bucket, and only that bucket is ranked.
    No step holds more than one bucket.
    """
    b = df.withColumn("__b", F.substring(hash_col, 1, prefix))
    counts = sorted((r["__b"], r["n"]) for r in b.groupBy("__b").agg(F.count(F.lit(1)).alias("n")).collect())
    below, boundary, need = [], None, quota
    for bucket, n in counts:
        if need <= 0:
            break
        if n <= need:
            below.append(bucket)
            need -= n
        else:
            boundary = bucket
            break
    whole = b.filter(F.col("__b").isin(below)) if below else b.limit(0)
    if boundary is None or need <= 0:
        return whole.drop("__b")
    w = Window.partitionBy("__b").orderBy(hash_col, tie)
    part = b.filter(F.col("__b") == boundary).withColumn("__r", F.row_number().over(w))
    return whole.unionByName(part.filter(F.col("__r") <= need).drop("__r")).drop("__b")


def downsample_renewals(weights: DataFrame, keep: float = 0.4) -> DataFrame:
    """Keep floor(keep * n) renewal queries with the smallest seeded hash, and all cross-sell queries."""
    ren = weights.filter(F.col("is_renewal_query") == 1).withColumn("__h", md5_key("event_id"))
    quota = int(math.floor(keep * ren.count()))
    kept_ren = smallest_by_hash(ren, quota, "__h", "event_id").select(
        "event_id", F.lit("renewal").alias("kind")
    )
    cross = weights.filter(F.col("is_renewal_query") == 0).select("event_id", F.lit("cross_sell").alias("kind"))
    return kept_ren.unionByName(cross)


def auc_by_group(df: DataFrame, group: str, score: str) -> DataFrame:
    """ROC AUC per group (ties count one half) from per-score positive/negative counts."""
    c = df.groupBy(group, score).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg"),
    )
    w = Window.partitionBy(group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    a = c.groupBy(group).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )
    return a.select(
        group,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        "positives",
        "negatives",
    )


def objective_v11(sliced: DataFrame, min_cross_sell: int = 10) -> DataFrame:
    """Alternative tuning objective over sliced metrics, as one row.

    0.4 HR@1 + 0.2 HR@1(cross-sell) + 0.2 HR@1(renewal) + 0.2 NDCG@3
    - 0.3 max(0, HR@1(renewal) - HR@1(cross-sell) - 0.15); NDCG@3 alone when
    there are at most ``min_cross_sell`` cross-sell queries.
    """

    def pick(slice_: str, metric: str, col: str = "value") -> Column:
        return F.max(F.when((F.col("slice") == slice_) & (F.col("metric") == metric), F.col(col)))

    m = sliced.agg(
        pick("all", "hr1").alias("hr1"),
        pick("cross_sell", "hr1").alias("hr1_cross"),
        pick("renewal", "hr1").alias("hr1_renewal"),
        pick("all", "ndcg3").alias("ndcg3"),
        pick("cross_sell", "hr1", "queries").alias("n_cross"),
    )
    hc, hr = F.coalesce("hr1_cross", F.lit(0.0)), F.coalesce("hr1_renewal", F.lit(0.0))
    full = (
        0.4 * F.col("hr1") + 0.2 * hc + 0.2 * hr + 0.2 * F.col("ndcg3")
        - 0.3 * F.greatest(F.lit(0.0), hr - hc - 0.15)
    )
    return m.select(
        F.when(F.coalesce("n_cross", F.lit(0)) <= min_cross_sell, F.col("ndcg3")).otherwise(full).alias("objective")
    )


def random_baseline(df: DataFrame, runs: int = 20, query: Sequence[str] = ("event_id",)) -> DataFrame:
    """Metrics of seeded random orderings, averaged over ``runs`` draws (one plan for all runs).

    A candidate's draws are kept as one run of bytes, ``DRAW_BYTES`` for each.
    """
    key = [*[F.col(q).cast("string") for q in query], F.col("candidate").cast("string")]
    draws = [F.substring(F.md5(F.concat_ws("|", F.lit(str(run)), *key)), 1, 2 * DRAW_BYTES) for run in range(1, runs + 1)]
    x = query_lists(df.withColumn("draws", F.unhex(F.concat(*draws))), ["draws"], query)
    x = x.withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(1 + DRAW_BYTES * (runs - 1)), F.lit(DRAW_BYTES))))
    drawn = per_query_list(x, lambda c: F.substring(c["draws"], F.col("at"), F.lit(DRAW_BYTES)))
    per_run = summarize(drawn, ["at"])
    return per_run.groupBy("metric").agg(F.avg("value").alias("value"), F.max("queries").alias("queries"))


def ownership_slices(ranked: DataFrame) -> DataFrame:
    """Metrics per ownership slice of the query's positives: 'owned' (all bought
    products were held before the anchor), 'unowned' (none were) or 'mixed'.

    Queries without a positive form their own slice 'no_positive' (hit rate and
    MRR 0, no NDCG).
    """
    held_pos = F.sum(F.when((F.col("label") == 1) & (F.col("cand_had") == 1), 1).otherwise(0)).alias("held_pos")
    pq = per_query(ranked, extra=[held_pos])
    slice_ = (
        F.when(F.col("positives") == 0, "no_positive")
        .when(F.col("held_pos") == F.col("positives"), "owned")
        .when(F.col("held_pos") == 0, "unowned")
        .otherwise("mixed")
    )
    return summarize(pq.withColumn("slice", slice_), ["slice"])
