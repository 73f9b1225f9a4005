"""Jobs: scored candidate sets, ranking metrics, fusion, sampling, folds and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextoffer.operators import backtest as bt
from nextoffer.operators import folds as fd
from nextoffer.operators import ranking as rk
from nextoffer.operators.clients import client_dimension
from nextoffer.operators.purchases import purchase_geography
from nextoffer.operators.stats import global_popularity
from nextoffer.operators.transitions import decayed_transitions, transition_grid
from nextoffer.operators.sequence import vocabulary
from nextoffer.plans.base import PURCHASES_CTE, candidate_buckets, materialized, purchases, source_stamp
from nextoffer.plans.features import CANDIDATES_CTE, candidates
from nextoffer.sources.scratch import stored
from nextoffer.sources.tables import load

SPLIT_DATE = "2024-01-01"


def scored_candidates(p: DataFrame, partitions: int | None = None) -> DataFrame:
    """Candidate rows with p (decayed transition from the anchor item), pop, and rank by p."""
    vocab = vocabulary(p)
    grid = transition_grid(decayed_transitions(p), vocab)
    s = rk.add_scores(candidates(p, partitions), grid, global_popularity(p))
    return rk.with_rank(s, "p")


# Bump when candidate or scoring rules change, so stored copies are rebuilt.
SCORED_VERSION = 2


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored candidate rows of the source, materialised once per source version.

    Fifteen evaluation and fusion jobs read this table; building it once cuts
    their lineage at the largest intermediate (anchors x catalogue). Its rows
    are bucketed by query, so ranking and scaling inside a query shuffle nothing.
    """
    p = purchases(spark, source_dir)
    n = candidate_buckets(p, len(vocabulary(p)))
    stamp = f"{source_stamp(spark, source_dir)}-{SCORED_VERSION}"
    return materialized(spark, "scored_candidates", stamp, lambda: scored_candidates(p, n), buckets=("event_id", n))


def ranking_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR, MRR and NDCG at 1/3/5 overall, for renewal and cross-sell queries, plus the objective."""
    query = ["client_id", "event_id"]
    return rk.sliced_metrics(rk.per_query(rk.with_rank(_scored(spark, source_dir), "p", query), query))


def baseline_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transition ranking against popularity, always-renew and random (mean of 20 seeded runs).

    One row per (scorer, metric) over all scored queries, with the
    transition scorer's lift over that scorer (its value divided by the
    scorer's) and the extra hits it brings (value difference x queries).
    """
    s = _scored(spark, source_dir)
    lists = rk.query_lists(s, ["p", "pop"])
    out = None
    for name, col in (("transitions", "p"), ("popularity", "pop"), ("renewal", "same_as_current")):
        m = rk.summarize(rk.per_query_list(lists, lambda c, col=col: 0.0 - c[col])).select(F.lit(name).alias("scorer"), "*")
        out = m if out is None else out.unionByName(m)
    out = out.unionByName(rk.random_baseline(s).select(F.lit("random").alias("scorer"), "metric", "value", "queries"))
    trans = out.filter(F.col("scorer") == "transitions").select("metric", F.col("value").alias("t"))
    return out.join(F.broadcast(trans), "metric").select(
        "scorer",
        "metric",
        "value",
        "queries",
        F.when(F.col("value") > 0, F.col("t") / F.col("value")).alias("transitions_lift"),
        ((F.col("t") - F.col("value")) * F.col("queries")).alias("transitions_extra_hits"),
    )


def ownership_sliced_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transition-ranking metrics for queries whose purchases were all, some or none previously held."""
    return rk.ownership_slices(_scored(spark, source_dir))


def tuning_objective_v11(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alternative (hit-rate weighted, renewal-penalised) objective of the transition ranking."""
    return rk.objective_v11(rk.sliced_metrics(rk.per_query(_scored(spark, source_dir))))


def auc_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC of the transition score per candidate product, plus their mean."""
    per = rk.auc_by_group(_scored(spark, source_dir), "candidate", "p")
    mean = per.agg(F.avg("auc").alias("auc")).select(
        F.lit(None).cast("int").alias("candidate"),
        "auc",
        F.lit(None).cast("long").alias("positives"),
        F.lit(None).cast("long").alias("negatives"),
    )
    return per.unionByName(mean)


def rank_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of the best positive's rank with the cumulative hit rate."""
    s = _scored(spark, source_dir)
    best = s.filter(F.col("label") == 1).groupBy("event_id").agg(F.min("rank").alias("best_rank"))
    h = best.groupBy("best_rank").agg(F.count(F.lit(1)).alias("queries"))
    total = best.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy("best_rank").rowsBetween(Window.unboundedPreceding, 0)  # one row per rank value
    return h.withColumn("cum_hit_rate", F.sum("queries").over(w) / total).select(
        F.col("best_rank").cast("int").alias("best_rank"), "queries", "cum_hit_rate"
    )


def prediction_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-one picks against actual purchases per product.

    Queries are counted, not rows: an offer with two policyholders has two
    rows per product in one query.
    """
    first, bought = F.col("rank") == 1, F.col("label") == 1
    s = _scored(spark, source_dir)
    told = s.filter(first | bought).groupBy(F.col("candidate").alias("item"), "event_id").agg(
        F.max(first.cast("int")).alias("picked"), F.max(bought.cast("int")).alias("actual"), F.max((first & bought).cast("int")).alias("hit")
    )
    # Products that are neither picked nor bought in any query have a row of zeros.
    items = s.select(F.col("candidate").alias("item"), *[F.lit(0).alias(c) for c in ("picked", "actual", "hit")]).distinct()
    g = told.drop("event_id").unionByName(items).groupBy("item").agg(
        F.sum("picked").alias("picked"), F.sum("actual").alias("actual"), F.sum("hit").alias("hits")
    )
    return g.select(
        "item", "picked", "actual", "hits",
        (F.col("actual") - F.col("hits")).alias("missed"),
        (F.col("picked") - F.col("hits")).alias("over_picked"),
    )


AUDITED_FEATURES = ("p", "same_as_current", "cand_prior_count", "cand_had")


def feature_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation with the label, per-class means and non-zero share of candidate features."""
    s = _scored(spark, source_dir)
    aggs = []
    for f in AUDITED_FEATURES:
        x = F.col(f).cast("double")
        aggs += [
            F.corr(x, F.col("label").cast("double")).alias(f"{f}__corr"),
            F.avg(F.when(F.col("label") == 1, x)).alias(f"{f}__pos"),
            F.avg(F.when(F.col("label") == 0, x)).alias(f"{f}__neg"),
            F.avg((x != 0).cast("double")).alias(f"{f}__nz"),
        ]
    one = s.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.when(~F.isnan(F.col(f"{f}__corr")), F.col(f"{f}__corr")).alias("corr"),
                    F.col(f"{f}__pos").alias("mean_pos"),
                    F.col(f"{f}__neg").alias("mean_neg"),
                    F.col(f"{f}__nz").alias("nonzero_share"),
                )
                for f in AUDITED_FEATURES
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


def label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positives per query, empty queries, label rate and renewal share of the candidate set."""
    c = candidates(purchases(spark, source_dir))
    q = c.groupBy("event_id").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
    pos = F.col("label") == 1
    return c.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pos).alias("positives"),
        F.count_if(pos & (F.col("same_as_current") == 1)).alias("renewals"),
    ).select(
        q.select(F.count(F.lit(1))).scalar().alias("queries"),
        "rows",
        q.select(F.avg("pos").cast("double")).scalar().alias("mean_positives"),
        q.select(F.count_if(F.col("pos") == 0)).scalar().alias("empty_queries"),
        (F.col("positives") / F.col("rows")).alias("label_rate"),
        (F.col("renewals") / F.col("positives")).alias("renewal_share"),
    )


def score_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max normalised transition score within each query."""
    return rk.normalize(_scored(spark, source_dir), "p", "norm_p").select("event_id", "candidate", "norm_p")


def softmax_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-query softmax probabilities of the transition score (temperature 1)."""
    return rk.softmax(_scored(spark, source_dir), "p", "prob").select("event_id", "candidate", "prob")


def rank_fusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reciprocal rank fusion (k = 60) of transition and popularity rankings."""
    f = rk.rank_fusion(_scored(spark, source_dir), {"p": 0.5, "pop": 0.5}, k=60, query=["client_id", "event_id"])
    return f.select("client_id", "event_id", "candidate", "rank_p", "rank_pop", "rrf")


def linear_blend(spark: SparkSession, source_dir: str) -> DataFrame:
    """0.7 x normalised transition score + 0.3 x normalised popularity."""
    return rk.linear_blend(_scored(spark, source_dir), {"p": 0.7, "pop": 0.3}).select("event_id", "candidate", "blend")


def blend_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR@3 and NDCG@3 of the linear blend for w = 0.0, 0.1, ..., 1.0."""
    s = rk.normalize(rk.normalize(_scored(spark, source_dir), "p", "norm_p"), "pop", "norm_pop")
    grid = F.array(*[F.lit(round(i / 10, 1)) for i in range(11)])
    x = rk.query_lists(s, ["norm_p", "norm_pop"]).withColumn("w", F.explode(grid))
    w = F.col("w")
    pq = rk.per_query_list(x, lambda c: 0.0 - (w * c["norm_p"] + (1 - w) * c["norm_pop"]))
    return pq.groupBy("w").agg(F.avg("hr3").alias("hr3"), F.avg("ndcg3").alias("ndcg3"))


def negative_sampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positives, three hardest negatives and two seeded random negatives per query."""
    return rk.sample_negatives(_scored(spark, source_dir)).select("event_id", "candidate", "label", "p")


def rankable_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled queries with at least two candidates and a positive."""
    return rk.rankable(rk.sample_negatives(_scored(spark, source_dir)))


def query_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight 0.3 for renewal queries, 1 otherwise."""
    return rk.query_weights(candidates(purchases(spark, source_dir)))


def renewal_downsampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """40% of renewal queries chosen by seeded hash, and all cross-sell queries."""
    # Counted, split and listed: read several times, worked out once.
    return rk.downsample_renewals(stored(rk.query_weights(candidates(purchases(spark, source_dir))), "query-weights"))


def precision_at_k(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Precision@3 of unowned popularity picks on the later side of the 80% cover-start split."""
    p = purchases(spark, source_dir)
    x = fd.quantile_split(p, load(spark, source_dir, "offers"))
    split = x.groupBy("client_id").agg(
        F.count_if(~F.col("is_test")).alias("tr"), F.count_if(F.col("is_test")).alias("te")
    )
    clients = split.filter((F.col("tr") > 0) & (F.col("te") > 0)).select("client_id")
    pop = x.filter(~F.col("is_test")).groupBy("item").agg(F.count(F.lit(1)).alias("pop"))
    vocab = vocabulary(p)
    cands = clients.select("client_id", F.explode(F.array(*[F.lit(v) for v in vocab])).alias("item"))
    held = x.filter(~F.col("is_test")).select("client_id", "item").distinct()
    cands = cands.join(held, ["client_id", "item"], "left_anti").join(F.broadcast(pop), "item", "left")
    w = Window.partitionBy("client_id").orderBy(F.desc_nulls_last("pop"), "item")  # <= catalogue rows
    top = cands.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k)
    bought = x.filter(F.col("is_test")).select("client_id", "item").distinct().withColumn("hit", F.lit(1))
    per = top.join(bought, ["client_id", "item"], "left").groupBy("client_id").agg(
        (F.count("hit") / k).alias("precision")
    )
    per = clients.join(per, "client_id", "left").fillna(0.0, ["precision"])
    return per.agg(F.avg("precision").alias("precision"), F.count(F.lit(1)).alias("clients"))


def temporal_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expanding temporal folds with 3-month validation windows and a holdout."""
    return fd.temporal_folds(purchases(spark, source_dir))


def equal_span_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four expanding folds of equal day spans."""
    return fd.equal_span_folds(purchases(spark, source_dir))


def date_quantile_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client rows on each side of the 80% cover-start quantile."""
    return fd.date_quantile_split(purchases(spark, source_dir), load(spark, source_dir, "offers"))


def random_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 80/20 client split."""
    return fd.random_split(purchases(spark, source_dir))


def fold_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation sessions and product-mix drift per temporal fold, with the keep decision."""
    p = purchases(spark, source_dir)
    return fd.screen_folds(p, fd.temporal_folds(p))


def split_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation products unseen in training, new and returning clients."""
    return fd.split_overlap(purchases(spark, source_dir), SPLIT_DATE)


def category_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared sorted code dictionary for item and municipality, null coded -1."""
    parties = load(spark, source_dir, "offer_parties")
    roles = load(spark, source_dir, "party_roles")
    p = purchase_geography(parties, roles, purchases(spark, source_dir))
    out = None
    for feat in ("item", "municipality"):
        vals = p.select(F.col(feat).alias("v")).filter(F.col("v").isNotNull()).distinct()
        # The dictionary is as large as the feature's distinct values.
        coded = vals.withColumn("code", (F.dense_rank().over(Window.orderBy("v")) - 1).cast("int")).select(
            F.lit(feat).alias("feature"), F.col("v").cast("string").alias("value"), "code"
        )
        null_row = spark.range(1).select(
            F.lit(feat).alias("feature"), F.lit(None).cast("string").alias("value"), F.lit(-1).alias("code")
        )
        part = coded.unionByName(null_row)
        out = part if out is None else out.unionByName(part)
    return out


def transition_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-fold metrics of transition, popularity and always-renew scorers; written as a table."""
    from nextoffer.plans.base import write_table

    p = purchases(spark, source_dir)
    folds = fd.temporal_folds(p)
    return write_table(bt.transition_backtest(p, folds), "transition_backtest")


def segment_transition_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-fold metrics of transitions fitted per client segment against those of all clients."""
    parties, roles = load(spark, source_dir, "offer_parties"), load(spark, source_dir, "party_roles")
    p = purchase_geography(parties, roles, purchases(spark, source_dir))
    clients = client_dimension(load(spark, source_dir, "client_master")).select("client_id", "age_band", "owner_type")
    return bt.segment_backtest(p, clients, fd.temporal_folds(p))


def cv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back-test metrics summarised over folds, without fold 1 and the holdout."""
    p = purchases(spark, source_dir)
    folds = fd.temporal_folds(p)
    return bt.cv_summary(bt.transition_backtest(p, folds), folds)


_SCORED = CANDIDATES_CTE + """,
ordered AS (
    SELECT *, lead(item) OVER w AS next_item, lead(ts) OVER w AS next_ts
    FROM purchases WINDOW w AS (PARTITION BY client_id ORDER BY ts, event_id)
),
decayed AS (
    SELECT item AS from_item, next_item AS to_item,
        sum(pow(2.0, -date_diff('day', next_ts, (SELECT max(ts) FROM purchases)) / 365.0)) AS weight
    FROM ordered WHERE next_item IS NOT NULL GROUP BY ALL
),
trans AS (SELECT from_item, to_item, weight / sum(weight) OVER (PARTITION BY from_item) AS prob FROM decayed),
pop AS (SELECT item, count(*) / (SELECT count(*) FROM purchases) AS pop FROM purchases GROUP BY item),
scored0 AS (
    SELECT c.*, coalesce(t.prob, 0.0) AS p, coalesce(pp.pop, 0.0) AS pop
    FROM cand c LEFT JOIN trans t ON t.from_item = c.anchor_item AND t.to_item = c.candidate
    LEFT JOIN pop pp ON pp.item = c.candidate
),
scored AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY p DESC, candidate, client_id) AS rank FROM scored0
),
pq AS (
    SELECT event_id, min(rank) FILTER (WHERE label = 1) AS best, sum(label) AS positives,
        coalesce(sum(1 / log2(rank + 1)) FILTER (WHERE label = 1 AND rank <= 3), 0) AS dcg3,
        coalesce(sum(1 / log2(rank + 1)) FILTER (WHERE label = 1 AND rank <= 5), 0) AS dcg5,
        max(CASE WHEN label = 1 AND same_as_current = 1 THEN 1 ELSE 0 END) AS renewal
    FROM scored GROUP BY event_id
),
pqm AS (
    SELECT *,
        CASE WHEN best <= 1 THEN 1.0 ELSE 0.0 END AS hr1,
        CASE WHEN best <= 3 THEN 1.0 ELSE 0.0 END AS hr3,
        CASE WHEN best <= 5 THEN 1.0 ELSE 0.0 END AS hr5,
        CASE WHEN best <= 3 THEN 1.0 / best ELSE 0.0 END AS mrr3,
        CASE WHEN best <= 5 THEN 1.0 / best ELSE 0.0 END AS mrr5,
        CASE WHEN positives > 0 THEN dcg3 / (SELECT sum(1 / log2(i + 1)) FROM range(1, CAST(least(3, positives) AS BIGINT) + 1) t(i)) END AS ndcg3,
        CASE WHEN positives > 0 THEN dcg5 / (SELECT sum(1 / log2(i + 1)) FROM range(1, CAST(least(5, positives) AS BIGINT) + 1) t(i)) END AS ndcg5,
        CASE WHEN renewal = 1 THEN 'renewal' ELSE 'cross_sell' END AS slice
    FROM pq
)"""


def _metric_rows(src: str, slice_expr: str, group: str = "") -> str:
    parts = []
    for m in rk.METRICS:
        parts.append(f"SELECT {slice_expr} AS slice, '{m}' AS metric, avg({m}) AS value, count({m}) AS queries FROM {src} {group}")
    return "\nUNION ALL ".join(parts)


_OWN = _SCORED + """,
own AS (
    SELECT q.*, (SELECT count(*) FROM scored s WHERE s.event_id = q.event_id AND s.label = 1 AND s.cand_prior_count > 0) AS held_pos
    FROM pqm q
),
sl AS (
    SELECT *, CASE WHEN positives = 0 THEN 'no_positive' WHEN held_pos = positives THEN 'owned'
        WHEN held_pos = 0 THEN 'unowned' ELSE 'mixed' END AS oslice
    FROM own
)"""

OWNERSHIP_SLICED_METRICS_SQL = _OWN + "\n" + "\nUNION ALL ".join(
    f"SELECT oslice AS slice, '{m}' AS metric, avg({m}) AS value, count({m}) AS queries FROM sl GROUP BY oslice"
    for m in rk.METRICS
)

# The same with a query for each policyholder of an offer.
_SCORED_BY_CLIENT = _SCORED.replace("PARTITION BY event_id", "PARTITION BY client_id, event_id").replace(
    "FROM scored GROUP BY event_id", "FROM scored GROUP BY client_id, event_id"
)

RANKING_METRICS_SQL = _SCORED_BY_CLIENT + "\n" + _metric_rows("pqm", "'all'") + "\nUNION ALL " + _metric_rows(
    "pqm", "slice", "GROUP BY slice"
) + """
UNION ALL SELECT 'all', 'objective', 0.4 * avg(hr3) + 0.6 * avg(ndcg3), count(*) FROM pqm"""

_AUC = """,
sc AS (
    SELECT candidate, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scored GROUP BY ALL
),
nb AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY candidate ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM sc
),
per AS (
    SELECT candidate, sum(pos) AS positives, sum(neg) AS negatives, sum(pos * (below + 0.5 * neg)) AS u FROM nb GROUP BY candidate
)"""

AUC_BY_ITEM_SQL = _SCORED + _AUC + """
SELECT candidate, CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc,
    CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives FROM per
UNION ALL
SELECT NULL, avg(CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END), NULL, NULL FROM per"""

RANK_DISTRIBUTION_SQL = _SCORED + """,
h AS (SELECT best AS best_rank, count(*) AS queries FROM pq WHERE best IS NOT NULL GROUP BY best)
SELECT CAST(best_rank AS INTEGER) AS best_rank, queries,
    sum(queries) OVER (ORDER BY best_rank) / (SELECT sum(queries) FROM h) AS cum_hit_rate FROM h"""

PREDICTION_MIX_SQL = _SCORED + """
SELECT item, picked, actual, hits, actual - hits AS missed, picked - hits AS over_picked
FROM (
    SELECT candidate AS item, count(DISTINCT event_id) FILTER (WHERE rank = 1) AS picked,
        count(DISTINCT event_id) FILTER (WHERE label = 1) AS actual,
        count(DISTINCT event_id) FILTER (WHERE rank = 1 AND label = 1) AS hits
    FROM scored GROUP BY candidate
)"""


def _feature_audit_sql() -> str:
    parts = []
    for f in AUDITED_FEATURES:
        x = f"CAST({f} AS DOUBLE)"
        parts.append(
            f"SELECT '{f}' AS feature, CASE WHEN stddev_pop({x}) > 0 AND stddev_pop(label) > 0 THEN corr({x}, label) END AS corr, "
            f"avg({x}) FILTER (WHERE label = 1) AS mean_pos, avg({x}) FILTER (WHERE label = 0) AS mean_neg, "
            f"avg(CASE WHEN {x} <> 0 THEN 1.0 ELSE 0.0 END) AS nonzero_share FROM scored"
        )
    return "\nUNION ALL ".join(parts)


FEATURE_AUDIT_SQL = _SCORED.replace(
    "FROM cand c LEFT JOIN", "FROM (SELECT *, CAST(cand_prior_count > 0 AS INTEGER) AS cand_had FROM cand) c LEFT JOIN"
) + "\n" + _feature_audit_sql()

LABEL_AUDIT_SQL = CANDIDATES_CTE + """,
q AS (SELECT event_id, sum(label) AS pos FROM cand GROUP BY event_id)
SELECT (SELECT count(*) FROM q) AS queries, count(*) AS rows,
    (SELECT avg(pos) FROM q) AS mean_positives,
    (SELECT count(*) FROM q WHERE pos = 0) AS empty_queries,
    count(*) FILTER (WHERE label = 1) / count(*) AS label_rate,
    count(*) FILTER (WHERE label = 1 AND same_as_current = 1) / count(*) FILTER (WHERE label = 1) AS renewal_share
FROM cand"""

SCORE_NORMALIZATION_SQL = _SCORED + """
SELECT event_id, candidate,
    CASE WHEN max(p) OVER q > min(p) OVER q THEN (p - min(p) OVER q) / (max(p) OVER q - min(p) OVER q) ELSE 0.0 END AS norm_p
FROM scored WINDOW q AS (PARTITION BY event_id)"""

SOFTMAX_SCORES_SQL = _SCORED + """
SELECT event_id, candidate, exp(p - m) / sum(exp(p - m)) OVER (PARTITION BY event_id) AS prob
FROM (SELECT event_id, candidate, p, max(p) OVER (PARTITION BY event_id) AS m FROM scored)"""

RANK_FUSION_SQL = _SCORED + """,
r AS (
    SELECT client_id, event_id, candidate,
        CAST(row_number() OVER (PARTITION BY client_id, event_id ORDER BY p DESC, candidate) AS INTEGER) AS rank_p,
        CAST(row_number() OVER (PARTITION BY client_id, event_id ORDER BY pop DESC, candidate) AS INTEGER) AS rank_pop
    FROM scored
)
SELECT client_id, event_id, candidate, rank_p, rank_pop, 0.5 / (60 + rank_p) + 0.5 / (60 + rank_pop) AS rrf FROM r"""

_NORM = _SCORED + """,
nrm AS (
    SELECT *,
        CASE WHEN max(p) OVER q > min(p) OVER q THEN (p - min(p) OVER q) / (max(p) OVER q - min(p) OVER q) ELSE 0.0 END AS norm_p,
        CASE WHEN max(pop) OVER q > min(pop) OVER q THEN (pop - min(pop) OVER q) / (max(pop) OVER q - min(pop) OVER q) ELSE 0.0 END AS norm_pop
    FROM scored WINDOW q AS (PARTITION BY event_id)
)"""

LINEAR_BLEND_SQL = _NORM + "\nSELECT event_id, candidate, 0.7 * norm_p + 0.3 * norm_pop AS blend FROM nrm"

BLEND_SWEEP_SQL = _NORM + """,
ws AS (SELECT round(i / 10, 1) AS w FROM range(0, 11) t(i)),
b AS (
    SELECT ws.w, n.event_id, n.candidate, n.label,
        row_number() OVER (PARTITION BY ws.w, n.event_id ORDER BY ws.w * n.norm_p + (1 - ws.w) * n.norm_pop DESC, n.candidate) AS rank
    FROM nrm n CROSS JOIN ws
),
bq AS (
    SELECT w, event_id, min(rank) FILTER (WHERE label = 1) AS best, sum(label) AS positives,
        coalesce(sum(1 / log2(rank + 1)) FILTER (WHERE label = 1 AND rank <= 3), 0) AS dcg3
    FROM b GROUP BY w, event_id
)
SELECT w, avg(CASE WHEN best <= 3 THEN 1.0 ELSE 0.0 END) AS hr3,
    avg(CASE WHEN positives > 0 THEN dcg3 / (SELECT sum(1 / log2(i + 1)) FROM range(1, CAST(least(3, positives) AS BIGINT) + 1) t(i)) END) AS ndcg3
FROM bq GROUP BY w"""

_SAMPLED = _SCORED + """,
samp AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, label ORDER BY p DESC, candidate) AS h,
            row_number() OVER (PARTITION BY event_id, label ORDER BY md5('42|' || event_id || '|' || candidate), candidate) AS r
        FROM scored
    ) WHERE label = 1 OR h <= 3 OR r <= 2
)"""

NEGATIVE_SAMPLING_SQL = _SAMPLED + "\nSELECT event_id, candidate, label, p FROM samp"

RANKABLE_QUERIES_SQL = _SAMPLED + """
SELECT event_id, count(*) AS candidates, CAST(sum(label) AS BIGINT) AS positives FROM samp
GROUP BY event_id HAVING count(*) >= 2 AND sum(label) >= 1"""

_WEIGHTS = CANDIDATES_CTE + """,
qw AS (
    SELECT event_id, max(CASE WHEN label = 1 AND same_as_current = 1 THEN 1 ELSE 0 END) AS is_renewal_query
    FROM cand GROUP BY event_id
)"""

QUERY_WEIGHTS_SQL = _WEIGHTS + """
SELECT event_id, is_renewal_query, CAST(CASE WHEN is_renewal_query = 1 THEN 0.3 ELSE 1.0 END AS DOUBLE) AS weight FROM qw"""

RENEWAL_DOWNSAMPLING_SQL = _WEIGHTS + """
SELECT event_id, 'renewal' AS kind FROM (
    SELECT event_id, row_number() OVER (ORDER BY md5('42|' || event_id), event_id) AS r FROM qw WHERE is_renewal_query = 1
) WHERE r <= floor(0.4 * (SELECT count(*) FROM qw WHERE is_renewal_query = 1))
UNION ALL SELECT event_id, 'cross_sell' FROM qw WHERE is_renewal_query = 0"""

_QSPLIT = PURCHASES_CTE + """,
o AS (SELECT DISTINCT ON (offer_id) offer_id, valid_from FROM offers),
x AS (SELECT p.*, o.valid_from FROM purchases p JOIN o ON o.offer_id = p.event_id WHERE o.valid_from IS NOT NULL),
q AS (SELECT quantile_cont(epoch_us(valid_from), 0.8) AS cut FROM x),
xs AS (SELECT x.*, epoch_us(valid_from) > cut AS is_test FROM x, q)"""

DATE_QUANTILE_SPLIT_SQL = _QSPLIT + """
SELECT client_id, count(*) FILTER (WHERE NOT is_test) AS train_rows, count(*) FILTER (WHERE is_test) AS test_rows,
    count(*) FILTER (WHERE NOT is_test) > 0 AND count(*) FILTER (WHERE is_test) > 0 AS evaluable
FROM xs GROUP BY client_id"""

PRECISION_AT_K_SQL = _QSPLIT + """,
ev AS (SELECT client_id FROM xs GROUP BY client_id HAVING bool_or(is_test) AND bool_or(NOT is_test)),
pop AS (SELECT item, count(*) AS pop FROM xs WHERE NOT is_test GROUP BY item),
vocab AS (SELECT DISTINCT item FROM purchases),
c AS (
    SELECT e.client_id, v.item, pp.pop FROM ev e CROSS JOIN vocab v LEFT JOIN pop pp ON pp.item = v.item
    WHERE NOT EXISTS (SELECT 1 FROM xs WHERE xs.client_id = e.client_id AND xs.item = v.item AND NOT xs.is_test)
),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY pop DESC NULLS LAST, item) AS r FROM c) WHERE r <= 3),
per AS (
    SELECT e.client_id, (SELECT count(*) FROM top t WHERE t.client_id = e.client_id
        AND EXISTS (SELECT 1 FROM xs WHERE xs.client_id = t.client_id AND xs.item = t.item AND xs.is_test)) / 3 AS precision
    FROM ev e
)
SELECT avg(precision) AS precision, count(*) AS clients FROM per"""

_DAYS = PURCHASES_CTE + """,
days AS (SELECT ts, count(*) AS n FROM purchases GROUP BY ts)"""

FOLDS_CTE = _DAYS + """,
b AS (SELECT min(ts) + INTERVAL 6 MONTH AS s, max(ts) - INTERVAL 3 MONTH AS e FROM purchases),
f0 AS (SELECT CASE WHEN day(s) = 1 THEN s ELSE date_trunc('month', s) + INTERVAL 1 MONTH END AS first, e FROM b),
cut AS (SELECT CAST(unnest(generate_series(CAST(first AS DATE), CAST(e AS DATE), INTERVAL 3 MONTH)) AS DATE) AS cutoff FROM f0),
c AS (
    SELECT cutoff, CAST(cutoff + INTERVAL 3 MONTH AS DATE) AS val_end,
        (SELECT coalesce(sum(n), 0) FROM days WHERE ts < cutoff) AS train_rows,
        (SELECT coalesce(sum(n), 0) FROM days WHERE ts >= cutoff AND ts < cutoff + INTERVAL 3 MONTH) AS val_rows
    FROM cut
),
k AS (SELECT *, row_number() OVER (ORDER BY cutoff) AS fold, count(*) OVER () AS nf FROM c WHERE train_rows >= 500 AND val_rows >= 100)"""

TEMPORAL_FOLDS_SQL = FOLDS_CTE + """
SELECT CAST(fold AS INTEGER) AS fold, cutoff, val_end, fold = nf AND nf >= 2 AS is_holdout,
    CAST(train_rows AS BIGINT) AS train_rows, CAST(val_rows AS BIGINT) AS val_rows FROM k"""

EQUAL_SPAN_FOLDS_SQL = _DAYS + """,
b AS (SELECT min(ts) AS lo, CAST(floor(date_diff('day', min(ts), max(ts)) / 5) AS INTEGER) AS span FROM purchases),
f AS (SELECT i AS fold, CAST(lo + CAST(i * span AS INTEGER) AS DATE) AS cutoff, CAST(lo + CAST((i + 1) * span AS INTEGER) AS DATE) AS val_end FROM b, range(1, 5) t(i)),
c AS (
    SELECT fold, cutoff, val_end,
        (SELECT coalesce(sum(n), 0) FROM days WHERE ts < cutoff) AS train_rows,
        (SELECT coalesce(sum(n), 0) FROM days WHERE ts >= cutoff AND ts < val_end) AS val_rows
    FROM f
)
SELECT CAST(fold AS INTEGER) AS fold, cutoff, val_end, CAST(train_rows AS BIGINT) AS train_rows, CAST(val_rows AS BIGINT) AS val_rows
FROM c WHERE train_rows >= 500 AND val_rows >= 100"""

RANDOM_SPLIT_SQL = PURCHASES_CTE + """
SELECT client_id,
    CASE WHEN ('0x' || substr(md5('42|' || client_id), 1, 8))::UBIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT client_id FROM purchases)"""

FOLD_SCREENING_SQL = FOLDS_CTE + """,
sides AS (
    SELECT f.fold, p.item, CASE WHEN p.ts < f.cutoff THEN 'train' ELSE 'val' END AS side
    FROM k f JOIN purchases p ON p.ts < f.val_end
),
sh0 AS (SELECT fold, side, item, count(*) AS n FROM sides GROUP BY fold, side, item),
sh AS (SELECT fold, side, item, n / sum(n) OVER (PARTITION BY fold, side) AS s FROM sh0),
dr AS (
    SELECT a.fold, avg(abs(a.s - e.s)) AS drift FROM sh a JOIN sh e ON e.fold = a.fold AND e.item = a.item
    WHERE a.side = 'val' AND e.side = 'train' GROUP BY a.fold
),
vs AS (
    SELECT f.fold, count(DISTINCT (p.client_id, p.ts)) AS val_sessions
    FROM k f JOIN purchases p ON p.ts >= f.cutoff AND p.ts < f.val_end GROUP BY f.fold
)
SELECT CAST(f.fold AS INTEGER) AS fold, CAST(coalesce(vs.val_sessions, 0) AS BIGINT) AS val_sessions, dr.drift,
    coalesce(vs.val_sessions, 0) >= 300 AND coalesce(dr.drift <= 0.10, false) AS kept
FROM k f LEFT JOIN vs ON vs.fold = f.fold LEFT JOIN dr ON dr.fold = f.fold"""

SPLIT_OVERLAP_SQL = PURCHASES_CTE + """,
tr AS (SELECT * FROM purchases WHERE ts < DATE '2024-01-01'),
va AS (SELECT * FROM purchases WHERE ts >= DATE '2024-01-01')
SELECT (SELECT coalesce(list_sort(list(DISTINCT item)), []) FROM va WHERE item NOT IN (SELECT item FROM tr)) AS unseen_items,
    (SELECT count(DISTINCT client_id) FROM va WHERE client_id NOT IN (SELECT client_id FROM tr)) AS new_clients,
    (SELECT count(DISTINCT client_id) FROM va WHERE client_id IN (SELECT client_id FROM tr)) AS returning_clients"""

CATEGORY_ENCODING_SQL = PURCHASES_CTE + """,
geo AS (SELECT offer_id, client_id, min(municipality) AS municipality FROM holder_links GROUP BY ALL),
x AS (SELECT p.item, g.municipality FROM purchases p LEFT JOIN geo g ON g.offer_id = p.event_id AND g.client_id = p.client_id)
SELECT 'item' AS feature, CAST(v AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT item AS v FROM x WHERE item IS NOT NULL)
UNION ALL SELECT 'item', NULL, -1
UNION ALL
SELECT 'municipality', CAST(v AS VARCHAR), CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER)
FROM (SELECT DISTINCT municipality AS v FROM x WHERE municipality IS NOT NULL)
UNION ALL SELECT 'municipality', NULL, -1"""
