"""Jobs: point-in-time purchase features, labels and candidate sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators import features as ft
from nextoffer.operators import labels as lb
from nextoffer.operators.sequence import vocabulary
from nextoffer.plans.base import ORDERED_CTE, PURCHASES_CTE, purchases

# Training cutoff used by the frozen-history job.
HISTORY_CUTOFF = "2024-01-01"


def purchase_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior purchase count, days since the last purchase and same-item history."""
    return ft.purchase_sequence(purchases(spark, source_dir))


def portfolio_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct earlier products and the cross-sell ratio of every purchase."""
    return ft.portfolio_diversity(purchases(spark, source_dir))


def rolling_premium_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling and expanding premium means over each client's sequence."""
    return ft.rolling_premium_means(purchases(spark, source_dir))


def history_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-product counts before and including every purchase."""
    p = purchases(spark, source_dir)
    return ft.history_counts(p, vocabulary(p))


def renewal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap to the previous same-product purchase and renewal flags."""
    return ft.renewal_features(purchases(spark, source_dir))


def seasonal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month, quarter and cyclic month encoding of every purchase."""
    return ft.seasonal_features(purchases(spark, source_dir))


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Previous three products, first product, match flag and recency weights."""
    return ft.lag_features(purchases(spark, source_dir))


def type_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of affinity of the client for the product of each purchase."""
    return ft.type_affinity(purchases(spark, source_dir))


def candidate_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since the client last bought each product, at every purchase."""
    p = purchases(spark, source_dir)
    return ft.candidate_recency(p, vocabulary(p))


def history_at_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product counts frozen at the training cutoff for every later purchase."""
    p = purchases(spark, source_dir)
    return ft.history_at(p, HISTORY_CUTOFF, vocabulary(p))


def drop_last_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """All purchases except each client's final one."""
    return ft.drop_last(purchases(spark, source_dir))


def session_anchors(spark: SparkSession, source_dir: str) -> DataFrame:
    """First purchase of every client-day that has a session label."""
    return ft.session_anchors(purchases(spark, source_dir)).select("client_id", "ts", "event_id", "item")


def next_purchase_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each purchase with the product of the next purchase."""
    return lb.labels(purchases(spark, source_dir), "next")


def next_date_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each purchase with every product of the next later date."""
    return lb.labels(purchases(spark, source_dir), "next_date")


def same_day_or_next_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label with later same-day products, else the next date's first product."""
    return lb.labels(purchases(spark, source_dir), "same_day_or_next")


def next_purchase_date_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label with all later products sharing the date of the next purchase."""
    return lb.labels(purchases(spark, source_dir), "next_purchase_date")


def session_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label with the other products of the session, or the whole next session."""
    return lb.labels(purchases(spark, source_dir), "session")


def any_future_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client and held product, every product bought after its first purchase."""
    return lb.any_future_labels(purchases(spark, source_dir))


def candidates(p: DataFrame, partitions: int | None = None) -> DataFrame:
    """Session anchors expanded to every product with session labels and as-of history."""
    anchors = ft.session_anchors(p)
    return lb.expand_candidates(p, anchors, lb.labels(p, "session"), vocabulary(p), partitions)


def candidate_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every session anchor x every product, labelled, with the candidate's history."""
    c = candidates(purchases(spark, source_dir))
    return c.select(
        "client_id", "event_id", "candidate", "label", "same_as_current",
        "cand_prior_count", "cand_had", "is_new_item",
    )


_W = "WINDOW w AS (PARTITION BY client_id ORDER BY ts, event_id)"
_BEFORE = "(b.ts < a.ts OR (b.ts = a.ts AND b.event_id < a.event_id))"

PURCHASE_SEQUENCE_SQL = PURCHASES_CTE + f"""
SELECT client_id, event_id,
    CAST(row_number() OVER w - 1 AS INTEGER) AS prior_count,
    CAST(date_diff('day', lag(ts) OVER w, ts) AS INTEGER) AS days_since_last,
    CAST(count(*) OVER (PARTITION BY client_id, item ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS prior_same_item,
    CAST(count(*) OVER (PARTITION BY client_id, item ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS INTEGER) AS had_item
FROM purchases {_W}"""

PORTFOLIO_DIVERSITY_SQL = PURCHASES_CTE + f""",
firsts AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY client_id, item ORDER BY ts, event_id) = 1 AS INTEGER) AS is_first
    FROM purchases
)
SELECT client_id, event_id,
    CAST(coalesce(sum(is_first) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS distinct_prior_items,
    coalesce(sum(is_first) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / (row_number() OVER w) AS cross_sell_ratio
FROM firsts {_W}"""

ROLLING_PREMIUM_MEANS_SQL = PURCHASES_CTE + f"""
SELECT client_id, event_id,
    avg(amount) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev3_mean,
    avg(amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS last3_mean,
    CASE WHEN count(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
        THEN CAST(sum(CAST(amount AS DECIMAL(38, 6))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE)
             / count(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS expanding_mean
FROM purchases {_W}"""

HISTORY_COUNTS_SQL = PURCHASES_CTE + """
SELECT a.client_id, a.event_id, b.item,
    CAST(count(*) FILTER (WHERE b.event_id <> a.event_id) AS INTEGER) AS prior_count,
    CAST(count(*) AS INTEGER) AS incl_count
FROM purchases a JOIN purchases b ON b.client_id = a.client_id
    AND (b.ts < a.ts OR (b.ts = a.ts AND b.event_id <= a.event_id))
GROUP BY a.client_id, a.event_id, b.item"""

RENEWAL_FEATURES_SQL = PURCHASES_CTE + """,
g AS (
    SELECT client_id, event_id,
        date_diff('day', lag(ts) OVER (PARTITION BY client_id, item ORDER BY ts, event_id), ts) AS gap
    FROM purchases
)
SELECT client_id, event_id,
    CAST(coalesce(gap, 9999) AS INTEGER) AS gap_days,
    CAST(gap IS NULL AS INTEGER) AS first_of_item,
    CAST(coalesce(gap, 9999) BETWEEN 330 AND 400 AS INTEGER) AS annual,
    CAST(coalesce(gap, 9999) BETWEEN 150 AND 200 AS INTEGER) AS half_yearly
FROM g"""

SEASONAL_FEATURES_SQL = PURCHASES_CTE + """
SELECT client_id, event_id,
    CAST(month(ts) AS INTEGER) AS month,
    CAST(quarter(ts) AS INTEGER) AS quarter,
    sin(2 * pi() * month(ts) / 12) AS month_sin,
    cos(2 * pi() * month(ts) / 12) AS month_cos
FROM purchases"""

LAG_FEATURES_SQL = PURCHASES_CTE + f""",
l AS (
    SELECT client_id, event_id, item,
        lag(item, 1) OVER w AS prev_item_1,
        lag(item, 2) OVER w AS prev_item_2,
        lag(item, 3) OVER w AS prev_item_3,
        first_value(item) OVER w AS first_item,
        coalesce(date_diff('day', lag(ts) OVER w, ts), 999) AS d
    FROM purchases {_W}
)
SELECT client_id, event_id, prev_item_1, prev_item_2, prev_item_3, first_item,
    CAST(coalesce(item = prev_item_1, false) AS INTEGER) AS repeat_prev,
    1.0 / (1.0 + d) AS recency_inv,
    exp(-0.01 * d) AS recency_exp
FROM l"""

TYPE_AFFINITY_SQL = PURCHASES_CTE + f"""
SELECT client_id, event_id,
    count(*) OVER (PARTITION BY client_id, item ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) / (row_number() OVER w) AS affinity
FROM purchases {_W}"""

CANDIDATE_RECENCY_SQL = PURCHASES_CTE + f""",
vocab AS (SELECT DISTINCT item FROM purchases),
lastbuy AS (
    SELECT a.client_id, a.event_id, a.ts, v.item AS candidate, max(b.ts) AS last_ts
    FROM purchases a CROSS JOIN vocab v
    LEFT JOIN purchases b ON b.client_id = a.client_id AND b.item = v.item AND {_BEFORE}
    GROUP BY ALL
)
SELECT client_id, event_id, candidate,
    CAST(coalesce(date_diff('day', last_ts, ts), 0) AS INTEGER) AS days_since,
    CAST(last_ts IS NULL AS INTEGER) AS never_bought
FROM lastbuy"""

HISTORY_AT_CUTOFF_SQL = PURCHASES_CTE + """,
vocab AS (SELECT DISTINCT item FROM purchases),
counts AS (
    SELECT client_id, item, count(*) AS n FROM purchases WHERE ts < DATE '2024-01-01' GROUP BY ALL
)
SELECT a.client_id, a.event_id, v.item, CAST(coalesce(c.n, 0) AS INTEGER) AS count
FROM purchases a CROSS JOIN vocab v
LEFT JOIN counts c ON c.client_id = a.client_id AND c.item = v.item
WHERE a.ts >= DATE '2024-01-01'"""

DROP_LAST_PURCHASE_SQL = PURCHASES_CTE + """
SELECT client_id, event_id, ts, item FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts DESC, event_id DESC) AS r FROM purchases
) WHERE r > 1"""

_SESSIONS = """,
sess AS (
    SELECT client_id, ts, min(event_id) AS first_event_id, count(*) AS n,
        lead(ts) OVER (PARTITION BY client_id ORDER BY ts) AS next_ts
    FROM purchases GROUP BY client_id, ts
),
anchors AS (
    SELECT s.client_id, s.ts, s.first_event_id AS event_id, p.item
    FROM sess s JOIN purchases p ON p.client_id = s.client_id AND p.event_id = s.first_event_id
    WHERE s.n > 1 OR s.next_ts IS NOT NULL
)"""

SESSION_ANCHORS_SQL = PURCHASES_CTE + _SESSIONS + "\nSELECT client_id, ts, event_id, item FROM anchors"

_LABEL_SELECT = """
SELECT DISTINCT a.event_id, b.item AS candidate, CAST(b.item = a.item AS INTEGER) AS is_renewal, 1 AS label"""

NEXT_PURCHASE_LABELS_SQL = PURCHASES_CTE + ORDERED_CTE + """
SELECT DISTINCT event_id, next_item AS candidate, CAST(next_item = item AS INTEGER) AS is_renewal, 1 AS label
FROM ordered WHERE next_item IS NOT NULL"""

_NEXT_DAY = """,
nd AS (
    SELECT a.*, (SELECT min(b.ts) FROM purchases b WHERE b.client_id = a.client_id AND b.ts > a.ts) AS next_day,
        (SELECT count(*) FROM purchases b WHERE b.client_id = a.client_id AND b.ts = a.ts) AS day_n
    FROM purchases a
)"""

NEXT_DATE_LABELS_SQL = PURCHASES_CTE + _NEXT_DAY + _LABEL_SELECT + """
FROM nd a JOIN purchases b ON b.client_id = a.client_id AND b.ts = a.next_day"""

SAME_DAY_OR_NEXT_LABELS_SQL = PURCHASES_CTE + _NEXT_DAY + _LABEL_SELECT + """
FROM nd a JOIN purchases b ON b.client_id = a.client_id AND (
    (b.ts = a.ts AND b.event_id > a.event_id)
    OR (NOT EXISTS (SELECT 1 FROM purchases c WHERE c.client_id = a.client_id AND c.ts = a.ts AND c.event_id > a.event_id)
        AND b.ts = a.next_day
        AND b.event_id = (SELECT min(c.event_id) FROM purchases c WHERE c.client_id = a.client_id AND c.ts = a.next_day)))"""

NEXT_PURCHASE_DATE_LABELS_SQL = PURCHASES_CTE + ORDERED_CTE + _LABEL_SELECT + """
FROM ordered a JOIN purchases b ON b.client_id = a.client_id AND b.ts = a.next_ts
    AND (b.ts > a.ts OR b.event_id > a.event_id)"""

SESSION_LABELS_SQL = PURCHASES_CTE + _NEXT_DAY + _LABEL_SELECT + """
FROM nd a JOIN purchases b ON b.client_id = a.client_id AND (
    (a.day_n > 1 AND b.ts = a.ts AND b.event_id <> a.event_id)
    OR (a.day_n = 1 AND b.ts = a.next_day))"""

ANY_FUTURE_LABELS_SQL = PURCHASES_CTE + """,
span AS (SELECT client_id, item, min(ts) AS first_ts, max(ts) AS last_ts FROM purchases GROUP BY ALL)
SELECT a.client_id, a.item AS anchor_item, c.item AS candidate,
    CAST(a.item = c.item AS INTEGER) AS is_renewal, 1 AS label
FROM span a JOIN span c ON c.client_id = a.client_id AND c.last_ts > a.first_ts"""

CANDIDATES_CTE = PURCHASES_CTE + _NEXT_DAY + _SESSIONS + """,
vocab AS (SELECT DISTINCT item FROM purchases),
session_labels AS (""" + _LABEL_SELECT + """
    FROM nd a JOIN purchases b ON b.client_id = a.client_id AND (
        (a.day_n > 1 AND b.ts = a.ts AND b.event_id <> a.event_id)
        OR (a.day_n = 1 AND b.ts = a.next_day))
),
cand AS (
    SELECT a.client_id, a.event_id, v.item AS candidate,
        CAST(coalesce(max(l.label), 0) AS INTEGER) AS label,
        CAST(v.item = a.item AS INTEGER) AS same_as_current,
        CAST(count(b.event_id) AS INTEGER) AS cand_prior_count,
        a.item AS anchor_item
    FROM anchors a CROSS JOIN vocab v
    LEFT JOIN session_labels l ON l.event_id = a.event_id AND l.candidate = v.item
    LEFT JOIN purchases b ON b.client_id = a.client_id AND b.item = v.item
        AND (b.ts < a.ts OR (b.ts = a.ts AND b.event_id < a.event_id))
    GROUP BY a.client_id, a.event_id, v.item, a.item
)"""

CANDIDATE_EXPANSION_SQL = CANDIDATES_CTE + """
SELECT client_id, event_id, candidate, label, same_as_current, cand_prior_count,
    CAST(cand_prior_count > 0 AS INTEGER) AS cand_had,
    CAST(cand_prior_count = 0 AS INTEGER) AS is_new_item
FROM cand"""
