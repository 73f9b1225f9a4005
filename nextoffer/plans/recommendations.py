"""Jobs: transition statistics and next-product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.operators import recommend, transitions as tr
from nextoffer.operators.sequence import vocabulary
from nextoffer.plans.base import ORDERED_CTE as _ORDERED
from nextoffer.plans.base import PURCHASES_CTE, purchases, write_table


def transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-order transition probabilities, self-transitions left out."""
    return tr.transitions(purchases(spark, source_dir)).select(
        "from_item", "to_item", F.col("pairs").cast("long").alias("pairs"), "prob"
    )


def decayed_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transition probabilities with a 365-day half-life, self-transitions included."""
    return tr.decayed_transitions(purchases(spark, source_dir)).select(
        "from_item", "to_item", "weight", "prob", "is_renewal"
    )


def next_purchase_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three most likely next products per client, with a reason; written as a table."""
    p = purchases(spark, source_dir)
    recs = recommend.recommend_next(p, tr.decayed_transitions(p), vocabulary(p), n=3)
    return write_table(recs, "recommendations")


def top_n_unowned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three best never-bought products per client by transition probability."""
    p = purchases(spark, source_dir)
    return recommend.top_n_unowned(p, tr.decayed_transitions(p), vocabulary(p), n=3)


TRANSITIONS_SQL = PURCHASES_CTE + _ORDERED + """,
counts AS (
    SELECT item AS from_item, next_item AS to_item, count(*) AS pairs
    FROM ordered WHERE next_item IS NOT NULL AND next_item <> item GROUP BY ALL
)
SELECT from_item, to_item, pairs, pairs / sum(pairs) OVER (PARTITION BY from_item) AS prob
FROM counts"""

_DECAYED = """,
decayed AS (
    SELECT item AS from_item, next_item AS to_item,
        sum(pow(2.0, -date_diff('day', next_ts, (SELECT max(ts) FROM purchases)) / 365.0)) AS weight
    FROM ordered WHERE next_item IS NOT NULL GROUP BY ALL
),
trans AS (
    SELECT from_item, to_item, weight,
        weight / sum(weight) OVER (PARTITION BY from_item) AS prob,
        CAST(from_item = to_item AS INTEGER) AS is_renewal
    FROM decayed
)"""

DECAYED_TRANSITIONS_SQL = PURCHASES_CTE + _ORDERED + _DECAYED + "\nSELECT * FROM trans"

_GRID = """,
grid AS (
    SELECT a.item AS from_item, b.item AS to_item, coalesce(t.prob, 0.0) AS p
    FROM vocab a CROSS JOIN vocab b
    LEFT JOIN trans t ON t.from_item = a.item AND t.to_item = b.item
),
last AS (SELECT client_id, item AS anchor_item FROM ordered WHERE seq = n),
held AS (SELECT DISTINCT client_id, item FROM purchases)"""

NEXT_PURCHASE_RECOMMENDATIONS_SQL = PURCHASES_CTE + _ORDERED + _DECAYED + _GRID + """,
ranked AS (
    SELECT l.client_id, l.anchor_item, g.to_item AS item, g.p AS score,
        row_number() OVER (PARTITION BY l.client_id ORDER BY g.p DESC, g.to_item) AS rank
    FROM last l JOIN grid g ON g.from_item = l.anchor_item
)
SELECT r.client_id, CAST(r.rank AS INTEGER) AS rank, r.item, r.score,
    CASE WHEN r.item = r.anchor_item THEN 'renewal'
         WHEN h.item IS NOT NULL AND r.score > 0.15 THEN 'held_likely'
         WHEN h.item IS NOT NULL THEN 'held'
         WHEN r.score > 0.20 THEN 'likely'
         WHEN r.score > 0.08 THEN 'possible'
         ELSE 'diversify' END AS reason
FROM ranked r LEFT JOIN held h ON h.client_id = r.client_id AND h.item = r.item
WHERE r.rank <= 3"""

TOP_N_UNOWNED_SQL = PURCHASES_CTE + _ORDERED + _DECAYED + _GRID + """,
ranked AS (
    SELECT l.client_id, g.to_item AS item, g.p AS score,
        row_number() OVER (PARTITION BY l.client_id ORDER BY g.p DESC, g.to_item) AS rank
    FROM last l JOIN grid g ON g.from_item = l.anchor_item
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.client_id = l.client_id AND h.item = g.to_item)
)
SELECT client_id, CAST(rank AS INTEGER) AS rank, item, score FROM ranked WHERE rank <= 3"""
