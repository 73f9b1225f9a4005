"""Jobs: basket, co-occurrence and item statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators import baskets as bk
from nextoffer.operators import stats
from nextoffer.operators.sequence import vocabulary
from nextoffer.plans.base import ORDERED_CTE, PURCHASES_CTE, purchases


def ownership_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client x product ownership: count and share of the client's purchases."""
    return bk.ownership_matrix(purchases(spark, source_dir))


def cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients holding both products of each pair, with ln(1 + clients)."""
    return bk.cooccurrence(purchases(spark, source_dir))


def item_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of ownership flags for every product pair."""
    p = purchases(spark, source_dir)
    return bk.item_correlation(p, vocabulary(p))


def portfolio_next_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """P(last product | exact set of earlier products)."""
    return bk.portfolio_next_item(purchases(spark, source_dir)).select("portfolio", "item", "clients", "prob")


def owned_to_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """P(last product | one earlier-owned product)."""
    return bk.owned_to_next(purchases(spark, source_dir)).select("from_item", "to_item", "clients", "prob")


def prior_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """P(product y held at or before a purchase of product x)."""
    return bk.prior_cooccurrence(purchases(spark, source_dir)).select("item_x", "item_y", "pairs", "prob")


def last_purchase_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per repeat client: last product as target with per-product earlier totals."""
    return bk.last_purchase_dataset(purchases(spark, source_dir))


def business_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median premium per product scaled to a 0-1 value score."""
    return stats.business_value(purchases(spark, source_dir))


OWNERSHIP_MATRIX_SQL = PURCHASES_CTE + """,
c AS (SELECT client_id, item, count(*) AS purchases FROM purchases GROUP BY ALL)
SELECT client_id, item, purchases, purchases / sum(purchases) OVER (PARTITION BY client_id) AS share FROM c"""

COOCCURRENCE_SQL = PURCHASES_CTE + """,
h AS (SELECT DISTINCT client_id, item FROM purchases)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS clients, ln(1 + count(*)) AS value
FROM h a JOIN h b ON a.client_id = b.client_id AND a.item <> b.item GROUP BY ALL"""

ITEM_CORRELATION_SQL = PURCHASES_CTE + """,
h AS (SELECT DISTINCT client_id, item FROM purchases),
clients AS (SELECT DISTINCT client_id FROM purchases),
items AS (SELECT DISTINCT item FROM purchases),
flags AS (
    SELECT c.client_id, i.item, CASE WHEN h.item IS NULL THEN 0.0 ELSE 1.0 END AS f
    FROM clients c CROSS JOIN items i LEFT JOIN h ON h.client_id = c.client_id AND h.item = i.item
)
SELECT a.item AS item_a, b.item AS item_b,
    CASE WHEN stddev_pop(a.f) > 0 AND stddev_pop(b.f) > 0 THEN corr(a.f, b.f) END AS corr,
    CAST(sum(a.f * b.f) AS BIGINT) AS both
FROM flags a JOIN flags b ON a.client_id = b.client_id AND a.item < b.item GROUP BY ALL"""

_REPEAT = ORDERED_CTE + """,
rp AS (
    SELECT client_id,
        list_sort(list_distinct(list(item) FILTER (WHERE seq < n))) AS portfolio,
        max(CASE WHEN seq = n THEN item END) AS target
    FROM ordered WHERE n >= 2 GROUP BY client_id
)"""

PORTFOLIO_NEXT_ITEM_SQL = PURCHASES_CTE + _REPEAT + """,
c AS (SELECT portfolio, target AS item, count(*) AS clients FROM rp GROUP BY ALL)
SELECT portfolio, item, clients, clients / sum(clients) OVER (PARTITION BY portfolio) AS prob FROM c"""

OWNED_TO_NEXT_SQL = PURCHASES_CTE + _REPEAT + """,
pairs AS (SELECT unnest(portfolio) AS from_item, target AS to_item FROM rp),
c AS (SELECT from_item, to_item, count(*) AS clients FROM pairs GROUP BY ALL)
SELECT from_item, to_item, clients, clients / sum(clients) OVER (PARTITION BY from_item) AS prob FROM c"""

PRIOR_COOCCURRENCE_SQL = PURCHASES_CTE + """,
c AS (
    SELECT x.item AS item_x, y.item AS item_y, count(*) AS pairs
    FROM purchases x JOIN purchases y ON x.client_id = y.client_id AND y.ts <= x.ts AND y.item <> x.item
    GROUP BY ALL
)
SELECT item_x, item_y, pairs, pairs / sum(pairs) OVER (PARTITION BY item_x) AS prob FROM c"""

LAST_PURCHASE_DATASET_SQL = PURCHASES_CTE + ORDERED_CTE + """
SELECT client_id, item, max(target) AS target_item, count(*) AS purchases,
    sum(amount) AS amount_sum, sum(coverage) AS coverage_sum, max(n) - 1 AS prior_total
FROM (SELECT o.*, (SELECT item FROM ordered l WHERE l.client_id = o.client_id AND l.seq = l.n) AS target
      FROM ordered o WHERE n >= 2 AND seq < n)
GROUP BY client_id, item"""

BUSINESS_VALUE_SQL = PURCHASES_CTE + """,
m AS (SELECT item, median(amount) AS median_amount FROM purchases GROUP BY item),
b AS (SELECT min(median_amount) AS lo, max(median_amount) AS hi FROM m)
SELECT item, median_amount,
    CASE WHEN median_amount IS NULL THEN NULL WHEN hi = lo THEN 0.0
         ELSE (median_amount - lo) / (hi - lo) END AS value_score
FROM m, b"""
