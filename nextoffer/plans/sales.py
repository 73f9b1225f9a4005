"""Jobs for sales: quote conversion and the renewal campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators import sales
from nextoffer.operators.clients import AS_OF_DATE
from nextoffer.plans.base import PURCHASES_CTE, purchases
from nextoffer.sources.tables import load


def quote_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many quotes end in a purchase, per product and broker, and how long that takes."""
    quotes = sales.quotes(*(load(spark, source_dir, name) for name in ("offers", "offer_parties", "party_roles")))
    return sales.quote_conversion(quotes, purchases(spark, source_dir))


def renewal_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client products whose yearly renewal is open, with the expected premium."""
    return sales.open_renewals(purchases(spark, source_dir), load(spark, source_dir, "offers"), AS_OF_DATE)


QUOTE_CONVERSION_SQL = PURCHASES_CTE + """,
q AS (
    SELECT DISTINCT l.client_id, o.offer_id, o.product_type AS item, o.broker_id, CAST(o.issued_at AS DATE) AS ts
    FROM offers o JOIN holder_links l ON l.offer_id = o.offer_id
    WHERE coalesce(o.contract_id, 0) = 0 AND o.product_type <> 0
),
x AS (
    SELECT *, date_diff('day', ts, (
        SELECT min(p.ts) FROM purchases p WHERE p.client_id = q.client_id AND p.item = q.item AND p.ts >= q.ts
    )) AS waited FROM q
)
SELECT item, broker_id, count(*) AS quotes, count(waited) AS converted, count(waited) / count(*) AS rate, avg(waited) AS mean_days
FROM x GROUP BY item, broker_id"""

RENEWAL_CAMPAIGN_SQL = PURCHASES_CTE + """,
known AS (SELECT *, date_diff('day', ts, DATE '2025-01-01') AS age FROM purchases WHERE ts <= DATE '2025-01-01'),
rates AS (
    SELECT item, avg(CAST(EXISTS (
        SELECT 1 FROM known b WHERE b.client_id = a.client_id AND b.item = a.item AND a.age - b.age BETWEEN 330 AND 400
    ) AS INTEGER)) AS renewal_rate
    FROM known a WHERE age >= 400 GROUP BY item
),
newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, item ORDER BY ts DESC, event_id DESC) AS r FROM known)
    WHERE r = 1 AND age BETWEEN 330 AND 400
),
brokers AS (SELECT offer_id, min(broker_id) AS broker_id FROM offers WHERE contract_id <> 0 GROUP BY offer_id)
SELECT n.client_id, n.item, n.event_id, CAST(n.age AS INTEGER) AS days_since, n.amount, b.broker_id,
    r.renewal_rate, n.amount * r.renewal_rate AS expected_amount
FROM newest n LEFT JOIN brokers b ON b.offer_id = n.event_id LEFT JOIN rates r ON r.item = n.item"""
