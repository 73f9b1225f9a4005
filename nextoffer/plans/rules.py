"""Jobs: frequent product sets, association rules, rule scores and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators import rules as ru
from nextoffer.operators.folds import temporal_folds
from nextoffer.plans.base import PURCHASES_CTE, purchases
from nextoffer.plans.evaluation import FOLDS_CTE
from nextoffer.plans.recommendations import next_purchase_recommendations


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent product sets over client baskets (support >= 1%, products held by <= 50%)."""
    return ru.frequent_itemsets(purchases(spark, source_dir))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules between product sets with support, confidence >= 0.1 and lift."""
    return ru.association_rules(ru.frequent_itemsets(purchases(spark, source_dir)))


def rule_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of association-rule score of every product at every purchase."""
    p = purchases(spark, source_dir)
    return ru.rule_scores(p, ru.association_rules(ru.frequent_itemsets(p)))


def fold_rule_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule scores of every temporal fold, with rules of its training purchases only."""
    p = purchases(spark, source_dir)
    return ru.fold_rule_scores(p, temporal_folds(p))


def rule_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strongest applicable rule behind each next-product recommendation."""
    p = purchases(spark, source_dir)
    recs = next_purchase_recommendations(spark, source_dir)
    return ru.explain(recs, p, ru.association_rules(ru.frequent_itemsets(p)))


_ITEMSETS = PURCHASES_CTE + """,
b AS (SELECT client_id, list_sort(list(DISTINCT item)) AS items FROM purchases GROUP BY client_id),
n AS (SELECT count(*) AS n FROM b),
held AS (SELECT item, count(DISTINCT client_id) AS c FROM purchases GROUP BY item),
keep AS (SELECT list_sort(list(item)) AS k FROM held, n WHERE c <= 0.5 * n),
fb AS (SELECT client_id, list_filter(items, lambda x: list_contains(k, x)) AS items FROM b, keep),
subsets AS (
    SELECT client_id, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS s
    FROM fb, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(items)) AS BIGINT))) AS m)
    WHERE len(items) > 0
),
itemsets AS (
    SELECT s AS items, count(*) AS clients, count(*) / (SELECT n FROM n) AS support FROM subsets
    WHERE (SELECT len(k) FROM keep) >= 2
    GROUP BY s HAVING count(*) / (SELECT n FROM n) >= 0.01
)"""

FREQUENT_ITEMSETS_SQL = _ITEMSETS + "\nSELECT items, clients, support FROM itemsets"

_RULES = _ITEMSETS + """,
splits AS (
    SELECT items, support,
        list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
        list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent
    FROM itemsets, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(items)) AS BIGINT) - 1)) AS m)
    WHERE len(items) >= 2
),
rules AS (
    SELECT s.antecedent, s.consequent, s.support, s.support / a.support AS confidence,
        s.support / a.support / c.support AS lift
    FROM splits s JOIN itemsets a ON a.items = s.antecedent JOIN itemsets c ON c.items = s.consequent
    WHERE s.support / a.support >= 0.1
)"""

ASSOCIATION_RULES_SQL = _RULES + "\nSELECT antecedent, consequent, support, confidence, lift FROM rules"

RULE_SCORES_SQL = _RULES + """,
port AS (
    SELECT a.client_id, a.event_id, list_sort(list(DISTINCT b.item)) AS portfolio
    FROM purchases a JOIN purchases b ON b.client_id = a.client_id
        AND (b.ts < a.ts OR (b.ts = a.ts AND b.event_id < a.event_id))
    GROUP BY a.client_id, a.event_id
),
rc AS (SELECT antecedent, unnest(consequent) AS candidate, confidence, lift, support FROM rules)
SELECT p.client_id, p.event_id, rc.candidate,
    sum(10 * rc.confidence * rc.lift * rc.lift * ln(1 + 1000 * rc.support)) AS score
FROM port p JOIN rc ON list_has_all(p.portfolio, rc.antecedent)
GROUP BY ALL HAVING sum(10 * rc.confidence * rc.lift * rc.lift * ln(1 + 1000 * rc.support)) > 0"""


FOLD_RULE_SCORES_SQL = FOLDS_CTE + """,
train AS (
    SELECT k.fold, p.client_id, p.item, row_number() OVER (PARTITION BY k.fold, p.client_id ORDER BY p.ts DESC, p.event_id DESC) AS back
    FROM purchases p JOIN k ON p.ts < k.cutoff
),
basket AS (SELECT fold, client_id, list_sort(list(DISTINCT item)) AS items FROM train WHERE back > 1 GROUP BY ALL),
n AS (SELECT fold, count(*) AS n FROM basket GROUP BY fold),
held AS (SELECT fold, item, count(*) AS c FROM (SELECT fold, unnest(items) AS item FROM basket) GROUP BY ALL),
keep AS (SELECT fold, list(item) AS kept FROM held JOIN n USING (fold) WHERE c <= 0.5 * n GROUP BY fold HAVING count(*) >= 2),
fb AS (
    SELECT fold, items, count(*) AS c
    FROM (SELECT fold, list_filter(items, lambda x: list_contains(kept, x)) AS items FROM basket JOIN keep USING (fold)) GROUP BY ALL
),
subsets AS (
    SELECT fold, c, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS s
    FROM fb, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(items)) AS BIGINT))) AS m) WHERE len(items) > 0
),
itemsets AS (SELECT fold, s AS items, sum(c) / any_value(n) AS support FROM subsets JOIN n USING (fold) GROUP BY fold, s HAVING sum(c) / any_value(n) >= 0.01),
splits AS (
    SELECT fold, support, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
        list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent
    FROM itemsets, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(items)) AS BIGINT) - 1)) AS m) WHERE len(items) >= 2
),
rc AS (
    SELECT s.fold, s.antecedent, unnest(s.consequent) AS candidate, s.support, s.support / a.support AS confidence, s.support / a.support / c.support AS lift
    FROM splits s JOIN itemsets a ON a.fold = s.fold AND a.items = s.antecedent JOIN itemsets c ON c.fold = s.fold AND c.items = s.consequent
    WHERE s.support / a.support >= 0.1
),
sides AS (
    SELECT k.fold, p.*, CAST(p.ts >= k.cutoff AS INTEGER) AS is_validation FROM purchases p JOIN k ON p.ts < k.val_end
),
anchors AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY fold, client_id, ts) AS n, max(ts) OVER (PARTITION BY fold, client_id, is_validation) AS last_ts,
            row_number() OVER (PARTITION BY fold, client_id, ts ORDER BY event_id) AS r FROM sides
    ) WHERE r = 1 AND (n > 1 OR last_ts > ts)
),
port AS (
    SELECT a.fold, a.client_id, a.event_id, a.is_validation, list(DISTINCT b.item) AS portfolio
    FROM anchors a JOIN purchases b ON b.client_id = a.client_id AND b.ts < a.ts GROUP BY ALL
)
SELECT CAST(p.fold AS INTEGER) AS fold, p.client_id, p.event_id, rc.candidate, p.is_validation,
    sum(10 * rc.confidence * rc.lift * rc.lift * ln(1 + 1000 * rc.support)) AS score
FROM port p JOIN rc ON rc.fold = p.fold AND list_has_all(p.portfolio, rc.antecedent)
GROUP BY ALL HAVING sum(10 * rc.confidence * rc.lift * rc.lift * ln(1 + 1000 * rc.support)) > 0"""
