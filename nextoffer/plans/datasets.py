"""Jobs that write the tables which models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators import clients as cl
from nextoffer.operators import datasets as ds
from nextoffer.operators.folds import temporal_folds
from nextoffer.operators.purchases import purchase_geography
from nextoffer.plans.base import PURCHASES_CTE, purchases, write_table
from nextoffer.plans.clients import _DIM_CTE, AGE_REPAIR_SQL, DRIVING_YEARS_IMPUTE_SQL
from nextoffer.plans.evaluation import FOLDS_CTE
from nextoffer.plans.rules import FOLD_RULE_SCORES_SQL
from nextoffer.sources.tables import load


def policy_client_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase of a registered client with the client's cleaned attributes, written as a table.

    Two tables beside it say how complete it is: ``policy_client_fill_rates``
    (share of filled rows per column) and ``policy_client_left_out`` (purchases
    of clients that the register doesn't know).
    """
    p = purchases(spark, source_dir)
    master, parties = load(spark, source_dir, "client_master"), load(spark, source_dir, "offer_parties")
    attributes = ds.client_attributes(master, parties)
    rows = write_table(ds.policy_client_dataset(p, load(spark, source_dir, "offers"), attributes, cl.AS_OF_DATE), "policy_client_dataset")
    write_table(ds.fill_rates(rows), "policy_client_fill_rates")
    write_table(p.join(master.select("client_id"), "client_id", "left_anti"), "policy_client_left_out")
    return rows


def ranking_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranking features of the holdout fold, fitted on its training purchases only; written as a table."""
    p = purchases(spark, source_dir)
    parties, roles = load(spark, source_dir, "offer_parties"), load(spark, source_dir, "party_roles")
    holdout = temporal_folds(p).where("is_holdout")
    owner_types = cl.client_dimension(load(spark, source_dir, "client_master")).select("client_id", "owner_type")
    return write_table(ds.ranking_features(purchase_geography(parties, roles, p), holdout, owner_types), "ranking_features")


POLICY_CLIENT_DATASET_SQL = PURCHASES_CTE + "," + _DIM_CTE.replace("WITH m AS", "m AS", 1) + """,
ages AS (""" + AGE_REPAIR_SQL + """),
imputed AS (""" + DRIVING_YEARS_IMPUTE_SQL + """),
linked AS (
    SELECT client_id, min(CASE WHEN regexp_full_match(trim(owner_type), '[0-9]+') THEN TRY_CAST(trim(owner_type) AS INTEGER) END) AS owner_type,
        min(CASE WHEN sex_id = 2 THEN 0 ELSE sex_id END) AS gender
    FROM offer_parties GROUP BY client_id
),
flags AS (
    SELECT offer_id, max(CASE WHEN is_replacement = 'D' OR coalesce(replaced_contract_no, 0) > 0 THEN 1 ELSE 0 END) AS has_prev_policy
    FROM offers GROUP BY offer_id
)
SELECT p.client_id, p.event_id, p.ts, p.item, p.amount, CAST(year(p.ts) AS INTEGER) AS issue_year,
    CAST(date_diff('day', p.ts, DATE '2025-01-01') AS INTEGER) AS days_old, date_diff('day', p.ts, DATE '2025-01-01') / 365.25 AS years_old,
    f.has_prev_policy, coalesce(d.owner_type, l.owner_type) AS owner_type, d.is_foreign,
    CAST(coalesce(d.gender, l.gender) AS INTEGER) AS gender, a.age, i.driving_years, i.marital_status
FROM purchases p JOIN dim2 d ON d.client_id = p.client_id LEFT JOIN flags f ON f.offer_id = p.event_id
LEFT JOIN linked l ON l.client_id = p.client_id LEFT JOIN ages a ON a.client_id = p.client_id
LEFT JOIN imputed i ON i.client_id = p.client_id"""

RANKING_FEATURES_SQL = FOLDS_CTE + "," + _DIM_CTE.replace("WITH m AS", "m AS", 1) + """,
h AS (SELECT * FROM k WHERE fold = nf AND nf >= 2),
known AS (SELECT p.*, CAST(p.ts >= h.cutoff AS INTEGER) AS side FROM purchases p, h WHERE p.ts < h.val_end),
train AS (SELECT * FROM known WHERE side = 0),
geo AS (SELECT offer_id, client_id, min(province) AS province FROM holder_links GROUP BY ALL),
client_days AS (
    SELECT client_id, side, ts, min(event_id) AS event_id, count(*) AS n, lead(ts) OVER (PARTITION BY client_id, side ORDER BY ts) AS next_ts
    FROM known GROUP BY client_id, side, ts
),
anchors AS (
    SELECT d.*, p.item, g.province FROM client_days d JOIN known p ON p.client_id = d.client_id AND p.event_id = d.event_id
    LEFT JOIN geo g ON g.client_id = d.client_id AND g.offer_id = d.event_id WHERE d.n > 1 OR d.next_ts IS NOT NULL
),
positives AS (
    SELECT DISTINCT a.client_id, a.event_id, b.item AS candidate FROM anchors a JOIN known b ON b.client_id = a.client_id AND b.side = a.side
        AND ((a.n > 1 AND b.ts = a.ts AND b.event_id <> a.event_id) OR (a.n = 1 AND b.ts = a.next_ts))
),
past AS (
    SELECT a.client_id, a.event_id, b.item, count(*) AS n, max(b.ts) AS last_ts FROM anchors a JOIN purchases b ON b.client_id = a.client_id
        AND (b.ts < a.ts OR (b.ts = a.ts AND b.event_id < a.event_id)) GROUP BY ALL
),
totals AS (SELECT client_id, event_id, sum(n) AS n, count(*) AS items FROM past GROUP BY ALL),
premiums AS (
    SELECT client_id, event_id, avg(amount) OVER (PARTITION BY client_id ORDER BY ts, event_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev3_mean
    FROM purchases
),
pairs AS (
    SELECT item AS from_item, lead(item) OVER w AS to_item, lead(ts) OVER w AS to_ts FROM train WINDOW w AS (PARTITION BY client_id ORDER BY ts, event_id)
),
weights AS (
    SELECT from_item, to_item, sum(pow(2.0, -date_diff('day', to_ts, (SELECT max(ts) FROM train)) / 365.0)) AS w FROM pairs WHERE to_item IS NOT NULL GROUP BY ALL
),
trans AS (SELECT from_item, to_item, w / sum(w) OVER (PARTITION BY from_item) AS p FROM weights),
pop AS (SELECT item, count(*) / (SELECT count(*) FROM train) AS share FROM train GROUP BY item),
local AS (
    SELECT province, item, count(*) / sum(count(*)) OVER (PARTITION BY province) AS share
    FROM train t JOIN geo g ON g.client_id = t.client_id AND g.offer_id = t.event_id WHERE province IS NOT NULL GROUP BY province, item
),
med AS (SELECT item, median(amount) AS v FROM train GROUP BY item),
worth AS (
    SELECT item, CASE WHEN v IS NULL THEN NULL WHEN max(v) OVER () = min(v) OVER () THEN 0 ELSE (v - min(v) OVER ()) / (max(v) OVER () - min(v) OVER ()) END AS score FROM med
),
by_rule AS (SELECT r.* FROM (""" + FOLD_RULE_SCORES_SQL + """) r JOIN h ON h.fold = r.fold)
SELECT a.client_id, a.event_id, c.item AS candidate, a.side AS is_validation, CAST(l.candidate IS NOT NULL AS INTEGER) AS label,
    CAST(coalesce(s.n, 0) AS INTEGER) AS cand_prior_count, CAST(coalesce(date_diff('day', s.last_ts, a.ts), 0) AS INTEGER) AS days_since,
    CAST(coalesce(t.n, 0) AS INTEGER) AS prior_count, CAST(coalesce(t.items, 0) AS INTEGER) AS distinct_prior_items, m3.prev3_mean,
    coalesce(tr.p, 0) AS p, coalesce(lo.share, c.share, 0) AS province_pop, coalesce(w.score, 0) AS value_score, coalesce(r.score, 0) AS rule_score,
    d.owner_type || '_' || c.item AS owner_candidate
FROM anchors a CROSS JOIN pop c
LEFT JOIN positives l ON l.client_id = a.client_id AND l.event_id = a.event_id AND l.candidate = c.item
LEFT JOIN past s ON s.client_id = a.client_id AND s.event_id = a.event_id AND s.item = c.item
LEFT JOIN totals t ON t.client_id = a.client_id AND t.event_id = a.event_id
LEFT JOIN premiums m3 ON m3.client_id = a.client_id AND m3.event_id = a.event_id
LEFT JOIN trans tr ON tr.from_item = a.item AND tr.to_item = c.item
LEFT JOIN local lo ON lo.province = a.province AND lo.item = c.item
LEFT JOIN worth w ON w.item = c.item
LEFT JOIN by_rule r ON r.client_id = a.client_id AND r.event_id = a.event_id AND r.candidate = c.item
LEFT JOIN dim2 d ON d.client_id = a.client_id"""
