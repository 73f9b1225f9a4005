"""Jobs: who a client is and was, and where a contract comes from."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators import clients as cl
from nextoffer.operators import history
from nextoffer.operators import purchases as pu
from nextoffer.plans.base import PURCHASES_CTE, output_path, purchases, qualified
from nextoffer.sources.tables import load


def client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client's municipality, marital status and occupation, with the time they held.

    The offers in the folder are merged into the folder's stored history, so
    offers that arrive late, or again, correct the versions around them.
    """
    recorded = history.recorded_values(load(spark, source_dir, "offers"), load(spark, source_dir, "offer_parties"))
    key = hashlib.md5(qualified(spark, source_dir).encode()).hexdigest()[:16]
    merged = history.merge_into_history(recorded, output_path(spark, f"client_history/{key}"))
    return merged.select("client_id", "valid_from", "valid_to", "is_current", *history.VALUES)


def purchase_client_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase with the client values that held at the end of its day."""
    recorded = history.recorded_values(load(spark, source_dir, "offers"), load(spark, source_dir, "offer_parties"))
    rows = purchases(spark, source_dir).select("client_id", "event_id", "ts", "item")
    return history.as_of_day(rows, history.client_versions(recorded)).select("client_id", "event_id", "ts", "item", *history.VALUES)


def client_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client ids that belong to the same person or firm."""
    return cl.identity_groups(load(spark, source_dir, "client_master"), load(spark, source_dir, "offer_parties"))


def contract_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first contract behind every contract."""
    return pu.contract_lineage(load(spark, source_dir, "offers"))


_VERSIONS = """
r AS (
    SELECT l.client_id, o.issued_at AS t, min(l.municipality) AS m, min(l.marital_status) AS s, min(l.occupation) AS o
    FROM offer_parties l JOIN (SELECT DISTINCT offer_id, issued_at FROM offers) o ON o.offer_id = l.offer_id
    WHERE l.client_id IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT client_id, t, last_value(m IGNORE NULLS) OVER w AS m, last_value(s IGNORE NULLS) OVER w AS s,
        last_value(o IGNORE NULLS) OVER w AS o
    FROM r WINDOW w AS (PARTITION BY client_id ORDER BY t)
),
starts AS (
    SELECT * FROM filled
    WINDOW w AS (PARTITION BY client_id ORDER BY t)
    QUALIFY row_number() OVER w = 1 OR (m, s, o) IS DISTINCT FROM (lag(m) OVER w, lag(s) OVER w, lag(o) OVER w)
),
versions AS (
    SELECT client_id, t AS valid_from, lead(t) OVER (PARTITION BY client_id ORDER BY t) AS valid_to, m, s, o FROM starts
)"""

CLIENT_HISTORY_SQL = "WITH " + _VERSIONS + """
SELECT client_id, valid_from, valid_to, CAST(valid_to IS NULL AS INTEGER) AS is_current,
    m AS municipality, s AS marital_status, o AS occupation
FROM versions"""

PURCHASE_CLIENT_ASOF_SQL = PURCHASES_CTE + "," + _VERSIONS + """
SELECT p.client_id, p.event_id, p.ts, p.item, v.m AS municipality, v.s AS marital_status, v.o AS occupation
FROM purchases p JOIN versions v ON v.client_id = p.client_id AND v.valid_from < p.ts + INTERVAL 1 DAY
    AND (v.valid_to IS NULL OR v.valid_to >= p.ts + INTERVAL 1 DAY)"""

CLIENT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE rows AS (
    SELECT client_id, trim(national_id, ' ') AS n, upper(trim(passport_no, ' ')) AS p
    FROM (SELECT client_id, national_id, passport_no FROM client_master UNION SELECT client_id, national_id, passport_no FROM offer_parties)
    WHERE client_id IS NOT NULL
),
ids AS (
    SELECT DISTINCT client_id, 'n' || lpad(n, 13, '0') AS id FROM rows
    WHERE regexp_full_match(n, '[0-9]{1,13}') AND NOT regexp_full_match(n, '0+')
    UNION SELECT DISTINCT client_id, 'p' || p FROM rows WHERE p <> ''
),
links AS (SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM ids a JOIN ids b ON a.id = b.id WHERE a.client_id <> b.client_id),
reached AS (
    SELECT DISTINCT client_id, client_id AS other FROM rows
    UNION SELECT r.client_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
party AS (SELECT client_id, min(other) AS party_id FROM reached GROUP BY client_id)
SELECT client_id, party_id, count(*) OVER (PARTITION BY party_id) AS clients FROM party"""

CONTRACT_LINEAGE_SQL = """
WITH RECURSIVE contracts AS (
    SELECT contract_id, CAST(issued_at AS DATE) AS ts, replaced_contract_no AS replaced FROM offers
    WHERE contract_id <> 0 AND product_type <> 0
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY issued_at, offer_id) = 1
),
links AS (SELECT c.contract_id, c.replaced FROM contracts c JOIN contracts b ON b.contract_id = c.replaced WHERE c.replaced <> c.contract_id),
chain AS (
    SELECT contract_id, contract_id AS first_contract_id, 0 AS generation, ts AS first_ts FROM contracts
    WHERE contract_id NOT IN (SELECT contract_id FROM links)
    UNION ALL
    SELECT l.contract_id, c.first_contract_id, c.generation + 1, c.first_ts FROM chain c JOIN links l ON l.replaced = c.contract_id
)
SELECT c.contract_id, h.first_contract_id, h.generation, h.first_ts,
    (SELECT count(*) FROM links l WHERE l.replaced = c.contract_id) AS successors
FROM contracts c LEFT JOIN chain h ON h.contract_id = c.contract_id"""
