"""Jobs: client records, cleaning audits and client-level profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextoffer.operators import clients as cl
from nextoffer.operators import transitions as tr
from nextoffer.operators.purchases import purchase_geography
from nextoffer.plans.base import PURCHASES_CTE, purchases, upsert_table
from nextoffer.sources.tables import load


def client_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled client records with decoded national-id attributes (not merged into a table)."""
    return cl.client_dimension(load(spark, source_dir, "client_master"))


def client_dimension_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled client records merged into the client dimension by client_id.

    Returns the dimension rows of the clients in this extract, as stored.
    """
    dim = client_dimension(spark, source_dir).select(*cl.DIMENSION_COLUMNS)
    stored = upsert_table(dim, "client_dimension", ["client_id"])
    return stored.join(dim.select("client_id"), "client_id", "left_semi").select(*cl.DIMENSION_COLUMNS)


def age_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausible ages replaced by their (marital status, municipality) group median."""
    master = load(spark, source_dir, "client_master")
    parties = load(spark, source_dir, "offer_parties")
    return cl.repair_age(cl.client_dimension(master), master, parties)


def driving_years_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driving years and marital status of persons, imputed by age band then globally."""
    master = load(spark, source_dir, "client_master")
    return cl.impute_persons(cl.client_dimension(master), master)


def flag_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yes/no flags of every offer as 0/1 plus the had-previous-policy flag."""
    return cl.flag_encoding(load(spark, source_dir, "offers"))


def client_contact_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: phone, e-mail and licence presence, and linked offers."""
    return cl.contact_flags(load(spark, source_dir, "offer_parties"))


def orphan_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers with no linked client."""
    return cl.orphan_offers(load(spark, source_dir, "offers"), load(spark, source_dir, "offer_parties"))


def product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name of every product type occurring in offers, falling back to its code."""
    return cl.product_names(load(spark, source_dir, "offers"), load(spark, source_dir, "product_types"))


def pseudonymized_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable pseudonymous keys for national ids, with the clients behind each."""
    return cl.pseudonymized(load(spark, source_dir, "client_master"))


def repeat_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients with at least two purchases, their count and span."""
    return cl.repeat_clients(purchases(spark, source_dir))


def client_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per client: spend, products, claims, debt, active years."""
    return cl.client_summary(purchases(spark, source_dir))


def client_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract length, time as a client, and usual broker and branch."""
    return cl.client_tenure(purchases(spark, source_dir), load(spark, source_dir, "offers"))


def group_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders of each product: count, mean age, mean premium, claim share."""
    return cl.group_profile(purchases(spark, source_dir), client_dimension(spark, source_dir))


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transition probabilities per (age band, owner type, municipality) segment."""
    parties = load(spark, source_dir, "offer_parties")
    roles = load(spark, source_dir, "party_roles")
    p = purchase_geography(parties, roles, purchases(spark, source_dir))
    # Pairs are counted per client first, so client attributes join onto at
    # most (municipalities x catalogue^2) rows per client, not onto purchases.
    pairs = tr.consecutive_pairs(p, extra=["municipality"]).groupBy(
        "client_id", "municipality", "from_item", "to_item"
    ).agg(F.count(F.lit(1)).alias("n"))
    dim = client_dimension(spark, source_dir).select("client_id", "age_band", "owner_type")
    x = pairs.join(dim, "client_id", "left")
    seg = ["age_band", "owner_type", "municipality"]
    counts = x.groupBy(*seg, "from_item", "to_item").agg(F.sum("n").alias("pairs"))
    w = Window.partitionBy(*seg, "from_item")
    return counts.withColumn("prob", F.col("pairs") / F.sum("pairs").over(w)).select(
        *seg, "from_item", "to_item", "pairs", "prob"
    )


def popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global and per-province purchase share of every product."""
    from nextoffer.operators.stats import popularity as pop

    parties = load(spark, source_dir, "offer_parties")
    roles = load(spark, source_dir, "party_roles")
    p = purchase_geography(parties, roles, purchases(spark, source_dir))
    return pop(p)


_DIM_CTE = """
WITH m AS (
    SELECT client_id, min(national_id) FILTER (trim(national_id) <> '') AS national_id, min(owner_type) AS owner_type,
        min(passport_no) FILTER (trim(passport_no) <> '') AS passport_no, min(birth_date) AS birth_date, min(sex_id) AS sex_id,
        min(licence_date) AS licence_date, min(marital_status) AS marital_status
    FROM client_master GROUP BY client_id
),
f AS (
    SELECT *, CASE WHEN coalesce(length(trim(passport_no)) > 0, false) THEN 1 ELSE 0 END AS is_foreign FROM m
),
d AS (
    SELECT *, owner_type = 1 AND is_foreign = 0 AND length(national_id) = 13
        AND regexp_full_match(national_id, '[0-9]{13}') AS ok,
        TRY_CAST(substr(national_id, 5, 3) AS INTEGER) AS y
    FROM f
),
dim AS (
    SELECT client_id, owner_type, is_foreign,
        CAST(2025 - CASE WHEN ok THEN CASE WHEN y < 800 THEN 2000 + y ELSE 1000 + y END
                      ELSE year(birth_date) END AS INTEGER) AS age,
        CASE WHEN ok THEN CASE WHEN CAST(substr(national_id, 10, 3) AS INTEGER) < 500 THEN 1 ELSE 0 END
             ELSE CASE WHEN sex_id = 2 THEN 0 ELSE sex_id END END AS gender,
        CASE WHEN ok THEN substr(national_id, 8, 2) END AS birthplace,
        licence_date, marital_status
    FROM d
),
dim2 AS (
    SELECT *, CASE WHEN age > 0 AND age <= 25 THEN 0 WHEN age > 25 AND age <= 35 THEN 1
        WHEN age > 35 AND age <= 50 THEN 2 WHEN age > 50 AND age <= 65 THEN 3
        WHEN age > 65 AND age <= 100 THEN 4 END AS age_band
    FROM dim
)"""

CLIENT_DIMENSION_MERGE_SQL = _DIM_CTE + """
SELECT client_id, owner_type, is_foreign, age, age_band, CAST(gender AS INTEGER) AS gender, birthplace FROM dim2"""

AGE_REPAIR_SQL = _DIM_CTE + """,
muni AS (SELECT client_id, min(municipality) AS municipality FROM offer_parties
         WHERE client_id IS NOT NULL GROUP BY client_id),
x AS (
    SELECT d.client_id, CAST(d.age AS DOUBLE) AS age, mu.municipality,
        CASE WHEN d.marital_status = 2 THEN 0 ELSE d.marital_status END AS marital
    FROM dim2 d JOIN muni mu ON mu.client_id = d.client_id
),
med AS (SELECT marital, municipality, median(age) AS gm FROM x GROUP BY ALL)
SELECT x.client_id,
    CASE WHEN (x.age < 18 OR x.age > 90) AND (x.marital IS NULL OR x.municipality IS NULL) THEN NULL
         WHEN x.age < 18 OR x.age > 90 THEN med.gm ELSE x.age END AS age
FROM x LEFT JOIN med ON med.marital IS NOT DISTINCT FROM x.marital
    AND med.municipality IS NOT DISTINCT FROM x.municipality"""

DRIVING_YEARS_IMPUTE_SQL = _DIM_CTE + """,
x AS (
    SELECT client_id, age_band, CAST(2025 - year(licence_date) AS DOUBLE) AS dy,
        CASE WHEN marital_status = 2 THEN 0 ELSE marital_status END AS marital
    FROM dim2 WHERE owner_type = 1
),
bm AS (
    SELECT age_band, marital, count(*) AS c FROM x WHERE marital IS NOT NULL GROUP BY ALL
),
band AS (
    SELECT b.age_band, median(x.dy) AS band_dy,
        (SELECT marital FROM bm WHERE bm.age_band IS NOT DISTINCT FROM b.age_band
         ORDER BY c DESC, marital LIMIT 1) AS band_marital
    FROM (SELECT DISTINCT age_band FROM x) b LEFT JOIN x ON x.age_band IS NOT DISTINCT FROM b.age_band
    GROUP BY b.age_band
),
allm AS (
    SELECT marital FROM x WHERE marital IS NOT NULL GROUP BY marital ORDER BY count(*) DESC, marital LIMIT 1
)
SELECT x.client_id, coalesce(x.dy, band.band_dy, (SELECT median(dy) FROM x)) AS driving_years,
    CAST(coalesce(x.marital, band.band_marital, (SELECT marital FROM allm)) AS INTEGER) AS marital_status
FROM x LEFT JOIN band ON band.age_band IS NOT DISTINCT FROM x.age_band"""

FLAG_ENCODING_SQL = """
SELECT offer_id,
    CASE WHEN has_debt = 'D' THEN 1 ELSE 0 END AS has_debt,
    CASE WHEN has_claim = 'D' THEN 1 ELSE 0 END AS has_claim,
    CASE WHEN is_replacement = 'D' THEN 1 ELSE 0 END AS is_replacement,
    CASE WHEN uw_flag = 'D' THEN 1 ELSE 0 END AS uw_flag,
    CASE WHEN renewal_flag = 'D' THEN 1 ELSE 0 END AS renewal_flag,
    CASE WHEN is_replacement = 'D' OR coalesce(replaced_contract_no, 0) > 0 THEN 1 ELSE 0 END AS has_prev_policy
FROM (SELECT DISTINCT ON (offer_id) * FROM offers)"""

CLIENT_CONTACT_FLAGS_SQL = """
SELECT client_id,
    max(CASE WHEN coalesce(length(trim(phone)) > 0, false) THEN 1 ELSE 0 END) AS has_phone,
    max(CASE WHEN coalesce(length(trim(email)) > 0, false) THEN 1 ELSE 0 END) AS has_email,
    max(CASE WHEN licence_date IS NOT NULL THEN 1 ELSE 0 END) AS has_licence,
    count(DISTINCT offer_id) AS links
FROM offer_parties WHERE client_id IS NOT NULL GROUP BY client_id"""

ORPHAN_OFFERS_SQL = """
SELECT DISTINCT offer_id,
    CASE WHEN contract_id IS NOT NULL AND contract_id <> 0 THEN 1 ELSE 0 END AS issued
FROM offers o
WHERE NOT EXISTS (SELECT 1 FROM offer_parties l WHERE l.offer_id = o.offer_id AND l.client_id IS NOT NULL)"""

PRODUCT_NAMES_SQL = """
SELECT o.product_type,
    coalesce(CASE WHEN t.is_policy = 'D' THEN t.description END, CAST(o.product_type AS VARCHAR)) AS name,
    count(DISTINCT o.offer_id) AS offers
FROM offers o LEFT JOIN product_types t ON t.product_type = o.product_type
WHERE o.product_type IS NOT NULL GROUP BY o.product_type, t.is_policy, t.description"""

PSEUDONYMIZED_CLIENTS_SQL = """
SELECT substr(sha256(nid), 1, 12) AS pseudo_key, count(DISTINCT client_id) AS clients
FROM (SELECT client_id, trim(national_id) AS nid FROM client_master)
WHERE nid IS NOT NULL AND nid <> '' GROUP BY nid"""

REPEAT_CLIENTS_SQL = PURCHASES_CTE + """
SELECT client_id, count(*) AS purchases, min(ts) AS first_ts, max(ts) AS last_ts,
    CAST(count(DISTINCT item) AS INTEGER) AS distinct_items
FROM purchases GROUP BY client_id HAVING count(*) >= 2"""

CLIENT_SUMMARY_SQL = PURCHASES_CTE + """
SELECT client_id, count(*) AS purchases, sum(amount) AS total_amount, avg(amount) AS mean_amount,
    max(amount) AS max_amount, (list(amount ORDER BY ts DESC, event_id DESC))[1] AS last_amount,
    CAST(count(DISTINCT item) AS INTEGER) AS distinct_items, CAST(sum(has_claim) AS BIGINT) AS claims,
    max(has_claim) AS any_claim, max(has_debt) AS any_debt,
    CAST(year(min(ts)) AS INTEGER) AS first_year, CAST(year(max(ts)) AS INTEGER) AS last_year
FROM purchases GROUP BY client_id"""

CLIENT_TENURE_SQL = PURCHASES_CTE + """,
o AS (SELECT DISTINCT ON (offer_id) offer_id, valid_from, valid_to, broker_id, branch_id FROM offers),
x AS (
    SELECT p.client_id, p.ts, o.broker_id, o.branch_id,
        CASE WHEN o.valid_from IS NOT NULL AND o.valid_to IS NOT NULL AND year(o.valid_to) < 9999
             THEN date_diff('day', CAST(o.valid_from AS DATE), CAST(o.valid_to AS DATE)) END AS days
    FROM purchases p LEFT JOIN o ON o.offer_id = p.event_id
),
mb AS (SELECT client_id, broker_id, count(*) AS c FROM x WHERE broker_id IS NOT NULL GROUP BY ALL),
mr AS (SELECT client_id, branch_id, count(*) AS c FROM x WHERE branch_id IS NOT NULL GROUP BY ALL)
SELECT client_id, avg(days) AS mean_contract_days, CAST(max(days) AS INTEGER) AS max_contract_days,
    CAST(date_diff('day', min(ts), DATE '2025-01-01') AS INTEGER) AS client_days,
    (SELECT broker_id FROM mb WHERE mb.client_id = x.client_id ORDER BY c DESC, broker_id LIMIT 1) AS modal_broker,
    (SELECT branch_id FROM mr WHERE mr.client_id = x.client_id ORDER BY c DESC, branch_id LIMIT 1) AS modal_branch
FROM x GROUP BY client_id"""

GROUP_PROFILE_SQL = PURCHASES_CTE + "," + _DIM_CTE.replace("WITH m AS", "m AS", 1) + """,
claimers AS (SELECT client_id, max(has_claim) AS any_claim FROM purchases GROUP BY client_id),
h AS (SELECT DISTINCT client_id, item FROM purchases)
SELECT h.item, count(*) AS holders, avg(d.age) AS mean_age,
    (SELECT avg(amount) FROM purchases p WHERE p.item = h.item) AS mean_amount,
    avg(c.any_claim) AS claim_share
FROM h JOIN claimers c ON c.client_id = h.client_id LEFT JOIN dim2 d ON d.client_id = h.client_id
GROUP BY h.item"""

SEGMENT_TRANSITIONS_SQL = PURCHASES_CTE + "," + _DIM_CTE.replace("WITH m AS", "m AS", 1) + """,
geo AS (
    SELECT offer_id, client_id, min(municipality) AS municipality FROM holder_links GROUP BY ALL
),
ordered AS (
    SELECT p.*, d.age_band, d.owner_type, g.municipality,
        lead(p.item) OVER (PARTITION BY p.client_id ORDER BY p.ts, p.event_id) AS next_item
    FROM purchases p LEFT JOIN dim2 d ON d.client_id = p.client_id
    LEFT JOIN geo g ON g.offer_id = p.event_id AND g.client_id = p.client_id
),
c AS (
    SELECT age_band, owner_type, municipality, item AS from_item, next_item AS to_item, count(*) AS pairs
    FROM ordered WHERE next_item IS NOT NULL GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY age_band, owner_type, municipality, from_item) AS prob FROM c"""

POPULARITY_SQL = PURCHASES_CTE + """,
geo AS (SELECT offer_id, client_id, min(province) AS province FROM holder_links GROUP BY ALL),
x AS (SELECT p.item, g.province FROM purchases p
      LEFT JOIN geo g ON g.offer_id = p.event_id AND g.client_id = p.client_id),
gl AS (SELECT item, count(*) AS purchases FROM x GROUP BY item),
pr AS (SELECT province, item, count(*) AS purchases FROM x WHERE province IS NOT NULL GROUP BY ALL)
SELECT 'global' AS scope, CAST(NULL AS INTEGER) AS province, item, purchases,
    purchases / sum(purchases) OVER () AS share FROM gl
UNION ALL
SELECT 'province', province, item, purchases,
    purchases / sum(purchases) OVER (PARTITION BY province) FROM pr"""
