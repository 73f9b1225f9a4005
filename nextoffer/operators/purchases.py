"""Cleaned purchase history: one row per issued contract and policyholder.

A purchase is an issued offer (contract id neither null nor 0, product type
neither null nor 0) joined to its policyholder links. Offers that share a
contract id are corrections of one another; the earliest by
``(issued_at, offer_id)`` stands for the contract. Repeated offer rows are
exact copies and collapse in the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.functions.columns import nan_to_null, yes_no
from nextoffer.operators.graph import chain_starts
from nextoffer.sources.scratch import stored

# Text in a role description that marks the policyholder; case-sensitive.
POLICYHOLDER = "Policyholder"

# Largest catalogue that is shipped to executors as a literal list.
MAX_LOOKUP_VALUES = 10_000

PURCHASE_COLUMNS = (
    "client_id",
    "event_id",
    "contract_id",
    "ts",
    "item",
    "amount",
    "coverage",
    "has_claim",
    "has_debt",
)


def bounded_values(df: DataFrame, column: str, limit: int = MAX_LOOKUP_VALUES) -> list | None:
    """Distinct values of ``column`` if there are at most ``limit``, else None.

    Lets a small catalogue become a literal ``isin`` filter that reaches the
    parquet scan; a catalogue over the bound falls back to a join.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows if r[0] is not None)


def issued_offers(offers: DataFrame) -> DataFrame:
    """One row per issued contract: its earliest offer by (issued_at, offer_id).

    Every column of ``offers`` rides along in the aggregation, so callers
    select the columns they need first; the scan then reads only those.
    """
    issued = offers.filter(
        F.col("contract_id").isNotNull()
        & (F.col("contract_id") != 0)
        & F.col("product_type").isNotNull()
        & (F.col("product_type") != 0)
    )
    keep = [c for c in offers.columns if c not in ("issued_at", "offer_id", "contract_id")]
    first = issued.groupBy("contract_id").agg(
        F.min(F.struct("issued_at", "offer_id", *keep)).alias("o")
    )
    return first.select("contract_id", "o.*")


def policyholder_links(parties: DataFrame, roles: DataFrame) -> DataFrame:
    """Offer-party rows with a client whose role description names the policyholder."""
    holder_roles = roles.filter(F.col("description").contains(POLICYHOLDER))
    linked = parties.filter(F.col("client_id").isNotNull())
    ids = bounded_values(holder_roles, "role_id")
    if ids is not None:
        return linked.filter(F.col("role_id").isin(ids))
    return linked.join(holder_roles.select("role_id"), "role_id", "left_semi")


def build_purchases(offers: DataFrame, parties: DataFrame, roles: DataFrame) -> DataFrame:
    """Purchase history with the canonical event columns.

    ``ts`` is the calendar date of issue, so day differences count date
    boundaries. Money NaN becomes null; flags are 1 only for an exact 'D'.
    """
    needed = ["offer_id", "contract_id", "product_type", "issued_at", "premium_total", "sum_insured", "has_claim", "has_debt"]
    o = issued_offers(offers.select(*needed)).select(
        F.col("offer_id").alias("event_id"),
        "contract_id",
        F.to_date("issued_at").alias("ts"),
        F.col("product_type").alias("item"),
        nan_to_null("premium_total").alias("amount"),
        nan_to_null("sum_insured").alias("coverage"),
        yes_no("has_claim").alias("has_claim"),
        yes_no("has_debt").alias("has_debt"),
    )
    links = policyholder_links(parties, roles).select(
        "client_id", F.col("offer_id").alias("event_id")
    )
    # Joining on event_id first leaves the rows hash-partitioned on it, so the
    # de-duplication of (event_id, client_id) needs no further shuffle.
    joined = links.join(o, "event_id").dropDuplicates(["event_id", "client_id"])
    return joined.select(*PURCHASE_COLUMNS)


def purchase_geography(parties: DataFrame, roles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Smallest non-null municipality and province on each purchase's policyholder links."""
    geo = (
        policyholder_links(parties, roles)
        .groupBy(F.col("offer_id").alias("event_id"), "client_id")
        .agg(F.min("municipality").alias("municipality"), F.min("province").alias("province"))
    )
    return purchases.join(geo, ["event_id", "client_id"], "left")


def record_age(df: DataFrame, as_of: str, ts: str = "ts") -> DataFrame:
    """Add the issue year, whole days between ``ts`` and ``as_of``, and that span in years (days / 365.25)."""
    days = F.datediff(F.to_date(F.lit(as_of)), F.to_date(ts))
    return df.withColumn("issue_year", F.year(ts)).withColumn("days_old", days).withColumn(
        "years_old", days / 365.25
    )


def contract_lineage(offers: DataFrame) -> DataFrame:
    """The first contract behind every contract, over all the contracts it replaced.

    ``generation`` counts the steps back; ``successors`` the contracts that
    name this one as replaced. A contract that is replaced in a circle has no
    first one: its ``first_contract_id``, ``generation`` and ``first_ts`` are null.
    """
    rows = issued_offers(offers.select("offer_id", "contract_id", "product_type", "issued_at", "replaced_contract_no"))
    contracts = stored(rows.select("contract_id", F.to_date("issued_at").alias("ts"), F.col("replaced_contract_no").alias("replaced")), "contracts")
    named = contracts.where("replaced != contract_id").select("contract_id", "replaced")
    links = named.join(contracts.select(F.col("contract_id").alias("replaced")), "replaced")
    starts = chain_starts(links.select(F.col("contract_id").alias("node"), F.col("replaced").alias("back")))
    successors = links.groupBy(F.col("replaced").alias("contract_id")).agg(F.count("*").alias("successors"))
    dates = contracts.select(F.col("contract_id").alias("first_contract_id"), F.col("ts").alias("first_ts"))
    behind = starts.select(F.col("node").alias("contract_id"), "start", "steps", F.lit(True).alias("linked"))
    first = F.when(F.col("linked"), F.col("start")).otherwise(F.col("contract_id"))
    out = contracts.select("contract_id").join(behind, "contract_id", "left").join(successors, "contract_id", "left")
    return (
        out.withColumn("first_contract_id", first)
        .join(dates, "first_contract_id", "left")
        .select(
            "contract_id",
            "first_contract_id",
            F.when(F.col("linked"), F.col("steps")).otherwise(0).cast("int").alias("generation"),
            "first_ts",
            F.coalesce("successors", F.lit(0)).cast("long").alias("successors"),
        )
    )
