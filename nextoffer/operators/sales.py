"""What sales teams follow up: how quotes end, and which yearly renewals are open.

One client can hold a sixth of all offers, so rows are reduced to one per
client, product and day before any window looks along a client's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.purchases import policyholder_links

# A yearly policy counts as renewed when it is bought again this many days later.
RENEWAL_DAYS = (330, 400)


def quotes(offers: DataFrame, parties: DataFrame, roles: DataFrame) -> DataFrame:
    """``client_id, offer_id, item, broker_id, ts``: offers that never became a contract, once per policyholder."""
    open_offers = offers.where("coalesce(contract_id, 0) = 0 and product_type != 0").select(
        "offer_id", F.col("product_type").alias("item"), "broker_id", F.to_date("issued_at").alias("ts")
    )
    holders = policyholder_links(parties, roles).select("client_id", "offer_id")
    return holders.join(open_offers, "offer_id").distinct()


def quote_conversion(q: DataFrame, p: DataFrame) -> DataFrame:
    """Quotes, purchases that followed and the mean days until then, per product and broker.

    A quote converts if its client buys the product on its day or later, from
    any broker; the earliest such purchase counts, also for several quotes. A
    quote without a date can't convert. A null broker is a direct sale.
    """
    key = ["client_id", "item", "ts"]
    asked = q.groupBy(*key, "broker_id").agg(F.count("*").alias("quotes"))
    bought = p.select(*key).distinct().withColumn("bought_on", F.col("ts"))
    from_now = Window.partitionBy("client_id", "item").orderBy("ts").rowsBetween(0, Window.unboundedFollowing)
    days = asked.select(*key).where("ts is not null").distinct().join(bought, key, "full")
    days = days.withColumn("bought_on", F.first("bought_on", ignorenulls=True).over(from_now))
    waited = F.datediff("bought_on", "ts")
    totals = asked.join(days, key, "left").groupBy("item", "broker_id").agg(
        F.sum("quotes").alias("quotes"),
        F.coalesce(F.sum(F.when(waited.isNotNull(), F.col("quotes"))), F.lit(0)).alias("converted"),
        F.sum(waited * F.col("quotes")).alias("waited"),
    )
    mean_days = F.when(F.col("converted") > 0, F.col("waited") / F.col("converted"))
    return totals.select("item", "broker_id", "quotes", "converted", (F.col("converted") / F.col("quotes")).alias("rate"), mean_days.alias("mean_days"))


def open_renewals(p: DataFrame, offers: DataFrame, as_of: str) -> DataFrame:
    """Products whose yearly renewal is open on ``as_of``, with the chance of renewal and the premium at stake.

    Purchases after ``as_of`` are unknown. An item's renewal rate is taken from
    purchases old enough for their whole renewal window to have passed.
    """
    soonest, latest = RENEWAL_DAYS
    age = F.datediff(F.to_date(F.lit(as_of)), "ts")
    known = p.where(age >= 0)
    days = known.groupBy("client_id", "item", "ts").agg(
        F.count("*").alias("purchases"), F.max(F.struct("event_id", "amount")).alias("last")
    )
    in_window = Window.partitionBy("client_id", "item").orderBy(F.unix_date("ts")).rangeBetween(soonest, latest)
    days = days.withColumn("renewed", F.count("*").over(in_window) > 0).withColumn("days_since", age)
    settled = days.where(F.col("days_since") >= latest)
    rates = settled.groupBy("item").agg(
        (F.sum(F.when(F.col("renewed"), F.col("purchases")).otherwise(0)) / F.sum("purchases")).alias("renewal_rate")
    )
    newest = days.groupBy("client_id", "item").agg(F.min(F.struct("days_since", "last")).alias("newest"))
    due = newest.where(F.col("newest.days_since").between(soonest, latest)).select(
        "client_id", "item", "newest.last.event_id", "newest.days_since", "newest.last.amount"
    )
    brokers = offers.where("contract_id != 0").groupBy(F.col("offer_id").alias("event_id")).agg(F.min("broker_id").alias("broker_id"))
    return due.join(brokers, "event_id", "left").join(rates, "item", "left").select(
        "client_id", "item", "event_id", "days_since", "amount", "broker_id", "renewal_rate", (F.col("amount") * F.col("renewal_rate")).alias("expected_amount")
    )
