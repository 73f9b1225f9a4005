"""Dated client values: what was recorded when, as versions without gaps, and lookups by time.

One client can be on a sixth of all offers, so no window holds all rows of a
client. Rows are ordered within a client's day; values are carried from day to
day by a second window over one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.sources.scratch import add_layer, read_layered, stored

VALUES = ("municipality", "marital_status", "occupation")
KEY = ("client_id",)


def recorded_values(offers: DataFrame, parties: DataFrame) -> DataFrame:
    """``client_id, at`` and the smallest non-null values that the client's offers recorded at that moment."""
    dated = offers.where("issued_at is not null").select("offer_id", F.col("issued_at").alias("at")).distinct()
    return _smallest(parties.where("client_id is not null").join(dated, "offer_id"))


def _smallest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("client_id", "at").agg(*[F.min(c).alias(c) for c in VALUES])


def _same(a: dict[str, Column], b: dict[str, Column]) -> Column:
    same = F.lit(True)
    for c in VALUES:
        same = same & a[c].eqNullSafe(b[c])
    return same


def client_versions(recorded: DataFrame) -> DataFrame:
    """Versions of every client's values: ``client_id, valid_from, valid_to, is_current`` and the values.

    A missing value stays as it was. A version starts with the client's first
    moment and whenever a value changes.
    """
    rows = recorded.withColumn("day", F.to_date("at"))
    by_client = Window.partitionBy("client_id").orderBy("day")
    by_day = Window.partitionBy("client_id", "day").orderBy("at")
    until_now = by_day.rowsBetween(Window.unboundedPreceding, 0)
    earlier = by_client.rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("client_id", "day").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c) for c in VALUES])
    days = days.select(
        "client_id", "day", (F.row_number().over(by_client) == 1).alias("first_day"), *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in VALUES]
    )
    filled = rows.join(days, ["client_id", "day"])
    filled = filled.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(until_now), f"{c}_before") for c in VALUES})
    opening = F.row_number().over(by_day) == 1
    before = {c: F.when(opening, F.col(f"{c}_before")).otherwise(F.lag(c).over(by_day)) for c in VALUES}
    starts = filled.withColumn("new", (opening & F.col("first_day")) | ~_same(before, {c: F.col(c) for c in VALUES})).where("new")
    later = by_client.rowsBetween(1, Window.unboundedFollowing)
    following = starts.groupBy("client_id", "day").agg(F.min("at").alias("at")).select("client_id", "day", F.first("at").over(later).alias("next_day_start"))
    ends = F.coalesce(F.lead("at").over(by_day), F.col("next_day_start"))
    return starts.join(following, ["client_id", "day"]).withColumn("valid_to", ends).select(
        "client_id", F.col("at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().cast("int").alias("is_current"), *VALUES
    )


def merge_into_history(recorded: DataFrame, root: str) -> DataFrame:
    """Merge newly recorded values into the history stored at ``root`` and return all of it.

    What was recorded is kept beside the versions, since a late offer can turn
    a value that changed nothing into a change. Only the versions of clients in
    the batch are worked out again. Batches may come in any order, and loading
    one twice changes nothing; a batch whose load failed is loaded again.
    """
    spark = recorded.sparkSession
    batch = stored(recorded, "recorded")
    known = read_layered(spark, f"{root}/recorded", ("client_id", "at"))
    if known is not None:
        moments = batch.select("client_id", "at")
        batch = stored(_smallest(batch.unionByName(known.join(moments, ["client_id", "at"], "left_semi"))), "recorded")
        clients = batch.select("client_id").distinct()
        others = known.join(clients, "client_id", "left_semi").join(moments, ["client_id", "at"], "left_anti")
        versions = client_versions(batch.unionByName(others))
    else:
        versions = client_versions(batch)
    add_layer(batch, f"{root}/recorded", ("client_id", "at"))
    add_layer(versions, f"{root}/versions", KEY)
    return read_layered(spark, f"{root}/versions", KEY)


def as_of_day(rows: DataFrame, versions: DataFrame, values: Sequence[str] = VALUES) -> DataFrame:
    """Add to ``rows`` (``client_id, ts``) the ``values`` in force at the end of day ``ts``.

    Rows and versions meet in one list of days per client, in which the last
    version is carried forward, so no row is compared with several versions.
    """
    started = versions.groupBy("client_id", F.to_date("valid_from").alias("ts")).agg(F.max_by(F.struct(*values), "valid_from").alias("version"))
    asked = rows.select("client_id", "ts").distinct()
    days = started.join(asked.withColumn("asked", F.lit(True)), ["client_id", "ts"], "full")
    so_far = Window.partitionBy("client_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("asked")
    return rows.join(days.select("client_id", "ts", *[F.col(f"version.{c}").alias(c) for c in values]), ["client_id", "ts"])
