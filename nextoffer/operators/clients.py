"""Client master records, reconciliation and client-level profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nextoffer.functions.columns import age_band, has_text, pseudo_key, yes_no
from nextoffer.operators.graph import connected_components

# Reference date for ages, driving years and tenure.
AS_OF_YEAR = 2025
AS_OF_DATE = "2025-01-01"


def _marital(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x == 2, F.lit(0)).otherwise(x)


def golden_record(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: every column takes its first non-null value in ``order``.

    An aggregation (``min_by`` with a null ordering for null values), so the
    rows of a key are combined map-side first, whatever their number.
    """
    rank = F.struct(*[F.col(c) for c in order])
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in cols])


def merge_master(master: DataFrame) -> DataFrame:
    """One record per client: every column takes its smallest non-null value; blank text counts as null."""
    fields = [f for f in master.schema.fields if f.name != "client_id"]
    values = {f.name: F.when(F.trim(f.name) != "", F.col(f.name)) if f.dataType == StringType() else F.col(f.name) for f in fields}
    return master.groupBy("client_id").agg(*[F.min(v).alias(c) for c, v in values.items()])


def decode_national_id(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Birth year, birthplace and gender from the 13-digit national id.

    Applies to persons (owner type 1) who are not foreign and whose id is
    exactly 13 digits: year = 2000 + y if y < 800 else 1000 + y with y the
    5th-7th characters; birthplace the 8th-9th; male (1) when the 10th-12th
    are below 500. Otherwise year falls back to the birth date and gender to
    sex_id (2 becomes 0).
    """
    nid = F.col("national_id")
    decodable = (
        (F.col("owner_type") == 1)
        & (F.col("is_foreign") == 0)
        & (F.length(nid) == 13)
        & nid.rlike("^[0-9]{13}$")
    )
    y = F.substring(nid, 5, 3).cast("int")
    year = F.when(decodable, F.when(y < 800, 2000 + y).otherwise(1000 + y)).otherwise(
        F.year("birth_date")
    )
    gender = F.when(decodable, F.when(F.substring(nid, 10, 3).cast("int") < 500, 1).otherwise(0)).otherwise(
        _marital("sex_id")
    )
    age = (F.lit(as_of_year) - year).cast("int")
    return (
        df.withColumn("birthplace", F.when(decodable, F.substring(nid, 8, 2)))
        .withColumn("gender", gender.cast("int"))
        .withColumn("age", age)
        .withColumn("age_band", age_band(age))
    )


def client_dimension(master: DataFrame) -> DataFrame:
    """Reconciled client record with decoded national-id attributes."""
    m = merge_master(master).withColumn("is_foreign", has_text("passport_no").cast("int"))
    return decode_national_id(m)


DIMENSION_COLUMNS = ("client_id", "owner_type", "is_foreign", "age", "age_band", "gender", "birthplace")


def party_attribute(parties: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Smallest non-null value of a link column per client."""
    return (
        parties.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.min(column).alias(name or column))
    )


def repair_age(dim: DataFrame, master: DataFrame, parties: DataFrame, lo: int = 18, hi: int = 90) -> DataFrame:
    """Ages outside [lo, hi] become the median age of their (marital, municipality) group.

    The group median includes the implausible ages themselves; a null group
    key makes the repaired age null.
    """
    muni = party_attribute(parties, "municipality")
    marital = master.groupBy("client_id").agg(_marital(F.min("marital_status")).alias("marital"))
    x = dim.select("client_id", F.col("age").cast("double").alias("age")).join(muni, "client_id").join(
        marital, "client_id", "left"
    )
    keys = ["marital", "municipality"]
    med = x.groupBy(*keys).agg(F.median("age").alias("group_median"))
    med = med.select(*[F.col(k).alias(f"g_{k}") for k in keys], "group_median")
    x = x.join(med, [x[k].eqNullSafe(med[f"g_{k}"]) for k in keys], "left").drop(*[f"g_{k}" for k in keys])
    bad = (F.col("age") < lo) | (F.col("age") > hi)
    null_key = F.col("marital").isNull() | F.col("municipality").isNull()
    fixed = F.when(bad & null_key, F.lit(None).cast("double")).when(bad, F.col("group_median")).otherwise(F.col("age"))
    return x.select("client_id", fixed.alias("age"))


def impute_persons(dim: DataFrame, master: DataFrame) -> DataFrame:
    """Driving years and marital status of persons, filled from the age band, then globally."""
    m = master.groupBy("client_id").agg(
        F.min("licence_date").alias("licence_date"),
        _marital(F.min("marital_status")).alias("marital"),
    )
    x = (
        dim.filter(F.col("owner_type") == 1)
        .select("client_id", "age_band")
        .join(m, "client_id", "left")
        .withColumn("dy", (F.lit(AS_OF_YEAR) - F.year("licence_date")).cast("double"))
    )
    band = x.groupBy("age_band").agg(
        F.median("dy").alias("band_dy"), F.mode("marital", deterministic=True).alias("band_marital")
    )
    overall = x.agg(
        F.median("dy").alias("all_dy"), F.mode("marital", deterministic=True).alias("all_marital")
    )
    x = x.join(band, x["age_band"].eqNullSafe(band["age_band"]), "left").drop(band["age_band"])
    x = x.join(F.broadcast(overall), how="left")  # one-row global statistics
    return x.select(
        "client_id",
        F.coalesce("dy", "band_dy", "all_dy").alias("driving_years"),
        F.coalesce("marital", "band_marital", "all_marital").cast("int").alias("marital_status"),
    )


def contact_flags(parties: DataFrame) -> DataFrame:
    """Per client: any link with a phone, an e-mail, a licence date; distinct linked offers."""
    return (
        parties.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.max(has_text("phone").cast("int")).alias("has_phone"),
            F.max(has_text("email").cast("int")).alias("has_email"),
            F.max(F.col("licence_date").isNotNull().cast("int")).alias("has_licence"),
            F.count_distinct("offer_id").alias("links"),
        )
    )


def pseudonymized(master: DataFrame) -> DataFrame:
    """Pseudonymous key per distinct trimmed national id, with the clients behind it."""
    x = master.select("client_id", F.trim("national_id").alias("nid")).filter(
        F.col("nid").isNotNull() & (F.col("nid") != "")
    )
    return x.groupBy("nid").agg(F.count_distinct("client_id").alias("clients")).select(
        pseudo_key("nid").alias("pseudo_key"), "clients"
    )


def client_summary(p: DataFrame) -> DataFrame:
    order = F.struct("ts", "event_id")
    return p.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("mean_amount"),
        F.max("amount").alias("max_amount"),
        F.max_by("amount", order).alias("last_amount"),
        F.count_distinct("item").cast("int").alias("distinct_items"),
        F.sum("has_claim").cast("long").alias("claims"),
        F.max("has_claim").alias("any_claim"),
        F.max("has_debt").alias("any_debt"),
        F.year(F.min("ts")).alias("first_year"),
        F.year(F.max("ts")).alias("last_year"),
    )


def client_tenure(p: DataFrame, offers: DataFrame, as_of: str = AS_OF_DATE) -> DataFrame:
    o = offers.dropDuplicates(["offer_id"]).select(
        F.col("offer_id").alias("event_id"), "valid_from", "valid_to", "broker_id", "branch_id"
    )
    x = p.select("client_id", "event_id", "ts").join(o, "event_id", "left")
    ok = F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.year("valid_to") < 9999)
    days = F.when(ok, F.datediff(F.to_date("valid_to"), F.to_date("valid_from")))
    return x.groupBy("client_id").agg(
        F.avg(days).alias("mean_contract_days"),
        F.max(days).cast("int").alias("max_contract_days"),
        F.datediff(F.to_date(F.lit(as_of)), F.min("ts")).alias("client_days"),
        F.mode("broker_id", deterministic=True).alias("modal_broker"),
        F.mode("branch_id", deterministic=True).alias("modal_branch"),
    )


def repeat_clients(p: DataFrame, n: int = 2) -> DataFrame:
    return (
        p.groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("item").cast("int").alias("distinct_items"),
        )
        .filter(F.col("purchases") >= n)
    )


def group_profile(p: DataFrame, dim: DataFrame) -> DataFrame:
    """Per item: holders, their mean age, mean premium of its purchases, holders' claim share."""
    claimers = p.groupBy("client_id").agg(F.max("has_claim").alias("any_claim"))
    holders = p.select("client_id", "item").distinct().join(claimers, "client_id").join(
        dim.select("client_id", "age"), "client_id", "left"
    )
    per_holder = holders.groupBy("item").agg(
        F.count(F.lit(1)).alias("holders"),
        F.avg("age").alias("mean_age"),
        F.avg("any_claim").alias("claim_share"),
    )
    amounts = p.groupBy("item").agg(F.avg("amount").alias("mean_amount"))
    return per_holder.join(amounts, "item").select("item", "holders", "mean_age", "mean_amount", "claim_share")


FLAG_COLUMNS = ("has_debt", "has_claim", "is_replacement", "uw_flag", "renewal_flag")


def flag_encoding(offers: DataFrame) -> DataFrame:
    o = offers.dropDuplicates(["offer_id"])
    return o.select(
        "offer_id",
        *[yes_no(c).alias(c) for c in FLAG_COLUMNS],
        ((F.coalesce(F.col("is_replacement") == "D", F.lit(False)))
         | (F.coalesce(F.col("replaced_contract_no"), F.lit(0)) > 0))
        .cast("int")
        .alias("has_prev_policy"),
    )


def orphan_offers(offers: DataFrame, parties: DataFrame) -> DataFrame:
    linked = parties.filter(F.col("client_id").isNotNull()).select("offer_id")
    o = offers.select("offer_id", "contract_id").dropDuplicates(["offer_id"])
    issued = (F.col("contract_id").isNotNull() & (F.col("contract_id") != 0)).cast("int")
    return o.join(linked, "offer_id", "left_anti").select("offer_id", issued.alias("issued"))


def product_names(offers: DataFrame, catalogue: DataFrame) -> DataFrame:
    counts = (
        offers.filter(F.col("product_type").isNotNull())
        .groupBy("product_type")
        .agg(F.count_distinct("offer_id").alias("offers"))
    )
    names = catalogue.filter((F.col("is_policy") == "D") & F.col("description").isNotNull()).select(
        "product_type", F.col("description").alias("name")
    )
    return counts.join(names, "product_type", "left").select(
        "product_type",
        F.coalesce(F.col("name"), F.col("product_type").cast("string")).alias("name"),
        "offers",
    )


def identity_groups(master: DataFrame, parties: DataFrame) -> DataFrame:
    """Client ids of the same person or firm: ``client_id, party_id, clients``.

    Clients that share a national id or a passport are one party, over any
    number of links; ``party_id`` is its smallest client id. National ids count
    with 1 to 13 digits, not all zero, and are padded to 13; passports count
    without surrounding spaces, in any case.
    """
    columns = ["client_id", "national_id", "passport_no"]
    rows = master.select(columns).unionByName(parties.select(columns)).where("client_id is not null")
    digits, passport = F.trim("national_id"), F.upper(F.trim("passport_no"))
    usable = digits.rlike("^[0-9]{1,13}$") & ~digits.rlike("^0+$")
    ids = F.array_compact(F.array(F.when(usable, F.concat(F.lit("n"), F.lpad(digits, 13, "0"))), F.when(passport != "", F.concat(F.lit("p"), passport))))
    held = rows.select("client_id", F.explode(ids).alias("id")).distinct()
    # Every holder of an id is linked to the smallest one, so a much-used id gives no pairs.
    smallest = held.groupBy("id").agg(F.min("client_id").alias("b"))
    groups = connected_components(held.join(smallest, "id").select(F.col("client_id").alias("a"), "b"))
    party = rows.select("client_id").distinct().join(groups.withColumnRenamed("node", "client_id"), "client_id", "left")
    party = party.select("client_id", F.coalesce("component", "client_id").alias("party_id"))
    return party.join(party.groupBy("party_id").agg(F.count("*").alias("clients")), "party_id").select("client_id", "party_id", "clients")
