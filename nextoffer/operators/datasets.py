"""Whole training tables: purchases with client attributes, and ranking rows with fitted statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.operators import clients as cl
from nextoffer.operators import features as ft
from nextoffer.operators.labels import labels
from nextoffer.operators.purchases import record_age
from nextoffer.operators.rules import fold_rule_scores
from nextoffer.operators.sequence import item_history, neighbours, running_totals, vocabulary
from nextoffer.operators.stats import business_value, popularity
from nextoffer.operators.transitions import decayed_transitions
from nextoffer.sources.scratch import stored

CLIENT_ATTRIBUTES = ("owner_type", "is_foreign", "gender", "age", "driving_years", "marital_status")


def client_attributes(master: DataFrame, parties: DataFrame) -> DataFrame:
    """One row per registered client with repaired and imputed attributes.

    Owner type and gender that the register lacks come from the client's
    offers: the smallest value found there.
    """
    dim = cl.client_dimension(master)
    text = F.trim("owner_type")
    linked = parties.where("client_id is not null").groupBy("client_id").agg(
        F.min(F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))).alias("linked_type"),
        F.min(F.when(F.col("sex_id") == 2, 0).otherwise(F.col("sex_id"))).alias("linked_gender"),
    )
    out = dim.select("client_id", "owner_type", "is_foreign", "gender").join(linked, "client_id", "left")
    out = out.withColumns({"owner_type": F.coalesce("owner_type", "linked_type"), "gender": F.coalesce("gender", "linked_gender")})
    out = out.join(cl.repair_age(dim, master, parties), "client_id", "left").join(cl.impute_persons(dim, master), "client_id", "left")
    return out.select("client_id", *CLIENT_ATTRIBUTES)


def policy_client_dataset(p: DataFrame, offers: DataFrame, attributes: DataFrame, as_of: str) -> DataFrame:
    """Purchases of registered clients with their age on ``as_of`` and the client's attributes.

    Ids of persons, passports and contact data are left out.
    """
    replaced = cl.flag_encoding(offers).select(F.col("offer_id").alias("event_id"), "has_prev_policy")
    rows = record_age(p, as_of).join(replaced, "event_id", "left").join(attributes, "client_id")
    return rows.select(
        "client_id", "event_id", "ts", "item", "amount", "issue_year", "days_old", "years_old", "has_prev_policy", *CLIENT_ATTRIBUTES
    )


def fill_rates(df: DataFrame) -> DataFrame:
    """``column, filled``: the share of rows with a value, null if there are no rows."""
    shares = df.agg(*[F.try_divide(F.count(c), F.count(F.lit(1))).alias(c) for c in df.columns])
    return shares.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("filled")) for c in df.columns])))


def _anchors(side: DataFrame, is_validation: int) -> tuple[DataFrame, DataFrame]:
    flag = F.lit(is_validation).alias("is_validation")
    query = ["client_id", "event_id"]
    return ft.session_anchors(side).select("*", flag), labels(side, "session", query).select(*query, "candidate", "label")


def ranking_features(p: DataFrame, fold: DataFrame, owner_types: DataFrame) -> DataFrame:
    """Every anchor of a fold x every item of its training purchases, with label and features.

    ``p`` carries the ``province`` of every purchase; ``fold`` is one row with
    ``fold, cutoff, val_end``, and no row gives no result. History features look
    at all of a client's earlier purchases. Transitions, popularity, product
    values and rules are fitted before the cutoff, so purchases after it change
    no training row.
    """
    bounds = fold.select("cutoff", "val_end")
    known = stored(p.join(bounds, F.col("ts") < F.col("val_end")).withColumn("later", F.col("ts") >= F.col("cutoff")).drop("cutoff", "val_end"), "fold-purchases")
    train = known.where("not later")
    vocab = vocabulary(train)
    (anchors, positives), (new_anchors, new_positives) = _anchors(train, 0), _anchors(known.where("later"), 1)
    anchors, positives = anchors.unionByName(new_anchors), positives.unionByName(new_positives)

    past = running_totals(ft.with_counts(known), {"distinct_prior_items": (F.col("prior_same_item") == 0).cast("int")})
    past = neighbours(past, ["amount"], [1, 2, 3]).select(
        "client_id", "event_id", "province", "prior_count", F.col("distinct_prior_items").cast("int").alias("distinct_prior_items"),
        ft.mean_of(["amount_prev1", "amount_prev2", "amount_prev3"]).alias("prev3_mean"),
    )
    query = ["client_id", "event_id"]
    described = anchors.drop("ts").join(past, query).join(owner_types, "client_id", "left")

    chances = decayed_transitions(train).select(F.col("from_item").alias("item"), F.col("to_item").alias("candidate"), F.col("prob").alias("p"))
    shares = popularity(train)
    local = shares.where("scope = 'province'").select("province", F.col("item").alias("candidate"), F.col("share").alias("local"))
    overall = shares.where("scope = 'global'").select(F.col("item").alias("candidate"), F.col("share").alias("overall"))
    values = business_value(train).select(F.col("item").alias("candidate"), "value_score")
    rules = fold_rule_scores(known, fold).select(*query, "candidate", F.col("score").alias("rule_score"))

    history = item_history(known, anchors, vocab).select(
        *query, "candidate", F.col("prior_count").alias("cand_prior_count"), F.coalesce(F.datediff("ts", "last_ts"), F.lit(0)).alias("days_since")
    )
    rows = history.join(positives, [*query, "candidate"], "left").join(rules, [*query, "candidate"], "left").join(described, query)
    rows = rows.join(chances, ["item", "candidate"], "left").join(local, ["province", "candidate"], "left")
    rows = rows.join(overall, "candidate", "left").join(values, "candidate", "left")
    none = F.lit(0.0)
    return rows.select(
        *query,
        "candidate",
        "is_validation",
        F.coalesce("label", F.lit(0)).alias("label"),
        "cand_prior_count",
        "days_since",
        "prior_count",
        "distinct_prior_items",
        "prev3_mean",
        F.coalesce("p", none).alias("p"),
        F.coalesce("local", "overall", none).alias("province_pop"),
        F.coalesce("value_score", none).alias("value_score"),
        F.coalesce("rule_score", none).alias("rule_score"),
        F.concat(F.col("owner_type").cast("string"), F.lit("_"), F.col("candidate").cast("string")).alias("owner_candidate"),
    )
