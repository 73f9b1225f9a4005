"""Declared schemas of the source extracts.

Every table is read by column name against these declarations: a declared
column missing from a file is read as null, an undeclared column is kept, and
a value that does not fit its declared type becomes null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

OFFERS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("product_type", T.IntegerType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("premium_total", T.DoubleType()),
        T.StructField("final_premium", T.DoubleType()),
        T.StructField("sum_insured", T.DoubleType()),
        T.StructField("installments", T.IntegerType()),
        T.StructField("broker_id", T.IntegerType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("replaced_contract_no", T.LongType()),
        T.StructField("is_replacement", T.StringType()),
        T.StructField("has_debt", T.StringType()),
        T.StructField("has_claim", T.StringType()),
        T.StructField("uw_flag", T.StringType()),
        T.StructField("renewal_flag", T.StringType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]
)

OFFER_PARTIES = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("role_id", T.IntegerType()),
        T.StructField("national_id", T.StringType()),
        T.StructField("owner_type", T.StringType()),
        T.StructField("municipality", T.IntegerType()),
        T.StructField("province", T.IntegerType()),
        T.StructField("passport_no", T.StringType()),
        T.StructField("birth_date", T.TimestampNTZType()),
        T.StructField("licence_date", T.TimestampNTZType()),
        T.StructField("sex_id", T.IntegerType()),
        T.StructField("marital_status", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

CLIENT_MASTER = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("national_id", T.StringType()),
        T.StructField("owner_type", T.IntegerType()),
        T.StructField("is_resident", T.StringType()),
        T.StructField("is_foreigner", T.StringType()),
        T.StructField("passport_no", T.StringType()),
        T.StructField("birth_date", T.TimestampNTZType()),
        T.StructField("licence_date", T.TimestampNTZType()),
        T.StructField("sex_id", T.IntegerType()),
        T.StructField("marital_status", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
    ]
)

OFFER_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRODUCT_TYPES = T.StructType(
    [
        T.StructField("product_type", T.IntegerType()),
        T.StructField("is_policy", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

PARTY_ROLES = T.StructType(
    [
        T.StructField("role_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("flag_bits", T.IntegerType()),
    ]
)

# Schema of one offer-feed payload. Fields are read as text first so that a
# wrongly typed value can be told apart from a missing one.
FEED_RECORD = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("product_type", T.IntegerType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("premium_total", T.DoubleType()),
        T.StructField("broker_id", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

SOURCES: dict[str, T.StructType] = {
    "offers": OFFERS,
    "offer_parties": OFFER_PARTIES,
    "client_master": CLIENT_MASTER,
    "product_types": PRODUCT_TYPES,
    "party_roles": PARTY_ROLES,
    "offer_feed": OFFER_FEED,
}

# Columns whose absence makes a table unusable.
REQUIRED: dict[str, tuple[str, ...]] = {
    "offers": ("offer_id", "contract_id", "product_type", "issued_at"),
    "offer_parties": ("offer_id", "client_id", "role_id"),
    "client_master": ("client_id",),
    "product_types": ("product_type", "is_policy"),
    "party_roles": ("role_id", "description"),
}
