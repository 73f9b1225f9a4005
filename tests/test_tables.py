"""Written tables: upsert laws of the client dimension and the purchases table layout."""

from __future__ import annotations

import uuid
from nextoffer.plans.base import stored_table, upsert_table, write_table

SCHEMA = "client_id bigint, owner_type int, age int"


def test_upsert_replaces_contained_keys_and_keeps_others(spark):
    spark.conf.set("spark.nextoffer.namespace", f"test-{uuid.uuid4().hex[:8]}")
    try:
        first = spark.createDataFrame([(1, 1, 30), (2, 1, 40)], SCHEMA)
        upsert_table(first, "dim", ["client_id"])
        again = {tuple(r) for r in upsert_table(first, "dim", ["client_id"]).collect()}
        assert again == {(1, 1, 30), (2, 1, 40)}
        newer = spark.createDataFrame([(2, 2, None), (3, 1, 25)], SCHEMA)
        got = {tuple(r) for r in upsert_table(newer, "dim", ["client_id"]).collect()}
        assert got == {(1, 1, 30), (2, 2, None), (3, 1, 25)}
    finally:
        spark.conf.unset("spark.nextoffer.namespace")


def test_an_earlier_result_can_be_read_after_the_table_was_written_again(spark):
    spark.conf.set("spark.nextoffer.namespace", f"test-{uuid.uuid4().hex[:8]}")
    try:
        before = write_table(spark.createDataFrame([(1, 1, 30)], SCHEMA), "t")
        after = write_table(before.selectExpr("client_id + 1 as client_id", "owner_type", "age"), "t")
        assert [r.client_id for r in before.collect()] == [1]
        assert [r.client_id for r in after.collect()] == [r.client_id for r in stored_table(spark, "t").collect()] == [2]
    finally:
        spark.conf.unset("spark.nextoffer.namespace")
