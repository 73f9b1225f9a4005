"""Ranking queries are scaled and judged where they are stored."""

from __future__ import annotations

import uuid

from nextoffer.operators import ranking as rk
from nextoffer.plans.base import materialized


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_scaling_inside_stored_queries_needs_no_shuffle(spark):
    df = spark.range(200).selectExpr("id div 4 as event_id", "int(id % 4) as candidate", "double(id % 4) as p")
    table = materialized(spark, "stored_queries", uuid.uuid4().hex, lambda: df, buckets=("event_id", 4))
    scaled = rk.normalize(table, "p", "scaled")
    assert not any("Exchange" in line for line in _plan(scaled))
    assert sorted({r.scaled for r in scaled.collect()}) == [0.0, 1 / 3, 2 / 3, 1.0] and scaled.count() == 200


def test_queries_are_judged_the_same_as_lists_and_as_rows(spark):
    rows = [(q, c, int((q * c) % 5 == 1), int(c == 2), float((q + c) % 3)) for q in range(40) for c in range(1, 7)]
    df = spark.createDataFrame(rows, "event_id bigint, candidate int, label int, same_as_current int, p double")
    columns = ["event_id", "best", "positives", "renewal", "hr1", "mrr5", "ndcg3", "ndcg5"]
    as_rows = rk.per_query(rk.with_rank(df, "p")).select(columns).orderBy("event_id").collect()
    as_lists = rk.per_query_list(rk.query_lists(df, ["p"]), lambda c: 0.0 - c["p"]).select(columns).orderBy("event_id").collect()
    for a, b in zip(as_rows, as_lists, strict=True):
        assert all(x == y or abs(x - y) < 1e-12 for x, y in zip(a, b))
