"""Hand-computed cases for cleaning, quality checks, fusion and metrics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from nextoffer.functions.columns import age_band
from nextoffer.operators import clients as cl
from nextoffer.operators import ranking as rk
from nextoffer.operators.purchases import issued_offers
from nextoffer.sources.schemas import CLIENT_MASTER, OFFERS


def test_national_id_decoding(spark):
    # Made-up national id for the test: born 1985, birthplace 17, serial 000.
    m = spark.createDataFrame(
        [(1, "0101985170001", 1, None, None, None, None, None, 1, None, None)], CLIENT_MASTER
    )
    r = cl.client_dimension(m).first()
    assert (r["age"], r["birthplace"], r["gender"]) == (40, "17", 1)
    r2 = cl.decode_national_id(cl.merge_master(m).withColumn("is_foreign", F.lit(0)), as_of_year=2026).first()
    assert r2["age"] == 41


def test_foreigners_and_bad_ids_fall_back(spark):
    import datetime as dt

    rows = [
        (2, "0101985170001", 1, None, None, "P123", dt.datetime(1990, 5, 1), None, 2, None, None),
        (3, "01019851700X1", 1, None, None, None, dt.datetime(1970, 1, 1), None, 1, None, None),
        (4, " 101985170001", 1, None, None, "  ", None, None, None, None, None),
    ]
    got = {r["client_id"]: r for r in cl.client_dimension(spark.createDataFrame(rows, CLIENT_MASTER)).collect()}
    assert (got[2]["is_foreign"], got[2]["age"], got[2]["gender"], got[2]["birthplace"]) == (1, 35, 0, None)
    assert (got[3]["age"], got[3]["gender"]) == (55, 1)
    assert got[4]["is_foreign"] == 0 and got[4]["age"] is None


def test_age_bands(spark):
    df = spark.createDataFrame([(0,), (25,), (26,), (100,), (101,), (None,)], "a int")
    assert [r[0] for r in df.select(age_band("a")).collect()] == [None, 0, 1, 4, None, None]


def test_issued_filter_keeps_real_contracts(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [(i, c, 1, t) + (None,) * 14 + (t,) for i, c in enumerate([None, 0, 1, 2], start=1)]
    got = sorted(r["contract_id"] for r in issued_offers(spark.createDataFrame(rows, OFFERS)).collect())
    assert got == [1, 2]


def _scored(spark, labels, scores):
    rows = [(1, c + 1, lab, float(s), 0, 1) for c, (lab, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "event_id bigint, candidate int, label int, p double, same_as_current int, client_id bigint")


def test_ndcg_example(spark):
    s = rk.with_rank(_scored(spark, [1, 0, 1], [0.9, 0.8, 0.7]), "p")
    q = rk.per_query(s).first()
    assert abs(q["ndcg3"] - 1.5 / (1 + 1 / math.log2(3))) < 1e-9
    assert round(q["ndcg3"], 4) == 0.9197
    assert (q["hr1"], q["mrr3"]) == (1.0, 1.0)


def test_query_without_positive_counts_as_miss_but_not_in_ndcg(spark):
    s = rk.with_rank(_scored(spark, [0, 0], [0.5, 0.4]), "p")
    q = rk.per_query(s).first()
    assert q["hr3"] == 0.0 and q["ndcg3"] is None


def test_rank_fusion_example(spark):
    df = spark.createDataFrame([(1, 1, 0.9, 0.5, 1), (1, 2, 0.1, 0.9, 1)], "event_id bigint, candidate int, a double, b double, client_id bigint")
    got = {r["candidate"]: r["rrf"] for r in rk.rank_fusion(df, {"a": 0.5, "b": 0.5}).collect()}
    assert round(got[1], 6) == round(0.5 / 61 + 0.5 / 62, 6) == 0.016261


def test_softmax_and_normalisation_laws(spark):
    df = _scored(spark, [1, 0, 0, 0], [0.3, 0.3, 0.1, 0.0])
    sm = rk.softmax(df, "p", "prob").collect()
    assert abs(sum(r["prob"] for r in sm) - 1.0) < 1e-12
    nm = {r["candidate"]: r["norm"] for r in rk.normalize(df, "p", "norm").collect()}
    assert nm[1] == 1.0 and nm[4] == 0.0 and all(0.0 <= v <= 1.0 for v in nm.values())
    const = rk.normalize(_scored(spark, [1, 0], [0.2, 0.2]), "p", "norm").collect()
    assert {r["norm"] for r in const} == {0.0}
