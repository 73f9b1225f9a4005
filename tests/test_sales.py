"""Quote conversion and open renewals on small histories made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import purchases
from nextoffer.operators import sales

QUOTES = "client_id bigint, offer_id bigint, item int, broker_id int, ts date"
OFFERS = "offer_id bigint, contract_id bigint, broker_id int"


def _quotes(spark, rows):
    return spark.createDataFrame([(c, o, i, b, d and dt.date.fromisoformat(d)) for c, o, i, b, d in rows], QUOTES)


def test_the_earliest_later_purchase_converts_a_quote(spark):
    p = purchases(spark, [(1, 10, "2023-01-05", 1), (1, 11, "2023-03-01", 1), (2, 12, "2023-01-01", 1)])
    q = _quotes(spark, [
        (1, 1, 1, 7, "2023-01-05"),  # same day
        (1, 2, 1, 7, "2023-01-01"),
        (1, 3, 1, 7, "2023-01-06"),
        (1, 4, 1, 7, "2023-03-02"),  # nothing follows
        (1, 5, 2, 7, "2023-01-01"),  # another product
        (2, 6, 1, None, "2023-01-02"),
        (2, 7, 1, None, None),
    ])
    got = {(r["item"], r["broker_id"]): tuple(r)[2:] for r in sales.quote_conversion(q, p).collect()}
    assert got == {(1, 7): (4, 3, 0.75, pytest.approx(58 / 3)), (2, 7): (1, 0, 0.0, None), (1, None): (2, 0, 0.0, None)}


def test_renewals_open_between_330_and_400_days(spark):
    as_of = dt.date(2025, 1, 1)

    def ago(days):
        return (as_of - dt.timedelta(days=days)).isoformat()

    p = purchases(spark, [
        (1, 1, ago(800), 1, 50.0), (1, 2, ago(400), 1, 60.0), (1, 3, ago(400), 1, 80.0),
        (2, 4, ago(330), 1, None),
        (3, 5, ago(329), 1), (4, 6, ago(401), 1),
        (5, 7, ago(350), 2),
        (5, 8, ago(-1), 2),  # after the day: not known yet
    ])
    offers = spark.createDataFrame([(3, 3, 9), (3, 3, 9), (4, 4, None)], OFFERS)
    got = {(r["client_id"], r["item"]): tuple(r)[2:] for r in sales.open_renewals(p, offers, "2025-01-01").collect()}
    # Four purchases are at least 400 days old; the one of 800 days ago was renewed.
    assert got == {(1, 1): (3, 400, 80.0, 9, 0.25, 20.0), (2, 1): (4, 330, None, None, 0.25, None), (5, 2): (7, 350, 100.0, None, None, None)}


def test_no_quotes_and_no_purchases(spark):
    assert sales.quote_conversion(_quotes(spark, []), purchases(spark, [])).collect() == []
    assert sales.open_renewals(purchases(spark, []), spark.createDataFrame([], OFFERS), "2025-01-01").collect() == []
