"""Label modes on the worked one-client history (items A..F coded 1..6)."""

from __future__ import annotations

import pytest

from helpers import purchases
from nextoffer.operators import labels as lb

A, B, C, D, E, F = range(1, 7)
HISTORY = [
    (1, 1, "2024-01-10", A),
    (1, 2, "2024-01-10", B),
    (1, 3, "2024-01-10", C),
    (1, 4, "2024-05-15", D),
    (1, 5, "2024-05-15", E),
    (1, 6, "2024-11-20", F),
]

EXPECTED = {
    "next": {1: {B}, 2: {C}, 3: {D}, 4: {E}, 5: {F}},
    "next_date": {1: {D, E}, 2: {D, E}, 3: {D, E}, 4: {F}, 5: {F}},
    "same_day_or_next": {1: {B, C}, 2: {C}, 3: {D}, 4: {E}, 5: {F}},
    "next_purchase_date": {1: {B, C}, 2: {C}, 3: {D, E}, 4: {E}, 5: {F}},
    "session": {1: {B, C}, 2: {A, C}, 3: {A, B}, 4: {E}, 5: {D}},
}


def _collect(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["event_id"], set()).add(r["candidate"])
    return out


@pytest.mark.parametrize("mode", sorted(EXPECTED))
def test_label_modes(spark, mode):
    got = _collect(lb.labels(purchases(spark, HISTORY), mode))
    assert got == EXPECTED[mode]


def test_renewal_flag_marks_same_item(spark):
    rows = HISTORY + [(1, 7, "2024-11-20", A)]
    df = lb.labels(purchases(spark, rows), "session").filter("event_id = 6").collect()
    assert {(r["candidate"], r["is_renewal"]) for r in df} == {(A, 0)}
    alone = lb.labels(purchases(spark, [(2, 1, "2024-01-01", A), (2, 2, "2024-02-01", A)]), "next").collect()
    assert [(r["candidate"], r["is_renewal"]) for r in alone] == [(A, 1)]


def test_any_future(spark):
    got = {(r["anchor_item"], r["candidate"]) for r in lb.any_future_labels(purchases(spark, HISTORY)).collect()}
    expected = {(a, c) for a in (A, B, C) for c in (D, E, F)} | {(D, F), (E, F)}
    assert got == expected


def test_single_purchase_client_has_no_labels(spark):
    df = purchases(spark, [(9, 1, "2024-01-01", A)])
    for mode in EXPECTED:
        assert lb.labels(df, mode).count() == 0
