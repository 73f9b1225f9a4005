"""Point-in-time features, transitions and their small worked cases."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from helpers import canon, purchases
from nextoffer.operators import features as ft
from nextoffer.operators import transitions as tr
from nextoffer.operators.sequence import running_totals

A, B, C, D = 1, 2, 3, 4


def test_history_counts_example(spark):
    p = purchases(spark, [(1, 1, "2024-01-01", A), (1, 2, "2024-02-01", B), (1, 3, "2024-03-01", A), (1, 4, "2024-04-01", C)])
    rows = ft.history_counts(p, [A, B, C]).filter("event_id = 4").collect()
    assert {(r["item"], r["prior_count"], r["incl_count"]) for r in rows} == {(A, 2, 2), (B, 1, 1), (C, 0, 1)}


def test_renewal_gaps(spark):
    start = dt.date(2020, 1, 1)
    days, d = [start], start
    for gap in (329, 330, 400, 401):
        d = d + dt.timedelta(days=gap)
        days.append(d)
    p = purchases(spark, [(1, i + 1, x.isoformat(), A) for i, x in enumerate(days)] + [(1, 99, "2025-06-01", B)])
    got = {r["event_id"]: (r["gap_days"], r["annual"], r["first_of_item"]) for r in ft.renewal_features(p).collect()}
    assert [got[i][0] for i in range(1, 6)] == [9999, 329, 330, 400, 401]
    assert [got[i][1] for i in range(1, 6)] == [0, 0, 1, 1, 0]
    assert got[1][2] == 1 and got[2][2] == 0 and got[99] == (9999, 0, 1)


def test_transitions_example(spark):
    p = purchases(spark, [(1, i, f"2024-0{i}-01", it) for i, it in enumerate([A, B, C, B, D], start=1)])
    got = {(r["from_item"], r["to_item"]): r["prob"] for r in tr.transitions(p).collect()}
    assert got == {(A, B): 1.0, (B, C): 0.5, (B, D): 0.5, (C, B): 1.0}


def test_decayed_transitions_half_life(spark):
    p = purchases(
        spark,
        [(1, 1, "2024-01-01", A), (1, 2, "2025-12-31", B), (2, 3, "2023-01-01", A), (2, 4, "2024-12-31", C)],
    )
    got = {(r["from_item"], r["to_item"]): r["prob"] for r in tr.decayed_transitions(p).collect()}
    assert abs(got[(A, B)] - 2 / 3) < 1e-9 and abs(got[(A, C)] - 1 / 3) < 1e-9


def _random_history(n_clients=5, n_rows=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for e in range(1, n_rows + 1):
        # One heavy client holds most rows, with many purchases per day.
        c = 1 if rnd.random() < 0.6 else rnd.randint(2, n_clients)
        day = f"2023-{rnd.randint(1, 3):02d}-{rnd.randint(1, 5):02d}"
        rows.append((c, rnd.randint(1, 10**6) * 1000 + e, day, rnd.randint(1, 4), float(rnd.randint(1, 500))))
    return rows


def test_running_totals_match_plain_window(spark):
    rows = _random_history()
    p = purchases(spark, rows)
    got = running_totals(p, {"n": p["item"] == A}, keys=("client_id",))
    got = {r["event_id"]: r["n"] for r in got.collect()}
    df = pd.DataFrame(rows, columns=["c", "e", "d", "i", "a"]).sort_values(["c", "d", "e"])
    df["n"] = df.groupby("c")["i"].transform(lambda s: (s == A).cumsum().shift(1, fill_value=0))
    assert got == dict(zip(df["e"], df["n"].astype(float)))


def test_later_purchases_never_change_earlier_features(spark):
    rows = _random_history(seed=11)
    rows.sort(key=lambda r: (r[2], r[1]))
    early = rows[: len(rows) // 2]
    cutoff = early[-1][2]
    early = [r for r in rows if r[2] < cutoff]
    keys = {r[1] for r in early}
    for fn in (ft.purchase_sequence, ft.portfolio_diversity, ft.lag_features, ft.rolling_premium_means, ft.type_affinity):
        full = [r for r in fn(purchases(spark, rows)).collect() if r["event_id"] in keys]
        part = fn(purchases(spark, early)).collect()
        assert canon(full) == canon(part), fn.__name__
    full = ft.candidate_recency(purchases(spark, rows), [A, B, C, D]).collect()
    part = ft.candidate_recency(purchases(spark, early), [A, B, C, D]).collect()
    assert canon([r for r in full if r["event_id"] in keys]) == canon(part)


def test_repartitioning_changes_nothing(spark):
    p = purchases(spark, _random_history(seed=3))
    a = canon(ft.purchase_sequence(p).collect())
    b = canon(ft.purchase_sequence(p.repartition(7, "event_id")).collect())
    assert a == b
