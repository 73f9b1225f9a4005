"""Model-backed and approximate jobs checked against brute force, laws and a planted pattern."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from helpers import purchases as make_purchases
from nextoffer.operators import neighbours as nb
from nextoffer.plans.base import purchases


@pytest.fixture(scope="module")
def small(spark, sf_small):
    return purchases(spark, sf_small).cache()


def test_neighbour_scores_equal_client_pair_brute_force(spark):
    rnd = random.Random(5)
    rows, e = [], 0
    for c in range(1, 140):
        for i in rnd.sample(range(1, 7), rnd.randint(1, 3)):
            e += 1
            rows.append((c, e, "2024-01-01", i))
    p = make_purchases(spark, rows)
    got = {(r["client_id"], r["item"]): r["score"] for r in nb.neighbour_scores(p, k=10).collect()}
    baskets = {}
    for c, _, _, i in rows:
        baskets.setdefault(c, set()).add(i)
    expected = {}
    for c, a in baskets.items():
        sims = []
        for o, b in baskets.items():
            if o == c or not (a & b):
                continue
            sims.append((-len(a & b) / (len(a) * len(b)) ** 0.5, o))
        for s, o in sorted(sims)[:10]:
            for i in baskets[o]:
                expected[(c, i)] = expected.get((c, i), 0.0) - s
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def _planted(spark, n_clients=300, seed=3):
    """Made-up histories: product 1 is always followed by product 2, others are noise."""
    rnd = random.Random(seed)
    rows, e = [], 0
    start = dt.date(2021, 1, 1)
    for c in range(1, n_clients + 1):
        day = start + dt.timedelta(days=rnd.randint(0, 300))
        seq = []
        for _ in range(rnd.randint(2, 6)):
            seq.append(1 if rnd.random() < 0.4 else rnd.randint(3, 6))
        items = []
        for it in seq:
            items.append(it)
            if it == 1:
                items.append(2)
        for it in items:
            e += 1
            day = day + dt.timedelta(days=rnd.randint(20, 90))
            rows.append((c, e, day.isoformat(), it))
    return make_purchases(spark, rows)
