"""Histories of candidate items stay one row per purchase until the last shuffle."""

from __future__ import annotations

import datetime as dt

from nextoffer.operators.sequence import item_history


def test_anchors_are_expanded_after_the_last_shuffle(spark):
    rows = [(1, 10, dt.date(2024, 1, 1), 1), (1, 11, dt.date(2024, 1, 1), 2), (1, 12, dt.date(2024, 3, 1), 1)]
    p = spark.createDataFrame(rows, "client_id bigint, event_id bigint, ts date, item int")
    h = item_history(p, p.select("client_id", "event_id", "ts"), [1, 2])
    lines = h._jdf.queryExecution().executedPlan().toString().splitlines()
    first_shuffle = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not any("Generate" in line for line in lines[first_shuffle:])
    got = {(r.event_id, r.candidate): (r.prior_count, r.last_ts) for r in h.collect()}
    assert got[11, 1] == (1, dt.date(2024, 1, 1)) and got[12, 2] == (1, dt.date(2024, 1, 1)) and got[10, 1] == (0, None)
