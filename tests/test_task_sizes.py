"""What jobs keep per row and how many tasks they start."""

from __future__ import annotations

from pyspark.sql import functions as F

from nextoffer.operators import ranking


def test_random_draws_are_kept_as_bytes(spark, monkeypatch):
    """A candidate carries eight bytes a run, not a list of texts."""
    rows = spark.createDataFrame([(q, c, int(c == q % 3), 0) for q in range(40) for c in range(3)], "event_id long, candidate int, label int, same_as_current int")
    kept, lists = [], ranking.query_lists
    monkeypatch.setattr(ranking, "query_lists", lambda df, *more: kept.append(df) or lists(df, *more))
    found = {r.metric: r.value for r in ranking.random_baseline(rows, runs=20).collect()}
    assert found["hr3"] == 1 and 0.2 < found["hr1"] < 0.5
    assert [r[0] for r in kept[0].select(F.length("draws")).distinct().collect()] == [160]
