"""Smaller operators: JSON records, exports, golden records, pruning, record age, objectives, baselines."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from helpers import purchases
from nextoffer.operators import clients as cl
from nextoffer.operators import ranking as rk
from nextoffer.operators.purchases import record_age
from nextoffer.sources.schemas import PRODUCT_TYPES
from nextoffer.sources.tables import export_table, read_json_records


def test_json_records_are_typed_by_name(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    # Made-up API response for the test.
    records = [
        {"description": "Motor", "product_type": 1, "is_policy": "D"},
        {"product_type": "x", "is_policy": "N", "extra": 5},
    ]
    with open(os.path.join(folder, "page1.json"), "w") as f:
        json.dump(records, f)
    rows = read_json_records(spark, folder, PRODUCT_TYPES).collect()
    assert {(r["product_type"], r["is_policy"], r["description"]) for r in rows} == {(1, "D", "Motor"), (None, "N", None)}
    assert "extra" in rows[0].asDict()


def test_export_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    folder = tempfile.mkdtemp(prefix="export-")
    export_table(df, f"{folder}/csv", "csv")
    back = spark.read.option("header", True).schema("k int, v string").csv(f"{folder}/csv")
    assert sorted(map(tuple, back.collect())) == [(1, "a"), (2, None)]


def test_golden_record_takes_first_non_null_by_order(spark):
    df = spark.createDataFrame(
        [(1, 3, None, "c"), (1, 1, None, None), (1, 2, "b", "x"), (2, 1, None, None)],
        "client_id int, seq int, a string, b string",
    )
    got = {r["client_id"]: (r["a"], r["b"]) for r in cl.golden_record(df, "client_id", ["seq"]).collect()}
    assert got == {1: ("b", "x"), 2: (None, None)}


def test_record_age(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "ts date")
    r = record_age(df, "2025-01-01").first()
    assert (r["issue_year"], r["days_old"]) == (2024, 366) and abs(r["years_old"] - 366 / 365.25) < 1e-12


def _sliced(spark, rows):
    return spark.createDataFrame(rows, "slice string, metric string, value double, queries bigint")


def test_objective_v11(spark):
    rows = [("all", "hr1", 0.5, 100), ("cross_sell", "hr1", 0.3, 60), ("renewal", "hr1", 0.8, 40), ("all", "ndcg3", 0.6, 100)]
    got = rk.objective_v11(_sliced(spark, rows)).first()["objective"]
    assert abs(got - (0.4 * 0.5 + 0.2 * 0.3 + 0.2 * 0.8 + 0.2 * 0.6 - 0.3 * (0.8 - 0.3 - 0.15))) < 1e-12
    few = [("all", "hr1", 0.5, 100), ("cross_sell", "hr1", 0.3, 5), ("all", "ndcg3", 0.6, 100)]
    assert rk.objective_v11(_sliced(spark, few)).first()["objective"] == 0.6


def test_random_baseline_hit_rate_is_near_chance(spark):
    rows = [(q, c, 1 if c == 1 else 0, 0) for q in range(1, 401) for c in range(1, 6)]
    df = spark.createDataFrame(rows, "event_id bigint, candidate int, label int, same_as_current int")
    m = {r["metric"]: r["value"] for r in rk.random_baseline(df, runs=20).collect()}
    assert abs(m["hr1"] - 0.2) < 0.03 and m["hr5"] == 1.0


def test_command_line_runs_a_job_and_exports(spark, sf_small):
    from nextoffer.__main__ import main, resolve

    assert resolve("recommendations.transitions_job").__name__ == "transitions_job"
    out = tempfile.mkdtemp(prefix="cli-") + "/transitions"
    main(["recommendations.transitions_job", sf_small, "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["from_item", "to_item", "pairs", "prob"] and back.count() > 0
