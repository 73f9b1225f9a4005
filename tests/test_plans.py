"""Physical plan checks: pushdown, no Python UDFs, no unbounded cartesian products."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from nextoffer.operators.purchases import build_purchases
from nextoffer.plans import evaluation, features, recommendations
from nextoffer.sources.tables import load


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_issue_filter_reaches_the_scan(spark, sf_small):
    tables = [load(spark, sf_small, t) for t in ("offers", "offer_parties", "party_roles")]
    plan = _plan(build_purchases(*tables))
    assert "PushedFilters: [IsNotNull(contract_id), Not(EqualTo(contract_id,0))" in plan
    assert "IsNotNull(client_id)" in plan and "In(role_id," in plan
    # Only the columns the purchase history needs are read from offers.
    assert "entered_at" not in plan and "broker_id" not in plan


def test_no_python_udfs_or_cartesian_products(spark, sf_small):
    for job in (
        recommendations.next_purchase_recommendations,
        features.candidate_expansion,
        features.lag_features,
        evaluation.ranking_metrics,
    ):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__


def test_client_windows_are_split_by_day(spark, sf_small):
    plan = _plan(features.purchase_sequence(spark, sf_small))
    # Raw purchase rows are only ever windowed per (client, day).
    for line in plan.splitlines():
        if line.strip().startswith("Arguments:") and "windowspecdefinition(client_id," in line and "ts ASC" in line and "event_id" in line:
            assert "windowspecdefinition(client_id, ts," in line
