"""Helpers for building small purchase tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

PURCHASE_SCHEMA = (
    "client_id bigint, event_id bigint, contract_id bigint, ts date, item int, "
    "amount double, coverage double, has_claim int, has_debt int"
)


def purchases(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (client_id, event_id, 'YYYY-MM-DD', item[, amount])."""
    out = []
    for r in rows:
        c, e, d, i = r[:4]
        amount = r[4] if len(r) > 4 else 100.0
        out.append((c, e, e, dt.date.fromisoformat(d), i, amount, 1000.0, 0, 0))
    return spark.createDataFrame(out, PURCHASE_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float("%.9g" % v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def canon(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return float("%.6g" % v)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _raw(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_raw(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def assert_rows_equal(got, expected) -> None:
    """Order-insensitive row comparison with a relative tolerance on doubles."""
    a = sorted((tuple(_raw(x) for x in r) for r in got), key=lambda r: repr(_coarse(r)))
    b = sorted((tuple(_raw(x) for x in r) for r in expected), key=lambda r: repr(_coarse(r)))
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, bad[:3]
