"""Client history, identity groups and contract lineage on small made-up tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from nextoffer.operators import history
from nextoffer.operators.clients import client_dimension, identity_groups
from nextoffer.operators.graph import chain_starts
from nextoffer.operators.purchases import contract_lineage
from nextoffer.sources import scratch
from nextoffer.sources.schemas import SOURCES
from nextoffer.sources.scratch import add_layer, read_layered, scratch_folder

START = dt.datetime(2024, 1, 1)
RECORDED = "client_id long, at timestamp, municipality int, marital_status int, occupation int"


@pytest.fixture(scope="module")
def recorded():
    """Many moments a day of one client, few of the others; values repeat and are often missing."""
    draw = random.Random(1)
    moments = {(draw.choice([1, 1, 1, 2, 3]), START + dt.timedelta(hours=draw.randrange(0, 600))) for _ in range(400)}
    return [(c, t, *(draw.choice([None, None, 1, 2]) for _ in range(3))) for c, t in sorted(moments)]


def plain_versions(rows):
    out, now = [], {}
    for client, at, *values in sorted(rows, key=lambda r: r[:2]):
        before = now.get(client)
        filled = tuple(v if v is not None else (before or (None,) * 3)[k] for k, v in enumerate(values))
        now[client] = filled
        if filled != before:
            out.append([client, at, None, filled])
    for a, b in zip(out, out[1:], strict=False):
        if a[0] == b[0]:
            a[2] = b[1]
    return {(c, start, end, int(end is None), *values) for c, start, end, values in out}


def test_history_in_any_batches(spark, recorded, monkeypatch):
    """Batches in random order, one of them twice, end in the same versions as all rows at once."""
    monkeypatch.setattr(scratch, "MAX_LAYERS", 3)
    rows = recorded[:]
    random.Random(2).shuffle(rows)
    batches = [rows[k::6] for k in range(6)]
    root = scratch_folder(spark, "history-test")
    for batch in [*batches, batches[2]]:
        merged = history.merge_into_history(spark.createDataFrame(batch, RECORDED), root)
    assert {tuple(r) for r in merged.select("client_id", "valid_from", "valid_to", "is_current", *history.VALUES).collect()} == plain_versions(recorded)
    assert merged.count() == len(plain_versions(recorded))


def test_as_of_ignores_later_offers(spark, recorded):
    versions = history.client_versions(spark.createDataFrame(recorded, RECORDED))
    asked = [(c, START.date() + dt.timedelta(days=d), d) for c in (1, 2, 3) for d in range(0, 30, 2)]
    found = history.as_of_day(spark.createDataFrame(asked, "client_id long, ts date, k int"), versions).collect()
    expected = set()
    for client, day, k in asked:
        midnight = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        held = [v[4:] for v in plain_versions(recorded) if v[0] == client and v[1] < midnight and (v[2] is None or v[2] >= midnight)]
        expected |= {(client, day, k, *(held[0] if held else (None,) * 3))}
    assert {(r.client_id, r.ts, r.k, r.municipality, r.marital_status, r.occupation) for r in found} == expected


def source_rows(spark, name, rows):
    schema = SOURCES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_identity_groups(spark):
    """Made-up ids: a chain over ids and passports, lost zeros, blanks and an id that very many clients share."""
    master = [{"client_id": k, "national_id": f"{k // 2:013d}" if k else "0", "passport_no": f"p{(k + 1) // 2}"} for k in range(1, 60)]
    master += [{"client_id": 100, "national_id": "  77 "}, {"client_id": 101, "national_id": "0000000000077", "passport_no": "  "}, {"client_id": 102, "national_id": "7x"}, {"client_id": 103, "national_id": "000"}]
    links = [{"offer_id": k, "client_id": 200 + k, "passport_no": " shared " if k % 2 else "SHARED", "role_id": 1} for k in range(50)]
    links += [{"offer_id": 90, "client_id": None, "national_id": "77", "role_id": 1}, {"offer_id": 91, "client_id": 104, "passport_no": "", "role_id": 1}]
    found = {r.client_id: (r.party_id, r.clients) for r in identity_groups(source_rows(spark, "client_master", master), source_rows(spark, "offer_parties", links)).collect()}
    expected = {k: (1, 59) for k in range(1, 60)} | {100: (100, 2), 101: (100, 2)} | {k: (k, 1) for k in (102, 103, 104)} | {200 + k: (200, 50) for k in range(50)}
    assert found == expected


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from nextoffer.operators import graph

    rounds = []
    write = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, purpose: rounds.append(1) or write(df, purpose))
    links = [(k, k - 1) for k in range(1, 1001)] + [(5001, 5002), (5002, 5003), (5003, 5001), (5004, 5001)]
    found = {r.node: (r.start, r.steps) for r in chain_starts(spark.createDataFrame(links, "node long, back long")).collect()}
    assert found == {k: (0, k) for k in range(1, 1001)} | {k: (None, None) for k in (5001, 5002, 5003, 5004)}
    assert len(rounds) <= 13


def test_contract_lineage(spark):
    def offer(contract, replaced, day=1, offer_id=None):
        return {"offer_id": offer_id or contract, "contract_id": contract, "product_type": 1, "issued_at": START + dt.timedelta(days=day), "replaced_contract_no": replaced}

    rows = [offer(10, 0), offer(20, 10, 2), offer(30, 20, 3), offer(31, 20, 4), offer(40, 40), offer(50, 999), offer(60, 61), offer(61, 60), offer(62, 61), offer(30, 10, 9, 77), offer(20, 10, 2)]
    found = {tuple(r) for r in contract_lineage(source_rows(spark, "offers", rows)).collect()}
    first = (START + dt.timedelta(days=1)).date()
    assert found == {
        (10, 10, 0, first, 1), (20, 10, 1, first, 2), (30, 10, 2, first, 0), (31, 10, 2, first, 0), (40, 40, 0, first, 0),
        (50, 50, 0, first, 0), (60, None, None, None, 1), (61, None, None, None, 2), (62, None, None, None, 0),
    }


def test_blank_text_never_hides_a_passport(spark):
    rows = [{"client_id": 1, "passport_no": "  "}, {"client_id": 1, "passport_no": "X1"}, {"client_id": 2, "passport_no": ""}]
    assert {r.client_id: r.is_foreign for r in client_dimension(source_rows(spark, "client_master", rows)).collect()} == {1: 1, 2: 0}


def test_layers(spark):
    """A newer layer replaces all rows of its keys; other keys stay."""
    root = scratch_folder(spark, "layers-test")
    assert read_layered(spark, root, ["k"]) is None
    expected = {}
    for n in range(scratch.MAX_LAYERS + 3):
        rows = [(n % 5, n * 10 + j) for j in range(1 + n % 3)]
        expected[n % 5] = {v for _, v in rows}
        add_layer(spark.createDataFrame(rows, "k int, v int"), root, ["k"])
    assert {tuple(r) for r in read_layered(spark, root, ["k"]).collect()} == {(k, v) for k, vs in expected.items() for v in vs}
