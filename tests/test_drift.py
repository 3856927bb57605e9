"""Field profiles and catalog churn against plain-Python statements of them."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from tests.builders import catalog_body, dim_rows, item, payloads, ts
from tickmart import jobs, schemas
from tickmart.plans import drift
from tickmart.sources.tables import Tables

T1, T2, T3, T4, T5 = (ts(f"2026-03-16 0{h}:00:00") for h in range(1, 6))
TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def decoded(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def profile(catalog, prices):
    """Rows of the field profile for payload rows ``(batch_id, body, loaded_at)``; ``json`` keeps the last of repeated keys."""
    entries = defaultdict(list)
    for feed, rows in (("catalog", catalog), ("prices", prices)):
        for _, body, at in {r[0]: r for r in rows}.values():
            found = decoded(body)
            if feed == "prices":
                data = found.get("data") if isinstance(found, dict) else None
                found = [e for e in data.values() if isinstance(e, dict)] if isinstance(data, dict) else []
            elif not isinstance(found, list) or not all(isinstance(e, dict) for e in found):
                found = []
            entries[feed, at] += found
    counts = Counter((*run, field, TYPES[type(v)]) for run, es in entries.items() for e in es for field, v in e.items())
    return sorted((*key, n, len(entries[key[:2]])) for key, n in counts.items())


def test_renamed_retyped_and_repeated_fields_are_seen(spark):
    catalog = [  # made-up deliveries
        (1, '[{"id":1,"n\\u0061me":"a","x":{"k":1,"k":2}},{"id":"1","id":null},{}]', T1), (2, '[{"name":2.5e3,"on":true,"tags":[]}]', T1),
        (3, '[{"id":1},7]', T1), (4, '{"id":1}', T1), (5, '[{"id":1}] x', T1), (6, '[{"id":1},null]', T2), (7, "[]", T2),
    ]
    prices = [
        (1, '{"data":{"1":{"a":1},"1":{"b":1,"b":"x"},"2":null,"3":4,"4":"{}","5":[],"6":{}},"timestamp":"no"}', T1), (2, '{"data":[{"a":1}]}', T1), (3, "", T2),
        (1, '{"data":{"1":{"a":1},"1":{"b":1,"b":"x"},"2":null,"3":4,"4":"{}","5":[],"6":{}},"timestamp":"no"}', T1),
    ]
    got = drift.payload_field_profile(payloads(spark, catalog), payloads(spark, prices))
    assert sorted(map(tuple, got.collect())) == profile(catalog, prices)
    assert ("catalog", T1, "name", "string", 1, 4) in profile(catalog, prices)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_landed_tables(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    rows = ([tuple(r) for r in p.select("batch_id", "body", "loaded_at").collect()] for p in (t.catalog_payloads, t.price_payloads))
    assert sorted(map(tuple, jobs.payload_field_profile(spark, str(data_dir / folder)).collect())) == profile(*rows)


def churn(runs, active):
    """Rows of the churn report for ``runs`` (time to listed tuples, id first) after the states ``active`` of each item."""
    history = {i: [state] for i, state in active.items()}
    out = []
    for at, listed in sorted(runs.items()):
        states = defaultdict(set)
        for i, *attrs in listed:
            states[i].add(tuple(attrs))
        n = Counter()
        for i, state in states.items():
            h = history.setdefault(i, [])
            n["added"] += not h
            n["changed"] += bool(h) and h[-1] != state
            n["reverted"] += len(h) > 1 and h[-2] == state
            if not h or h[-1] != state:
                h.append(state)
        out.append((at, len(states), n["added"], n["changed"], n["reverted"]))
    return out


def test_churn_tells_a_glitch_from_a_change(spark):
    start, end = ts("2026-01-01 00:00:00"), ts(schemas.OPEN_END)
    dim = dim_rows(spark, [
        (k, start, end, i, f"item {i}", False, 5, v, active, "m", "c", start, start) for k, i, v, active in ((1, 10, 10, True), (2, 20, 9, True), (3, 20, 8, False))
    ])
    listed = {
        T1: [item(10, 5), item(20, 5), item(30)], T2: [item(10, 5, value=99), item(20, 5), item(30), item(30)], T3: [item(20, 5, value=9)],
        T4: [item(10, 5), item(20, 5), item(30, value=None)], T5: [],
    }
    catalog = [(k, catalog_body([*items, {"name": "no id"}]), at) for k, (at, items) in enumerate(listed.items())]
    runs = {at: [(e["id"], e["name"], e["members"], e["limit"], e["value"]) for e in items] for at, items in listed.items()}
    want = churn(runs, {10: {("item 10", False, 5, 10)}, 20: {("item 20", False, 5, 9)}})
    assert want == [(T1, 3, 1, 1, 0), (T2, 3, 0, 1, 0), (T3, 1, 0, 1, 1), (T4, 3, 0, 3, 2), (T5, 0, 0, 0, 0)]
    assert sorted(map(tuple, drift.dim_version_churn(payloads(spark, catalog), dim).collect())) == want
