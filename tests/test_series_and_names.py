"""Forward fill, name search and approximate aggregates against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from tests.builders import dim_rows, ts
from tickmart import schemas
from tickmart.plans import marts
from tickmart.sources.tables import Tables

OPEN = ts(schemas.OPEN_END)
T0 = ts("2026-03-16 00:00:00")
INS = ts("2026-03-16 06:00:00")


def fact(pid, item, t, high, low, system="stg_market", entity="stg_5m_prices"):
    return (pid, item, t, item, high, low, 1, 1, system, entity, INS)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def brute_forward_fill(rows, step=300):
    """Per item, walk every grid time and take the latest earlier non-NULL price of each side (without an item, of its day)."""
    by_item = defaultdict(list)
    for pid, item, t, _, high, low, *_rest, system, entity, _ins in rows:
        if (system, entity) == ("stg_market", "stg_5m_prices"):
            by_item[item].append((t, pid, high, low))
    out = set()
    for item, rs in by_item.items():
        lo, hi = min(r[0] for r in rs), max(r[0] for r in rs)
        t = lo
        while t <= hi:
            upto = sorted((r for r in rs if r[0] <= t and (item is not None or r[0].date() == t.date())), key=lambda r: (r[0], -r[1]))
            high = next((r[2] for r in reversed(upto) if r[2] is not None), None)
            low = next((r[3] for r in reversed(upto) if r[3] is not None), None)
            out.add((item, t, high, low, not any(r[0] == t for r in rs)))
            t += dt.timedelta(seconds=step)
    return out


def test_forward_fill_matches_brute_force(spark):
    rows = [
        fact(1, 7, minutes(0), 100, 90),
        fact(2, 7, minutes(10), None, 95),            # high side did not trade
        fact(3, 7, minutes(12), 130, None),           # off the grid: carried, never a grid row
        fact(4, 7, minutes(30), 110, 99),
        fact(5, 7, minutes(30), 999, 1),              # same window stored twice: first insert wins
        fact(6, 7, minutes(40), 120, 80, system="MANUAL"),  # other lineage: ignored
        fact(7, 8, minutes(5), None, None),           # an item with only NULL prices
        fact(8, 8, minutes(15), None, 50),
        fact(9, 9, minutes(20), 5, 4),                # a single window
    ]
    df = spark.createDataFrame(rows, schemas.PRICE_FACTS)
    got = {tuple(r) for r in marts.price_forward_fill(df).collect()}
    assert got == brute_forward_fill(rows)
    assert (7, minutes(15), 130, 95, True) in got


def test_forward_fill_over_days_off_grid_and_without_an_item(spark):
    rng, rows = random.Random(3), []
    for item, days in ((1, 1), (2, 4), (3, 4), (None, 4)):
        for _ in range(40):
            t = minutes(5 * rng.randrange(days * 288)) + dt.timedelta(microseconds=rng.choice([0, 0, 1, 299_999_999]) if item == 3 else 0)
            rows.append((len(rows), 1, t, item, *(rng.choice([None, n, n + 1]) for n in (100, 90)), 1, 1, "stg_market", "stg_5m_prices", INS))
    found = [tuple(r) for r in marts.price_forward_fill(spark.createDataFrame([*rows, (999, 1, None, 1, 5, 4, *rows[0][6:])], schemas.PRICE_FACTS)).collect()]
    want = brute_forward_fill([(r[0], r[3], r[2], *r[3:]) for r in rows])
    # a price without a time counts as the item's earliest
    want = {(*r[:2], *(e if r[0] == 1 and v is None else v for v, e in zip(r[2:4], (5, 4), strict=True)), r[4]) for r in want}
    assert len(found) == len(want) and set(found) == want


def brute_spikes(rows, n=12, factor=3.0):
    """Per item, walk its prices in time order; prices without an item look back within their day only."""
    series = defaultdict(list)
    for pid, item, t, _, high, *_rest, system, entity, _ins in rows:
        if high is not None and (system, entity) == ("stg_market", "stg_5m_prices"):
            series[item, t.date() if item is None else None].append((t, pid, high))
    out = set()
    for (item, _), rs in series.items():
        rs.sort()
        for k, (t, pid, high) in enumerate(rs[n:], n):
            median = statistics.median(r[2] for r in rs[k - n:k])
            if high > factor * median or high < median / factor:
                out.add((pid, item, t, high, median))
    return out


def test_spikes_match_brute_force_without_a_join(spark):
    rng, rows = random.Random(4), []
    for item, gap in ((1, 5), (2, 70), (3, 400), (4, 3000), (None, 90)):  # from busy items to some with a price every other day
        for k in range(min(600, 30_000 // gap)):
            high = None if rng.random() < 0.1 else rng.choice([100, 110, 120, 130, 900, 20] if rng.random() < 0.3 else [100, 105])
            rows.append((len(rows), 1, minutes(gap * k), item, high, 90, 1, 1, "other" if rng.random() < 0.1 else "stg_market", "stg_5m_prices", INS))
    found = marts.price_spike_alerts(spark.createDataFrame(rows, schemas.PRICE_FACTS))
    want = brute_spikes([(r[0], r[3], r[2], *r[3:]) for r in rows])
    assert {tuple(r) for r in found.collect()} == want
    assert {r[1] for r in want} >= {1, 2, 3, None}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_name_lookup_folds_case_fully(spark):
    def v(surr, item, name, active=True):
        return (surr, ts("2026-01-01 00:00:00"), OPEN if active else ts("2026-02-01 00:00:00"), item, name,
                False, 1, 1, active, "stg_market", "stg_catalog", ts("2026-01-01 00:00:00"), ts("2026-01-01 00:00:00"))
    dim = dim_rows(spark, [
        v(1, 1, "Strength POTION(4)"),
        v(2, 2, "Antipoison"),
        v(3, 3, "Superpotion", active=False),   # closed version: not current
        v(4, 4, "STRASSE"),                     # made-up name: folds to "strasse"
        v(5, 5, "Straße map"),                  # folds to "strasse map"
        v(6, 6, None),
        v(7, 7, " potion "),
    ])

    def hits(q):
        return sorted(r.item_surr_id for r in marts.item_name_lookup(dim, q).collect())

    assert hits("potion") == [1, 7] == hits("PoTiOn")
    assert hits("straße") == [4, 5] == hits("STRASSE")
    assert hits(" potion ") == [7]


def test_name_collisions_ignore_case_form_and_spacing(spark):
    def v(surr, item, name):
        return (surr, ts("2026-01-01 00:00:00"), OPEN, item, name, False, 1, 1, True,
                "stg_market", "stg_catalog", ts("2026-01-01 00:00:00"), ts("2026-01-01 00:00:00"))
    dim = dim_rows(spark, [
        v(1, 1, "Rune  Scimitar "),
        v(2, 2, "rune scimitar"),
        v(3, 3, "ﬁre rune"),          # ligature folds to "fire rune" under NFKC
        v(4, 4, "Fire Rune"),
        v(5, 5, "Air rune"),
        v(6, 6, "rune scimitar"),
    ])
    got = {r.norm_name: list(r.item_src_ids) for r in marts.item_name_collisions(dim).collect()}
    assert got == {"rune scimitar": [1, 2, 6], "fire rune": [3, 4]}


@pytest.fixture(scope="module")
def facts_small(spark, sf_small):
    return Tables(spark, sf_small).price_facts
