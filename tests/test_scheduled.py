"""A mart kept by repeated job runs: the same however made-up deliveries are spread over them."""

from __future__ import annotations

import pytest

from tests.builders import catalog_body, item, payloads, price_body, ts
from tickmart.plans import pipelines as PL
from tickmart.plans.scheduled import run_scheduled
from tickmart.session import new_work_dir

T = [ts(f"2026-03-16 00:{m:02}:10") for m in range(6, 60, 5)]
W = [ts(f"2026-03-16 00:{m:02}:00") for m in range(0, 60, 5)]
BIG = 2**31


def entry(high, volume=3):
    return {"avgHighPrice": high, "avgLowPrice": high - 1, "highPriceVolume": volume, "lowPriceVolume": 2}


CATALOGS = [
    (1, catalog_body([item(10, 100), item(20, 5)]), T[0]),
    (2, catalog_body([item(30, 7)]), T[0]),  # the second part of the first run
    (3, catalog_body([item(10, 100, value=11)]), T[2]),
    (4, '{"error": "busy"}', T[3]),
    (5, catalog_body([item(10, 100), item(40, 1)]), T[5]),
]
PRICES = [
    (11, price_body(W[0], {10: entry(50), 40: entry(9)}), T[0]),
    (12, price_body(W[1], {10: entry(51), 20: entry(8, BIG)}), T[1]),  # too large a volume: refused whole
    (13, price_body(W[1], {10: entry(52)}), T[2]),
    (14, price_body(W[1], {20: entry(8)}), T[2]),
    (15, '{"data": {}, "timestamp": 1}', T[3]),
    (16, price_body(W[1], {10: entry(99), 40: entry(9)}), T[5]),
    (16, price_body(W[1], {10: entry(99), 40: entry(9)}), T[5]),
]
EXPECTED = {  # closed, opened, facts, facts of unknown items
    ("catalog", T[0]): ("applied", 0, 3, 0, 0),
    ("catalog", T[2]): ("applied", 1, 1, 0, 0),
    ("catalog", T[3]): ("rejected", 0, 0, 0, 0),
    ("catalog", T[5]): ("applied", 1, 2, 0, 0),
    ("prices", T[0]): ("applied", 0, 0, 2, 1),
    ("prices", T[1]): ("rejected", 0, 0, 0, 0),
    ("prices", T[2]): ("applied", 0, 0, 2, 0),
    ("prices", T[3]): ("empty", 0, 0, 0, 0),
    ("prices", T[5]): ("applied", 0, 0, 1, 0),
}


def contents(mart):
    return sorted(map(tuple, mart.dim().drop("ta_insert_dt").where("item_surr_id > 0").collect())), sorted(map(tuple, mart.facts.read().collect()))


def run_in_steps(spark, name, steps):
    """Run the job each time the deliveries of one more step have landed."""
    mart, landed = PL.Mart(spark, new_work_dir(spark, name)), set()
    for step in steps:
        landed |= set(step)
        record = run_scheduled(mart, *(payloads(spark, [p for p in feed if p[0] in landed]) for feed in (CATALOGS, PRICES)))
        mart = PL.Mart(spark, mart.location)
    return {(r.feed, r.loaded_at): tuple(r)[2:] for r in record.collect()}, contents(mart)


@pytest.fixture(scope="module")
def at_once(spark):
    return run_in_steps(spark, "scheduled-once", [[1, 2, 3, 4, 5, 11, 12, 13, 14, 15, 16]])


def test_every_delivery_is_recorded_with_what_it_changed(at_once):
    record, (dim, facts) = at_once
    assert record == EXPECTED
    assert [(f[0], f[1], f[3], f[4]) for f in facts] == [(1, 1, 10, 50), (2, -1, 40, 9), (3, 4, 10, 52), (4, 2, 20, 8), (5, 6, 40, 9)]


@pytest.mark.parametrize("steps", [
    [[1, 2, 11, 12, 3, 13], [14, 4, 15, 5, 16]],  # a fetch reaches the job in two parts
    [[2, 5, 16], [1, 3, 4, 15, 13, 14, 11, 12]],  # the latest first, with a part of the earliest
], ids=["in parts", "backwards"])
def test_the_mart_does_not_depend_on_how_deliveries_are_spread(spark, at_once, steps):
    assert run_in_steps(spark, "scheduled-steps", steps) == at_once


def test_a_job_run_that_stopped_is_done_again(spark, at_once, monkeypatch):
    mart = PL.Mart(spark, new_work_dir(spark, "scheduled-stopped"))
    mart.bootstrap()
    feeds = payloads(spark, CATALOGS), payloads(spark, PRICES)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(mart.ledger, "write", stop)  # both tables are written, their record is not
        run_scheduled(mart, *feeds)
    record = run_scheduled(mart, *feeds)
    assert ({(r.feed, r.loaded_at): tuple(r)[2:] for r in record.collect()}, contents(mart)) == at_once


def test_full_run_goes_on_after_a_refused_fetch(spark):
    mart = PL.Mart(spark, new_work_dir(spark, "scheduled-full-run"))
    mart.bootstrap()
    feeds = payloads(spark, CATALOGS), payloads(spark, PRICES[1:4])
    assert [PL.full_run(mart, *feeds).count() for _ in range(3)] == [0, 2, 0]
