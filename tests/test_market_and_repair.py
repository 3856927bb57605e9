"""What the market index, the flip backtest and the repair promise, on made-up prices."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import dim_rows, ts
from tickmart import schemas
from tickmart.operators import checks as C
from tickmart.plans import market
from tickmart.plans.pipelines import Mart
from tickmart.plans.repair import mart_repair
from tickmart.session import new_work_dir

DAY = ts("2026-03-10 00:00:00")
START, OPEN = ts("2026-01-01 00:00:00"), ts(schemas.OPEN_END)


def fact(i, hours, item, high=None, high_volume=0, low=None, low_volume=0, surr=1, label="a", inserted=DAY):
    return (i, surr, DAY + dt.timedelta(hours=hours), item, high, low, high_volume, low_volume, "m", label, inserted)


def version(surr, item, limit=100, start=START, active=True, end=OPEN):
    return (surr, start, end, item, f"item {item}", False, limit, 1, active, "m", "c", start, start)


def facts(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_FACTS)


def test_the_index_doubles_when_every_price_does(spark):
    rows = [fact(1, 0, 10, 100, 5, 90, 5), fact(2, 1, 20, 7, 300), fact(3, 2, 10, 999, 0)]
    rows += [fact(4, 24, 10, 200, 1, 180, 1), fact(5, 25, 20, 14, 9), fact(6, 26, 30, 5000, 50)]  # one item is new
    rows += [fact(7, 24 * 5, 40, 3, 3)]  # after a gap, no item is shared
    index = [tuple(r)[1:] for r in market.market_price_index(facts(spark, rows)).orderBy("day").collect()]
    assert index == [(100.0, 0), (pytest.approx(200.0), 2), (pytest.approx(200.0), 0)]


def test_a_flip_is_bound_by_limit_and_volume_and_taxed(spark):
    rows = [
        fact(1, 1, 10, 130, 1, 100, 50), fact(2, 3, 10, None, 9, 103, 50), fact(3, 4, 10, 150, 60), fact(4, 5, 10, 151, 20),
        fact(5, 12, 10, 200, 5, 100, 5), fact(6, 20, 10, 300, 5),  # the next block holds nothing
        fact(7, 0, 99, 130, 1, 100, 50, surr=-1), fact(8, 4, 99, 130, 1, surr=-1),
    ]
    dim = dim_rows(spark, [version(1, 10, limit=70), version(-1, -1)])
    (flip,) = market.flip_backtest(facts(spark, rows), dim).collect()
    assert tuple(flip) == (10, DAY, 70, 101, 150, 70 * (150 - 3 - 101), 70 * (130 - 2 - 101))


def test_a_second_repair_changes_nothing(spark):
    later = ts("2026-02-01 00:00:00")
    mart = Mart(spark, new_work_dir(spark, "repair"))
    mart.bootstrap(
        dim=dim_rows(spark, [version(1, 10), version(2, 10, start=later), version(3, 20), version(4, 20, start=START, end=START, active=False), version(-1, -1)]),
        facts=facts(spark, [
            fact(1, 1, 10, 5, 1), fact(9, 1, 10, 5, 1, label="b", inserted=START), fact(2, 1, 20, 6, 1, surr=-1), fact(3, 2, 20, 6, 1, surr=77),
            fact(4, 3, 20, 6, 1, surr=4), fact(5, 1, 30, 7, 1, surr=-1), fact(6, 2, 30, 7, 1, surr=78),
        ]),
    )
    once = sorted((r.price_5m_id, r.item_surr_id) for r in mart_repair(mart).collect())
    assert once == [(2, 3), (3, 3), (4, 4), (5, -1), (6, -1), (9, 1)]
    assert {r.item_surr_id: r.end_dt for r in mart.dim().where("item_src_id = 10").collect()} == {1: later, 2: OPEN}
    assert C.check_one_active_version(mart.dim()).isEmpty()

    tables = mart.tables
    again = Mart(spark, mart.location)
    assert sorted((r.price_5m_id, r.item_surr_id) for r in mart_repair(again).collect()) == once
    assert again.tables == tables and again.facts.max_id() == 9
