"""Corrections and rollbacks of a stored mart, on made-up items and prices."""

from __future__ import annotations

import datetime as dt

from tests.builders import catalog_body, dim_rows, item, landing, payloads, ts
from tickmart import schemas
from tickmart.plans.corrections import apply_corrections, replaced_prices, rollback
from tickmart.plans.pipelines import Mart, fact_load_store, mart_load
from tickmart.session import new_work_dir

DAY = ts("2026-03-10 00:00:00")


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def state(mart):
    return sorted(map(tuple, mart.dim().collect())), sorted(map(tuple, mart.facts.read().drop("price_5m_id").collect()), key=str)


def test_corrections_replace_numbers_once_and_keep_the_old_ones(spark):
    mart = Mart(spark, new_work_dir(spark, "corrections"))
    mart.bootstrap()
    first = [(1, 10, 100, 90, 5, 5, at(0), at(2)), (1, 20, 7, None, 1, 1, at(0), at(2)), (1, 30, 1, 1, 1, 1, at(0), at(2))]
    later = [
        (2, 10, 101, 90, 5, 5, at(0), at(7)), (3, 10, 102, None, 5, 5, at(0), at(12)), (3, 10, 103, 90, 5, 5, at(0), at(12)),
        (4, 20, 7, None, 1, 1, at(0), at(17)),  # the same numbers again
        (5, 30, 2, 2, 2**31, 2, at(0), at(22)), (6, 40, 2, 2, 2, 2, at(0), at(27)),  # too large, and never stored
    ]
    fact_load_store(mart, landing(spark, first))
    (change,) = apply_corrections(mart, landing(spark, first + later)).collect()
    assert tuple(change)[1:] == (10, at(0), 100, 102, 90, None, 5, 5, 5, 5, at(12))

    again = Mart(spark, mart.location)
    prices = {r.item_src_id: (r.avg_high_price, r.avg_low_price) for r in again.facts.read().collect()}
    assert prices == {10: (102, None), 20: (7, None), 30: (1, 1)}
    assert apply_corrections(again, landing(spark, first + later)).isEmpty()
    assert [tuple(r) for r in replaced_prices(again).collect()] == [tuple(change)]


def test_a_rollback_leaves_the_mart_as_if_later_loads_had_not_run(spark):
    catalogs = payloads(spark, [
        (1, catalog_body([item(10, 5), item(20, 5)]), at(10)), (2, catalog_body([item(10, 9), item(20, 5), item(30, 5)]), at(20)),
    ])
    prices = landing(spark, [(n, i, n, n, 1, 1, at(5 * n), at(5 * n + 2)) for n in (1, 3) for i in (10, 30)])
    mart = Mart(spark, new_work_dir(spark, "rollback"))
    mart.bootstrap()
    mart_load(mart, catalogs, prices)
    before = state(mart)
    assert mart_load(mart, catalogs, prices).count() == 2
    after = state(mart)

    found = sorted((r.table_name, r.action) for r in rollback(mart, at(15)).collect())
    assert found == [("item_versions", "removed")] * 2 + [("item_versions", "reopened")] + [("price_facts", "removed")] * 2
    assert state(mart) == before
    assert rollback(Mart(spark, mart.location), at(15)).isEmpty()
    mart_load(mart, catalogs, prices)  # the run that was undone can be loaded again
    assert [r[1:] for r in state(mart)[0]] == [r[1:] for r in after[0]] and len(state(mart)[1]) == len(after[1])


def test_a_rollback_unlinks_earlier_prices_of_removed_versions(spark):
    rows = [(s, at(0), ts(schemas.OPEN_END), 10 * s, "item", False, 5, 1, True, "m", "c", t, t) for s, t in ((1, at(0)), (2, at(9)), (-1, at(9)))]
    facts = [(n, s, at(n), 10 * s, 1, 1, 1, 1, "stg_market", "stg_5m_prices", at(5)) for n, s in enumerate((1, 2, -1), 1)]
    mart = Mart(spark, new_work_dir(spark, "unlink"))
    mart.bootstrap(dim=dim_rows(spark, rows), facts=spark.createDataFrame(facts, schemas.PRICE_FACTS))
    found = sorted(map(tuple, rollback(mart, at(9)).collect()))
    assert found == [("item_versions", 2, "removed"), ("price_facts", 2, "unlinked")]
    assert {r.price_5m_id: r.item_surr_id for r in mart.facts.read().collect()} == {1: 1, 2: -1, 3: -1}
    assert {r.item_surr_id for r in mart.dim().collect()} == {1, -1}


def test_a_feed_with_new_labels_stores_no_window_again(spark):
    rows = landing(spark, [(1, 10, 100, 90, 5, 5, at(0), at(2)), (2, 10, 100, 90, 5, 5, at(5), at(7))])
    where = new_work_dir(spark, "labels")
    for labels, any_label, added in ((("a", "b"), True, 2), (("a", "c"), True, 0), (("a", "c"), False, 2), (("a", "c"), False, 0)):
        mart = Mart(spark, where, any_label=any_label, labels=labels)
        mart.bootstrap()
        assert fact_load_store(mart, rows).count() == added
