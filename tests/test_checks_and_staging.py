"""Key checks on planted violations, staging after an empty delivery, and planted price spikes (made-up rows)."""

from __future__ import annotations

import datetime as dt

from tests.builders import catalog_body, dim_rows, item, landing, payloads, price_body, ts
from tickmart import schemas
from tickmart.operators import checks
from tickmart.operators.facts import fact_new_rows
from tickmart.plans.marts import price_spike_alerts
from tickmart.plans.pipelines import stage_catalog_reload, stage_prices_reload
from tickmart.session import new_work_dir

DAY = ts("2026-03-10 00:00:00")
ENTRY = {"avgHighPrice": 5, "highPriceVolume": 1, "avgLowPrice": 4, "lowPriceVolume": 1}


def version(surr, i):
    return (surr, DAY, ts(schemas.OPEN_END), i, "item", False, 5, 1, True, "m", "c", DAY, DAY)


def fact(n, surr, i, minutes=0, price=5):
    return (n, surr, DAY + dt.timedelta(minutes=minutes), i, price, 4, 1, 1, "stg_market", "stg_5m_prices", DAY)


def test_repeated_keys_and_orphans_are_found(spark):
    dim = dim_rows(spark, [version(1, 10), version(1, 20), version(2, 30)])
    facts = spark.createDataFrame([fact(1, 1, 10), fact(1, 2, 30), fact(2, 1, 10), fact(3, 7, 40), fact(4, 2, 30, 5)], schemas.PRICE_FACTS)
    found = sorted((r.check_name, r.n_rows) for r in checks.check_unique_key(dim, facts).collect())
    assert found == [("dim_pk", 2), ("fact_nk", 2), ("fact_pk", 2)]
    assert [r.price_5m_id for r in checks.check_foreign_key(facts, dim).collect()] == [3]


def test_an_empty_delivery_leaves_staging_as_it_was(spark):
    where = new_work_dir(spark, "staging")

    def staged(catalog, prices):
        days = [DAY + dt.timedelta(days=n) for n in range(9)]
        return (
            {r[0] for r in stage_catalog_reload(payloads(spark, [(n, b, days[n]) for n, b in catalog]), where).select("item_id").collect()},
            {r[0] for r in stage_prices_reload(payloads(spark, [(n, b, days[n]) for n, b in prices]), where).select("item_id").collect()},
        )

    none, one, two = price_body(DAY, {}), price_body(DAY, {10: ENTRY, 20: ENTRY}), price_body(DAY, {30: ENTRY})
    assert staged([(1, "[]")], [(1, none)]) == (set(), set())
    assert staged([(2, catalog_body([item(10), item(20)]))], [(2, one)]) == ({10, 20}, {10, 20})
    assert staged([(3, "[]")], [(3, none)]) == ({10, 20}, {10, 20})
    assert staged([(4, catalog_body([item(30)])), (5, "[]")], [(4, two), (5, none)]) == ({30}, {30})


def test_only_windows_not_stored_yet_are_new(spark):
    facts = spark.createDataFrame([fact(1, 1, 10, -5000), fact(2, 1, 10, 0), fact(3, 1, 10, 10), fact(4, 1, 20, 10)], schemas.PRICE_FACTS)
    landed = [(1, i, 5, 4, 1, 1, DAY + dt.timedelta(minutes=m), DAY) for i, m in ((10, 0), (10, 5), (10, 10), (20, 0))]
    new = fact_new_rows(landing(spark, landed), facts).collect()
    assert {(r.item_id, (r.ts - DAY).seconds // 60) for r in new} == {(10, 5), (20, 0)}
    assert fact_new_rows(landing(spark, []), facts).isEmpty()


def test_a_planted_spike_is_reported_across_midnight(spark):
    prices = {n: 100 + n % 3 for n in range(40)} | {20: 310, 30: 20, 5: 900}  # the last one has too short a history
    facts = spark.createDataFrame([fact(n + 1, 1, 10, 1440 - 90 + 5 * n, p) for n, p in prices.items()], schemas.PRICE_FACTS)
    assert sorted((r.price_5m_id, r.avg_high_price) for r in price_spike_alerts(facts).collect()) == [(21, 310), (31, 20)]
