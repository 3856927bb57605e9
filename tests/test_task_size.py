"""Checks of large tables: more rows mean more tasks, not larger ones (made-up prices)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import ts
from tickmart import schemas, session
from tickmart.operators import checks
from tickmart.plans import feed, marts

START = ts("2026-01-01 00:00:00")


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(k, 1, START + dt.timedelta(minutes=5 * (k // 20)), k % 20, 900 if k == 799 else 100, 90, 1, 1, "stg_market", "stg_5m_prices", START) for k in range(800)]
    return spark.createDataFrame([*rows, (800, *rows[0][1:9], "other", START)], schemas.PRICE_FACTS)


@pytest.mark.parametrize("name", ["keys", "grain", "reconcile", "spikes", "fill"])
def test_tasks_are_dealt_by_rows(spark, facts, monkeypatch, name):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    landing = spark.createDataFrame([(1, 3, 100, 90, 1, 1, START, START)], schemas.PRICE_LANDING)
    found, want = {
        "keys": lambda: (checks.repeated_keys(facts, "grain", ["item_src_id", "ts"]), [("grain", "0|2026-01-01 00:00:00", 2)]),
        "grain": lambda: (checks.check_fact_grain(facts), [(0, START, 2, 2)]),
        "reconcile": lambda: (feed.fact_reconcile_landing(landing, facts), [(START.date(), 1, 1, 799)]),
        "spikes": lambda: (marts.price_spike_alerts(facts), [(799, 19, START + dt.timedelta(minutes=195), 900, 100.0)]),
        "fill": lambda: (marts.price_forward_fill(facts).where("avg_high_price = 900"), [(19, START + dt.timedelta(minutes=195), 900, 90, False)]),
    }[name]()
    assert [tuple(r) for r in found.collect()] == want
    assert ", 41" in found._jdf.queryExecution().optimizedPlan().toString()  # 801 rows, 20 in a task
