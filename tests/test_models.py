"""Trained models on facts made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import empty_facts, ts
from tickmart import schemas
from tickmart.plans.marts import price_volatility
from tickmart.plans.models import item_price_clusters, price_forecast_next_window

T = ts("2026-03-16 00:00:00")


@pytest.mark.parametrize("items", [0, 1, 2])
def test_clusters_with_fewer_distinct_points_than_clusters(spark, items):
    # all items trade alike, so they are one distinct point
    rows = [
        (20 * k + n, k, T + n * dt.timedelta(minutes=5), k, 100, 90, 5, 5, "stg_market", "stg_5m_prices", T)
        for k in range(1, items + 1) for n in range(12)
    ]
    facts = spark.createDataFrame(rows, schemas.PRICE_FACTS) if rows else empty_facts(spark)
    found = item_price_clusters(facts).collect()
    assert len(found) == items and {r["cluster"] for r in found} <= {0}


def price(n, at, high, low):
    return (n, 1, at, 10, high, low, 5, 5, "stg_market", "stg_5m_prices", T)


def test_the_forecast_covers_the_last_stored_day_only(spark):
    rows = [price(n, T + n * dt.timedelta(minutes=5), 100 + n, 90 + n) for n in range(20)]
    assert price_forecast_next_window(spark.createDataFrame(rows, schemas.PRICE_FACTS)).count() == 19
    rows.append(price(99, T + dt.timedelta(days=1), 100, None))  # a day on which only one side traded
    assert price_forecast_next_window(spark.createDataFrame(rows, schemas.PRICE_FACTS)).count() == 0


def test_a_price_of_zero_has_no_return(spark):
    rows = [price(n, T + n * dt.timedelta(minutes=5), p, p) for n, p in enumerate((0, 10, 20, 40))]
    (day,) = price_volatility(spark.createDataFrame(rows, schemas.PRICE_FACTS)).collect()
    assert day["n_returns"] == 2 and day["volatility"] == pytest.approx(0, abs=1e-12)
