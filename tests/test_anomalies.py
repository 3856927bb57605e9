"""The detector of wrong prices, on a price history made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.builders import dim_rows, empty_facts, ts
from tickmart import schemas
from tickmart.plans.anomalies import price_anomaly_scores

DAY = ts("2026-03-10 00:00:00")
WRONG = {501: (10, 1), 1502: (1, 0.1), 2503: (4, 4), 3504: (0.2, 0.2), 4505: (0, 1)}  # id: factors of both prices


def history(wrong):
    """Ten items over four days; prices wander by a few percent and now and then one side is missing."""
    rng = random.Random(5)
    rows = []
    for item in range(10):
        level = math.log(20 * 3**item)
        for n in range(576):
            level += rng.gauss(0, 0.004)
            high, low = math.exp(level + rng.gauss(0.02, 0.01)), math.exp(level - rng.gauss(0.02, 0.01))
            i = len(rows) + 1
            a, b = wrong.get(i, (1, 1))
            high, low = round(high * a), None if i % 50 == 7 else round(low * b)
            rows.append((i, 1, DAY + n * dt.timedelta(minutes=10), item, high, low, 5, 5, "stg_market", "stg_5m_prices", DAY))
    return rows


@pytest.mark.parametrize("wrong", [{}, WRONG])
def test_wrong_prices_are_found_and_a_clean_history_raises_no_alarm(spark, wrong):
    dim = dim_rows(spark, [(1, DAY, DAY, 1, "item", False, 70, 1, True, "m", "c", DAY, DAY)])
    scores = price_anomaly_scores(spark.createDataFrame(history(wrong), schemas.PRICE_FACTS), dim).collect()
    assert len(scores) == 5760 and {r.ge_limit for r in scores} == {70}
    found = {r.price_5m_id for r in scores if r.is_suspicious}
    assert found >= set(wrong) and len(found - set(wrong)) <= 2


def test_no_prices_no_scores(spark):
    dim = dim_rows(spark, [])
    assert price_anomaly_scores(empty_facts(spark), dim).count() == 0
    unpriced = spark.createDataFrame([(1, 1, DAY, 1, None, None, 5, 5, "stg_market", "stg_5m_prices", DAY)], schemas.PRICE_FACTS)
    (row,) = price_anomaly_scores(unpriced, dim).collect()
    assert (row.score, row.is_suspicious) == (0.0, False)
