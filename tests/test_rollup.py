"""The stored hourly rollup equals totals computed anew, after late windows, retries and stops (made-up prices)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import landing, ts
from tickmart.plans import rollup as R
from tickmart.plans.pipelines import Mart
from tickmart.session import new_work_dir

HOUR = ts("2026-03-16 01:00:00")


def run(minute, *rows):
    """Landed rows of one fetch: item, window in minutes after the hour, high price, high volume."""
    at = HOUR + dt.timedelta(minutes=minute, seconds=70)
    return [(minute, item, price, None, volume, None, HOUR + dt.timedelta(minutes=window), at) for item, window, price, volume in rows]


FIRST = run(5, (10, 0, 100, 2), (10, 5, 200, 6), (20, 0, None, 0))
LATE = run(70, (10, 65, 50, 1), (10, 10, 400, 8), (10, 0, 999, 9))  # a late window of the first hour, and a stored one
BOTH = [
    (10, HOUR, 3, 16, 0, (200 + 1200 + 3200) / 16, None), (10, HOUR + dt.timedelta(hours=1), 1, 1, 0, 50.0, None), (20, HOUR, 1, 0, 0, None, None),
]


def rows_of(rollup):
    return sorted(map(tuple, rollup.read().collect()))


@pytest.mark.parametrize("max_parts", [100, 0])
def test_a_late_window_updates_its_hour_and_a_retry_nothing(spark, monkeypatch, max_parts):
    monkeypatch.setattr(R, "MAX_PARTS", max_parts)
    mart = Mart(spark, new_work_dir(spark, "rollup"))
    mart.bootstrap()
    assert rows_of(R.HourlyRollup(mart)) == []
    R.HourlyRollup(mart).load(landing(spark, FIRST))
    R.HourlyRollup(mart).load(landing(spark, LATE))
    assert rows_of(R.HourlyRollup(mart)) == BOTH
    R.HourlyRollup(mart).load(landing(spark, FIRST + LATE))
    assert rows_of(R.HourlyRollup(mart)) == BOTH


def test_facts_of_a_stopped_load_are_counted_by_the_next(spark, monkeypatch):
    mart = Mart(spark, new_work_dir(spark, "rollup-stopped"))
    mart.bootstrap()

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(R.HourlyRollup, "add", stop)
        R.HourlyRollup(mart).load(landing(spark, FIRST))
    assert mart.facts.read().count() == 3
    R.HourlyRollup(mart).load(landing(spark, LATE))
    assert rows_of(R.HourlyRollup(mart)) == BOTH
