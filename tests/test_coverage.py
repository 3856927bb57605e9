"""Daily coverage counts the feed's own windows only (made-up rows)."""

from __future__ import annotations

import datetime as dt

from tests.builders import landing, ts
from tickmart.plans.feed import window_coverage

DAY = ts("2026-03-10 00:00:00")


def test_times_off_the_grid_are_neither_landed_nor_missing(spark):
    seconds = [0, 0, 300, 301, 150, 2 * 86400 + 7]
    rows = [(n, 10, 1, 1, 1, 1, DAY + dt.timedelta(seconds=s), DAY) for n, s in enumerate(seconds)]
    rows.append((9, 10, 1, 1, 1, 1, DAY + dt.timedelta(seconds=600, microseconds=5), DAY))
    found = [tuple(r)[1:] for r in window_coverage(landing(spark, rows)).orderBy("day").collect()]
    assert found == [(2, 286), (0, 288), (0, 288)]
