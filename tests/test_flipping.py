"""What the flipping reports promise, on made-up prices."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import dim_rows, ts
from tickmart import schemas
from tickmart.plans import flipping

DAY = ts("2026-03-10 00:00:00")
OPEN = ts(schemas.OPEN_END)


def facts(spark, *rows):
    """Rows of hours after midnight, item, high price and volume, low price and volume."""
    return spark.createDataFrame(
        [(n, i, DAY + dt.timedelta(hours=h), i, hp, lp, hv, lv, "m", "p", DAY) for n, (h, i, hp, hv, lp, lv) in enumerate(rows, 1)], schemas.PRICE_FACTS
    )


def items(spark, limits):
    rows = [(i, DAY, OPEN, i, f"item {i}", False, limit, 1, True, "m", "c", DAY, DAY) for i, limit in limits.items()]
    return dim_rows(spark, rows)


def test_money_goes_to_the_best_item_first_and_buying_ends_for_good(spark):
    rows = facts(
        spark, (1, 10, 200, 9, 100, 9), (1, 20, 150, 9, 100, 9), (1, 30, 130, 9, 100, 9), (1, 40, 3, 9, 2, 9),
        (1, 50, 900, 9, 1, 9), (1, 60, 101, 9, 100, 9), (1, 70, 900, 0, 1, 9),  # no limit, eaten by tax, no trade on one side
    )
    dim = items(spark, {10: 3, 20: 100, 30: 100, 40: 100, 50: None, 60: 5, 70: 5})

    def plan(money):
        return [(r.item_src_id, r.quantity) for r in flipping.flip_plan(rows, dim, money).orderBy("item_src_id").collect()]

    # item 40 earns half of its price, as much as 20 before tax but more after it
    assert plan(99) == []
    assert plan(299) == [(10, 2)]  # what is left would buy item 40, but buying has ended
    assert plan(300 + 18 + 250) == [(10, 3), (20, 2), (40, 9)]
    assert plan(10**12) == [(10, 3), (20, 9), (30, 9), (40, 9)]


def test_the_board_takes_each_side_from_its_latest_price(spark):
    rows = facts(spark, (0, 10, 80, 5, 70, 5), (1, 10, 90, 5, None, 5), (25, 10, None, 1, 100, 1), (30, 10, 120, 2, None, None), (48, 20, 5, 1, None, 1))
    (row,) = flipping.flip_board(rows, items(spark, {10: 7}), as_of="2026-03-11 12:00:00").collect()
    assert tuple(row) == (10, "item 10", 120, 100, 120 - 2 - 100, 7, 18 * 7, 3, 1, 30)
    assert flipping.flip_board(rows, items(spark, {}), as_of="2026-03-10 00:00:00").first()["item_name"] is None


def test_a_changed_limit_is_judged_by_the_day_before_and_after(spark):
    rows = facts(spark, (0, 9, 1, 1, 1, 1), (23, 10, 50, 1, None, 9), (24, 10, 100, 2, 40, 4), (47.9, 10, None, 7, None, None), (48, 10, 60, 3, None, 1), (72, 10, 1, 1, 1, 1), (99, 9, 1, 1, 1, 1))
    versions = [
        (n, DAY + dt.timedelta(hours=h), OPEN, i, "item", False, limit, 1, True, "m", "c", DAY, DAY)
        for n, (i, h, limit) in enumerate([(10, 0, 5), (10, 48, 8), (10, 50, 8), (10, 51, None), (10, 52, 9), (20, 0, 1), (20, 30, 2), (30, 0, 1), (30, 90, 2)])
    ]
    found = sorted(flipping.limit_change_impact(rows, dim_rows(spark, versions)).collect())
    assert tuple(found[0]) == (1, 10, DAY + dt.timedelta(hours=48), 5, 8, 13, 4, pytest.approx((200 + 160) / 6), 60.0)
    assert [tuple(r)[0:2] + tuple(r)[5:] for r in found[1:]] == [(6, 20, 0, 0, None, None)]


def test_a_limit_of_zero_binds_but_has_no_coverage(spark):
    rows = facts(spark, (1, 10, 1, 5, 1, None), (3, 10, 1, 5, 1, 1), (4, 20, 1, 5, 1, 1), (4, 30, 1, 1, 1, 1))
    found = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in flipping.buy_limit_coverage(rows, items(spark, {10: 22, 20: 0})).collect())
    assert found == [(10, 11, 22, 0.5, False), (20, 6, 0, None, True), (30, 2, None, None, None)]
