"""The chance that a flip pays is better than the general share, on stored and on made-up prices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import empty_facts, ts
from tickmart import jobs, schemas
from tickmart.plans.flip_model import flip_success_model, flips

DAY = ts("2026-03-10 00:00:00")


def fact(n, block, item, high, low):
    return (n, 1, DAY + dt.timedelta(hours=4 * block), item, high, low, 5, 5, "m", "p", DAY)


def error(found, chance):
    return found.agg(F.avg((chance - F.col("paid").cast("double")) ** 2)).first()[0]


def test_chances_beat_the_share_of_earlier_flips(spark, sf_small):
    facts = spark.read.parquet(f"{sf_small}/price_facts.parquet")
    last_day = facts.agg(F.date_trunc("day", F.max("ts"))).first()[0]
    share = flips(facts).where(F.col("block_start") <= F.lit(last_day - dt.timedelta(hours=8)).cast("timestamp_ntz")).agg(F.avg(F.col("paid").cast("double"))).first()[0]
    found = jobs.flip_success_model(spark, sf_small).cache()
    assert found.count() > 100 and found.where("probability BETWEEN 0 AND 1").count() == found.count()
    assert error(found, F.col("probability")) < error(found, F.lit(share))


def test_items_that_always_pay_are_told_from_those_that_never_do(spark):
    rows = [fact(20 * i + b, b, i, 120 if i % 2 else 101, 100) for i in range(20) for b in range(12)]
    found = flip_success_model(spark.createDataFrame(rows, schemas.PRICE_FACTS)).collect()
    assert len(found) == 20 * 5  # the last block has no next one
    assert all(r.paid == (r.item_src_id % 2 == 1) and abs(r.probability - r.paid) < 0.2 for r in found)


def test_no_chance_depends_on_later_prices(spark):
    rows = [fact(20 * i + b, b, i, 100 + 7 * (i * b % 5), 100 + i * b % 3) for i in range(9) for b in range(12)]
    changed = [(*r[:4], 900, *r[5:]) if r[2] > DAY + dt.timedelta(hours=32) else r for r in rows]
    one, two = (
        {(r.item_src_id, r.block_start): r.probability for r in flip_success_model(spark.createDataFrame(x, schemas.PRICE_FACTS)).collect()} for x in (rows, changed)
    )
    early = [k for k in one if k[1] <= DAY + dt.timedelta(hours=32)]
    assert len(early) == 27 and all(one[k] == pytest.approx(two[k]) for k in early)


def test_without_earlier_flips_the_chance_is_one_half(spark):
    assert flip_success_model(empty_facts(spark)).count() == 0
    (row,) = flip_success_model(spark.createDataFrame([fact(1, 0, 1, 5, 4), fact(2, 1, 1, 5, None)], schemas.PRICE_FACTS)).collect()
    assert (row.probability, row.paid) == (0.5, True)
