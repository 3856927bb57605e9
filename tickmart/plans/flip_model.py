"""The chance that a flip pays: a classifier trained on all flips that the stored history has completed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.columns import log_odds, ntz
from tickmart.plans.market import BLOCK_HOURS, block_prices
from tickmart.plans.marts import DEFAULT_TAX_BPS, DEFAULT_TAX_CAP, floor_div
from tickmart.session import cut

FEATURES = ["promised", "realised", "trend", "paid_before"]
LARGEST_MOVE = 0.5
PRIOR_FLIPS = 20  # how many flips it takes to outweigh the assumption that features tell nothing


def _later(ts: Column, blocks: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(blocks * BLOCK_HOURS), ts)


def _move(new: Column, old: Column) -> Column:
    """Relative change as a logarithm, 0 if either price is unknown; extreme ones are bounded."""
    change = F.ln(F.try_divide(new.cast("double"), old.cast("double")))
    return F.coalesce(F.greatest(F.least(change, F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE)), F.lit(0.0))


def flips(facts: DataFrame, tax_bps: int = DEFAULT_TAX_BPS, tax_cap: int = DEFAULT_TAX_CAP) -> DataFrame:
    """Each item's buy in one four-hour block with whether selling in the next paid, and what was known when buying.

    Known are the margin that the block's own prices promise, what selling now makes of a buy
    in the block before, the price trend, and how often the item's earlier flips paid. The windows over an
    item hold a row for each four hours.
    """
    blocks = Window.partitionBy("item_src_id").orderBy("block_start")
    start, low = F.col("block_start"), F.col("low_price")
    rows = block_prices(facts).withColumn("sold_at", F.col("high_price") - F.least(floor_div(F.col("high_price") * tax_bps, 10000), F.lit(tax_cap)))
    rows = rows.withColumns({
        "next": F.lead(F.struct("block_start", "sold_at")).over(blocks), "last": F.lag(F.struct("block_start", "low_price")).over(blocks),
    })
    bought_before = F.when(F.col("last.block_start") == _later(start, -1), F.col("last.low_price"))
    sold_next = F.when(F.col("next.block_start") == _later(start, 1), F.col("next.sold_at"))
    rows = rows.withColumns({"paid": sold_next > low, "_paid_now": (F.col("sold_at") > bought_before).cast("double")})
    so_far = blocks.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({
        "promised": _move(F.col("sold_at"), low),
        "realised": _move(F.col("sold_at"), bought_before),
        "trend": _move(low, bought_before),
        "paid_before": (F.coalesce(F.sum("_paid_now").over(so_far), F.lit(0.0)) + 1) / (F.count("_paid_now").over(so_far) + 2),
    }).where(F.col("paid").isNotNull()).select("item_src_id", "block_start", "paid", *FEATURES)


def flip_success_model(facts: DataFrame, cutoff=None) -> DataFrame:
    """The chance, judged when buying, that each flip from ``cutoff`` on pays, and whether it did.

    ``cutoff`` is the start of the last stored day by default. Only flips completed before it are
    learned from; without both good and bad ones among them, the chance is their share of good ones
    (one half without any).
    """
    cutoff = facts.select(F.date_trunc("day", F.max("ts")).cast("timestamp_ntz")).scalar() if cutoff is None else ntz(cutoff)
    known = cut(flips(facts).withColumn("cutoff", cutoff))
    training = known.where(_later(F.col("block_start"), 2) <= F.col("cutoff")).withColumn("label", F.col("paid").cast("double"))
    asked = known.where(F.col("block_start") >= F.col("cutoff"))
    share, n = training.agg(F.avg("label"), F.count("label")).first()
    if share in (None, 0.0, 1.0):
        chance = F.lit(0.5 if share is None else share)
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training)
        model = LogisticRegression(regParam=PRIOR_FLIPS / n).fit(vectors)
        chance = 1 / (1 + F.exp(-log_odds(model, FEATURES)))
    return asked.select("item_src_id", "block_start", chance.alias("probability"), "paid")
