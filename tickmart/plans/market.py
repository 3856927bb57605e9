"""The market as a whole and what flipping on it would have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.plans.marts import DEFAULT_TAX_BPS, DEFAULT_TAX_CAP, first_inserted, floor_div

BLOCK_HOURS = 4


def market_price_index(facts: DataFrame) -> DataFrame:
    """A chained daily index of all prices, 100 on the first day.

    The link from one day to the next compares what the first day's traded volumes cost on
    both, over the items that have a price on both. So items that come and go, and shifts
    between cheap and dear ones, don't move the index.
    """
    sides = F.array(*(
        F.struct(F.col(f"avg_{s}_price").cast("double").alias("p"), F.col(f"{s}_price_volume").cast("double").alias("v")) for s in ("high", "low")
    ))
    trades = first_inserted(facts).select("item_src_id", F.to_date("ts").alias("day"), F.inline(sides)).where("p > 0 AND v > 0")
    daily = trades.groupBy("item_src_id", "day").agg(F.sum("v").alias("q"), (F.sum(F.col("p") * F.col("v")) / F.sum("v")).alias("p"))

    of_item = Window.partitionBy("item_src_id").orderBy("day")
    before = F.lag(F.struct("day", "q", "p")).over(of_item)
    days = daily.select("day").distinct().withColumn("prev", F.lag("day").over(Window.orderBy("day")))  # a row a day
    shared = daily.withColumn("b", before).join(days, "day").withColumn("b", F.when(F.col("b.day") == F.col("prev"), F.col("b")))
    links = shared.groupBy("day").agg(
        (F.sum(F.when(F.col("b").isNotNull(), F.col("p")) * F.col("b.q")) / F.sum(F.col("b.p") * F.col("b.q"))).alias("link"),
        F.count("b").alias("n_items"),
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return links.select("day", (100 * F.product(F.coalesce("link", F.lit(1.0))).over(so_far)).alias("index_value"), "n_items")


def block_start(ts: Column) -> Column:
    """Start of the block of ``BLOCK_HOURS`` hours, counted from midnight, that holds ``ts``."""
    return F.timestamp_add("HOUR", F.floor(F.hour(ts) / BLOCK_HOURS) * BLOCK_HOURS, F.to_date(ts).cast("timestamp_ntz"))


def first_with_version(facts: DataFrame) -> DataFrame:
    """The first-inserted row of each item and window, with the version it links to."""
    rows = facts.groupBy("item_src_id", "ts").agg(F.min(F.struct("price_5m_id", "item_surr_id", *schemas.MEASURES)).alias("f"))
    return rows.select("item_src_id", "ts", "f.*")


def block_prices(facts: DataFrame) -> DataFrame:
    """Per item and four-hour block: volume and mean price of each side, and the version its latest window links to."""
    sums = []
    for side in ("high", "low"):
        price, volume = F.col(f"avg_{side}_price"), F.col(f"{side}_price_volume").cast("bigint")
        traded = price.isNotNull() & (volume > 0)
        sums += [
            F.sum(F.when(traded, volume)).alias(f"{side}_volume"),
            F.sum(F.when(traded, price.cast("decimal(19,0)") * volume.cast("decimal(10,0)"))).alias(f"{side}_value"),
        ]
    blocks = first_with_version(facts).groupBy("item_src_id", block_start(F.col("ts")).alias("block_start")).agg(F.max_by("item_surr_id", "ts").alias("item_surr_id"), *sums)
    prices = [F.expr(f"{s}_value div {s}_volume").alias(f"{s}_price") for s in ("high", "low")]
    return blocks.select("item_src_id", "block_start", "item_surr_id", "high_volume", "low_volume", *prices)


def flip_backtest(facts: DataFrame, dim: DataFrame, tax_bps: int = DEFAULT_TAX_BPS, tax_cap: int = DEFAULT_TAX_CAP) -> DataFrame:
    """What buying each item in one block and selling it in the next would have earned after tax.

    No more than the buy limit, the volume sold low in the first block and that bought high in
    the next. ``expected_profit`` is what the first block's own prices promised.
    """
    limits = dim.where(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID).select("item_surr_id", "ge_limit").dropDuplicates(["item_surr_id"])
    of_item = Window.partitionBy("item_src_id").orderBy("block_start")
    blocks = block_prices(facts).withColumn("next", F.lead(F.struct("block_start", "high_price", "high_volume")).over(of_item))
    follows = F.col("next.block_start") == F.timestamp_add("HOUR", F.lit(BLOCK_HOURS), F.col("block_start"))
    flips = blocks.join(limits, "item_surr_id").where(
        follows & F.col("low_price").isNotNull() & F.col("next.high_price").isNotNull() & F.col("ge_limit").isNotNull()
    )
    quantity = F.least(F.col("ge_limit").cast("bigint"), "low_volume", "next.high_volume")

    def profit(sell: Column) -> Column:
        tax = F.least(floor_div(sell * tax_bps, 10000), F.lit(tax_cap).cast("bigint"))
        return F.when(sell.isNotNull(), quantity * (sell - tax - F.col("low_price")))

    return flips.select(
        "item_src_id", "block_start", quantity.alias("quantity"), F.col("low_price").alias("buy_price"), F.col("next.high_price").alias("sell_price"),
        profit(F.col("next.high_price")).alias("profit"), profit(F.col("high_price")).alias("expected_profit"),
    )


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the stored tables, for tests.

MARKET_PRICE_INDEX_SQL = """
WITH RECURSIVE first AS (
  SELECT DISTINCT ON (item_src_id, ts) * FROM price_facts ORDER BY item_src_id, ts, price_5m_id),
sides AS (
  SELECT item_src_id, ts::DATE AS day, avg_high_price AS p, high_price_volume AS v FROM first UNION ALL
  SELECT item_src_id, ts::DATE, avg_low_price, low_price_volume FROM first),
daily AS (
  SELECT item_src_id, day, sum(v)::DOUBLE AS q, sum(p::DOUBLE * v) / sum(v) AS p FROM sides WHERE p > 0 AND v > 0 GROUP BY 1, 2),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM daily)),
links AS (
  SELECT b.n, b.day, sum(t.p * y.q) / sum(y.p * y.q) AS link, count(y.p) AS n_items
  FROM days b JOIN days a ON a.n = b.n - 1 JOIN daily t ON t.day = b.day
  LEFT JOIN daily y ON y.day = a.day AND y.item_src_id = t.item_src_id GROUP BY 1, 2),
chain AS (
  SELECT n, day, 100::DOUBLE AS index_value, 0::BIGINT AS n_items FROM days WHERE n = 1 UNION ALL
  SELECT l.n, l.day, c.index_value * coalesce(l.link, 1), l.n_items FROM chain c JOIN links l ON l.n = c.n + 1)
SELECT day, index_value, n_items FROM chain
"""

FLIP_BACKTEST_SQL = """
WITH first AS (
  SELECT DISTINCT ON (item_src_id, ts) *, time_bucket(INTERVAL 4 HOUR, ts, TIMESTAMP '2000-01-01') AS block
  FROM price_facts ORDER BY item_src_id, ts, price_5m_id),
blocks AS (
  SELECT item_src_id, block, arg_max(item_surr_id, ts) AS surr,
    sum(high_price_volume) FILTER (avg_high_price IS NOT NULL AND high_price_volume > 0) AS hv,
    sum(low_price_volume) FILTER (avg_low_price IS NOT NULL AND low_price_volume > 0) AS lv,
    sum(avg_high_price::HUGEINT * high_price_volume) FILTER (high_price_volume > 0) // hv AS hp,
    sum(avg_low_price::HUGEINT * low_price_volume) FILTER (low_price_volume > 0) // lv AS lp
  FROM first GROUP BY 1, 2),
flips AS (
  SELECT b.*, n.hp AS sell, least(d.ge_limit, b.lv, n.hv)::BIGINT AS quantity
  FROM blocks b JOIN blocks n ON n.item_src_id = b.item_src_id AND n.block = b.block + INTERVAL 4 HOUR
  JOIN item_versions d ON d.item_surr_id = b.surr AND d.item_surr_id <> -1
  WHERE b.lp IS NOT NULL AND n.hp IS NOT NULL AND d.ge_limit IS NOT NULL)
SELECT item_src_id, block, quantity, lp::BIGINT, sell::BIGINT,
  (quantity * (sell - least(sell * 200 // 10000, 5000000) - lp))::BIGINT,
  CASE WHEN hp IS NOT NULL THEN quantity * (hp - least(hp * 200 // 10000, 5000000) - lp) END::BIGINT
FROM flips
"""
