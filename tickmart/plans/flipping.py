"""What to flip: prices, margins and limits at a glance, what to buy for a given sum, and how far limits and trade allow it.

A flip buys an item at the low price and sells it at the high one, less the exchange's tax. Of
prices stored more than once, the first inserted counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import ntz, on_grid
from tickmart.plans.market import block_start, first_with_version
from tickmart.plans.marts import DEFAULT_TAX_BPS, DEFAULT_TAX_CAP, _vol, first_inserted, floor_div

WINDOWS_A_DAY = 288
SIDES = ["high", "low"]


def _after_tax(price: Column, tax_bps: int, tax_cap: int) -> Column:
    return price - F.least(floor_div(price * tax_bps, 10000), F.lit(tax_cap).cast("bigint"))


def _hours_later(ts: Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def _latest(price: str, when: Column | None = None) -> Column:
    """The last known price, among the rows for which ``when`` holds if given."""
    known = F.col(price).isNotNull()
    return F.max(F.when(known if when is None else known & when, F.struct("ts", price)))[price]


def active_items(dim: DataFrame) -> DataFrame:
    """Name and buy limit of each item's active version (the largest key if several)."""
    active = dim.where(F.col("is_active") & (F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID))
    last = active.groupBy("item_src_id").agg(F.max(F.struct("item_surr_id", "item_name", "ge_limit")).alias("v"))
    return last.select("item_src_id", "v.item_name", "v.ge_limit")


def _as_of(facts: DataFrame, as_of) -> Column:
    return facts.select(F.max("ts")).scalar() if as_of is None else ntz(as_of)


# ---------------------------------------------------------------- overview


def flip_board(facts: DataFrame, dim: DataFrame, as_of=None, tax_bps: int = DEFAULT_TAX_BPS, tax_cap: int = DEFAULT_TAX_CAP) -> DataFrame:
    """Each item traded on both sides in the 24 hours up to ``as_of`` (default: the last stored window).

    ``high_change`` compares the high price with the last one known a day before.
    """
    as_of = _as_of(facts, as_of)
    today = F.col("ts") > _hours_later(as_of, -24)
    items = first_inserted(facts.where(F.col("ts") <= as_of)).groupBy("item_src_id").agg(
        *[_latest(f"avg_{s}_price", today).alias(f"{s}_price") for s in SIDES],
        *[F.sum(F.when(today, _vol(f"{s}_price_volume"))).alias(f"{s}_volume") for s in SIDES],
        _latest("avg_high_price", ~today).alias("before"),
    ).where(F.col("high_price").isNotNull() & F.col("low_price").isNotNull())
    margin = _after_tax(F.col("high_price"), tax_bps, tax_cap) - F.col("low_price")
    return items.join(active_items(dim), "item_src_id", "left").select(
        "item_src_id", "item_name", "high_price", "low_price", margin.alias("margin"), "ge_limit", (margin * F.col("ge_limit")).alias("profit_at_limit"),
        "high_volume", "low_volume", (F.col("high_price") - F.col("before")).alias("high_change"),
    )


def flip_plan(facts: DataFrame, dim: DataFrame, money: int = 5_000_000, as_of=None,
              tax_bps: int = DEFAULT_TAX_BPS, tax_cap: int = DEFAULT_TAX_CAP) -> DataFrame:
    """What to buy for ``money``, by the prices and volumes of the last four hours.

    Items that earn most for each coin come first, each up to its buy limit and what was traded
    on either side. Buying ends with the first unit that the money left does not cover.
    """
    as_of = _as_of(facts, as_of)
    recent = facts.where((F.col("ts") > _hours_later(as_of, -4)) & (F.col("ts") <= as_of))
    items = first_inserted(recent).groupBy("item_src_id").agg(
        _latest("avg_low_price").alias("buy_price"), _latest("avg_high_price").alias("sell_price"),
        *[F.sum(_vol(f"{s}_price_volume")).alias(f"{s}_volume") for s in SIDES],
    ).join(active_items(dim).where(F.col("ge_limit").isNotNull()), "item_src_id")
    offers = items.withColumns({
        "margin": _after_tax(F.col("sell_price"), tax_bps, tax_cap) - F.col("buy_price"),
        "cap": F.least(F.col("ge_limit").cast("bigint"), "high_volume", "low_volume"),
    }).where("buy_price > 0 AND margin > 0 AND cap > 0")
    # decimals, as close ratios of large prices are equal in doubles
    ratio = F.col("margin").cast("decimal(24,10)") / F.col("buy_price").cast("decimal(10,0)")
    price = F.col("buy_price").cast("decimal(19,0)")
    before = Window.orderBy(ratio.desc(), "item_src_id").rowsBetween(Window.unboundedPreceding, -1)  # a row an item
    left = F.lit(money) - F.coalesce(F.sum(price * F.col("cap").cast("decimal(10,0)")).over(before), F.lit(0))
    bought = offers.withColumn("left", left).withColumn("quantity", F.least("cap", F.floor(F.col("left") / price).cast("bigint"))).where("quantity > 0")
    return bought.select(
        "item_src_id", "buy_price", "sell_price", "quantity",
        (F.col("quantity") * F.col("buy_price")).alias("cost"), (F.col("quantity") * F.col("margin")).alias("profit"),
    )


# ---------------------------------------------------------------- limits and liquidity


def buy_limit_coverage(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per item and four-hour block, traded volume against the buy limit of the version its last window links to."""
    limits = dim.where(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID).select("item_surr_id", "ge_limit").dropDuplicates(["item_surr_id"])
    blocks = first_with_version(facts).groupBy("item_src_id", block_start(F.col("ts")).alias("block_start")).agg(
        F.sum(_vol("high_price_volume") + _vol("low_price_volume")).alias("volume"), F.max_by("item_surr_id", "ts").alias("item_surr_id")
    )
    return blocks.join(limits, "item_surr_id", "left").select(
        "item_src_id", "block_start", "volume", "ge_limit",
        F.try_divide(F.col("volume").cast("double"), F.col("ge_limit").cast("double")).alias("coverage"),
        (F.col("volume") > F.col("ge_limit")).alias("limit_binds"),
    )


def item_liquidity_daily(facts: DataFrame) -> DataFrame:
    """Per item and day, the share of the day's five-minute windows that traded on both sides, and the item's rank by it."""
    both = F.col("avg_high_price").isNotNull() & F.col("avg_low_price").isNotNull()
    days = first_inserted(facts.where(on_grid(F.col("ts")))).groupBy("item_src_id", F.to_date("ts").alias("day")).agg(F.count_if(both).alias("n_two_sided"))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.col("n_two_sided").desc()))
    return days.select("item_src_id", "day", "n_two_sided", (F.col("n_two_sided") / WINDOWS_A_DAY).alias("share"), place.cast("bigint").alias("rank"))


def limit_change_impact(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Traded volume and mean price in the 24 hours before and after each change of a buy limit.

    Changes nearer than that to either end of the stored prices are left out. Prices meet
    changes by item and day, so neither a long history nor a busy item is compared as a whole.
    """
    versions = Window.partitionBy("item_src_id").orderBy("start_dt", "item_surr_id")
    changes = dim.withColumn("old_limit", F.lag("ge_limit").over(versions)).where(F.col("old_limit") != F.col("ge_limit")).select(
        "item_surr_id", "item_src_id", F.col("start_dt").alias("changed_at"), "old_limit", F.col("ge_limit").alias("new_limit")
    )
    first, last = (facts.select(f("ts")).scalar() for f in (F.min, F.max))
    changes = changes.where((F.col("changed_at") >= _hours_later(first, 24)) & (F.col("changed_at") <= _hours_later(last, -24)))
    days = F.sequence(F.to_date(_hours_later(F.col("changed_at"), -24)), F.to_date(_hours_later(F.col("changed_at"), 24)))
    near = changes.select("item_surr_id", "item_src_id", "changed_at", F.explode(days).alias("day"))
    rows = first_inserted(facts).withColumn("day", F.to_date("ts")).join(near, ["item_src_id", "day"]).where(
        (F.col("ts") >= _hours_later(F.col("changed_at"), -24)) & (F.col("ts") < _hours_later(F.col("changed_at"), 24))
    )
    sums = []
    for name, when in (("before", F.col("ts") < F.col("changed_at")), ("after", F.col("ts") >= F.col("changed_at"))):
        traded = {s: when & F.col(f"avg_{s}_price").isNotNull() & (F.col(f"{s}_price_volume") > 0) for s in SIDES}
        value = [F.when(traded[s], F.col(f"avg_{s}_price").cast("double") * F.col(f"{s}_price_volume")).otherwise(0.0) for s in SIDES]
        volume = [F.when(traded[s], F.col(f"{s}_price_volume").cast("double")).otherwise(0.0) for s in SIDES]
        sums += [
            F.sum(F.when(when, _vol("high_price_volume") + _vol("low_price_volume"))).alias(f"volume_{name}"),
            F.try_divide(F.sum(value[0] + value[1]), F.sum(volume[0] + volume[1])).alias(f"price_{name}"),
        ]
    return changes.join(rows.groupBy("item_surr_id").agg(*sums), "item_surr_id", "left").fillna(0, ["volume_before", "volume_after"]).select(
        *changes.columns, "volume_before", "volume_after", "price_before", "price_after"
    )


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the stored tables, for tests.

_FIRST = "first AS (SELECT DISTINCT ON (item_src_id, ts) * FROM price_facts ORDER BY item_src_id, ts, price_5m_id)"
_ACTIVE = """active AS (
  SELECT DISTINCT ON (item_src_id) item_src_id, item_name, ge_limit FROM item_versions
  WHERE is_active AND item_surr_id <> -1 ORDER BY item_src_id, item_surr_id DESC)"""

FLIP_BOARD_SQL = f"""
WITH {_FIRST}, {_ACTIVE},
split AS (SELECT *, ts > (SELECT max(ts) FROM price_facts) - INTERVAL 24 HOUR AS today FROM first),
items AS (
  SELECT item_src_id, arg_max(avg_high_price, ts) FILTER (today AND avg_high_price IS NOT NULL) AS h,
    arg_max(avg_low_price, ts) FILTER (today AND avg_low_price IS NOT NULL) AS l,
    sum(coalesce(high_price_volume, 0)) FILTER (today) AS hv, sum(coalesce(low_price_volume, 0)) FILTER (today) AS lv,
    arg_max(avg_high_price, ts) FILTER (NOT today AND avg_high_price IS NOT NULL) AS old
  FROM split GROUP BY 1)
SELECT item_src_id, item_name, h, l, h - l - least(h * 200 // 10000, 5000000) AS margin, ge_limit, margin * ge_limit, hv::BIGINT, lv::BIGINT, h - old
FROM items LEFT JOIN active USING (item_src_id) WHERE h IS NOT NULL AND l IS NOT NULL
"""

FLIP_PLAN_SQL = f"""
WITH RECURSIVE {_FIRST}, {_ACTIVE},
items AS (
  SELECT item_src_id, arg_max(avg_low_price, ts) FILTER (avg_low_price IS NOT NULL) AS buy,
    arg_max(avg_high_price, ts) FILTER (avg_high_price IS NOT NULL) AS sell,
    least(sum(coalesce(high_price_volume, 0)), sum(coalesce(low_price_volume, 0))) AS traded
  FROM first WHERE ts > (SELECT max(ts) FROM price_facts) - INTERVAL 4 HOUR GROUP BY 1),
offers AS (
  SELECT item_src_id, buy, sell, sell - least(sell * 200 // 10000, 5000000) - buy AS margin, least(traded, ge_limit)::BIGINT AS cap
  FROM items JOIN active USING (item_src_id) WHERE ge_limit IS NOT NULL),
queue AS (
  SELECT *, row_number() OVER (ORDER BY margin / buy DESC, item_src_id) AS n FROM offers WHERE buy > 0 AND margin > 0 AND cap > 0),
spend AS (
  SELECT 0::BIGINT AS n, 0::BIGINT AS quantity, 5000000::BIGINT AS money, true AS going UNION ALL
  SELECT q.n, least(q.cap, s.money // q.buy), s.money - least(q.cap, s.money // q.buy) * q.buy, s.money // q.buy >= q.cap
  FROM spend s JOIN queue q ON q.n = s.n + 1 WHERE s.going)
SELECT item_src_id, buy, sell, quantity, quantity * buy, quantity * margin FROM spend JOIN queue USING (n) WHERE quantity > 0
"""

BUY_LIMIT_COVERAGE_SQL = f"""
WITH {_FIRST},
blocks AS (
  SELECT item_src_id, time_bucket(INTERVAL 4 HOUR, ts, TIMESTAMP '2000-01-01') AS block, arg_max(item_surr_id, ts) AS item_surr_id,
    sum(coalesce(high_price_volume, 0)::BIGINT + coalesce(low_price_volume, 0))::BIGINT AS volume
  FROM first GROUP BY 1, 2)
SELECT b.item_src_id, block, volume, ge_limit, volume / nullif(ge_limit, 0), volume > ge_limit
FROM blocks b LEFT JOIN item_versions d ON d.item_surr_id = b.item_surr_id AND d.item_surr_id <> -1
"""

ITEM_LIQUIDITY_DAILY_SQL = f"""
WITH {_FIRST},
days AS (
  SELECT item_src_id, ts::DATE AS day, count(*) FILTER (avg_high_price IS NOT NULL AND avg_low_price IS NOT NULL) AS n
  FROM first WHERE epoch_us(ts) % 300000000 = 0 GROUP BY 1, 2)
SELECT item_src_id, day, n, n / 288, rank() OVER (PARTITION BY day ORDER BY n DESC) FROM days
"""

LIMIT_CHANGE_IMPACT_SQL = f"""
WITH {_FIRST},
sides AS (
  SELECT item_src_id, ts, avg_high_price AS p, high_price_volume AS v FROM first UNION ALL SELECT item_src_id, ts, avg_low_price, low_price_volume FROM first),
changes AS (
  SELECT *, lag(ge_limit) OVER (PARTITION BY item_src_id ORDER BY start_dt, item_surr_id) AS old FROM item_versions
  QUALIFY old <> ge_limit AND start_dt BETWEEN (SELECT min(ts) FROM first) + INTERVAL 24 HOUR AND (SELECT max(ts) FROM first) - INTERVAL 24 HOUR)
SELECT item_surr_id, c.item_src_id, start_dt, old, ge_limit,
  coalesce(sum(v) FILTER (ts < start_dt), 0)::BIGINT, coalesce(sum(v) FILTER (ts >= start_dt), 0)::BIGINT,
  sum(p::DOUBLE * v) FILTER (ts < start_dt AND v > 0) / sum(v) FILTER (ts < start_dt AND v > 0 AND p IS NOT NULL),
  sum(p::DOUBLE * v) FILTER (ts >= start_dt AND v > 0) / sum(v) FILTER (ts >= start_dt AND v > 0 AND p IS NOT NULL)
FROM changes c LEFT JOIN sides s ON s.item_src_id = c.item_src_id AND ts >= start_dt - INTERVAL 24 HOUR AND ts < start_dt + INTERVAL 24 HOUR
GROUP BY 1, 2, 3, 4, 5
"""
