"""Analytics over stored price facts: margins, volumes, trends, bars, rankings.

All marts read the loader's own lineage pair unless stated, and group by the
real item id (``item_src_id``), since facts on the unknown member keep it.
Windows that order an item's history are partitioned by item and day slice
(see :mod:`tickmart.operators.series`), so a heavily traded item spreads over
as many tasks as it has days instead of landing in one.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmart import schemas
from tickmart.functions.columns import ntz, ntz_seconds
from tickmart.operators.dimension import dim_current
from tickmart.operators import series as S
from tickmart.operators.facts import price_rows
from tickmart.session import spread

DEFAULT_TAX_BPS = 200
DEFAULT_TAX_CAP = 5_000_000
NO_ITEM = -(2**63)


def floor_div(a: Column, b: int) -> Column:
    """Exact integer floor division (decimal arithmetic, no float rounding)."""
    return F.floor(a.cast("decimal(38,0)") / F.lit(b).cast("decimal(38,0)")).cast("bigint")


def margin_expr(high: Column, low: Column, tax_bps: int, tax_cap: int) -> tuple[Column, Column, Column]:
    """``(spread, tax, margin)``; all NULL when either price is NULL."""
    spread = high - low
    tax = F.least(floor_div(high * F.lit(tax_bps), 10000), F.lit(tax_cap).cast("bigint"))
    both = high.isNotNull() & low.isNotNull()
    return (
        F.when(both, spread),
        F.when(both, tax),
        F.when(both, spread - tax),
    )


def first_inserted(facts: DataFrame) -> DataFrame:
    """Prices and volumes per ``(item_src_id, ts)``, from the row with the smallest ``price_5m_id``."""
    first = facts.groupBy("item_src_id", "ts").agg(F.min(F.struct("price_5m_id", *schemas.MEASURES)).alias("_w"))
    return first.select("item_src_id", "ts", *[F.col(f"_w.{c}").alias(c) for c in schemas.MEASURES])


def _vol(c: str) -> Column:
    return F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))


def _vwap(price: str, volume: str) -> Column:
    ok = F.col(price).isNotNull() & (F.col(volume) > 0)
    num = F.sum(F.when(ok, F.col(price).cast("double") * F.col(volume).cast("double")))
    den = F.sum(F.when(ok, F.col(volume).cast("double")))
    return num / den


# ---------------------------------------------------------------- margins


def mart_margin_after_tax(
    facts: DataFrame, dim: DataFrame, tax_bps: int = DEFAULT_TAX_BPS, tax_cap: int = DEFAULT_TAX_CAP
) -> DataFrame:
    """Per stored price: spread, exchange tax, margin and profit at the buy limit."""
    lim = dim.select("item_surr_id", "ge_limit").dropDuplicates(["item_surr_id"])
    j = facts.join(lim, "item_surr_id", "left")
    spread, tax, margin = margin_expr(F.col("avg_high_price"), F.col("avg_low_price"), tax_bps, tax_cap)
    profit = F.when(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID, margin * F.col("ge_limit"))
    return j.select(
        "price_5m_id", "item_src_id", "ts",
        spread.alias("spread"), tax.alias("tax"), margin.alias("margin"),
        profit.cast("bigint").alias("profit_at_limit"),
    )


def active_limit(dim: DataFrame) -> DataFrame:
    """Per item, the buy limit of its active version (largest key if several)."""
    return dim_current(dim).groupBy("item_src_id").agg(
        F.max_by("ge_limit", "item_surr_id").alias("ge_limit")
    )


def top_margin_items(facts: DataFrame, dim: DataFrame, k: int = 20,
                     tax_bps: int = DEFAULT_TAX_BPS, tax_cap: int = DEFAULT_TAX_CAP) -> DataFrame:
    """The ``k`` items with the largest profit at their limit, on their latest two-sided price."""
    rows = price_rows(facts).where(F.col("avg_high_price").isNotNull() & F.col("avg_low_price").isNotNull())
    latest = rows.groupBy("item_src_id").agg(
        F.max(F.struct("ts", "avg_high_price", "avg_low_price")).alias("_l")
    ).select("item_src_id", F.col("_l.ts").alias("ts"),
             F.col("_l.avg_high_price").alias("h"), F.col("_l.avg_low_price").alias("l"))
    _, _, margin = margin_expr(F.col("h"), F.col("l"), tax_bps, tax_cap)
    j = latest.join(active_limit(dim), "item_src_id").where(F.col("ge_limit").isNotNull())
    scored = j.select("item_src_id", "ts", margin.alias("margin"), "ge_limit",
                      (margin * F.col("ge_limit")).alias("profit"))
    top = scored.orderBy(F.col("profit").desc(), F.col("item_src_id").asc()).limit(k)
    w = Window.orderBy(F.col("profit").desc(), F.col("item_src_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "item_src_id", "ts", "margin", "ge_limit", "profit")


# ---------------------------------------------------------------- volumes


def mart_volume_filter(facts: DataFrame, start="2026-03-06 00:00:00", end="2026-03-09 00:00:00",
                       min_volume: int = 1000) -> DataFrame:
    """Items whose summed volume in ``[start, end)`` reaches ``min_volume`` on both sides."""
    rows = price_rows(facts).where((F.col("ts") >= ntz(start)) & (F.col("ts") < ntz(end)))
    agg = rows.groupBy("item_src_id").agg(
        F.sum(_vol("high_price_volume")).alias("high_volume"),
        F.sum(_vol("low_price_volume")).alias("low_volume"),
    )
    return agg.where((F.col("high_volume") >= min_volume) & (F.col("low_volume") >= min_volume))


def volume_top_items(facts: DataFrame, k: int = 25) -> DataFrame:
    """Per day, the ``k`` items with the largest two-sided volume."""
    vol = price_rows(facts).groupBy(F.to_date("ts").alias("day"), "item_src_id").agg(
        F.sum(_vol("high_price_volume") + _vol("low_price_volume")).alias("volume")
    )
    w = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("item_src_id").asc())
    return vol.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "item_src_id", "volume"
    )


def member_split_summary(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per day, activity split by the linked version's membership flag."""
    mem = dim.select("item_surr_id", "is_member").dropDuplicates(["item_surr_id"])
    j = price_rows(facts).join(mem, "item_surr_id", "left").withColumn(
        "is_member",
        F.when(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID, F.col("is_member")),
    )
    return j.groupBy(F.to_date("ts").alias("day"), "is_member").agg(
        F.count_distinct("item_src_id").alias("n_items"),
        F.sum(_vol("high_price_volume")).alias("high_volume"),
        F.sum(_vol("low_price_volume")).alias("low_volume"),
    )


def daily_item_summary(facts: DataFrame) -> DataFrame:
    """Per item and day: windows, volumes and volume-weighted price of each side."""
    return price_rows(facts).groupBy("item_src_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_windows"),
        F.sum(_vol("high_price_volume")).alias("high_volume"),
        F.sum(_vol("low_price_volume")).alias("low_volume"),
        _vwap("avg_high_price", "high_price_volume").alias("vwap_high"),
        _vwap("avg_low_price", "low_price_volume").alias("vwap_low"),
    )


def hourly_price_bars(facts: DataFrame) -> DataFrame:
    """Hourly open, close, low and high instant-buy price, with the hour's volumes."""
    h = F.col("avg_high_price")
    priced = F.when(h.isNotNull(), F.struct("ts", "avg_high_price"))
    return price_rows(facts).groupBy("item_src_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min(priced)["avg_high_price"].alias("open_high"),
        F.max(priced)["avg_high_price"].alias("close_high"),
        F.min(h).alias("min_high"),
        F.max(h).alias("max_high"),
        F.sum(_vol("high_price_volume")).alias("high_volume"),
        F.sum(_vol("low_price_volume")).alias("low_volume"),
        F.count("*").alias("n_windows"),
    )


def latest_price(facts: DataFrame) -> DataFrame:
    """Latest known instant-buy and instant-sell price of every item, with its window."""
    hi = F.max(F.when(F.col("avg_high_price").isNotNull(), F.struct("ts", "avg_high_price")))
    lo = F.max(F.when(F.col("avg_low_price").isNotNull(), F.struct("ts", "avg_low_price")))
    agg = price_rows(facts).groupBy("item_src_id").agg(hi.alias("_h"), lo.alias("_l"))
    return agg.select(
        "item_src_id",
        F.col("_h.ts").alias("high_ts"), F.col("_h.avg_high_price").alias("avg_high_price"),
        F.col("_l.ts").alias("low_ts"), F.col("_l.avg_low_price").alias("avg_low_price"),
    )


# ---------------------------------------------------------------- trends


def mart_price_trend(facts: DataFrame, lookback: int = 3600, slice_seconds: int = S.DAY_SECONDS) -> DataFrame:
    """Change since the previous stored window and trailing VWAP of each side.

    The VWAP frame is ``(ts - lookback, ts]`` on event time, so missing windows
    shrink it instead of stretching it. Windows run per item and day slice with
    the previous slice's last ``lookback`` seconds as context; the previous
    stored row of a slice's first row comes from the slices before it.
    """
    rows = price_rows(facts).select(
        "item_src_id", "ts", "avg_high_price", "avg_low_price", "high_price_volume", "low_price_volume"
    )
    tagged = S.with_halo(rows, "ts", slice_seconds, lookback).withColumn("_sec", ntz_seconds(F.col("ts")))
    w = S.slice_window(["item_src_id"], "ts")
    frame = S.slice_window(["item_src_id"], "_sec").rangeBetween(-(lookback - 1), 0)

    def vwap(price: str, volume: str) -> Column:
        ok = F.col(price).isNotNull() & (F.col(volume) > 0)
        num = F.sum(F.when(ok, F.col(price).cast("double") * F.col(volume).cast("double"))).over(frame)
        den = F.sum(F.when(ok, F.col(volume).cast("double"))).over(frame)
        return num / den

    computed = tagged.select(
        "item_src_id", "ts", S.SLICE, S.CONTEXT, "avg_high_price", "avg_low_price",
        F.lag("ts").over(w).alias("_prev_ts"),
        F.lag("avg_high_price").over(w).alias("_prev_high"),
        F.lag("avg_low_price").over(w).alias("_prev_low"),
        vwap("avg_high_price", "high_price_volume").alias("high_vwap"),
        vwap("avg_low_price", "low_price_volume").alias("low_vwap"),
    ).where(~F.col(S.CONTEXT))
    last = S.with_slice(rows, "ts", slice_seconds).groupBy("item_src_id", S.SLICE).agg(
        F.max_by(F.struct("avg_high_price", "avg_low_price"), F.col("ts")).alias("_last")
    )
    carried = S.carry_forward(last, ["item_src_id"], ["_last"])
    j = computed.join(carried, ["item_src_id", S.SLICE], "left")
    first = F.col("_prev_ts").isNull()
    prev_high = F.when(first, F.col("carried__last")["avg_high_price"]).otherwise(F.col("_prev_high"))
    prev_low = F.when(first, F.col("carried__last")["avg_low_price"]).otherwise(F.col("_prev_low"))
    return j.select(
        "item_src_id", "ts",
        (F.col("avg_high_price") - prev_high).alias("high_change"),
        (F.col("avg_low_price") - prev_low).alias("low_change"),
        "high_vwap", "low_vwap",
    )


def _mid() -> Column:
    return (F.col("avg_high_price").cast("double") + F.col("avg_low_price").cast("double")) / 2.0


def price_volatility(facts: DataFrame) -> DataFrame:
    """Per item and day: sample std-dev of log returns between consecutive windows."""
    rows = price_rows(facts).where(
        F.col("avg_high_price").isNotNull() & F.col("avg_low_price").isNotNull()
    ).select("item_src_id", "ts", F.to_date("ts").alias("day"), _mid().alias("mid"))
    w = Window.partitionBy("item_src_id", "day").orderBy("ts")
    ret = F.ln(F.try_divide("mid", F.lag("mid").over(w)))
    r = rows.withColumn("_r", ret)
    return r.groupBy("item_src_id", "day").agg(
        F.count("_r").alias("n_returns"),
        F.when(F.count("_r") >= 2, F.stddev_samp("_r")).alias("volatility"),
    )


def _median_before(w: Window, n: int) -> Column:
    """The median of the ``n`` previous instant-buy prices in ``w``; NULL where there are fewer."""
    before = F.sort_array(F.collect_list("avg_high_price").over(w.rowsBetween(-n, -1)))
    middle = (F.get(before, F.lit((n - 1) // 2)).cast("double") + F.get(before, F.lit(n // 2)).cast("double")) / 2.0
    return F.when(F.size(before) == n, middle)


def price_spike_alerts(facts: DataFrame, n: int = 12, factor: float = 3.0,
                       slice_seconds: int = S.DAY_SECONDS) -> DataFrame:
    """Instant-buy prices above ``factor`` times, or below 1/``factor`` of, the median
    of the item's ``n`` previous prices.

    Most rows find their previous prices within their own day slice. Only the first ``n`` rows of a
    slice need earlier ones: they are judged in a second pass over the first and last ``n`` rows of
    each slice, which are few however heavily an item is traded.
    """
    rows = S.with_slice(
        price_rows(facts).where(F.col("avg_high_price").isNotNull())
        .select("price_5m_id", "item_src_id", "ts", "avg_high_price"),
        "ts", slice_seconds,
    )
    size = facts.count()
    price, median = F.col("avg_high_price").cast("double"), F.col("trailing_median")
    spike = (price > factor * median) | (price < median / factor)

    w = S.slice_window(["item_src_id"], "ts")
    within = spread(rows, "item_src_id", S.SLICE, rows=size).select(
        "price_5m_id", "item_src_id", "ts", "avg_high_price", S.SLICE,
        _median_before(w, n).alias("trailing_median"), F.lead("ts", n).over(w).isNull().alias("_last"),
    )
    edge = median.isNull() | F.col("_last")
    # spikes between the edges keep their slice, so that they stay spread over tasks; so do prices without an item, which have no earlier days
    kept = within.where(edge | spike).withColumn(S.SLICE, F.when(~edge | F.col("item_src_id").isNull(), F.col(S.SLICE)))
    across = _median_before(S.slice_window(["item_src_id"], "ts"), n)
    return spread(kept, "item_src_id", S.SLICE, rows=size).withColumn("trailing_median", F.coalesce(median, across)).where(spike).select(
        "price_5m_id", "item_src_id", "ts", "avg_high_price", "trailing_median"
    )


def price_forward_fill(facts: DataFrame, step_seconds: int = 300, slice_seconds: int = S.DAY_SECONDS) -> DataFrame:
    """A gap-free series per item, carrying each side's last known price forward.

    Each stored row answers for the grid times from its own time until the item's next stored row.
    They are generated last, so only stored rows are moved and sorted. A window per item and day slice
    finds the next row and the last non-NULL price of each side; prices from earlier slices fill what is
    still NULL. Stored rows sharing a window are ordered so the first inserted one (smallest
    ``price_5m_id``) counts as the latest, as in first-write-wins.
    """
    rows = S.with_slice(
        # joins drop NULL keys, so prices without an item go by an id that no item has
        price_rows(facts).select(F.coalesce("item_src_id", F.lit(NO_ITEM)).alias("item_src_id"), "ts", "avg_high_price", "avg_low_price", "price_5m_id"),
        "ts", slice_seconds,
    )
    keys, known = ["item_src_id", S.SLICE], F.col("item_src_id") != NO_ITEM
    w = S.slice_window(["item_src_id"], "ts", F.col("price_5m_id").desc())
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    within = spread(rows, *keys, rows=facts.count()).select(
        *keys, F.col("ts").alias("_at"), F.lead("ts").over(w).alias("_next"), F.lead(F.lit(True)).over(w).isNull().alias("_last"),
        F.first("ts").over(run).alias("_first"),
        F.last("avg_high_price", ignorenulls=True).over(run).alias("_h"),
        F.last("avg_low_price", ignorenulls=True).over(run).alias("_l"),
    )
    # the last row of a slice holds what the slice passes on
    slices = Window.partitionBy("item_src_id").orderBy(S.SLICE)
    summary = within.where("_last").select(
        *keys, F.min("_first").over(slices).alias("_start"), F.lead("_first").over(slices).alias("_later"),
        *[F.when(known, F.col(c)).alias(c) for c in ("_h", "_l")],
    )
    carried = S.carry_forward(summary, ["item_src_id"], ["_h", "_l"], keep=["_start", "_later"])
    until = F.coalesce("_next", "_later", F.timestamp_add("MICROSECOND", F.lit(1), F.col("_at")))
    to_grid = F.pmod(-F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_at")), F.lit(step_seconds * 1_000_000))
    first = F.timestamp_add("MICROSECOND", to_grid, F.col("_at"))
    step = F.make_dt_interval(secs=F.lit(step_seconds))
    times = F.when(first < until, F.sequence(first, F.timestamp_add("MICROSECOND", F.lit(-1), until), step))
    # prices without an item are not carried into other slices
    holds = known | (S.slice_of(F.col("ts"), slice_seconds) == F.col(S.SLICE))
    # a left join puts no filter on the rows, so Spark moves them once for both uses
    return within.join(carried, keys, "left").select("*", F.explode(times).alias("ts")).select(
        F.nullif("item_src_id", F.lit(NO_ITEM)).alias("item_src_id"), "ts",
        F.when(holds, F.coalesce(within["_h"], F.col("carried__h"))).alias("avg_high_price"),
        F.when(holds, F.coalesce(within["_l"], F.col("carried__l"))).alias("avg_low_price"),
        (F.col("ts") != F.col("_at")).alias("is_filled"),
    )


def price_change_ranking(facts: DataFrame, at="2026-03-09 00:00:00", k: int = 10) -> DataFrame:
    """Top ``k`` risers and fallers in instant-buy price over the 24 hours before ``at``."""
    t = ntz(at)
    then = F.timestamp_add("HOUR", F.lit(-24), t)
    rows = price_rows(facts).where(F.col("avg_high_price").isNotNull() & (F.col("ts") <= t))
    agg = rows.groupBy("item_src_id").agg(
        F.max(F.struct("ts", "avg_high_price"))["avg_high_price"].alias("price_now"),
        F.max(F.when(F.col("ts") <= then, F.struct("ts", "avg_high_price")))["avg_high_price"].alias("price_then"),
    ).where(F.col("price_now").isNotNull() & F.col("price_then").isNotNull())
    scored = agg.withColumn(
        "pct_change",
        F.try_divide(
            (F.col("price_now") - F.col("price_then")).cast("double") * 100.0,
            F.col("price_then").cast("double"),
        ),
    ).where(F.col("pct_change").isNotNull())

    def side(direction: str, order: Column) -> DataFrame:
        top = scored.orderBy(order, F.col("item_src_id").asc()).limit(k)
        w = Window.orderBy(order, F.col("item_src_id").asc())
        return top.select(F.lit(direction).alias("direction"), F.row_number().over(w).cast("int").alias("rank"),
                          "item_src_id", "price_then", "price_now", "pct_change")

    return side("up", F.col("pct_change").desc()).unionByName(side("down", F.col("pct_change").asc()))


def trading_sessions(facts: DataFrame, gap_seconds: int = 900, window_seconds: int = 300,
                     slice_seconds: int = S.DAY_SECONDS) -> DataFrame:
    """Sessions of each item: runs of windows at most ``gap_seconds`` apart.

    Each row's gap to the previous window is found within its day slice, or
    from the last window of earlier slices; a session is named by its first
    window, so a row before its slice's first session start belongs to the
    latest start of earlier slices. The final aggregation combines map-side,
    so a session spanning many days of a hot item is not one task's work.
    """
    rows = S.with_slice(
        first_inserted(facts).select("item_src_id", "ts", "high_price_volume", "low_price_volume"),
        "ts", slice_seconds,
    )
    keys = ["item_src_id", S.SLICE]
    w = S.slice_window(["item_src_id"], "ts")
    last_ts = S.carry_forward(rows.groupBy(*keys).agg(F.max("ts").alias("_t")), ["item_src_id"], ["_t"])
    prev = F.coalesce(F.lag("ts").over(w), F.col("carried__t"))
    gap = F.timestamp_diff("SECOND", prev, F.col("ts"))
    starts = rows.join(last_ts, keys, "left").withColumn(
        "_start", F.when(gap.isNull() | (gap > gap_seconds), F.col("ts"))
    ).withColumn("_sess", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last_start = S.carry_forward(starts.groupBy(*keys).agg(F.max("_start").alias("_s")), ["item_src_id"], ["_s"])
    sess = starts.join(last_start, keys, "left").withColumn("_sess", F.coalesce("_sess", "carried__s"))
    return sess.groupBy("item_src_id", F.col("_sess").alias("session_start")).agg(
        F.timestamp_add("SECOND", F.lit(window_seconds), F.max("ts")).alias("session_end"),
        F.count("*").alias("windows"),
        F.sum(_vol("high_price_volume")).alias("high_volume"),
        F.sum(_vol("low_price_volume")).alias("low_volume"),
    )


# ---------------------------------------------------------------- names


@F.pandas_udf(T.StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Full Unicode case folding (Spark's ``lower`` is not full folding)."""
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)


@F.pandas_udf(T.StringType())
def normalize_name(s: pd.Series) -> pd.Series:
    """NFKC, full case folding, trimmed, inner white space runs collapsed to one space."""
    def norm(v):
        if not isinstance(v, str):
            return None
        return " ".join(unicodedata.normalize("NFKC", v).casefold().split())
    return s.map(norm)


def item_name_lookup(dim: DataFrame, q: str = "potion") -> DataFrame:
    """Active items whose name contains ``q``, ignoring case (full case folding)."""
    needle = q.casefold()
    return dim_current(dim).where(F.col("item_name").isNotNull()).where(
        F.contains(casefold(F.col("item_name")), F.lit(needle))
    ).select("item_surr_id", "item_src_id", "item_name")


def item_name_collisions(dim: DataFrame) -> DataFrame:
    """Current names shared by different items once case, Unicode form and spacing are ignored."""
    rows = dim_current(dim).where(
        (F.col("item_src_id") != schemas.UNKNOWN_SURR_ID) & F.col("item_name").isNotNull()
    ).select("item_src_id", normalize_name(F.col("item_name")).alias("norm_name"))
    return rows.groupBy("norm_name").agg(
        F.count_distinct("item_src_id").alias("n_items"),
        F.array_sort(F.collect_set("item_src_id")).alias("item_src_ids"),
    ).where(F.col("n_items") >= 2)


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the stored tables, for tests.

_PRICES = "(SELECT * FROM price_facts WHERE source_system = 'stg_market' AND source_entity = 'stg_5m_prices')"

MART_MARGIN_AFTER_TAX_SQL = """
SELECT f.price_5m_id, f.item_src_id, f.ts,
  CASE WHEN both_ THEN avg_high_price - avg_low_price END AS spread,
  CASE WHEN both_ THEN least(floor(avg_high_price * 200 / 10000), 5000000) END::BIGINT AS tax,
  CASE WHEN both_ THEN avg_high_price - avg_low_price - least(floor(avg_high_price * 200 / 10000), 5000000) END::BIGINT
    AS margin,
  CASE WHEN both_ AND f.item_surr_id <> -1 THEN
    (avg_high_price - avg_low_price - least(floor(avg_high_price * 200 / 10000), 5000000)) * d.ge_limit END::BIGINT
    AS profit_at_limit
FROM (SELECT *, avg_high_price IS NOT NULL AND avg_low_price IS NOT NULL AS both_ FROM price_facts) f
LEFT JOIN item_versions d ON d.item_surr_id = f.item_surr_id
"""

MART_VOLUME_FILTER_SQL = f"""
SELECT item_src_id, CAST(sum(coalesce(high_price_volume, 0)) AS BIGINT) AS high_volume,
       CAST(sum(coalesce(low_price_volume, 0)) AS BIGINT) AS low_volume
FROM {_PRICES} f
WHERE ts >= TIMESTAMP '2026-03-06 00:00:00' AND ts < TIMESTAMP '2026-03-09 00:00:00'
GROUP BY 1 HAVING sum(coalesce(high_price_volume, 0)) >= 1000 AND sum(coalesce(low_price_volume, 0)) >= 1000
"""

LATEST_PRICE_SQL = f"""
SELECT item_src_id,
  max(ts) FILTER (WHERE avg_high_price IS NOT NULL) AS high_ts,
  arg_max(avg_high_price, ts) FILTER (WHERE avg_high_price IS NOT NULL) AS avg_high_price,
  max(ts) FILTER (WHERE avg_low_price IS NOT NULL) AS low_ts,
  arg_max(avg_low_price, ts) FILTER (WHERE avg_low_price IS NOT NULL) AS avg_low_price
FROM {_PRICES} f GROUP BY 1
"""

HOURLY_PRICE_BARS_SQL = f"""
SELECT item_src_id, date_trunc('hour', ts) AS hour,
  arg_min(avg_high_price, ts) FILTER (WHERE avg_high_price IS NOT NULL) AS open_high,
  arg_max(avg_high_price, ts) FILTER (WHERE avg_high_price IS NOT NULL) AS close_high,
  min(avg_high_price) AS min_high, max(avg_high_price) AS max_high,
  CAST(sum(coalesce(high_price_volume, 0)) AS BIGINT) AS high_volume,
  CAST(sum(coalesce(low_price_volume, 0)) AS BIGINT) AS low_volume,
  count(*) AS n_windows
FROM {_PRICES} f GROUP BY 1, 2
"""

DAILY_ITEM_SUMMARY_SQL = f"""
SELECT item_src_id, CAST(ts AS DATE) AS day, count(*) AS n_windows,
  CAST(sum(coalesce(high_price_volume, 0)) AS BIGINT) AS high_volume,
  CAST(sum(coalesce(low_price_volume, 0)) AS BIGINT) AS low_volume,
  sum(CAST(avg_high_price AS DOUBLE) * high_price_volume) FILTER (WHERE avg_high_price IS NOT NULL AND high_price_volume > 0)
    / sum(CAST(high_price_volume AS DOUBLE)) FILTER (WHERE avg_high_price IS NOT NULL AND high_price_volume > 0)
    AS vwap_high,
  sum(CAST(avg_low_price AS DOUBLE) * low_price_volume) FILTER (WHERE avg_low_price IS NOT NULL AND low_price_volume > 0)
    / sum(CAST(low_price_volume AS DOUBLE)) FILTER (WHERE avg_low_price IS NOT NULL AND low_price_volume > 0)
    AS vwap_low
FROM {_PRICES} f GROUP BY 1, 2
"""

TOP_MARGIN_ITEMS_SQL = f"""
WITH latest AS (
  SELECT item_src_id, arg_max(ts, ts) AS ts, arg_max(avg_high_price, ts) AS h, arg_max(avg_low_price, ts) AS l
  FROM {_PRICES} f WHERE avg_high_price IS NOT NULL AND avg_low_price IS NOT NULL GROUP BY 1),
lim AS (SELECT item_src_id, arg_max(ge_limit, item_surr_id) AS ge_limit FROM item_versions WHERE is_active GROUP BY 1),
s AS (
  SELECT latest.item_src_id, ts, CAST(h - l - least(floor(h * 200 / 10000), 5000000) AS BIGINT) AS margin, ge_limit
  FROM latest JOIN lim USING (item_src_id) WHERE ge_limit IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY margin * ge_limit DESC, item_src_id) AS INTEGER) AS rank,
       item_src_id, ts, margin, ge_limit, CAST(margin * ge_limit AS BIGINT) AS profit
FROM s ORDER BY rank LIMIT 20
"""

MEMBER_SPLIT_SUMMARY_SQL = f"""
SELECT CAST(f.ts AS DATE) AS day, CASE WHEN f.item_surr_id <> -1 THEN d.is_member END AS is_member,
  count(DISTINCT f.item_src_id) AS n_items,
  CAST(sum(coalesce(f.high_price_volume, 0)) AS BIGINT) AS high_volume,
  CAST(sum(coalesce(f.low_price_volume, 0)) AS BIGINT) AS low_volume
FROM {_PRICES} f LEFT JOIN item_versions d ON d.item_surr_id = f.item_surr_id
GROUP BY 1, 2
"""

PRICE_VOLATILITY_SQL = f"""
WITH m AS (
  SELECT item_src_id, ts, CAST(ts AS DATE) AS day, (avg_high_price + avg_low_price) / 2.0 AS mid
  FROM {_PRICES} f WHERE avg_high_price IS NOT NULL AND avg_low_price IS NOT NULL),
r AS (SELECT *, ln(mid / lag(mid) OVER (PARTITION BY item_src_id, day ORDER BY ts)) AS ret FROM m)
SELECT item_src_id, day, count(ret) AS n_returns,
  CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility
FROM r GROUP BY 1, 2
"""

VOLUME_TOP_ITEMS_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, item_src_id, volume FROM (
  SELECT day, item_src_id, volume, row_number() OVER (PARTITION BY day ORDER BY volume DESC, item_src_id) AS rank
  FROM (SELECT CAST(ts AS DATE) AS day, item_src_id,
               CAST(sum(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)) AS BIGINT) AS volume
        FROM {_PRICES} f GROUP BY 1, 2)
) WHERE rank <= 25
"""

PRICE_CHANGE_RANKING_SQL = f"""
WITH p AS (SELECT * FROM {_PRICES} f WHERE avg_high_price IS NOT NULL),
a AS (
  SELECT item_src_id,
    arg_max(avg_high_price, ts) FILTER (WHERE ts <= TIMESTAMP '2026-03-09 00:00:00') AS price_now,
    arg_max(avg_high_price, ts) FILTER (WHERE ts <= TIMESTAMP '2026-03-08 00:00:00') AS price_then
  FROM p GROUP BY 1),
s AS (SELECT *, 100.0 * (price_now - price_then) / price_then AS pct_change FROM a
      WHERE price_now IS NOT NULL AND price_then IS NOT NULL AND price_then <> 0)
SELECT * FROM (
  SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY pct_change DESC, item_src_id) AS INTEGER) AS rank,
         item_src_id, price_then, price_now, pct_change FROM s)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'down' AS direction, CAST(row_number() OVER (ORDER BY pct_change, item_src_id) AS INTEGER) AS rank,
         item_src_id, price_then, price_now, pct_change FROM s)
WHERE rank <= 10
"""

TRADING_SESSIONS_SQL = """
WITH f AS (
  SELECT item_src_id, ts, high_price_volume AS hv, low_price_volume AS lv FROM (
    SELECT *, row_number() OVER (PARTITION BY item_src_id, ts ORDER BY price_5m_id) AS rn FROM price_facts)
  WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) > 900 THEN 1 ELSE 0 END
       AS brk FROM f WINDOW w AS (PARTITION BY item_src_id ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY item_src_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT item_src_id, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS windows,
  CAST(sum(coalesce(hv, 0)) AS BIGINT) AS high_volume, CAST(sum(coalesce(lv, 0)) AS BIGINT) AS low_volume
FROM s GROUP BY item_src_id, sid
"""

MART_PRICE_TREND_SQL = f"""
WITH f AS (SELECT *, epoch(ts) AS sec FROM {_PRICES} x)
SELECT item_src_id, ts,
  avg_high_price - lag(avg_high_price) OVER (PARTITION BY item_src_id ORDER BY ts) AS high_change,
  avg_low_price - lag(avg_low_price) OVER (PARTITION BY item_src_id ORDER BY ts) AS low_change,
  sum(CASE WHEN avg_high_price IS NOT NULL AND high_price_volume > 0
           THEN CAST(avg_high_price AS DOUBLE) * high_price_volume END) OVER w
    / sum(CASE WHEN avg_high_price IS NOT NULL AND high_price_volume > 0 THEN CAST(high_price_volume AS DOUBLE) END) OVER w
    AS high_vwap,
  sum(CASE WHEN avg_low_price IS NOT NULL AND low_price_volume > 0
           THEN CAST(avg_low_price AS DOUBLE) * low_price_volume END) OVER w
    / sum(CASE WHEN avg_low_price IS NOT NULL AND low_price_volume > 0 THEN CAST(low_price_volume AS DOUBLE) END) OVER w
    AS low_vwap
FROM f
WINDOW w AS (PARTITION BY item_src_id ORDER BY sec RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
"""

PRICE_SPIKE_ALERTS_SQL = f"""
WITH p AS (SELECT * FROM {_PRICES} f WHERE avg_high_price IS NOT NULL),
w AS (SELECT *, list_sort(list(avg_high_price) OVER (PARTITION BY item_src_id ORDER BY ts
                ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)) AS prev FROM p)
SELECT price_5m_id, item_src_id, ts, avg_high_price, (prev[6] + prev[7]) / 2.0 AS trailing_median
FROM w WHERE len(prev) = 12
  AND (avg_high_price > 3 * (prev[6] + prev[7]) / 2.0 OR avg_high_price < (prev[6] + prev[7]) / 2.0 / 3)
"""

FACT_RETENTION_SQL = """
SELECT * FROM price_facts WHERE CAST(ts AS DATE) >= DATE '2026-03-07'
"""

FACT_COMPACTION_SQL = """
SELECT * FROM price_facts
"""
