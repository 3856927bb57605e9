"""Health of the landed price feed: coverage, lateness, stalls, corrections.

These read the landing log (every fetch, replays included) and reconcile it with
the fact table. All are single aggregations with map-side combine, so a window
served thousands of times during a stall collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import on_grid
from tickmart.operators.facts import fact_filter_keys, stored_pairs
from tickmart.session import spread

WINDOWS_PER_DAY = 288


def landing_corrections(landing: DataFrame) -> DataFrame:
    """Item windows delivered more than once with different numbers."""
    return (
        fact_filter_keys(landing)
        .groupBy("item_id", "ts")
        .agg(
            F.count_distinct(F.struct(*schemas.MEASURES)).alias("n_versions"),
            F.count("*").alias("n_copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where("n_versions > 1")
        .select("item_id", "ts", "n_versions", "n_copies", "first_loaded_at", "last_loaded_at")
    )


def feed_stall_windows(landing: DataFrame, min_fetches: int = 3) -> DataFrame:
    """Windows served by ``min_fetches`` or more distinct fetches."""
    return (
        landing.where(F.col("ts").isNotNull())
        .groupBy("ts")
        .agg(
            F.count_distinct("loaded_at").alias("n_fetches"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("*").alias("n_rows"),
        )
        .where(F.col("n_fetches") >= min_fetches)
    )


def window_coverage(landing: DataFrame) -> DataFrame:
    """Per calendar day (gaps included), how many of its 288 windows landed and how many are missing."""
    rows = landing.where(F.col("ts").isNotNull())
    per_day = rows.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct(F.when(on_grid(F.col("ts")), F.col("ts"))).alias("n_windows"))
    days = rows.agg(F.min(F.to_date("ts")).alias("_lo"), F.max(F.to_date("ts")).alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("day")
    )
    return days.join(per_day, "day", "left").select(
        "day",
        F.coalesce("n_windows", F.lit(0).cast("bigint")).alias("n_windows"),
        (F.lit(WINDOWS_PER_DAY) - F.coalesce("n_windows", F.lit(0))).cast("bigint").alias("n_missing"),
    )


def late_arrivals(landing: DataFrame, late_after_seconds: int = 900) -> DataFrame:
    """Per day of the window: rows landed, rows landed late, and the worst lag."""
    rows = landing.where(F.col("ts").isNotNull()).withColumn(
        "_lag", F.timestamp_diff("SECOND", F.col("ts"), F.col("loaded_at"))
    )
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_lag") > late_after_seconds).alias("n_late"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def fact_reconcile_landing(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Per day: landed pairs, landed pairs also stored, stored pairs never landed."""
    rows = max(landing.count(), facts.count())
    landed, stored = (
        spread(pairs, "item_id", "ts", rows=rows).distinct().withColumn(mark, F.lit(True))
        for pairs, mark in ((fact_filter_keys(landing).select("item_id", "ts"), "_l"), (stored_pairs(facts), "_s"))
    )
    both = landed.join(stored, ["item_id", "ts"], "full")
    return both.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("_l").isNotNull()).alias("n_landed"),
        F.count_if(F.col("_l").isNotNull() & F.col("_s").isNotNull()).alias("n_stored"),
        F.count_if(F.col("_l").isNull()).alias("n_facts_only"),
    )


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the stored tables, for tests.

LANDING_CORRECTIONS_SQL = """
SELECT item_id, ts,
  count(DISTINCT (avg_high_price, avg_low_price, high_price_volume, low_price_volume)) AS n_versions,
  count(*) AS n_copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM price_landing WHERE item_id IS NOT NULL AND ts IS NOT NULL
GROUP BY item_id, ts
HAVING count(DISTINCT (avg_high_price, avg_low_price, high_price_volume, low_price_volume)) > 1
"""

FEED_STALL_WINDOWS_SQL = """
SELECT ts, count(DISTINCT loaded_at) AS n_fetches, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) AS n_rows
FROM price_landing WHERE ts IS NOT NULL GROUP BY ts HAVING count(DISTINCT loaded_at) >= 3
"""

WINDOW_COVERAGE_SQL = """
WITH d AS (
  SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM price_landing WHERE ts IS NOT NULL),
c AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT ts) AS n FROM price_landing WHERE epoch_us(ts) % 300000000 = 0 GROUP BY 1)
SELECT d.day, coalesce(c.n, 0) AS n_windows, 288 - coalesce(c.n, 0) AS n_missing
FROM d LEFT JOIN c USING (day)
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE date_diff('second', ts, loaded_at) > 900) AS n_late,
  max(date_diff('second', ts, loaded_at)) AS max_lag_seconds
FROM price_landing WHERE ts IS NOT NULL GROUP BY 1
"""

FACT_RECONCILE_LANDING_SQL = """
WITH l AS (SELECT DISTINCT item_id, ts FROM price_landing WHERE item_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT DISTINCT item_src_id AS item_id, ts FROM price_facts
      WHERE source_system = 'stg_market' AND source_entity = 'stg_5m_prices')
SELECT CAST(coalesce(l.ts, s.ts) AS DATE) AS day,
  count(l.item_id) AS n_landed,
  count(*) FILTER (WHERE l.item_id IS NOT NULL AND s.item_id IS NOT NULL) AS n_stored,
  count(*) FILTER (WHERE l.item_id IS NULL) AS n_facts_only
FROM l FULL JOIN s ON l.item_id = s.item_id AND l.ts = s.ts
GROUP BY 1
"""
