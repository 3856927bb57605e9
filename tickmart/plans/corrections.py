"""Change what a mart has already stored: the source's later corrections, and the undoing of bad loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import differs, ntz, open_end
from tickmart.operators.facts import fact_filter_keys, first_by, oversize_runs
from tickmart.plans.pipelines import Mart
from tickmart.session import cut
from tickmart.sinks import exists

M = schemas.MEASURES
SHORT = {"avg_high_price": "high_price", "avg_low_price": "low_price", "high_price_volume": "high_volume", "low_price_volume": "low_volume"}
CHANGED = ["price_5m_id", "item_src_id", "ts", *[f"{age}_{name}" for name in SHORT.values() for age in ("old", "new")], "corrected_at"]


# ---------------------------------------------------------------- corrections


def last_delivered(landing: DataFrame) -> DataFrame:
    """Per item and window, the numbers of its latest delivery (the smallest if that one holds several).

    A run with a volume that does not fit the fact table counts as not delivered.
    """
    rows = fact_filter_keys(landing)
    rows = rows.join(oversize_runs(rows, "loaded_at"), "loaded_at", "left_anti")
    age = F.timestamp_diff("MICROSECOND", F.col("loaded_at"), open_end())
    return first_by(rows.withColumn("_age", age), ["item_id", "ts"], ["_age"], M, [], ["loaded_at"])


def corrections(facts: DataFrame, landing: DataFrame) -> DataFrame:
    """Stored facts whose item and window were delivered with other numbers after they were stored."""
    stored, latest = facts.alias("f"), last_delivered(landing).alias("l")
    same = (F.col("f.item_src_id") == F.col("l.item_id")) & (F.col("f.ts") == F.col("l.ts"))
    late = F.col("l.loaded_at") > F.col("f.ta_insert_dt")
    numbers = [
        F.col(f"{side}.{c}").cast(schemas.PRICE_FACTS[c].dataType).alias(f"{age}_{SHORT[c]}") for c in M for side, age in (("f", "old"), ("l", "new"))
    ]
    return stored.join(latest, same & late & differs("f", "l", M)).select(
        "price_5m_id", "item_src_id", "f.ts", *numbers, F.col("l.loaded_at").alias("corrected_at")
    )


def replaced_prices(mart: Mart) -> DataFrame | None:
    """Every number that a correction has replaced so far; None before the first."""
    path = f"{mart.location}/replaced_prices"
    return mart.spark.read.parquet(path) if exists(mart.spark, path) else None


def apply_corrections(mart: Mart, landing: DataFrame) -> DataFrame:
    """Give the stored facts the source's latest numbers; returns what changed, with old and new numbers.

    Only dates that landed are compared. The replaced numbers are kept first, then readers
    switch to the corrected facts at once, so a job that stopped in between is completed by the
    next, and keeps nothing twice. The facts are copied once if anything changed, else not at all.
    """
    dates = fact_filter_keys(landing).agg(F.collect_set(F.to_date("ts"))).first()[0]
    changed = cut(corrections(mart.facts.read_dates(dates), landing))
    if changed.isEmpty():
        return changed
    kept = replaced_prices(mart)
    new = changed if kept is None else changed.join(kept, ["price_5m_id", "corrected_at"], "left_anti").select(*CHANGED)
    new.write.mode("append").parquet(f"{mart.location}/replaced_prices")

    fixes = changed.select("price_5m_id", F.struct(*[F.col(f"new_{SHORT[c]}").alias(c) for c in M]).alias("_fix"))
    facts = mart.facts.read().join(fixes, "price_5m_id", "left").withColumns({
        c: F.when(F.col("_fix").isNotNull(), F.col(f"_fix.{c}")).otherwise(F.col(c)) for c in M
    })
    mart.facts.replace(facts.select(*schemas.FACT_COLUMNS))
    return changed


# ---------------------------------------------------------------- rollback


def rollback(mart: Mart, since: dt.datetime) -> DataFrame:
    """Undo all that the mart took in at or after ``since``; returns each row removed, reopened or unlinked.

    Facts and versions stored since then go, versions closed since then are open again, and earlier
    facts that were linked to a removed version lose their link. Readers switch to both tables at once, so a
    rollback that stopped is done by running it again. Runs that landed since then count as not
    taken in and can be loaded anew; ids that were given out are not given again.
    """
    known = F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID
    recent = F.col("ta_insert_dt") >= ntz(since)
    dim = mart.dim().withColumn("_action", F.when(known & recent, "removed").when(known & ~F.col("is_active") & (F.col("end_dt") >= ntz(since)), "reopened"))
    gone = dim.where(F.col("_action") == "removed").select("item_surr_id", F.lit(True).alias("_gone")).distinct()
    facts = mart.facts.read().join(gone, "item_surr_id", "left").withColumn("_action", F.when(recent, "removed").when(F.col("_gone"), "unlinked"))
    changed = cut(
        dim.select(F.lit("item_versions").alias("table_name"), F.col("item_surr_id").alias("row_id"), F.col("_action").alias("action"))
        .unionByName(facts.select(F.lit("price_facts").alias("table_name"), F.col("price_5m_id").alias("row_id"), F.col("_action").alias("action")))
        .where(F.col("action").isNotNull())
    )
    mart_is_later = (until := mart.merged_until()) is not None and until >= since
    if changed.isEmpty() and not mart_is_later:
        return changed
    reopened = F.col("_action") == "reopened"
    dim = dim.where(F.col("_action").isNull() | reopened).withColumns({
        "is_active": F.col("is_active") | F.coalesce(reopened, F.lit(False)),
        "end_dt": F.when(reopened, open_end()).otherwise(F.col("end_dt")),
        "ta_update_dt": F.when(reopened, F.col("ta_insert_dt")).otherwise(F.col("ta_update_dt")),
    })
    link = F.when(F.col("_action") == "unlinked", F.lit(schemas.UNKNOWN_SURR_ID)).otherwise(F.col("item_surr_id")).cast("bigint")
    facts = facts.where(F.col("_action").isNull() | (F.col("_action") == "unlinked")).withColumn("item_surr_id", link)
    mart.replace(dim.select(*schemas.DIM_COLUMNS), facts.select(*schemas.FACT_COLUMNS), back_to=since)
    return changed


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same changes over the stored tables, for tests.

FACT_APPLY_CORRECTIONS_SQL = """
WITH k AS (SELECT * FROM price_landing WHERE item_id IS NOT NULL AND ts IS NOT NULL),
latest AS (
  SELECT DISTINCT ON (item_id, ts) * FROM k
  WHERE loaded_at NOT IN (SELECT loaded_at FROM k WHERE greatest(high_price_volume, low_price_volume) > 2147483647)
  ORDER BY item_id, ts, loaded_at DESC, avg_high_price NULLS LAST, avg_low_price NULLS LAST, high_price_volume NULLS LAST, low_price_volume NULLS LAST)
SELECT f.price_5m_id, f.item_src_id, f.ts, f.avg_high_price, l.avg_high_price, f.avg_low_price, l.avg_low_price,
  f.high_price_volume, l.high_price_volume::INTEGER, f.low_price_volume, l.low_price_volume::INTEGER, l.loaded_at
FROM price_facts f JOIN latest l ON l.item_id = f.item_src_id AND l.ts = f.ts AND l.loaded_at > f.ta_insert_dt
WHERE (f.avg_high_price, f.avg_low_price, f.high_price_volume, f.low_price_volume)
  IS DISTINCT FROM (l.avg_high_price, l.avg_low_price, l.high_price_volume, l.low_price_volume)
"""

MART_ROLLBACK_SQL = """
WITH t AS (SELECT TIMESTAMP '2026-03-09 10:00:00' AS since),
gone AS (SELECT item_surr_id FROM item_versions, t WHERE ta_insert_dt >= since AND item_surr_id <> -1)
SELECT 'item_versions', item_surr_id, 'removed' FROM gone UNION ALL
SELECT 'item_versions', item_surr_id, 'reopened' FROM item_versions, t
  WHERE ta_insert_dt < since AND item_surr_id <> -1 AND NOT is_active AND end_dt >= since UNION ALL
SELECT 'price_facts', price_5m_id, 'removed' FROM price_facts, t WHERE ta_insert_dt >= since UNION ALL
SELECT 'price_facts', price_5m_id, 'unlinked' FROM price_facts, t
  WHERE ta_insert_dt < since AND item_surr_id IN (SELECT item_surr_id FROM gone)
"""
