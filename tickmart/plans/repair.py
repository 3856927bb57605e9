"""Repair a damaged mart: doubled active versions, prices stored twice, prices left unmatched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.operators import checks as C
from tickmart.operators.dimension import active_surrogate
from tickmart.plans.pipelines import Mart
from tickmart.session import cut
from tickmart.sinks import WINDOW


def one_active_version(dim: DataFrame) -> DataFrame:
    """``dim`` with each active version but an item's last closed when the next one starts."""
    later = Window.partitionBy("item_src_id", "is_active").orderBy("start_dt", "item_surr_id")
    closes = F.when(F.col("is_active"), F.lead("start_dt").over(later))
    return dim.withColumn("_closes", closes).withColumns({
        "end_dt": F.coalesce("_closes", "end_dt"), "is_active": F.col("is_active") & F.col("_closes").isNull(),
    }).select(*schemas.DIM_COLUMNS)


def matched_once(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """The first-inserted fact of each item and window; those linked to no item now take the active version.

    The two joins only carry the dimension's keys.
    """
    rest = [c for c in schemas.FACT_COLUMNS if c not in (*WINDOW, "ta_insert_dt", "price_5m_id")]
    first = facts.groupBy(*WINDOW).agg(F.min(F.struct("ta_insert_dt", "price_5m_id", *rest)).alias("f")).select(*WINDOW, "f.*")
    known = dim.where(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID).select("item_surr_id", F.lit(True).alias("_known")).distinct()
    active = active_surrogate(dim).withColumnRenamed("item_surr_id", "_active")
    link = F.when(F.col("_known"), F.col("item_surr_id")).otherwise(F.coalesce("_active", F.lit(schemas.UNKNOWN_SURR_ID)))
    joined = first.join(known, "item_surr_id", "left").join(active, "item_src_id", "left")
    return joined.withColumn("item_surr_id", link.cast("bigint")).select(*schemas.FACT_COLUMNS)


def mart_repair(mart: Mart) -> DataFrame:
    """Repair both tables of a mart and return its facts.

    Readers see either both old tables or both repaired ones. A sound mart is left as it is, so a
    second repair changes nothing.
    """
    dim, facts = mart.dim(), mart.facts.read()
    repaired = cut(one_active_version(dim))
    active = active_surrogate(repaired).select("item_src_id")
    known = repaired.where(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID).select("item_surr_id")
    sound = (
        C.check_one_active_version(dim).isEmpty()
        and C.repeated_keys(facts, "window", WINDOW).isEmpty()
        and facts.join(known, "item_surr_id", "left_anti").join(active, "item_src_id", "left_semi").isEmpty()
        and C.check_foreign_key(facts, repaired).isEmpty()
    )
    if not sound:
        mart.replace(repaired, matched_once(facts, repaired))
    return mart.facts.read()


# ---------------------------------------------------------------- equivalent SQL
# An independent statement of the repaired facts over the stored tables, for tests.

MART_REPAIR_SQL = """
WITH active AS (
  SELECT item_src_id, arg_max(item_surr_id, (start_dt, item_surr_id)) AS surr FROM item_versions WHERE is_active GROUP BY 1)
SELECT price_5m_id,
  CASE WHEN f.item_surr_id <> -1 AND f.item_surr_id IN (SELECT item_surr_id FROM item_versions) THEN f.item_surr_id
       ELSE coalesce(surr, -1) END AS item_surr_id,
  ts, f.item_src_id, avg_high_price, avg_low_price, high_price_volume, low_price_volume, source_system, source_entity, ta_insert_dt
FROM (SELECT DISTINCT ON (item_src_id, ts) * FROM price_facts ORDER BY item_src_id, ts, ta_insert_dt, price_5m_id) f
LEFT JOIN active USING (item_src_id)
"""
