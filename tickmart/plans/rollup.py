"""A stored hourly rollup of the price facts, brought up to date by every load.

Totals add up, so a load only stores the totals of its own new facts, for the hours they
touch, as one more part beside those before; readers add the parts of an hour. Each
part is named for the fact ids it covers and follows on from the part before. So no
fact is counted twice, however often a load is retried, and what a stopped load left
out is caught up by the next. Once there are many parts, they are merged into one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.operators.facts import price_rows
from tickmart.plans.pipelines import Mart, fact_load_store
from tickmart.sinks import SnapshotTable, exists, list_dirs

KEY = ["item_src_id", "hour"]
SUMS = ["n_windows", "high_volume", "low_volume", "high_value", "high_traded", "low_value", "low_traded"]
MAX_PARTS = 100


def hourly_sums(facts: DataFrame) -> DataFrame:
    """Additive totals per item and hour: volumes, and value and volume of what has a price."""
    sums = [F.count(F.lit(1)).alias("n_windows")]
    for side in ("high", "low"):
        price, volume = F.col(f"avg_{side}_price"), F.col(f"{side}_price_volume").cast("bigint")
        traded = price.isNotNull() & (volume > 0)
        sums += [
            F.sum(F.coalesce(volume, F.lit(0))).alias(f"{side}_volume"),
            F.sum(F.when(traded, price.cast("decimal(19,0)") * volume.cast("decimal(10,0)")).otherwise(0)).cast("decimal(38,0)").alias(f"{side}_value"),
            F.sum(F.when(traded, volume).otherwise(0)).alias(f"{side}_traded"),
        ]
    return facts.groupBy("item_src_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(*sums).select(*KEY, *SUMS)


class HourlyRollup:
    """The rollup of the facts of ``mart`` under its own labels, stored beside them."""

    def __init__(self, mart: Mart):
        self.mart, self.spark = mart, mart.spark
        self.root = f"{mart.facts.root}-hourly"  # facts that are written anew are counted anew
        self.merged = SnapshotTable(self.spark, f"{self.root}/merged")

    def _parts(self) -> tuple[list[str], int]:
        """Folders of the parts in force, and the last fact id they cover."""
        merged = self.merged.latest_path()
        folders, upto = ([merged], int(self.merged.latest_label()[1:])) if merged else ([], 0)
        follows: dict[int, list[int]] = {}
        for name in list_dirs(self.spark, f"{self.root}/parts"):
            if m := re.fullmatch(r"(\d+)-(\d+)", name):
                follows.setdefault(int(m[1]), []).append(int(m[2]))
        while ends := [e for e in follows.get(upto, []) if exists(self.spark, f"{self.root}/parts/{upto}-{e}/_SUCCESS")]:
            folders.append(f"{self.root}/parts/{upto}-{max(ends)}")
            upto = max(ends)
        return folders, upto

    def add(self, facts: DataFrame, after: int, upto: int) -> None:
        """Count ``facts``, which hold every fact with an id above ``after`` up to ``upto``."""
        if upto > after:
            sums = hourly_sums(price_rows(facts, self.mart.labels))
            sums.write.mode("overwrite").parquet(f"{self.root}/parts/{after}-{upto}")

    def catch_up(self) -> None:
        """Count the facts that were stored but not counted yet; reads no facts if there are none."""
        folders, upto = self._parts()
        last = self.mart.facts.max_id()
        if last > upto:
            self.add(self.mart.facts.read().where((F.col("price_5m_id") > upto) & (F.col("price_5m_id") <= last)), upto, last)
        elif len(folders) > MAX_PARTS:
            self.merged.write(self._sums(folders), f"F{upto}")

    def _sums(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders).groupBy(*KEY).agg(
            *(F.sum(c).cast("decimal(38,0)" if c.endswith("value") else "bigint").alias(c) for c in SUMS)
        )

    def load(self, landing: DataFrame) -> DataFrame:
        """Load landed price runs into the mart and the rollup; returns the new facts."""
        self.catch_up()
        before = self.mart.facts.max_id()
        added = fact_load_store(self.mart, landing)
        self.add(added, before, self.mart.facts.max_id())
        return added

    def read(self) -> DataFrame:
        """Per item and hour: windows, volumes and the volume-weighted price of each side."""
        folders, _ = self._parts()
        if not folders:
            return self.spark.createDataFrame([], ROLLUP)
        rows = self._sums(folders)
        if self.mart.facts.first_kept is not None:
            rows = rows.where(F.to_date("hour") >= F.lit(self.mart.facts.first_kept))
        prices = [
            F.try_divide(F.col(f"{s}_value").cast("double"), F.col(f"{s}_traded").cast("double")).alias(f"vwap_{s}") for s in ("high", "low")
        ]
        return rows.select(*KEY, "n_windows", "high_volume", "low_volume", *prices)


ROLLUP = schemas.columns(
    "item_src_id bigint, hour timestamp_ntz, n_windows bigint, high_volume bigint, low_volume bigint, vwap_high double, vwap_low double"
)

# ---------------------------------------------------------------- equivalent SQL
# The totals computed anew from the stored facts and those a load adds, for tests.

FACT_HOURLY_ROLLUP_SQL = """
WITH facts AS (
  SELECT item_src_id, ts, avg_high_price, avg_low_price, high_price_volume, low_price_volume FROM price_facts
  WHERE source_system = 'stg_market' AND source_entity = 'stg_5m_prices'),
refused AS (
  SELECT DISTINCT loaded_at FROM price_landing
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND greatest(high_price_volume, low_price_volume) > 2147483647),
landed AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, ts ORDER BY loaded_at, avg_high_price NULLS LAST,
      avg_low_price NULLS LAST, high_price_volume NULLS LAST, low_price_volume NULLS LAST) AS place
  FROM price_landing l
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND loaded_at NOT IN (FROM refused)
    AND NOT EXISTS (FROM facts f WHERE f.item_src_id = l.item_id AND f.ts = l.ts)),
stored AS (
  FROM facts UNION ALL
  SELECT item_id, ts, avg_high_price, avg_low_price, high_price_volume, low_price_volume FROM landed WHERE place = 1)
SELECT item_src_id, date_trunc('hour', ts) AS hour, count(*) AS n_windows,
  CAST(coalesce(sum(high_price_volume), 0) AS BIGINT) AS high_volume,
  CAST(coalesce(sum(low_price_volume), 0) AS BIGINT) AS low_volume,
  sum(avg_high_price::HUGEINT * high_price_volume) FILTER (high_price_volume > 0)
    / sum(high_price_volume) FILTER (high_price_volume > 0 AND avg_high_price IS NOT NULL) AS vwap_high,
  sum(avg_low_price::HUGEINT * low_price_volume) FILTER (low_price_volume > 0)
    / sum(low_price_volume) FILTER (low_price_volume > 0 AND avg_low_price IS NOT NULL) AS vwap_low
FROM stored GROUP BY 1, 2
"""
