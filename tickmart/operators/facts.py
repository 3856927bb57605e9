"""Price fact loading: key filter, dimension lookup, first-write-wins, ids.

The loader appends one row per item and window that is not stored yet under the
price lineage labels, so a replayed or corrected window never changes a stored
fact. Many landed runs are loaded in one declarative pass: a pair is stored by
the earliest accepted run holding it, with that run's smallest measures.

Winners are chosen with ``min(struct(...))`` inside ``groupBy``, not with a
ranking window: the aggregation combines map-side, so a window that the feed
served thousands of times is reduced before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import fits_int
from tickmart.operators.dimension import active_surrogate
from tickmart.operators.keys import assign_sequential_ids

M = schemas.MEASURES


def fact_filter_keys(prices: DataFrame) -> DataFrame:
    """Rows with both an item id and a window time; NULL measures stay."""
    return prices.where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())


def price_rows(facts: DataFrame, labels: tuple[str, str] | None = None) -> DataFrame:
    """Facts under one lineage pair (the loader's own labels by default)."""
    system, entity = labels or (schemas.FACT_SOURCE_SYSTEM, schemas.FACT_SOURCE_ENTITY)
    return facts.where((F.col("source_system") == system) & (F.col("source_entity") == entity))


def stored_pairs(facts: DataFrame, labels: tuple[str, str] | None = None) -> DataFrame:
    """``(item_id, ts)`` pairs already stored under the loader's labels."""
    return price_rows(facts, labels).select(F.col("item_src_id").alias("item_id"), "ts")


def stored_within(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Facts of the time span that ``prices`` cover; the scan skips files of other times."""
    first, last = (prices.select(f("ts")).scalar() for f in (F.min, F.max))
    return facts.where(F.col("ts").between(first, last))


def _nulls_last_key(cols: Sequence[str]) -> list[Column]:
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    return out


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_first: Sequence[str],
    order_nulls_last: Sequence[str],
    order_last: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Per ``keys``, the row that sorts first by the given ascending order.

    ``order_nulls_last`` columns sort with NULLs after values. ``carry`` columns
    are returned from the chosen row. Computed as one ``min`` of a struct.
    """
    parts = (
        [F.col(c).alias(f"_f_{c}") for c in order_first]
        + _nulls_last_key(order_nulls_last)
        + [F.col(c).alias(f"_l_{c}") for c in order_last]
        + [F.col(c).alias(f"_c_{c}") for c in carry]
    )
    agg = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_w"))
    outs = (
        [F.col(f"_w._f_{c}").alias(c) for c in order_first]
        + [F.col(f"_w._v_{c}").alias(c) for c in order_nulls_last]
        + [F.col(f"_w._l_{c}").alias(c) for c in order_last]
        + [F.col(f"_w._c_{c}").alias(c) for c in carry]
    )
    return agg.select(*keys, *outs)


def landing_first_write(landing: DataFrame) -> DataFrame:
    """What a first-write-wins load keeps for each landed item and window.

    Earliest ``loaded_at``, then measures ascending with NULLs last, then the
    smallest ``batch_id``; with copy and distinct-version counts.
    """
    rows = fact_filter_keys(landing)
    parts = (
        [F.col("loaded_at").alias("_f_loaded_at")]
        + _nulls_last_key(M)
        + [F.col("batch_id").alias("_l_batch_id")]
    )
    agg = rows.groupBy("item_id", "ts").agg(
        F.min(F.struct(*parts)).alias("_w"),
        F.count("*").alias("n_copies"),
        F.count_distinct(F.struct(*M)).alias("n_versions"),
    )
    return agg.select(
        "item_id", "ts",
        F.col("_w._l_batch_id").alias("batch_id"),
        *[F.col(f"_w._v_{c}").alias(c) for c in M],
        F.col("_w._f_loaded_at").alias("loaded_at"),
        "n_copies", "n_versions",
    )


def fact_lookup_dimension(prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach the surrogate key of each item's active version (largest), else -1.

    The window time plays no part: the version active now is used.
    """
    rows = fact_filter_keys(prices)
    act = active_surrogate(dim).withColumnRenamed("item_src_id", "item_id")
    return rows.join(act, "item_id", "left").select(
        "batch_id", "item_id", "ts", "loaded_at", *M,
        F.coalesce(F.col("item_surr_id"), F.lit(schemas.UNKNOWN_SURR_ID).cast("bigint")).alias("item_surr_id"),
    )


def fact_new_rows(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """One landed row per item and window not yet stored; the first write wins."""
    rows = fact_filter_keys(landing).join(stored_pairs(stored_within(facts, landing)), ["item_id", "ts"], "left_anti")
    out = first_by(rows, ["item_id", "ts"], ["loaded_at"], M, ["batch_id"], [])
    return out.select("item_id", "ts", "batch_id", "loaded_at", *M)


def oversize_runs(rows: DataFrame, run_col: str = "run_ts") -> DataFrame:
    """Runs holding a volume that does not fit the fact table's 32-bit columns."""
    bad = ~fits_int(F.col("high_price_volume")) | ~fits_int(F.col("low_price_volume"))
    return rows.where(bad).select(run_col).distinct()


def resolve_new_facts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Winners of accepted runs for pairs not in ``stored`` (``item_id``, ``ts``).

    ``rows``: ``(run_ts, item_id, ts, measures)`` with non-NULL keys. A run with
    an oversize volume is dropped whole; each remaining pair is stored by its
    earliest run, with that run's smallest measures (NULLs last).
    """
    # refused runs are few times, so the rows need not be moved to meet them
    accepted = rows.join(F.broadcast(oversize_runs(rows)), "run_ts", "left_anti")
    fresh = accepted.join(stored, ["item_id", "ts"], "left_anti")
    return first_by(fresh, ["item_id", "ts"], ["run_ts"], M, [], [])


def number_facts(new: DataFrame, after: int) -> DataFrame:
    """Fact ids ``after`` + 1, 2, ... in ``(run_ts, ts, item_id)`` order."""
    return assign_sequential_ids(
        new,
        ["run_ts", "ts", "item_id"],
        "price_5m_id",
        F.lit(after).cast("bigint"),
        coarse=F.col("run_ts"),
        fine=[F.col("ts")],
    )


def to_fact_rows(df: DataFrame, labels: tuple[str, str]) -> DataFrame:
    """Shape resolved rows as fact rows: narrow volumes, stamp lineage and time."""
    return df.select(
        "price_5m_id",
        F.col("item_surr_id").cast("bigint").alias("item_surr_id"),
        "ts",
        F.col("item_id").alias("item_src_id"),
        "avg_high_price",
        "avg_low_price",
        F.col("high_price_volume").cast("int").alias("high_price_volume"),
        F.col("low_price_volume").cast("int").alias("low_price_volume"),
        F.lit(labels[0]).alias("source_system"),
        F.lit(labels[1]).alias("source_entity"),
        F.col("run_ts").alias("ta_insert_dt"),
    )


def attach_active_surrogate(rows: DataFrame, dim: DataFrame) -> DataFrame:
    act = active_surrogate(dim).withColumnRenamed("item_src_id", "item_id")
    return rows.join(act, "item_id", "left").withColumn(
        "item_surr_id", F.coalesce("item_surr_id", F.lit(schemas.UNKNOWN_SURR_ID).cast("bigint"))
    )


# ---------------------------------------------------------------- reports


def fact_with_version(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Each stored price with name, membership, limit and start of its linked version."""
    d = dim.select(
        "item_surr_id", "item_name", "is_member", "ge_limit", F.col("start_dt").alias("version_start")
    ).dropDuplicates(["item_surr_id"])
    return facts.join(d, "item_surr_id", "left").select(
        "price_5m_id", "item_src_id", "ts", "item_surr_id", *M,
        "item_name", "is_member", "ge_limit", "version_start",
    )


def fact_version_at_window(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose linked version is not the version valid at their own window time.

    A range join on item id with ``start_dt <= ts < end_dt``; each item has few
    versions, so the join fans out by at most the overlapping versions.
    """
    f = facts.where(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID).select(
        "price_5m_id", "item_src_id", "ts", "item_surr_id"
    ).alias("f")
    v = dim.select(
        F.col("item_src_id").alias("v_item"), F.col("item_surr_id").alias("v_surr"), "start_dt", "end_dt"
    ).alias("v")
    cond = (
        (F.col("f.item_src_id") == F.col("v_item"))
        & (F.col("start_dt") <= F.col("f.ts"))
        & (F.col("f.ts") < F.col("end_dt"))
    )
    j = f.join(v, cond, "left")
    best = j.groupBy("price_5m_id", "item_src_id", "ts", "item_surr_id").agg(
        F.max(F.struct("start_dt", "v_surr")).alias("_b")
    )
    return best.select(
        "price_5m_id", "item_src_id", "ts", "item_surr_id", F.col("_b.v_surr").alias("window_surr_id")
    ).where(~F.col("item_surr_id").eqNullSafe(F.col("window_surr_id")))


def unmatched_items(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Items whose facts fell on the unknown member, and whether they are known now."""
    miss = facts.where(F.col("item_surr_id") == schemas.UNKNOWN_SURR_ID).groupBy("item_src_id").agg(
        F.count("*").alias("n_facts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    known = (
        dim.where(F.col("is_active") & (F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID))
        .select("item_src_id").distinct().withColumn("_k", F.lit(True))
    )
    return miss.join(known, "item_src_id", "left").select(
        "item_src_id", "n_facts", "first_ts", "last_ts", F.coalesce("_k", F.lit(False)).alias("has_active")
    )


def fact_relabel_dedup(facts: DataFrame) -> DataFrame:
    """One row per item and window, keeping the first insert, with the label count."""
    carry = [c for c in schemas.FACT_COLUMNS if c not in ("item_src_id", "ts", "ta_insert_dt", "price_5m_id")]
    parts = [F.col("ta_insert_dt"), F.col("price_5m_id")] + [F.col(c) for c in carry]
    agg = facts.groupBy("item_src_id", "ts").agg(
        F.min(F.struct(*parts)).alias("_w"),
        F.count_distinct(F.struct("source_system", "source_entity")).alias("n_labels"),
    )
    return agg.select(
        *[F.col(c) if c in ("item_src_id", "ts") else F.col(f"_w.{c}").alias(c) for c in schemas.FACT_COLUMNS],
        "n_labels",
    )


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the stored tables, for tests.

FACT_FILTER_KEYS_SQL = """
SELECT * FROM price_landing WHERE item_id IS NOT NULL AND ts IS NOT NULL
"""

FACT_LOOKUP_DIMENSION_SQL = """
SELECT l.batch_id, l.item_id, l.ts, l.loaded_at, l.avg_high_price, l.avg_low_price,
       l.high_price_volume, l.low_price_volume, coalesce(d.surr, -1) AS item_surr_id
FROM price_landing l
LEFT JOIN (SELECT item_src_id, max(item_surr_id) AS surr FROM item_versions WHERE is_active GROUP BY 1) d
  ON d.item_src_id = l.item_id
WHERE l.item_id IS NOT NULL AND l.ts IS NOT NULL
"""

FACT_NEW_ROWS_SQL = """
SELECT item_id, ts, batch_id, loaded_at, avg_high_price, avg_low_price, high_price_volume, low_price_volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id, ts ORDER BY loaded_at,
      avg_high_price NULLS LAST, avg_low_price NULLS LAST, high_price_volume NULLS LAST,
      low_price_volume NULLS LAST, batch_id) AS rn
  FROM price_landing l
  WHERE item_id IS NOT NULL AND ts IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM price_facts f WHERE f.item_src_id = l.item_id AND f.ts = l.ts
                    AND f.source_system = 'stg_market' AND f.source_entity = 'stg_5m_prices')
) WHERE rn = 1
"""

LANDING_FIRST_WRITE_SQL = """
WITH k AS (SELECT * FROM price_landing WHERE item_id IS NOT NULL AND ts IS NOT NULL),
w AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, ts ORDER BY loaded_at,
      avg_high_price NULLS LAST, avg_low_price NULLS LAST, high_price_volume NULLS LAST,
      low_price_volume NULLS LAST, batch_id) AS rn
  FROM k),
c AS (
  SELECT item_id, ts, count(*) AS n_copies,
    count(DISTINCT (avg_high_price, avg_low_price, high_price_volume, low_price_volume)) AS n_versions
  FROM k GROUP BY 1, 2)
SELECT w.item_id, w.ts, w.batch_id, w.avg_high_price, w.avg_low_price, w.high_price_volume,
       w.low_price_volume, w.loaded_at, c.n_copies, c.n_versions
FROM w JOIN c USING (item_id, ts) WHERE rn = 1
"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH p AS (
  SELECT DISTINCT item_id, ts FROM price_landing l
  WHERE item_id IS NOT NULL AND ts IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM price_facts f WHERE f.item_src_id = l.item_id AND f.ts = l.ts
                    AND f.source_system = 'stg_market' AND f.source_entity = 'stg_5m_prices'))
SELECT item_id, ts,
  CAST(greatest(coalesce((SELECT max(price_5m_id) FROM price_facts), 0), 0)
       + row_number() OVER (ORDER BY ts, item_id) AS BIGINT) AS price_5m_id
FROM p
"""

FACT_LOAD_SQL = """
WITH k AS (
  SELECT loaded_at AS run_ts, * FROM price_landing WHERE item_id IS NOT NULL AND ts IS NOT NULL),
bad AS (
  SELECT DISTINCT run_ts FROM k
  WHERE high_price_volume NOT BETWEEN -2147483648 AND 2147483647
     OR low_price_volume NOT BETWEEN -2147483648 AND 2147483647),
fresh AS (
  SELECT * FROM k
  WHERE run_ts NOT IN (SELECT run_ts FROM bad)
    AND NOT EXISTS (SELECT 1 FROM price_facts f WHERE f.item_src_id = k.item_id AND f.ts = k.ts
                    AND f.source_system = 'stg_market' AND f.source_entity = 'stg_5m_prices')),
win AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, ts ORDER BY run_ts,
      avg_high_price NULLS LAST, avg_low_price NULLS LAST, high_price_volume NULLS LAST,
      low_price_volume NULLS LAST) AS rn
  FROM fresh),
act AS (SELECT item_src_id, max(item_surr_id) AS surr FROM item_versions WHERE is_active GROUP BY 1)
SELECT CAST(greatest(coalesce((SELECT max(price_5m_id) FROM price_facts), 0), 0)
            + row_number() OVER (ORDER BY run_ts, ts, item_id) AS BIGINT) AS price_5m_id,
       coalesce(act.surr, -1) AS item_surr_id, ts, item_id AS item_src_id, avg_high_price, avg_low_price,
       CAST(high_price_volume AS INTEGER) AS high_price_volume, CAST(low_price_volume AS INTEGER) AS low_price_volume,
       'stg_market' AS source_system, 'stg_5m_prices' AS source_entity, run_ts AS ta_insert_dt
FROM win LEFT JOIN act ON act.item_src_id = win.item_id
WHERE rn = 1
"""

# the same load under another entity label, with a window stored once whatever its labels
FACT_LOAD_RELABELLED_SQL = FACT_LOAD_SQL.replace(
    "\n                    AND f.source_system = 'stg_market' AND f.source_entity = 'stg_5m_prices'", ""
).replace("'stg_5m_prices'", "'stg_prices_5m'")

FACT_WITH_VERSION_SQL = """
SELECT f.price_5m_id, f.item_src_id, f.ts, f.item_surr_id, f.avg_high_price, f.avg_low_price,
       f.high_price_volume, f.low_price_volume, d.item_name, d.is_member, d.ge_limit, d.start_dt AS version_start
FROM price_facts f LEFT JOIN item_versions d ON d.item_surr_id = f.item_surr_id
"""

FACT_VERSION_AT_WINDOW_SQL = """
SELECT price_5m_id, item_src_id, ts, item_surr_id, window_surr_id FROM (
  SELECT f.price_5m_id, f.item_src_id, f.ts, f.item_surr_id,
    (SELECT v.item_surr_id FROM item_versions v
     WHERE v.item_src_id = f.item_src_id AND v.start_dt <= f.ts AND f.ts < v.end_dt
     ORDER BY v.start_dt DESC, v.item_surr_id DESC LIMIT 1) AS window_surr_id
  FROM price_facts f WHERE f.item_surr_id <> -1
) WHERE window_surr_id IS DISTINCT FROM item_surr_id
"""

UNMATCHED_ITEMS_SQL = """
SELECT item_src_id, count(*) AS n_facts, min(ts) AS first_ts, max(ts) AS last_ts,
  EXISTS (SELECT 1 FROM item_versions d WHERE d.is_active AND d.item_surr_id <> -1
          AND d.item_src_id = f.item_src_id) AS has_active
FROM price_facts f WHERE item_surr_id = -1 GROUP BY item_src_id
"""

FACT_RELABEL_DEDUP_SQL = """
SELECT price_5m_id, item_surr_id, ts, item_src_id, avg_high_price, avg_low_price, high_price_volume,
       low_price_volume, source_system, source_entity, ta_insert_dt, n_labels
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_src_id, ts ORDER BY ta_insert_dt, price_5m_id) AS rn,
    count(DISTINCT (source_system, source_entity)) OVER (PARTITION BY item_src_id, ts) AS n_labels
  FROM price_facts
) WHERE rn = 1
"""
