"""Integrity checks the mart declares but Parquet does not enforce.

Each check returns its violations as a DataFrame; an empty result means the
rule holds. ``assert_clean`` turns a set of checks into a guard that runs before
any write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import fits_int
from tickmart.session import spread

# Columns each table declares NOT NULL.
DIM_REQUIRED = [
    "item_surr_id", "start_dt", "end_dt", "item_src_id", "is_active",
    "source_system", "source_entity", "ta_insert_dt", "ta_update_dt",
]
FACT_REQUIRED = ["price_5m_id", "item_surr_id", "ts", "item_src_id", "source_system", "source_entity", "ta_insert_dt"]
FACT_NATURAL_KEY = ["item_src_id", "ts", "source_system", "source_entity"]


def null_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, n_rows)`` NULL counts from one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], list(cols), "column_name", "n_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("n_rows").cast("bigint")
    )


def check_not_null(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """NULL counts of every required column of the dimension and the fact table."""
    return null_counts(dim, "item_versions", DIM_REQUIRED).unionByName(
        null_counts(facts, "price_facts", FACT_REQUIRED)
    )


def key_text(cols: Sequence[str], df: DataFrame) -> Column:
    """Key values joined by '|': timestamps as 'yyyy-MM-dd HH:mm:ss', NULL as ''."""
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        if types[c].startswith("timestamp"):
            v = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        else:
            v = F.col(c).cast("string")
        parts.append(F.coalesce(v, F.lit("")))
    return F.concat_ws("|", *parts)


def repeated_keys(df: DataFrame, check_name: str, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULL grouped like a value)."""
    return (
        spread(df.select(*cols), *cols).groupBy(*cols).agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
        .select(F.lit(check_name).alias("check_name"), key_text(cols, df).alias("key_text"), "n_rows")
    )


def check_unique_key(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Repeats of both primary keys and of the fact's natural key."""
    return (
        repeated_keys(dim, "dim_pk", ["item_surr_id"])
        .unionByName(repeated_keys(facts, "fact_pk", ["price_5m_id"]))
        .unionByName(repeated_keys(facts, "fact_nk", FACT_NATURAL_KEY))
    )


def check_one_active_version(dim: DataFrame) -> DataFrame:
    """Items with more than one active version."""
    return (
        dim.where(F.col("is_active"))
        .groupBy("item_src_id").agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )


def check_foreign_key(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose surrogate key matches no dimension row (NULL is an orphan)."""
    keys = dim.select("item_surr_id").distinct()
    return facts.join(keys, "item_surr_id", "left_anti").select(
        "price_5m_id", "item_surr_id", "item_src_id", "ts"
    )


def check_fact_grain(facts: DataFrame) -> DataFrame:
    """Item windows stored under more than one lineage pair."""
    rows = facts.select("item_src_id", "ts", "source_system", "source_entity")
    return (
        spread(rows, "item_src_id", "ts").groupBy("item_src_id", "ts")
        .agg(
            F.count_distinct(F.struct("source_system", "source_entity")).alias("n_labels"),
            F.count("*").alias("n_rows"),
        )
        .where("n_labels > 1")
    )


def check_int_range(landing: DataFrame) -> DataFrame:
    """Landed rows whose volumes do not fit 32 bits (they would abort their load)."""
    rows = landing.where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    bad = ~fits_int(F.col("high_price_volume")) | ~fits_int(F.col("low_price_volume"))
    return rows.where(bad).select("batch_id", "item_id", "ts", "loaded_at", "high_price_volume", "low_price_volume")


class IntegrityError(RuntimeError):
    """Raised when a load would break a declared rule; nothing is written.

    ``failed`` names the checks that found violations.
    """

    def __init__(self, message: str, failed: list[str] | None = None):
        super().__init__(message)
        self.failed = failed or []


def assert_clean(**violations: DataFrame) -> None:
    """Raise ``IntegrityError`` naming every check that returned rows.

    Each check is probed with ``limit(1)``, so a clean table costs one scan and a
    dirty one stops at its first violation.
    """
    failed = [name for name, df in violations.items() if df.limit(1).count() > 0]
    if failed:
        raise IntegrityError("integrity checks failed: " + ", ".join(failed), failed)


def nonzero_nulls(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("n_rows") > 0)


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the stored tables, for tests.

CHECK_NOT_NULL_SQL = """
SELECT 'item_versions' AS table_name, column_name, n_rows FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE item_surr_id IS NULL) AS item_surr_id,
    count(*) FILTER (WHERE start_dt IS NULL) AS start_dt,
    count(*) FILTER (WHERE end_dt IS NULL) AS end_dt,
    count(*) FILTER (WHERE item_src_id IS NULL) AS item_src_id,
    count(*) FILTER (WHERE is_active IS NULL) AS is_active,
    count(*) FILTER (WHERE source_system IS NULL) AS source_system,
    count(*) FILTER (WHERE source_entity IS NULL) AS source_entity,
    count(*) FILTER (WHERE ta_insert_dt IS NULL) AS ta_insert_dt,
    count(*) FILTER (WHERE ta_update_dt IS NULL) AS ta_update_dt
  FROM item_versions) ON COLUMNS(*) INTO NAME column_name VALUE n_rows)
UNION ALL
SELECT 'price_facts', column_name, n_rows FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE price_5m_id IS NULL) AS price_5m_id,
    count(*) FILTER (WHERE item_surr_id IS NULL) AS item_surr_id,
    count(*) FILTER (WHERE ts IS NULL) AS ts,
    count(*) FILTER (WHERE item_src_id IS NULL) AS item_src_id,
    count(*) FILTER (WHERE source_system IS NULL) AS source_system,
    count(*) FILTER (WHERE source_entity IS NULL) AS source_entity,
    count(*) FILTER (WHERE ta_insert_dt IS NULL) AS ta_insert_dt
  FROM price_facts) ON COLUMNS(*) INTO NAME column_name VALUE n_rows)
"""

CHECK_UNIQUE_KEY_SQL = """
SELECT 'dim_pk' AS check_name, coalesce(CAST(item_surr_id AS VARCHAR), '') AS key_text, count(*) AS n_rows
FROM item_versions GROUP BY item_surr_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_pk', coalesce(CAST(price_5m_id AS VARCHAR), ''), count(*)
FROM price_facts GROUP BY price_5m_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_nk',
  coalesce(CAST(item_src_id AS VARCHAR), '') || '|' || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), '') || '|' ||
  coalesce(source_system, '') || '|' || coalesce(source_entity, ''), count(*)
FROM price_facts GROUP BY item_src_id, ts, source_system, source_entity HAVING count(*) > 1
"""

CHECK_ONE_ACTIVE_VERSION_SQL = """
SELECT item_src_id, count(*) AS n_rows FROM item_versions WHERE is_active
GROUP BY item_src_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT f.price_5m_id, f.item_surr_id, f.item_src_id, f.ts FROM price_facts f
WHERE NOT EXISTS (SELECT 1 FROM item_versions d WHERE d.item_surr_id = f.item_surr_id)
"""

CHECK_FACT_GRAIN_SQL = """
SELECT item_src_id, ts, count(DISTINCT (source_system, source_entity)) AS n_labels, count(*) AS n_rows
FROM price_facts GROUP BY item_src_id, ts HAVING count(DISTINCT (source_system, source_entity)) > 1
"""

CHECK_INT_RANGE_SQL = """
SELECT batch_id, item_id, ts, loaded_at, high_price_volume, low_price_volume FROM price_landing
WHERE item_id IS NOT NULL AND ts IS NOT NULL
  AND (high_price_volume NOT BETWEEN -2147483648 AND 2147483647
       OR low_price_volume NOT BETWEEN -2147483648 AND 2147483647)
"""
