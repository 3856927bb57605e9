"""Dense, increasing surrogate keys without a single-task global sort.

A global ``row_number()`` over an unpartitioned window runs in one task and
``monotonically_increasing_id`` depends on partitioning. Instead rows are
numbered inside buckets (a monotone function of the ordering key), bucket sizes
are prefix-summed in two levels (fine buckets within a coarse group, then the
small table of coarse groups), and the offsets are joined back. The result is
deterministic and equals the global numbering as long as sorting by
``(coarse, fine, order)`` equals sorting by ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def assign_sequential_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str,
    start_after: Column,
    coarse: Column,
    fine: Sequence[Column],
) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1, 2, ... in ``order``.

    ``order`` must identify rows uniquely. ``coarse`` and ``fine`` must be
    non-decreasing in ``order`` (e.g. the date of a timestamp, an id divided by
    1024); rows are shuffled by ``(coarse, fine)`` only.
    """
    b = df.withColumn("_k_coarse", coarse)
    fine_names = []
    for i, c in enumerate(fine):
        b = b.withColumn(f"_k_fine{i}", c)
        fine_names.append(f"_k_fine{i}")
    bucket = ["_k_coarse", *fine_names]

    counts = b.groupBy(*bucket).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_k_coarse").orderBy(*fine_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fine_off = counts.withColumn("_off_fine", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    coarse_tot = counts.groupBy("_k_coarse").agg(F.sum("_n").alias("_cn"))
    # One row per coarse group (a day, a run): small enough for one task.
    coarse_off = coarse_tot.withColumn(
        "_off_coarse",
        F.coalesce(
            F.sum("_cn").over(Window.orderBy("_k_coarse").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_cn")
    offsets = fine_off.join(coarse_off, "_k_coarse").select(
        *bucket, (F.col("_off_coarse") + F.col("_off_fine")).alias("_off")
    )
    numbered = b.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*bucket).orderBy(*_cols(order)))
    )
    out = numbered.join(offsets, bucket).withColumn(
        id_col, (start_after + F.col("_off") + F.col("_rn")).cast("bigint")
    )
    return out.drop(*bucket, "_off", "_rn")


def max_id_or_zero(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the largest positive value of ``col``, else 0."""
    return df.select(F.greatest(F.max(col), F.lit(0)).cast("bigint")).scalar()


def surrogate_keys_for_new_prices(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact ids for landed (item, window) pairs not yet stored under the price labels.

    ``price_5m_id`` continues after the largest stored id, numbered by window
    time, then item id.
    """
    from tickmart.operators import facts as fact_ops

    pairs = (
        fact_ops.fact_filter_keys(landing)
        .select("item_id", "ts").distinct()
        .join(fact_ops.stored_pairs(fact_ops.stored_within(facts, landing)), ["item_id", "ts"], "left_anti")
    )
    return assign_sequential_ids(
        pairs,
        order=["ts", "item_id"],
        id_col="price_5m_id",
        start_after=max_id_or_zero(facts, "price_5m_id"),
        coarse=F.to_date("ts"),
        fine=[F.col("ts")],
    )
