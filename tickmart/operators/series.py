"""Per-item time series computed in time slices, so one hot item spreads over many tasks.

A window over an item's whole history puts all of the item's rows in one task;
an item carrying a third of the data would then be sorted by one task. Here an
item's rows are cut into slices of ``slice_seconds`` (a day by default) and
windows partition by ``(item, slice)``:

- a look-back bounded in time sees the tail of the previous slice as context
  rows (:func:`with_halo`), which are dropped after the window;
- an unbounded look-back ("the previous stored row", "the last known price")
  is answered inside the slice, and for the rows before the slice's first hit
  from a per-``(item, slice)`` summary carried over slices
  (:func:`carry_forward`). The summary has one row per item and slice, so even
  a hot item contributes only as many rows as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.columns import ntz_seconds

SLICE = "_slice"
CONTEXT = "_context"
DAY_SECONDS = 86_400


def slice_of(ts: Column, slice_seconds: int = DAY_SECONDS) -> Column:
    return F.floor(ntz_seconds(ts) / F.lit(slice_seconds))


def with_slice(rows: DataFrame, ts_col: str = "ts", slice_seconds: int = DAY_SECONDS) -> DataFrame:
    return rows.withColumn(SLICE, slice_of(F.col(ts_col), slice_seconds)).withColumn(CONTEXT, F.lit(False))


def with_halo(rows: DataFrame, ts_col: str = "ts", slice_seconds: int = DAY_SECONDS,
              halo_seconds: int = 0) -> DataFrame:
    """Rows tagged with their slice, plus context copies of the previous slice's tail.

    A row less than ``halo_seconds`` before the end of its slice is copied into
    the next slice with ``_context`` true, so a frame reaching back at most
    ``halo_seconds`` finds every row it needs within its own slice.
    """
    if halo_seconds > slice_seconds:
        raise ValueError("halo_seconds must not exceed slice_seconds")
    own = with_slice(rows, ts_col, slice_seconds)
    if halo_seconds <= 0:
        return own
    slice_end = (F.col(SLICE) + 1) * F.lit(slice_seconds)
    tail = own.where(ntz_seconds(F.col(ts_col)) > slice_end - F.lit(halo_seconds))
    context = tail.withColumn(SLICE, F.col(SLICE) + 1).withColumn(CONTEXT, F.lit(True))
    return own.unionByName(context)


def carry_forward(summary: DataFrame, keys: Sequence[str], cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """For each ``(keys, slice)``, the last non-NULL value of each column in earlier slices.

    ``summary`` holds one row per ``(keys, slice)`` with the slice's own last
    values in ``cols``. Returns ``(keys, slice, keep..., carried_<col>...)``.
    """
    w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        *keys, SLICE, *keep, *[F.last(c, ignorenulls=True).over(w).alias(f"carried_{c}") for c in cols]
    )


def slice_window(keys: Sequence[str], *order: str | Column) -> Window:
    return Window.partitionBy(*keys, SLICE).orderBy(*order)
