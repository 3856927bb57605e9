"""Small column helpers: literals, NULL-safe comparison, time arithmetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart import schemas

EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal (or pass a Column through unchanged).

    Strings are parsed without any session zone, so the result never depends on
    ``spark.sql.session.timeZone``.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def open_end() -> Column:
    return ntz(schemas.OPEN_END)


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds to UTC wall-clock TIMESTAMP_NTZ, independent of session zone."""
    return F.timestamp_add("SECOND", seconds, ntz(EPOCH_NTZ))


def ntz_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a UTC TIMESTAMP_NTZ value."""
    return F.timestamp_diff("SECOND", ntz(EPOCH_NTZ), ts)


def on_grid(ts: Column, minutes: int = 5) -> Column:
    """Whether a time is a whole multiple of ``minutes``, as the feed's windows are."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH_NTZ), ts) % (minutes * 60_000_000) == 0


def differs(left: str, right: str, cols: Iterable[str]) -> Column:
    """True when any column differs between two aliases, comparing NULL as a value."""
    cond = None
    for c in cols:
        term = ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else (cond | term)
    return cond


def fits_int(c: Column) -> Column:
    """NULL or within the 32-bit signed range."""
    return c.isNull() | c.between(schemas.INT_MIN, schemas.INT_MAX)


def asc_nulls_last(cols: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def log_odds(model, features: Iterable[str]) -> Column:
    """A trained logistic regression as an expression, so that scoring needs no vectors and no function calls."""
    return sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, features, strict=True)), F.lit(float(model.intercept)))
