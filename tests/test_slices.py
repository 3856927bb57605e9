"""Per-item series cut into time slices give the same rows whatever the slice width."""

from __future__ import annotations

import pytest

from tickmart.plans import marts
from tickmart.sources.tables import Tables

WIDTHS = [3600, 6 * 3600, 7 * 86400]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slice_width_does_not_change_results(spark, data_dir, folder):
    facts = Tables(spark, str(data_dir / folder)).price_facts
    for fn in (marts.mart_price_trend, marts.trading_sessions, marts.price_forward_fill,
               marts.price_spike_alerts):
        want = rows_of(fn(facts))
        for width in WIDTHS:
            assert rows_of(fn(facts, slice_seconds=width)) == want, (fn.__name__, width)
