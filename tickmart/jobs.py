"""Runnable jobs: each reads the warehouse tables under ``base_dir`` and returns a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the tables
as ``<name>.parquet``. Parameters use the documented defaults; call the
operator modules directly for other values. Jobs that write (ingest, staging,
loads, streams, retention, compaction) put their tables in a fresh folder under
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickmart.operators import checks as C
from tickmart.operators import dimension as D
from tickmart.operators import facts as FA
from tickmart.operators import keys as K
from tickmart.plans import anomalies as AN
from tickmart.plans import approx as AP
from tickmart.plans import corrections as CO
from tickmart.plans import drift as DR
from tickmart.plans import feed as FD
from tickmart.plans import flip_model as FM
from tickmart.plans import flipping as FL
from tickmart.plans import market as MK
from tickmart.plans import marts as MA
from tickmart.plans import models as MO
from tickmart.plans import pipelines as PL
from tickmart.plans import repair
from tickmart.plans.rollup import HourlyRollup
from tickmart.plans.scheduled import run_scheduled
from tickmart.session import new_work_dir
from tickmart.sources import payloads as P
from tickmart.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- payloads


def catalog_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed item rows of every valid landed catalog payload."""
    return P.catalog_flatten(_t(spark, base_dir).catalog_payloads)


def price_snapshot_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed price rows of every valid landed price payload."""
    return P.price_snapshot_flatten(_t(spark, base_dir).price_payloads)


def catalog_run_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per catalog run before it may touch the dimension."""
    return P.catalog_run_validation(_t(spark, base_dir).catalog_payloads)


def price_payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per landed price payload, for quarantine."""
    return P.price_payload_validation(_t(spark, base_dir).price_payloads)


def load_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each staging loader writes per load time."""
    t = _t(spark, base_dir)
    return P.load_row_counts(t.catalog_payloads, t.price_payloads)


# ---------------------------------------------------------------- dimension


def dim_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_current(_t(spark, base_dir).item_versions)


def dim_seed_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_seed_unknown(_t(spark, base_dir).item_versions)


def dim_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_as_of(_t(spark, base_dir).item_versions)


def item_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.item_change_log(_t(spark, base_dir).item_versions)


def dim_validity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_validity_check(_t(spark, base_dir).item_versions)


def delisted_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return D.delisted_items(t.item_versions, t.catalog_payloads)


def catalog_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.catalog_snapshot_diff(_t(spark, base_dir).catalog_payloads)


def _next_run(t: Tables):
    dim = t.item_versions
    items, run_ts = D.next_catalog_run(t.catalog_payloads, dim)
    return dim, items, run_ts


def scd2_detect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active versions the next accepted catalog run changes."""
    dim, items, _ = _next_run(_t(spark, base_dir))
    return D.scd2_detect_changes(dim, items)


def scd2_expire(spark: SparkSession, base_dir: str) -> DataFrame:
    dim, items, run_ts = _next_run(_t(spark, base_dir))
    return D.scd2_expire(dim, items, run_ts)


def scd2_insert_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    dim, items, run_ts = _next_run(_t(spark, base_dir))
    return D.scd2_insert_versions(dim, items, run_ts)


def dim_rebuild_from_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_rebuild_from_catalog(_t(spark, base_dir).catalog_payloads)


# ---------------------------------------------------------------- facts


def fact_filter_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return FA.fact_filter_keys(_t(spark, base_dir).price_landing)


def fact_lookup_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FA.fact_lookup_dimension(t.price_landing, t.item_versions)


def fact_new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FA.fact_new_rows(t.price_landing, t.price_facts)


def landing_first_write(spark: SparkSession, base_dir: str) -> DataFrame:
    return FA.landing_first_write(_t(spark, base_dir).price_landing)


def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return K.surrogate_keys_for_new_prices(t.price_landing, t.price_facts)


def fact_with_version(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FA.fact_with_version(t.price_facts, t.item_versions)


def fact_version_at_window(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FA.fact_version_at_window(t.price_facts, t.item_versions)


def unmatched_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FA.unmatched_items(t.price_facts, t.item_versions)


def fact_relabel_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return FA.fact_relabel_dedup(_t(spark, base_dir).price_facts)


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return C.check_not_null(t.item_versions, t.price_facts)


def check_unique_key(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return C.check_unique_key(t.item_versions, t.price_facts)


def check_one_active_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.check_one_active_version(_t(spark, base_dir).item_versions)


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return C.check_foreign_key(t.price_facts, t.item_versions)


def check_fact_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.check_fact_grain(_t(spark, base_dir).price_facts)


def check_int_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.check_int_range(_t(spark, base_dir).price_landing)


# ---------------------------------------------------------------- feed health


def landing_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.landing_corrections(_t(spark, base_dir).price_landing)


def feed_stall_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.feed_stall_windows(_t(spark, base_dir).price_landing)


def window_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.window_coverage(_t(spark, base_dir).price_landing)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.late_arrivals(_t(spark, base_dir).price_landing)


def fact_reconcile_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FD.fact_reconcile_landing(t.price_landing, t.price_facts)


# ---------------------------------------------------------------- marts


def mart_margin_after_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return MA.mart_margin_after_tax(t.price_facts, t.item_versions)


def mart_volume_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.mart_volume_filter(_t(spark, base_dir).price_facts)


def mart_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.mart_price_trend(_t(spark, base_dir).price_facts)


def latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.latest_price(_t(spark, base_dir).price_facts)


def hourly_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.hourly_price_bars(_t(spark, base_dir).price_facts)


def daily_item_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.daily_item_summary(_t(spark, base_dir).price_facts)


def top_margin_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return MA.top_margin_items(t.price_facts, t.item_versions)


def member_split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return MA.member_split_summary(t.price_facts, t.item_versions)


def price_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.price_volatility(_t(spark, base_dir).price_facts)


def price_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.price_spike_alerts(_t(spark, base_dir).price_facts)


def price_forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.price_forward_fill(_t(spark, base_dir).price_facts)


def item_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.item_name_lookup(_t(spark, base_dir).item_versions)


def price_change_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.price_change_ranking(_t(spark, base_dir).price_facts)


def volume_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.volume_top_items(_t(spark, base_dir).price_facts)


def trading_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.trading_sessions(_t(spark, base_dir).price_facts)


def item_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.item_name_collisions(_t(spark, base_dir).item_versions)


def market_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return MK.market_price_index(_t(spark, base_dir).price_facts)


def flip_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return MK.flip_backtest(t.price_facts, t.item_versions)


def flip_board(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FL.flip_board(t.price_facts, t.item_versions)


def flip_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FL.flip_plan(t.price_facts, t.item_versions)


def buy_limit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FL.buy_limit_coverage(t.price_facts, t.item_versions)


def item_liquidity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.item_liquidity_daily(_t(spark, base_dir).price_facts)


def limit_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FL.limit_change_impact(t.price_facts, t.item_versions)


def flip_success_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return FM.flip_success_model(_t(spark, base_dir).price_facts)


def payload_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return DR.payload_field_profile(t.catalog_payloads, t.price_payloads)


def dim_version_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return DR.dim_version_churn(t.catalog_payloads, t.item_versions)


# ---------------------------------------------------------------- writing jobs
#
# These copy nothing back into ``base_dir``: each run works in a fresh folder
# under ``spark.checkpoint.dir`` and returns what it stored.


def _mart(spark: SparkSession, base_dir: str, name: str, facts: bool = True, **options) -> tuple[PL.Mart, Tables]:
    t = _t(spark, base_dir)
    mart = PL.Mart(spark, new_work_dir(spark, name), **options)
    mart.bootstrap(dim=t.item_versions, facts=t.price_facts if facts else None)
    return mart, t


def catalog_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog intake into a fresh store; quarantined payloads kept beside it."""
    t = _t(spark, base_dir)
    loc = new_work_dir(spark, "catalog_ingest")
    return PL.ingest_catalog(t.catalog_payloads, loc)


def price_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    loc = new_work_dir(spark, "price_ingest")
    return PL.ingest_prices(t.price_payloads, loc)


def stage_catalog_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.stage_catalog_reload(_t(spark, base_dir).catalog_payloads, new_work_dir(spark, "stage_catalog"))


def stage_prices_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.stage_prices_reload(_t(spark, base_dir).price_payloads, new_work_dir(spark, "stage_prices"))


def scd2_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return PL.scd2_merge_store(t.item_versions, t.catalog_payloads, new_work_dir(spark, "scd2_merge"))


def fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, t = _mart(spark, base_dir, "fact_load")
    return PL.fact_load_store(mart, t.price_landing)


def fact_load_relabelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed runs under a new entity label; windows stored under the old one are not stored again."""
    mart, t = _mart(spark, base_dir, "fact_load_relabelled", any_label=True, labels=("stg_market", "stg_prices_5m"))
    return PL.fact_load_store(mart, t.price_landing)


def fact_apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices that the source corrected later, with the numbers before and after."""
    mart, t = _mart(spark, base_dir, "fact_apply_corrections")
    return CO.apply_corrections(mart, t.price_landing)


def mart_rollback(spark: SparkSession, base_dir: str, since: dt.datetime = dt.datetime(2026, 3, 9, 10)) -> DataFrame:
    """What undoing every load since a bad one changes in the mart."""
    mart, _ = _mart(spark, base_dir, "mart_rollback")
    return CO.rollback(mart, since)


def fact_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly totals of each item after every landed price run has been loaded."""
    mart, t = _mart(spark, base_dir, "fact_hourly_rollup")
    rollup = HourlyRollup(mart)
    rollup.load(t.price_landing)
    return rollup.read()


def mart_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The facts of a mart after its doubled versions, doubled prices and unmatched prices are mended."""
    mart, _ = _mart(spark, base_dir, "mart_repair")
    return repair.mart_repair(mart)


def mart_load(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, t = _mart(spark, base_dir, "mart_load")
    try:
        return PL.mart_load(mart, t.catalog_payloads, t.price_landing)
    except C.IntegrityError as e:
        if not set(e.failed) <= {"oversize_volume", "duplicate_active_version"}:  # these two refuse the run, others are faults
            raise
        return spark.createDataFrame([], PL.schemas.PRICE_FACTS)


def full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, t = _mart(spark, base_dir, "full_run")
    return PL.full_run(mart, t.catalog_payloads, t.price_payloads)


def scheduled_mart_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each landed catalog run and price fetch in a mart kept by a scheduled job."""
    mart, t = _mart(spark, base_dir, "scheduled_mart_runs")
    return run_scheduled(mart, t.catalog_payloads, t.price_payloads)


def mart_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, t = _mart(spark, base_dir, "mart_backfill")
    return PL.mart_backfill(mart, t.catalog_payloads, t.price_landing)


def fact_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, _ = _mart(spark, base_dir, "fact_retention")
    return PL.fact_retention(mart)


def fact_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, _ = _mart(spark, base_dir, "fact_compaction")
    return PL.fact_compaction(mart)


# ---------------------------------------------------------------- approximate and models


def approx_spread_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_spread_quantiles(_t(spark, base_dir).price_facts)


def approx_distinct_items_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_distinct_items_daily(_t(spark, base_dir).price_facts)


def approx_heavy_volume_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_heavy_volume_items(_t(spark, base_dir).price_facts)


def item_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.item_return_correlation(_t(spark, base_dir).price_facts)


def price_forecast_next_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.price_forecast_next_window(_t(spark, base_dir).price_facts)


def item_price_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.item_price_clusters(_t(spark, base_dir).price_facts)


def price_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return AN.price_anomaly_scores(t.price_facts, t.item_versions)
