"""Fact loads on made-up runs: first write wins, oversize runs are refused, reloads add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import catalog_body, dim_rows, item, landing, payloads, price_body, ts
from tickmart import schemas
from tickmart.operators import checks as C
from tickmart.operators import dimension as D
from tickmart.plans import pipelines as PL
from tickmart.session import new_work_dir

OPEN = ts(schemas.OPEN_END)
SEED = ts("2026-01-01 00:00:00")
W1 = ts("2026-03-16 00:00:00")
W2 = ts("2026-03-16 00:05:00")
L1 = ts("2026-03-16 00:06:10")
L2 = ts("2026-03-16 00:08:40")
L3 = ts("2026-03-16 00:11:10")
BIG = 2**31  # one more than the fact table's 32-bit volume column holds


def small_dim(spark):
    return dim_rows(spark, [
        (1, SEED, OPEN, 10, "Bronze bar", False, 100, 5, True, "stg_market", "stg_catalog", SEED, SEED),
        (2, SEED, OPEN, 20, "Iron bar", True, 50, 9, True, "stg_market", "stg_catalog", SEED, SEED),
    ])


def fresh_mart(spark, name):
    mart = PL.Mart(spark, new_work_dir(spark, name))
    mart.bootstrap(dim=small_dim(spark))
    return mart


def test_first_write_wins_and_reload_adds_nothing(spark):
    rows = landing(spark, [
        (100, 10, 500, 480, 3, 4, W1, L1),
        (100, 20, None, 900, 0, 2, W1, L1),        # NULL price loads as NULL
        (100, 99, 7, 6, 1, 1, W1, L1),             # item not in the dimension: unknown member
        (100, None, 1, 1, 1, 1, W1, L1),           # NULL item id: dropped
        (101, 10, 510, 470, 8, 8, W1, L2),         # refetch of a stored window: ignored
        (101, 10, 520, 490, 5, 5, W2, L2),
        (102, 20, 1, 1, BIG, 1, W2, L3),           # oversize volume: the whole run is refused
        (102, 10, 2, 2, 1, 1, ts("2026-03-16 00:10:00"), L3),
    ])
    mart = fresh_mart(spark, "test-fact-load")
    first = {(r.item_src_id, r.ts): r for r in PL.fact_load_store(mart, rows).collect()}
    assert sorted(first) == [(10, W1), (10, W2), (20, W1), (99, W1)]
    assert first[(10, W1)].avg_high_price == 500 and first[(10, W1)].ta_insert_dt == L1
    assert first[(20, W1)].avg_high_price is None and first[(20, W1)].item_surr_id == 2
    assert first[(99, W1)].item_surr_id == schemas.UNKNOWN_SURR_ID
    assert sorted(r.price_5m_id for r in first.values()) == [1, 2, 3, 4]
    assert first[(10, W2)].price_5m_id == 4  # the later run numbers after the earlier one

    assert PL.fact_load_store(mart, rows).count() == 0
    assert mart.facts.read().count() == 4


def test_mart_load_refuses_oversize_run_and_writes_nothing(spark):
    mart = fresh_mart(spark, "test-mart-load")
    before = mart.dim_table.versions()
    catalog = payloads(spark, [(1, catalog_body([item(10, 100, name="Bronze bar", value=6)]), L3)])
    rows = landing(spark, [(102, 10, 1, 1, BIG, 1, W2, L2)])
    with pytest.raises(C.IntegrityError):
        PL.mart_load(mart, catalog, rows)
    assert mart.dim_table.versions() == before
    assert mart.facts.read().count() == 0


def test_mart_load_merges_then_loads_on_one_clock(spark):
    mart = fresh_mart(spark, "test-mart-clock")
    catalog = payloads(spark, [(1, catalog_body([item(10, 100, name="Bronze bar", value=6),
                                                 item(30, 5, name="Steel bar")]), L3)])
    rows = landing(spark, [(101, 10, 5, 4, 1, 1, W2, L2), (101, 30, 9, 8, 1, 1, W2, L2)])
    new = {r.item_src_id: r for r in PL.mart_load(mart, catalog, rows).collect()}
    dim = mart.dim().where(F.col("is_active")).collect()
    active = {r.item_src_id: r for r in dim}
    assert active[10].start_dt == L3 and active[10].value == 6
    assert new[10].item_surr_id == active[10].item_surr_id
    assert new[30].item_surr_id == active[30].item_surr_id
    assert {r.ta_insert_dt for r in new.values()} == {L3}
    assert PL.mart_load(mart, catalog, rows).count() == 0


def test_full_run_refuses_an_oversize_fetch_and_leaves_the_mart_as_it_was(spark):
    mart = fresh_mart(spark, "test-full-run")
    before = mart.dim_table.versions()
    catalog = payloads(spark, [(1, catalog_body([item(10, 100, name="Bronze bar", value=6)]), L1)])
    prices = payloads(spark, [(2, price_body(W1, {10: {"highPriceVolume": BIG, "lowPriceVolume": 1}}), L1)])
    assert PL.full_run(mart, catalog, prices).count() == 0
    assert mart.dim_table.versions() == before and mart.facts.read().count() == 0
    fitting = payloads(spark, [(2, price_body(W1, {10: {"highPriceVolume": 5, "lowPriceVolume": 1}}), L1)])
    assert PL.full_run(mart, catalog, fitting).count() == 1


def test_kept_mart_takes_each_catalog_run_once_whichever_job_merges_it(spark):
    runs = [(L1, 6), (L2, 7), (L3, 8), (ts("2026-03-16 00:13:40"), 9)]
    catalog = [(k, catalog_body([item(10, 100, name="Bronze bar", value=v)]), at) for k, (at, v) in enumerate(runs)]
    prices = [(k, 10, 5, 4, 1, 1, at.replace(second=0), at) for k, (at, _) in enumerate(runs)]
    mart = fresh_mart(spark, "test-kept-mart")
    assert PL.mart_load(mart, payloads(spark, catalog[:2]), landing(spark, prices[:2])).count() == 1
    assert mart.merged_until() == L1
    assert PL.mart_load(mart, payloads(spark, catalog[:2]), landing(spark, prices[:2])).count() == 1
    assert mart.merged_until() == L2
    assert PL.mart_backfill(mart, payloads(spark, catalog[:3]), landing(spark, prices[:3])).count() == 1
    assert PL.mart_backfill(mart, payloads(spark, catalog[:3]), landing(spark, prices[:3])).count() == 0
    assert PL.mart_load(mart, payloads(spark, catalog), landing(spark, prices)).count() == 1

    versions = mart.dim().where("item_src_id = 10").orderBy("start_dt").collect()
    assert [(v.start_dt, v.value) for v in versions] == [(SEED, 5), *runs]
    assert [v.end_dt for v in versions] == [*(at for at, _ in runs), OPEN]
    assert D.dim_validity_check(mart.dim()).count() == 0
    linked = {r.ta_insert_dt: r.item_surr_id for r in mart.facts.read().collect()}
    assert linked == {v.start_dt: v.item_surr_id for v in versions[1:]}


def test_load_stopped_between_dimension_and_facts_is_completed_by_the_next(spark, monkeypatch):
    mart = fresh_mart(spark, "test-stopped-load")
    catalog = payloads(spark, [(1, catalog_body([item(10, 100, name="Bronze bar", value=6)]), L2)])
    rows = landing(spark, [(1, 10, 5, 4, 1, 1, W1, L1)])

    def stop(facts):
        raise OSError("stopped for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(mart, "append", stop)
        PL.mart_load(mart, catalog, rows)
    assert mart.merged_until() == L2 and mart.facts.read().count() == 0
    (fact,) = PL.mart_load(mart, catalog, rows).collect()
    assert (fact.price_5m_id, fact.item_surr_id, fact.ta_insert_dt) == (1, 3, L2)
    assert mart.dim().where("item_src_id = 10").count() == 2


def test_backfill_stopped_after_the_dimension_links_facts_to_the_versions_of_their_time(spark, monkeypatch):
    mart = fresh_mart(spark, "test-stopped-backfill")
    catalog = payloads(spark, [(k, catalog_body([item(10, 100, name="Bronze bar", value=v)]), at)
                               for k, (at, v) in enumerate([(L2, 6), (L3, 7)])])
    rows = landing(spark, [(1, 10, 5, 4, 1, 1, W1, L1), (2, 10, 5, 4, 1, 1, W2, L2)])

    def stop(facts):
        raise OSError("stopped for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(mart, "append", stop)
        PL.mart_backfill(mart, catalog, rows)
    linked = {r.ts: r.item_surr_id for r in PL.mart_backfill(mart, catalog, rows).collect()}
    assert linked == {W1: 1, W2: 3}


def test_relabelled_feed_is_stored_again_only_where_labels_are_part_of_the_grain(spark):
    mart = fresh_mart(spark, "test-labels")
    rows = landing(spark, [(1, 10, 5, 4, 1, 1, W1, L1)])
    assert PL.fact_load_store(mart, rows).count() == 1
    feed = ("stg_market", "renamed_feed")
    assert PL.fact_load_store(PL.Mart(spark, mart.location, any_label=True, labels=feed), rows).count() == 0
    (fact,) = PL.fact_load_store(PL.Mart(spark, mart.location, labels=feed), rows).collect()
    assert (fact.source_system, fact.source_entity) == feed and fact.price_5m_id == 2


def forget_tables(spark):
    """Leave the session catalog as a new process finds it."""
    for t in spark.catalog.listTables():
        if t.name.startswith("tickmart_facts_"):
            spark.sql(f"DROP TABLE {t.name}")


def test_retention_and_compaction_outlast_the_session(spark):
    days = [ts(f"2026-03-{d} 00:00:00") for d in (10, 14, 16)]
    mart = fresh_mart(spark, "test-upkeep")
    PL.fact_load_store(mart, landing(spark, [(1, 10, 5, 4, 1, 1, day, L1) for day in days]))
    assert PL.fact_retention(mart, as_of="2026-03-16 12:00:00", keep_days=3).count() == 2
    assert PL.fact_compaction(mart).count() == 2
    again = landing(spark, [(2, 20, 5, 4, 1, 1, W2, L2), (2, 10, 5, 4, 1, 1, days[0], L2)])
    assert PL.fact_load_store(mart, again).count() == 1  # the dropped day stays out

    forget_tables(spark)
    reopened = PL.Mart(spark, mart.location)
    assert {(r.item_src_id, r.ts) for r in reopened.facts.read().collect()} == {(10, days[1]), (10, days[2]), (20, W2)}
    ids = [r.price_5m_id for r in reopened.facts.read().collect()]
    assert len(set(ids)) == 3 and reopened.facts.max_id() >= max(ids)


def test_loads_read_only_the_stored_dates_they_touch(spark):
    mart = fresh_mart(spark, "test-pruning")
    plan = mart.facts.read_dates([W1.date()])._jdf.queryExecution().toString()
    assert "ts_date" in plan.split("PartitionFilters: ", 1)[1].split("]", 1)[0]


def test_each_row_gets_the_version_active_at_its_time_without_being_grouped(spark):
    versions = spark.createDataFrame(
        [(10, 1, None, L2), (10, 2, L2, None), (10, 3, L2, None), (20, 4, L3, None)],
        "item_src_id bigint, item_surr_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz",
    )
    rows = spark.createDataFrame([(10, L1), (10, L1), (10, L2), (20, L2), (30, L3)], "item_id bigint, run_ts timestamp_ntz")
    got = D.surrogate_at(rows, versions).collect()
    assert sorted(tuple(r) for r in got) == [(10, L1, 1), (10, L1, 1), (10, L2, 3), (20, L2, -1), (30, L3, -1)]


def test_new_facts_appended_twice_are_stored_once(spark):
    mart = PL.Mart(spark, new_work_dir(spark, "append-twice"))
    dim = small_dim(spark)
    mart.bootstrap(dim=dim)
    rows = spark.createDataFrame([(L1, 10, W1, 5, 4, 1, 1), (L1, 20, W1, 7, 6, 1, 1)],
                                 "run_ts timestamp_ntz, item_id bigint, ts timestamp_ntz, avg_high_price bigint, "
                                 "avg_low_price bigint, high_price_volume bigint, low_price_volume bigint")
    new = mart.new_facts(rows, lambda fresh: PL.FA.attach_active_surrogate(fresh, dim))
    assert mart.append(new).count() == 2
    assert mart.append(new).count() == 0
    assert sorted(r.price_5m_id for r in mart.facts.read().collect()) == [1, 2]
