"""Type-2 dimension rules on small made-up catalogs, and the replay against run-by-run merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import dim_rows, ts
from tickmart import schemas
from tickmart.operators import dimension as D

OPEN = ts(schemas.OPEN_END)
T_SEED = ts("2026-01-01 00:00:00")
R1 = ts("2026-03-12 00:00:00")
R2 = ts("2026-03-13 00:00:00")
R3 = ts("2026-03-14 00:00:00")


def staged(spark, rows):
    """Rows ``(item_id, item_name, is_member, ge_limit, value)`` of one catalog run."""
    return spark.createDataFrame(rows, "item_id bigint, item_name string, is_member boolean, ge_limit int, value bigint")


def seed_dim(spark):
    return dim_rows(spark, [
        (-1, ts("2000-01-01 23:00:00"), OPEN, -1, "Default item", False, 9999, 9999, True,
         "MANUAL", "MANUAL", ts("2000-01-01 23:00:00"), ts("2000-01-01 23:00:00")),
        (1, T_SEED, OPEN, 10, "Bronze bar", False, None, 5, True,
         "stg_market", "stg_catalog", T_SEED, T_SEED),
        (2, T_SEED, OPEN, 20, "Iron bar", True, 100, None, True,
         "stg_market", "stg_catalog", T_SEED, T_SEED),
        (3, T_SEED, OPEN, 30, "Steel bar", False, 50, 7, True,
         "stg_market", "stg_catalog", T_SEED, T_SEED),
    ])


def by_key(df):
    return {r.item_surr_id: r for r in df.collect()}


def test_null_rules_and_delisted_items(spark):
    dim = seed_dim(spark)
    run = staged(spark, [
        (10, "Bronze bar", False, None, 5),      # NULL limit stays NULL: no change
        (20, "Iron bar", True, 100, 12),         # NULL value becomes 12: a change
        (40, "Mithril bar", True, 10, 30),       # new item
        # item 30 is missing from the run and must stay active
    ])
    out = by_key(D.scd2_merge(dim, run, R1))
    assert out[1].is_active and out[1].ta_update_dt == T_SEED
    assert not out[2].is_active and out[2].end_dt == R1 and out[2].ta_update_dt == R1
    assert out[3].is_active and out[3].end_dt == OPEN
    new = {r.item_src_id: r for r in out.values() if r.item_surr_id > 3}
    assert sorted(new) == [20, 40]
    assert new[20].item_surr_id == 4 and new[40].item_surr_id == 5
    assert new[20].start_dt == R1 and new[20].end_dt == OPEN and new[20].value == 12
    assert new[40].source_system == "stg_market" and new[40].ta_insert_dt == R1


def test_trailing_space_and_case_are_changes(spark):
    dim = seed_dim(spark)
    run = staged(spark, [(10, "Bronze bar ", False, None, 5), (20, "iron bar", True, 100, None)])
    changed = {r.item_src_id for r in D.scd2_detect_changes(dim, run).collect()}
    assert changed == {10, 20}


def test_revert_makes_three_versions(spark):
    runs = [(R1, [(30, "Steel bar (new)", False, 50, 7)]), (R2, [(30, "Steel bar", False, 50, 7)])]
    dim = sequential(spark, seed_dim(spark), runs)
    versions = dim.where("item_src_id = 30").orderBy("start_dt").collect()
    assert [v.item_name for v in versions] == ["Steel bar", "Steel bar (new)", "Steel bar"]
    assert [v.is_active for v in versions] == [False, False, True]
    assert versions[0].end_dt == versions[1].start_dt == R1
    assert versions[1].end_dt == versions[2].start_dt == R2


def sequential(spark, dim, runs):
    for run_ts, rows in runs:
        dim = D.scd2_merge(dim, staged(spark, rows), run_ts).cache()
    return dim


def test_replay_equals_run_by_run_merges(spark):
    runs = [
        (R1, [(10, "Bronze bar", False, 1, 5), (40, "Mithril bar", True, 10, 30), (30, "Steel bar", False, 50, 7)]),
        (R2, [(10, "Bronze bar", False, None, 5), (40, "Mithril bar", True, 10, 30), (50, "Rune bar", None, None, None)]),
        (R3, [(10, "Bronze bar", False, 1, 5), (20, "Iron bar", True, 100, None), (50, "Rune bar", True, None, None)]),
    ]
    base = seed_dim(spark)
    want = sequential(spark, base, runs)
    obs = spark.createDataFrame(
        [(r, *row) for r, rows in runs for row in rows],
        "run_ts timestamp_ntz, item_id bigint, item_name string, is_member boolean, ge_limit int, value bigint",
    )
    got = D.replay_catalog_runs(base, obs)
    cols = schemas.DIM_COLUMNS
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(
        tuple(r) for r in want.select(*cols).collect()
    )


def test_replay_equals_merges_where_an_item_has_two_active_versions(spark):
    seed = seed_dim(spark)
    twin = seed.where("item_src_id = 30").withColumn("item_surr_id", F.lit(9).cast("bigint")).withColumn("value", F.lit(8).cast("bigint"))
    base = seed.unionByName(twin)
    for value in (7, 8, 9):  # equal to the first, to the second, to neither
        runs = [(R1, [(30, "Steel bar", False, 50, value)]), (R2, [(30, "Steel bar", False, 50, 11)])]
        obs = spark.createDataFrame(
            [(r, *row) for r, rows in runs for row in rows],
            "run_ts timestamp_ntz, item_id bigint, item_name string, is_member boolean, ge_limit int, value bigint",
        )
        got, want = D.replay_catalog_runs(base, obs), sequential(spark, base, runs)
        cols = schemas.DIM_COLUMNS
        assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_seed_unknown_is_idempotent(spark):
    empty = D.empty_dim(spark)
    once = D.dim_seed_unknown(empty).cache()
    twice = D.dim_seed_unknown(once)
    assert once.count() == twice.count() == 1
    r = twice.first()
    assert (r.item_surr_id, r.item_src_id, r.ge_limit, r.value) == (-1, -1, 9999, 9999)


def test_as_of_uses_half_open_ranges(spark):
    dim = D.scd2_merge(seed_dim(spark), staged(spark, [(30, "Steel bar (new)", False, 50, 7)]), R1).cache()
    at_boundary = {r.item_src_id: r.item_surr_id for r in D.dim_as_of(dim, R1).collect()}
    before = {r.item_src_id: r.item_surr_id for r in D.dim_as_of(dim, R1 - dt.timedelta(microseconds=1)).collect()}
    assert at_boundary[30] == 4 and before[30] == 3
    assert D.dim_validity_check(dim).where(F.col("item_src_id") == 30).count() == 0
