"""Type-2 item dimension: change detection, expiry, new versions, replay.

Single-run merge (``scd2_*``) follows the loader's three statements: close the
active versions a catalog run changes, then open a version for every staged item
left without an active one. ``replay_catalog_runs`` applies many runs at once
declaratively: per item, its observations across runs are ordered with a window,
and a version opens wherever the attributes differ from the previous observation.
That equals merging the runs one by one, because an item absent from a run keeps
its active version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import differs, ntz, open_end
from tickmart.operators.keys import assign_sequential_ids, max_id_or_zero
from tickmart.session import cut
from tickmart.sources import payloads as P

ITEM_COLS = ["item_id", *schemas.TRACKED]


def dim_current(dim: DataFrame) -> DataFrame:
    """Active versions (``is_active`` true), unknown member and duplicates included."""
    return dim.where(F.col("is_active"))


def active_surrogate(dim: DataFrame) -> DataFrame:
    """One row per item: the largest surrogate key among its active versions."""
    return dim_current(dim).groupBy("item_src_id").agg(F.max("item_surr_id").alias("item_surr_id"))


def unknown_member(spark, run_ts) -> DataFrame:
    u = schemas.UNKNOWN_ITEM
    row = spark.range(1).select(
        F.lit(u["item_surr_id"]).cast("bigint").alias("item_surr_id"),
        ntz(u["start_dt"]).alias("start_dt"),
        ntz(u["end_dt"]).alias("end_dt"),
        F.lit(u["item_src_id"]).cast("bigint").alias("item_src_id"),
        F.lit(u["item_name"]).alias("item_name"),
        F.lit(u["is_member"]).alias("is_member"),
        F.lit(u["ge_limit"]).cast("int").alias("ge_limit"),
        F.lit(u["value"]).cast("bigint").alias("value"),
        F.lit(u["is_active"]).alias("is_active"),
        F.lit(u["source_system"]).alias("source_system"),
        F.lit(u["source_entity"]).alias("source_entity"),
        ntz(run_ts).alias("ta_insert_dt"),
        ntz(run_ts).alias("ta_update_dt"),
    )
    return row


def dim_seed_unknown(dim: DataFrame, run_ts="2026-03-12 00:00:00") -> DataFrame:
    """Add the unknown member -1 unless a row with surrogate key -1 exists."""
    seed = unknown_member(dim.sparkSession, run_ts)
    missing = seed.join(dim.select("item_surr_id"), "item_surr_id", "left_anti")
    return dim.unionByName(missing)


def empty_dim(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.ITEM_VERSIONS)


# ---------------------------------------------------------------- one run


def scd2_detect_changes(dim: DataFrame, items: DataFrame) -> DataFrame:
    """Active versions whose tracked attributes differ from the staged item.

    NULL equals NULL, NULL versus a value differs, text compares exactly.
    """
    d = dim_current(dim).alias("d")
    s = items.select(*ITEM_COLS).alias("s")
    cond = [F.col("d.item_src_id") == F.col("s.item_id"), differs("d", "s", schemas.TRACKED)]
    return d.join(s, cond, "left_semi").select("item_surr_id", "item_src_id")


def scd2_expire(dim: DataFrame, items: DataFrame, run_ts) -> DataFrame:
    """Close changed active versions at ``run_ts``; every other row is unchanged."""
    run_ts = ntz(run_ts)
    changed = scd2_detect_changes(dim, items).select("item_surr_id", F.lit(True).alias("_changed"))
    j = dim.join(changed, "item_surr_id", "left")
    hit = F.col("_changed").isNotNull()
    return j.select(
        *[
            F.when(hit, run_ts).otherwise(F.col(c)).alias(c) if c in ("end_dt", "ta_update_dt")
            else F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
            else F.col(c)
            for c in schemas.DIM_COLUMNS
        ]
    )


def _new_version_rows(rows: DataFrame, start: Column, end: Column, update: Column) -> DataFrame:
    return rows.select(
        "item_surr_id",
        start.alias("start_dt"),
        end.alias("end_dt"),
        F.col("item_id").alias("item_src_id"),
        *schemas.TRACKED,
        (end == open_end()).alias("is_active"),
        F.lit(schemas.DIM_SOURCE_SYSTEM).alias("source_system"),
        F.lit(schemas.DIM_SOURCE_ENTITY).alias("source_entity"),
        start.alias("ta_insert_dt"),
        update.alias("ta_update_dt"),
    )


def _item_id_buckets():
    return F.floor(F.col("item_id") / (1 << 20)), [F.floor(F.col("item_id") / 1024)]


def scd2_insert_versions(dim: DataFrame, items: DataFrame, run_ts) -> DataFrame:
    """New versions for staged items with no active version left after expiry.

    Surrogate keys continue after the dimension's largest key, in item id order.
    """
    run_ts = ntz(run_ts)
    changed = scd2_detect_changes(dim, items).select("item_surr_id")
    still_active = dim_current(dim).join(changed, "item_surr_id", "left_anti").select(
        F.col("item_src_id").alias("item_id")
    )
    rows = items.select(*ITEM_COLS).join(still_active, "item_id", "left_anti")
    coarse, fine = _item_id_buckets()
    rows = assign_sequential_ids(
        rows, ["item_id"], "item_surr_id", max_id_or_zero(dim, "item_surr_id"), coarse, fine
    )
    return _new_version_rows(rows, run_ts, open_end(), run_ts)


def scd2_merge(dim: DataFrame, items: DataFrame, run_ts) -> DataFrame:
    """One catalog run as a type-2 merge: expired rows plus new versions."""
    return scd2_expire(dim, items, run_ts).unionByName(scd2_insert_versions(dim, items, run_ts))


# ---------------------------------------------------------------- runs


def catalog_run_facts(payloads: DataFrame):
    """Parsed entries and per-run static judgement of catalog payloads.

    Returns ``(entries, runs)``: entries ``(run_ts, item_id, attrs)`` of valid
    payloads and runs ``(run_ts, static_ok, has_repeats, consistent_repeats)``.
    """
    parsed = P.parse_catalog(payloads)
    entries = P.catalog_entries(parsed).withColumnRenamed("loaded_at", "run_ts")
    runs = parsed.groupBy(F.col("loaded_at").alias("run_ts")).agg(
        F.bool_or(~F.col("valid")).alias("_bad"),
        F.sum(F.when(F.col("valid"), F.size("elements")).otherwise(0)).alias("_n"),
        F.bool_or(F.exists(F.coalesce("elements", F.array()), lambda e: e["id"].isNull())).alias("_null"),
    )
    reps = (
        entries.where(F.col("item_id").isNotNull())
        .groupBy("run_ts", "item_id")
        .agg(F.count("*").alias("_c"), F.count_distinct(F.struct(*schemas.TRACKED)).alias("_v"))
        .where("_c > 1")
        .groupBy("run_ts")
        .agg(F.bool_and(F.col("_v") == 1).alias("consistent_repeats"))
        .withColumn("has_repeats", F.lit(True))
    )
    runs = runs.join(reps, "run_ts", "left").select(
        "run_ts",
        (~F.col("_bad") & ~F.col("_null") & (F.col("_n") > 0)).alias("static_ok"),
        F.coalesce("has_repeats", F.lit(False)).alias("has_repeats"),
        F.coalesce("consistent_repeats", F.lit(True)).alias("consistent_repeats"),
    )
    return entries, runs


def parsed_run_facts(payloads: DataFrame):
    """:func:`catalog_run_facts` materialised once, so later plans do not parse the JSON again."""
    entries, runs = catalog_run_facts(payloads)
    return cut(entries), cut(runs)


def repeats_match_active(entries: DataFrame, dim: DataFrame) -> DataFrame:
    """Runs whose repeated ids all equal their active version in ``dim``.

    Returns ``(run_ts, repeats_ok)`` for runs that have repeated ids.
    """
    rep_keys = (
        entries.where(F.col("item_id").isNotNull())
        .groupBy("run_ts", "item_id").count().where("count > 1").drop("count")
    )
    rep = entries.join(rep_keys, ["run_ts", "item_id"], "left_semi").alias("s")
    act = dim_current(dim).alias("d")
    j = rep.join(act, F.col("s.item_id") == F.col("d.item_src_id"), "left")
    bad = F.col("d.item_surr_id").isNull() | differs("d", "s", schemas.TRACKED)
    return j.groupBy(F.col("s.run_ts").alias("run_ts")).agg((~F.bool_or(bad)).alias("repeats_ok"))


def accepted_runs(payloads: DataFrame, dim: DataFrame, facts=None) -> DataFrame:
    """Catalog runs that may touch ``dim`` as it stands: ``(run_ts)``.

    ``facts``: the ``(entries, runs)`` of :func:`catalog_run_facts`, when the
    caller has already parsed ``payloads``.
    """
    entries, runs = facts if facts is not None else catalog_run_facts(payloads)
    checked = runs.join(repeats_match_active(entries, dim), "run_ts", "left")
    ok = F.col("static_ok") & (~F.col("has_repeats") | F.coalesce("repeats_ok", F.lit(False)))
    return checked.where(ok).select("run_ts")


def next_catalog_run(payloads: DataFrame, dim: DataFrame):
    """Items and time of the earliest catalog run accepted against ``dim``.

    Returns ``(items, run_ts)`` where ``run_ts`` is a scalar-subquery Column
    (NULL, and ``items`` empty, when no run is accepted).
    """
    facts = parsed_run_facts(payloads)
    entries = facts[0]
    run_ts = accepted_runs(payloads, dim, facts).select(F.min("run_ts")).scalar()
    items = entries.where(F.col("run_ts") == run_ts).select(*ITEM_COLS, F.col("run_ts").alias("loaded_at"))
    return items, run_ts


def latest_catalog_run_before(payloads: DataFrame, dim: DataFrame, until: Column):
    """Items and time of the latest accepted catalog run at or before ``until``."""
    facts = parsed_run_facts(payloads)
    entries = facts[0]
    run_ts = accepted_runs(payloads, dim, facts).where(F.col("run_ts") <= until).select(F.max("run_ts")).scalar()
    items = entries.where(F.col("run_ts") == run_ts).select(*ITEM_COLS, F.col("run_ts").alias("loaded_at"))
    return items, run_ts


# ---------------------------------------------------------------- replay


def replay_catalog_runs(dim: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge many accepted catalog runs into ``dim`` in ``run_ts`` order.

    ``observations``: ``(run_ts, item_id, attrs)`` rows of accepted runs (equal
    copies are collapsed). The result equals merging run by run: new keys continue
    after ``dim``'s largest key in ``(run_ts, item_id)`` order, and of several active
    versions of an item those that differ from the first run close at it. Shuffles by
    item only; an item holds at most one observation per run.
    """
    obs = observations.select("run_ts", *ITEM_COLS).distinct()
    wv = Window.partitionBy("item_id").orderBy("run_ts")
    changed = F.lit(False)
    for c in schemas.TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(wv))
    seq = obs.withColumn("_first", F.lag(F.lit(1)).over(wv).isNull()).withColumn("_changed", changed)

    # the first run that names an item meets its active versions, of which there may be several
    met = dim.alias("d").join(
        seq.where("_first").alias("s"), F.col("d.item_src_id") == F.col("s.item_id"), "left"
    ).select("d.*", F.col("s.run_ts").alias("_met"), differs("d", "s", schemas.TRACKED).alias("_stale"))
    matched = met.where(F.col("is_active") & F.col("_met").isNotNull() & ~F.col("_stale")).select(
        F.col("item_src_id").alias("item_id"), F.lit(True).alias("_matched")
    ).distinct()
    opens = seq.join(matched, "item_id", "left").where(
        F.when(F.col("_first"), F.col("_matched").isNull()).otherwise(F.col("_changed"))
    ).select("run_ts", *ITEM_COLS)
    opens = opens.withColumn("_next", F.lead("run_ts").over(wv))
    opens = assign_sequential_ids(
        opens,
        ["run_ts", "item_id"],
        "item_surr_id",
        max_id_or_zero(dim, "item_surr_id"),
        coarse=F.col("run_ts"),
        fine=[F.floor(F.col("item_id") / 1024)],
    )
    end = F.coalesce(F.col("_next"), open_end())
    new_rows = _new_version_rows(opens, F.col("run_ts"), end, F.coalesce(F.col("_next"), F.col("run_ts")))

    first_open = opens.groupBy(F.col("item_id").alias("item_src_id")).agg(F.min("run_ts").alias("_opened"))
    old = met.join(first_open, "item_src_id", "left").withColumn(
        "_close", F.when(F.col("_stale"), F.col("_met")).otherwise(F.col("_opened"))
    )
    hit = F.col("is_active") & F.col("_close").isNotNull()
    closed_old = old.select(
        *[
            F.when(hit, F.col("_close")).otherwise(F.col(c)).alias(c) if c in ("end_dt", "ta_update_dt")
            else F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
            else F.col(c)
            for c in schemas.DIM_COLUMNS
        ]
    )
    return closed_old.unionByName(new_rows)


def version_activity(first: DataFrame, dim: DataFrame) -> DataFrame:
    """When each version of ``dim`` was the active one, for a mart that began as ``first``.

    Returns ``(item_src_id, item_surr_id, opened_at, closed_at)``. Versions that were
    active in ``first`` have no ``opened_at``: they stood before any run. Versions still
    active have no ``closed_at``. A lookup at time t takes ``opened_at <= t < closed_at``.
    """
    began = first.select("item_surr_id", F.col("is_active").alias("_began")).dropDuplicates(["item_surr_id"])
    merged = F.col("_began").isNull()
    return dim.join(began, "item_surr_id", "left").where(merged | F.col("_began")).select(
        "item_src_id", "item_surr_id",
        F.when(merged, F.col("start_dt")).alias("opened_at"),
        F.when(~F.col("is_active"), F.col("end_dt")).alias("closed_at"),
    )


def surrogate_at(rows: DataFrame, activity: DataFrame, time_col: str = "run_ts") -> DataFrame:
    """Attach the key of the version active at each row's ``time_col`` (largest), else -1.

    An item's few versions are gathered in one list, so each row meets them in one
    join and need not be moved again to pick one.
    """
    version = F.struct("item_surr_id", "opened_at", "closed_at")
    versions = activity.groupBy(F.col("item_src_id").alias("item_id")).agg(F.collect_list(version).alias("_versions"))
    t = F.col(time_col)
    active = F.filter(
        "_versions",
        lambda v: (v["opened_at"].isNull() | (v["opened_at"] <= t)) & (v["closed_at"].isNull() | (v["closed_at"] > t)),
    )
    found = F.array_max(F.transform(active, lambda v: v["item_surr_id"]))
    return rows.join(versions, "item_id", "left").select(
        *rows.columns, F.coalesce(found, F.lit(schemas.UNKNOWN_SURR_ID).cast("bigint")).alias("item_surr_id")
    )


def accepted_observations(payloads: DataFrame, dim: DataFrame, until: Column | None = None):
    """Entries of the catalog runs accepted one by one against an evolving ``dim``.

    Runs failing the static rules are refused. A run with repeated ids is
    accepted only if every copy equals the item's active version at that moment;
    those few runs are decided in time order, each by one small job over the
    items concerned. Returns ``(observations, runs)`` with ``runs`` holding
    ``(run_ts, accepted, reason)``.
    """
    # parse the payloads once: the verdicts, the replay and the callers all reuse them
    entries, runs = parsed_run_facts(payloads)
    if until is not None:
        entries = entries.where(F.col("run_ts") <= until)
        runs = runs.where(F.col("run_ts") <= until)
    plain = runs.where(F.col("static_ok") & ~F.col("has_repeats")).select("run_ts")
    conditional = [
        r["run_ts"]
        for r in runs.where(F.col("static_ok") & F.col("has_repeats") & F.col("consistent_repeats"))
        .orderBy("run_ts").select("run_ts").collect()
    ]
    accepted_extra = []
    for ts in conditional:
        before = plain.union(_ts_frame(entries, accepted_extra)).where(F.col("run_ts") < ntz(ts))
        rep = (
            entries.where(F.col("run_ts") == ntz(ts)).where(F.col("item_id").isNotNull())
            .groupBy("item_id").count().where("count > 1").select("item_id")
        )
        obs_before = entries.join(before, "run_ts", "left_semi").join(rep, "item_id", "left_semi")
        dim_items = dim.join(rep.withColumnRenamed("item_id", "item_src_id"), "item_src_id", "left_semi")
        state = replay_catalog_runs(dim_items, obs_before)
        verdict = repeats_match_active(
            entries.where(F.col("run_ts") == ntz(ts)), state
        ).collect()
        if verdict and verdict[0]["repeats_ok"]:
            accepted_extra.append(ts)
    acc = plain.union(_ts_frame(entries, accepted_extra))
    observations = entries.join(acc, "run_ts", "left_semi")
    reason = (
        F.when(F.col("_acc").isNotNull(), F.lit(None))
        .when(~F.col("static_ok"), "invalid_run")
        .when(~F.col("consistent_repeats"), "repeated_id")
        .otherwise("repeated_id_differs_from_active")
    )
    judged = runs.join(acc.withColumn("_acc", F.lit(True)), "run_ts", "left").select(
        "run_ts", F.col("_acc").isNotNull().alias("accepted"), reason.alias("reason")
    )
    return observations, judged


def _ts_frame(entries: DataFrame, stamps: list) -> DataFrame:
    spark = entries.sparkSession
    if not stamps:
        return entries.select("run_ts").limit(0)
    lits = [ntz(s) for s in stamps]
    return spark.range(1).select(F.explode(F.array(*lits)).alias("run_ts"))


def dim_rebuild_from_catalog(payloads: DataFrame) -> DataFrame:
    """The whole dimension rebuilt from the landed catalog history alone."""
    base = empty_dim(payloads.sparkSession)
    obs, _ = accepted_observations(payloads, base)
    return replay_catalog_runs(base, obs)


# ---------------------------------------------------------------- reports


def dim_as_of(dim: DataFrame, at="2026-03-08 12:00:00") -> DataFrame:
    """Per item, the version valid at ``at`` (``start_dt <= at < end_dt``)."""
    at = ntz(at)
    valid = dim.where((F.col("start_dt") <= at) & (at < F.col("end_dt")))
    # latest start, then largest key, wins; a struct max keeps it one aggregation
    best = valid.groupBy("item_src_id").agg(
        F.max(F.struct("start_dt", "item_surr_id", "end_dt", *schemas.TRACKED)).alias("_v")
    )
    return best.select(
        "item_src_id",
        *[F.col(f"_v.{c}").alias(c) for c in ["item_surr_id", "start_dt", "end_dt", *schemas.TRACKED]],
    )


def _ordered_versions(dim: DataFrame):
    return Window.partitionBy("item_src_id").orderBy("start_dt", "item_surr_id")


def item_change_log(dim: DataFrame) -> DataFrame:
    """For each later version, which tracked attributes changed against its predecessor."""
    w = _ordered_versions(dim)
    d = dim.select("item_surr_id", "item_src_id", "start_dt", *schemas.TRACKED)
    d = d.withColumn("prev_surr_id", F.lag("item_surr_id").over(w))
    for c in schemas.TRACKED:
        d = d.withColumn(f"_p_{c}", F.lag(c).over(w))
    flags = {
        "name_changed": "item_name",
        "member_changed": "is_member",
        "limit_changed": "ge_limit",
        "value_changed": "value",
    }
    return d.where(F.col("prev_surr_id").isNotNull()).select(
        "item_surr_id", "item_src_id", "start_dt", "prev_surr_id",
        *[(~F.col(c).eqNullSafe(F.col(f"_p_{c}"))).alias(n) for n, c in flags.items()],
    )


def dim_validity_check(dim: DataFrame) -> DataFrame:
    """Versions that break the tiling of time: 'empty', 'overlap' or 'gap'."""
    w = _ordered_versions(dim)
    d = dim.select("item_surr_id", "item_src_id", "start_dt", "end_dt").withColumn(
        "_prev_end", F.lag("end_dt").over(w)
    )
    issue = (
        F.when(F.col("end_dt") <= F.col("start_dt"), "empty")
        .when(F.col("_prev_end") > F.col("start_dt"), "overlap")
        .when(F.col("_prev_end") < F.col("start_dt"), "gap")
    )
    return d.select("item_surr_id", "item_src_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def delisted_items(dim: DataFrame, payloads: DataFrame) -> DataFrame:
    """Active items (not -1) missing from the latest catalog run that has elements."""
    parsed = P.parse_catalog(payloads)
    entries = P.catalog_entries(parsed)
    latest = entries.select(F.max("loaded_at")).scalar()
    ids = entries.where((F.col("loaded_at") == latest) & F.col("item_id").isNotNull()).select(
        F.col("item_id").alias("item_src_id")
    )
    return (
        dim_current(dim)
        .where(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID)
        .join(ids, "item_src_id", "left_anti")
        .select("item_surr_id", "item_src_id", "item_name", "start_dt")
    )


def catalog_snapshot_diff(payloads: DataFrame) -> DataFrame:
    """Change feed between consecutive catalog runs: added, dropped, changed ids.

    An id's state in a run is its set of distinct attribute tuples. Runs without
    any usable entry are skipped.
    """
    entries = P.catalog_entries(P.parse_catalog(payloads)).where(F.col("item_id").isNotNull())
    runs = entries.select("loaded_at").distinct()
    run_seq = runs.withColumn(
        "_prev", F.lag("loaded_at").over(Window.orderBy("loaded_at"))
    )
    state = entries.groupBy("loaded_at", "item_id").agg(
        F.array_sort(F.collect_set(F.struct(*schemas.TRACKED))).alias("_state")
    )
    cur = state.join(run_seq, "loaded_at").where(F.col("_prev").isNotNull())
    prev = state.select(
        F.col("loaded_at").alias("_prev"), "item_id", F.col("_state").alias("_pstate")
    )
    # every consecutive pair of counted runs, with the ids of either side
    pairs = run_seq.where(F.col("_prev").isNotNull())
    nxt = pairs.join(prev, "_prev")
    both = cur.select("loaded_at", "_prev", "item_id", "_state").join(
        nxt.select("loaded_at", "_prev", "item_id", "_pstate"), ["loaded_at", "_prev", "item_id"], "full"
    )
    change = (
        F.when(F.col("_pstate").isNull(), "added")
        .when(F.col("_state").isNull(), "dropped")
        .when(~F.col("_state").eqNullSafe(F.col("_pstate")), "changed")
    )
    return both.select("loaded_at", "item_id", change.alias("change")).where(F.col("change").isNotNull())


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the stored tables, for tests.

DIM_CURRENT_SQL = """
SELECT * FROM item_versions WHERE is_active
"""

DIM_SEED_UNKNOWN_SQL = """
SELECT * FROM item_versions
UNION ALL
SELECT -1, TIMESTAMP '2000-01-01 23:00:00', TIMESTAMP '9999-12-31 23:59:59', -1, 'Default item', true,
       9999, 9999, true, 'MANUAL', 'MANUAL', TIMESTAMP '2026-03-12 00:00:00', TIMESTAMP '2026-03-12 00:00:00'
WHERE NOT EXISTS (SELECT 1 FROM item_versions WHERE item_surr_id = -1)
"""

DIM_AS_OF_SQL = """
SELECT item_src_id, item_surr_id, start_dt, end_dt, item_name, is_member, ge_limit, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_src_id ORDER BY start_dt DESC, item_surr_id DESC) AS rn
  FROM item_versions
  WHERE start_dt <= TIMESTAMP '2026-03-08 12:00:00' AND TIMESTAMP '2026-03-08 12:00:00' < end_dt
) WHERE rn = 1
"""

ITEM_CHANGE_LOG_SQL = """
SELECT item_surr_id, item_src_id, start_dt, prev_surr_id,
       item_name IS DISTINCT FROM p_name AS name_changed,
       is_member IS DISTINCT FROM p_member AS member_changed,
       ge_limit IS DISTINCT FROM p_limit AS limit_changed,
       value IS DISTINCT FROM p_value AS value_changed
FROM (
  SELECT *,
    lag(item_surr_id) OVER w AS prev_surr_id, lag(item_name) OVER w AS p_name,
    lag(is_member) OVER w AS p_member, lag(ge_limit) OVER w AS p_limit, lag(value) OVER w AS p_value
  FROM item_versions
  WINDOW w AS (PARTITION BY item_src_id ORDER BY start_dt, item_surr_id)
) WHERE prev_surr_id IS NOT NULL
"""

DIM_VALIDITY_CHECK_SQL = """
SELECT item_surr_id, item_src_id,
  CASE WHEN end_dt <= start_dt THEN 'empty'
       WHEN prev_end > start_dt THEN 'overlap'
       WHEN prev_end < start_dt THEN 'gap' END AS issue
FROM (
  SELECT *, lag(end_dt) OVER (PARTITION BY item_src_id ORDER BY start_dt, item_surr_id) AS prev_end
  FROM item_versions
) WHERE end_dt <= start_dt OR prev_end <> start_dt
"""
