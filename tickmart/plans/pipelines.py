"""Load pipelines that write: intake, staging, dimension merge, fact loads, upkeep.

Each pipeline validates before it writes, writes the dimension before the facts,
and is safe to retry: dimension versions are complete-or-absent, fact appends
skip stored windows, and intake tables are keyed by delivery id. Working sets
that are read after a write are cut from their lineage with ``checkpoint()`` in
the shared checkpoint folder, because a lazy plan over a table that has just
grown would be recomputed against the new contents.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import ntz
from tickmart.operators import checks as C
from tickmart.operators import dimension as D
from tickmart.operators import facts as FA
from tickmart.sinks import LABELLED_WINDOW, WINDOW, FactTable, SnapshotTable, exists, make_dirs, quarantine
from tickmart.sources import payloads as P
from tickmart.session import cut

M = schemas.MEASURES
# What became of each catalog run and price fetch, and how the mart stood before the job run that took it in.
LEDGER = schemas.columns(
    "feed string, loaded_at timestamp_ntz, status string, n_closed bigint, n_opened bigint, n_facts bigint, n_unmatched bigint, "
    "n_payloads bigint, job bigint, dim_before bigint, id_before bigint"
)


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


# ---------------------------------------------------------------- intake


def ingest_catalog(payloads: DataFrame, location: str) -> DataFrame:
    """Parse catalog payloads, quarantine bad ones, store typed item rows once.

    Stores ``items/`` and ``quarantine/`` under ``location``; a delivery already
    stored (same ``batch_id``) is skipped, so rerunning over the same input
    changes nothing. Returns the stored item rows.
    """
    spark = payloads.sparkSession
    parsed = P.parse_catalog(payloads).transform(cut)
    quarantine(spark, f"{location}/quarantine", P.quarantine_catalog(parsed))
    items = P.catalog_entries(parsed)
    path = f"{location}/items"
    if exists(spark, path):
        done = spark.read.parquet(path).select("batch_id").distinct()
        items = items.join(done, "batch_id", "left_anti")
    items.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def ingest_prices(payloads: DataFrame, location: str) -> DataFrame:
    """Parse price payloads, quarantine bad ones with their reason, store rows once."""
    spark = payloads.sparkSession
    parsed = P.parse_prices(payloads).transform(cut)
    quarantine(spark, f"{location}/quarantine", P.quarantine_prices(parsed))
    rows = P.price_entries(parsed)
    path = f"{location}/prices"
    if exists(spark, path):
        done = spark.read.parquet(path).select("batch_id").distinct()
        rows = rows.join(done, "batch_id", "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- staging


def latest_nonempty_run(rows: DataFrame) -> DataFrame:
    """Rows of the latest ``loaded_at`` that has any: what replaying runs in order leaves."""
    last = rows.select(F.max("loaded_at")).scalar()
    return rows.where(F.col("loaded_at") == last)


def stage_catalog_reload(payloads: DataFrame, location: str) -> DataFrame:
    """Item staging after all catalog runs; an empty run leaves staging as it was."""
    spark = payloads.sparkSession
    table = SnapshotTable(spark, f"{location}/stg_items", schemas.STG_ITEMS_SCHEMA)
    rows = latest_nonempty_run(P.catalog_flatten(payloads)).select(*schemas.STG_ITEMS_SCHEMA.fieldNames())
    table.reload_if_rows(rows)
    return table.read_or(spark.createDataFrame([], schemas.STG_ITEMS_SCHEMA))


def stage_prices_reload(payloads: DataFrame, location: str) -> DataFrame:
    """Price staging after all fetches; each non-empty fetch replaces it, never appends."""
    spark = payloads.sparkSession
    table = SnapshotTable(spark, f"{location}/stg_prices", schemas.STG_PRICES_SCHEMA)
    rows = latest_nonempty_run(P.price_snapshot_flatten(payloads)).select(*schemas.STG_PRICES_SCHEMA.fieldNames())
    table.reload_if_rows(rows)
    return table.read_or(spark.createDataFrame([], schemas.STG_PRICES_SCHEMA))


# ---------------------------------------------------------------- stores


class Mart:
    """The dimension (versioned snapshots) and the fact table under one folder.

    Each dimension version carries the time of the last catalog run merged into it, so
    scheduled loads, backfills and streams may take turns on one mart: each merges only
    later runs. A catalog that lands after a later one was merged is out of date and
    stays out.

    ``labels`` are the source system and entity stamped on new facts. An item's window is
    stored once under each pair of labels; with ``any_label`` once whatever the labels, so
    a feed that was given new ones cannot be loaded again.
    """

    RUN_LABEL = "%Y%m%dT%H%M%S%f"

    def __init__(self, spark: SparkSession, location: str, any_label: bool = False,
                 labels: tuple[str, str] = (schemas.FACT_SOURCE_SYSTEM, schemas.FACT_SOURCE_ENTITY)):
        self.spark = spark
        self.location = location.rstrip("/")
        self.labels = labels
        self.grain = WINDOW if any_label else LABELLED_WINDOW
        self.in_force = SnapshotTable(spark, f"{self.location}/in_force", schemas.columns("folder string"))
        known = self.in_force.read()
        self._open(known.first()[0] if known is not None else "")

    def _open(self, folder: str) -> None:
        self.tables = self.location + folder
        self.dim_table = SnapshotTable(self.spark, f"{self.tables}/dim_items", schemas.ITEM_VERSIONS)
        self.facts = FactTable(self.spark, f"{self.tables}/fact_prices")
        self.ledger = SnapshotTable(self.spark, f"{self.tables}/ledger", LEDGER)

    def replace(self, dim: DataFrame, facts: DataFrame, back_to: dt.datetime | None = None) -> None:
        """Store both tables anew and switch every later reader to them at once.

        What was merged and recorded so far stays known, but for runs at or after ``back_to``. The
        old tables are never read again.
        """
        folder, label = f"/tables-{uuid.uuid4().hex[:8]}", self.dim_table.latest_label()
        if back_to is not None and label and self.merged_until() >= back_to:
            label = (back_to - dt.timedelta(microseconds=1)).strftime(self.RUN_LABEL)
        new = Mart.__new__(Mart)
        new.spark, new.location = self.spark, self.location
        new._open(folder)
        new.dim_table.write(dim, label)
        make_dirs(self.spark, f"{new.tables}/loaded/{label}")
        new.facts.bootstrap(facts)
        new.facts.give_out(self.facts.max_id())
        if self.facts.first_kept is not None:
            new.facts.drop_dates_before(self.facts.first_kept)
        if (known := self.ledger.read()) is not None:
            known = known if back_to is None else known.where(F.col("loaded_at") < ntz(back_to))
            new.ledger.write(known.withColumns({c: F.lit(None).cast("bigint") for c in ("dim_before", "id_before")}), new.state())
        self.in_force.write(self.spark.createDataFrame([(folder,)], self.in_force.schema))
        self._open(folder)

    def state(self) -> str:
        """The dimension version and the last fact id as they are now, as a label."""
        return f"D{self.dim_table.versions()[-1]}F{self.facts.max_id()}"

    def refused_fetches(self) -> DataFrame:
        """Times of the price fetches that were refused."""
        known = self.ledger.read_or(self.spark.createDataFrame([], LEDGER))
        return known.where("feed = 'prices' AND status = 'rejected'").select("loaded_at")

    def dim(self) -> DataFrame | None:
        return self.dim_table.read()

    def merged_until(self) -> dt.datetime | None:
        """Time of the last catalog run in the dimension; None before any."""
        label = self.dim_table.latest_label()
        return dt.datetime.strptime(label.rstrip("P"), self.RUN_LABEL) if label else None

    def later_runs(self, payloads: DataFrame) -> DataFrame:
        """Payloads that landed after the last merged run.

        A run whose prices were to follow but did not, because the load stopped, comes
        again: merging it twice changes nothing.
        """
        until, label = self.merged_until(), self.dim_table.latest_label()
        if until is None:
            return payloads
        stopped = label.endswith("P") and not exists(self.spark, f"{self.tables}/loaded/{label}")
        return payloads.where(F.col("loaded_at") >= ntz(until) if stopped else F.col("loaded_at") > ntz(until))

    def store_dim(self, dim: DataFrame, until: dt.datetime) -> None:
        """Write the dimension as it stands after the catalog run of ``until``."""
        self.dim_table.write(dim, until.strftime(self.RUN_LABEL))

    def store_run(self, dim: DataFrame, facts: DataFrame, until: dt.datetime) -> DataFrame:
        """Write the dimension after the run of ``until``, then append its facts; returns these."""
        label = until.strftime(self.RUN_LABEL) + "P"
        self.dim_table.write(dim, label)
        added = self.append(facts)
        make_dirs(self.spark, f"{self.tables}/loaded/{label}")
        return added

    def new_facts(self, rows: DataFrame, lookup) -> DataFrame:
        """Facts to append for runs ``(run_ts, item_id, ts, measures)``; reads only the dates they touch.

        ``lookup`` adds ``item_surr_id`` to the rows that are not stored yet.
        """
        rows = FA.fact_filter_keys(rows)
        dates = rows.agg(F.collect_set(F.to_date("ts"))).first()[0]
        stored = self.facts.read_dates(dates)
        if self.grain == LABELLED_WINDOW:
            stored = FA.price_rows(stored, self.labels)
        stored = stored.select(F.col("item_src_id").alias("item_id"), "ts")
        fresh = FA.resolve_new_facts(rows, stored).transform(cut)
        # numbered first: numbering reads its rows twice, and would look them up twice
        found = lookup(FA.number_facts(fresh, self.facts.max_id())).transform(cut)
        return FA.to_fact_rows(found, self.labels)

    def append(self, facts: DataFrame) -> DataFrame:
        """Append what ``new_facts`` found, but for facts stored since; returns those appended."""
        return self.facts.append_new(facts, self.grain, compared=True)

    def bootstrap(self, dim: DataFrame | None = None, facts: DataFrame | None = None,
                  run_ts="2000-01-01 00:00:00") -> None:
        """Create missing tables from existing history, seeding the unknown member."""
        if self.dim_table.latest_path() is None:
            base = dim if dim is not None else D.empty_dim(self.spark)
            self.dim_table.write(D.dim_seed_unknown(base, run_ts))
        if facts is not None and not self.facts.partitions():
            self.facts.bootstrap(facts)


def scd2_merge_store(dim: DataFrame, payloads: DataFrame, location: str) -> DataFrame:
    """Merge the next accepted catalog run and write the result as a new dimension version."""
    spark = dim.sparkSession
    table = SnapshotTable(spark, f"{location}/dim_items", schemas.ITEM_VERSIONS)
    items, run_ts = D.next_catalog_run(payloads, dim)
    merged = D.scd2_merge(dim, items, run_ts)
    table.write(merged)
    return table.read()


def mart_load(mart: Mart, catalog_payloads: DataFrame, landing: DataFrame) -> DataFrame:
    """One incremental run: merge the next catalog run, then load the latest price run.

    The next run is the earliest acceptable one after the last that the mart has merged.
    The price run is the landing rows of the latest ``loaded_at`` not after the
    catalog run's time; its facts get that time and the merged dimension.
    Validates keys, references and grain first; on a violation nothing is
    written and :class:`~tickmart.operators.checks.IntegrityError` is raised.
    Returns the facts appended (none on a retry that finds them stored).
    """
    spark = mart.spark
    dim = mart.dim()
    items, run_ts_col = D.next_catalog_run(mart.later_runs(catalog_payloads), dim)
    run_ts = _scalar(spark.range(1).select(run_ts_col))
    if run_ts is None:
        return spark.createDataFrame([], schemas.PRICE_FACTS)
    t = ntz(run_ts)
    merged = D.scd2_merge(dim, items, t).transform(cut)
    last = landing.where(F.col("loaded_at") <= t).select(F.max("loaded_at")).scalar()
    run = FA.fact_filter_keys(landing.where(F.col("loaded_at") == last))
    new = mart.new_facts(
        run.select(t.alias("run_ts"), "item_id", "ts", *M), lambda rows: FA.attach_active_surrogate(rows, merged)
    )

    reopened_twice = C.check_one_active_version(merged).join(
        merged.where(F.col("is_active") & (F.col("start_dt") == t)).select("item_src_id"), "item_src_id", "left_semi"
    )
    C.assert_clean(
        oversize_volume=C.check_int_range(run),
        duplicate_active_version=reopened_twice,
        dim_nulls=C.nonzero_nulls(C.null_counts(merged, "dim", C.DIM_REQUIRED)),
        fact_nulls=C.nonzero_nulls(C.null_counts(new, "fact", C.FACT_REQUIRED)),
        dim_key=C.repeated_keys(merged, "dim_pk", ["item_surr_id"]),
        fact_key=C.repeated_keys(new, "fact_nk", C.FACT_NATURAL_KEY),
        fact_reference=C.check_foreign_key(new, merged),
    )
    return mart.store_run(merged, new, run_ts)


def full_run(mart: Mart, catalog_payloads: DataFrame, price_payloads: DataFrame) -> DataFrame:
    """Raw payloads to mart: stage a price fetch and its catalog run, merge, append.

    The fetch is the earliest with any valid entry after the last run merged into the mart;
    the catalog run is the latest accepted one not after it; both land at the fetch's time. Invalid payloads go
    to quarantine. A fetch with a volume that does not fit the fact table is refused
    whole: it is recorded, the tables stay as they were, and the next run goes on with the
    fetch after it. Returns the facts appended.
    """
    spark = mart.spark
    loc = mart.location
    parsed_prices = P.parse_prices(price_payloads).transform(cut)
    parsed_catalog = P.parse_catalog(catalog_payloads).transform(cut)
    quarantine(spark, f"{loc}/quarantine_prices", P.quarantine_prices(parsed_prices))
    quarantine(spark, f"{loc}/quarantine_catalog", P.quarantine_catalog(parsed_catalog))

    entries = mart.later_runs(P.price_entries(parsed_prices))
    # passed over as long as it does not fit: a fetch that is delivered anew may
    refused = FA.oversize_runs(entries, "loaded_at").join(mart.refused_fetches(), "loaded_at", "left_semi")
    entries = entries.join(refused, "loaded_at", "left_anti")
    run_ts = _scalar(entries.select(F.min("loaded_at")))
    if run_ts is None:
        return spark.createDataFrame([], schemas.PRICE_FACTS)
    t = ntz(run_ts)
    fetch = entries.where(F.col("loaded_at") == t)
    if not C.check_int_range(fetch).isEmpty():
        refused = fetch.select(F.lit("prices").alias("feed"), "loaded_at", F.lit("rejected").alias("status")).distinct()
        mart.ledger.write(mart.ledger.read_or(spark.createDataFrame([], LEDGER)).unionByName(refused, allowMissingColumns=True))
        return spark.createDataFrame([], schemas.PRICE_FACTS)

    dim = mart.dim()
    items, _ = D.latest_catalog_run_before(catalog_payloads, dim, t)
    SnapshotTable(spark, f"{loc}/stg_items", schemas.STG_ITEMS_SCHEMA).reload_if_rows(
        items.select(*schemas.STG_ITEMS_SCHEMA.fieldNames())
    )
    SnapshotTable(spark, f"{loc}/stg_prices", schemas.STG_PRICES_SCHEMA).reload_if_rows(
        fetch.select(*schemas.STG_PRICES_SCHEMA.fieldNames())
    )
    merged = D.scd2_merge(dim, items, t).transform(cut)
    rows = fetch.select(t.alias("run_ts"), "item_id", "ts", *M)
    new = mart.new_facts(rows, lambda rows: FA.attach_active_surrogate(rows, merged))
    C.assert_clean(
        dim_key=C.repeated_keys(merged, "dim_pk", ["item_surr_id"]),
        fact_key=C.repeated_keys(new, "fact_nk", C.FACT_NATURAL_KEY),
        fact_reference=C.check_foreign_key(new, merged),
    )
    return mart.store_run(merged, new, run_ts)


def fact_load_store(mart: Mart, landing: DataFrame) -> DataFrame:
    """Load every landed run (rows sharing ``loaded_at``) in time order; returns new facts.

    Runs load against the current dimension. Stored windows are skipped, and a run with
    an oversize volume stores nothing.
    """
    rows = landing.select(F.col("loaded_at").alias("run_ts"), "item_id", "ts", *M)
    dim = mart.dim()
    return mart.append(mart.new_facts(rows, lambda fresh: FA.attach_active_surrogate(fresh, dim)))


# ---------------------------------------------------------------- backfill


def mart_backfill(mart: Mart, catalog_payloads: DataFrame, landing: DataFrame) -> DataFrame:
    """Replay the catalog runs and price runs not yet in the mart, in time order.

    Catalog runs merge declaratively (one window per item over its runs); each price fact
    takes the version active at its run's time through an interval join, a catalog run
    winning a tie. The dimension is stored first, with the time it has reached. A restart
    merges only later runs and finds in the stored versions when each was active, so it
    adds the missing facts as an undisturbed run would have. Rejected runs are recorded
    with their reason. Returns the facts appended.
    """
    later = mart.later_runs(catalog_payloads)
    until = _scalar(later.select(F.max("loaded_at")))
    price_runs = landing.select(F.col("loaded_at").alias("run_ts"), "item_id", "ts", *M)
    refused = FA.oversize_runs(FA.fact_filter_keys(price_runs)).select(
        F.lit("prices").alias("kind"), "run_ts", F.lit("oversize_volume").alias("reason")
    )
    if until is not None:
        obs, judged = D.accepted_observations(later, mart.dim())
        merged = D.replay_catalog_runs(mart.dim(), obs).transform(cut)
        C.assert_clean(
            dim_key=C.repeated_keys(merged, "dim_pk", ["item_surr_id"]),
            dim_nulls=C.nonzero_nulls(C.null_counts(merged, "dim", C.DIM_REQUIRED)),
        )
        refused = refused.unionByName(
            judged.where(~F.col("accepted")).select(F.lit("catalog").alias("kind"), "run_ts", "reason")
        )
    rejected = f"{mart.location}/backfill_rejected"
    if exists(mart.spark, rejected):
        refused = refused.join(mart.spark.read.parquet(rejected), ["kind", "run_ts"], "left_anti")
    refused.write.mode("append").parquet(rejected)
    if until is not None:
        mart.store_dim(merged, until)

    activity = D.version_activity(mart.dim_table.read(mart.dim_table.versions()[0]), mart.dim())
    return mart.append(mart.new_facts(price_runs, lambda fresh: D.surrogate_at(fresh, activity, "run_ts")))


# ---------------------------------------------------------------- upkeep


def retention_cutoff(as_of, keep_days: int) -> dt.date:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return as_of.date() - dt.timedelta(days=keep_days)


def fact_retention(mart: Mart, as_of="2026-03-10 00:00:00", keep_days: int = 3) -> DataFrame:
    """Drop whole date partitions older than ``as_of - keep_days``; returns the kept facts."""
    mart.facts.drop_dates_before(retention_cutoff(as_of, keep_days))
    return mart.facts.read()


def fact_compaction(mart: Mart) -> DataFrame:
    """Rewrite the fact table into few files per date and switch readers over at once."""
    mart.facts.compact()
    return mart.facts.read()
