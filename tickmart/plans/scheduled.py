"""A stored mart kept up to date by repeated runs over everything that has landed.

A ledger beside the mart records what became of each catalog run and price fetch. A job
run applies what the ledger lacks, in landing order and in one pass however much it
is. Deliveries may reach the job in any order and in parts: should one be older than
what is recorded, the mart goes back to where it stood before and takes in all later
ones again. So the result never depends on how deliveries were spread over job runs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.operators import checks as C
from tickmart.operators import dimension as D
from tickmart.operators import facts as FA
from tickmart.plans.pipelines import LEDGER, Mart
from tickmart.session import cut
from tickmart.sinks import quarantine
from tickmart.sources import payloads as P

EVENT = ["feed", "loaded_at"]
REPORT = [*EVENT, "status", "n_closed", "n_opened", "n_facts", "n_unmatched"]


def _landed(catalog_payloads: DataFrame, price_payloads: DataFrame) -> DataFrame:
    """Every catalog run and price fetch with its number of payloads."""
    feeds = {"catalog": catalog_payloads, "prices": price_payloads}
    rows = [p.select(F.lit(feed).alias("feed"), "loaded_at", "batch_id") for feed, p in feeds.items()]
    return rows[0].unionByName(rows[1]).groupBy(*EVENT).agg(F.count_distinct("batch_id").alias("n_payloads"))


def _go_back(mart: Mart, known: DataFrame, first: Column) -> DataFrame:
    """Take the mart back to before the job run that recorded anything from ``first`` on; returns what stays recorded."""
    when = F.struct("loaded_at", "feed")
    job, dim_before, id_before = known.where(when >= first).select(F.min(F.struct("job", "dim_before", "id_before")).alias("s")).first()["s"]
    if dim_before is None:
        raise C.IntegrityError("a delivery is older than the last repair of the mart, which cannot be undone")
    mart.ledger.write(known.where(F.col("job") < job), f"D{dim_before}F{id_before}R")
    return mart.ledger.read()


def run_scheduled(mart: Mart, catalog_payloads: DataFrame, price_payloads: DataFrame) -> DataFrame:
    """Apply every landed catalog run and price fetch that the mart has not recorded; returns the whole record.

    Both arguments hold all deliveries so far. On equal times the catalog run goes first. A
    refused run is recorded and changes nothing. A job run that stopped halfway is done again by
    the next. No other load may write to the same mart.
    """
    spark = mart.spark
    mart.bootstrap()
    if mart.ledger.latest_label() is None:  # where the first job run starts from, should it stop
        mart.ledger.write(mart.ledger.read_or(spark.createDataFrame([], LEDGER)), mart.state())
    known = mart.ledger.read_or(spark.createDataFrame([], LEDGER))
    landed = cut(_landed(catalog_payloads, price_payloads))
    recorded = known.select(*EVENT, F.col("n_payloads").alias("_n"))
    todo = landed.join(recorded, EVENT, "left").where(F.col("_n").isNull() | (F.col("n_payloads") > F.col("_n")))
    first = todo.select(F.min(F.struct("loaded_at", "feed")).alias("e")).first()["e"]
    if first is None:
        return known.select(*REPORT)
    first = F.struct(F.lit(first["loaded_at"]).cast("timestamp_ntz").alias("loaded_at"), F.lit(first["feed"]).alias("feed"))
    if not known.where(F.struct("loaded_at", "feed") >= first).isEmpty():
        known = _go_back(mart, known, first)

    version, last_id, back = re.fullmatch(r"D(\d+)F(\d+)(R?)", mart.ledger.latest_label() or mart.state()).groups()
    version, last_id = int(version), int(last_id)
    if back:
        mart.facts.rewind(last_id)
    dim = mart.dim_table.read(version)
    events = cut(landed.join(known, EVENT, "left_anti"))

    def new(feed: str, payloads: DataFrame) -> DataFrame:
        return payloads.join(events.where(F.col("feed") == feed).select("loaded_at"), "loaded_at", "left_semi")

    catalogs, prices = new("catalog", catalog_payloads), cut(P.parse_prices(new("prices", price_payloads)))
    quarantine(spark, f"{mart.location}/quarantine_catalog", P.quarantine_catalog(P.parse_catalog(catalogs)))
    quarantine(spark, f"{mart.location}/quarantine_prices", P.quarantine_prices(prices))

    observations, judged = D.accepted_observations(catalogs, dim)
    judged = cut(judged)
    merged = dim
    if not judged.where("accepted").isEmpty():
        merged = D.replay_catalog_runs(dim, observations)
    until = landed.agg(F.max("loaded_at")).first()[0]
    mart.store_dim(merged, until)
    activity = cut(D.version_activity(dim, mart.dim()))

    entries = P.price_entries(prices).select(F.col("loaded_at").alias("run_ts"), "item_id", "ts", *schemas.MEASURES)
    mart.append(mart.new_facts(entries, lambda fresh: D.surrogate_at(fresh, activity)))

    # counted from what is stored, so that a job run done again counts what it had added before
    dates = entries.agg(F.collect_set(F.to_date("ts"))).first()[0]
    added = mart.facts.read_dates(dates).where(F.col("price_5m_id") > last_id).groupBy(F.col("ta_insert_dt").alias("loaded_at")).agg(
        F.count(F.lit(1)).alias("n_facts"), F.count_if(F.col("item_surr_id") == schemas.UNKNOWN_SURR_ID).alias("n_unmatched")
    )
    fetches = entries.groupBy(F.col("run_ts").alias("loaded_at")).agg(F.lit("applied").alias("status"))
    refused = FA.oversize_runs(entries).select(F.col("run_ts").alias("loaded_at"), F.lit(True).alias("refused"))
    fetches = fetches.join(refused, "loaded_at", "left").join(added, "loaded_at", "left").select(
        F.lit("prices").alias("feed"), "loaded_at", F.when(F.col("refused"), "rejected").otherwise("applied").alias("status"), "n_facts", "n_unmatched"
    )
    closed, opened = (
        activity.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("loaded_at")).agg(F.count(F.lit(1)).alias(n))
        for c, n in (("closed_at", "n_closed"), ("opened_at", "n_opened"))
    )
    runs = judged.select(
        F.lit("catalog").alias("feed"), F.col("run_ts").alias("loaded_at"), F.when(F.col("accepted"), "applied").otherwise("rejected").alias("status")
    ).join(closed, "loaded_at", "left").join(opened, "loaded_at", "left")
    job = (known.agg(F.max("job")).first()[0] or 0) + 1
    done = (
        events.join(runs.unionByName(fetches, allowMissingColumns=True), EVENT, "left")
        .fillna("empty", "status").fillna(0, REPORT[3:])
        .withColumns({"job": F.lit(job), "dim_before": F.lit(version), "id_before": F.lit(last_id)})
    )
    mart.ledger.write(known.unionByName(done.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER])), mart.state())
    return mart.ledger.read().select(*REPORT)
