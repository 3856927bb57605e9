"""Models trained on stored prices: next-window forecast and item clusters.

Training statistics are distributed aggregations; only model parameters (a few
numbers, or k centroids) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.plans.marts import _vol, first_inserted
from tickmart.session import cut


def _mid() -> Column:
    return (F.col("avg_high_price").cast("double") + F.col("avg_low_price").cast("double")) / 2.0


# ---------------------------------------------------------------- forecast

LAGS = 12
BLENDS = [0.0, 0.25, 0.5, 0.75, 1.0]
SPANS = [3, 6, 12]


def _with_history(rows: DataFrame) -> DataFrame:
    """Add the item's previous ``LAGS`` mids (never the row's own window or later)."""
    w = Window.partitionBy("item_src_id").orderBy("ts")
    out = rows
    for i in range(1, LAGS + 1):
        out = out.withColumn(f"_m{i}", F.lag("mid", i).over(w))
    return out


def _candidate(span: int, blend: float) -> Column:
    """blend * last mid + (1 - blend) * mean of the last ``span`` available mids."""
    lags = [F.col(f"_m{i}") for i in range(1, span + 1)]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in lags), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), 1.0).otherwise(0.0) for c in lags), F.lit(0.0))
    mean = total / count
    return F.lit(blend) * F.col("_m1") + F.lit(1.0 - blend) * mean


def price_forecast_next_window(facts: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Forecast each item's next mid price from earlier windows only.

    Candidates blend the last mid with a trailing mean; the blend and span are
    chosen by mean relative error on windows before ``cutoff`` (default: the
    start of the last stored day), the last-mid baseline being one candidate.
    Output covers windows at or after ``cutoff`` that have an earlier mid.
    """
    base = first_inserted(facts).where(
        F.col("avg_high_price").isNotNull() & F.col("avg_low_price").isNotNull()
    ).select("item_src_id", "ts", _mid().alias("mid")).where(F.col("mid") > 0)
    if cutoff is None:
        cutoff = facts.select(F.date_trunc("day", F.max("ts")).cast("timestamp_ntz")).scalar()
    hist = _with_history(base).where(F.col("_m1").isNotNull())
    grid = [(s, b) for s in SPANS for b in BLENDS]
    train = hist.where(F.col("ts") < cutoff)
    errs = train.agg(*[
        F.avg(F.abs(_candidate(s, b) - F.col("mid")) / F.col("mid")).alias(f"e_{s}_{int(b * 100)}")
        for s, b in grid
    ]).first()
    best = (1, 1.0)
    if errs is not None:
        scored = [(errs[f"e_{s}_{int(b * 100)}"], s, b) for s, b in grid if errs[f"e_{s}_{int(b * 100)}"] is not None]
        if scored:
            _, s, b = min(scored, key=lambda t: (t[0], -t[2], t[1]))
            best = (s, b)
    pred = _candidate(*best)
    return hist.where(F.col("ts") >= cutoff).select(
        "item_src_id", "ts", pred.alias("predicted_mid"), F.col("mid").alias("actual_mid")
    )


# ---------------------------------------------------------------- clusters


def item_features(facts: DataFrame, min_windows: int = 12) -> DataFrame:
    """Standardised ``f1..f3`` per item: log price level, log volume, two-sided share."""
    rows = first_inserted(facts)
    both = F.col("avg_high_price").isNotNull() & F.col("avg_low_price").isNotNull()
    per = rows.groupBy("item_src_id").agg(
        F.count_if(both).alias("_n2"),
        F.count("*").alias("_n"),
        F.avg(F.when(both, _mid())).alias("_mid"),
        F.avg(_vol("high_price_volume") + _vol("low_price_volume")).alias("_vol"),
    ).where(F.col("_n2") >= min_windows)
    raw = per.select(
        "item_src_id",
        F.ln("_mid").alias("r1"),
        F.ln(F.lit(1.0) + F.col("_vol")).alias("r2"),
        (F.col("_n2") / F.col("_n")).alias("r3"),
    )
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in ("r1", "r2", "r3")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("r1", "r2", "r3")]).first()
    out = raw
    for i, c in enumerate(("r1", "r2", "r3"), start=1):
        m, s = stats[f"m{c}"], stats[f"s{c}"]
        z = (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
        out = out.withColumn(f"f{i}", z.cast("double"))
    return out.select("item_src_id", "f1", "f2", "f3")


def _assign(df: DataFrame, centers: list[tuple[float, float, float]]) -> DataFrame:
    d2 = [
        (F.col("f1") - c[0]) ** 2 + (F.col("f2") - c[1]) ** 2 + (F.col("f3") - c[2]) ** 2
        for c in centers
    ]
    best = F.least(*[F.struct(d.alias("d"), F.lit(i).alias("k")) for i, d in enumerate(d2)]) if len(d2) > 1 \
        else F.struct(d2[0].alias("d"), F.lit(0).alias("k"))
    return df.withColumn("_b", best).select("item_src_id", "f1", "f2", "f3",
                                            F.col("_b.k").cast("int").alias("cluster"),
                                            F.sqrt(F.col("_b.d")).alias("dist"))


def item_price_clusters(facts: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means of items on standardised features, iterated to a fixed point.

    Spark ML's k-means|| gives the start; Lloyd rounds then run until no item
    changes cluster, so every centroid is the mean of its members and no item
    is nearer another centroid. Every round lowers the distances' sum, so they end.
    With fewer distinct points than ``k`` each gets a cluster. Only the k centroids
    travel to the driver.
    """
    feats = item_features(facts).transform(cut)
    distinct = feats.select("f1", "f2", "f3").distinct().count()
    if distinct <= 1:  # one cluster at the only point, or none
        return _assign(feats, [tuple(r) for r in feats.select("f1", "f2", "f3").limit(1).collect()] or [(0.0, 0.0, 0.0)])
    k = min(k, distinct)
    vec = VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while True:
        assigned = _assign(feats, centers).transform(cut)
        means = {r["cluster"]: (r["a"], r["b"], r["c"]) for r in assigned.groupBy("cluster").agg(
            F.avg("f1").alias("a"), F.avg("f2").alias("b"), F.avg("f3").alias("c")).collect()}
        if len(means) < len(centers):
            # an emptied centroid restarts at the point farthest from its own centroid
            far = assigned.orderBy(F.col("dist").desc(), "item_src_id").select("f1", "f2", "f3").first()
            for i in range(len(centers)):
                if i not in means:
                    means[i] = (far["f1"], far["f2"], far["f3"])
                    break
            centers = [means.get(i, centers[i]) for i in range(len(centers))]
            continue
        new_centers = [means[i] for i in range(len(centers))]
        # a fixed point: recomputing the means no longer moves any centroid
        if all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
               for c1, c2 in zip(centers, new_centers) for a, b in zip(c1, c2)):
            break
        centers = new_centers
    return _assign(feats, centers)
