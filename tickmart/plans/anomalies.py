"""Find stored prices that look wrong: manipulation, slipped digits, swapped or broken feeds.

Nobody has labelled wrong prices, so the detector learns from copies of stored prices that it
spoils itself. What counts as far off follows from how much the market's prices move, and a
history without errors gives hardly any alarms.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import log_odds
from tickmart.operators.facts import price_rows
from tickmart.session import cut

SIDES = ["high", "low"]
SLIPS = [0.1, 0.2, 0.33, 0.5, 2.0, 3.0, 5.0, 10.0]  # what a spoiled copy's price is multiplied by
NEARBY_DAYS = 2
FEATURES = ["worst", "worst_log", "least_log", "spread_log"]


def _log(price: Column) -> Column:
    """Logarithm of a price; one of zero or less counts as half a coin."""
    return F.when(price.isNotNull(), F.ln(F.greatest(price.cast("double"), F.lit(0.5))))


def _middle(values: Column) -> Column:
    return F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def usual_prices(rows: DataFrame) -> DataFrame:
    """Per item, day and side: the usual log price around that day, and how far prices stray from it.

    Each day is summed up once; the window over an item only holds a row a day. Medians over
    the days nearby keep a spoiled day from becoming its own standard.
    """
    days = rows.groupBy("item_src_id", "day").agg(*[
        F.percentile_approx(_log(F.col(f"avg_{s}_price")), [0.25, 0.5, 0.75], 1000).alias(s) for s in SIDES
    ])
    nearby = Window.partitionBy("item_src_id").orderBy("day").rowsBetween(-NEARBY_DAYS, NEARBY_DAYS)
    days = days.select("item_src_id", "day", *[F.collect_list(s).over(nearby).alias(s) for s in SIDES])
    for s in SIDES:
        level = _middle(F.transform(s, lambda q: q[1]))
        days = days.withColumn(f"{s}_level", level)
        within = _middle(F.transform(s, lambda q: (q[2] - q[0]) / 2))
        between = _middle(F.transform(s, lambda q: F.abs(q[1] - F.col(f"{s}_level"))))
        rounding = F.exp(-F.col(f"{s}_level"))  # a coin more or less, as a share of the price
        days = days.withColumn(f"{s}_stray", within + between + rounding + 0.005)
    return days.drop(*SIDES)


def _features(rows: DataFrame) -> DataFrame:
    """How far each price, and the gap between both sides, is from usual."""
    off = {s: F.col(s) - F.col(f"{s}_level") for s in SIDES}
    strays = {s: F.coalesce(F.abs(off[s]) / F.col(f"{s}_stray"), F.lit(0.0)) for s in SIDES}
    gap = F.coalesce(F.abs(off["high"] - off["low"]) / F.greatest("high_stray", "low_stray"), F.lit(0.0))
    return rows.withColumns({
        "worst": F.greatest(*strays.values()),
        "worst_log": F.log1p(F.greatest(*strays.values())),
        "least_log": F.log1p(F.least(*strays.values())),
        "spread_log": F.log1p(gap),
    })


def _spoiled(rows: DataFrame) -> DataFrame:
    """A copy of each row with one price, or both, multiplied by one of ``SLIPS``."""
    pick = F.xxhash64("price_5m_id", F.lit("slip"))
    slip = F.ln(F.element_at(F.array(*map(F.lit, SLIPS)), (F.pmod(pick, F.lit(len(SLIPS))) + 1).cast("int")))
    which = F.pmod(F.shiftright(pick, 8), F.lit(3))  # 0: high, 1: low, 2: both
    changed = {s: F.col(s).isNotNull() & (which != 1 - i) for i, s in enumerate(SIDES)}
    moved = {s: F.when(changed[s], F.col(s) + slip).otherwise(F.col(s)) for s in SIDES}
    return rows.where(changed["high"] | changed["low"]).withColumns(moved)


def train(sample: DataFrame) -> LogisticRegressionModel | None:
    """Learn to tell stored prices from spoiled copies; None without any price.

    Both classes are equally large, so the few stored prices that are wrong themselves hardly count.
    No coefficient is below zero: a price further off never looks better.
    """
    examples = sample.withColumn("label", F.lit(0.0)).unionByName(_spoiled(sample).withColumn("label", F.lit(1.0)))
    examples = cut(_features(examples).select("label", *FEATURES))
    if examples.where("label = 1").isEmpty():
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    return LogisticRegression(
        maxIter=100, regParam=1e-6, family="binomial", lowerBoundsOnCoefficients=Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    ).fit(vectors)


def price_anomaly_scores(facts: DataFrame, dim: DataFrame, expected_share: float = 0.001, training_rows: int = 1_000_000) -> DataFrame:
    """The probability that each stored price is wrong, and whether it is more likely wrong than right.

    ``expected_share`` is the share of wrong prices to expect before looking at them. A window
    without any price scores as low as a usual one. ``ge_limit`` is the buy limit of the linked version.
    The classifier sees about ``training_rows`` prices at most, chosen by a hash of their id; what is
    usual for an item comes from all of its prices.
    """
    stored = price_rows(facts).withColumn("day", F.to_date("ts"))
    usual = cut(usual_prices(stored))
    rows = stored.join(usual, ["item_src_id", "day"]).withColumns({s: _log(F.col(f"avg_{s}_price")) for s in SIDES})
    share = training_rows / max(stored.count(), 1)
    model = train(rows.where(F.pmod(F.xxhash64("price_5m_id"), F.lit(1_000_000_000)) < share * 1_000_000_000))
    if model is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        odds = F.exp(F.least(log_odds(model, FEATURES), F.lit(500.0))) * expected_share / (1 - expected_share)
        scored = _features(rows).withColumn("score", odds / (1 + odds))
    limits = dim.where(F.col("item_surr_id") != schemas.UNKNOWN_SURR_ID).select("item_surr_id", "ge_limit").dropDuplicates(["item_surr_id"])
    return scored.join(limits, "item_surr_id", "left").select(
        "price_5m_id", "item_src_id", "ts", "score", (F.col("score") > 0.5).alias("is_suspicious"), "ge_limit"
    )
