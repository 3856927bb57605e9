"""Signs that a raw feed has changed: its fields, their types, and how many items change at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.session import cut
from tickmart.sources import payloads as P

FIELDS = "map<string,variant>"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
RUN = ["feed", "loaded_at"]


def _json_type(value: Column) -> Column:
    kind = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return (
        F.when(kind.isin("string", "boolean", "object", "array"), kind)
        .when(F.coalesce(kind, F.lit("void")) == "void", "null").otherwise("number")
    )


def payload_field_profile(catalog_payloads: DataFrame, price_payloads: DataFrame) -> DataFrame:
    """How many entries of each landing carry which field, and as what JSON type.

    Payloads are read without a schema, so fields that the loaders ignore or have never seen
    count as well. Of a repeated key the last value counts.
    """
    spark = catalog_payloads.sparkSession
    parsed = F.when(P.is_one_document(F.col("body")), F.try_parse_json("body"))
    listed = F.try_variant_get(parsed, "$", f"array<{FIELDS}>")  # null unless all elements are objects
    keyed = F.map_values(F.try_variant_get(parsed, "$.data", FIELDS))
    entries = {
        "catalog": (catalog_payloads, F.when(~F.exists(listed, lambda e: e.isNull()), listed)),
        "prices": (price_payloads, F.filter(F.transform(keyed, lambda v: F.try_variant_get(v, "$", FIELDS)), lambda e: e.isNotNull())),
    }
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")  # read where a plan is made
    try:
        types = [
            P.distinct_payloads(payloads).select(
                F.lit(feed).alias("feed"), "loaded_at",
                F.transform(found, lambda e: F.transform_values(e, lambda _, v: _json_type(v))).alias("entries"),
            )
            for feed, (payloads, found) in entries.items()
        ]
        landed = cut(types[0].unionByName(types[1]))
    finally:
        spark.conf.set(REPEATED_KEYS, before)
    totals = landed.groupBy(*RUN).agg(F.sum(F.coalesce(F.size("entries"), F.lit(0))).cast("bigint").alias("n_total"))
    fields = landed.select(*RUN, F.explode("entries").alias("e")).select(*RUN, F.explode("e").alias("field", "json_type"))
    return fields.groupBy(*RUN, "field", "json_type").agg(F.count(F.lit(1)).alias("n_entries")).join(totals, RUN)


def dim_version_churn(catalog_payloads: DataFrame, dim: DataFrame) -> DataFrame:
    """Per catalog run, how many items it lists, adds, changes, and sets back to what they were before the last change.

    Many items that are set back at once point to a glitch in the feed. An item's history starts
    with its active versions; runs that leave it out don't touch it.
    """
    entries = P.catalog_entries(P.parse_catalog(catalog_payloads)).where(F.col("item_id").isNotNull())
    stored = dim.where("is_active").select(F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.col("item_src_id").alias("item_id"), *schemas.TRACKED)
    seen = entries.select("loaded_at", "item_id", *schemas.TRACKED).unionByName(stored)
    states = seen.groupBy("item_id", "loaded_at").agg(F.array_sort(F.collect_set(F.struct(*schemas.TRACKED))).alias("state"))

    history = Window.partitionBy("item_id").orderBy(F.col("loaded_at").asc_nulls_first())
    last = F.lag("state").over(history)
    states = states.withColumn("is_new", F.row_number().over(history) == 1).withColumn("changed", ~F.col("is_new") & (F.col("state") != last))
    # the state before the last change: each change leaves behind the state it replaced
    left = states.withColumn("left", F.when(F.col("changed"), last))
    earlier = F.last("left", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    judged = left.withColumn("reverted", F.coalesce(F.col("changed") & (F.col("state") == earlier), F.lit(False)))
    counts = judged.where("loaded_at IS NOT NULL").groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("n_items"), *(F.count_if(c).alias(n) for c, n in (("is_new", "n_added"), ("changed", "n_changed"), ("reverted", "n_reverted")))
    )
    return catalog_payloads.select("loaded_at").distinct().join(counts, "loaded_at", "left").fillna(0)
