"""Parse landed JSON deliveries into typed rows, entirely inside Spark.

A landed payload is one row ``(batch_id, body, loaded_at)``. Bodies are parsed
with ``from_json`` against explicit schemas; the shape rules that Spark's
lenient parser would otherwise blur (a lone object read as a one-element array,
repeated map keys, quoted numbers) are checked with built-in JSON functions, so
everything stays JVM-side and runs per payload on the executors.

A *run* (catalog) or *fetch* (prices) is the set of payload rows sharing one
``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.columns import epoch_to_ntz

# Fields the catalog loader reads from each array element; others are ignored.
CATALOG_ELEMENT = "struct<id:bigint,name:string,members:boolean,limit:int,value:bigint>"
# Measures of one price entry.
PRICE_ENTRY = (
    "struct<avgHighPrice:bigint,avgLowPrice:bigint,"
    "highPriceVolume:bigint,lowPriceVolume:bigint>"
)
# The envelope with its entries as raw JSON text; text in quotes is not an object.
PRICE_ENVELOPE = "struct<data:map<string,string>>"
# The timestamp read as a JSON integer only (quoted or fractional numbers fail).
PRICE_TIMESTAMP = "struct<timestamp:bigint>"

# Reasons a price payload is refused, in the order they are tested.
PRICE_REASONS = ["not_object", "no_data", "no_timestamp", "bad_key", "null_entry"]
# Outcomes of judging a catalog run, in the order they are tested.
CATALOG_RUN_STATUSES = ["bad_payload", "null_id", "repeated_id", "empty", "ok"]

INTEGER_KEY = r"^-?[0-9]+$"


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows landed more than once (same ``batch_id``) count once."""
    return payloads.select("batch_id", "body", "loaded_at").dropDuplicates(["batch_id"])


def is_one_document(body: Column) -> Column:
    """Whether ``body`` is one JSON value and nothing else.

    The JSON functions stop at the end of the first value, so text after it is only
    seen when the body is read as one element of an array with another behind it.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))


# ---------------------------------------------------------------- catalog


def parse_catalog(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per catalog payload with its typed elements.

    Columns: ``batch_id, loaded_at, body, valid, elements`` where ``elements``
    is ``array<struct<id,name,members,limit,value>>`` (NULL when invalid). A body
    is valid when it is a JSON array whose elements are all JSON objects; ``[]``
    is valid.
    """
    p = distinct_payloads(payloads) if dedupe else payloads
    # One typed parse: a non-object element (number, string, nested array)
    # fails the whole array, which is what makes such a body invalid.
    elements = F.from_json("body", f"array<{CATALOG_ELEMENT}>")
    parsed = p.select(
        "batch_id", "loaded_at", "body",
        F.when(is_one_document(F.col("body")), F.json_array_length("body")).alias("_len"),
        elements.alias("_elements"),
    )
    valid = (
        F.col("_len").isNotNull()
        & F.col("_elements").isNotNull()
        & F.forall("_elements", lambda e: e.isNotNull())
    )
    return parsed.select(
        "batch_id", "loaded_at", "body",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, F.col("_elements")).alias("elements"),
    )


def catalog_entries(parsed: DataFrame) -> DataFrame:
    """Explode valid catalog payloads to staging-shaped rows."""
    return (
        parsed.where("valid")
        .select("batch_id", "loaded_at", F.explode_outer("elements").alias("e"))
        .where(F.col("e").isNotNull())
        .select(
            "batch_id",
            F.col("e.id").alias("item_id"),
            F.col("e.name").alias("item_name"),
            F.col("e.members").alias("is_member"),
            F.col("e.limit").alias("ge_limit"),
            F.col("e.value").alias("value"),
            "loaded_at",
        )
    )


def catalog_flatten(payloads: DataFrame) -> DataFrame:
    """Typed item rows of every valid catalog payload, one per array element.

    Text is kept exactly, NULL ids and repeated elements are kept; a payload row
    landed twice counts once.
    """
    return catalog_entries(parse_catalog(payloads))


def catalog_run_validation(payloads: DataFrame) -> DataFrame:
    """Judge each catalog run (payload rows sharing ``loaded_at``).

    ``status`` is the first of: ``bad_payload`` (a payload is not an array of
    objects), ``null_id`` (an element lacks an id), ``repeated_id`` (an id occurs
    twice, even in equal elements), ``empty`` (no elements), else ``ok``.
    """
    parsed = parse_catalog(payloads)
    per_run = parsed.groupBy("loaded_at").agg(
        F.count("*").alias("n_payloads"),
        F.sum(F.when(F.col("valid"), F.size("elements")).otherwise(0)).cast("bigint").alias("n_entries"),
        F.bool_or(~F.col("valid")).alias("_bad"),
        F.bool_or(F.exists(F.coalesce("elements", F.array()), lambda e: e["id"].isNull())).alias("_null_id"),
    )
    repeats = (
        catalog_entries(parsed)
        .where(F.col("item_id").isNotNull())
        .groupBy("loaded_at", "item_id").count()
        .where("count > 1")
        .select("loaded_at").distinct()
        .withColumn("_repeated", F.lit(True))
    )
    return (
        per_run.join(repeats, "loaded_at", "left")
        .select(
            "loaded_at", "n_payloads", "n_entries",
            F.when(F.col("_bad"), "bad_payload")
            .when(F.col("_null_id"), "null_id")
            .when(F.col("_repeated").isNotNull(), "repeated_id")
            .when(F.col("n_entries") == 0, "empty")
            .otherwise("ok").alias("status"),
        )
    )


# ---------------------------------------------------------------- prices


def parse_prices(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per price payload: ``batch_id, loaded_at, body, reason, ts, entries``.

    ``reason`` is ``ok`` or the first failing rule of :data:`PRICE_REASONS`.
    ``entries`` holds one struct per distinct item key (the last entry of a
    repeated key wins), with the four measures typed; ``ts`` is the window start
    as UTC wall-clock time. Both are NULL unless the payload is ``ok``.
    """
    p = distinct_payloads(payloads) if dedupe else payloads
    step = p.select(
        "batch_id", "loaded_at", "body",
        (F.json_object_keys("body").isNotNull() & is_one_document(F.col("body"))).alias("_is_object"),
        F.from_json("body", PRICE_ENVELOPE)["data"].alias("_data"),
        F.from_json("body", PRICE_TIMESTAMP)["timestamp"].alias("_epoch"),
    )
    keys_ok = F.forall(
        F.map_keys("_data"),
        lambda k: k.rlike(INTEGER_KEY) & k.try_cast("bigint").isNotNull(),
    )
    has_null = F.exists(F.map_values("_data"), lambda v: v.isNull())
    reason = (
        F.when(~F.col("_is_object"), "not_object")
        .when(F.col("_data").isNull(), "no_data")
        .when(F.col("_epoch").isNull(), "no_timestamp")
        .when(~keys_ok, "bad_key")
        .when(has_null, "null_entry")
        .otherwise("ok")
    )
    step = step.withColumn("reason", reason)
    # Last entry wins for a repeated key: sort (item, position) and keep the
    # final element of each item's run. O(n log n) per payload, no shuffle.
    numbered = F.transform(
        F.map_entries("_data"),
        lambda e, i: F.struct(
            e["key"].try_cast("bigint").alias("item_id"),
            i.alias("pos"),
            e["value"].alias("raw"),
        ),
    )
    # Pair each element with its successor (arrays_zip against the array shifted
    # by one) instead of indexing the sorted array inside a lambda, which would
    # re-sort it for every element once Catalyst inlines the projection.
    step = step.withColumn("_sorted", F.when(F.col("reason") == "ok", F.array_sort(numbered)))
    srt = F.col("_sorted")
    pairs = F.arrays_zip(srt.alias("cur"), F.slice(srt, 2, F.greatest(F.size(srt), F.lit(1))).alias("nxt"))
    last = F.transform(
        F.filter(pairs, lambda e: e["nxt"].isNull() | (e["nxt"]["item_id"] != e["cur"]["item_id"])),
        lambda e: e["cur"],
    )
    entries = F.transform(
        last,
        lambda x: F.struct(
            x["item_id"].alias("item_id"),
            F.from_json(x["raw"], PRICE_ENTRY).alias("m"),
        ),
    )
    return step.select(
        "batch_id", "loaded_at", "body", "reason",
        F.when(F.col("reason") == "ok", epoch_to_ntz(F.col("_epoch"))).alias("ts"),
        entries.alias("entries"),
    )


def price_entries(parsed: DataFrame) -> DataFrame:
    """Explode ``ok`` price payloads to one typed row per item entry.

    Others have no entries. A filter on ``reason``, or the one on size that Catalyst infers
    for a plain explode, would be pushed below the parse and evaluate every JSON expression twice.
    """
    return (
        parsed.select("batch_id", "ts", "loaded_at", F.explode_outer("entries").alias("e"))
        .where(F.col("e").isNotNull())
        .select(
            "batch_id",
            F.col("e.item_id").alias("item_id"),
            F.col("e.m.avgHighPrice").alias("avg_high_price"),
            F.col("e.m.avgLowPrice").alias("avg_low_price"),
            F.col("e.m.highPriceVolume").alias("high_price_volume"),
            F.col("e.m.lowPriceVolume").alias("low_price_volume"),
            "ts",
            "loaded_at",
        )
    )


def price_snapshot_flatten(payloads: DataFrame) -> DataFrame:
    """Typed price rows of every valid price payload, one per distinct item key."""
    return price_entries(parse_prices(payloads))


def price_payload_validation(payloads: DataFrame) -> DataFrame:
    """Judge each distinct price payload: ``ok`` or the first failing rule."""
    return parse_prices(payloads).select(
        "batch_id", "loaded_at", "reason",
        F.when(F.col("reason") == "ok", F.size("entries")).otherwise(0).cast("bigint").alias("n_entries"),
        "ts",
    )


def load_row_counts(catalog_payloads: DataFrame, price_payloads: DataFrame) -> DataFrame:
    """Rows each loader writes per staging table and load time (0 when nothing loads)."""
    cat = parse_catalog(catalog_payloads).select(
        F.lit(schemas.STG_ITEMS).alias("table_name"), "loaded_at",
        F.when(F.col("valid"), F.size("elements")).otherwise(0).alias("n"),
    )
    prc = parse_prices(price_payloads).select(
        F.lit(schemas.STG_PRICES).alias("table_name"), "loaded_at",
        F.when(F.col("reason") == "ok", F.size("entries")).otherwise(0).alias("n"),
    )
    return (
        cat.unionByName(prc)
        .groupBy("table_name", "loaded_at")
        .agg(F.sum("n").cast("bigint").alias("n_rows"))
    )


def quarantine_catalog(parsed: DataFrame) -> DataFrame:
    """Invalid catalog payloads with the reason they were refused."""
    return parsed.where(~F.col("valid")).select(
        "batch_id", "loaded_at", "body", F.lit("not_array_of_objects").alias("reason")
    )


def quarantine_prices(parsed: DataFrame) -> DataFrame:
    """Invalid price payloads with the first rule they broke."""
    return parsed.where(F.col("reason") != "ok").select("batch_id", "loaded_at", "body", "reason")


# ---------------------------------------------------------------- equivalent SQL
# Independent statements of the same results over the landed tables, for tests.

CATALOG_RUN_VALIDATION_SQL = """
WITH p AS (
  SELECT DISTINCT ON (batch_id) batch_id, body, loaded_at,
    json_valid(body) AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                lambda x: json_type(x) = 'OBJECT')), true) AS ok
  FROM catalog_payloads),
e AS (
  SELECT loaded_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS el FROM p WHERE ok),
ids AS (SELECT loaded_at, TRY_CAST(json_extract(el, '$.id') AS BIGINT) AS id FROM e),
rep AS (SELECT DISTINCT loaded_at FROM ids WHERE id IS NOT NULL GROUP BY loaded_at, id HAVING count(*) > 1),
runs AS (SELECT loaded_at, count(*) AS n_payloads, bool_or(NOT ok) AS bad FROM p GROUP BY 1),
ent AS (SELECT loaded_at, count(*) AS n_entries, bool_or(id IS NULL) AS null_id FROM ids GROUP BY 1)
SELECT runs.loaded_at, n_payloads, coalesce(n_entries, 0) AS n_entries,
  CASE WHEN bad THEN 'bad_payload' WHEN coalesce(null_id, false) THEN 'null_id'
       WHEN rep.loaded_at IS NOT NULL THEN 'repeated_id' WHEN coalesce(n_entries, 0) = 0 THEN 'empty'
       ELSE 'ok' END AS status
FROM runs LEFT JOIN ent USING (loaded_at) LEFT JOIN rep USING (loaded_at)
"""
