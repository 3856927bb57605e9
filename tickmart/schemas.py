"""Table layouts, lineage labels and fixed values of the mart.

All times are TIMESTAMP_NTZ holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Validity end of open dimension rows.
OPEN_END = "9999-12-31 23:59:59"

# The permanent unknown member that unmatched prices point to.
UNKNOWN_SURR_ID = -1
UNKNOWN_ITEM = {
    "item_surr_id": -1,
    "start_dt": "2000-01-01 23:00:00",
    "end_dt": OPEN_END,
    "item_src_id": -1,
    "item_name": "Default item",
    "is_member": True,
    "ge_limit": 9999,
    "value": 9999,
    "is_active": True,
    "source_system": "MANUAL",
    "source_entity": "MANUAL",
}

# Lineage labels written by the loaders.
DIM_SOURCE_SYSTEM = "stg_market"
DIM_SOURCE_ENTITY = "stg_catalog"
FACT_SOURCE_SYSTEM = "stg_market"
FACT_SOURCE_ENTITY = "stg_5m_prices"

# Staging table names reported by the loaders.
STG_ITEMS = "stg_items"
STG_PRICES = "stg_prices"

# Attributes whose change opens a new dimension version.
TRACKED = ["item_name", "is_member", "ge_limit", "value"]

MEASURES = ["avg_high_price", "avg_low_price", "high_price_volume", "low_price_volume"]

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

PAYLOADS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PRICE_LANDING = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("avg_high_price", T.LongType()),
    T.StructField("avg_low_price", T.LongType()),
    T.StructField("high_price_volume", T.LongType()),
    T.StructField("low_price_volume", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ITEM_VERSIONS = T.StructType([
    T.StructField("item_surr_id", T.LongType()),
    T.StructField("start_dt", T.TimestampNTZType()),
    T.StructField("end_dt", T.TimestampNTZType()),
    T.StructField("item_src_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("is_member", T.BooleanType()),
    T.StructField("ge_limit", T.IntegerType()),
    T.StructField("value", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_entity", T.StringType()),
    T.StructField("ta_insert_dt", T.TimestampNTZType()),
    T.StructField("ta_update_dt", T.TimestampNTZType()),
])

PRICE_FACTS = T.StructType([
    T.StructField("price_5m_id", T.LongType()),
    T.StructField("item_surr_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("item_src_id", T.LongType()),
    T.StructField("avg_high_price", T.LongType()),
    T.StructField("avg_low_price", T.LongType()),
    T.StructField("high_price_volume", T.IntegerType()),
    T.StructField("low_price_volume", T.IntegerType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_entity", T.StringType()),
    T.StructField("ta_insert_dt", T.TimestampNTZType()),
])

STG_ITEMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("is_member", T.BooleanType()),
    T.StructField("ge_limit", T.IntegerType()),
    T.StructField("value", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STG_PRICES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("avg_high_price", T.LongType()),
    T.StructField("avg_low_price", T.LongType()),
    T.StructField("high_price_volume", T.LongType()),
    T.StructField("low_price_volume", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TABLES = {
    "catalog_payloads": PAYLOADS,
    "price_payloads": PAYLOADS,
    "price_landing": PRICE_LANDING,
    "item_versions": ITEM_VERSIONS,
    "price_facts": PRICE_FACTS,
}

DIM_COLUMNS = ITEM_VERSIONS.fieldNames()
FACT_COLUMNS = PRICE_FACTS.fieldNames()


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def columns(spec: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` using simple type names (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ]))
    return T.StructType(fields)
