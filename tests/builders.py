"""Small hand-built inputs for the tests (made-up items and prices)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tickmart import schemas

EPOCH = dt.datetime(1970, 1, 1)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def epoch(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds())


def payloads(spark: SparkSession, rows: list[tuple[int, str, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def catalog_body(items: list[dict]) -> str:
    return json.dumps(items)


def item(i: int, limit=None, name=None, members=False, value=10, **extra) -> dict:
    d = {"id": i, "name": name or f"item {i}", "members": members, "limit": limit, "value": value}
    d.update(extra)
    return d


def price_body(window: dt.datetime, entries: dict) -> str:
    return json.dumps({"data": {str(k): v for k, v in entries.items()}, "timestamp": epoch(window)})


def landing(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows ``(batch_id, item_id, high, low, high_vol, low_vol, ts, loaded_at)``."""
    return spark.createDataFrame(rows, schemas.PRICE_LANDING)


def empty_facts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.PRICE_FACTS)


def dim_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.ITEM_VERSIONS)
