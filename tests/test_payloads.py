"""Parsing landed catalog and price payloads, including the malformed cases."""

from __future__ import annotations

import pytest

from tests.builders import catalog_body, item, payloads, price_body, ts
from tickmart.sources import payloads as P

T0 = ts("2026-03-16 00:06:19")
W0 = ts("2026-03-16 00:00:00")


def test_catalog_valid_and_invalid_bodies(spark):
    rows = [
        (1, catalog_body([item(1, 100, extra="ignored"), item(2)]), T0),
        (2, '{"error":"rate limited"}', T0),
        (3, "[]", T0),
        (4, "[1, 2]", T0),
        (5, '{"id": 7}', T0),
        (6, '[{"id": null, "name": "x"}]', T0),
        (7, "not json", T0),
    ]
    got = P.catalog_flatten(payloads(spark, rows)).collect()
    by_batch = {}
    for r in got:
        by_batch.setdefault(r.batch_id, []).append(r)
    assert sorted(by_batch) == [1, 6]
    assert len(by_batch[1]) == 2 and by_batch[1][0].ge_limit in (100, None)
    assert by_batch[6][0].item_id is None


def test_catalog_text_kept_exactly(spark):
    name = "Crème  brûlée é "  # made-up name with spaces and accents
    body = '[{"id":1,"name":"Cr\\u00e8me  br\\u00fbl\\u00e9e \\u00e9 ","members":true}]'
    r = P.catalog_flatten(payloads(spark, [(1, body, T0)])).first()
    assert r.item_name == name and r.ge_limit is None and r.value is None


def test_catalog_duplicate_payload_row_counts_once(spark):
    body = catalog_body([item(1), item(1)])
    got = P.catalog_flatten(payloads(spark, [(1, body, T0), (1, body, T0)])).count()
    assert got == 2  # repeated elements stay, the repeated payload row does not


def test_price_reasons_in_order(spark):
    rows = [
        (1, "[1]", T0),
        (2, "garbage", T0),
        (3, '{"error":"x"}', T0),
        (4, '{"data":[1],"timestamp":1}', T0),
        (5, '{"data":{}}', T0),
        (6, '{"data":{},"timestamp":"1773619200"}', T0),
        (7, '{"data":{},"timestamp":1.5}', T0),
        (8, '{"data":{"x":{}},"timestamp":1}', T0),
        (9, '{"data":{"5":null},"timestamp":1}', T0),
        (10, '{"data":{},"timestamp":1773619200}', T0),
    ]
    got = {r.batch_id: (r.reason, r.n_entries) for r in P.price_payload_validation(payloads(spark, rows)).collect()}
    assert got == {
        1: ("not_object", 0), 2: ("not_object", 0), 3: ("no_data", 0), 4: ("no_data", 0),
        5: ("no_timestamp", 0), 6: ("no_timestamp", 0), 7: ("no_timestamp", 0),
        8: ("bad_key", 0), 9: ("null_entry", 0), 10: ("ok", 0),
    }


def test_price_entries_last_key_wins_and_empty_entry(spark):
    body = ('{"data":{"5":{"avgHighPrice":1,"highPriceVolume":1},"7":{},'
            '"5":{"avgHighPrice":2,"highPriceVolume":9}},"timestamp":%d}' % 1773619200)
    got = {r.item_id: r for r in P.price_snapshot_flatten(payloads(spark, [(1, body, T0)])).collect()}
    assert set(got) == {5, 7}
    assert (got[5].avg_high_price, got[5].high_price_volume, got[5].avg_low_price) == (2, 9, None)
    assert all(getattr(got[7], c) is None for c in ("avg_high_price", "avg_low_price",
                                                     "high_price_volume", "low_price_volume"))
    assert got[5].ts == W0


def test_window_time_ignores_session_zone(spark):
    body = price_body(W0, {1: {"avgHighPrice": 5}})
    df = payloads(spark, [(1, body, T0)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(P.price_snapshot_flatten(df).first().ts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert seen == [W0, W0, W0]


def test_catalog_run_statuses(spark):
    t1, t2, t3, t4, t5 = (ts(f"2026-03-1{i} 00:00:00") for i in range(1, 6))
    rows = [
        (1, catalog_body([item(1)]), t1), (2, '{"error":"x"}', t1),
        (3, '[{"id":null}]', t2),
        (4, catalog_body([item(1), item(1)]), t3),
        (5, "[]", t4),
        (6, catalog_body([item(1), item(2)]), t5),
    ]
    got = {r.loaded_at: (r.status, r.n_payloads, r.n_entries)
           for r in P.catalog_run_validation(payloads(spark, rows)).collect()}
    assert got == {t1: ("bad_payload", 2, 1), t2: ("null_id", 1, 1), t3: ("repeated_id", 1, 2),
                   t4: ("empty", 1, 0), t5: ("ok", 1, 2)}


def test_load_row_counts_report_zero_for_empty_loads(spark):
    t1 = ts("2026-03-12 00:00:00")
    cat = payloads(spark, [(1, catalog_body([item(1), item(2)]), t1), (2, "[]", T0)])
    prc = payloads(spark, [(3, price_body(W0, {1: {}, 2: {}}), T0), (4, '{"error":1}', t1)])
    got = {(r.table_name, r.loaded_at): r.n_rows for r in P.load_row_counts(cat, prc).collect()}
    assert got == {("stg_items", t1): 2, ("stg_items", T0): 0, ("stg_prices", T0): 2, ("stg_prices", t1): 0}


@pytest.mark.parametrize("after", [" junk", "]", ",[]", '{"id":2}', "}"])
def test_text_after_the_document_makes_a_delivery_invalid(spark, after):
    catalog = payloads(spark, [(1, catalog_body([item(1)]) + after, T0)])
    assert P.catalog_flatten(catalog).count() == 0
    assert P.catalog_run_validation(catalog).first()["status"] == "bad_payload"
    prices = payloads(spark, [(1, price_body(W0, {1: {}}) + after, T0)])
    assert P.price_snapshot_flatten(prices).count() == 0
    assert P.price_payload_validation(prices).first()["reason"] == "not_object"


def test_quoted_price_data_is_no_object(spark):
    body = '{"data":"{\\"1\\":{}}","timestamp":1773619200}'
    got = P.price_payload_validation(payloads(spark, [(1, body, T0), (2, body.replace('"{\\"1\\":{}}"', '{"1":{}}'), T0)]))
    assert {r["batch_id"]: r["reason"] for r in got.collect()} == {1: "no_data", 2: "ok"}


def test_price_bodies_are_parsed_once(spark):
    rows = [(1, price_body(W0, {1: {"avgHighPrice": 5}}), T0), (2, "not json", T0), (3, price_body(W0, {}), T0)]
    got = P.price_snapshot_flatten(payloads(spark, rows))
    assert [(r.batch_id, r.item_id, r.avg_high_price) for r in got.collect()] == [(1, 1, 5)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("from_json(StructField(data") == 1
