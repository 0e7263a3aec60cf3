"""Parsing raw messages, encoding them back and the event contract."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlens.functions.schema import WIRE_FIELDS
from eventlens.operators.ingest import conform_events, encode_events, parse_messages
from eventlens.operators.quality import validate_events

NOW = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)

# Made-up messages for the test: one valid event of each type.
VALID = [
    {"event_id": "e1", "user_id": "u1", "session_id": "s1", "product_id": "prod_100", "event_type": "product_view",
     "timestamp": "2024-01-01T10:00:00Z", "user_agent": "agent/1", "ip_address": "10.0.0.1", "platform": "web",
     "country": "US", "view_duration_seconds": 30},
    {"event_id": "e2", "user_id": "u1", "session_id": "s1", "product_id": "prod_100",
     "event_type": "product_click", "timestamp": "2024-01-01T10:00:59.999999Z", "user_agent": "agent/1",
     "ip_address": "10.0.0.1", "platform": "web", "country": "US"},
    {"event_id": "e3", "user_id": "u1", "session_id": "s1", "product_id": "prod_100", "event_type": "add_to_cart",
     "timestamp": "2024-01-01T10:01:00Z", "user_agent": "agent/1", "ip_address": "10.0.0.1", "platform": "web",
     "country": "US", "quantity": 2, "price": 20.0},
    {"event_id": "e4", "user_id": "u1", "session_id": "s1", "product_id": "prod_100",
     "event_type": "checkout_start", "timestamp": "2024-01-01T10:02:00.123Z", "user_agent": "agent/1",
     "ip_address": "10.0.0.1", "platform": "web", "country": "US"},
    {"event_id": "e5", "user_id": "u1", "session_id": "s1", "product_id": "prod_100", "event_type": "purchase",
     "timestamp": "2024-01-01T10:05:00Z", "user_agent": "agent/1", "ip_address": "10.0.0.1", "platform": "web",
     "country": "US", "quantity": 2, "total_amount": 40.0, "currency": "USD"},
]


def _messages(spark, bodies):
    rows = [(0, i, NOW, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, broker_time timestamp, value binary")


def _parsed(spark, bodies):
    out = parse_messages(_messages(spark, bodies), now=NOW)
    return {r["msg_offset"]: r.asDict() for r in validate_events(out).collect()}


def test_valid_messages_parse_without_violations(spark):
    rows = _parsed(spark, [json.dumps(m).encode() for m in VALID])
    for i, m in enumerate(VALID):
        r = rows[i]
        assert r["violations"] == []
        for k, v in m.items():
            assert r[k] == v
        assert r["processing_timestamp"] == NOW.replace(tzinfo=None)
    assert [rows[i]["event_timestamp"].minute for i in range(5)] == [0, 0, 1, 2, 5]


def test_damaged_messages_keep_one_row_each(spark):
    e1, e2, e3, e5 = VALID[0], VALID[1], VALID[2], VALID[4]
    bodies = [
        b"not json", b'{"event_id": "x", "user_id"', b"{}", b'[{"event_id": "x"}]', b"", None, b"\xff\xfe{}",
        json.dumps({k: v for k, v in e1.items() if k != "user_id"}).encode(),
        json.dumps({**e2, "event_type": "refund"}).encode(),
        json.dumps({**e1, "timestamp": "nope"}).encode(),
        json.dumps({**e1, "timestamp": "1704103200"}).encode(),
        json.dumps({**e1, "timestamp": "2024-01-01T12:00:00+02:00"}).encode(),
        json.dumps({**e3, "quantity": "two"}).encode(),
        json.dumps({**e2, "price": 1.5}).encode(),
        json.dumps({**e5, "currency": "EUR"}).encode(),
        json.dumps({**e1, "Extra": 1, "User_Id": "other"}).encode(),
        json.dumps({**e1, "user_id": 12345, "view_duration_seconds": 2.5}).encode(),
    ]
    rows = _parsed(spark, bodies)
    assert len(rows) == len(bodies)
    for i in range(7):
        assert all(rows[i][f] is None for f in WIRE_FIELDS)
        assert rows[i]["violations"] == ["missing_required"]
    assert rows[7]["violations"] == ["missing_required"]
    assert rows[8]["violations"] == ["unknown_event_type"]
    assert rows[9]["event_timestamp"] is None and rows[9]["violations"] == ["bad_timestamp"]
    assert rows[10]["event_timestamp"] is None and rows[10]["violations"] == ["bad_timestamp"]
    assert rows[11]["event_timestamp"] == dt.datetime(2024, 1, 1, 10, 0)
    assert rows[11]["violations"] == ["bad_timestamp"]
    assert rows[12]["quantity"] is None and rows[12]["price"] == 20.0
    assert rows[12]["violations"] == ["missing_payload"]
    assert rows[13]["violations"] == ["unexpected_payload"]
    assert rows[14]["violations"] == ["bad_currency"]
    assert rows[15]["violations"] == [] and rows[15]["user_id"] == "u1"
    assert rows[16]["user_id"] == "12345" and rows[16]["view_duration_seconds"] is None


def test_encode_then_parse_round_trips(spark):
    bodies = [json.dumps(m).encode() for m in VALID] + [b"not json"]
    parsed = parse_messages(_messages(spark, bodies), now=NOW)
    again = parse_messages(
        encode_events(parsed).select(F.lit(0).alias("msg_partition"),
                                     F.monotonically_increasing_id().alias("msg_offset"), "value"), now=NOW)
    a = sorted(repr(tuple(r)) for r in parsed.select(*WIRE_FIELDS).collect())
    b = sorted(repr(tuple(r)) for r in again.select(*WIRE_FIELDS).collect())
    assert a == b
    texts = [r[0] for r in encode_events(parsed).select(F.col("value").cast("string")).collect()]
    assert "{}" in texts
    assert all("null" not in t for t in texts)


def test_conform_clears_foreign_payload(spark):
    bodies = [json.dumps({**VALID[1], "price": 1.5, "quantity": 3}).encode(),
              json.dumps({**VALID[2], "event_type": "Add_To_Cart"}).encode(),
              json.dumps(VALID[4]).encode()]
    rows = conform_events(parse_messages(_messages(spark, bodies), now=NOW)).orderBy("msg_offset").collect()
    assert rows[0]["price"] is None and rows[0]["quantity"] is None
    assert rows[1]["quantity"] is None and rows[1]["price"] is None
    assert rows[2]["quantity"] == 2 and rows[2]["total_amount"] == 40.0 and rows[2]["currency"] == "USD"


def test_filters_on_parsed_fields_do_not_parse_again(spark):
    from eventlens.operators.ingest import computed_once
    from eventlens.operators.quality import violations

    messages = spark.createDataFrame([(0, 0, bytearray(b"{}")), (0, 1, None)], "msg_partition int, msg_offset long, value binary")
    judged = computed_once(parse_messages(messages)).withColumn("violations", violations()).where(F.size("violations") > 0)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
    assert judged.count() == 2
