"""UTC buckets and ISO parsing do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import iso_utc_text, parse_iso_timestamp, utc_day, utc_hour

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/St_Johns"])
def test_buckets_are_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2026-03-01T23:59:59.999999Z", "2026-03-02 00:30:00+02:00", "2026-03-01T10:00:00",
                 "2026-13-45T99:00:00Z", "1772833190", None]
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(
            "t", parse_iso_timestamp("t").alias("ts"))
        df = df.select("t", F.unix_micros("ts").alias("us"), F.unix_micros(utc_hour("ts")).alias("hour_us"),
                       utc_day("ts").alias("day"), iso_utc_text("ts", fraction=False).alias("iso"))
        rows = {r["t"]: r for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

    def us(d):
        return int(d.timestamp() * 1_000_000)

    r = rows["2026-03-01T23:59:59.999999Z"]
    assert r["us"] == us(dt.datetime(2026, 3, 1, 23, 59, 59, 999999, tzinfo=UTC))
    assert r["hour_us"] == us(dt.datetime(2026, 3, 1, 23, tzinfo=UTC))
    assert r["day"] == dt.date(2026, 3, 1) and r["iso"] == "2026-03-01T23:59:59Z"
    r = rows["2026-03-02 00:30:00+02:00"]
    assert r["us"] == us(dt.datetime(2026, 3, 1, 22, 30, tzinfo=UTC)) and r["day"] == dt.date(2026, 3, 1)
    assert rows["2026-03-01T10:00:00"]["us"] == us(dt.datetime(2026, 3, 1, 10, tzinfo=UTC))
    for bad in ["2026-13-45T99:00:00Z", "1772833190", None]:
        assert rows[bad]["us"] is None
