"""Idempotent table writes, JSON lines, publishing options and as-of reads."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from eventlens.functions.schema import WIRE_SCHEMA
from eventlens.operators.metrics import daily_summary
from eventlens.operators.quality import dedupe_events, events_as_of
from eventlens.operators.summaries import materialize_daily_summary, refresh_summaries
from eventlens.plans.tables import export_json_lines
from eventlens.sources.sinks import append_new_rows, kafka_options
from eventlens.sources.tables import read_table


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_materialize_twice_equals_once_and_keeps_other_dates(spark, sf0001):
    events = read_table(spark, sf0001, "product_events")
    path = tempfile.mkdtemp(prefix="summary-") + "/table"
    first = materialize_daily_summary(events, path)
    all_rows = _rows(first)
    day = first.orderBy("event_date").first()["event_date"]
    again = materialize_daily_summary(events, path, [day])
    assert _rows(spark.read.parquet(path).select(*first.columns)) == all_rows
    assert again.count() == 1
    expected = daily_summary(events, day="event_date").where(F.col("event_date") == day)
    assert _rows(again) == _rows(expected.select(*again.columns))


def test_refresh_rewrites_only_touched_dates(spark, sf0001):
    events = read_table(spark, sf0001, "product_events")
    since = events.agg(F.max("processing_timestamp")).first()[0] - dt.timedelta(days=2)
    path = tempfile.mkdtemp(prefix="refresh-") + "/table"
    materialize_daily_summary(events_as_of(events, since), path)
    rewritten = refresh_summaries(events, path, since)
    full = daily_summary(events, day="event_date")
    assert _rows(rewritten) == _rows(full.join(rewritten.select("event_date"), "event_date")
                                     .select(*rewritten.columns))


def test_alert_append_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="alerts-") + "/t"
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("a", 1.0)], "alert_id string, value double")
    assert append_new_rows(df, path, "alert_id").count() == 2
    assert append_new_rows(df, path, "alert_id").count() == 2


def test_json_lines_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="lines-") + "/json"
    lines = export_json_lines(spark, sf0001, out)
    events = read_table(spark, sf0001, "product_events")
    assert lines.count() == events.count()
    assert all(f.startswith("part-") for f in os.listdir(out) if not f.startswith((".", "_")))
    back = lines.select(F.from_json("line", WIRE_SCHEMA).alias("e")).select("e.*")
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(
        repr(tuple(r)) for r in events.select(*WIRE_SCHEMA.fieldNames()).collect())
    sample = lines.first()["line"]
    assert "\n" not in sample and isinstance(json.loads(sample), dict)


def test_publisher_options():
    opts = kafka_options("test_broker:9092", "product_events")
    assert opts["kafka.bootstrap.servers"] == "test_broker:9092"
    assert (opts["kafka.acks"], opts["kafka.retries"], opts["kafka.linger.ms"], opts["kafka.batch.size"]) == (
        "all", "5", "100", "16384")


def test_dedupe_is_idempotent_and_as_of_grows(spark, sf0001):
    events = read_table(spark, sf0001, "product_events")
    once = dedupe_events(events)
    assert once.count() == events.where(F.col("event_id").isNotNull()).select("event_id").distinct().count()
    assert _rows(dedupe_events(once)) == _rows(once)
    times = sorted(r[0] for r in events.select("processing_timestamp").distinct().collect())
    counts = [events_as_of(events, t).count() for t in times[:: max(1, len(times) // 5)]]
    assert counts == sorted(counts)
