"""Values and messages that earlier broke a job or slipped through."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import parse_iso_timestamp
from eventlens.operators import ingest, metrics, series, summaries
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table
from eventlens.streaming.detect import score_point


@pytest.mark.parametrize("body", [  # message bodies made up for the test
    '{"event_id": "a"} trailing', '{"event_id": "a"}{"event_id": "b"}', "{'event_id': 'a'}", '{"event_id": "a"',
    '{"event_id": "a"}]xyz', '{"event_id": "a"},{"_end_of_text": 1}]', '[{"event_id": "a"}]', '"text"', "null", "", '{"event_id": "a"},{"event_id": "b"}',
])
def test_only_one_whole_json_object_is_an_event(spark, body):
    df = spark.createDataFrame([(body,), ('{"event_id": "a", "extra": {"k": [1]}}',)], "body string")
    rows = ingest.flatten_events(ingest.parse_events(df, "body")).select("event_id", ingest.is_json_object("body").alias("ok")).collect()
    assert [tuple(row) for row in rows] == [(None, False), ("a", True)]


def test_json_text_is_no_number(spark):
    df = spark.createDataFrame([('{"event_id": "a", "price": "NaN", "total_amount": "Infinity", "quantity": 2}',)], "body string")
    row = ingest.flatten_events(ingest.parse_events(df, "body")).first()
    assert (row["price"], row["total_amount"], row["quantity"]) == (None, None, 2)


def test_time_with_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:00Z\n",), ("2026-03-01T10:00:00Z",)], "t string")
    assert [row[0] is None for row in df.select(parse_iso_timestamp("t")).collect()] == [True, False]


@pytest.mark.parametrize("value", [0.1, 12.34, 99.99])
def test_constant_series_flags_only_a_change(spark, value):
    start = dt.datetime(2026, 3, 1)
    values = [value] * 40 + [value + 1]
    rows = [("m", "s", start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    points = spark.createDataFrame(rows, "metric string, segment string, bucket timestamp, value double")
    flags = series.zscore_flags(series.rolling_stats(points)).collect()
    assert [(row["value"], row["baseline_sd"], row["z"]) for row in flags] == [(value + 1, 0.0, None)]
    assert score_point([value] * 24, value) is None
    assert score_point([value] * 24, value + 1) == (value, 0.0, None)


def test_oversized_amount_counts_as_missing(spark, sf0001):
    events = read_table(spark, sf0001, "product_events")
    broken = events.withColumn("total_amount", F.when(F.col("event_type") == "purchase", F.lit(1e17)))
    assert {row["revenue"] for row in metrics.daily_summary(broken).collect()} == {0}


def test_date_without_events_has_no_rows(spark, sf0001):
    events, path = read_table(spark, sf0001, "product_events"), new_work_dir(spark, "test-summary")
    assert summaries.materialize_daily_summary(events, path, [dt.date(1999, 1, 1)]).count() == 0
    day = dt.date(2026, 3, 20)
    assert summaries.materialize_daily_summary(events, path, [day]).count() == 1
    assert summaries.materialize_hourly_summary(events, new_work_dir(spark, "test-summary"), [day]).count() > 1


def test_profile_counts_nulls_and_distinct_values(spark):
    rows = [("a", 0.0), ("a", -0.0), ("", None), (None, float("nan"))]
    found = metrics.table_profile(spark.createDataFrame(rows, "name string, x double")).orderBy("position").collect()
    assert [tuple(row) for row in found] == [(1, "name", "string", 4, 1, 2), (2, "x", "double", 4, 1, 2)]


def test_a_date_whose_events_are_gone_loses_its_summary(spark, sf0001):
    events = read_table(spark, sf0001, "product_events")
    path, day = new_work_dir(spark, "summary"), dt.date(2026, 3, 20)
    before = summaries.materialize_hourly_summary(events, path).count()
    gone = events.where(F.to_date("event_timestamp") == F.lit(day)).select(F.date_trunc("hour", "event_timestamp")).distinct().count()
    left = events.where(F.to_date("event_timestamp") != F.lit(day))
    assert gone > 0
    for _ in range(2):
        assert summaries.materialize_hourly_summary(left, path, [day]).count() == 0
        assert spark.read.parquet(path).count() == before - gone
