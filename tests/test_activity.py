"""Stored hours and frequent items against exact counts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day, utc_hour
from eventlens.operators.activity import active_hours, activity_by, rolling_users, store_active_hours
from eventlens.operators.approx import heavy_hitters, hourly_heavy_hitters
from eventlens.sources.tables import read_table
from tests.rows import event, frame

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def near(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_rolling_users_are_near_the_exact_ones(spark, sf001):
    events = read_table(spark, sf001, "product_events")
    rows = events.where("user_id is not null and event_timestamp is not null").select("user_id", utc_day("event_timestamp").alias("day")).distinct()
    seen = {}
    for user, day in rows.collect():
        seen.setdefault(day, set()).add(user)
    found = rolling_users(store_active_hours(events, tempfile.mkdtemp(prefix="hours-"))).collect()
    assert {row["day"] for row in found} == set(seen)
    for row in found:
        for span in (1, 7, 28):
            exact = set().union(*(seen.get(row["day"] - dt.timedelta(days=i), ()) for i in range(span)))
            assert near(row[f"users_{span}d"], len(exact)), row


def test_weeks_come_from_stored_hours_and_dates_can_be_redone(spark):
    rows = [event(f"e{i}", f"u{i % 500}", f"s{i % 700}", "p", "purchase", START + dt.timedelta(hours=i % 240)) for i in range(4000)]
    path = tempfile.mkdtemp(prefix="hours-")
    hours = store_active_hours(frame(spark, rows), path)
    weeks = {row["period"]: (row["events"], row["users"], row["sessions"]) for row in activity_by(hours, F.trunc("event_date", "week")).collect()}
    first = [row for row in rows if row["event_timestamp"] < START + dt.timedelta(days=7)]
    events, users, sessions = weeks[dt.date(2024, 1, 1)]
    assert events == len(first) and near(users, len({row["user_id"] for row in first})) and near(sessions, len({row["session_id"] for row in first}))

    kept = [row for row in rows if row["event_timestamp"].day != 3]
    redone = store_active_hours(frame(spark, kept), path, [dt.date(2024, 1, 3)])
    assert redone.count() == 216 and redone.where("event_date = '2024-01-03'").isEmpty()
    assert rolling_users(active_hours(frame(spark, rows).limit(0))).count() == 0


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_heavy_items_are_complete_and_near_on_a_skewed_table(spark, share):
    rows = spark.range(400_000).select((F.col("id") % 2).alias("g"), F.floor(F.pow(F.rand(3), -2)).cast("string").alias("item"))
    rows = rows.cache()
    exact = {(row["g"], row["item"]): row["count"] for row in rows.groupBy("g", "item").count().collect()}
    totals = Counter()
    for (g, _), n in exact.items():
        totals[g] += n
    found = {(row["g"], row["item"]): row for row in heavy_hitters(rows, ["g"], "item", share).collect()}
    assert len(exact) > 2_000
    assert {key for key, n in exact.items() if n >= share * totals[key[0]]} <= set(found)
    for key, row in found.items():
        assert row["total"] == totals[key[0]]
        assert abs(row["estimate"] - exact[key]) <= 0.001 * row["total"] and exact[key] >= (share - 0.001) * row["total"]


def test_hourly_views_are_exact_in_quiet_hours(spark, sf001):
    events = read_table(spark, sf001, "product_events")
    views = events.where("event_type = 'product_view' and product_id is not null and event_timestamp is not null")
    counts = views.groupBy(utc_hour("event_timestamp").alias("hour"), "product_id").count()
    totals = counts.groupBy("hour").agg(F.sum("count").alias("n"))
    exact = {tuple(row) for row in counts.join(totals, "hour").where("count >= 0.009 * n").select("hour", "product_id", "count", "n").collect()}
    assert totals.agg(F.max("n")).first()[0] < 1000
    found = {tuple(row) for row in hourly_heavy_hitters(events).collect()}
    assert {row for row in exact if row[2] >= 0.01 * row[3]} <= found <= exact
