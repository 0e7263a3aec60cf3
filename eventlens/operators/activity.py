"""Hourly activity that rolls up: distinct users of any range of hours without its events.

Distinct counts can't be added, but sketches of them can be merged. Each stored
hour therefore keeps its number of events and sketches of its users and
sessions, from which days, weeks or any other range are answered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day, utc_hour
from eventlens.operators.summaries import on_dates
from eventlens.sources.sinks import overwrite_partitions, replace_partitions

# Sketches of 2^14 registers: estimates of large counts are off by 0.8% as a rule.
SKETCH_BITS = 14
ACTIVE_HOURS = "hour timestamp, events long, users binary, sessions binary, event_date date"


def active_hours(events: DataFrame) -> DataFrame:
    """One row per UTC hour: events, sketches of users and sessions, and the date."""
    timed = events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(utc_hour("event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("session_id", SKETCH_BITS).alias("sessions"),
    ).withColumn("event_date", utc_day("hour"))


def store_active_hours(events: DataFrame, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Store the hours of ``dates`` (default: every date) in a table partitioned by date, and return the table.

    Hours of given dates are worked out anew from all events, so late ones
    count; other dates stay as they are.
    """
    if dates is None:
        overwrite_partitions(active_hours(events), path, "event_date")
    else:
        replace_partitions(active_hours(on_dates(events, dates)), path, "event_date", dates)
    return events.sparkSession.read.schema(ACTIVE_HOURS).parquet(path)


def _distinct(sketches: str | Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0))


def activity_by(hours: DataFrame, period: Column) -> DataFrame:
    """Events, users and sessions per ``period``, an expression over ``hour`` or ``event_date``.

    ``F.trunc("event_date", "week")`` gives weeks; a filter on ``hours`` before gives any range.
    """
    return hours.groupBy(period.alias("period")).agg(
        F.sum("events").alias("events"), _distinct("users").alias("users"), _distinct("sessions").alias("sessions"))


def rolling_users(hours: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct users of the last 1, 7 and 28 dates (or other ``spans``), for every date that has any user."""
    days = hours.groupBy("event_date").agg(F.hll_union_agg("users").alias("users")).where(F.hll_sketch_estimate("users") > 0)
    # A date counts for itself and the dates after it, as far as the longest span reaches.
    after = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    reached = days.select("event_date", "users", after.alias("after")).withColumn("day", F.date_add("event_date", F.col("after")))
    counts = reached.groupBy("day").agg(*[_distinct(F.when(F.col("after") < span, F.col("users"))).alias(f"users_{span}d") for span in spans])
    return counts.join(days.select(F.col("event_date").alias("day")), "day", "left_semi")
