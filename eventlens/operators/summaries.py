"""Stored daily summaries that reruns and late rows keep correct."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.metrics import daily_summary, hourly_summary
from eventlens.sources.sinks import overwrite_partitions, replace_partitions


def on_dates(events: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """Rows whose event time falls on one of ``dates``, as a range filter the scan can use."""
    cond = F.lit(False)
    for d in sorted(set(dates)):
        lo = _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
        hi = lo + _dt.timedelta(days=1)
        cond = cond | ((F.col("event_timestamp") >= F.lit(lo)) & (F.col("event_timestamp") < F.lit(hi)))
    return events.where(cond)


def _stored(summary: DataFrame, path: str) -> DataFrame:
    """The summary table at ``path``, also while it has no rows yet."""
    return summary.sparkSession.read.schema(summary.schema).parquet(path).select(*summary.columns)


def _materialize(summary: DataFrame, path: str, dates: list[_dt.date] | None) -> DataFrame:
    if dates is None:
        overwrite_partitions(summary, path, "event_date")
        return _stored(summary, path)
    replace_partitions(summary, path, "event_date", dates)
    return _stored(summary, path).where(F.col("event_date").isin(sorted(set(dates))))


def materialize_daily_summary(events: DataFrame, path: str, dates: list[_dt.date] | None = None) -> DataFrame:
    """Recompute the daily summary of ``dates`` (default: every date) from all rows.

    Only the partitions of those dates are replaced, so reruns are idempotent
    and pick up late rows without touching other dates. A given date whose
    events are all gone loses its rows. Returns the table's rows for the given
    dates, none for a date without events.
    """
    scoped = events if dates is None else on_dates(events, dates)
    return _materialize(daily_summary(scoped, day="event_date"), path, dates)


def materialize_hourly_summary(events: DataFrame, path: str, dates: list[_dt.date] | None = None) -> DataFrame:
    """Like :func:`materialize_daily_summary`, with a row per hour of each date."""
    scoped = events if dates is None else on_dates(events, dates)
    hourly = hourly_summary(scoped)
    return _materialize(hourly.select(utc_day("hour").alias("event_date"), *hourly.columns), path, dates)


def touched_dates(events: DataFrame, since: _dt.datetime) -> DataFrame:
    """UTC event dates of rows ingested after ``since``: one row per date."""
    return (
        events.where((F.col("processing_timestamp") > F.lit(since)) & F.col("event_timestamp").isNotNull())
        .select(utc_day("event_timestamp").alias("event_date"))
        .distinct()
    )


def refresh_summaries(events: DataFrame, path: str, since: _dt.datetime) -> DataFrame:
    """Rewrite the stored summaries of every date touched by rows ingested after ``since``.

    The touched dates are found and applied with a semi-join, so the set of
    dates never passes through the driver. Returns the rewritten rows.
    """
    touched = touched_dates(events, since)
    scoped = events.join(touched, utc_day("event_timestamp") == touched["event_date"], "left_semi")
    summary = daily_summary(scoped, day="event_date")
    overwrite_partitions(summary, path, "event_date")
    return _stored(summary, path).join(touched, "event_date", "left_semi")
