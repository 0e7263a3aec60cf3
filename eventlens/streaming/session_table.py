"""A table of closed sessions that stays right when events arrive late.

An event that falls near several of a user's sessions joins them, however late
it comes, so no event is ever dropped. Each micro-batch reads the sessions of
the time that its events fall in, merges both and brings what changes into the
session table: a session is written once it has closed, and replaced or removed
when a late event extends it or joins it to another.

Events are reduced to one row per user and half hour before they are dealt out
by user, so a user with a large share of all events doesn't burden one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import seconds_between, utc_day
from eventlens.operators.sessions import interval_micros
from eventlens.sources.sinks import exists, replace_partitions
from eventlens.sources.versions import VersionedTable
from eventlens.streaming.jobs import start_batches

SESSIONS = "user_id string, session_start timestamp, session_end timestamp, duration_seconds double, events long"
STRETCHES = "user_id string, first long, last long, n long"
KEY = ["user_id", "session_start"]


def _stretches(events: DataFrame, gap_us: int) -> DataFrame:
    """First and last time and row count of each user in each stretch of ``gap_us``, by batch of rows."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(["user_id", "part"]).aggregate([("at", "min"), ("at", "max"), ("at", "count")])
            yield from found.select(["user_id", "at_min", "at_max", "at_count"]).rename_columns(["user_id", "first", "last", "n"]).to_batches()

    timed = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    at = F.unix_micros("event_timestamp")
    return timed.select("user_id", at.alias("at"), (at - F.pmod(at, F.lit(gap_us))).alias("part")).mapInArrow(reduce, STRETCHES)


def session_changes(arrived: DataFrame, known: DataFrame, gap_us: int) -> DataFrame:
    """The sessions that newly ``arrived`` stretches add, extend or join.

    ``known`` holds the sessions so far that are near them. ``end_before`` is
    the end that a session with the same start had before; ``gone`` marks one
    that is now part of an earlier session.
    """
    part = F.col("first") - F.pmod("first", F.lit(gap_us))
    new = arrived.groupBy("user_id", part.alias("part")).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    old = known.select("user_id", F.unix_micros("session_start").alias("first"), F.unix_micros("session_end").alias("last"), F.col("events").alias("n"))
    stretches = new.drop("part").withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False)))

    in_order = Window.partitionBy("user_id").orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opening = stretches.withColumn("opens", F.when(F.col("first") - reached <= gap_us, 0).otherwise(1))
    merged = opening.withColumn("place", F.sum("opens").over(in_order)).groupBy("user_id", "place").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.bool_or("new").alias("changed"),
        F.collect_list(F.when(~F.col("new"), F.struct("first", "last", "n"))).alias("before")).where("changed")

    def row(session, end_before: Column, gone: bool) -> Column:
        times = [F.timestamp_micros(session("first")).alias("session_start"), F.timestamp_micros(session("last")).alias("session_end")]
        return F.struct(*times, session("n").alias("events"), F.timestamp_micros(end_before).alias("end_before"), F.lit(gone).alias("gone"))

    same = F.get(F.filter("before", lambda one: one["first"] == F.col("first")), F.lit(0))
    joined = F.filter("before", lambda one: one["first"] != F.col("first"))
    rows = F.concat(F.array(row(F.col, same["last"], False)), F.transform(joined, lambda one: row(one.getField, one["last"], True)))
    return merged.select("user_id", F.inline(rows))


def keep_session_table(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       gap: str = "30 minutes", delay: str = "2 minutes") -> StreamingQuery:
    """Keep a table of the closed gap sessions of a stream of events under ``path``.

    A session is closed once some event is later than its end by ``gap`` and
    ``delay``. The table is partitioned by the session's first UTC date; a
    micro-batch rewrites only dates on which a session closed or changed. Read
    it with :func:`closed_sessions`. A restart on the same ``checkpoint`` goes
    on; a new checkpoint needs a new ``path``.
    """
    spark, gap_us = events.sparkSession, interval_micros(gap)
    arrivals, changes, untouched, waiting, rewritten = (
        VersionedTable(spark, f"{path}/{name}") for name in ("arrivals", "changes", "untouched", "open", "rewritten"))
    quiet = F.expr(f"INTERVAL {gap}") + F.expr(f"INTERVAL {delay}")

    def closed_at(end: str, latest: int | None) -> Column:
        return F.col(end) + quiet <= F.timestamp_micros(F.lit(latest).cast("long"))

    def update(batch: DataFrame, batch_id: int) -> None:
        arrived = arrivals.at(batch_id) or arrivals.write(batch, batch_id)
        first, last = arrived.agg(F.min("first"), F.max("last")).first()
        if first is None:
            return
        known = _stored_near(spark, path, first - gap_us, last + gap_us)
        before, latest_before, latest = waiting.read(before=batch_id), None, last
        if before is not None:
            known = known.unionByName(_reaching(before, first - gap_us, last + gap_us))
            # The session of the latest event is always open.
            latest_before = before.agg(F.max(F.unix_micros("session_end"))).first()[0]
            latest = max(latest, latest_before)
        # Stored first: should the job stop while it replaces dates, it must not add the same events again.
        changed = changes.at(batch_id) or changes.write(session_changes(arrived, known, gap_us), batch_id)
        current = changed.where("not gone").select(*KEY, "session_end", "events")
        if before is not None:
            current = current.unionByName(untouched.write(before.join(changed, KEY, "left_anti"), batch_id))
        waiting.write(current.where(~closed_at("session_end", latest)), batch_id)
        closed = current.where(closed_at("session_end", latest)).select(
            *KEY, "session_end", seconds_between("session_start", "session_end").alias("duration_seconds"), "events",
            utc_day("session_start").alias("start_date"))
        replaced = changed.where(closed_at("end_before", latest_before)).select(utc_day("session_start").alias("start_date"))
        dates = [date for (date,) in closed.select("start_date").union(replaced).distinct().collect()]
        if dates:
            kept = _stored(spark, path).where(F.col("start_date").isin(dates)).join(changed.select(KEY), KEY, "left_anti")
            # Stored first: should the job stop while it replaces dates, it goes on from these rows.
            rows = rewritten.at(batch_id) or rewritten.write(kept.unionByName(closed), batch_id)
            replace_partitions(rows.hint("rebalance", "start_date"), f"{path}/sessions", "start_date", dates)

    return start_batches(_stretches(events, gap_us), update, checkpoint, trigger)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{SESSIONS}, start_date date"
    table = f"{path}/sessions"
    return spark.read.schema(schema).parquet(table) if exists(spark, table) else spark.createDataFrame([], schema)


def _reaching(sessions: DataFrame, first: int, last: int) -> DataFrame:
    """The sessions that reach into the time from ``first`` to ``last``, in microseconds."""
    near = (F.col("session_end") >= F.timestamp_micros(F.lit(first))) & (F.col("session_start") <= F.timestamp_micros(F.lit(last)))
    return sessions.where(near).select(*KEY, "session_end", "events")


def _stored_near(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The stored sessions that reach into the time from ``first`` to ``last``, without reading the whole table.

    Parquet keeps no statistics of Spark's default timestamps, so dates choose
    what is read. A session from before the previous day lasts over a day,
    which the statistics of durations show.
    """
    stored = _stored(spark, path)
    previous_day = F.date_sub(utc_day(F.timestamp_micros(F.lit(first))), 1)
    recent = stored.where(F.col("start_date").between(previous_day, utc_day(F.timestamp_micros(F.lit(last)))))
    long = stored.where((F.col("start_date") < previous_day) & (F.col("duration_seconds") >= 24 * 60 * 60))
    return _reaching(recent.unionByName(long), first, last)


def closed_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The table's sessions: user, start, end, duration in seconds and number of events."""
    return _stored(spark, path).drop("start_date")
