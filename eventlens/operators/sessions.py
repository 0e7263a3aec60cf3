"""Sessions: client-reported sessions and sessions found from inactivity gaps.

A heavy user (an automated crawler, say) can own a large share of all rows,
so nothing here puts all of one user's rows in one task. Gap sessions are
stitched together from one summary row per user and 10-minute slice;
per-session metrics are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.agg import money_sum, ratio
from eventlens.functions.time import MICROS_PER_MINUTE, seconds_between, utc_day
from eventlens.operators.metrics import CART, PURCHASE, VIEW, is_type, type_counts


def interval_micros(gap: str) -> int:
    """A duration such as '30 minutes' or '2 hours' in microseconds."""
    amount, unit = gap.split()
    scale = {
        "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
    }[unit.rstrip("s")]
    return int(float(amount) * scale)


def first_by_time(value: str, ts: str = "event_timestamp", tiebreak: str = "event_id") -> Column:
    """``value`` of the group's first row by time, then id, both nulls last.

    Rows still tied give their least ``value``. Being an aggregate, it merges
    partial results and never needs a group's rows together.
    """
    order = F.struct(
        F.col(ts).isNull(), F.col(ts), F.col(tiebreak).isNull(), F.col(tiebreak),
        F.col(value).isNull(), F.col(value),
    )
    return F.min_by(F.col(value), order)


def _sliced(events: DataFrame, slice_us: int, user: str, ts: str) -> DataFrame:
    """Timed rows of known users with the start of their time slice."""
    us = F.unix_micros(F.col(ts))
    timed = events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
    return timed.withColumn("_slice", us - F.pmod(us, F.lit(slice_us)))


def _numbered_slices(rows: DataFrame, gap_us: int, user: str, ts: str, *more: Column) -> DataFrame:
    """First and last time, row count and session number of each (user, slice).

    A slice is no longer than the gap, so no session can end inside one. There
    is at most one row per user and slice, so the window over a user's slices
    is bounded by the time span, not by the user's row count.
    """
    slices = rows.groupBy(user, "_slice").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"), *more
    )
    by_user = Window.partitionBy(user).orderBy("_slice")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_user))
    opens = F.when(pause <= gap_us, 0).otherwise(1)
    return slices.withColumn("_opens", opens).withColumn(
        "session_number", F.sum("_opens").over(by_user.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).drop("_opens")


def sessionize(events: DataFrame, gap: str = "30 minutes", user: str = "user_id",
               ts: str = "event_timestamp", keep: list[str] | None = None,
               slice_micros: int = 10 * MICROS_PER_MINUTE) -> DataFrame:
    """Number each user's sessions from inactivity gaps.

    Per user in time order, ``session_number`` starts at 1 and rises at each
    row more than ``gap`` after the previous one; equal times share a number.
    Rows take the number of their time slice by a join, without being sorted.
    """
    gap_us = interval_micros(gap)
    keep = list(keep if keep is not None else ["event_id", "processing_timestamp"])
    rows = _sliced(events, min(slice_micros, gap_us), user, ts).select(*dict.fromkeys([user, ts, *keep]), "_slice")
    numbers = _numbered_slices(rows, gap_us, user, ts).select(user, "_slice", "session_number")
    return rows.join(numbers, [user, "_slice"]).drop("_slice")


def sessionize_by_gap(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Every timed row of a known user with its gap-session number."""
    return sessionize(events, gap).select(
        "event_id", "user_id", "event_timestamp", "processing_timestamp", "session_number"
    )


def gap_sessions(events: DataFrame, gap: str = "30 minutes", with_platform: bool = False) -> DataFrame:
    """One row per gap session: start, end, duration in seconds and row count.

    ``with_platform`` adds the platform of the session's first row by time,
    then id. Built from the slice summaries alone.
    """
    gap_us = interval_micros(gap)
    rows = _sliced(events, min(10 * MICROS_PER_MINUTE, gap_us), "user_id", "event_timestamp")
    earliest = F.min(F.struct(
        "event_timestamp", F.col("event_id").isNull().alias("no_id"), "event_id",
        F.col("platform").isNull().alias("no_platform"), "platform",
    )).alias("_earliest")
    slices = _numbered_slices(rows, gap_us, "user_id", "event_timestamp", *([earliest] if with_platform else []))
    aggs = [F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("events")]
    if with_platform:
        aggs.append(F.min("_earliest")["platform"].alias("platform"))
    return slices.groupBy("user_id", "session_number").agg(*aggs).select(
        "user_id", "session_number", "session_start", "session_end",
        seconds_between("session_start", "session_end").alias("duration_seconds"), "events",
        *(["platform"] if with_platform else []),
    )


def session_durations(events: DataFrame, key: str = "session_id") -> DataFrame:
    """Start, end, duration and row count of each client-reported session."""
    return (
        events.where(F.col(key).isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(key)
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn("duration_seconds", seconds_between("session_start", "session_end"))
        .select(key, "session_start", "session_end", "duration_seconds", "events")
    )


def _bounce_totals(per_session: DataFrame, by: list[str]) -> DataFrame:
    return (
        per_session.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_n") == 1).alias("bounces"))
        .withColumn("bounce_rate", F.round(F.try_divide(F.col("bounces") * 100.0, F.col("sessions")), 6))
    )


def bounce_rate(events: DataFrame) -> DataFrame:
    """Share of sessions (in percent) holding exactly one row of any type."""
    per_session = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return _bounce_totals(per_session, [])


def bounce_rate_by_platform(events: DataFrame) -> DataFrame:
    """Bounce rate per platform of each session's first row."""
    per_session = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_n"), first_by_time("platform").alias("platform")
    )
    return _bounce_totals(per_session, ["platform"]).select("platform", "sessions", "bounces", "bounce_rate")


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: rows, sessions, active days and first and last seen times."""
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("session_id").alias("sessions"),
            F.countDistinct(utc_day("event_timestamp")).alias("active_days"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per day of a session's first add-to-cart: cart sessions and abandoned ones.

    A cart session is abandoned when no purchase follows (or ties) its first
    add-to-cart. One aggregate per session, then one per day.
    """
    per_session = (
        events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .where(F.col("event_type").isin(CART, PURCHASE))
        .groupBy("session_id")
        .agg(
            F.min(F.when(is_type(CART), F.col("event_timestamp"))).alias("_cart"),
            F.max(F.when(is_type(PURCHASE), F.col("event_timestamp"))).alias("_bought"),
        )
        .where(F.col("_cart").isNotNull())
    )
    abandoned = F.col("_bought").isNull() | (F.col("_bought") < F.col("_cart"))
    return (
        per_session.groupBy(utc_day("_cart").alias("day"))
        .agg(F.count(F.lit(1)).alias("cart_sessions"), F.count_if(abandoned).alias("abandoned"))
        .withColumn("abandonment_rate", ratio("abandoned", "cart_sessions"))
    )


def session_features(events: DataFrame, with_start: bool = False) -> DataFrame:
    """One numeric feature row per client session, for anomaly models; ``with_start`` adds its first time."""
    return (
        events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("product_id").alias("distinct_products"),
            *type_counts(),
            seconds_between(F.min("event_timestamp"), F.max("event_timestamp")).alias("duration_seconds"),
            F.avg(F.when(is_type(VIEW), F.col("view_duration_seconds"))).alias("mean_view_seconds"),
            money_sum(F.when(is_type(PURCHASE), F.col("total_amount"))).alias("revenue"),
            *([F.min("event_timestamp").alias("session_start")] if with_start else []),
        )
    )
