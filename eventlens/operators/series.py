"""Hourly metric series and the rolling statistical detectors.

A series is one (metric, segment) pair, or one event type, with one point per
UTC hour. Its length is bounded by the hours it spans, not by event volume,
so windows partitioned by series stay small however large the event table
grows. Detectors compare each point with the previous 24 points only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.agg import money_sum, ratio
from eventlens.functions.schema import EVENT_TYPES
from eventlens.functions.time import utc_hour
from eventlens.operators.metrics import CART, PURCHASE, VIEW, is_type

LOOKBACK = 24
MIN_BASELINE = 12
Z_THRESHOLD = 3.0
IQR_K = 1.5
SERIES_KEYS = ["metric", "segment"]


def latest_metric_values(points: DataFrame) -> DataFrame:
    """The final running total per (metric, segment, bucket).

    The kept row has the greatest ``emitted_at``; among rows tied there, the
    greatest non-null value. Superseded updates are dropped, never summed.
    """
    return (
        points.groupBy("metric", "segment", "bucket")
        .agg(F.max(F.struct("emitted_at", "value")).alias("_last"))
        .select("metric", "segment", "bucket", F.col("_last.value").alias("value"),
                F.col("_last.emitted_at").alias("emitted_at"))
    )


def hour_grid(bounds: DataFrame, keys: list[str], lo: str = "_lo", hi: str = "_hi") -> DataFrame:
    """One row per key and UTC hour from ``lo`` to ``hi`` inclusive."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 HOUR"))).alias("bucket"))


def regularize_series(latest: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Each series gap-free by hour; ``filled`` marks hours that had no row."""
    bounds = latest.groupBy(*keys).agg(F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi"))
    grid = hour_grid(bounds, keys)
    present = latest.select(*keys, "bucket", "value").withColumn("_seen", F.lit(True))
    return grid.join(present, [*keys, "bucket"], "left").select(
        *keys, "bucket", "value", F.col("_seen").isNull().alias("filled")
    )


def _baseline(keys: list[str], lookback: int) -> Window:
    return Window.partitionBy(*keys).orderBy("bucket").rowsBetween(-lookback, -1)


def rolling_stats(series: DataFrame, keys: list[str] = SERIES_KEYS, lookback: int = LOOKBACK) -> DataFrame:
    """Mean and sample deviation of the previous ``lookback`` points' non-null values.

    Equal values give exactly their value and a deviation of 0, which sums of
    floating-point numbers would miss by a little.
    """
    w = _baseline(keys, lookback)
    low, n = F.min("value").over(w), F.count("value").over(w)
    constant = low == F.max("value").over(w)
    return series.select(
        "*",
        n.cast("int").alias("baseline_n"),
        F.when(constant, low).otherwise(F.avg("value").over(w)).alias("baseline_mean"),
        F.when(constant & (n > 1), F.lit(0.0)).otherwise(F.stddev_samp("value").over(w)).alias("baseline_sd"),
    )


def zscore_flags(stats: DataFrame, threshold: float = Z_THRESHOLD, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """Points more than ``threshold`` deviations from their baseline mean.

    z is rounded to 6 places before the strict comparison. On a constant
    baseline z is null and the point is flagged when it differs from it.
    """
    z = F.round((F.col("value") - F.col("baseline_mean")) / F.col("baseline_sd"), 6)
    judged = F.col("value").isNotNull() & (F.col("baseline_n") >= min_baseline)
    scored = stats.withColumn("z", F.when(F.col("baseline_sd") != 0, z))
    flagged = judged & F.when(
        F.col("baseline_sd") == 0, F.col("value") != F.col("baseline_mean")
    ).otherwise(F.abs(F.col("z")) > threshold)
    return scored.where(flagged)


def iqr_flags(series: DataFrame, keys: list[str] = SERIES_KEYS, lookback: int = LOOKBACK,
              k: float = IQR_K, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """Points outside the interquartile fences of their previous ``lookback`` points.

    Quartiles are exact, linearly interpolated percentiles of the baseline.
    """
    w = _baseline(keys, lookback)
    q = F.percentile("value", [0.25, 0.75]).over(w)
    out = series.select("*", F.count("value").over(w).alias("_n"), q.alias("_q"))
    out = out.withColumn("q1", F.col("_q")[0]).withColumn("q3", F.col("_q")[1]).drop("_q")
    spread = F.col("q3") - F.col("q1")
    out = out.withColumn("lower", F.col("q1") - k * spread).withColumn("upper", F.col("q3") + k * spread)
    flagged = F.col("value").isNotNull() & (F.col("_n") >= min_baseline) & (
        (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    )
    return out.where(flagged).drop("_n")


def metric_rolling_stats(points: DataFrame) -> DataFrame:
    """Rolling baseline of every staged metric series."""
    return rolling_stats(regularize_series(latest_metric_values(points)))


def zscore_anomalies(points: DataFrame) -> DataFrame:
    """Staged metric points more than three deviations from their 24-hour baseline."""
    return zscore_flags(metric_rolling_stats(points)).select(
        "metric", "segment", "bucket", "value", "baseline_mean", "baseline_sd", "z"
    )


def iqr_anomalies(points: DataFrame) -> DataFrame:
    """Staged metric points outside the interquartile fences of their 24-hour baseline."""
    return iqr_flags(regularize_series(latest_metric_values(points))).select(
        "metric", "segment", "bucket", "value", "q1", "q3", "lower", "upper"
    )


def alert_id(detector: Column, keys: list[Column], bucket: Column) -> Column:
    """Stable alert id: SHA-256 of ``detector|key...|bucket`` with the bucket as UTC ISO text."""
    bucket_text = F.concat(
        F.date_format(F.to_utc_timestamp(bucket, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("Z")
    )
    return F.sha2(F.concat_ws("|", detector, *keys, bucket_text), 256)


def alerts_from_flags(zscore: DataFrame, iqr: DataFrame) -> DataFrame:
    """One alert row per detector, series and flagged hour."""
    cols = ["metric", "segment", "bucket", "value"]
    flags = zscore.select(F.lit("zscore").alias("detector"), *cols).unionByName(
        iqr.select(F.lit("iqr").alias("detector"), *cols)
    )
    return flags.select(
        alert_id(F.col("detector"), [F.col("metric"), F.col("segment")], F.col("bucket")).alias("alert_id"),
        "detector", *cols,
    )


def event_count_series(events: DataFrame, start: _dt.datetime | None = None,
                       end: _dt.datetime | None = None, event_types=EVENT_TYPES) -> DataFrame:
    """Hourly row counts per known event type, zero-filled from ``start`` to ``end``.

    ``start`` and ``end`` default to the hours of the first and last event
    time in the table. Counts are one partial aggregate; the grid of hours is
    generated from a one-row range and left-joined to it.
    """
    timed = events.where(F.col("event_timestamp").isNotNull())
    counted = timed
    if start is not None:
        counted = counted.where(F.col("event_timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        counted = counted.where(F.col("event_timestamp") < F.lit(end).cast("timestamp") + F.expr("INTERVAL 1 HOUR"))
    counts = (
        counted.where(F.col("event_type").isin(*event_types))
        .groupBy("event_type", utc_hour("event_timestamp").alias("bucket"))
        .agg(F.count(F.lit(1)).cast("double").alias("_c"))
    )
    grid = hour_range(timed, start, end).select(
        F.explode(F.array(*[F.lit(t) for t in event_types])).alias("event_type"), "bucket"
    )
    return grid.join(counts, ["event_type", "bucket"], "left").select(
        "event_type", "bucket", F.coalesce(F.col("_c"), F.lit(0.0)).alias("value")
    )


def hour_range(timed: DataFrame, start=None, end=None) -> DataFrame:
    """The UTC hours from ``start`` to ``end`` inclusive, defaulting to the data's range."""
    bounds = timed.agg(
        utc_hour(F.min("event_timestamp")).alias("_lo"), utc_hour(F.max("event_timestamp")).alias("_hi")
    )
    if start is not None:
        bounds = bounds.withColumn("_lo", F.lit(start).cast("timestamp"))
    if end is not None:
        bounds = bounds.withColumn("_hi", F.lit(end).cast("timestamp"))
    return hour_grid(bounds, [])


def hourly_shop_series(events: DataFrame) -> DataFrame:
    """Purchases, revenue and add-to-cart rate per UTC hour, gap-free, in long form."""
    timed = events.where(F.col("event_timestamp").isNotNull())
    per_hour = timed.groupBy(utc_hour("event_timestamp").alias("bucket")).agg(
        F.count_if(is_type(PURCHASE)).cast("double").alias("purchases"),
        money_sum(F.when(is_type(PURCHASE), F.col("total_amount"))).cast("double").alias("revenue"),
        F.count_if(is_type(VIEW)).alias("_views"),
        F.count_if(is_type(CART)).alias("_carts"),
    ).withColumn("add_to_cart_rate", ratio("_carts", "_views"))
    wide = hour_range(timed).join(per_hour, "bucket", "left").select(
        "bucket",
        F.coalesce(F.col("purchases"), F.lit(0.0)).alias("purchases"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        "add_to_cart_rate",
    )
    return wide.unpivot(["bucket"], ["purchases", "revenue", "add_to_cart_rate"], "metric", "value")


def metric_anomalies_from_events(events: DataFrame) -> DataFrame:
    """Unusual hours in purchases, revenue and add-to-cart rate, by the z-score rule."""
    stats = rolling_stats(hourly_shop_series(events), keys=["metric"])
    return zscore_flags(stats).select("metric", "bucket", "value", "z")


def batch_anomaly_report(events: DataFrame, start: _dt.datetime | None = None,
                         end: _dt.datetime | None = None) -> DataFrame:
    """Z-score and IQR flags on hourly event counts for buckets in [start, end).

    The series starts 24 hours before ``start`` so every judged bucket has a
    full, zero-filled baseline. By default ``start`` is 24 hours after the
    first event hour and ``end`` one hour after the last. Pass time-zone
    aware datetimes (or UTC text) for an explicit range.
    """
    timed = events.where(F.col("event_timestamp").isNotNull())
    hour = F.expr("INTERVAL 1 HOUR")
    day = F.expr("INTERVAL 24 HOURS")
    # With an explicit range only the range and its 24-hour lookback are
    # read; the filter reaches the Parquet scan.
    if start is not None and end is not None:
        timed = timed.where((F.col("event_timestamp") >= F.lit(start).cast("timestamp") - day)
                            & (F.col("event_timestamp") < F.lit(end).cast("timestamp")))
    bounds = timed.agg(
        utc_hour(F.min("event_timestamp")).alias("_first"), utc_hour(F.max("event_timestamp")).alias("_last")
    )
    lo = F.lit(start).cast("timestamp") if start is not None else F.col("_first") + day
    hi = F.lit(end).cast("timestamp") if end is not None else F.col("_last") + hour
    bounds = bounds.select(lo.alias("_start"), hi.alias("_end"))
    grid = bounds.select("_start", "_end", F.explode(F.sequence(
        F.col("_start") - day, F.col("_end") - hour, hour)).alias("bucket"))
    counts = (
        timed.where(F.col("event_type").isin(*EVENT_TYPES))
        .groupBy("event_type", utc_hour("event_timestamp").alias("bucket"))
        .agg(F.count(F.lit(1)).cast("double").alias("_c"))
    )
    series = (
        grid.select("_start", "_end", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])).alias("event_type"),
                    "bucket")
        .join(counts, ["event_type", "bucket"], "left")
        .withColumn("value", F.coalesce(F.col("_c"), F.lit(0.0)))
        .drop("_c")
    )
    in_range = (F.col("bucket") >= F.col("_start")) & (F.col("bucket") < F.col("_end"))
    keys = ["event_type"]
    out = ["event_type", "bucket", "value"]
    z = zscore_flags(rolling_stats(series, keys=keys)).where(in_range).select(F.lit("zscore").alias("detector"), *out)
    iqr = iqr_flags(series, keys=keys).where(in_range).select(F.lit("iqr").alias("detector"), *out)
    return z.unionByName(iqr)


__all__ = [
    "latest_metric_values", "regularize_series", "rolling_stats", "zscore_flags", "iqr_flags",
    "zscore_anomalies", "iqr_anomalies", "alerts_from_flags", "event_count_series",
    "metric_anomalies_from_events", "batch_anomaly_report",
]
