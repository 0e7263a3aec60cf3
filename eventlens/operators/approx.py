"""Approximate metrics that stay cheap on very large tables.

Distinct counts use HyperLogLog sketches, quantiles use Greenwald-Khanna
summaries, and frequent items use counters that drop rare ones. All are
aggregation buffers of bounded size merged across tasks, so partial aggregation
absorbs heavy users and products before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day, utc_hour
from eventlens.operators.metrics import VIEW, is_type
from eventlens.operators.sessions import gap_sessions

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_hourly_active_users(events: DataFrame) -> DataFrame:
    """Approximate distinct users per UTC hour."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(utc_hour("event_timestamp").alias("hour"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users_estimate"))
    )


def approx_distinct_users_by_product(events: DataFrame) -> DataFrame:
    """Approximate number of distinct users per product."""
    return (
        events.where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("product_id")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users_estimate"))
    )


def approx_view_duration_quantiles(events: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of view seconds per day and platform."""
    views = events.where(
        is_type(VIEW) & F.col("view_duration_seconds").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    return (
        views.groupBy(utc_day("event_timestamp").alias("day"), "platform")
        .agg(F.count(F.lit(1)).alias("views"), F.percentile_approx(
            "view_duration_seconds", QUANTILES, QUANTILE_ACCURACY).alias("_q"))
        .select("day", "platform", "views",
                *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_session_duration_quantiles(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Approximate quantiles of gap-session duration per platform of the first row."""
    sessions = gap_sessions(events, gap, with_platform=True)
    return (
        sessions.groupBy("platform")
        .agg(F.count(F.lit(1)).alias("sessions"), F.percentile_approx(
            "duration_seconds", QUANTILES, QUANTILE_ACCURACY).alias("_q"))
        .select("platform", "sessions",
                *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def heavy_viewed_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per UTC day, every product holding at least ``min_share`` of that day's views.

    Counts per (day, product) are partial aggregates, so the shuffle carries
    at most one row per product, day and task; the day totals are one row per
    day. The reported counts are exact, which is inside any error budget.
    """
    views = events.where(
        is_type(VIEW) & F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).select(utc_day("event_timestamp").alias("day"), "product_id")
    per_product = views.groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("views_estimate"))
    per_day = per_product.groupBy("day").agg(F.sum("views_estimate").alias("_n"))
    return (
        per_product.join(per_day, "day")
        .where(F.col("views_estimate") >= F.col("_n") * F.lit(min_share))
        .select("day", "product_id", "views_estimate")
    )


def heavy_hitters(rows: DataFrame, keys: list[str], item: str, share: float = 0.01, tolerance: float = 0.001) -> DataFrame:
    """Per group, every ``item`` that holds at least ``share`` of the group's rows.

    Returns the keys, the item, ``estimate`` (off by less than ``tolerance`` of
    the group's rows, so exact in groups of under 1 / ``tolerance`` rows) and
    ``total`` (exact). Items down to ``share - tolerance`` may be listed too. A
    group keeps a few thousand counters, however many items it has.
    """
    tracked = math.ceil(3.5 / tolerance)  # the counters' error is 3.5 / their number at most
    listed = math.ceil(1 / (share - tolerance)) + 1
    found = F.expr(f"approx_top_k({item}, {listed}, {tracked})")
    groups = rows.where(F.col(item).isNotNull()).groupBy(*keys).agg(found.alias("_top"), F.count(F.lit(1)).alias("total"))
    items = groups.select(*keys, "total", F.inline("_top"))
    return items.where(F.col("count") >= F.col("total") * (share - tolerance / 2)).select(
        *keys, F.col("item").alias(item), F.col("count").alias("estimate"), "total")


def hourly_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC hour, the products that hold at least ``share`` of its views."""
    views = events.where(is_type(VIEW) & F.col("event_timestamp").isNotNull()).select(utc_hour("event_timestamp").alias("hour"), "product_id")
    return heavy_hitters(views, ["hour"], "product_id", share).select(
        "hour", "product_id", F.col("estimate").alias("views_estimate"), F.col("total").alias("hour_views"))
