"""Approximate reach, activity and quantile jobs for very large tables.

Their results are estimates within stated error bands, so they have no
exact SQL; the tests check them against exact answers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import activity
from eventlens.operators import approx as a
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_events")


def approx_hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per UTC hour."""
    return a.approx_hourly_active_users(_events(spark, tables_dir))


def approx_distinct_users_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per product."""
    return a.approx_distinct_users_by_product(_events(spark, tables_dir))


def approx_view_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate view-time quantiles per day and platform."""
    return a.approx_view_duration_quantiles(_events(spark, tables_dir))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate gap-session duration quantiles per platform."""
    return a.approx_session_duration_quantiles(_events(spark, tables_dir))


def approx_top_viewed_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, every product with at least 1% of the day's views."""
    return a.heavy_viewed_products(_events(spark, tables_dir))


def product_view_heavy_hitters_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, every product with at least 1% of the hour's views."""
    return a.hourly_heavy_hitters(_events(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str, hours_path: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users of every day, from stored hours."""
    path = hours_path or new_work_dir(spark, "active-hours")
    return activity.rolling_users(activity.store_active_hours(_events(spark, tables_dir), path))
