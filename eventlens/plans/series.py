"""Metric series and anomaly detection jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import series as sr
from eventlens.operators import sparse, stl
from eventlens.session import new_work_dir
from eventlens.sources.sinks import append_new_rows
from eventlens.sources.tables import read_table


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_points")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_events")


def latest_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final running total per metric, segment and hour."""
    return sr.latest_metric_values(_points(spark, tables_dir))


LATEST_METRIC_VALUES_SQL = """
SELECT metric, segment, bucket, value, emitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, segment, bucket
                               ORDER BY emitted_at DESC, value DESC NULLS LAST) AS rn
  FROM metric_points
) WHERE rn = 1
"""


def regularize_metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metric series gap-free by hour, marking filled hours."""
    return sr.regularize_series(sr.latest_metric_values(_points(spark, tables_dir)))


_REGULAR_SQL = f"""
WITH latest AS ({LATEST_METRIC_VALUES_SQL}),
bounds AS (SELECT metric, segment, min(bucket) AS lo, max(bucket) AS hi FROM latest GROUP BY 1, 2),
grid AS (SELECT metric, segment, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket FROM bounds),
regular AS (
  SELECT g.metric, g.segment, g.bucket, l.value, l.metric IS NULL AS filled
  FROM grid g LEFT JOIN latest l ON g.metric = l.metric AND g.segment = l.segment AND g.bucket = l.bucket
)
"""

REGULARIZE_METRIC_SERIES_SQL = _REGULAR_SQL + "SELECT * FROM regular"


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean and deviation of each metric over its previous 24 hours."""
    return sr.metric_rolling_stats(_points(spark, tables_dir)).select(
        "metric", "segment", "bucket", "value", "baseline_n", "baseline_mean", "baseline_sd"
    )


_STATS_SQL = _REGULAR_SQL + """,
stats AS (
  SELECT metric, segment, bucket, value,
         CAST(count(value) OVER w AS INTEGER) AS baseline_n,
         avg(value) OVER w AS baseline_mean,
         stddev_samp(value) OVER w AS baseline_sd,
         quantile_cont(value, 0.25) OVER w AS q1,
         quantile_cont(value, 0.75) OVER w AS q3
  FROM regular
  WINDOW w AS (PARTITION BY metric, segment ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
"""

ROLLING_STATS_SQL = _STATS_SQL + (
    "SELECT metric, segment, bucket, value, baseline_n, baseline_mean, baseline_sd FROM stats"
)

# The z-score rule: judged with 12 or more baseline values; |z| > 3 after
# rounding, or any change from a constant baseline.
_Z_FLAG = """value IS NOT NULL AND baseline_n >= 12 AND CASE WHEN baseline_sd = 0 THEN value <> baseline_mean
  ELSE abs(round((value - baseline_mean) / baseline_sd, 6)) > 3 END"""
_IQR_FLAG = """value IS NOT NULL AND baseline_n >= 12
  AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))"""


def zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric points more than three deviations from their rolling mean."""
    return sr.zscore_anomalies(_points(spark, tables_dir))


ZSCORE_ANOMALIES_SQL = _STATS_SQL + f"""
SELECT metric, segment, bucket, value, baseline_mean, baseline_sd,
       CASE WHEN baseline_sd <> 0 THEN round((value - baseline_mean) / baseline_sd, 6) END AS z
FROM stats WHERE {_Z_FLAG}
"""


def iqr_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric points outside the interquartile fences of their previous 24 hours."""
    return sr.iqr_anomalies(_points(spark, tables_dir))


IQR_ANOMALIES_SQL = _STATS_SQL + f"""
SELECT metric, segment, bucket, value, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM stats WHERE {_IQR_FLAG}
"""


def anomaly_alerts(spark: SparkSession, tables_dir: str, alerts_path: str | None = None) -> DataFrame:
    """Append z-score and IQR flags to an alert table, once per alert id; return the table."""
    points = _points(spark, tables_dir)
    alerts = sr.alerts_from_flags(sr.zscore_anomalies(points), sr.iqr_anomalies(points))
    path = alerts_path or new_work_dir(spark, "anomaly-alerts")
    return append_new_rows(alerts, path, "alert_id").select(
        "alert_id", "detector", "metric", "segment", "bucket", "value"
    )


ANOMALY_ALERTS_SQL = _STATS_SQL + f"""
SELECT sha256(detector || '|' || metric || '|' || segment || '|' || strftime(bucket, '%Y-%m-%dT%H:%M:%SZ'))
         AS alert_id, detector, metric, segment, bucket, value
FROM (
  SELECT 'zscore' AS detector, metric, segment, bucket, value FROM stats WHERE {_Z_FLAG}
  UNION ALL
  SELECT 'iqr' AS detector, metric, segment, bucket, value FROM stats WHERE {_IQR_FLAG}
)
"""


def event_count_series(spark: SparkSession, tables_dir: str, start: _dt.datetime | None = None,
                       end: _dt.datetime | None = None) -> DataFrame:
    """Zero-filled hourly counts per known event type."""
    return sr.event_count_series(_events(spark, tables_dir), start, end)


_TYPES_SQL = "['product_view', 'product_click', 'add_to_cart', 'checkout_start', 'purchase']"

EVENT_COUNT_SERIES_SQL = f"""
WITH b AS (
  SELECT date_trunc('hour', min(event_timestamp)) AS lo, date_trunc('hour', max(event_timestamp)) AS hi
  FROM product_events WHERE event_timestamp IS NOT NULL
), hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket FROM b),
types AS (SELECT unnest({_TYPES_SQL}) AS event_type),
counts AS (
  SELECT event_type, date_trunc('hour', event_timestamp) AS bucket, count(*) AS c
  FROM product_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT t.event_type, h.bucket, CAST(coalesce(c.c, 0) AS DOUBLE) AS value
FROM types t CROSS JOIN hours h
LEFT JOIN counts c ON c.event_type = t.event_type AND c.bucket = h.bucket
"""


def metric_anomalies_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual hours in purchases, revenue and add-to-cart rate."""
    return sr.metric_anomalies_from_events(_events(spark, tables_dir))


METRIC_ANOMALIES_FROM_EVENTS_SQL = """
WITH b AS (
  SELECT date_trunc('hour', min(event_timestamp)) AS lo, date_trunc('hour', max(event_timestamp)) AS hi
  FROM product_events WHERE event_timestamp IS NOT NULL
), hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket FROM b),
per_hour AS (
  SELECT date_trunc('hour', event_timestamp) AS bucket,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(total_amount AS DECIMAL(18, 2)) END) AS DOUBLE)
           AS revenue,
         round(CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS DOUBLE)
               / nullif(count(*) FILTER (WHERE event_type = 'product_view'), 0), 6) AS rate
  FROM product_events WHERE event_timestamp IS NOT NULL GROUP BY 1
), series AS (
  SELECT 'purchases' AS metric, h.bucket, CAST(coalesce(p.purchases, 0) AS DOUBLE) AS value
  FROM hours h LEFT JOIN per_hour p USING (bucket)
  UNION ALL
  SELECT 'revenue', h.bucket, coalesce(p.revenue, 0.0) FROM hours h LEFT JOIN per_hour p USING (bucket)
  UNION ALL
  SELECT 'add_to_cart_rate', h.bucket, p.rate FROM hours h LEFT JOIN per_hour p USING (bucket)
), stats AS (
  SELECT metric, bucket, value, count(value) OVER w AS baseline_n, avg(value) OVER w AS baseline_mean,
         stddev_samp(value) OVER w AS baseline_sd
  FROM series
  WINDOW w AS (PARTITION BY metric ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT metric, bucket, value,
       CASE WHEN baseline_sd <> 0 THEN round((value - baseline_mean) / baseline_sd, 6) END AS z
FROM stats
WHERE value IS NOT NULL AND baseline_n >= 12 AND CASE WHEN baseline_sd = 0 THEN value <> baseline_mean
  ELSE abs(round((value - baseline_mean) / baseline_sd, 6)) > 3 END
"""


def batch_anomaly_report(spark: SparkSession, tables_dir: str, start: _dt.datetime | None = None,
                         end: _dt.datetime | None = None) -> DataFrame:
    """Z-score and IQR flags on hourly event counts over [start, end)."""
    return sr.batch_anomaly_report(_events(spark, tables_dir), start, end)


BATCH_ANOMALY_REPORT_SQL = f"""
WITH b AS (
  SELECT date_trunc('hour', min(event_timestamp)) AS lo, date_trunc('hour', max(event_timestamp)) AS hi
  FROM product_events WHERE event_timestamp IS NOT NULL
), r AS (SELECT lo + INTERVAL 24 HOUR AS start_at, hi + INTERVAL 1 HOUR AS end_at FROM b),
hours AS (SELECT unnest(generate_series(start_at - INTERVAL 24 HOUR, end_at - INTERVAL 1 HOUR, INTERVAL 1 HOUR))
            AS bucket FROM r),
types AS (SELECT unnest({_TYPES_SQL}) AS event_type),
counts AS (
  SELECT event_type, date_trunc('hour', event_timestamp) AS bucket, count(*) AS c
  FROM product_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
), series AS (
  SELECT t.event_type, h.bucket, CAST(coalesce(c.c, 0) AS DOUBLE) AS value
  FROM types t CROSS JOIN hours h LEFT JOIN counts c ON c.event_type = t.event_type AND c.bucket = h.bucket
), stats AS (
  SELECT event_type, bucket, value, count(value) OVER w AS baseline_n, avg(value) OVER w AS baseline_mean,
         stddev_samp(value) OVER w AS baseline_sd, quantile_cont(value, 0.25) OVER w AS q1,
         quantile_cont(value, 0.75) OVER w AS q3
  FROM series
  WINDOW w AS (PARTITION BY event_type ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
), ranged AS (SELECT stats.* FROM stats, r WHERE bucket >= r.start_at AND bucket < r.end_at)
SELECT 'zscore' AS detector, event_type, bucket, value FROM ranged WHERE {_Z_FLAG}
UNION ALL
SELECT 'iqr' AS detector, event_type, bucket, value FROM ranged WHERE {_IQR_FLAG}
"""


def product_demand_anomalies(spark: SparkSession, tables_dir: str, series_path: str | None = None) -> DataFrame:
    """Days on which a product drew unusually many or few events for its trend and weekly season.

    The daily counts of every product are stored first, a row per product.
    """
    path = series_path or new_work_dir(spark, "daily-series")
    stl.daily_series(_events(spark, tables_dir)).write.parquet(path)
    return stl.demand_anomalies(spark.read.schema(stl.DAILY_SERIES).parquet(path))


def product_hourly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a product drew unusually many or few events of one type."""
    return sparse.product_hourly_anomalies(_events(spark, tables_dir))


# The same over dense series: a row per product, type and hour.
PRODUCT_HOURLY_ANOMALIES_SQL = f"""
WITH counts AS (
  SELECT product_id, event_type, date_trunc('hour', event_timestamp) AS hour, count(*) AS n FROM product_events
  WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN (SELECT unnest({_TYPES_SQL})) GROUP BY ALL
),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts),
series AS (SELECT k.*, h.hour, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT product_id, event_type FROM counts) k CROSS JOIN hours h
           LEFT JOIN counts c ON c.product_id = k.product_id AND c.event_type = k.event_type AND c.hour = h.hour),
stats AS (SELECT *, count(*) OVER w AS size, avg(n) OVER w AS mean, greatest(stddev_samp(n) OVER w, 1.0) AS sd FROM series
          WINDOW w AS (PARTITION BY product_id, event_type ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT product_id, event_type, hour, n AS event_count, mean AS baseline_mean, round((n - mean) / sd, 6) AS z
FROM stats WHERE size >= 12 AND abs(round((n - mean) / sd, 6)) > 3
"""
