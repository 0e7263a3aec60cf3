"""Counts, summaries and dashboard metrics over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import metrics as m
from eventlens.operators import sessions as s
from eventlens.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_events")


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows ingested."""
    return m.count_events(_events(spark, tables_dir))


COUNT_EVENTS_SQL = "SELECT count(*) AS events FROM product_events"


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored event type."""
    return m.count_by_type(_events(spark, tables_dir))


COUNT_BY_TYPE_SQL = "SELECT event_type, count(*) AS event_count FROM product_events GROUP BY event_type"


def count_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per product, in total and per known type."""
    return m.count_by_product(_events(spark, tables_dir))


COUNT_BY_PRODUCT_SQL = """
SELECT product_id,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'checkout_start') AS checkouts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM product_events
WHERE product_id IS NOT NULL
GROUP BY product_id
"""


def minute_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per one-minute event-time window and type."""
    return m.minute_event_counts(_events(spark, tables_dir))


MINUTE_EVENT_COUNTS_SQL = """
SELECT date_trunc('minute', event_timestamp) AS window_start,
       date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
       event_type,
       count(*) AS event_count
FROM product_events
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

# Key shop metrics of a group of events, shared by the summary reports.
_SUMMARY_METRICS_SQL = """
       count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'checkout_start') AS checkouts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN quantity END), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0)
            AS DECIMAL(18, 2)) AS revenue,
       avg(CASE WHEN event_type = 'product_view' THEN view_duration_seconds END) AS avg_view_seconds
"""


def hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key metrics per UTC hour."""
    return m.hourly_summary(_events(spark, tables_dir))


HOURLY_SUMMARY_SQL = (
    "SELECT date_trunc('hour', event_timestamp) AS hour," + _SUMMARY_METRICS_SQL
    + "FROM product_events WHERE event_timestamp IS NOT NULL GROUP BY 1"
)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key metrics per UTC day."""
    return m.daily_summary(_events(spark, tables_dir))


DAILY_SUMMARY_SQL = (
    "SELECT CAST(event_timestamp AS DATE) AS day," + _SUMMARY_METRICS_SQL
    + "FROM product_events WHERE event_timestamp IS NOT NULL GROUP BY 1"
)


def daily_summary_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key metrics per UTC day and client platform."""
    return m.daily_summary(_events(spark, tables_dir), by=["platform"])


DAILY_SUMMARY_BY_PLATFORM_SQL = (
    "SELECT CAST(event_timestamp AS DATE) AS day, platform," + _SUMMARY_METRICS_SQL
    + "FROM product_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"
)


def purchase_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, units and revenue per UTC hour and currency."""
    return m.purchase_volume(_events(spark, tables_dir))


PURCHASE_VOLUME_HOURLY_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour,
       currency,
       count(*) AS purchases,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS revenue
FROM product_events
WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def add_to_cart_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart events over view events per UTC hour."""
    return m.add_to_cart_rate(_events(spark, tables_dir))


ADD_TO_CART_RATE_HOURLY_SQL = """
SELECT hour, views, carts, round(CAST(carts AS DOUBLE) / nullif(views, 0), 6) AS rate
FROM (
  SELECT date_trunc('hour', event_timestamp) AS hour,
         count(*) FILTER (WHERE event_type = 'product_view') AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts
  FROM product_events
  WHERE event_timestamp IS NOT NULL AND event_type IN ('product_view', 'add_to_cart')
  GROUP BY 1
)
"""


def top_products_by_type(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed, carted and bought products."""
    return m.top_products(_events(spark, tables_dir), k=k)


TOP_PRODUCTS_BY_TYPE_SQL = """
SELECT event_type, CAST(rank AS INTEGER) AS rank, product_id, event_count
FROM (
  SELECT event_type, product_id, event_count,
         row_number() OVER (PARTITION BY event_type ORDER BY event_count DESC, product_id ASC) AS rank
  FROM (
    SELECT event_type, product_id, count(*) AS event_count
    FROM product_events
    WHERE event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NOT NULL
    GROUP BY 1, 2
  )
)
WHERE rank <= 10
"""


def product_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: sessions that viewed, carted and bought it, and the rates."""
    return m.product_conversion_rates(_events(spark, tables_dir))


PRODUCT_CONVERSION_RATES_SQL = """
SELECT product_id, view_sessions, cart_sessions, purchase_sessions,
       round(CAST(cart_sessions AS DOUBLE) / nullif(view_sessions, 0), 6) AS cart_rate,
       round(CAST(purchase_sessions AS DOUBLE) / nullif(view_sessions, 0), 6) AS purchase_rate
FROM (
  SELECT product_id,
         count(DISTINCT CASE WHEN event_type = 'product_view' THEN session_id END) AS view_sessions,
         count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN session_id END) AS cart_sessions,
         count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS purchase_sessions
  FROM product_events
  WHERE product_id IS NOT NULL AND session_id IS NOT NULL
    AND event_type IN ('product_view', 'add_to_cart', 'purchase')
  GROUP BY product_id
)
"""


def event_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event date and lateness band."""
    return m.event_lateness_profile(_events(spark, tables_dir))


EVENT_LATENESS_PROFILE_SQL = """
SELECT event_date,
       CASE WHEN lateness < 0 THEN 'ahead'
            WHEN lateness <= 120 THEN 'on_time'
            WHEN lateness <= 3600 THEN 'minutes'
            WHEN lateness <= 86400 THEN 'hours'
            ELSE 'days' END AS band,
       count(*) AS events,
       max(lateness) AS max_seconds
FROM (
  SELECT CAST(event_timestamp AS DATE) AS event_date,
         (epoch_us(processing_timestamp) - epoch_us(event_timestamp)) / 1000000.0 AS lateness
  FROM product_events
  WHERE event_timestamp IS NOT NULL
)
GROUP BY 1, 2
"""


def preview_events(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the event table by event time, id and ingest time.

    The table's schema is printed; the result keeps it.
    """
    events = _events(spark, tables_dir)
    events.printSchema()
    return m.preview_events(events, n)


PREVIEW_EVENTS_SQL = """
SELECT * FROM product_events
ORDER BY event_timestamp ASC NULLS LAST, event_id ASC NULLS LAST, processing_timestamp ASC NULLS LAST
LIMIT 20
"""


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, sessions, active days, first and last seen."""
    return s.user_activity(_events(spark, tables_dir))


USER_ACTIVITY_SQL = """
SELECT user_id,
       count(*) AS events,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
       min(event_timestamp) AS first_seen,
       max(event_timestamp) AS last_seen
FROM product_events
WHERE user_id IS NOT NULL
GROUP BY user_id
"""


def watermark_drop_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date, rows a live one-minute count with a two-minute bound would drop."""
    from eventlens.operators.lateness import watermark_drop_profile as profile

    return profile(_events(spark, tables_dir))


WATERMARK_DROP_PROFILE_SQL = """
WITH pb AS (SELECT processing_timestamp AS batch, max(event_timestamp) AS mx FROM product_events GROUP BY 1),
wm AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 2 MINUTE AS watermark FROM pb)
SELECT CAST(e.event_timestamp AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE date_trunc('minute', e.event_timestamp) + INTERVAL 1 MINUTE <= wm.watermark) AS dropped,
       round(CAST(count(*) FILTER (WHERE date_trunc('minute', e.event_timestamp) + INTERVAL 1 MINUTE <= wm.watermark) AS DOUBLE)
             / count(*), 6) AS drop_share
FROM product_events e JOIN wm ON e.processing_timestamp = wm.batch
WHERE e.event_timestamp IS NOT NULL
GROUP BY 1
"""


def late_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute windows where a live two-minute-bound count fell short of the full recount."""
    from eventlens.operators.lateness import late_row_reconciliation as reconcile

    return reconcile(_events(spark, tables_dir))


LATE_ROW_RECONCILIATION_SQL = """
WITH pb AS (SELECT processing_timestamp AS batch, max(event_timestamp) AS mx FROM product_events GROUP BY 1),
wm AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 2 MINUTE AS watermark FROM pb),
rows AS (
  SELECT date_trunc('minute', e.event_timestamp) AS window_start, e.event_type,
         coalesce(date_trunc('minute', e.event_timestamp) + INTERVAL 1 MINUTE <= wm.watermark, false) AS late
  FROM product_events e JOIN wm ON e.processing_timestamp = wm.batch
  WHERE e.event_timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_type,
       count(*) AS full_count, count(*) FILTER (WHERE NOT late) AS live_count,
       count(*) FILTER (WHERE late) AS dropped
FROM rows
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE late) > 0
"""


def event_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every column of the event table."""
    return m.table_profile(_events(spark, tables_dir))


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each weekly cohort come back in later weeks."""
    return m.weekly_retention(_events(spark, tables_dir))


WEEKLY_USER_RETENTION_SQL = """
WITH seen AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week
  FROM product_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM seen GROUP BY 1
), active AS (
  SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS n
  FROM seen JOIN cohorts USING (user_id) GROUP BY 1, 2
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1
), grid AS (
  SELECT cohort_week, cohort_users,
         CAST(unnest(range(0, CAST(((SELECT max(week) FROM seen) - cohort_week) / 7 AS BIGINT) + 1)) AS INTEGER) AS weeks_since
  FROM sizes
)
SELECT cohort_week, weeks_since, cohort_users, coalesce(n, 0) AS active_users,
       coalesce(n, 0) / CAST(cohort_users AS DOUBLE) AS retention
FROM grid LEFT JOIN active USING (cohort_week, weeks_since)
"""
