"""Session, bounce, funnel and per-session feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import funnel as fn
from eventlens.operators import sessions as s
from eventlens.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_events")


def sessionize_by_gap(spark: SparkSession, tables_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Every timed row of a known user with its inactivity-gap session number."""
    return s.sessionize_by_gap(_events(spark, tables_dir), gap)


# Gap sessions numbered per user: a row starts a session when it comes more
# than 30 minutes after the user's previous row.
_NUMBERED_SQL = """
WITH timed AS (
  SELECT event_id, user_id, event_timestamp, processing_timestamp,
         lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
  FROM product_events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
  SELECT event_id, user_id, event_timestamp, processing_timestamp,
         CAST(sum(CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 1800000000
                       THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number
  FROM timed
)
"""

SESSIONIZE_BY_GAP_SQL = _NUMBERED_SQL + "SELECT * FROM numbered"


def gap_sessions(spark: SparkSession, tables_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Gap sessions with start, end, duration and row count."""
    return s.gap_sessions(_events(spark, tables_dir), gap)


GAP_SESSIONS_SQL = _NUMBERED_SQL + """
SELECT user_id, session_number, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0 AS duration_seconds,
       count(*) AS events
FROM numbered
GROUP BY user_id, session_number
"""


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, duration and row count of each client-reported session."""
    return s.session_durations(_events(spark, tables_dir))


SESSION_DURATIONS_SQL = """
SELECT session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0 AS duration_seconds,
       count(*) AS events
FROM product_events
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY session_id
"""


def bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of sessions holding exactly one row."""
    return s.bounce_rate(_events(spark, tables_dir))


BOUNCE_RATE_SQL = """
SELECT count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces,
       round(100.0::DOUBLE * count(*) FILTER (WHERE n = 1) / nullif(count(*), 0), 6) AS bounce_rate
FROM (SELECT session_id, count(*) AS n FROM product_events WHERE session_id IS NOT NULL GROUP BY session_id)
"""


def bounce_rate_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounce rate per platform of each session's first row."""
    return s.bounce_rate_by_platform(_events(spark, tables_dir))


BOUNCE_RATE_BY_PLATFORM_SQL = """
WITH ranked AS (
  SELECT session_id, platform,
         count(*) OVER (PARTITION BY session_id) AS n,
         row_number() OVER (PARTITION BY session_id
                            ORDER BY event_timestamp ASC NULLS LAST, event_id ASC NULLS LAST,
                                     platform ASC NULLS LAST) AS rn
  FROM product_events
  WHERE session_id IS NOT NULL
)
SELECT platform, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces,
       round(100.0::DOUBLE * count(*) FILTER (WHERE n = 1) / count(*), 6) AS bounce_rate
FROM ranked
WHERE rn = 1
GROUP BY platform
"""


def conversion_funnel_by_user_72h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users moving view, cart, checkout, purchase within 72 hours of their first view."""
    return fn.conversion_funnel(_events(spark, tables_dir), key="user_id", within="72 hours")


def conversion_funnel_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions moving view, cart, checkout, purchase, with no time limit."""
    return fn.conversion_funnel(_events(spark, tables_dir), key="session_id")


def conversion_funnel_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session funnel split by the platform of each session's step-1 row."""
    return fn.conversion_funnel(_events(spark, tables_dir), key="session_id", by="platform")


def _funnel_sql(key: str, within_hours: int | None, by_platform: bool = False) -> str:
    limit = "" if within_hours is None else f" AND b.ts <= p.t1 + INTERVAL {within_hours} HOUR"
    plat = ", p.platform" if by_platform else ""
    first = (
        "SELECT k, ts AS t1, ts AS t, platform FROM (SELECT k, ts, platform, row_number() OVER "
        "(PARTITION BY k ORDER BY ts, event_id NULLS LAST, platform NULLS LAST) AS rn FROM b "
        "WHERE event_type = 'product_view') WHERE rn = 1"
        if by_platform else
        "SELECT k, min(ts) AS t1, min(ts) AS t FROM b WHERE event_type = 'product_view' GROUP BY k"
    )
    steps = []
    for i, t in enumerate(["add_to_cart", "checkout_start", "purchase"], start=2):
        steps.append(
            f"s{i} AS (SELECT p.k, p.t1{plat}, min(b.ts) AS t FROM s{i - 1} p JOIN b ON b.k = p.k "
            f"AND b.event_type = '{t}' AND b.ts > p.t{limit} GROUP BY p.k, p.t1{plat})"
        )
    group = "platform, " if by_platform else ""
    counts = " UNION ALL ".join(
        f"SELECT {group}{i} AS step, count(*) AS reached FROM s{i}" + (" GROUP BY platform" if by_platform else "")
        for i in range(1, 5)
    )
    names = "(VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout_start'), (4, 'purchase')) st(step, event_type)"
    if by_platform:
        grid = f"SELECT g.platform, st.step, st.event_type FROM (SELECT DISTINCT platform FROM s1) g, {names}"
        joined = ("SELECT g.platform, g.step, g.event_type, coalesce(c.reached, 0) AS reached FROM grid g "
                  "LEFT JOIN counts c ON g.platform IS NOT DISTINCT FROM c.platform AND g.step = c.step")
        part = "PARTITION BY platform "
    else:
        grid = f"SELECT st.step, st.event_type FROM {names}"
        joined = ("SELECT g.step, g.event_type, coalesce(c.reached, 0) AS reached FROM grid g "
                  "LEFT JOIN counts c ON g.step = c.step")
        part = ""
    return f"""
WITH b AS (SELECT {key} AS k, event_type, event_timestamp AS ts, event_id, platform FROM product_events
           WHERE {key} IS NOT NULL AND event_timestamp IS NOT NULL),
s1 AS ({first}),
{", ".join(steps)},
counts AS ({counts}),
grid AS ({grid}),
j AS ({joined})
SELECT {group}CAST(step AS INTEGER) AS step, event_type, CAST(reached AS BIGINT) AS reached,
       round(CAST(reached AS DOUBLE) / nullif(lag(reached) OVER ({part}ORDER BY step), 0), 6) AS rate_from_previous,
       round(CAST(reached AS DOUBLE) / nullif(first_value(reached) OVER ({part}ORDER BY step), 0), 6) AS rate_from_first
FROM j
"""


CONVERSION_FUNNEL_BY_USER_72H_SQL = _funnel_sql("user_id", 72)
CONVERSION_FUNNEL_BY_SESSION_SQL = _funnel_sql("session_id", None)
CONVERSION_FUNNEL_BY_PLATFORM_SQL = _funnel_sql("session_id", None, by_platform=True)


def cart_abandonment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of cart sessions with no purchase at or after their first add-to-cart."""
    return s.cart_abandonment(_events(spark, tables_dir))


CART_ABANDONMENT_DAILY_SQL = """
SELECT CAST(c AS DATE) AS day, count(*) AS cart_sessions, count(*) FILTER (WHERE b IS NULL OR b < c) AS abandoned,
       round(CAST(count(*) FILTER (WHERE b IS NULL OR b < c) AS DOUBLE) / count(*), 6) AS abandonment_rate
FROM (
  SELECT session_id,
         min(CASE WHEN event_type = 'add_to_cart' THEN event_timestamp END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN event_timestamp END) AS b
  FROM product_events
  WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY session_id
)
WHERE c IS NOT NULL
GROUP BY 1
"""


def session_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numeric feature row per client session."""
    return s.session_features(_events(spark, tables_dir))


SESSION_FEATURE_TABLE_SQL = """
SELECT session_id,
       min(user_id) AS user_id,
       count(*) AS events,
       count(DISTINCT product_id) AS distinct_products,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'checkout_start') AS checkouts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0 AS duration_seconds,
       avg(CASE WHEN event_type = 'product_view' THEN view_duration_seconds END) AS mean_view_seconds,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0)
            AS DECIMAL(18, 2)) AS revenue
FROM product_events
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY session_id
"""
