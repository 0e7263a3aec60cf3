"""Jobs that write tables, files or topics, and ad hoc SQL."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ingest, quality, summaries
from eventlens.plans.metrics import DAILY_SUMMARY_SQL, HOURLY_SUMMARY_SQL
from eventlens.plans.quality import default_as_of
from eventlens.session import new_work_dir
from eventlens.sources.sinks import compact_events, publish_messages, write_json_lines
from eventlens.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_events")


def materialize_daily_summary(spark: SparkSession, tables_dir: str, dates: list[_dt.date] | None = None,
                              summary_path: str | None = None) -> DataFrame:
    """Store daily summaries of ``dates`` (default all) in a date-partitioned table."""
    path = summary_path or new_work_dir(spark, "daily-summary")
    return summaries.materialize_daily_summary(_events(spark, tables_dir), path, dates)


MATERIALIZE_DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL.replace("AS day,", "AS event_date,", 1)


def materialize_hourly_summary(spark: SparkSession, tables_dir: str, dates: list[_dt.date] | None = None,
                               summary_path: str | None = None) -> DataFrame:
    """Store hourly summaries of ``dates`` (default all) in a date-partitioned table."""
    path = summary_path or new_work_dir(spark, "hourly-summary")
    return summaries.materialize_hourly_summary(_events(spark, tables_dir), path, dates)


MATERIALIZE_HOURLY_SUMMARY_SQL = "SELECT CAST(hour AS DATE) AS event_date, * FROM (" + HOURLY_SUMMARY_SQL + ")"


def refresh_summaries_for_late_rows(spark: SparkSession, tables_dir: str, since: _dt.datetime | None = None,
                                    summary_path: str | None = None) -> DataFrame:
    """Recompute the summaries of dates touched by rows ingested after ``since``.

    Without a table, the job first builds one as the last refresh would have
    left it (from rows ingested up to ``since``), then refreshes it. ``since``
    defaults to mid-way through the table's ingest times.
    """
    events = _events(spark, tables_dir)
    since = since if since is not None else default_as_of(events)
    path = summary_path
    if path is None:
        path = new_work_dir(spark, "daily-summary")
        summaries.materialize_daily_summary(quality.events_as_of(events, since), path)
    return summaries.refresh_summaries(events, path, since)


REFRESH_SUMMARIES_FOR_LATE_ROWS_SQL = """
WITH mid AS (
  SELECT min(epoch_us(processing_timestamp))
         + floor((max(epoch_us(processing_timestamp)) - min(epoch_us(processing_timestamp))) / 2) AS since_us
  FROM product_events
), touched AS (
  SELECT DISTINCT CAST(event_timestamp AS DATE) AS d FROM product_events, mid
  WHERE epoch_us(processing_timestamp) > mid.since_us AND event_timestamp IS NOT NULL
), summary AS (""" + MATERIALIZE_DAILY_SUMMARY_SQL + """)
SELECT * FROM summary WHERE event_date IN (SELECT d FROM touched)
"""


def export_json_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every event as one JSON line into a folder; return the lines read back."""
    out = path or new_work_dir(spark, "json-lines")
    events = _events(spark, tables_dir)
    write_json_lines(ingest.encode_events(events).select(F.col("value").cast("string").alias("value")), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def publish_events(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None,
                   topic: str = "product_events") -> DataFrame:
    """The keyless JSON messages the publisher sends, one per stored event.

    With ``bootstrap_servers`` the messages are also written to ``topic``
    with the publisher's producer settings (needs the Kafka connector).
    """
    events = _events(spark, tables_dir)
    messages = ingest.encode_events(events).select(F.lit(None).cast("binary").alias("key"), "value")
    if bootstrap_servers:
        publish_messages(messages, bootstrap_servers, topic)
    return messages


# Default ad hoc question: rows per event type.
DEFAULT_EVENTS_SQL = "SELECT event_type, count(*) AS events FROM product_events GROUP BY event_type"


def query_events_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_EVENTS_SQL) -> DataFrame:
    """Run caller-supplied SQL over the event table registered as ``product_events``."""
    _events(spark, tables_dir).createOrReplaceTempView("product_events")
    return spark.sql(sql)


QUERY_EVENTS_SQL_SQL = DEFAULT_EVENTS_SQL


def compact_event_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the event table into few files per event date, without changing its rows."""
    return compact_events(_events(spark, tables_dir), path or new_work_dir(spark, "compacted-events"))


COMPACT_EVENT_TABLE_SQL = "SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM product_events"


# Where the event columns come from in a general interaction log of ids, UTC times, a value and JSON properties.
INTERACTION_COLUMNS = {
    "event_id": "CAST(event_id AS STRING)",
    "user_id": "CAST(user_id AS STRING)",
    "product_id": "concat('prod_', CAST(from_json(props, 'k BIGINT').k AS STRING))",
    "event_type": "event_type",
    "timestamp": """date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")""",
    "total_amount": "value",
    "currency": "'USD'",
    "event_timestamp": "convert_timezone('UTC', current_timezone(), ts)",
}
INTERACTION_TYPES = {"view": "product_view", "click": "product_click", "purchase": "purchase"}


def import_interactions(spark: SparkSession, tables_dir: str, path: str | None = None, columns: dict[str, str] | None = None,
                        types: dict[str, str] | None = None) -> DataFrame:
    """Write another system's interactions (table ``events``) to a table in the event layout."""
    rows = read_table(spark, tables_dir, "events")
    path = path or new_work_dir(spark, "imported-events")
    mapped = ingest.map_events(rows, columns or INTERACTION_COLUMNS, types or INTERACTION_TYPES)
    mapped.write.parquet(path)
    return spark.read.schema(mapped.schema).parquet(path)
